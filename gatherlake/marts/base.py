"""Base class and shared staging logic for data marts."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatherlake.functions.times import timestamp
from gatherlake.marts.stored import READY, WINNER_COLUMN, StoredMart
from gatherlake.operators.conform import CAST_ERROR_COLUMN, conform_to_schema
from gatherlake.operators.frames import create_empty_df
from gatherlake.operators.upsert import PROCESSED_AT_COL
from gatherlake.sources.raw import RawTables
from gatherlake.sources.schemas import TIMESTAMP, extend, get_raw_schema


class Mart(ABC):
    """A keyed table without history, staged in three steps: clean, deduplicate, enrich.

    Batch refreshes and streaming jobs share these steps. Groups and venues are deduplicated to
    their current version before joining, so lookups never cause row fan-out.
    """

    name: str
    source: str  # primary source dataset
    lookups: tuple[str, ...] = ()  # additional datasets read by the mart
    columns: StructType  # excludes the processing timestamp
    keys: tuple[str, ...]
    updated: tuple[str, ...]  # columns overwritten on a match; the rest are insert-only
    ready = (
        "true"  # SQL predicate: whether an enriched row matched all required lookups
    )
    incremental = (
        True  # whether each output row derives from a single winning source row
    )
    sample_percent: float  # default percentage merged by a sampled refresh
    control_total: str  # SQL aggregate used to reconcile two copies of the mart

    _candidate_schema: StructType | None = None

    @abstractmethod
    def clean(self, source_df: DataFrame) -> DataFrame:
        """Clean source rows into candidates, which may contain duplicate keys."""

    @abstractmethod
    def choose(self, candidates: DataFrame, raw: RawTables) -> DataFrame:
        """Deduplicate to one candidate per key, independent of input order and repeated rows."""

    def enrich(self, deduped: DataFrame, raw: RawTables, as_of: datetime) -> DataFrame:
        """Add columns derived from lookup tables or the ``as_of`` date."""
        return deduped

    def challengers(
        self, raw: RawTables, new_rows: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Return the keys affected by ``new_rows``, each with its best new candidate, if any.

        ``challenger`` holds the candidate; ``renews`` flags whether to update the key's stored row.
        """
        best_candidates = self._best_of(self.clean(self._arrivals(raw, new_rows)), raw)
        return best_candidates.withColumn("renews", F.lit(True))

    @property
    def schema(self) -> StructType:
        """The mart's schema, including the processing timestamp."""
        return extend(self.columns, **{PROCESSED_AT_COL: TIMESTAMP})

    @property
    def frozen(self) -> tuple[str, ...]:
        """The insert-only columns, which merges never update."""
        return tuple(c for c in self.columns.names if c not in self.keys + self.updated)

    @property
    def datasets(self) -> tuple[str, ...]:
        """The mart's source and lookup datasets."""
        return (self.source, *self.lookups)

    def candidate_schema(self, spark: SparkSession) -> StructType:
        """Return the output schema of :meth:`clean`."""
        if self._candidate_schema is None:
            empty_df = create_empty_df(spark, get_raw_schema(self.source))
            self._candidate_schema = self.clean(empty_df).schema.toNullable()
        return self._candidate_schema

    def table(
        self,
        spark: SparkSession,
        marts_dir: str,
        guard: Callable[[], None] | None = None,
    ) -> StoredMart:
        """Open the stored mart."""
        return StoredMart(spark, self, marts_dir, guard)

    def contest(
        self,
        candidates: DataFrame,
        raw: RawTables,
        as_of: datetime,
        *passthrough_cols: str,
    ) -> DataFrame:
        """Deduplicate, enrich and cast candidates, adding ``misfit``, ``winner`` and ``ready``."""
        struct_fields = ", ".join(
            name for name in candidates.columns if name not in passthrough_cols
        )
        deduped = self.choose(candidates, raw).selectExpr(
            "*", f"struct({struct_fields}) AS {WINNER_COLUMN}"
        )
        extra_cols = (WINNER_COLUMN, f"{self.ready} AS {READY}", *passthrough_cols)
        return conform_to_schema(
            self.enrich(deduped, raw, as_of), self.columns, *extra_cols
        )

    def stage(
        self, raw: RawTables, as_of: datetime, source_df: DataFrame | None = None
    ) -> DataFrame:
        """Stage one row per key from ``source_df`` or the raw table; ``misfit`` holds cast errors."""
        staged = self.contest(
            self.clean(raw[self.source] if source_df is None else source_df), raw, as_of
        )
        return staged.filter(READY).drop(READY, WINNER_COLUMN)

    def rebuilt(self, raw: RawTables, run_at: datetime) -> DataFrame:
        """Return the rows an initial load at ``run_at`` would store, without writing them."""
        return with_run_timestamp(self.stage(raw, run_at), run_at)

    def _arrivals(self, raw: RawTables, new_rows: Mapping[str, DataFrame]) -> DataFrame:
        return (
            new_rows[self.source]
            if self.source in new_rows
            else raw[self.source].limit(0)
        )

    def _best_of(self, candidates: DataFrame, raw: RawTables) -> DataFrame:
        candidate_expr = f"struct({', '.join(candidates.columns)}) AS challenger"
        return self.choose(candidates, raw).selectExpr(*self.keys, candidate_expr)


def with_run_timestamp(staged: DataFrame, run_at: datetime) -> DataFrame:
    """Drop staged rows with cast errors and set the processing timestamp to ``run_at``."""
    return (
        staged.filter(F.isnull(CAST_ERROR_COLUMN))
        .drop(CAST_ERROR_COLUMN)
        .withColumn(PROCESSED_AT_COL, timestamp(run_at))
    )
