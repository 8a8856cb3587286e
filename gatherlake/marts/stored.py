"""Mart storage and the upsert logic shared by batch refreshes and streaming jobs.

Each key stores its winning source row alongside its mart row. New rows are deduplicated against
those winners only, which avoids rescanning raw history. A key that cannot be inserted yet, because
of an unknown group or a cast error, is stored as pending with its winner and a null processing
timestamp, and is hidden from readers until a later merge inserts it. A full merge starts a new
``generation``, invalidating older winners because their rows are no longer in the raw table.
"""

import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from typing import TYPE_CHECKING, Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gatherlake.operators.conform import CAST_ERROR_COLUMN
from gatherlake.operators.frames import union_all
from gatherlake.operators.upsert import PROCESSED_AT_COL
from gatherlake.sources.keyed_table import ACTION_COL, UPDATE, KeyedTable
from gatherlake.sources.raw import RawTables
from gatherlake.sources.schemas import LONG, TEXT, extend

if TYPE_CHECKING:
    from gatherlake.marts.base import Mart

log = logging.getLogger(__name__)

WINNER_COLUMN = "winner"
READY = "ready"
_METADATA_COLUMNS = (CAST_ERROR_COLUMN, WINNER_COLUMN, "generation")

# Per-key merge outcomes. Keys waiting for a missing group or topic are not counted.
MERGE_OUTCOMES = ("inserted", "matched", "passed_over", "rejected", "withdrawn")


class StoredMart:
    """A mart persisted under ``marts_dir``. ``guard`` is called before each merge commits."""

    def __init__(
        self,
        spark: SparkSession,
        mart: "Mart",
        marts_dir: str,
        guard: Callable[[], None] | None = None,
    ):
        self._mart = mart
        self._keys = list(mart.keys)
        self._guard = guard
        metadata_types = dict(
            zip(_METADATA_COLUMNS, (TEXT, mart.candidate_schema(spark), LONG))
        )
        schema = extend(mart.schema, **metadata_types)
        self._table = KeyedTable(spark, f"{marts_dir}/{mart.name}", schema, mart.keys)

    @property
    def exists(self) -> bool:
        """Whether any merge has been committed."""
        return self._table.last_run is not None

    @property
    def counts(self) -> dict[str, int]:
        """Key counts from the last merge for each of ``MERGE_OUTCOMES``."""
        return (
            self._table.last_run.counts
            if self.exists
            else dict.fromkeys(MERGE_OUTCOMES, 0)
        )

    @property
    def row_count(self) -> int:
        """The mart's row count, computed from run metadata without a table scan."""
        return (
            (self.note("rows_before") or 0)
            + self.counts["inserted"]
            - self.counts["withdrawn"]
        )

    def note(self, name: str) -> Any:
        """Return the latest run metadata value for ``name``, if any."""
        return self._table.note(name)

    def superseded_folders(self) -> list[str]:
        """List the directories that readers no longer need and a retention job may delete."""
        return self._table.superseded_folders()

    def read(self) -> DataFrame:
        """Return the mart's current rows, or an empty DataFrame if it does not exist."""
        return (
            self._table.read()
            .filter(F.isnotnull(PROCESSED_AT_COL))
            .select(*self._mart.schema.names)
        )

    def misfits(self) -> DataFrame:
        """Return the keys whose winning row is quarantined, each with its cast error."""
        current = self._table.read().filter(F.col("generation") == self._generation)
        return current.filter(F.isnotnull(CAST_ERROR_COLUMN)).select(
            *self._keys, CAST_ERROR_COLUMN
        )

    def merge_all(
        self,
        raw: RawTables,
        run_at: datetime,
        sample_filter: Column | None = None,
        **metadata: Any,
    ) -> None:
        """Stage all raw rows and upsert every key, or only those matching ``sample_filter``."""
        mart = self._mart
        merge_filter = F.lit(True) if sample_filter is None else sample_filter
        if sample_filter is None:
            metadata["generation"] = self._table.next_run
        staged = mart.contest(mart.clean(raw[mart.source]), raw, run_at).withColumn(
            "due", merge_filter
        )
        joined = staged.join(
            self._packed(self._table.read().filter(merge_filter)), self._keys, "left"
        )
        self._merge(joined, run_at, metadata, remembered="due")

    def merge_arrivals(
        self,
        raw: RawTables,
        new_rows: Mapping[str, DataFrame],
        run_at: datetime,
        *,
        as_of: datetime | None = None,
        withdraw: bool = False,
        **metadata: Any,
    ) -> None:
        """Upsert the keys with source rows in ``new_rows``, even if their winner is unchanged.

        New lookup rows trigger a retry of pending and quarantined keys. If a winner has a cast
        error, the key's stored row is left unchanged, or soft-deleted when ``withdraw`` is set.
        """
        mart = self._mart
        keys = self._keys
        table = self._table
        incoming = mart.challengers(raw, new_rows)
        if new_rows.keys() & set(mart.lookups):
            needs_retry = (
                f"old.{PROCESSED_AT_COL} IS NULL OR old.{CAST_ERROR_COLUMN} IS NOT NULL"
            )
            affected = union_all(
                [incoming, self._packed(table.read()).filter(needs_retry)]
            )
            joined = incoming.join(
                self._packed(table.around(affected, keys)), keys, "full"
            )
            joined = joined.filter(f"renews IS NOT NULL OR {needs_retry}")
        else:
            joined = incoming.join(
                self._packed(table.around(incoming, keys)), keys, "left"
            )
        stored_winner = (
            f"IF(old.generation = {self._generation}, old.{WINNER_COLUMN}, NULL)"
        )
        exploded = joined.selectExpr(
            "old",
            f"renews OR old.{PROCESSED_AT_COL} IS NULL AS due",
            f"explode(array({stored_winner}, challenger)) AS rival",
        )
        candidates = exploded.filter("rival IS NOT NULL").select(
            "rival.*", "old", "due"
        )
        staged = mart.contest(candidates, raw, as_of or run_at, "old", "due")
        self._merge(staged, run_at, metadata, withdraw=withdraw)

    @property
    def _generation(self) -> int:
        return self.note("generation") or 0

    def _packed(self, stored_df: DataFrame) -> DataFrame:
        """Select the key columns and pack all other stored columns into an ``old`` struct."""
        non_key_cols = [
            name for name in self._table.schema.names if name not in self._keys
        ]
        return stored_df.selectExpr(
            *self._keys, f"struct({', '.join(non_key_cols)}) AS old"
        )

    def _merge(
        self,
        staged: DataFrame,
        run_at: datetime,
        metadata: dict[str, Any],
        *,
        remembered: str = "true",
        withdraw: bool = False,
    ) -> None:
        """Upsert the keys flagged ``due``, and store new winners for keys matching ``remembered``."""
        mart = self._mart
        keys = self._keys
        observation = Observation()
        previous_metadata = (
            self._table.last_run.notes if self.exists else {"generation": 0}
        )
        metadata = (
            previous_metadata
            | metadata
            | {"run_at": run_at.isoformat(), "rows_before": self.row_count}
        )
        outcome_expr = f"""CASE WHEN NOT {READY} THEN 'waiting'
                           WHEN {CAST_ERROR_COLUMN} IS NOT NULL AND present AND {withdraw} THEN 'withdrawn'
                           WHEN {CAST_ERROR_COLUMN} IS NOT NULL THEN 'rejected'
                           WHEN due THEN IF(present, 'matched', 'inserted')
                           ELSE 'passed_over' END AS outcome"""
        is_upsert = "outcome IN ('inserted', 'matched')"
        write_conditions = dict.fromkeys(mart.updated, is_upsert)
        write_conditions |= dict.fromkeys(mart.frozen, "outcome = 'inserted'")
        processed_at_expr = f"""CASE WHEN {is_upsert} THEN TIMESTAMP_NTZ '{run_at.isoformat()}'
                         WHEN outcome != 'withdrawn' THEN old.{PROCESSED_AT_COL} END AS {PROCESSED_AT_COL}"""
        is_unchanged = " AND ".join(
            f"{name} <=> old.{name}" for name in _METADATA_COLUMNS
        )
        changes = (
            staged.selectExpr("*", f"old.{PROCESSED_AT_COL} IS NOT NULL AS present")
            .selectExpr("*", outcome_expr, f"{metadata['generation']}L AS generation")
            # Observe metrics in the write stage, where Spark counts a retried task only once.
            .observe(
                observation,
                *(
                    F.expr(f"count_if(outcome = '{o}') AS `{o}`")
                    for o in MERGE_OUTCOMES
                ),
            )
            .filter(
                f"{is_upsert} OR outcome = 'withdrawn' OR {remembered} AND NOT ({is_unchanged})"
            )
            .selectExpr(
                *keys,
                *(
                    f"IF({condition}, {name}, old.{name}) AS {name}"
                    for name, condition in write_conditions.items()
                ),
                *(processed_at_expr, *_METADATA_COLUMNS, f"'{UPDATE}' AS {ACTION_COL}"),
            )
        )
        self._table.write(changes, observation, self._guard, **metadata)
        if quarantined_count := self.counts["rejected"] + self.counts["withdrawn"]:
            log.warning(
                "%s: %d rows do not fit and were set aside",
                mart.name,
                quarantined_count,
            )
