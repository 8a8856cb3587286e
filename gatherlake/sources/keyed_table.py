"""A single-writer, merge-on-read keyed table on plain Parquet.

Parquet cannot be updated in place, so each run writes its changed rows to a new directory under
``run=<n>``. The directory is committed once that run's ``_run.json`` references it, so a failed run
leaves the previous state readable and attempts never overwrite each other. Every ``snapshot_every``
runs the table is compacted into a full snapshot, which bounds the directories a reader must merge.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatherlake.functions.ordering import desc_nulls_last
from gatherlake.operators.dedup import keep_first_per_key
from gatherlake.operators.frames import create_empty_df, union_all
from gatherlake.operators.key_filter import (
    KeyBloomFilter,
    should_prefilter,
    anti_join_keys,
)
from gatherlake.scratch import materialize
from gatherlake.sources.files import FileSystem
from gatherlake.sources.schemas import LONG, TEXT, extend

ACTION_COL = "action"
UPDATE = "update"  # Upsert: insert the row, or replace it if its key exists.
REMOVE = "remove"

_RUN_SUMMARY_FILE = "_run.json"


@dataclass(frozen=True)
class Run:
    """A committed run: its data directories (snapshot first), observed counts and metadata."""

    number: int
    folders: list[str]
    counts: dict[str, int]
    notes: dict[str, Any]


class KeyedTable:
    """The table at ``path`` as of when it was opened, plus any writes made by this instance."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 24,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._snapshot_every = snapshot_every
        self._files = FileSystem(spark, path)
        self.last_run = self._find_last_run()

    @property
    def next_run(self) -> int:
        """The sequence number of the next run."""
        return self.last_run.number + 1 if self.last_run else 0

    def note(self, name: str) -> Any:
        """Return the last run's metadata value for ``name``, or None if there is none."""
        return self.last_run.notes.get(name) if self.last_run else None

    def read(self, bloom_filter: KeyBloomFilter | None = None) -> DataFrame:
        """Read the current rows, applying ``bloom_filter`` if given. A missing table is empty."""
        if self.last_run is None:
            return create_empty_df(self.spark, self.schema)
        snapshot_dir, *delta_dirs = self.last_run.folders
        df = self._scan([snapshot_dir], bloom_filter)
        if delta_dirs:
            changes_df = self._scan(delta_dirs, bloom_filter)
            if len(delta_dirs) > 1:
                changes_df = keep_first_per_key(
                    changes_df, self.keys, desc_nulls_last("run")
                )
            if bloom_filter:
                unchanged_df = df.join(changes_df, self.keys, "left_anti")
            else:
                unchanged_df = anti_join_keys(df, changes_df, self.keys)
            df = unchanged_df.unionByName(changes_df)
        return df.filter(F.col(ACTION_COL) != REMOVE).select(*self.schema.names)

    def around(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return a superset of the current rows that match ``df`` on ``keys``.

        For any other key value, the result contains either all of its rows or none.
        """
        if self.last_run and should_prefilter(self._scan(self.last_run.folders)):
            return self.read(KeyBloomFilter(df, keys))
        return self.read()

    def matching(self, df: DataFrame) -> DataFrame:
        """Return only the current rows whose key appears in ``df``."""
        keys_df = df.select(*self.keys).distinct()
        return self.around(df, self.keys).join(keys_df, self.keys, "left_semi")

    def last_written(self) -> DataFrame:
        """Return the rows upserted by the last run."""
        upserted_df = self._scan(self.last_run.folders[-1:]).filter(
            F.col(ACTION_COL) == UPDATE
        )
        return upserted_df.select(*self.schema.names)

    def write(
        self,
        changes_df: DataFrame,
        counts: Observation | None = None,
        guard: Callable[[], None] | None = None,
        **metadata: Any,
    ) -> None:
        """Commit ``changes_df`` as the next run: at most one row per key, each with an ``action``.

        The run records the ``counts`` observed on the changes. ``guard`` is called after the data
        is written and can abort the commit by raising.
        """
        prior_dirs = self.last_run.folders if self.last_run else []
        if len(prior_dirs) >= self._snapshot_every:
            changes_df = materialize(changes_df, "changes")
            prior_dirs = []
            unchanged_df = anti_join_keys(self.read(), changes_df, self.keys)
            changes_df = union_all(
                [changes_df, unchanged_df.withColumn(ACTION_COL, F.lit("carry"))]
            )
        run_dir = f"run={self.next_run:08d}"
        attempt_dir = f"{run_dir}/attempt=a{uuid.uuid4().hex}"
        changes_df.write.parquet(f"{self.path}/{attempt_dir}")
        run = Run(
            self.next_run,
            [*prior_dirs, attempt_dir],
            counts.get if counts else {},
            metadata,
        )
        if guard:
            guard()
        self._files.publish_text(
            f"{self.path}/{run_dir}/{_RUN_SUMMARY_FILE}", json.dumps(asdict(run))
        )
        self.last_run = run

    def superseded_folders(self) -> list[str]:
        """List directories older than the current snapshot, which a retention job may expire."""
        snapshot_run_dir = (
            self.last_run.folders[0].partition("/")[0] if self.last_run else ""
        )
        return [
            f"{self.path}/{run_dir}"
            for run_dir in self._runs()
            if run_dir < snapshot_run_dir
        ]

    def _runs(self) -> list[str]:
        return [
            name for name in self._files.names(self.path) if name.startswith("run=")
        ]

    def _find_last_run(self) -> Run | None:
        for run_dir in reversed(self._runs()):
            if self._files.exists(
                summary_path := f"{self.path}/{run_dir}/{_RUN_SUMMARY_FILE}"
            ):
                return Run(**json.loads(self._files.read_text(summary_path)))
        return None

    def _scan(
        self, dirs: Sequence[str], bloom_filter: KeyBloomFilter | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(
            extend(self.schema, action=TEXT, run=LONG, attempt=TEXT)
        )
        df = reader.option("basePath", self.path).parquet(
            *(f"{self.path}/{d}" for d in dirs)
        )
        return bloom_filter.passed(df) if bloom_filter else df
