"""Shared streaming utilities: triggers, checkpointing and idempotent writes."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from gatherlake.operators.frames import create_empty_df
from gatherlake.session import temporary_defaults
from gatherlake.sources.keyed_table import KeyedTable
from gatherlake.sources.raw import RawTables

INTERVAL_SECONDS = 15 * 60
FILES_PER_BATCH = 1000

# A stream copies the session config at startup. These defaults apply unless the session sets them.
_STREAM_DEFAULTS = {
    # These streams run no user classes, and isolation forces code to be recompiled on every start.
    "spark.sql.artifact.isolation.enabled": "false",
}
_start_lock = threading.Lock()


def start_stream(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str, drain: bool
) -> StreamingQuery:
    """Start or resume a stream with a 15-minute trigger, or ``availableNow`` if ``drain`` is set."""
    trigger = (
        {"availableNow": True}
        if drain
        else {"processingTime": f"{INTERVAL_SECONDS} seconds"}
    )
    with _start_lock, temporary_defaults(spark, _STREAM_DEFAULTS):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. As soon as one fails, stop the others and raise."""
    try:
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def get_batch_name(spark: SparkSession, batch_id: int) -> str:
    """Return a name for the current query's micro-batch that is stable across replays."""
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with a name that is stable across replays."""

    rows: DataFrame
    name: str

    def write_once(
        self, table: KeyedTable, build_changes: Callable[[], DataFrame], **metadata: Any
    ) -> None:
        """Write ``build_changes()`` unless the table already committed this batch before a restart."""
        if table.note("batch") != self.name:
            table.write(build_changes(), batch=self.name, **metadata)


class TableStream(ABC):
    """Base class for streams over raw tables, with their checkpoint and state tables in ``state_dir``."""

    def __init__(
        self, raw: RawTables, state_dir: str, max_files: int = FILES_PER_BATCH
    ):
        self.raw, self.spark = raw, raw.spark
        self._state_dir = state_dir
        self._max_files = max_files

    @abstractmethod
    def arrivals(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch: MicroBatch) -> None:
        """Apply a micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, drain: bool = False) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint."""
        writer = self.arrivals().writeStream.foreachBatch(self._deliver)
        return start_stream(self.spark, writer, f"{self._state_dir}/progress", drain)

    def drain(self) -> None:
        """Process all available files, then stop."""
        self.start(drain=True).awaitTermination()

    def _watch(self, dataset: str) -> DataFrame:
        return self.raw.watch(dataset, self._max_files)

    def _table(self, name: str, schema: StructType, *keys: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self._state_dir}/{name}", schema, keys)

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        # AQE is disabled in the stream's own session, so rebind the batch to the caller's session.
        rebound_df = create_empty_df(self.spark, batch_df.schema).union(batch_df)
        self.apply(MicroBatch(rebound_df, get_batch_name(self.spark, batch_id)))
