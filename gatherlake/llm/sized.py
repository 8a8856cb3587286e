"""Intermediate tables with size statistics, so that only small tables are broadcast."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatherlake.operators.joins import skew_safe_join
from gatherlake.scratch import new_scratch_path, write_with_metrics

BROADCAST_BYTES_CONF = "spark.gatherlake.llm.broadcastBytes"
BROADCAST_BYTES = 8 * 2**20


class SizedTable(NamedTuple):
    """A table in the shared scratch directory, with its row count and in-memory size in bytes."""

    rows: DataFrame
    row_count: int
    size: int

    def join_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join by broadcast up to ``BROADCAST_BYTES_CONF`` bytes, else by a skew-safe shuffle."""
        threshold = int(
            df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(BROADCAST_BYTES))
        )
        return skew_safe_join(
            df,
            F.broadcast(self.rows) if self.size <= threshold else self.rows,
            keys,
            how,
        )


def materialize_with_size(
    df: DataFrame, label: str, row_bytes: Column | int
) -> SizedTable:
    """Materialize ``df``, measuring it on write; ``row_bytes`` is the in-memory size of one row."""
    materialized, metrics = write_with_metrics(
        df,
        new_scratch_path(df.sparkSession, label),
        row_count=F.count("*"),
        size=F.sum(F.lit(row_bytes).cast("long")),
    )
    return SizedTable(materialized, metrics["row_count"], metrics["size"] or 0)
