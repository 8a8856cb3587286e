"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss and truncates the lineage of iterative jobs. It also
gives the planner accurate size statistics, so Spark broadcasts it only when it really is small.
"""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Metrics = dict[str, Any]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_shared_root(spark).rstrip('/')}/gatherlake/{label}-{uuid.uuid4().hex}"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gatherlake-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch path and read it back, so it can be reused without recomputing."""
    return write_with_metrics(df, new_scratch_path(df.sparkSession, label))[0]


def write_with_metrics(
    df: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, Metrics]:
    """Write ``df`` and read it back, collecting the aggregates in ``metrics`` during the write."""
    observation = Observation()
    if metrics:
        df = df.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
    df.write.mode("overwrite").parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return materialized_df, observation.get if metrics else {}


class IterationState:
    """Checkpointed state of an iterative job.

    Iterations alternate between two directories to keep disk usage bounded. An iteration may
    therefore read the previous iteration's output, but nothing older.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._root = new_scratch_path(spark, label)
        self._steps = 0

    def advance(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, Metrics]:
        """Checkpoint the next iteration's state using :func:`write_with_metrics`."""
        self._steps += 1
        return write_with_metrics(df, f"{self._root}/{self._steps % 2}", **metrics)
