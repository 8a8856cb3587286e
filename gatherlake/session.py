"""Spark session setup for the CLI and the tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from gatherlake.sources.files import FileSystem

Settings = Mapping[str, str]

# These cannot be changed after the session starts.
STARTUP_SETTINGS = {
    # Recording a Python call site costs a dozen JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Share the codegen cache across jobs; a refresh exceeds the default cache size.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# Applied unless the cluster or the caller overrides them.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # The JVM does not JIT-compile longer methods, such as those that whole-stage codegen produces
    # to validate the widest CSV datasets.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.ui.explainMode": "simple",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
INPUT_BYTES_PER_PARTITION = 256 * 2**20
MAX_PARTITIONS = 200_000


def build_session(
    master: str | None = None, settings: Settings | None = None
) -> SparkSession:
    """Start a session, leaving the master and cluster sizing to ``spark-submit`` unless given."""
    builder = SparkSession.builder.appName("gatherlake")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(
    spark: SparkSession, defaults: Settings = DEFAULT_SETTINGS
) -> list[str]:
    """Apply the ``defaults`` that are not already set in the session, and return their keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def temporary_defaults(spark: SparkSession, defaults: Settings) -> Iterator[None]:
    """Apply ``defaults`` within a ``with`` block and restore the session config on exit."""
    applied_keys = apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def tune_shuffle_partitions(spark: SparkSession, input_dir: str) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured.

    Adaptive query execution coalesces small partitions, but never increases the initial count.
    """
    fs = FileSystem(spark, input_dir)
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and fs.exists(input_dir):
        partitions = min(
            fs.size(input_dir) // INPUT_BYTES_PER_PARTITION, MAX_PARTITIONS
        )
        spark.conf.set(
            SHUFFLE_PARTITIONS, max(partitions, spark.sparkContext.defaultParallelism)
        )
