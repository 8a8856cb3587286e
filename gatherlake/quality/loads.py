"""Ingestion latency and load gap checks for the raw tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatherlake.entities import MEMBERSHIP_KEY
from gatherlake.functions.numbers import floor_to_multiple, coalesce_zero
from gatherlake.functions.times import (
    HOUR,
    MINUTE,
    WEEK,
    epoch_seconds,
    from_epoch_seconds,
    month_start,
)
from gatherlake.operators.frames import drop_nulls, union_all
from gatherlake.operators.joins import skew_safe_join
from gatherlake.operators.quantiles import build_cumulative_histogram, quantile
from gatherlake.operators.running import forward_fill
from gatherlake.sources.raw import RawTables
from gatherlake.sources.schemas import REFERENCE_DATASETS, DATASET_SCHEMAS

LOAD_INTERVAL = 15 * MINUTE

_PERIOD_KEYS = ["table_name", "load_month"]

# (dataset, key columns, source change timestamp column)
_CHANGE_TIMESTAMP_SPECS = (
    ("members", MEMBERSHIP_KEY, "visited"),
    ("events", ["event_id"], "updated"),
)


def load_lateness(
    spark: SparkSession, raw_dir: str, *, late_after: int = HOUR
) -> DataFrame:
    """Report ingestion delays and late and out-of-order row counts per table and load month."""
    raw = RawTables(spark, raw_dir)
    load_month = month_start("loaded_at").alias("load_month")
    delay_dfs, superseded_dfs = [], []
    for dataset, keys, changed_at_col in _CHANGE_TIMESTAMP_SPECS:
        changes_df = drop_nulls(
            raw[dataset].selectExpr(*keys, "loaded_at", f"{changed_at_col} AS changed")
        )
        period_cols = [F.lit(f"{dataset}_raw").alias("table_name"), load_month]
        delay_dfs.append(
            changes_df.select(
                *period_cols, F.expr("bigint(loaded_at - changed) AS delay")
            )
        )
        superseded_dfs.append(_superseded(changes_df, keys).select(*period_cols))

    histogram_df = (
        union_all(delay_dfs)
        .groupBy(*_PERIOD_KEYS, "delay")
        .agg(F.count("*").alias("copies"))
    )
    lateness_df = (
        build_cumulative_histogram(histogram_df, _PERIOD_KEYS, "delay", "copies")
        .groupBy(*_PERIOD_KEYS)
        .agg(
            F.sum("copies").alias("row_count"),
            F.expr(f"sum(IF(delay > {late_after:d}, copies, 0)) AS late_rows"),
            quantile("delay", 99).alias("p99_delay"),
            F.max("delay").alias("max_delay"),
        )
    )
    superseded_counts_df = union_all(superseded_dfs).groupBy(*_PERIOD_KEYS).count()
    return lateness_df.join(superseded_counts_df, _PERIOD_KEYS, "left").select(
        *_PERIOD_KEYS,
        "row_count",
        "late_rows",
        coalesce_zero("count").alias("superseded_rows"),
        "p99_delay",
        "max_delay",
    )


def _superseded(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return rows that were loaded after a newer version of the same key.

    The window runs over one row per key and load, so its partition size is bounded by the load
    schedule rather than the data volume.
    """
    load_keys = [*keys, "loaded_at"]
    load_window = Window.partitionBy(*keys).orderBy("loaded_at")
    latest_prior_change = F.max("newest").over(
        load_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    out_of_order_df = (
        df.groupBy(*load_keys)
        .agg(F.min("changed").alias("oldest"), F.max("changed").alias("newest"))
        .withColumn("known", latest_prior_change)
        .filter("oldest < known")
    )
    return skew_safe_join(df, out_of_order_df, load_keys).filter("changed < known")


def load_gaps(
    spark: SparkSession, raw_dir: str, *, interval: int = LOAD_INTERVAL
) -> DataFrame:
    """Find gaps in which no raw table received rows, with the catch-up row count after each."""
    raw = RawTables(spark, raw_dir)
    load_times_df = union_all(
        raw[name].select("loaded_at")
        for name in DATASET_SCHEMAS
        if name not in REFERENCE_DATASETS
    )
    slot_counts_df = load_times_df.groupBy(
        floor_to_multiple(epoch_seconds("loaded_at"), interval).alias("slot")
    ).count()
    week_bucket = floor_to_multiple(F.col("slot"), WEEK)
    lagged_df = forward_fill(
        slot_counts_df,
        [],
        "slot",
        week_bucket,
        value="slot",
        name="previous",
        inclusive=False,
    )
    return lagged_df.select(
        from_epoch_seconds(F.col("previous")).alias("last_load"),
        from_epoch_seconds(F.col("slot")).alias("next_load"),
        F.expr(f"(slot - previous) DIV {interval:d} - 1 AS missed_loads"),
        F.col("count").alias("catch_up_rows"),
    ).filter("missed_loads > 0")
