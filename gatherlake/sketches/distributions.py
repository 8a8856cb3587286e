"""Approximate quantiles and heavy hitters, using sketches built map-side before the shuffle."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherlake.entities import MEMBERSHIP_KEY
from gatherlake.functions.times import days_until
from gatherlake.operators.frames import drop_nulls, union_all
from gatherlake.periods import AS_OF
from gatherlake.sources.raw import RawTables

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

JOIN_KEYS = {
    "members": ("group_id", "member_id"),
    "events": ("group_id", "venue_id"),
    "members_topics": ("topic_id",),
}


def approx_tenure_quantiles(
    spark: SparkSession, raw_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate p50, p90 and p99 tenure per group, in days since each member last joined."""
    tenures_df = (
        drop_nulls(RawTables(spark, raw_dir)["members"], *MEMBERSHIP_KEY, "joined")
        .groupBy(*MEMBERSHIP_KEY)
        .agg(F.min(days_until("joined", as_of)).alias("days"))
    )
    quantiles = F.percentile_approx("days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        tenures_df.groupBy("group_id")
        .agg(F.count("*").alias("memberships"), quantiles.alias("days"))
        .selectExpr(
            "group_id",
            "memberships",
            "days[0] AS p50_days",
            "days[1] AS p90_days",
            "days[2] AS p99_days",
        )
    )


def approx_hot_keys(
    spark: SparkSession, raw_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Detect skewed join keys: values that make up at least ``share`` of a column's non-null rows.

    Each column uses one frequent-items sketch with an error of at most ``share / 8``. A threshold
    of ``0.75 * share`` therefore keeps every value reaching ``share`` and none below ``share / 2``.
    """
    raw = RawTables(spark, raw_dir)
    top_k = round(2 / share)
    max_items_tracked = round(30 / share)

    def compute_top_keys(dataset: str) -> DataFrame:
        structs = ", ".join(
            f"struct('{dataset}_raw.{key}' AS key_column, count({key}) AS filled_rows,"
            f" approx_top_k({key}, {top_k}, {max_items_tracked}) AS leaders)"
            for key in JOIN_KEYS[dataset]
        )
        return (
            raw[dataset]
            .agg(F.expr(f"array({structs}) AS columns"))
            .select(F.inline("columns"))
        )

    return (
        union_all(map(compute_top_keys, JOIN_KEYS))
        .selectExpr(
            "key_column",
            "filled_rows",
            "inline(leaders) AS (key_value, estimated_rows)",
        )
        .filter(
            f"key_value IS NOT NULL AND estimated_rows >= filled_rows * {0.75 * share}D"
        )
        .select("key_column", "key_value", "filled_rows", "estimated_rows")
    )
