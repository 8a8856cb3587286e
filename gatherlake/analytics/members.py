"""Reports on member activity, profiles and retention."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatherlake.entities import (
    MEMBERSHIP_KEY,
    get_distinct_ids,
    get_membership_intervals,
)
from gatherlake.functions.numbers import coalesce_false, coalesce_zero
from gatherlake.functions.ordering import latest_membership_order, asc_nulls_last
from gatherlake.functions.text import trimmed_length, upper_trimmed
from gatherlake.functions.times import month_index, month_start
from gatherlake.operators.dedup import keep_first_per_key
from gatherlake.operators.frames import drop_nulls
from gatherlake.operators.joins import skew_safe_join
from gatherlake.scratch import materialize
from gatherlake.sources.raw import RawTables

BIO_LENGTH_BUCKETS = (0, 1, 50, 100, 200, 1000)


def city_activity_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rank cities by the number of active members in known groups; ties share a rank."""
    raw = RawTables(spark, raw_dir)
    members = raw["members"].select(
        *MEMBERSHIP_KEY,
        upper_trimmed("city").alias("city_name"),
        coalesce_false(F.col("member_status") == "active").alias("active"),
        "joined",
        "loaded_at",
    )
    order = latest_membership_order() + asc_nulls_last("city_name", "active")
    latest_memberships = keep_first_per_key(
        drop_nulls(members, *MEMBERSHIP_KEY), MEMBERSHIP_KEY, order
    )
    known_groups = get_distinct_ids(raw, "groups", "group_id")
    city_stats = (
        skew_safe_join(latest_memberships, known_groups, ["group_id"], "left_semi")
        .groupBy("city_name", "member_id")
        .agg(F.expr("count(*) AS groups"), F.expr("count_if(active) AS active_groups"))
        .groupBy("city_name")
        .agg(
            F.expr("sum(groups) AS memberships"),
            F.expr("sum(active_groups) AS active_memberships"),
            F.expr("count(*) AS members"),
            F.expr("count_if(active_groups > 0) AS active_members"),
        )
    )
    city_stats = materialize(city_stats, "cities")
    # Rank distinct counts rather than cities to keep the unpartitioned window small: counts that
    # sum to n have at most sqrt(2n) distinct values.
    window = Window.orderBy(F.desc("active_members")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = (
        (coalesce_zero(F.sum("count").over(window)) + 1)
        .cast("int")
        .alias("activity_rank")
    )
    ranks = city_stats.groupBy("active_members").count().select("active_members", rank)
    return skew_safe_join(city_stats, ranks, ["active_members"])


def bio_length_vs_groups(
    spark: SparkSession, raw_dir: str, *, buckets: Sequence[int] = BIO_LENGTH_BUCKETS
) -> DataFrame:
    """Summarize the number of groups per member by bio length bucket."""
    member_stats = (
        RawTables(spark, raw_dir)["members"]
        .filter("member_id IS NOT NULL")
        .groupBy("member_id")
        .agg(
            F.max(trimmed_length("bio")).alias("length"),
            F.count_distinct("group_id").alias("groups"),
        )
    )
    bucket = F.greatest(
        F.lit(0), *(F.when(F.col("length") >= start, start) for start in buckets)
    )
    # The exact median is cheap: it keeps one counter per distinct group count, and there are few.
    return member_stats.groupBy(bucket.alias("band_from")).agg(
        F.count("*").alias("members"),
        F.avg("groups").alias("mean_groups"),
        F.median("groups").alias("median_groups"),
        F.max("groups").alias("max_groups"),
    )


def cohort_retention(
    spark: SparkSession, raw_dir: str, *, months: int = 12
) -> DataFrame:
    """Compute monthly membership cohort retention from last visits, for up to ``months`` months."""
    lifetime = month_index("last_visit") - month_index("started")
    lifetimes = get_membership_intervals(RawTables(spark, raw_dir)).select(
        month_start("started").alias("cohort_month"),
        F.greatest(lifetime, F.lit(0)).alias("lifetime"),
    )
    retained_counts_sql = ", ".join(
        f"count_if(lifetime >= {month})" for month in range(months + 1)
    )
    return (
        lifetimes.groupBy("cohort_month")
        .agg(F.expr(f"array({retained_counts_sql}) AS survivors"))
        .selectExpr("*", "posexplode(survivors) AS (months_after, retained)")
        .selectExpr(
            "cohort_month",
            "months_after",
            "survivors[0] AS cohort_size",
            "retained",
            "retained / survivors[0] AS retention",
        )
    )
