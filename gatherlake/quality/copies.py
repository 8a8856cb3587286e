"""Validate denormalized values and declared counts against the tables they describe."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherlake.entities import (
    get_current_groups,
    get_current_venues,
    followed_topics,
    get_topic_names,
)
from gatherlake.operators.frames import union_all
from gatherlake.operators.joins import skew_safe_join
from gatherlake.operators.sets import compute_set_sizes
from gatherlake.sources.raw import RawTables


def stale_copies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count raw rows with a stale denormalized group, venue or topic name.

    Only rows that have a non-null name and reference a known group, venue or topic are compared.
    The marts look up current names instead of using these columns.
    """
    raw = RawTables(spark, raw_dir)

    def count_stale_names(dataset: str, lookup_df: DataFrame) -> DataFrame:
        join_key, name_col = lookup_df.columns
        name_counts_df = (
            raw[dataset].groupBy(join_key, F.col(name_col).alias("copy")).count()
        )
        return skew_safe_join(
            name_counts_df.filter("copy IS NOT NULL"), lookup_df, [join_key]
        ).selectExpr(
            f"'{dataset}_raw.{name_col}' AS copied_column",
            "coalesce(sum(count), 0) AS compared_rows",
            f"coalesce(sum(count) FILTER (WHERE copy IS DISTINCT FROM {name_col}), 0) AS stale_rows",
        )

    return union_all(
        [
            count_stale_names("events", get_current_groups(raw, "group_name")),
            count_stale_names("events", get_current_venues(raw, "venue_name")),
            count_stale_names("groups_topics", get_topic_names(raw)),
            count_stale_names("members_topics", get_topic_names(raw)),
        ]
    )


def topic_follower_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare each topic's maximum declared follower count with its loaded member-topic links."""
    raw = RawTables(spark, raw_dir)
    topics_df = raw["topics"].filter("topic_id IS NOT NULL")
    return (
        topics_df.groupBy("topic_id")
        .agg(F.max("members").alias("declared"))
        .join(
            compute_set_sizes(followed_topics(raw), "topic_id", "counted"),
            "topic_id",
            "left",
        )
        .fillna(0, ["counted"])
        .selectExpr("*", "IF(declared > 0, counted / declared, NULL) AS coverage")
    )
