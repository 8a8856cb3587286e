"""Reports on the topics that members follow, the topics that groups list, and their overlap."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherlake.entities import (
    followed_topics,
    get_latest_loaded,
    listed_topics,
    memberships,
)
from gatherlake.functions.ordering import desc_nulls_last, asc_nulls_last
from gatherlake.functions.text import upper_trimmed
from gatherlake.operators.dedup import top_n_per_key
from gatherlake.operators.frames import drop_nulls, union_all
from gatherlake.operators.itemsets import frequent_itemsets
from gatherlake.operators.joins import skew_safe_join
from gatherlake.operators.overlaps import find_overlapping_pairs
from gatherlake.operators.sets import (
    fingerprint,
    add_intersection_sizes,
    find_large_sets,
)
from gatherlake.scratch import materialize
from gatherlake.sources.raw import RawTables


def membership_interest_match(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For each membership, count how many of the group's topics the member follows."""
    raw = RawTables(spark, raw_dir)
    member_topics = followed_topics(raw)
    group_topics = listed_topics(raw)
    return add_intersection_sizes(
        memberships(raw), member_topics, group_topics, "topic_id"
    ).selectExpr(
        "member_id",
        "group_id",
        "left_size AS member_topics",
        "right_size AS group_topics",
        "common AS shared_topics",
        "try_divide(common, right_size) AS match_share",
    )


def topic_reach(
    spark: SparkSession, raw_dir: str, *, few_topics: int = 50
) -> DataFrame:
    """Count the distinct members each topic reaches through its groups, and how many follow it.

    Memberships in groups with at most ``few_topics`` topics are joined to those topics directly.
    To limit join fan-out for broad groups (those with more topics), members who belong to the same
    set of broad groups are pooled, and each pool is joined once.
    """
    raw = RawTables(spark, raw_dir)
    members = memberships(raw)
    group_topics = listed_topics(raw)
    broad_groups = find_large_sets(group_topics, "group_id", few_topics)
    narrow_group_topics = (
        group_topics
        if broad_groups is None
        else skew_safe_join(group_topics, broad_groups, ["group_id"], "left_anti")
    )

    direct_reach = skew_safe_join(
        members, narrow_group_topics, ["group_id"]
    ).withColumn("reached", F.lit(1))
    member_topics = drop_nulls(
        raw["members_topics"].selectExpr("member_id", "topic_id", "1 AS followers")
    )
    reach = (
        union_all([direct_reach, member_topics])
        .groupBy("member_id", "topic_id")
        .agg(F.max("reached").alias("reached"), F.max("followers").alias("followers"))
        .withColumn("reached_followers", F.expr("reached * followers"))
    )
    if broad_groups is not None:
        broad_memberships = skew_safe_join(
            members, broad_groups, ["group_id"], "left_semi"
        )
        reach = _add_pooled_reach(reach, broad_memberships, group_topics)
    metrics = ("group_count", "reached", "followers", "reached_followers")
    return (
        union_all([reach, group_topics.selectExpr("topic_id", "1 AS group_count")])
        .groupBy("topic_id")
        .agg(*(F.expr(f"coalesce(sum({metric}), 0) AS {metric}") for metric in metrics))
    )


def _add_pooled_reach(
    reach: DataFrame, broad_memberships: DataFrame, group_topics: DataFrame
) -> DataFrame:
    """Add pool-level reach and null out the member-level reach it covers to avoid double counts."""
    member_pools = broad_memberships.groupBy("member_id").agg(
        fingerprint("group_id").alias("pool")
    )
    pools = member_pools.groupBy("pool").agg(
        F.min("member_id").alias("member_id"), F.count("*").alias("pool_size")
    )
    pool_topics = skew_safe_join(
        skew_safe_join(broad_memberships, pools, ["member_id"]),
        group_topics,
        ["group_id"],
    )
    pool_topics = pool_topics.select("pool", "topic_id", "pool_size").distinct()
    reach = skew_safe_join(reach, member_pools, ["member_id"], "left")
    member_reach = skew_safe_join(
        reach, pool_topics, ["pool", "topic_id"], "left"
    ).selectExpr(
        "topic_id",
        "IF(pool_size IS NULL, reached, NULL) AS reached",
        "followers",
        "IF(pool_size IS NULL, reached_followers, followers) AS reached_followers",
    )
    return union_all(
        [member_reach, pool_topics.selectExpr("topic_id", "pool_size AS reached")]
    )


def topic_pairs(spark: SparkSession, raw_dir: str, *, min_groups: int = 2) -> DataFrame:
    """Find topic pairs that co-occur in groups and compute their lift."""
    group_topics = materialize(
        listed_topics(RawTables(spark, raw_dir)), "listed-topics"
    )
    total_groups = group_topics.agg(F.count_distinct("group_id")).scalar()
    lift = F.expr("double(shared)") * total_groups / F.expr("double(size_a) * size_b")
    pairs = find_overlapping_pairs(
        group_topics, "topic_id", "group_id", min_shared=min_groups
    )
    return pairs.withColumn("lift", lift).selectExpr(
        "item_a AS topic_a",
        "item_b AS topic_b",
        "shared AS groups_both",
        "size_a AS groups_a",
        "size_b AS groups_b",
        "lift",
    )


def underserved_topics(
    spark: SparkSession, raw_dir: str, *, top: int = 10
) -> DataFrame:
    """Return each city's top topics by the smoothed ratio of local followers to local groups."""
    raw = RawTables(spark, raw_dir)

    def count_by_city_and_topic(
        topic_links: DataFrame, dataset: str, join_key: str, count_col: str
    ) -> DataFrame:
        entities = (
            raw[dataset]
            .withColumn("city_name", upper_trimmed("city"))
            .filter("city_name != ''")
        )
        city_topics = skew_safe_join(
            topic_links, get_latest_loaded(entities, join_key, "city_name"), [join_key]
        )
        return city_topics.groupBy("city_name", "topic_id").agg(
            F.count("*").alias(count_col)
        )

    follower_counts = count_by_city_and_topic(
        followed_topics(raw), "members", "member_id", "followers"
    )
    group_counts = count_by_city_and_topic(
        listed_topics(raw), "groups", "group_id", "group_count"
    )
    demand = (
        follower_counts.join(group_counts, ["city_name", "topic_id"], "left")
        .fillna(0, ["group_count"])
        .selectExpr("*", "followers / (group_count + 1) AS demand")
    )
    order = desc_nulls_last("demand") + asc_nulls_last("topic_id")
    return top_n_per_key(demand, ["city_name"], order, top, "topic_rank").select(
        "city_name", "topic_rank", "topic_id", "followers", "group_count", "demand"
    )


def frequent_topic_sets(
    spark: SparkSession, raw_dir: str, *, min_followers: int = 5, one_in: int = 500
) -> DataFrame:
    """Mine topic itemsets with at least ``min_followers`` followers and ``1 / one_in`` support."""
    member_topics = materialize(
        followed_topics(RawTables(spark, raw_dir)), "followed-topics"
    )
    member_count = member_topics.select("member_id").distinct().count()
    min_support_count = max(min_followers, math.ceil(member_count / one_in))
    return frequent_itemsets(
        member_topics, "topic_id", "member_id", min_support_count
    ).selectExpr(
        "array_join(CAST(items AS ARRAY<STRING>), ',') AS topic_ids",
        "size(items) AS set_size",
        "baskets AS followers",
        f"baskets / {member_count} AS support",
    )
