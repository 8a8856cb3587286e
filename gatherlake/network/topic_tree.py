"""Resolve the topic hierarchy, which contains dangling parent references and cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherlake.operators.frames import drop_nulls, union_all
from gatherlake.operators.hierarchy import ancestors, find_roots
from gatherlake.operators.joins import skew_safe_join
from gatherlake.sources.raw import RawTables


def _resolve_parents(raw: RawTables) -> DataFrame:
    """Return each topic's minimum parent ID, or null if it is a self-reference or unknown topic."""
    declared_parents = (
        raw["topics"]
        .filter("topic_id IS NOT NULL")
        .groupBy(F.col("topic_id").alias("node"))
        .agg(F.min("main_topic_id").alias("stated"))
    )
    topic_lookup = declared_parents.selectExpr("node AS stated", "node AS parent")
    resolved = skew_safe_join(declared_parents, topic_lookup, ["stated"], "left")
    return resolved.selectExpr("node", "nullif(parent, node) AS parent")


def topic_roots(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each topic's parent, root and depth, and flag topics that are part of a cycle."""
    resolved = find_roots(_resolve_parents(RawTables(spark, raw_dir)))
    return resolved.toDF("topic_id", "parent_id", "root_id", "depth", "on_loop")


def topic_subtree_audience(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count the distinct topics, followers and groups in each topic's subtree."""
    raw = RawTables(spark, raw_dir)
    metric_sources = {
        "subtree_topics": ("topics", "topic_id"),
        "followers": ("members_topics", "member_id"),
        "group_count": ("groups_topics", "group_id"),
    }
    topic_entities = union_all(
        raw[dataset].selectExpr(
            "topic_id AS node", f"{kind} AS kind", f"{column} AS id"
        )
        for kind, (dataset, column) in enumerate(metric_sources.values())
    )
    return (
        skew_safe_join(
            drop_nulls(topic_entities), ancestors(_resolve_parents(raw)), ["node"]
        )
        .selectExpr("ancestor AS topic_id", "kind", "id")
        .distinct()
        .groupBy("topic_id")
        .agg(
            *(
                F.expr(f"count_if(kind = {kind}) AS {name}")
                for kind, name in enumerate(metric_sources)
            )
        )
    )
