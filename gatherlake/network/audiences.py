"""Membership overlap between groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherlake.entities import materialize_memberships
from gatherlake.functions.ordering import desc_nulls_last, asc_nulls_last
from gatherlake.operators.components import connected_components
from gatherlake.operators.dedup import top_n_per_key
from gatherlake.operators.joins import skew_safe_join
from gatherlake.operators.overlaps import find_overlapping_pairs
from gatherlake.operators.sets import compute_set_sizes
from gatherlake.sources.raw import RawTables


def find_similar_groups(memberships: DataFrame, top: int, min_shared: int) -> DataFrame:
    """Return the ``top`` most similar groups for each group, ranked by membership overlap."""
    pairs = find_overlapping_pairs(
        memberships, "group_id", "member_id", min_shared=min_shared, best_partners=top
    )
    directed_pairs = pairs.selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (group_id, other_group_id)",
        "shared AS shared_members",
        "similarity",
    )
    order = desc_nulls_last("similarity") + asc_nulls_last("other_group_id")
    return top_n_per_key(
        directed_pairs, ["group_id"], order, top, "overlap_rank"
    ).select(
        "group_id", "overlap_rank", "other_group_id", "shared_members", "similarity"
    )


def group_overlap(
    spark: SparkSession, raw_dir: str, *, top: int = 5, min_shared: int = 2
) -> DataFrame:
    """For each group, return the groups with the highest membership overlap."""
    return find_similar_groups(
        materialize_memberships(RawTables(spark, raw_dir)), top, min_shared
    )


def near_duplicate_groups(
    spark: SparkSession,
    raw_dir: str,
    *,
    min_shared: int = 3,
    min_similarity: float = 0.5
) -> DataFrame:
    """Return all pairs of groups with mostly the same members, as merge candidates."""
    memberships = materialize_memberships(RawTables(spark, raw_dir))
    pairs = find_overlapping_pairs(
        memberships,
        "group_id",
        "member_id",
        min_shared=min_shared,
        min_similarity=min_similarity,
    )
    return pairs.selectExpr(
        "item_a AS group_a",
        "item_b AS group_b",
        "shared AS shared_members",
        "similarity",
    )


def group_families(
    spark: SparkSession,
    raw_dir: str,
    *,
    min_shared: int = 3,
    min_similarity: float = 0.25
) -> DataFrame:
    """Return each group's family (connected component of the overlap graph) and the family's size."""
    memberships = materialize_memberships(RawTables(spark, raw_dir))
    edges = find_overlapping_pairs(
        memberships,
        "group_id",
        "member_id",
        min_shared=min_shared,
        min_similarity=min_similarity,
        best_partners=1,
    )
    components = connected_components(edges.select("item_a", "item_b")).toDF(
        "group_id", "family_id"
    )
    by_family = skew_safe_join(memberships, components, ["group_id"]).groupBy(
        "family_id"
    )
    family_sizes = by_family.agg(F.count_distinct("member_id").alias("people")).join(
        compute_set_sizes(components, "family_id", "groups"), "family_id"
    )
    components_with_sizes = skew_safe_join(components, family_sizes, ["family_id"])
    return (
        compute_set_sizes(memberships, "group_id")
        .join(components_with_sizes, "group_id", "left")
        .selectExpr(
            "group_id",
            "coalesce(family_id, group_id) AS family_id",
            "coalesce(groups, 1) AS family_groups",
            "coalesce(people, size) AS family_members",
        )
    )
