"""Operations on sets stored as distinct (owner, element) rows, where set sizes may be skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatherlake.operators.frames import union_all
from gatherlake.operators.joins import skew_safe_join

SMALL_SET_THRESHOLD = 200


def compute_set_sizes(
    links: DataFrame, owner_col: str, size_col: str = "size"
) -> DataFrame:
    """Count the elements per owner."""
    return links.groupBy(owner_col).agg(F.count("*").alias(size_col))


def find_large_sets(
    links: DataFrame, owner_col: str, threshold: int
) -> DataFrame | None:
    """Return owners with over ``threshold`` elements and their ``size``, or None if none exist."""
    large_sets = compute_set_sizes(links, owner_col).filter(F.col("size") > threshold)
    return None if large_sets.isEmpty() else large_sets


def collect_small_sets(
    links: DataFrame, owner_col: str, element_col: str, large_sets: DataFrame | None
) -> DataFrame:
    """Collect a sorted ``elements`` array per owner, excluding ``large_sets`` to bound its size."""
    if large_sets is not None:
        links = skew_safe_join(links, large_sets, [owner_col], "left_anti")
    return links.groupBy(owner_col).agg(
        F.sort_array(F.collect_list(element_col)).alias("elements")
    )


def fingerprint(element_col: str) -> Column:
    """Build a 128-bit aggregate hash for testing set equality without collecting the sets."""
    return F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(salt), element_col)).alias(salt) for salt in "ab")
    )


def add_intersection_sizes(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    element_col: str,
    small_set: int = SMALL_SET_THRESHOLD,
) -> DataFrame:
    """Add ``left_size``, ``right_size`` and intersection size ``common`` to distinct owner pairs.

    The first two columns of ``pairs`` are the owner keys of ``left`` and ``right``. Small sets are
    joined as arrays. If either set is large, the smaller set's elements are semi-joined against
    the larger, so a large set is never collected or replicated for each of its pairs.
    """
    left_owner, right_owner = owner_cols = pairs.columns[:2]
    pairs_with_sets, has_large_sets = pairs, False
    for side, links, owner_col in (
        ("left", left, left_owner),
        ("right", right, right_owner),
    ):
        large_sets = find_large_sets(links, owner_col, small_set)
        sets = collect_small_sets(links, owner_col, element_col, large_sets)
        sets = sets.withColumn("size", F.size("elements").cast("long"))
        if large_sets is not None:
            sets = union_all([sets, large_sets])
            has_large_sets = True
        sets = sets.withColumnsRenamed({"elements": f"_{side}", "size": f"{side}_size"})
        pairs_with_sets = skew_safe_join(pairs_with_sets, sets, [owner_col], "left")

    result = pairs_with_sets.selectExpr(
        *pairs.columns,
        "coalesce(left_size, 0) AS left_size",
        "coalesce(right_size, 0) AS right_size",
        "coalesce(bigint(array_size(array_intersect(_left, _right))), 0) AS common",
    )
    if not has_large_sets:
        return result

    lookup_pairs = pairs_with_sets.filter("_left IS NULL OR _right IS NULL")

    def find_matches(
        condition: str,
        smaller: DataFrame,
        larger: DataFrame,
        smaller_key: str,
        larger_key: str,
    ) -> DataFrame:
        elements = skew_safe_join(
            lookup_pairs.filter(condition).select(*owner_cols), smaller, [smaller_key]
        )
        return skew_safe_join(elements, larger, [larger_key, element_col], "left_semi")

    matches = find_matches(
        "left_size <= right_size", left, right, left_owner, right_owner
    ).unionByName(
        find_matches("right_size < left_size", right, left, right_owner, left_owner)
    )
    match_counts = matches.groupBy(*owner_cols).agg(F.count("*").alias("_found"))
    return (
        result.join(match_counts, owner_cols, "left")
        .withColumn("common", F.coalesce("_found", "common"))
        .drop("_found")
    )
