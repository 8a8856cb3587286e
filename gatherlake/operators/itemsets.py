"""Level-wise frequent itemset mining, extending frequent itemsets one item at a time.

Spark's ``FPGrowth`` is not used because its trees are as deep as the largest basket, and it
traverses and serializes them recursively.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherlake.operators.frames import spread, union_all
from gatherlake.operators.joins import skew_safe_join
from gatherlake.operators.sets import compute_set_sizes
from gatherlake.scratch import IterationState, new_scratch_path, write_with_metrics


def frequent_itemsets(
    links: DataFrame, item_col: str, basket_col: str, min_baskets: int
) -> DataFrame:
    """Find all itemsets of two or more items that occur in at least ``min_baskets`` baskets.

    Each result row has a sorted ``items`` array and its support count, ``baskets``.

    ``links`` must be distinct and free of nulls. Infrequent items are dropped before baskets are
    collected into arrays. At most ``len(links) / min_baskets`` items remain, so if the threshold
    is a fraction of all baskets, even the largest basket stays bounded as the data grows.
    """
    spark = links.sparkSession
    is_frequent = F.col("baskets") >= min_baskets
    frequent_items = compute_set_sizes(links, item_col, "baskets").filter(is_frequent)
    prefixes = (
        skew_safe_join(links, frequent_items, [item_col], "left_semi")
        .groupBy(F.col(basket_col).alias("basket"))
        .agg(F.sort_array(F.collect_list(item_col)).alias("rest"))
        .selectExpr("basket", "slice(rest, 1, 0) AS items", "rest")
    )
    state = IterationState(spark, "holdings")
    levels = []
    while True:
        # Each prefix of a basket gets its own row, so a large basket is distributed across tasks.
        prefixes, _ = state.advance(
            spread(_extend_itemsets(prefixes), "basket", "items")
        )
        candidates = prefixes.selectExpr("items", "explode(rest) AS next").groupBy(
            "items", "next"
        )
        frequent = candidates.agg(F.count("*").alias("baskets")).filter(is_frequent)
        frequent, metrics = write_with_metrics(
            frequent, new_scratch_path(spark, "itemsets"), sets=F.count("*")
        )
        levels.append(
            frequent.selectExpr("concat(items, array(next)) AS items", "baskets")
        )
        if metrics["sets"] < 2:
            return union_all(levels)
        # Apriori pruning: only frequent extensions of this itemset can extend its supersets.
        extensions = frequent.groupBy("items").agg(
            F.collect_list("next").alias("usable")
        )
        prefixes = skew_safe_join(
            prefixes.filter("size(rest) > 1"), extensions, ["items"]
        ).selectExpr("basket", "items", "array_intersect(rest, usable) AS rest")


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Extend ``items`` with each item in ``rest``, keeping rows that can be extended further."""
    extended = prefixes.selectExpr(
        "*", "posexplode(rest) AS (position, next)"
    ).selectExpr(
        "basket",
        "concat(items, array(next)) AS items",
        "slice(rest, position + 2, size(rest)) AS rest",
    )
    return extended.filter("size(rest) > 0")
