"""Exact set similarity join on shared baskets, without expanding large baskets into all pairs.

For example, groups (items) share members (baskets), and topics (items) share the groups that list
them.

* Small baskets are expanded into pairs, a bounded number per input row.
* Large baskets are used only for lookups, to complete the counts of pairs found elsewhere.
* Pairs that share only large baskets are found by prefix filtering (Chaudhuri, Ganti and Kaushik,
  2006): two items that share ``n`` baskets still share one after each drops its ``n - 1`` largest.
  The largest baskets therefore generate no candidates, and the next largest generate them only
  among items that are also in larger baskets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherlake.functions.ordering import desc_nulls_last, asc_nulls_last
from gatherlake.operators.dedup import top_n_per_key
from gatherlake.operators.joins import skew_safe_join, tiled_join
from gatherlake.operators.sets import (
    SMALL_SET_THRESHOLD,
    fingerprint,
    add_intersection_sizes,
    find_large_sets,
    compute_set_sizes,
    collect_small_sets,
)
from gatherlake.scratch import materialize


def find_overlapping_pairs(
    links: DataFrame,
    item_col: str,
    basket_col: str,
    *,
    min_shared: int,
    min_similarity: float = 0.0,
    best_partners: int | None = None,
    costs: DataFrame | None = None,
    small_basket: int = SMALL_SET_THRESHOLD,
) -> DataFrame:
    """Find item pairs that meet the ``min_shared`` and ``min_similarity`` thresholds.

    Each pair ``item_a < item_b`` has ``shared``, ``size_a``, ``size_b`` and Jaccard ``similarity``.
    ``links`` must be distinct and free of nulls. It is read repeatedly, so materialize it first.

    Set ``best_partners`` if only each item's top-N most similar partners (ties broken by smallest
    ID) or only the connected components are needed. Pairs that provably affect neither may then be
    omitted, which keeps the output linear when many items share the same large baskets.
    To rank partners with equal ``shared`` by something other than size, pass ``costs`` with a
    ``cost`` for each ``item``. The lowest cost ranks first.
    """
    if min_shared < 2:
        raise ValueError(
            "min_shared must be at least 2, or every basket yields all its pairs"
        )
    links = links.selectExpr(f"{item_col} AS item", f"{basket_col} AS basket")
    sizes = compute_set_sizes(links, "item")
    large_baskets = find_large_sets(links, "basket", small_basket)

    pairs = (
        collect_small_sets(links, "basket", "item", large_baskets)
        .selectExpr("elements", "posexplode(elements) AS (position, item_a)")
        .selectExpr(
            "item_a", "explode(slice(elements, position + 2, size(elements))) AS item_b"
        )
        .withColumn("shared", F.lit(1))
    )
    if large_baskets is None:
        pairs = _sum_shared_counts(pairs)
    else:
        large_basket_links = materialize(
            skew_safe_join(links, large_baskets, ["basket"]), "large-baskets"
        )
        default_costs = sizes.withColumn("cost", F.col("size"))
        item_stats = default_costs if costs is None else sizes.join(costs, "item")
        candidates = _generate_candidate_pairs(
            large_basket_links, item_stats, min_shared, min_similarity, best_partners
        )
        pairs = add_intersection_sizes(
            _sum_shared_counts(
                pairs.unionByName(candidates.withColumn("shared", F.lit(0)))
            ),
            large_basket_links.selectExpr("item AS item_a", "basket"),
            large_basket_links.selectExpr("item AS item_b", "basket"),
            "basket",
        ).selectExpr("item_a", "item_b", "shared + common AS shared")

    pairs = pairs.filter(F.col("shared") >= min_shared)
    for side in "ab":
        side_sizes = sizes.selectExpr(f"item AS item_{side}", f"size AS size_{side}")
        pairs = skew_safe_join(pairs, side_sizes, [f"item_{side}"])
    pairs = pairs.selectExpr("*", "shared / (size_a + size_b - shared) AS similarity")
    return pairs.filter(F.col("similarity") >= min_similarity)


def _sum_shared_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.sum("shared").alias("shared"))


def _generate_candidate_pairs(
    large_basket_links: DataFrame,
    item_stats: DataFrame,
    min_shared: int,
    min_similarity: float,
    best_partners: int | None,
) -> DataFrame:
    """Return a superset of the pairs that qualify through large baskets alone."""
    eligible = (
        large_basket_links.groupBy("item")
        .agg(F.count("*").alias("large"), fingerprint("basket").alias("profile"))
        .join(item_stats, "item")
        .filter(F.col("large") >= min_shared)
        .filter(F.col("large") / F.col("size") >= min_similarity)
    )
    eligible_links = skew_safe_join(
        large_basket_links, eligible.selectExpr("item", "size AS own"), ["item"]
    )
    largest = top_n_per_key(
        eligible_links,
        ["item"],
        desc_nulls_last("size", "basket"),
        min_shared - 1,
        "rank",
    )
    prefixes = eligible_links.join(largest, ["item", "basket"], "left_anti").select(
        "item", "basket", "own"
    )
    if best_partners is None:
        prefixes = prefixes.withColumn("leads", F.lit(True))
    else:
        # Among items in the same large baskets, the lowest-cost ones are any item's best partners.
        order_by = asc_nulls_last("cost", "item")
        top_items = top_n_per_key(
            eligible, ["profile"], order_by, best_partners + 1, "rank"
        )
        ranked = skew_safe_join(prefixes, top_items, ["item"], "left")
        prefixes = ranked.selectExpr(
            "item", "basket", "own", "rank IS NOT NULL AS leads"
        )
    prefixes = materialize(prefixes, "prefixes")
    partners = prefixes.filter("leads").selectExpr(
        "item AS partner", "basket", "own AS other"
    )
    return (
        tiled_join(prefixes, partners, "basket")
        .filter("item < partner OR NOT leads")
        .filter(F.least("own", "other") / F.greatest("own", "other") >= min_similarity)
        .selectExpr(
            "least(item, partner) AS item_a", "greatest(item, partner) AS item_b"
        )
    )
