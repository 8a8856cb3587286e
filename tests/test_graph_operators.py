"""Compare overlap, component and hierarchy operators with brute force on every code path."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from gatherlake.operators.components import connected_components
from gatherlake.operators.hierarchy import ancestors, find_roots
from gatherlake.operators.itemsets import frequent_itemsets
from gatherlake.operators.joins import tiled_join
from gatherlake.operators.overlaps import find_overlapping_pairs
from gatherlake.operators.sets import add_intersection_sizes
from tests.support import (
    reference_connected_components,
    create_df,
    settings,
    collect_tuples,
)


def generate_skewed_sets(seed):
    """Randomly assign 40 items to a few large baskets and many small ones."""
    rng = random.Random(seed)
    probabilities = [0.9, 0.7, 0.5, 0.4] + [0.08] * 25
    return {
        item: {
            basket for basket, prob in enumerate(probabilities) if rng.random() < prob
        }
        for item in range(40)
    }


def links(spark, sets, item_col="item"):
    rows = [(item, basket) for item, baskets in sets.items() for basket in baskets]
    return create_df(spark, f"{item_col} long, basket long", rows)


def brute_force_overlaps(sets, min_shared, min_similarity):
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= min_shared
    ]
    return [pair for pair in pairs if pair[3] >= min_similarity]


def collect_overlaps(spark, sets, **options):
    pairs_df = find_overlapping_pairs(
        links(spark, sets), "item", "basket", small_basket=6, **options
    )
    return collect_tuples(pairs_df, "item_a", "item_b", "shared", "similarity")


@pytest.mark.parametrize(("min_shared", "min_similarity"), [(2, 0.0), (3, 0.5)])
def test_overlaps_are_exact_despite_large_baskets(spark, min_shared, min_similarity):
    sets = generate_skewed_sets(seed=min_shared)
    result = collect_overlaps(
        spark, sets, min_shared=min_shared, min_similarity=min_similarity
    )
    assert result == brute_force_overlaps(sets, min_shared, min_similarity)


def test_pruned_overlaps_preserve_top_neighbours_and_connected_components(spark):
    def get_top_two_neighbours(pairs):
        neighbours = defaultdict(list)
        for a, b, _, similarity in pairs:
            neighbours[a].append((-similarity, b))
            neighbours[b].append((-similarity, a))
        return {item: sorted(candidates)[:2] for item, candidates in neighbours.items()}

    sets = generate_skewed_sets(seed=5)
    all_pairs = brute_force_overlaps(sets, 2, 0.3)

    pruned = collect_overlaps(
        spark, sets, min_shared=2, min_similarity=0.3, best_partners=2
    )

    assert set(pruned) < set(all_pairs)
    assert get_top_two_neighbours(pruned) == get_top_two_neighbours(all_pairs)
    assert reference_connected_components(
        p[:2] for p in pruned
    ) == reference_connected_components(p[:2] for p in all_pairs)


def test_basket_containing_every_item_is_not_expanded_into_pairs(spark):
    items_df = spark.range(100_000)
    links_df = items_df.selectExpr(
        "id AS item", "explode(array(-1, id DIV 2)) AS basket"
    )
    assert (
        find_overlapping_pairs(links_df, "item", "basket", min_shared=2).count()
        == 50_000
    )


def test_intersection_sizes_are_exact_for_small_and_large_sets(spark):
    left = generate_skewed_sets(seed=1)
    right = generate_skewed_sets(seed=2)
    pairs = [(a, b) for a in range(0, 44, 3) for b in range(0, 44, 2)]
    result = add_intersection_sizes(
        create_df(spark, "a long, b long", pairs),
        links(spark, left, "a"),
        links(spark, right, "b"),
        "basket",
        small_set=4,
    )
    sets = [(a, b, left.get(a, set()), right.get(b, set())) for a, b in pairs]
    assert collect_tuples(result) == [
        (a, b, len(x), len(y), len(x & y)) for a, b, x, y in sets
    ]


def test_tiled_join_matches_plain_join(spark):
    left_df = spark.range(30).selectExpr("id AS a", "nullif(least(id, 3), 0) AS k")
    right_df = spark.range(20).selectExpr("id AS b", "id % 2 + 2 AS k")
    result = tiled_join(left_df, right_df, "k", tile_rows=4)
    assert collect_tuples(result, "k", "a", "b") == collect_tuples(
        left_df.join(right_df, "k")
    )


def test_connected_components_merge_long_chains_across_partitions(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(-(2**40), 2**40), 150)
    edges = [*zip(nodes[:99], nodes[1:100]), (nodes[100], nodes[100])]
    edges += [(nodes[101], node) for node in nodes[102:]] * 2
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = collect_tuples(
            connected_components(create_df(spark, "a long, b long", edges))
        )
    assert result == sorted(reference_connected_components(edges).items())


# A 70-node chain under root 0, a three-node cycle, and a two-node path leading into the cycle.
PARENTS = {
    0: None,
    **{n: n - 1 for n in range(1, 71)},
    80: 81,
    81: 82,
    82: 80,
    83: 82,
    84: 83,
}


def test_find_roots_handles_any_depth_and_flags_cycles(spark):
    result = find_roots(create_df(spark, "node long, parent long", PARENTS.items()))
    assert collect_tuples(result, "node", "root", "depth", "on_loop") == [
        (node, 0, node, False) if node < 80 else (node, None, None, node <= 82)
        for node in PARENTS
    ]


def test_ancestors_include_self_and_all_cycle_nodes(spark):
    expected = set()
    for node in PARENTS:
        ancestor = node
        while ancestor is not None and (node, ancestor) not in expected:
            expected.add((node, ancestor))
            ancestor = PARENTS[ancestor]
    result = ancestors(create_df(spark, "node long, parent long", PARENTS.items()))
    assert collect_tuples(result) == sorted(expected)


def test_frequent_itemsets_are_exact_with_multiple_large_baskets(spark):
    itemsets = [(1, 2, 3, 4), (3, 4, 5), (7, 599)]
    baskets = (
        [range(600)] * 3
        + [(item,) for item in range(600)] * 2
        + itemsets * 2
        + [(8, 9)]
    )
    rows = [(item, basket) for basket, items in enumerate(baskets) for item in items]

    result = frequent_itemsets(
        create_df(spark, "item long, basket long", rows), "item", "basket", 5
    )

    subsets = {
        s
        for itemset in itemsets
        for size in (2, 3, 4)
        for s in combinations(itemset, size)
    }
    expected = [
        (list(s), sum(set(s) <= set(basket) for basket in baskets)) for s in subsets
    ]
    assert collect_tuples(result) == sorted(expected)
