"""Tests for top-k vector search against a brute-force reference."""

import math
import random

import pytest

from gatherlake.llm.search import search_top_k
from tests.llm.support import add_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_tuples

INTEGER_VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(queries, corpus, k, exclude_self=False):
    hits = []
    for query_id, query in queries:
        candidates = [
            row for row in corpus if not (exclude_self and row[0] == query_id)
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return hits


@pytest.mark.parametrize(
    ("size", "asked", "options"),
    [(9000, 300, {}), (300, 100, {"block_bytes": 2000, "fan_in": 2})],
    ids=["many tiles", "many shards"],
)
def test_breaks_ties_by_smallest_id_regardless_of_partitioning(
    spark, size, asked, options
):
    rng = random.Random(1)
    corpus = [
        (n - 50, rng.choices(range(-3, 4), k=3) if n % 3 else [3] * 3)
        for n in range(size)
    ]
    queries_df = create_df(spark, INTEGER_VECTORS_SCHEMA, corpus[:asked])
    corpus_df = create_df(spark, INTEGER_VECTORS_SCHEMA, corpus[::-1])
    result_df = search_top_k(queries_df, corpus_df, 5, exclude_self=True, **options)
    assert collect_tuples(result_df) == brute_force_top_k(
        corpus[:asked], corpus, 5, exclude_self=True
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    corpus = [(1, [2**30, 0]), (2, [2**30, 1]), (3, [2**62, 0])]
    result_df = search_top_k(
        create_df(spark, INTEGER_VECTORS_SCHEMA, [(9, [2**30, 1])]),
        create_df(spark, INTEGER_VECTORS_SCHEMA, corpus),
        3,
    )
    assert collect_tuples(result_df) == [
        (9, 1, 3, 2**63 - 1),
        (9, 2, 2, 2**60 + 1),
        (9, 3, 1, 2**60),
    ]


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    valid_rows = [(1, [0.5, 2.0]), (2, [1.5]), (3, [0.0]), (4, [1.0] * 50_000)]
    invalid_rows = [
        (5, None),
        (6, [None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
        (2, [8.0]),
    ]
    input_rows = [*valid_rows[:2] * 2, (3, []), valid_rows[3], *invalid_rows]
    df = add_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<float>", input_rows)
    )

    assert_same_rows(
        collect_tuples(search_top_k(df, df, 9)),
        brute_force_top_k(valid_rows, valid_rows, 9),
    )
    assert (
        collect_tuples(search_top_k(df, df.limit(0), 9))
        == collect_tuples(search_top_k(df.limit(0), df, 9))
        == []
    )
