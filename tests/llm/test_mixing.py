"""Test resampling against the Poisson distribution, and the source mix against its weights."""

import math
from collections import Counter
from itertools import accumulate, count, pairwise

import pytest
from pyspark.sql import functions as F

from gatherlake.llm.draws import uniform
from gatherlake.llm.mixing import compute_sampling_rates, resample_documents
from gatherlake.llm.sized import BROADCAST_BYTES_CONF
from tests.llm.support import assert_native_plan, add_conflicting_columns
from tests.support import create_df, settings, collect_tuples

DOCS_SCHEMA = "doc_id long, text string, source string"
RATES_SCHEMA = "source string, rate double"


def poisson_quantile(rate, probability):
    pmf = (math.exp(n * math.log(rate) - rate - math.lgamma(n + 1)) for n in count())
    return next(n for n, cdf in enumerate(accumulate(pmf)) if cdf >= probability)


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_copy_counts_match_poisson_inverse_cdf(spark, broadcast_bytes):
    rates = {"rare": 0.05, None: 1.7, "huge": 2500.0}
    sizes = {"rare": 500, None: 500, "huge": 4}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs_df = create_df(
        spark, DOCS_SCHEMA, [(n, "", source) for n, source in enumerate(sources)]
    )
    draws_df = docs_df.select(
        "doc_id", uniform(5, F.lit("count"), F.col("doc_id").cast("string"))
    )

    with settings(spark, {BROADCAST_BYTES_CONF: broadcast_bytes}):
        resampled_df = resample_documents(
            docs_df, create_df(spark, RATES_SCHEMA, rates.items()), seed=5
        )

    assert_native_plan(resampled_df)
    counts = {
        n: poisson_quantile(rates[sources[n]], draw)
        for n, draw in collect_tuples(draws_df)
    }
    assert collect_tuples(resampled_df, "doc_id", "copy_no") == [
        (n, c) for n in counts for c in range(counts[n])
    ]


def test_mix_matches_weights_and_shuffle_order_is_independent_of_partitioning(spark):
    docs_df = spark.range(24_000).selectExpr(
        "id AS doc_id",
        "element_at(array('a', 'a', 'a', 'a', 'b', 'c'), int(id % 6) + 1) AS source",
    )
    docs_df = docs_df.withColumn("text", F.expr("IF(source = 'a', 'x', 'xxxxx')"))
    rates_df = compute_sampling_rates(docs_df, {"a": 1, "b": 3, "absent": 9}, epochs=2)

    resampled_rows = resample_documents(docs_df, rates_df).collect()

    size_by_source = Counter()
    for row in resampled_rows:
        size_by_source[row.source] += len(row.text) + 1
    assert size_by_source == pytest.approx({"a": 40_000, "b": 120_000}, rel=0.03)
    assert all(a.shuffle_key <= b.shuffle_key for a, b in pairwise(resampled_rows))
    assert sum(a.doc_id == b.doc_id for a, b in pairwise(resampled_rows)) < 15
    assert (
        resample_documents(docs_df.repartition(3), rates_df).collect() == resampled_rows
    )


def test_temperature_flattens_source_distribution(spark):
    docs_df = create_df(
        spark,
        DOCS_SCHEMA,
        [(1, "x" * 89, "large"), (2, "é" * 4, None), (3, None, None)],
    )
    assert collect_tuples(compute_sampling_rates(docs_df, temperature=2)) == [
        ("large", 90, pytest.approx(0.75), pytest.approx(75 / 90)),
        (None, 10, pytest.approx(0.25), pytest.approx(2.5)),
    ]


def test_edge_case_rows_are_replicated_unchanged(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "long " * 100_000, "a"),
        (None, "nameless", "a"),
    ]
    docs_df = add_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, [*rows, rows[0], (4, "unrated", "b")])
    )

    resampled_df = resample_documents(
        docs_df, create_df(spark, RATES_SCHEMA, [("a", 12.0)])
    )

    assert sorted(resampled_df.columns) == sorted(docs_df.columns)
    assert set(collect_tuples(resampled_df, "doc_id", "text", "source", "draw")) == {
        (*r, "draw") for r in rows
    }
    assert set(
        Counter(collect_tuples(resampled_df.filter("doc_id = 1"), "copy_no")).values()
    ) == {2}


def test_empty_input_returns_no_rows_and_zero_total_weight_raises(spark):
    empty_df = create_df(spark, DOCS_SCHEMA, [])
    assert (
        collect_tuples(resample_documents(empty_df, compute_sampling_rates(empty_df)))
        == []
    )
    with pytest.raises(ValueError, match="positive weight"):
        compute_sampling_rates(create_df(spark, DOCS_SCHEMA, [(1, "x", "a")]), {"b": 1})
