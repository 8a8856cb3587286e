"""Tests for deduplication, sampling, schema conformance, upserts and Bloom filters."""

import math
from collections import Counter
from datetime import datetime
from decimal import Decimal

import hypothesis
import pytest
from hypothesis import strategies as st

from gatherlake.operators.conform import conform_to_schema
from gatherlake.operators.key_filter import (
    MIN_BYTES_CONF,
    KeyBloomFilter,
    anti_join_keys,
)
from gatherlake.operators.sampling import sample_by_key
from gatherlake.operators.upsert import upsert
from gatherlake.quality.raw_tables import dedup_venues, sample_memberships
from gatherlake.sources.schemas import LONG, RATING, build_schema
from gatherlake.trace.rows import sampled_groups, staged_groups
from gatherlake.trace.storage import newest_event_versions
from tests.support import (
    create_df,
    get_physical_plan,
    run_sql,
    settings,
    collect_tuples,
)

BEFORE = datetime(2026, 1, 1)
NOW = datetime(2026, 1, 2)
SOURCE_SCHEMA = "id long, updated long, frozen long"
TARGET_SCHEMA = f"{SOURCE_SCHEMA}, processed_at timestamp_ntz"

values = st.none() | st.integers(0, 2)
tables = st.dictionaries(st.integers(0, 8), st.tuples(values, values))


@hypothesis.settings(max_examples=8, deadline=None, derandomize=True, database=None)
@hypothesis.given(stored=tables, batch=tables)
def test_upsert_preserves_insert_only_columns_and_is_idempotent(spark, stored, batch):
    target = create_df(
        spark, TARGET_SCHEMA, [(key, *row, BEFORE) for key, row in stored.items()]
    )
    source = create_df(
        spark,
        SOURCE_SCHEMA,
        [(key, *row) for key, row in batch.items()] + [(None, 1, 1)] * 2,
    )
    expected = {key: (key, *row, BEFORE) for key, row in stored.items()}
    for key, row in batch.items():
        expected[key] = (key, row[0], stored.get(key, row)[1], NOW)

    merged_once = upsert(target, source, ["id"], ["updated"], NOW)
    merged_twice = upsert(merged_once, source, ["id"], ["updated"], NOW)

    assert (
        collect_tuples(merged_once)
        == collect_tuples(merged_twice)
        == [expected[key] for key in sorted(expected)]
    )


def test_upsert_raises_on_duplicate_source_keys(spark):
    source = create_df(spark, SOURCE_SCHEMA, [(1, 1, 1), (1, 2, 2)])
    with pytest.raises(Exception, match="Duplicate source key"):
        upsert(create_df(spark, TARGET_SCHEMA, []), source, ["id"], [], NOW).collect()


def test_conform_to_schema_rounds_values_and_reports_overflow(spark):
    df = create_df(
        spark,
        "minutes double, rating double",
        [(1.5, 9.994), (-2.5, None), (1.0, 10.0)],
    )
    assert collect_tuples(
        conform_to_schema(df, build_schema(minutes=LONG, rating=RATING))
    ) == [
        (-3, None, None),
        (1, None, "rating=10.0"),
        (2, Decimal("9.99"), None),
    ]


def test_sampling_depends_only_on_key_and_seed(spark):
    df = spark.range(20_000)
    sample = set(collect_tuples(sample_by_key(df, ["id"], 10, seed=1)))
    reseeded_sample = set(collect_tuples(sample_by_key(df, ["id"], 10, seed=2)))

    assert (
        set(
            collect_tuples(
                sample_by_key(df.union(df).repartition(5), ["id"], 10, seed=1)
            )
        )
        == sample
    )
    assert len(sample) == pytest.approx(2000, abs=200)
    assert len(sample & reseeded_sample) == pytest.approx(200, abs=70)
    assert [sample_by_key(df, ["id"], percent, 1).count() for percent in (0, 100)] == [
        0,
        20_000,
    ]


def test_duplicate_rows_do_not_bias_membership_sampling(spark, sample_dir):
    sql = """SELECT member_id, group_id, count(*) FROM members_raw
             WHERE member_id IS NOT NULL AND group_id IS NOT NULL GROUP BY ALL"""
    population = set(run_sql(sql, sample_dir)[1])
    largest_group_id = Counter(group_id for _, group_id, _ in population).most_common(
        1
    )[0][0]

    sample = set(collect_tuples(sample_memberships(spark, sample_dir)))

    assert sample <= population
    duplicated = {membership for membership in population if membership[2] > 1}
    in_largest_group = {
        membership for membership in population if membership[1] == largest_group_id
    }
    for subset in (population, duplicated, in_largest_group):
        assert abs(len(sample & subset) - len(subset) / 10) <= 1 + 1.5 * math.sqrt(
            len(subset)
        )


def test_sampled_groups_are_a_subset_of_staged_rows(spark, sample_dir):
    staged = set(collect_tuples(staged_groups(spark, sample_dir)))
    sample = set(collect_tuples(sampled_groups(spark, sample_dir)))
    assert sample <= staged and 0.1 < len(sample) / len(staged) < 0.3


def test_dedup_venues_keeps_one_source_row_per_venue(spark, awkward_dir):
    raw_rows = run_sql("FROM venues_raw", awkward_dir)[1]
    deduped_rows = collect_tuples(dedup_venues(spark, awkward_dir))

    assert Counter({row[0]: row[-1] for row in deduped_rows}) == Counter(
        row[0] for row in raw_rows
    )
    assert len(deduped_rows) == len({row[0] for row in raw_rows})
    assert {repr(row[:-1]) for row in deduped_rows} <= set(map(repr, raw_rows))


def test_event_versions_sort_descending_with_nulls_first(spark, awkward_dir):
    versions = newest_event_versions(spark, awkward_dir).collect()
    timestamps = [version.updated or datetime.max for version in versions]
    assert (
        timestamps == sorted(timestamps, reverse=True) and timestamps[0] == datetime.max
    )


@pytest.mark.parametrize(("words", "most_others"), [(4, 20_000), (1000, 100)])
def test_bloom_filter_has_no_false_negatives(spark, words, most_others):
    bloom_filter = KeyBloomFilter(spark.range(-500, 500), ["id"], words)
    matched_keys = {
        key
        for (key,) in collect_tuples(bloom_filter.passed(spark.range(-10_000, 10_000)))
    }
    assert matched_keys >= set(range(-500, 500))
    assert len(matched_keys) - 1000 <= most_others
    assert bloom_filter.stopped(spark.range(-10_000, 10_000)).count() == 20_000 - len(
        matched_keys
    )


@pytest.mark.parametrize("min_bytes", ["0", "1000000"])
def test_anti_join_is_exact_with_or_without_bloom_filter(spark, min_bytes):
    with settings(spark, {MIN_BYTES_CONF: min_bytes}):
        unmatched_df = anti_join_keys(spark.range(1000), spark.range(100), ["id"])
    assert collect_tuples(unmatched_df) == [(key,) for key in range(100, 1000)]
    assert ("bit_or" in get_physical_plan(unmatched_df)) == (min_bytes == "0")


def test_bloom_filter_broadcasts_far_fewer_rows_than_keys(spark):
    bloom_filter = KeyBloomFilter(
        spark.range(600_000).selectExpr("id DIV 3 AS id"), ["id"]
    )
    assert bloom_filter._table.count() <= 200_000 / 6
    assert bloom_filter.stopped(spark.range(200_000)).isEmpty()
    assert bloom_filter.passed(spark.range(-100_000, 0)).count() <= 5000
