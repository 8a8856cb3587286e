"""Tests for hierarchical hash sharding: key distribution, rebalancing and slot assignment."""

import math
from collections import Counter
from dataclasses import replace

import pytest

from gatherlake.llm.sharding import (
    Shard,
    assign_shards,
    shard_for_key,
    build_uniform_layout,
    write_shards,
)
from gatherlake.llm.sized import BROADCAST_BYTES_CONF
from tests.llm.support import assert_native_plan, documents, add_conflicting_columns
from tests.support import settings, collect_tuples

NUM_KEYS = 40_000


def count_shard_assignments(spark, *layouts):
    assignments_df = spark.range(NUM_KEYS).select(
        *(shard_for_key("id", layout) for layout in layouts)
    )
    return Counter(collect_tuples(assignments_df))


def is_within_tolerance(count, probability):
    return abs(count - NUM_KEYS * probability) <= 5 * math.sqrt(
        NUM_KEYS * probability * (1 - probability)
    )


def test_key_distribution_is_proportional_to_shard_weights(spark):
    layout = [
        replace(shard, weight=shard.number % 5) for shard in build_uniform_layout(13)
    ]
    counts = count_shard_assignments(spark, layout)
    total_weight = sum(shard.weight for shard in layout)
    assert all(
        is_within_tolerance(counts[shard.number,], shard.weight / total_weight)
        for shard in layout
    )


def test_adding_shard_in_new_region_moves_keys_only_to_that_shard(spark):
    moves = count_shard_assignments(
        spark, build_uniform_layout(16), build_uniform_layout(17)
    )
    assert {after for before, after in moves if before != after} == {16}
    assert is_within_tolerance(
        sum(count for (_, after), count in moves.items() if after == 16), 1 / 17
    )


def test_keys_move_only_within_reweighted_subtree(spark):
    layout = build_uniform_layout(16)
    reweighted = [
        replace(s, weight={4: 0.5, 5: 1.5}.get(s.number, 1)) for s in reversed(layout)
    ]
    moves = {
        pair
        for pair in count_shard_assignments(spark, layout, reweighted)
        if pair[0] != pair[1]
    }
    assert moves == {(4, 5), (4, 6), (4, 7), (6, 5), (7, 5)}


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_slots_are_contiguous_and_all_rows_are_written(
    spark, tmp_path, broadcast_bytes
):
    rows = [(n, "same") for n in range(3000)] + [(7, "again")] * 1000
    rows += [
        (3000, None),
        (3001, ""),
        (3002, "long " * 200_000),
        (None, "a"),
        (None, "b"),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    with settings(spark, {BROADCAST_BYTES_CONF: broadcast_bytes}):
        sharded_df = assign_shards(docs_df, build_uniform_layout(3))
    assert_native_plan(sharded_df)

    write_shards(sharded_df, str(tmp_path / "shards"))

    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_tuples(written_df, "doc_id", "text", "run") == collect_tuples(
        docs_df, "doc_id", "text", "run"
    )
    shard_sizes = Counter(shard for (shard,) in collect_tuples(written_df, "shard"))
    assert collect_tuples(written_df, "shard", "slot") == [
        (s, n) for s in range(3) for n in range(shard_sizes[s])
    ]
    assert written_df.filter(
        written_df["shard"] != shard_for_key("doc_id", build_uniform_layout(3))
    ).isEmpty()


def test_sharding_by_text_colocates_duplicates(spark):
    docs_df = documents(spark, [(n, str(n) if n % 3 else "copy") for n in range(300)])
    sharded_df = assign_shards(docs_df, build_uniform_layout(4), key="text")
    assert len(set(collect_tuples(sharded_df, "text", "shard"))) == 201
    assert len(set(collect_tuples(sharded_df, "shard", "slot"))) == 300


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(assign_shards(documents(spark, []), build_uniform_layout(2)))
        == []
    )


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "a", "a", -1)], [Shard(0, "a", "a")] * 2]
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key("id", layout)
