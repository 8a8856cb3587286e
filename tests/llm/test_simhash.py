"""Tests for SimHash fingerprints, BK-trees and duplicate clusters against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from gatherlake.llm import bk_tree
from gatherlake.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    cluster_near_duplicates,
    simhash,
)
from gatherlake.llm.sized import BROADCAST_BYTES_CONF
from tests.llm.support import documents, generate_text, add_conflicting_columns
from tests.support import (
    reference_connected_components,
    create_df,
    get_physical_plan,
    settings,
    collect_tuples,
)


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(a, b):
    return ((a ^ b) & (2**64 - 1)).bit_count()


def generate_clustered_fingerprints(count):
    """Generate distinct fingerprints, a third of which differ only in the same 12 bits."""
    rng, fingerprints = random.Random(1), set()
    centres = [rng.getrandbits(64) for _ in range(30)]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        skewed_value = centres[0] ^ rng.getrandbits(12) << 52
        fingerprints.add(
            rng.choice(centres) ^ flip_mask if len(fingerprints) % 3 else skewed_value
        )
    return [value - 2**63 for value in fingerprints]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "two\x0bWORDS",
        "É é\xa0x \x1c y z",
        "a b c d",
        "a b c " * 20_000,
    ],
    ids=lambda text: repr(text[:12]),
)
def test_simhash_matches_reference_implementation(text):
    assert simhash(text) == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_search_finds_exact_neighbours_and_prunes_most_nodes(
    monkeypatch, radius
):
    fingerprints = generate_clustered_fingerprints(600)
    tree_sizes = np.array([1, 400, 199])
    forest = bk_tree.build_forest(np.array(fingerprints), tree_sizes)
    tree_ids = np.repeat([0, 1, 2], tree_sizes)
    comparison_counts, hamming = [], bk_tree.hamming
    monkeypatch.setattr(
        bk_tree,
        "hamming",
        lambda a, b: comparison_counts.append(len(a)) or hamming(a, b),
    )

    batches = bk_tree.search_forest(forest, forest.nodes, tree_ids, radius)
    actual = sorted(pair for batch in batches for pair in zip(*batch))

    assert actual == [
        (i, j)
        for i, a in enumerate(fingerprints)
        for j, b in enumerate(fingerprints)
        if tree_ids[i] == tree_ids[j] and distance(a, b) <= radius
    ]
    assert sum(comparison_counts) < (tree_sizes**2).sum() / 2


@pytest.mark.parametrize("broadcast", [True, False])
def test_splitting_skewed_shards_preserves_connected_components(spark, broadcast):
    fingerprints = generate_clustered_fingerprints(900)
    broadcast_bytes = str(2**20 * broadcast)

    with settings(
        spark,
        {
            BROADCAST_BYTES_CONF: broadcast_bytes,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        edges_df = link_fingerprints(
            create_df(spark, "fingerprint long", zip(fingerprints)), 2, shard_size=64
        )
        assert ("BroadcastHashJoin" in get_physical_plan(edges_df)) == broadcast
        actual_edges = collect_tuples(edges_df)

    reference_edges = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 2
    ]
    assert reference_connected_components(
        actual_edges
    ) == reference_connected_components(reference_edges)


def test_clusters_match_connected_components_of_similar_fingerprints(spark):
    rng = random.Random(2)
    originals = [generate_text(rng, 400) for _ in range(12)]
    texts = [
        f"{rng.choice(originals)} {generate_text(rng, rng.randrange(5))}"
        for _ in range(90)
    ]
    texts += [None, "", " ", *[originals[0]] * 45]
    fingerprints = [reference_simhash(text) for text in texts]
    expected = reference_connected_components(
        (i, j)
        for i, a in enumerate(fingerprints)
        for j, b in enumerate(fingerprints)
        if distance(a, b) <= 2
    )

    clusters = collect_tuples(
        cluster_near_duplicates(
            add_conflicting_columns(documents(spark, enumerate(texts)))
        )
    )

    assert len(set(fingerprints)) > len(set(expected.values())) > 12
    assert [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in clusters
    ] == [
        (doc_id, fingerprint, expected[doc_id])
        for doc_id, fingerprint in enumerate(fingerprints)
    ]


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    long_text = generate_text(random.Random(3), 100_000)
    unique_rows = [
        (1, "a b"),
        (1, "other text"),
        (2, None),
        (5, long_text),
        (7, "x"),
        (None, "nameless"),
    ]
    duplicates = [
        (1, "a b"),
        (3, "A  b"),
        (4, ""),
        (6, f"{long_text} "),
        (None, "x"),
        (None, "nameless"),
    ]
    docs_df = add_conflicting_columns(documents(spark, duplicates + unique_rows))

    result_df = drop_near_duplicates(docs_df)

    assert result_df.columns == docs_df.columns
    assert collect_tuples(result_df, "doc_id", "text", "fingerprint") == [
        (*r, "fingerprint") for r in unique_rows
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(drop_near_duplicates(documents(spark, []))) == []
