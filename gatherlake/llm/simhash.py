"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and BK-trees.

Fingerprints are deduplicated first, so exact duplicates add no search cost. They are then split
into shards of bounded size such that any two within the Hamming radius share a shard. Each shard
is indexed as a BK-tree, which is sent to the tasks that hold its probes. The resulting edges are
exact and complete, and the clusters are their connected components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gatherlake.llm.bk_tree import BKForest, build_forest, search_forest
from gatherlake.llm.sized import materialize_with_size
from gatherlake.llm.tables import identity
from gatherlake.llm.tasks import (
    Batches,
    add_text_annotations,
    bounded_slices,
    flatten_lists,
)
from gatherlake.operators.components import connected_components
from gatherlake.operators.dedup import keep_first_per_key
from gatherlake.operators.frames import spread, union_all
from gatherlake.operators.joins import skew_safe_join
from gatherlake.operators.key_filter import anti_join_keys
from gatherlake.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_NODES_PER_BATCH = 2**15
_PROBES_PER_ROW = 1024
_TREES_SCHEMA = (
    "shard long, nodes array<long>, parents array<int>, labels array<tinyint>"
)


def simhash(text: str, shingle: int = 3) -> int:
    """Return a text's unsigned fingerprint: the bits set in over half its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(shingle, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "little")


def add_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Add or replace ``fingerprint``, the full text's :func:`simhash` reinterpreted as a long."""
    if shingle < 1:
        raise ValueError("A shingle has at least one word")

    def compute_fingerprints(texts: list[str]) -> list[np.ndarray]:
        return [
            np.array([simhash(text, shingle) for text in texts], np.uint64).view(
                np.int64
            )
        ]

    return add_text_annotations(docs, "text", compute_fingerprints, "fingerprint long")


def cluster_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its cluster's lowest id).

    Fingerprints match if their Hamming distance is at most ``radius``. Null and blank texts have
    fingerprint 0 and match like any other. Duplicate rows are kept, a cluster with only null ids
    has a null id, other columns are ignored, and empty input produces empty output.
    """
    fingerprints = add_fingerprints(docs, shingle).selectExpr(
        "doc_id AS identity", "fingerprint"
    )
    return _with_component_ids(fingerprints, radius).toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Keep one row per cluster from :func:`cluster_near_duplicates`, preserving the input columns.

    The row with the lowest ``doc_id`` is kept, with nulls last. Exact duplicates are kept once.
    """
    fingerprints = add_fingerprints(docs.select(identity(), "text"), shingle).drop(
        "text"
    )
    key_counts = (
        _with_component_ids(fingerprints, radius).groupBy("identity", "leader").count()
    )
    duplicates = materialize(
        key_counts.filter("identity != leader OR count > 1"), "surplus"
    )
    keyed = docs.select(F.struct("*").alias("row"), identity())
    deduplicated = anti_join_keys(keyed, duplicates.select("identity"), ["identity"])
    tied_keys = duplicates.filter("identity = leader").select("identity")
    if not tied_keys.isEmpty():
        tied_rows = skew_safe_join(keyed, tied_keys, ["identity"], "left_semi")
        deduplicated = deduplicated.unionByName(
            keep_first_per_key(tied_rows, ["identity"], [F.xxhash64(F.to_json("row"))])
        )
    return deduplicated.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, radius: int, shard_size: int = 8192
) -> DataFrame:
    """Return edges ``a``, ``b`` between the distinct ``fingerprint`` values.

    The edges yield the same connected components as the full set of pairs within ``radius``.

    The trees are broadcast if their measured size is within the broadcast threshold. Otherwise,
    each is shuffled to only the tasks that probe it, with the same result.
    """
    if not 0 <= radius <= np.log2(shard_size):
        raise ValueError("The radius must lie between 0 and log2(shard_size)")
    trees_df = _shard_fingerprints(fingerprints, radius, shard_size).mapInArrow(
        _build_trees, _TREES_SCHEMA
    )
    trees = materialize_with_size(trees_df, "bk-trees", 100 + 13 * F.size("nodes"))
    starts_sql = f"sequence(1, size(nodes), {_PROBES_PER_ROW})"
    probes = trees.rows.selectExpr(
        "shard",
        f"explode(transform({starts_sql}, i -> slice(nodes, i, {_PROBES_PER_ROW}))) AS probes",
    )
    probes_with_trees = trees.join_to(spread(probes), ["shard"])
    return probes_with_trees.mapInArrow(
        partial(_search_trees, radius), "a long, b long"
    )


def _with_component_ids(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Add ``leader``, the lowest ``identity`` in the cluster of each row's ``fingerprint``."""
    fingerprints = materialize(fingerprints, "fingerprints")
    min_ids = fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    min_ids = materialize(min_ids, "distinct-fingerprints")
    components = connected_components(link_fingerprints(min_ids, radius))
    members = materialize(
        min_ids.join(components, F.expr("fingerprint = node")), "linked"
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = skew_safe_join(members, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    clusters = min_ids.join(assignments, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(leader, first) AS leader"
    )
    return skew_safe_join(fingerprints, clusters, ["fingerprint"])


def _shard_fingerprints(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Group fingerprints into rows of ``shard`` and its 2 to ``shard_size`` ``nodes``.

    An oversized shard's varying bits are assigned round-robin to ``radius + 1`` masks. Two
    fingerprints within the radius agree under at least one mask, so grouping by each mask misses
    no match. Every split fixes more bits, so the loop terminates even with many near-duplicates.
    """
    varying_bits_sql = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    mask_bits_sql = (
        f"filter({varying_bits_sql}, (bit, place) -> place % {radius + 1} = hand)"
    )
    mask_sql = (
        f"aggregate({mask_bits_sql}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
    )
    members = fingerprints.selectExpr("fingerprint", "0L AS shard")
    finalized = []
    while True:
        members = materialize(members, "shard-members")
        shard_stats = members.groupBy("shard").agg(
            F.count("*").alias("nodes"),
            F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        masks = shard_stats.filter(F.col("nodes") > shard_size).selectExpr(
            "shard", f"transform(sequence(0, {radius}), hand -> {mask_sql}) AS masks"
        )
        oversized = materialize_with_size(
            masks, "crowded-shards", 32 + 8 * F.size("masks")
        )
        finalized.append(oversized.join_to(members, ["shard"], "left_anti"))
        if not oversized.row_count:
            break
        members = oversized.join_to(members, ["shard"]).selectExpr(
            "fingerprint",
            "explode(transform(masks, mask -> xxhash64(shard, mask, fingerprint & mask))) AS shard",
        )
    nodes = F.sort_array(F.collect_set("fingerprint")).alias("nodes")
    return union_all(finalized).groupBy("shard").agg(nodes).filter("size(nodes) > 1")


def _build_trees(batches: Batches) -> Batches:
    for batch in _split_batches_by_nodes(batches):
        forest = build_forest(*flatten_lists(batch["nodes"]))
        offsets = np.r_[0, np.cumsum(forest.sizes)].astype(np.int32)
        batch = batch.append_column(
            "parents", pa.ListArray.from_arrays(offsets, forest.parents)
        )
        yield batch.append_column(
            "labels", pa.ListArray.from_arrays(offsets, forest.labels)
        )


def _search_trees(radius: int, batches: Batches) -> Batches:
    """Merge matches incrementally with union-find, emitting at most one edge per fingerprint."""
    for batch in _split_batches_by_nodes(batches):
        (nodes, sizes), (probes, probe_counts) = flatten_lists(
            batch["nodes"]
        ), flatten_lists(batch["probes"])
        forest = BKForest(
            sizes,
            nodes,
            *(flatten_lists(batch[name])[0] for name in ("parents", "labels")),
        )
        fingerprints, inverse = np.unique(np.r_[nodes, probes], return_inverse=True)
        roots = np.arange(len(fingerprints))
        tree_ids = np.repeat(np.arange(len(batch)), probe_counts)
        for probe_indices, node_indices in search_forest(
            forest, probes, tree_ids, radius
        ):
            a = inverse[len(nodes) + probe_indices]
            b = inverse[node_indices]
            while ((a := roots[a]) != (b := roots[b])).any():
                np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
        non_root = roots != np.arange(len(fingerprints))
        yield pa.record_batch(
            {"a": fingerprints[non_root], "b": fingerprints[roots[non_root]]}
        )


def _split_batches_by_nodes(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.list_value_length(batch["nodes"]).to_numpy()
        yield from (
            batch[row_slice] for row_slice in bounded_slices(sizes, _NODES_PER_BATCH)
        )
