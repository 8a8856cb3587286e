"""Exact top-k search by inner product.

The queries and the corpus are both hash-partitioned. Each task multiplies one query block by one
corpus shard, tile by tile, and keeps ``k`` hits per query. The per-shard results are then merged
by tree aggregation. Neither side is broadcast, so both can be arbitrarily large.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from gatherlake.llm.sized import SizedTable, materialize_with_size
from gatherlake.llm.tasks import flatten_lists
from gatherlake.operators.frames import spread

_TILE_QUERIES, _TILE_VECTORS = 256, 4096
_MAX_EXACT_DOUBLE_INT = 2**53
_LONG_MAX = 2**63 - 1


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.coalesce(is_finite, F.lit(False))


def search_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    exclude_self: bool = False,
    block_bytes: int = 8 * 2**20,
    fan_in: int = 32,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` of each query's top ``k``.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. Ties go to the smaller
    ``vec_id``. Integer vectors get exact long scores, clipped to a magnitude of 2**63 - 1; others
    get doubles. ``exclude_self`` skips the corpus row with the query's own id.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the smallest vector. Short or empty vectors are zero-padded. A query
    with fewer than ``k`` candidates returns them all. If either input is empty, so is the result.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    input_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, corpus)
    ]
    element_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    query_table = _materialize_vectors(queries, element_type)
    corpus_table = _materialize_vectors(corpus, element_type)
    num_blocks, num_shards = (
        max(1, math.ceil(table.size / block_bytes))
        for table in (query_table, corpus_table)
    )
    partition_counts = {"block": num_blocks, "shard": num_shards}

    def partition_and_replicate(
        table: SizedTable, hash_col: str, replica_col: str
    ) -> DataFrame:
        partition_id = F.pmod(
            F.xxhash64("vec_id"), F.lit(partition_counts[hash_col])
        ).cast("int")
        replica_id = F.explode(
            F.sequence(F.lit(0), F.lit(partition_counts[replica_col] - 1))
        )
        return spread(
            table.rows.select(
                "*", partition_id.alias(hash_col), replica_id.alias(replica_col)
            ),
            *partition_counts,
        )

    def search_cogroup(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = _search_shard(block, shard, k, exclude_self)
        return hits.append_column("shard", pa.repeat(key[1], len(hits)))

    candidates = (
        partition_and_replicate(query_table, "block", "shard")
        .groupBy(*partition_counts)
        .cogroup(
            partition_and_replicate(corpus_table, "shard", "block").groupBy(
                *partition_counts
            )
        )
        .applyInArrow(
            search_cogroup,
            f"query_id long, vec_id array<long>, cost array<{element_type}>, shard int",
        )
        .selectExpr("query_id", "shard", "arrays_zip(cost, vec_id) AS hits")
    )
    top_hits = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias(
        "hits"
    )
    while True:
        candidates = candidates.groupBy(
            "query_id", F.expr(f"shard DIV {fan_in} AS shard")
        ).agg(top_hits)
        num_shards = math.ceil(num_shards / fan_in)
        if num_shards == 1:
            break
    return candidates.selectExpr(
        "query_id", "posexplode(hits) AS (place, hit)"
    ).selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id AS vec_id", "0 - hit.cost AS score"
    )


def _materialize_vectors(df: DataFrame, element_type: str) -> SizedTable:
    valid_vectors = df.filter(F.isnotnull("vec_id") & is_valid_vector("embedding"))
    deduplicated = valid_vectors.groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    ).agg(F.min("embedding").cast(f"array<{element_type}>").alias("embedding"))
    return materialize_with_size(deduplicated, "vectors", 16 + 8 * F.size("embedding"))


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Return each query's top hits in one shard. A hit's cost is its negated score."""
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    corpus_ids = shard["vec_id"].to_numpy()
    queries = _to_matrix(block)
    vectors = _to_matrix(shard)
    dim = min(queries.shape[1], vectors.shape[1])
    num_hits = min(k + exclude_self, len(corpus_ids))
    top_ids = np.empty((len(queries), num_hits), np.int64)
    top_scores = np.empty((len(queries), num_hits), vectors.dtype)
    for row in range(0, len(queries) if num_hits else 0, _TILE_QUERIES):
        rows = slice(row, row + _TILE_QUERIES)
        tile_hits = []
        for column in range(0, len(corpus_ids), _TILE_VECTORS):
            columns = slice(column, column + _TILE_VECTORS)
            scores = _inner_products(queries[rows, :dim], vectors[columns, :dim])
            tile_hits.append(
                _select_top_k(
                    scores, np.broadcast_to(corpus_ids[columns], scores.shape), num_hits
                )
            )
        top_scores[rows], top_ids[rows] = _select_top_k(
            *map(np.hstack, zip(*tile_hits)), num_hits
        )
    keep_mask = (top_ids != query_ids[:, None]) | (not exclude_self)
    offsets = np.r_[0, np.cumsum(keep_mask.sum(axis=1))].astype(np.int32)
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": pa.ListArray.from_arrays(offsets, top_ids[keep_mask]),
            "cost": pa.ListArray.from_arrays(offsets, -top_scores[keep_mask]),
        }
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    values, lengths = flatten_lists(table["embedding"])
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integers use a float64 fast path when provably exact."""
    if queries.dtype.kind == "f":
        return np.nan_to_num(queries @ vectors.T, copy=False)
    left = queries.astype(np.float64)
    right = vectors.astype(np.float64)
    if (
        np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0)
        < _MAX_EXACT_DOUBLE_INT
    ):
        return (left @ right.T).astype(np.int64)
    exact_scores = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact_scores, -_LONG_MAX, _LONG_MAX).astype(np.int64)


def _select_top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` scores and their ids, unsorted. Ties go to earlier columns."""
    if scores.shape[1] <= k:
        return scores, ids
    kth_scores = np.partition(scores, -k, axis=1)[:, -k, None]
    keep_mask = scores >= kth_scores
    excess_ties = keep_mask.sum(axis=1) - k
    for row in np.flatnonzero(excess_ties):
        keep_mask[
            row, np.flatnonzero(scores[row] == kth_scores[row])[-excess_ties[row] :]
        ] = False
    return scores[keep_mask].reshape(-1, k), ids[keep_mask].reshape(-1, k)
