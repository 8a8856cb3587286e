"""Pack token ids into fixed-length sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split. Chunks are placed longest first, each into the
sequence with the smallest remaining capacity that fits it, which a segment tree finds in
logarithmic time. Each task packs its own partition, a few million tokens per matrix. This adds
little padding over global packing, avoids a shuffle, and preserves the mix of pre-shuffled input.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatherlake.llm.tasks import (
    BATCH_BYTES,
    Batches,
    sanitize_utf8,
    text_slices,
    configure_arrow_batch_size,
)
from gatherlake.llm.tokenizer import Tokenizer, read_ranks

_SEQUENCES_SCHEMA = (
    "part int, matrix int, row int, n_tokens int, id_bytes int, input_ids binary,"
    " position_ids binary, cu_seqlens array<int>, doc_ids array<long>, doc_numbers array<long>,"
    " doc_offsets array<long>"
)
_TOKENS_PER_BATCH = 2**19


class _DocumentChunk(NamedTuple):
    doc_id: int | None
    number: int
    offset: int
    ids: np.ndarray


class BinCapacityTree:
    """A segment tree that indexes open bins by remaining capacity."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._any = [False] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = {}

    def put(self, free_space: int, bin_id: int) -> None:
        """Register a bin with its remaining capacity."""
        self._bins.setdefault(free_space, []).append(bin_id)
        self._mark(free_space, True)

    def take(self, item_size: int) -> tuple[int, int] | None:
        """Pop the best-fitting bin and return its remaining capacity and id, or None if none fits."""
        node = self._leaves + item_size
        while not self._any[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._any[2 * node] else 2 * node + 1
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        self._mark(free_space, bool(self._bins[free_space]))
        return free_space, bin_id

    def _mark(self, free_space: int, has_bins: bool) -> None:
        node = self._leaves + free_space
        while node and self._any[node] != has_bins:
            self._any[node] = has_bins
            node, has_bins = node // 2, has_bins or self._any[node ^ 1]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the item indices in each bin. Items of equal length are placed in input order."""
    capacity_tree = BinCapacityTree(capacity)
    bins = []
    for item in sorted(range(len(lengths)), key=lambda index: -lengths[index]):
        free_space, bin_id = capacity_tree.take(lengths[item]) or (capacity, len(bins))
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(item)
        capacity_tree.put(free_space - lengths[item], bin_id)
    return bins


def pack_documents(
    docs: DataFrame,
    length: int = 2048,
    ranks_path: str | None = None,
    matrix_tokens: int = 2**22,
) -> DataFrame:
    """Return one row per packed sequence, keyed by ``part``, ``matrix`` and ``row``.

    ``input_ids`` and ``position_ids`` hold ``length`` little-endian unsigned integers of
    ``id_bytes`` bytes each; :func:`read_matrices` stacks them. Each document ends with the EOS
    token, which also pads a sequence beyond ``n_tokens``. Segment ``i`` spans ``cu_seqlens[i]`` to
    ``cu_seqlens[i + 1]``, with positions restarting at 0. Its tokens start at ``doc_offsets[i]`` in
    document ``doc_ids[i]``, which was row ``doc_numbers[i]`` of the partition.

    Texts are never truncated. A null or empty text becomes a single EOS token. Duplicate rows and
    null ids are packed normally, other columns are ignored, and empty input gives empty output.
    The rank file is read on the driver and shipped with the tasks, so executors do not need a copy.
    """
    if length < 1:
        raise ValueError("A sequence holds at least one token")
    ranks = read_ranks(ranks_path)
    schema = StructType.fromDDL(_SEQUENCES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    rows_per_batch = max(_TOKENS_PER_BATCH // length, 1)

    def pack_partition(batches: Batches) -> Batches:
        tokenizer = Tokenizer(ranks)
        partition_id = TaskContext.get().partitionId()
        for matrix_id, chunks in enumerate(
            _iter_chunk_pools(batches, tokenizer, length, matrix_tokens)
        ):
            bins = best_fit_decreasing([len(chunk.ids) for chunk in chunks], length)
            for start in range(0, len(bins), rows_per_batch):
                rows = [
                    {"part": partition_id, "matrix": matrix_id, "row": row_id}
                    | _build_sequence(
                        [chunks[item] for item in items], tokenizer, length
                    )
                    for row_id, items in enumerate(
                        bins[start : start + rows_per_batch], start
                    )
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(docs["doc_id"].cast("long"), sanitize_utf8("text"))
    return texts.mapInArrow(pack_partition, schema)


def write_packed(sequences: DataFrame, output_dir: str) -> DataFrame:
    """Write the sequences to a new Parquet directory and read them back.

    A matrix is never split across files.
    """
    sequences.write.option("parquet.enable.dictionary", False).parquet(output_dir)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(output_dir)


def read_matrices(sequences: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed rows into token id and position id matrices for a training loop."""
    dtype = f"<u{sequences['id_bytes'][0].as_py()}"
    ids, positions = (
        b"".join(sequences[col].to_pylist()) for col in ("input_ids", "position_ids")
    )
    shape = (len(sequences), -1)
    return np.frombuffer(ids, dtype).reshape(shape), np.frombuffer(
        positions, dtype
    ).reshape(shape)


def _iter_chunk_pools(
    batches: Batches, tokenizer: Tokenizer, length: int, matrix_tokens: int
) -> Iterator[list[_DocumentChunk]]:
    """Yield the chunks of consecutive documents in pools of about ``matrix_tokens`` tokens."""
    pool, num_tokens = [], 0
    for doc_idx, (doc_id, ids) in enumerate(_tokenize_documents(batches, tokenizer)):
        pool += [
            _DocumentChunk(doc_id, doc_idx, i, ids[i : i + length])
            for i in range(0, len(ids), length)
        ]
        if (num_tokens := num_tokens + len(ids)) >= matrix_tokens:
            yield pool
            pool, num_tokens = [], 0
    yield pool


def _tokenize_documents(
    batches: Batches, tokenizer: Tokenizer
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for rows in text_slices(batch["text"], 2 * BATCH_BYTES):
            yield from zip(
                batch["doc_id"][rows].to_pylist(), tokenizer.encode(batch["text"][rows])
            )


def _build_sequence(
    chunks: list[_DocumentChunk], tokenizer: Tokenizer, length: int
) -> dict:
    dtype = tokenizer.dtype if length <= 2**16 else np.dtype("<u4")
    ids = np.full(length, tokenizer.end_id, dtype)
    positions = np.zeros(length, dtype)
    cu_seqlens = [0]
    for chunk in chunks:
        cu_seqlens.append(cu_seqlens[-1] + len(chunk.ids))
        ids[cu_seqlens[-2] : cu_seqlens[-1]] = chunk.ids
        positions[cu_seqlens[-2] : cu_seqlens[-1]] = np.arange(len(chunk.ids))
    return {
        "n_tokens": cu_seqlens[-1],
        "id_bytes": dtype.itemsize,
        "input_ids": ids.tobytes(),
        "position_ids": positions.tobytes(),
        "cu_seqlens": cu_seqlens,
        "doc_ids": [chunk.doc_id for chunk in chunks],
        "doc_numbers": [chunk.number for chunk in chunks],
        "doc_offsets": [chunk.offset for chunk in chunks],
    }
