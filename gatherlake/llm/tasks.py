"""Utilities for running NumPy code in Spark tasks with bounded memory."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gatherlake.session import apply_defaults

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 2**21
# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 2**18
FAN_IN = 8


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.

    Batches are allocated off-heap in both the JVM and Python, where executor memory is tightest.
    """
    apply_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce a bounded sample so that its current stage runs about one task per core.

    The session's shuffle partition count is sized for the full corpus. Spark tracks every task and
    every file it writes, so even near-empty partitions add overhead.
    """
    return df.coalesce(max(FAN_IN, df.sparkSession.sparkContext.defaultParallelism))


def sanitize_utf8(column: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(F.col(column).cast("string")).alias(column)


def bounded_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices that exceed ``limit`` by at most one item's size."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes + 1, dtype=np.int64) // limit)) + 1
    )
    return [
        slice(a, b)
        for a, b in pairwise([0, *split_points.tolist(), len(sizes)])
        if b > a
    ]


def text_slices(column: pa.Array, limit: int) -> list[slice]:
    """Split a column into slices of about ``limit`` bytes, keeping each text intact."""
    return bounded_slices(pc.binary_length(column).fill_null(0).to_numpy(), limit)


def text_chunks(column: pa.Array) -> Iterator[list[str]]:
    """Yield whole texts in order, in chunks of about ``CHUNK_BYTES``. Nulls become empty strings."""
    for chunk_slice in text_slices(column, CHUNK_BYTES):
        yield [text or "" for text in column[chunk_slice].to_pylist()]


def add_text_annotations(
    df: DataFrame, column: str, annotate: Callable[[list[str]], Sequence], ddl: str
) -> DataFrame:
    """Add the columns in ``ddl`` by applying ``annotate`` to chunks of texts from ``column``.

    Only that column is serialized to Python, and only once, regardless of downstream filters.
    Existing columns with the same names are replaced.
    """
    configure_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_type(schema))

    def annotate_chunk(texts: list[str]) -> pa.Array:
        columns = [
            pa.array(values, f.type) for values, f in zip(annotate(texts), fields)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    @F.arrow_udf(schema)
    def annotate_udf(texts: pa.Array) -> pa.Array:
        chunks = [annotate_chunk(chunk) for chunk in text_chunks(texts)]
        return pa.chunked_array(chunks, pa.struct(fields)).combine_chunks()

    annotations = annotate_udf(sanitize_utf8(column))
    return df.drop(*schema.names).select("*", F.inline(F.array(annotations)))


def tree_sum(
    df: DataFrame,
    aggregate_partition: Callable[[Batches], np.ndarray],
    shape: int | tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Sum one array per partition using a tree aggregation with bounded fan-in.

    Only the final sum is collected, because collecting an array makes several copies of it.
    """

    def to_batches(total: np.ndarray) -> Batches:
        yield pa.record_batch({"total": [total.astype(dtype, copy=False).tobytes()]})

    def sum_buffers(buffers: Iterable[bytes]) -> np.ndarray:
        arrays = (np.frombuffer(buffer, dtype).reshape(shape) for buffer in buffers)
        return sum(arrays, np.zeros(shape, dtype))

    def merge_partials(batches: Batches) -> Batches:
        return to_batches(
            sum_buffers(value.as_py() for batch in batches for value in batch["total"])
        )

    configure_arrow_batch_size(df.sparkSession)
    partial_sums = df.mapInArrow(
        lambda batches: to_batches(aggregate_partition(batches)), "total binary"
    )
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        # Sort by source partition so floating-point rounding does not depend on arrival order.
        shuffled = partial_sums.withColumn("task", F.spark_partition_id()).repartition(
            num_partitions
        )
        partial_sums = shuffled.sortWithinPartitions("task").mapInArrow(
            merge_partials, "total binary"
        )
    return sum_buffers(row.total for row in partial_sums.collect())


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    return pc.list_flatten(column).to_numpy(), pc.list_value_length(column).to_numpy()


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )
