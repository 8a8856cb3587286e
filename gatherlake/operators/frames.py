"""General-purpose DataFrame helpers."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_TASK_CONF = "spark.gatherlake.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_nulls(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (default: all columns).

    Unlike ``dropna``, this supports predicate pushdown.
    """
    return rows.where(
        " AND ".join(f"{column} IS NOT NULL" for column in columns or rows.columns)
    )


def add_label_rows(
    rows: DataFrame, column: str, labels: Iterable[str | int]
) -> DataFrame:
    """Add an otherwise null row per label, so that grouping by ``column`` yields every label."""
    labels_sql = f"explode(array({', '.join(map(repr, labels))})) AS {column}"
    return union_all([rows, rows.sparkSession.range(0, 1, 1, 1).selectExpr(labels_sql)])


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting downstream filters re-evaluate them.

    Spark pushes a filter through a projection by inlining the column's expression into every
    predicate that references it. Wrapping the columns in a single-row generator prevents this.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def spread(rows: DataFrame, *keys: str, work: int = 0) -> DataFrame:
    """Repartition a small but compute-intensive DataFrame across the whole cluster.

    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce them into a few
    tasks. ``work`` is the total number of rows the tasks will produce or hold. There is at least
    one task per ``ROWS_PER_TASK_CONF`` of those rows.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    min_partitions = math.ceil(
        work / int(spark.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK)))
    )
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism, min_partitions),
        *keys,
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small local relation, e.g. of labels or counters, that needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
