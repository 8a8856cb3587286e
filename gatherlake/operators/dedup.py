"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Filtering directly on the row number lets Spark apply the limit before the shuffle as well
    (``WindowGroupLimit``), so a hot key shuffles at most ``limit`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit:d}")


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key. The result is deterministic if ``order_by`` has no ties."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def deduplicate_with_count(
    df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Keep one arbitrary row per key and add the key's row count. Null keys are grouped too."""
    non_key_columns = [column for column in df.columns if column not in keys]
    return (
        df.groupBy(*keys)
        .agg(
            F.first(F.struct(*non_key_columns)).alias("_row"),
            F.count("*").alias(count_col),
        )
        .selectExpr(*(c if c in keys else f"_row.{c}" for c in df.columns), count_col)
    )
