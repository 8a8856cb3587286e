"""Skew-safe running aggregates that avoid processing an entire key in one task.

Each key's timeline is split into buckets. One window runs within each bucket, and a second runs
over one summary row per bucket to compute the carry-over from earlier buckets.

The running aggregates expect non-null keys and one row per key and ``order_col`` value, so
aggregate first. ``bucket`` must be non-decreasing in ``order_col``, e.g. the week of a timestamp.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gatherlake.functions.numbers import coalesce_zero
from gatherlake.functions.times import week_index
from gatherlake.operators.frames import drop_nulls
from gatherlake.operators.joins import skew_safe_join


def add_running_sums(
    df: DataFrame, keys: Sequence[str], order_col: str, bucket: Column, **sums: str
) -> DataFrame:
    """For each ``name=column``, add the column's running sum, including the current row."""
    bucket_aggs = {name: F.sum(column) for name, column in sums.items()}
    window = _bucket_window(keys, order_col).rowsBetween(Window.unboundedPreceding, 0)
    return _join_bucket_prefix(df, keys, bucket, bucket_aggs, F.sum).select(
        *df.columns,
        *(
            (coalesce_zero(name) + F.sum(c).over(window)).alias(name)
            for name, c in sums.items()
        ),
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    *,
    value: str,
    name: str,
    inclusive: bool,
) -> DataFrame:
    """Add the last preceding non-null ``value``, including the current row if ``inclusive``."""

    def last_non_null(column: str) -> Column:
        return F.last(column, ignorenulls=True)

    last_in_bucket = F.max_by(value, F.when(F.isnotnull(value), F.col(order_col)))
    window = _bucket_window(keys, order_col).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    return _join_bucket_prefix(
        df, keys, bucket, {name: last_in_bucket}, last_non_null
    ).select(
        *df.columns,
        F.coalesce(last_non_null(value).over(window), F.col(name)).alias(name),
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Left join each row to its key's latest version with ``valid_from_col <= time_col``.

    ``versions`` must have one row per key and ``valid_from_col``; ``df`` may contain duplicates
    and nulls. Both are merged into one timeline, so no row matches more than one version.
    """
    join_keys = [*keys, time_col]
    attributes = [column for column in versions.columns if column not in keys]
    version_starts = versions.select(
        *keys,
        F.col(valid_from_col).alias(time_col),
        F.struct(*attributes).alias("_version"),
    )
    timeline = drop_nulls(
        df.select(*join_keys).distinct().join(version_starts, join_keys, "full"),
        *join_keys,
    )
    filled = forward_fill(
        timeline,
        keys,
        time_col,
        week_index(time_col),
        value="_version",
        name="_known",
        inclusive=True,
    )
    return skew_safe_join(df, filled.select(*join_keys, "_known.*"), join_keys, "left")


def _bucket_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    return Window.partitionBy(*keys, "_bucket").orderBy(order_col)


def _join_bucket_prefix(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    bucket_aggs: Mapping[str, Column],
    combine: Callable[[str], Column],
) -> DataFrame:
    bucket_keys = [*keys, "_bucket"]
    bucketed = df.withColumn("_bucket", bucket)
    window = Window.partitionBy(*keys).orderBy("_bucket")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_aggs = (
        bucketed.groupBy(*bucket_keys)
        .agg(*(agg_expr.alias(name) for name, agg_expr in bucket_aggs.items()))
        .select(
            *bucket_keys,
            *(combine(name).over(preceding).alias(name) for name in bucket_aggs),
        )
    )
    return bucketed.join(prefix_aggs, bucket_keys)
