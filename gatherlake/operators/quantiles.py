"""Exact quantiles of groups too large for one task.

Spark's ``percentile`` holds all distinct values of a group in memory. This module keeps them as
histogram rows and computes cumulative counts in parallel over value buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatherlake.operators.joins import skew_safe_join
from gatherlake.operators.running import add_running_sums

# Buckets are log-scaled, each with a width of about 1.6% of its value.
_BUCKETS_PER_LOG_UNIT = 64


def build_cumulative_histogram(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the cumulative and total counts that :func:`quantile` needs.

    ``histogram`` must have one row per key and non-null ``value_col``. Keys may be null.
    """
    keyed = histogram.withColumn("_group", F.struct(*keys))
    bucket = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT
    )
    totals = keyed.groupBy("_group").agg(F.sum(count_col).alias("_rows_in_group"))
    cumulative = add_running_sums(
        keyed, ["_group"], value_col, bucket, _rows_up_to=count_col
    )
    return skew_safe_join(cumulative, totals, ["_group"]).drop("_group")


def quantile(value_col: str, percent: int) -> Column:
    """Build an aggregate for the smallest value with at least ``percent``% of rows at or below it."""
    return F.expr(
        f"min({value_col}) FILTER (WHERE _rows_up_to * 100 >= _rows_in_group * {percent:d})"
    )
