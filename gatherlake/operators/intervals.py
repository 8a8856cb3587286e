"""Count overlaps and points in time intervals using running totals instead of range joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatherlake.functions.numbers import floor_to_multiple
from gatherlake.functions.times import WEEK
from gatherlake.operators.joins import skew_safe_join
from gatherlake.operators.running import add_running_sums


def count_overlaps(
    intervals: DataFrame, key: str, start_col: str, end_col: str, count_col: str
) -> DataFrame:
    """Add the number of other intervals with the same key that each interval overlaps.

    ``intervals`` must be distinct and half-open, with ``start_col < end_col`` in seconds. An
    interval's count is the number that start before it ends, minus the number that end at or
    before its start, minus one for itself.
    """
    endpoints = intervals.selectExpr(
        "*", f"posexplode(array({start_col}, {end_col})) AS (_is_end, _second)"
    )
    counts = endpoints.groupBy(key, "_second").agg(
        F.expr("sum(1 - _is_end) AS _starts"), F.expr("sum(_is_end) AS _ends")
    )
    week = floor_to_multiple(F.col("_second"), WEEK)
    totals = add_running_sums(
        counts, [key], "_second", week, _started="_starts", _ended="_ends"
    )
    return (
        skew_safe_join(endpoints, totals, [key, "_second"])
        .groupBy(*intervals.columns)
        .agg(
            F.expr(
                f"sum(IF(_is_end = 1, _started - _starts, -_ended)) - 1 AS {count_col}"
            )
        )
    )


def count_points_in_window(
    anchors: DataFrame, points: DataFrame, key: str, window_seconds: int
) -> DataFrame:
    """Count each anchor's ``points`` with the same key in ``[second, second + window_seconds)``.

    Both inputs need ``key`` and ``second`` columns. Anchors with no matching points are dropped,
    and the rest also get the earliest match as ``first_point``. Time is split into window-sized
    buckets and an anchor reads only its own bucket and the next, so a task holds at most a few
    rows per second of those two buckets.
    """
    bucket = floor_to_multiple(F.col("second"), window_seconds)
    counts = points.groupBy(key, "second").agg(F.count("*").alias("weight"))
    counts = counts.withColumn(
        "stretch", F.explode(F.array(bucket, bucket - window_seconds))
    )
    boundaries = (
        anchors.select(key, F.col("second").alias("anchor"), bucket.alias("stretch"))
        .distinct()
        .selectExpr(
            "*", f"explode(array(anchor, anchor + {window_seconds:d})) AS second"
        )
    )
    descending_window = Window.partitionBy(key, "stretch").orderBy(F.desc("second"))
    suffix_totals = counts.unionByName(
        boundaries, allowMissingColumns=True
    ).withColumns(
        {
            "later": F.expr("sum(coalesce(weight, 0))").over(descending_window),
            "next_point": F.expr("min(IF(weight > 0, second, NULL))").over(
                descending_window
            ),
        }
    )
    window_counts = (
        suffix_totals.filter("anchor IS NOT NULL")
        .groupBy(key, "stretch", "anchor")
        .agg(
            F.expr("sum(IF(second = anchor, later, -later)) AS points"),
            F.expr("min(next_point) AS first_point"),
        )
        .filter("points > 0")
        .selectExpr(key, "anchor AS second", "points", "first_point")
    )
    return skew_safe_join(anchors, window_counts, [key, "second"])
