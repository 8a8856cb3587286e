"""Cluster members by the topics they follow."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatherlake.entities import followed_topics
from gatherlake.operators.joins import skew_safe_join
from gatherlake.operators.sets import compute_set_sizes
from gatherlake.scratch import IterationState, materialize
from gatherlake.sources.raw import RawTables

# Centroid weights are quantised to multiples of this step, so sums do not depend on row order.
_STEP = 1e-9


def member_interest_segments(
    spark: SparkSession, raw_dir: str, *, segments: int = 20, min_gain: float = 0.005
) -> DataFrame:
    """Segment members who follow a topic, using spherical k-means on their unit topic vectors.

    Vectors and centroids are stored as one row per topic, so the number of dimensions is unlimited.
    Assignment uses cosine similarity, because Euclidean k-means puts half of such sparse vectors in
    one cluster. Iteration stops once the relative gain in mean similarity is at most ``min_gain``.
    """
    member_topics = materialize(
        followed_topics(RawTables(spark, raw_dir)), "followed-topics"
    )
    order = [F.desc("size"), F.col("topic_id")]
    centroids = (
        compute_set_sizes(member_topics, "topic_id").orderBy(*order).limit(segments)
    )
    centroids = centroids.withColumns(
        {
            "segment": F.row_number().over(Window.orderBy(*order)) - 1,
            "weight": F.lit(1.0),
        }
    )
    state = IterationState(spark, "segments")
    prev_similarity = 0.0
    while True:
        assignments, metrics = state.advance(
            _assign_nearest_centroid(member_topics, centroids, segments),
            fit=F.avg("cosine"),
        )
        if (metrics["fit"] or 0) <= prev_similarity * (1 + min_gain):
            return _with_distances(assignments.drop("cosine"), member_topics)
        sums = materialize(
            _sums(_build_vector_entries(assignments, member_topics)), "segment-sums"
        )
        prev_similarity = metrics["fit"]
        norms = sums.groupBy("segment").agg(F.expr("sqrt(sum(total * total)) AS norm"))
        centroids = skew_safe_join(sums, norms, ["segment"]).selectExpr(
            "*", "total / norm AS weight"
        )


def _assign_nearest_centroid(
    member_topics: DataFrame, centroids: DataFrame, num_segments: int
) -> DataFrame:
    """Assign each member to the nearest ``segment``, or by topic hash if no centroid overlaps."""
    weight_columns = [f"towards_{segment}" for segment in range(num_segments)]
    quantised_weight = (F.col("weight") / _STEP).cast("long")
    topic_weights = centroids.groupBy("topic_id").agg(
        *(
            F.sum(F.when(F.col("segment") == i, quantised_weight)).alias(name)
            for i, name in enumerate(weight_columns)
        )
    )
    by_member = skew_safe_join(
        member_topics, topic_weights, ["topic_id"], "left"
    ).groupBy("member_id")
    nearest_sql = "array_position(products, array_max(products)) - 1"
    return by_member.agg(
        F.count("*").alias("topic_count"),
        F.array(*map(F.sum, weight_columns)).alias("products"),
        F.pmod(F.min(F.xxhash64("topic_id")), F.lit(num_segments)).alias("lot"),
    ).selectExpr(
        "member_id",
        "topic_count",
        f"int(coalesce({nearest_sql}, lot)) AS segment",
        f"coalesce(array_max(products), 0) * {_STEP}D / sqrt(topic_count) AS cosine",
    )


def _build_vector_entries(
    assignments: DataFrame, member_topics: DataFrame
) -> DataFrame:
    return skew_safe_join(member_topics, assignments, ["member_id"]).withColumn(
        "v", 1 / F.sqrt("topic_count")
    )


def _sums(entries: DataFrame) -> DataFrame:
    return entries.groupBy("segment", "topic_id").agg(F.sum("v").alias("total"))


def _with_distances(assignments: DataFrame, member_topics: DataFrame) -> DataFrame:
    """Add the squared distance from unit vector ``v`` to segment mean ``m``: ``1 - 2 v.m + m.m``."""
    entries = _build_vector_entries(assignments, member_topics)
    means = skew_safe_join(
        _sums(entries), compute_set_sizes(assignments, "segment"), ["segment"]
    ).selectExpr("segment", "topic_id", "total / size AS mean")
    squared_norms = means.groupBy("segment").agg(F.expr("sum(mean * mean) AS norm"))
    dot_products = (
        skew_safe_join(entries, means, ["segment", "topic_id"])
        .groupBy(*assignments.columns)
        .agg(F.expr("sum(v * mean) AS product"))
    )
    return skew_safe_join(dot_products, squared_norms, ["segment"]).selectExpr(
        *assignments.columns, "greatest(1 - 2 * product + norm, 0) AS squared_distance"
    )
