"""Traverse parent-child hierarchies of any depth, which may contain cycles.

Both functions take one row per ``node`` whose ``parent`` is another node or null. They use pointer
jumping, so the number of iterations is logarithmic in the depth.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherlake.operators.joins import skew_safe_join
from gatherlake.scratch import IterationState

_JUMPS_PER_PASS = 3


def find_roots(parents: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` (null if no root is reachable) and the cycle flag ``on_loop``.

    Each node tracks a distant ancestor as its ``target``, and a root targets itself. The set of
    targets shrinks until it contains only roots and nodes on cycles.
    """
    state = IterationState(parents.sparkSession, "roots")
    nodes = parents.selectExpr(
        "node",
        "parent",
        "coalesce(parent, node) AS target",
        "bigint(parent IS NOT NULL) AS steps",
        "parent IS NULL AS rooted",
    )
    previous_target_count = None
    while True:
        next_hops = nodes.selectExpr(
            "node AS target", "struct(target, steps, rooted) AS onward"
        )
        for _ in range(_JUMPS_PER_PASS):
            nodes = skew_safe_join(nodes, next_hops, ["target"]).selectExpr(
                "node",
                "parent",
                "onward.target",
                "steps + onward.steps AS steps",
                "onward.rooted",
            )
        targets = nodes.selectExpr("target AS node", "true AS is_target").distinct()
        flagged_nodes = nodes.join(targets, "node", "left")
        nodes, metrics = state.advance(flagged_nodes, targets=F.count("is_target"))
        if metrics["targets"] == previous_target_count:
            return nodes.selectExpr(
                "node",
                "parent",
                "IF(rooted, target, NULL) AS root",
                "IF(rooted, int(steps), NULL) AS depth",
                "NOT rooted AND is_target IS NOT NULL AS on_loop",
            )
        previous_target_count = metrics["targets"]


def ancestors(parents: DataFrame) -> DataFrame:
    """Return the transitive closure: one row per ``node`` and ``ancestor``, including itself."""
    state = IterationState(parents.sparkSession, "ancestors")
    paths = parents.selectExpr(
        "node", "posexplode(array(node, parent)) AS (distance, ancestor)"
    )
    paths = paths.filter("ancestor IS NOT NULL")
    max_distance = 1
    while True:
        next_hops = paths.selectExpr("node AS via", "distance", "ancestor")
        frontier = paths.filter(F.col("distance") == max_distance).selectExpr(
            "node", "ancestor AS via"
        )
        extended_paths = skew_safe_join(frontier, next_hops, ["via"]).selectExpr(
            "node", f"distance + {max_distance} AS distance", "ancestor"
        )
        grouped_paths = paths.unionByName(extended_paths).groupBy("node", "ancestor")
        paths, metrics = state.advance(
            grouped_paths.agg(F.min("distance").alias("distance")),
            longest=F.max("distance"),
        )
        max_distance *= 2
        if metrics["longest"] != max_distance:
            return paths.drop("distance")
