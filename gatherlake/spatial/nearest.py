"""Nearest-neighbour search from sites to targets, with no distance limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherlake.functions.geo import chord_distance
from gatherlake.operators.dedup import keep_first_per_key
from gatherlake.operators.joins import skew_safe_join
from gatherlake.operators.sets import find_large_sets
from gatherlake.scratch import IterationState, materialize
from gatherlake.spatial import grid

BRUTE_FORCE_THRESHOLD = 32

# Exceeds the Earth's radius, so the eight cells around its centre contain every point.
_MAX_EDGE_KM = 8192.0

# Compare distances at 0.1 mm resolution so that floating-point error does not break ties.
_RESOLUTION_KM = 1e-7


def find_nearest_target(
    sites_df: DataFrame,
    targets_df: DataFrame,
    key: str,
    few: int = BRUTE_FORCE_THRESHOLD,
) -> DataFrame:
    """Return the nearest ``target`` and its chord ``distance`` for each site.

    ``sites_df`` needs a unique ``key`` and a nullable ``site`` position; ``targets_df`` needs
    ``target`` and ``point``. Ties resolve to the smallest target. Each cell prunes targets that
    cannot be nearest to any of its sites, and cells are subdivided until none has more than
    ``few`` candidates.
    """
    sites_df = materialize(sites_df, "sites")
    state = IterationState(sites_df.sparkSession, "nearest")
    edge_km = _MAX_EDGE_KM
    candidates_df = (
        targets_df.groupBy("point")
        .agg(
            F.min("target").alias("target"), grid.build_xyz_struct("0D").alias("centre")
        )
        .select(
            "target",
            "point",
            grid.explode_neighbour_cells("centre", edge_km).alias("cell"),
        )
    )
    while True:
        candidates_df, _ = state.advance(
            _refine_candidates(candidates_df, sites_df, edge_km)
        )
        edge_km /= grid.SPLIT_FACTOR
        if (
            edge_km < grid.MIN_EDGE_KM
            or find_large_sets(candidates_df, "cell", few) is None
        ):
            break
    pairs_df = skew_safe_join(
        sites_df.withColumn("cell", grid.cell("site", edge_km)),
        candidates_df,
        ["cell"],
        "left",
    )
    distances_df = pairs_df.select(
        key, "target", chord_distance("site", "point").alias("distance")
    )
    order_by = [F.rint(F.col("distance") / _RESOLUTION_KM), F.col("target")]
    return keep_first_per_key(distances_df, [key], order_by)


def _refine_candidates(
    candidates_df: DataFrame, sites_df: DataFrame, edge_km: float
) -> DataFrame:
    """Propagate candidates to child cells that contain sites, and prune those that cannot be nearest."""
    child_cells_df = (
        sites_df.filter("site IS NOT NULL")
        .withColumns(grid.parent_and_child_cells("site", edge_km))
        .groupBy("parent", "cell")
        .agg(*grid.bounding_box("site"))
    )
    boxes = ("point", "point"), ("low", "high")
    pairs_df = skew_safe_join(
        candidates_df.selectExpr("target", "point", "cell AS parent"),
        child_cells_df,
        ["parent"],
    )
    upper_bound = F.min(grid.max_box_distance(*boxes)) + _RESOLUTION_KM
    bounds_df = pairs_df.groupBy("cell").agg(upper_bound.alias("bound"))
    refined_df = skew_safe_join(pairs_df, bounds_df, ["cell"]).filter(
        grid.min_box_distance(*boxes) <= F.col("bound")
    )
    return refined_df.select("target", "point", "cell")
