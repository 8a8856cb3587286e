"""Count the points within given radii of each site."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherlake.functions.geo import chord_distance, arc_to_chord_km
from gatherlake.operators.frames import with_pushdown_barrier, spread, union_all
from gatherlake.operators.joins import skew_safe_join
from gatherlake.scratch import materialize, new_scratch_path, write_with_metrics
from gatherlake.spatial import grid

DENSE_CELL_THRESHOLD = 48


def count_within_radii(
    sites_df: DataFrame,
    points_df: DataFrame,
    key: str,
    radii_km: Mapping[str, float],
    crowded: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return one point count per named radius for each unique ``key`` in ``sites_df``.

    Positions come from the ``site`` and ``point`` columns, and duplicates are processed once. A cell
    is counted or pruned as a whole unless a radius boundary intersects it. An intersected cell is
    subdivided if it has more than ``crowded`` distinct positions, otherwise checked point by point.
    """
    chord_radii = {name: arc_to_chord_km(radius) for name, radius in radii_km.items()}
    unique_sites_df = sites_df.groupBy("site").agg(F.min(key).alias("place"))
    weighted_points_df = points_df.groupBy("point").agg(F.count("*").alias("weight"))
    matches_df = union_all(
        _search_grid(
            spread(unique_sites_df, "place"),
            weighted_points_df,
            list(chord_radii.values()),
            crowded,
        )
    )
    counts_df = matches_df.groupBy("place").agg(
        *(
            F.expr(f"sum(IF(distance <= {r!r}D, weight, 0)) AS {n}")
            for n, r in chord_radii.items()
        )
    )
    site_counts_df = skew_safe_join(
        sites_df, unique_sites_df.join(counts_df, "place"), ["site"], "left"
    )
    return site_counts_df.select(key, *chord_radii).fillna(0, list(chord_radii))


def _search_grid(
    sites_df: DataFrame,
    points_df: DataFrame,
    chord_radii: Sequence[float],
    dense_threshold: int,
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``place``, ``weight`` and ``distance``.

    For a cell counted as a whole, ``distance`` is an upper bound that compares with every radius
    the same way the exact distances would.
    """
    edge_km = 2.001 * max(chord_radii)
    boxes = ("site", "site"), ("low", "high")
    distance_bounds = {
        "nearest": grid.min_box_distance(*boxes),
        "farthest": grid.max_box_distance(*boxes),
    }
    crosses_boundary = F.expr(
        " OR ".join(f"(nearest <= {r!r}D AND farthest > {r!r}D)" for r in chord_radii)
    )
    probes_df = sites_df.withColumn(
        "parent", grid.explode_neighbour_cells("site", edge_km)
    )
    points_df = points_df.withColumn("parent", grid.cell("point", edge_km))
    while True:
        points_df = materialize(
            points_df.withColumn("cell", grid.cell("point", edge_km)), "spots"
        )
        cell_stats_df = points_df.groupBy("parent", "cell").agg(
            (
                (F.count("*") > dense_threshold) & F.lit(edge_km > grid.MIN_EDGE_KM)
            ).alias("crowded"),
            F.sum("weight").alias("cell_weight"),
            *grid.bounding_box("point"),
        )
        scratch_path = new_scratch_path(points_df.sparkSession, "cells")
        cells_df, metrics = write_with_metrics(
            cell_stats_df, scratch_path, crowds=F.count_if("crowded")
        )

        pairs_df = with_pushdown_barrier(
            skew_safe_join(probes_df, cells_df, ["parent"]), **distance_bounds
        )
        pairs_df = pairs_df.filter(F.col("nearest") <= max(chord_radii)).withColumn(
            "cut", crosses_boundary
        )
        resolved_df = pairs_df.filter("NOT (cut AND crowded)").selectExpr(
            "place", "site", "cell_weight", "farthest", "IF(cut, cell, NULL) AS cell"
        )
        yield skew_safe_join(resolved_df, points_df, ["cell"], "left").select(
            "place",
            F.coalesce("weight", "cell_weight").alias("weight"),
            F.coalesce(chord_distance("site", "point"), "farthest").alias("distance"),
        )
        if not metrics["crowds"]:
            return
        edge_km /= grid.SPLIT_FACTOR
        probes_df = pairs_df.filter("cut AND crowded").selectExpr(
            "place", "site", "cell AS parent"
        )
        dense_points_df = skew_safe_join(
            points_df, cells_df.filter("crowded"), ["cell"], "left_semi"
        )
        points_df = dense_points_df.selectExpr("point", "weight", "cell AS parent")
