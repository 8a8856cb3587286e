"""Single-linkage clustering of points that share a label, using a distance threshold."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatherlake.functions.geo import chord_distance, arc_to_chord_km
from gatherlake.operators.components import connected_components
from gatherlake.operators.frames import union_all
from gatherlake.operators.joins import skew_safe_join
from gatherlake.scratch import materialize, new_scratch_path, write_with_metrics
from gatherlake.spatial import grid

_EDGE_COLUMNS = ["node_a", "node_b"]


def cluster_nearby(points_df: DataFrame, max_distance_km: float) -> DataFrame:
    """Map each ``id`` to its ``cluster``, identified by the smallest id in that cluster.

    ``points_df`` needs a unique long ``id``, a ``label`` and a ``point``. Cells are sized so that
    all points in one are within ``max_distance_km`` of each other, making each cell a single graph
    node per label. Neighbouring cells are connected as soon as one pair is found in range, and are
    subdivided only while their bounding boxes are inconclusive.
    """
    max_chord_km = arc_to_chord_km(max_distance_km)
    edge_km = 0.999 * max_chord_km / math.sqrt(3)
    points_df = points_df.withColumn("cell", grid.cell("point", edge_km))
    cells_df = materialize(_summarise_points(points_df, "label", "cell"), "cells")
    nodes_df = cells_df.selectExpr("label", "cell", "first_id AS node")
    points_df = skew_safe_join(points_df, nodes_df, ["label", "cell"])
    components_df = connected_components(
        union_all(_links(points_df, cells_df, edge_km, max_chord_km))
    )
    clustered_df = skew_safe_join(points_df, components_df, ["node"], "left")
    return clustered_df.selectExpr("id", "coalesce(component, node) AS cluster")


def _summarise_points(points_df: DataFrame, *keys: str) -> DataFrame:
    sample_point = grid.build_xyz_struct("min_by(point.{axis}, id)").alias("sample")
    bbox_aggs = grid.bounding_box("point")
    return points_df.groupBy(*keys).agg(
        F.min("id").alias("first_id"), sample_point, *bbox_aggs
    )


def _select_join_side(cells_df: DataFrame, side: str, *extra_exprs: str) -> DataFrame:
    summary_expr = f"struct(cell, low, high, sample) AS {side}"
    return cells_df.selectExpr(f"node AS node_{side}", summary_expr, *extra_exprs)


def _links(
    points_df: DataFrame, cells_df: DataFrame, edge_km: float, max_chord_km: float
) -> Iterator[DataFrame]:
    """Yield graph edges between nodes that have points within ``max_chord_km`` of each other."""
    # A block is only a few cells wide, which bounds the join fan-out per cell.
    block_size_km = 2.001 * (max_chord_km + edge_km)
    cells_df = cells_df.withColumnRenamed("first_id", "node")
    join_keys = ["label", "block"]
    left_df = _select_join_side(
        cells_df.withColumn(
            "block", grid.explode_neighbour_cells("low", block_size_km)
        ),
        "a",
        *join_keys,
    )
    right_df = _select_join_side(
        cells_df.withColumn("block", grid.cell("low", block_size_km)), "b", *join_keys
    )
    pairs_df = left_df.join(right_df, join_keys).filter("node_a < node_b")
    while True:
        pairs_df = pairs_df.filter(
            grid.min_box_distance(("a.low", "a.high"), ("b.low", "b.high"))
            <= max_chord_km
        )
        is_close = (chord_distance("a.sample", "b.sample") <= max_chord_km) | F.lit(
            edge_km < grid.MIN_EDGE_KM
        )
        parent_cols = [F.col(f"{side}.cell").alias(f"parent_{side}") for side in "ab"]
        pairs_df, metrics = write_with_metrics(
            pairs_df.select(*_EDGE_COLUMNS, *parent_cols, is_close.alias("close")),
            new_scratch_path(pairs_df.sparkSession, "cell-pairs"),
            doubts=F.expr("count_if(NOT close)"),
        )
        links_df = pairs_df.filter("close").select(*_EDGE_COLUMNS)
        yield links_df

        pairs_df = skew_safe_join(
            pairs_df.filter("NOT close"), links_df, _EDGE_COLUMNS, "left_anti"
        )
        if not metrics["doubts"] or pairs_df.isEmpty():
            return
        subdivided_df = points_df.withColumns(
            grid.parent_and_child_cells("point", edge_km)
        )
        child_cells_df = _summarise_points(subdivided_df, "node", "parent", "cell")
        edge_km /= grid.SPLIT_FACTOR
        for side in "ab":
            side_cells_df = _select_join_side(
                child_cells_df, side, f"parent AS parent_{side}"
            )
            pairs_df = skew_safe_join(
                pairs_df, side_cells_df, [f"node_{side}", f"parent_{side}"]
            )
