"""Cubic grid cells and bounding boxes for the 3D points from :mod:`gatherlake.functions.geo`."""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatherlake.functions.geo import AXES

# Number of subdivisions per axis when a cell is refined.
SPLIT_FACTOR = 4

# Below a micrometre, coordinates differ only by rounding error, so further splitting is pointless.
MIN_EDGE_KM = 1e-9


def build_xyz_struct(template: str) -> Column:
    """Build an (x, y, z) struct by substituting each axis for ``{axis}`` in a SQL template."""
    return F.expr(
        f"struct({', '.join(f'{template.format(axis=a)} AS {a}' for a in AXES)})"
    )


def cell(point_col: str, edge_km: float) -> Column:
    """Return the index of the grid cell that contains the point."""
    return build_xyz_struct(f"floor({point_col}.{{axis}} / {edge_km!r}D)")


def parent_and_child_cells(point_col: str, edge_km: float) -> dict[str, Column]:
    """Return the point's current cell as ``parent`` and its child cell after a split as ``cell``."""
    return {
        "parent": cell(point_col, edge_km),
        "cell": cell(point_col, edge_km / SPLIT_FACTOR),
    }


def explode_neighbour_cells(point_col: str, edge_km: float) -> Column:
    """Explode a point into the eight cells that cover everything within ``edge_km / 2`` of it."""
    cell_exprs = (
        ", ".join(
            f"floor({point_col}.{axis} / {edge_km!r}D - 0.5D) + {offset} AS {axis}"
            for axis, offset in zip(AXES, offsets)
        )
        for offsets in product((0, 1), repeat=len(AXES))
    )
    return F.explode(
        F.expr(
            f"array({', '.join(f'struct({cell_expr})' for cell_expr in cell_exprs)})"
        )
    )


def bounding_box(point_col: str) -> list[Column]:
    """Return aggregate expressions for the ``low`` and ``high`` corners of the points' bounding box."""
    return [
        build_xyz_struct(f"min({point_col}.{{axis}})").alias("low"),
        build_xyz_struct(f"max({point_col}.{{axis}})").alias("high"),
    ]


def min_box_distance(a: tuple[str, str], b: tuple[str, str]) -> Column:
    """Return the minimum distance between two ``(low, high)`` boxes. Pass a point as both corners."""
    return _euclidean_norm(
        f"greatest({a[0]}.{i} - {b[1]}.{i}, {b[0]}.{i} - {a[1]}.{i}, 0)" for i in AXES
    )


def max_box_distance(a: tuple[str, str], b: tuple[str, str]) -> Column:
    """Return the maximum possible distance between points in two bounding boxes."""
    return _euclidean_norm(
        f"greatest({a[1]}.{i} - {b[0]}.{i}, {b[1]}.{i} - {a[0]}.{i})" for i in AXES
    )


def _euclidean_norm(components: Iterable[str]) -> Column:
    return F.expr(
        f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"
    )
