"""Geospatial venue reports for maps and local marketing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatherlake.entities import (
    get_current_venues,
    get_latest_coordinates,
    aggregate_venue_activity,
)
from gatherlake.functions.geo import point, chord_to_arc_km, is_valid_coordinate
from gatherlake.functions.numbers import coalesce_false
from gatherlake.functions.ordering import desc_nulls_last, asc_nulls_last
from gatherlake.operators.components import connected_components
from gatherlake.operators.dedup import keep_first_per_key
from gatherlake.operators.joins import skew_safe_join
from gatherlake.operators.sets import compute_set_sizes
from gatherlake.scratch import materialize
from gatherlake.sources.raw import RawTables
from gatherlake.spatial.clusters import cluster_nearby
from gatherlake.spatial.nearest import find_nearest_target
from gatherlake.spatial.radius import count_within_radii

ZOOM_LEVELS = (1, 16, 256)
WALKING_RADII_KM = {"members_1km": 1.0, "members_2km": 2.0}

_WHITESPACE_CHARS = " \t\N{NO-BREAK SPACE}"


def venue_heatmap(
    spark: SparkSession, raw_dir: str, *, zoom_levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Aggregate venues, events, RSVPs and ratings by grid cell and zoom (cells per degree)."""
    raw = RawTables(spark, raw_dir)
    venues = get_current_venues(raw, "lat", "lon", "rating").filter(
        is_valid_coordinate()
    )
    return (
        venues.join(aggregate_venue_activity(raw), "venue_id", "left")
        .withColumn("cells_per_degree", F.explode(F.lit(list(zoom_levels))))
        .groupBy(
            "cells_per_degree",
            F.expr("floor(lat * cells_per_degree) AS cell_y"),
            F.expr("floor(lon * cells_per_degree) AS cell_x"),
        )
        .agg(
            F.expr("count(*) AS venue_count"),
            F.expr("coalesce(sum(event_count), 0) AS event_count"),
            F.expr("coalesce(sum(rsvps), 0) AS rsvps"),
            F.expr("avg(double(rating)) FILTER (WHERE rating > 0) AS mean_rating"),
        )
    )


def venue_catchment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count the members who live within 1 km and 2 km of each venue."""
    raw = RawTables(spark, raw_dir)
    venues = get_latest_coordinates(raw["venues"], "venue_id").select(
        "venue_id", point().alias("site")
    )
    member_locations = get_latest_coordinates(raw["members"], "member_id").select(
        point().alias("point")
    )
    return count_within_radii(venues, member_locations, "venue_id", WALKING_RADII_KM)


def venue_nearest_city(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find each venue's nearest known city by coordinates, since free-text names are unreliable."""
    raw = RawTables(spark, raw_dir)
    raw_venues = (
        raw["venues"]
        .filter("venue_id IS NOT NULL")
        .withColumn("valid", coalesce_false(is_valid_coordinate()))
    )
    venues = keep_first_per_key(
        raw_venues,
        ["venue_id"],
        desc_nulls_last("valid", "loaded_at") + asc_nulls_last("lat", "lon"),
    )
    venue_locations = venues.select(
        "venue_id", F.when(F.col("valid"), point()).alias("site")
    )
    coordinate_cols = ("latitude", "longitude")
    cities = (
        raw["cities"]
        .filter(F.isnotnull("city_id") & is_valid_coordinate(*coordinate_cols))
        .select(
            F.col("city_id").alias("target"), point(*coordinate_cols).alias("point")
        )
    )
    return find_nearest_target(venue_locations, cities, "venue_id").select(
        "venue_id",
        F.col("target").alias("city_id"),
        chord_to_arc_km(F.col("distance")).alias("distance_km"),
    )


def venue_duplicates(
    spark: SparkSession, raw_dir: str, *, metres: float = 100
) -> DataFrame:
    """Map nearby venues with the same normalized name to one canonical id."""
    venues = get_current_venues(
        RawTables(spark, raw_dir), "lat", "lon", "venue_name"
    ).select(
        F.col("venue_id").alias("id"),
        F.translate(F.lower("venue_name"), _WHITESPACE_CHARS, "").alias("label"),
        F.when(is_valid_coordinate(), point()).alias("point"),
    )
    venues = materialize(venues, "venues")
    clusters = cluster_nearby(
        venues.filter("label != '' AND point IS NOT NULL"), metres / 1000
    )
    id_mapping = venues.join(clusters, "id", "left").selectExpr(
        "id AS venue_id", "coalesce(cluster, id) AS canonical_id"
    )
    return skew_safe_join(
        id_mapping,
        compute_set_sizes(id_mapping, "canonical_id", "place_venues"),
        ["canonical_id"],
    )


def venue_hot_zones(
    spark: SparkSession, raw_dir: str, *, cells_per_degree: int = 64
) -> DataFrame:
    """Merge adjacent grid cells with more venues than the average non-empty cell into zones."""
    half_width = 180 * cells_per_degree
    grid_width = 2 * half_width

    def encode_cell_id(y: str, x: str) -> str:
        """Return SQL for a cell's row-major id, wrapping at the antimeridian."""
        return f"({y} + {half_width}) * {grid_width} + pmod({x} + {half_width}, {grid_width})"

    def decode_cell_id(column: str, prefix: str) -> list[str]:
        return [
            f"{column} DIV {grid_width} - {half_width} AS {prefix}_y",
            f"{column} % {grid_width} - {half_width} AS {prefix}_x",
        ]

    cell_id_sql = encode_cell_id(
        f"floor(lat * {cells_per_degree})", f"floor(lon * {cells_per_degree})"
    )
    venues = get_latest_coordinates(RawTables(spark, raw_dir)["venues"], "venue_id")
    cells = compute_set_sizes(
        venues.selectExpr(f"{cell_id_sql} AS node"), "node", "venue_count"
    )
    cells = materialize(cells, "cells")
    dense_cells = cells.filter(
        F.col("venue_count") > cells.agg(F.avg("venue_count")).scalar()
    )
    dense_cells = dense_cells.selectExpr("*", *decode_cell_id("node", "cell"))

    # Edges are undirected, so each cell only needs a self-loop and half of its neighbours.
    offsets = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))
    neighbour_ids_sql = ", ".join(
        encode_cell_id(f"cell_y + {dy}", f"cell_x + {dx}") for dy, dx in offsets
    )
    edges = dense_cells.selectExpr(
        "node AS origin", f"explode(array({neighbour_ids_sql})) AS node"
    )
    zone_cells = dense_cells.join(
        connected_components(edges.join(dense_cells, "node", "left_semi")), "node"
    )
    totals = zone_cells.groupBy("component").agg(
        F.sum("venue_count").alias("zone_venues")
    )
    return skew_safe_join(zone_cells, totals, ["component"]).selectExpr(
        "cell_y",
        "cell_x",
        "venue_count",
        *decode_cell_id("component", "zone"),
        "zone_venues",
    )
