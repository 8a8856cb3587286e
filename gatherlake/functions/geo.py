"""Geospatial functions using a spherical Earth model.

Spatial searches use Earth-centred Cartesian coordinates in kilometres. Chord distance increases
monotonically with great-circle distance, and neither the poles nor the antimeridian need special
handling.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_valid_coordinate(lat: str = "lat", lon: str = "lon") -> Column:
    """Check that coordinates are in range and not (0, 0), the source's sentinel for "unknown"."""
    return F.expr(
        f"{lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180 AND ({lat} != 0 OR {lon} != 0)"
    )


def point(lat: str = "lat", lon: str = "lon") -> Column:
    """Convert latitude and longitude in degrees to a Cartesian struct of x, y and z."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    parallel_radius = F.cos(lat_rad) * EARTH_RADIUS_KM
    return F.struct(
        (parallel_radius * F.cos(lon_rad)).alias("x"),
        (parallel_radius * F.sin(lon_rad)).alias("y"),
        (F.sin(lat_rad) * EARTH_RADIUS_KM).alias("z"),
    )


def chord_distance(a: str, b: str) -> Column:
    """Return the Euclidean distance between two Cartesian point columns."""
    squared_diffs = (f"pow({a}.{axis} - {b}.{axis}, 2)" for axis in AXES)
    return F.expr(f"sqrt({' + '.join(squared_diffs)})")


def arc_to_chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to a chord distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(distance_km / (2 * EARTH_RADIUS_KM))


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a chord distance to a great-circle distance."""
    sine = chord_km / (2 * EARTH_RADIUS_KM)
    return F.asin(F.when(sine > 1, 1.0).otherwise(sine)) * (2 * EARTH_RADIUS_KM)
