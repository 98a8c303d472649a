"""Spherical geometry for points given by the `longitude` and `latitude` columns, in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, cos, radians, sin

EARTH_RADIUS_METRES = 6_371_000.0

POINT_COLUMNS = ("longitude", "latitude")


def has_valid_coordinates() -> Column:
    """Check that both coordinates are in range. NaN is treated as out of range."""
    return col("latitude").between(-90.0, 90.0) & col("longitude").between(
        -180.0, 180.0
    )


def to_cartesian() -> tuple[Column, Column, Column]:
    """Convert the point to geocentric (x, y, z) coordinates in metres."""
    longitude = radians("longitude")
    latitude = radians("latitude")
    xy_radius = cos(latitude) * EARTH_RADIUS_METRES
    return (
        xy_radius * cos(longitude),
        xy_radius * sin(longitude),
        sin(latitude) * EARTH_RADIUS_METRES,
    )


def chord_length(arc_metres: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance, both in metres."""
    return 2 * EARTH_RADIUS_METRES * math.sin(arc_metres / (2 * EARTH_RADIUS_METRES))
