"""Spatial joins for spherical polygons, whose edges are great-circle arcs and whose rings enclose the smaller area.

Each ring is projected onto the longitude/latitude plane, where its edges become curves. The
planar `ShapeIndex` is then reused with an edge model that describes those curves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    atan2,
    col,
    concat,
    cos,
    degrees,
    flatten,
    forall,
    greatest,
    least,
    lit,
    pi,
    radians,
    signum,
    sin,
    size,
    struct,
    tan,
    transform,
    when,
    zip_with,
)

from blotter.functions.numbers import array_sum
from blotter.functions.sphere import has_valid_coordinates
from blotter.operators.shape_index import EdgeModel, ShapeIndex
from blotter.operators.shapes import parse_shapes

# Clamp vertices about 1 mm and points about 0.1 mm inside the map bounds, so that nothing lies on the boundary.
_CORNER_MARGIN, _POINT_MARGIN = 1e-8, 1e-9


def _arc_latitude_bound_sql(latitude: str) -> str:
    """Return SQL bounding an arc's latitude, whose tangent is at most 1 / cos(half the width) times the endpoints'."""
    half_width = "radians(least(array_max(xs) - array_min(xs), 180)) / 2"
    return f"degrees(atan2(tan(radians({latitude})), cos({half_width})))"


GREAT_CIRCLE = EdgeModel(
    south=f"least(array_min(ys), {_arc_latitude_bound_sql('array_min(ys)')})",
    north=f"greatest(array_max(ys), {_arc_latitude_bound_sql('array_max(ys)')})",
    passes_north="""IF(x2 - x1 = 360, y1 > _y,
        tan(radians(_y)) * sin(radians(x2 - x1))
        < tan(radians(y1)) * sin(radians(x2 - _x)) + tan(radians(y2)) * sin(radians(_x - x1)))""",
    holds="false",
)


def geodesic_spatial_join(
    points_df: DataFrame, block_groups_df: DataFrame
) -> DataFrame:
    """Join each distinct row to every block group that contains its point. Boundary points may fall on either side.

    Points and shapes with out-of-range coordinates are dropped.
    """
    shapes_df = parse_shapes(block_groups_df).filter(
        forall(flatten("polygons"), lambda ring: _is_within_bounds(ring, 180, 90))
    )
    planar_df = shapes_df.withColumn(
        "polygons", transform(flatten("polygons"), _to_planar_rings)
    )
    index = ShapeIndex.build(planar_df, edge_model=GREAT_CIRCLE)
    clamped_df = points_df.filter(has_valid_coordinates()).withColumns(
        {
            "_longitude": _clamp(col("longitude"), 180 - _POINT_MARGIN),
            "_latitude": _clamp(col("latitude"), 90 - _POINT_MARGIN),
        }
    )
    return index.containing(clamped_df, "_longitude", "_latitude").drop(
        "_longitude", "_latitude"
    )


def _to_planar_rings(ring: Column) -> Column:
    """Return planar rings with the same interior. Most rings are far from the poles and date line and are unchanged."""
    is_planar_safe = (array_max(ring.x) - array_min(ring.x) < 180) & _is_within_bounds(
        ring, 179, 89
    )
    return when(is_planar_safe, array(ring)).otherwise(
        _flatten_ring(transform(ring, _clamp_to_map_bounds))
    )


def _is_within_bounds(
    ring: Column, max_longitude: float, max_latitude: float
) -> Column:
    def max_abs(values: Column) -> Column:
        return greatest(array_max(values), -array_min(values))

    return (max_abs(ring.x) <= max_longitude) & (max_abs(ring.y) <= max_latitude)


def _flatten_ring(ring: Column) -> Column:
    """Project a ring onto the plane, rerouting date line crossings along the top edge of the map.

    An odd number of crossings puts the north pole inside the ring. If the pole ends up on the wrong side,
    the map's bounding box is added as a second ring, which swaps the interior and exterior.
    """
    starts = F.slice(ring, 1, size(ring) - 1)
    ends = F.slice(ring, 2, size(ring))
    planar_ring = concat(
        F.slice(ring, 1, 1), flatten(zip_with(starts, ends, _route_edge))
    )
    crossings = array_sum(
        zip_with(starts, ends, lambda a, b: _crosses_date_line(a, b).cast("double"))
    )
    contains_north_pole = (
        F.abs(array_sum(zip_with(starts, ends, _area_to_south_pole))) > 2 * pi()
    )
    map_bounds = array(
        *(
            _point(x, y)
            for x, y in [(-180, -90), (180, -90), (180, 90), (-180, 90), (-180, -90)]
        )
    )
    return array_compact(
        array(
            planar_ring, when(contains_north_pole != (crossings % 2 == 1), map_bounds)
        )
    )


def _route_edge(a: Column, b: Column) -> Column:
    longitude = signum(a.x) * 180
    offset_a = radians(180 - F.abs(a.x))
    offset_b = radians(180 - F.abs(b.x))
    numerator = tan(radians(a.y)) * sin(offset_b) + tan(radians(b.y)) * sin(offset_a)
    latitude = degrees(atan2(numerator, F.abs(sin(offset_a + offset_b))))
    rerouted = array(
        _point(longitude, latitude),
        _point(longitude, 90),
        _point(-longitude, 90),
        _point(-longitude, latitude),
        b,
    )
    return when(_crosses_date_line(a, b), rerouted).otherwise(array(b))


def _crosses_date_line(a: Column, b: Column) -> Column:
    return F.abs(b.x - a.x) > 180


def _area_to_south_pole(a: Column, b: Column) -> Column:
    """Return the signed area of the triangle formed by an edge and the south pole on the unit sphere."""
    tan_product = tan(radians(90 + a.y) / 2) * tan(radians(90 + b.y) / 2)
    delta_longitude = radians(b.x - a.x)
    return 2 * atan2(
        tan_product * sin(delta_longitude), 1 + tan_product * cos(delta_longitude)
    )


def _clamp_to_map_bounds(point: Column) -> Column:
    return _point(
        _clamp(point.x, 180 - _CORNER_MARGIN), _clamp(point.y, 90 - _CORNER_MARGIN)
    )


def _clamp(value: Column, limit: float) -> Column:
    return greatest(least(value, lit(limit)), lit(-limit))


def _point(x: Column | float, y: Column | float) -> Column:
    return struct(lit(x).cast("double").alias("x"), lit(y).cast("double").alias("y"))
