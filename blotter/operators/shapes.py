"""Block group boundaries as DataFrames of shapes, polylines and edges.

A polyline is a ring, or a piece of one, represented by the coordinate arrays `xs` and `ys`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode_outer,
    expr,
    isnotnull,
    lit,
    sort_array,
)

from blotter.functions.wkt import parse_readable
from blotter.operators.joins import lookup_join, explode_pairs
from blotter.operators.sizing import ensure_parallelism
from blotter.scratch import materialize


def parse_shapes(
    block_groups: DataFrame, *keep_cols: str, keep_unreadable: bool = False
) -> DataFrame:
    """Return `geo_id`, `keep_cols` and `polygons` for each parseable shape with a non-null ID.

    With `keep_unreadable`, unparseable shapes are kept with null `polygons`. An existing `polygons` column is reused.
    """
    groups_with_id = block_groups.filter(col("geo_id").isNotNull())
    if "polygons" in groups_with_id.columns:
        return groups_with_id.filter(
            isnotnull("polygons") | lit(keep_unreadable)
        ).select("geo_id", *keep_cols, "polygons")
    explode = explode_outer if keep_unreadable else F.explode
    polygons = explode(parse_readable("blockgroup_geom")).alias("polygons")
    return ensure_parallelism(groups_with_id, "geo_id").select(
        "geo_id", *keep_cols, polygons
    )


def describe_shapes(shapes: DataFrame) -> DataFrame:
    """Add the `rings` and `edges` counts and the bounding box `xmin`, `ymin`, `xmax`, `ymax`."""
    return shapes.selectExpr("*", "flatten(flatten(polygons)) AS _points").selectExpr(
        "* EXCEPT (_points)",
        "array_size(flatten(polygons)) AS rings",
        "array_size(_points) - array_size(flatten(polygons)) AS edges",
        "array_min(_points.x) AS xmin",
        "array_min(_points.y) AS ymin",
        "array_max(_points.x) AS xmax",
        "array_max(_points.y) AS ymax",
    )


def shape_rings(shapes: DataFrame, key: str = "geo_id") -> DataFrame:
    """Return one polyline per ring, with the key of its shape."""
    return shapes.selectExpr(key, "explode(flatten(polygons)) AS ring").selectExpr(
        key, "ring.x AS xs", "ring.y AS ys"
    )


def extract_edges(polylines: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per edge, with `keep_cols` and the endpoints `x1`, `y1`, `x2`, `y2`.

    Edges are normalized to run west to east, or south to north if vertical. A shared border therefore
    has identical coordinates in both shapes, and results do not depend on ring orientation.
    """
    is_forward = "_from_x < _to_x OR _from_x = _to_x AND ys[_from] < ys[_from + 1]"
    return (
        polylines.selectExpr(
            *keep_cols,
            "xs",
            "ys",
            "posexplode(slice(xs, 2, size(xs))) AS (_from, _to_x)",
        )
        .selectExpr("*", "xs[_from] AS _from_x")
        .selectExpr(
            *keep_cols,
            "least(_from_x, _to_x) AS x1",
            f"ys[IF({is_forward}, _from, _from + 1)] AS y1",
            "greatest(_from_x, _to_x) AS x2",
            f"ys[IF({is_forward}, _from + 1, _from)] AS y2",
        )
    )


def find_adjacent_areas(rings: DataFrame) -> DataFrame:
    """Return ordered pairs (`geo_id`, `neighbour_id`) of shapes whose materialized rings share a vertex.

    `shared_points` counts the shared vertices, and `shares_edge` distinguishes a shared border from a corner.
    Vertices are treated as zero-length edges so that a single aggregation computes both.
    """
    vertices = _explode_vertices(rings).selectExpr(
        "geo_id", "x AS x1", "y AS y1", "x AS x2", "y AS y2"
    )
    is_vertex = expr("x1 = x2 AND y1 = y2")
    borders = (
        _shared(
            vertices.unionByName(extract_edges(rings, "geo_id")), "x1", "y1", "x2", "y2"
        )
        .groupBy("owners")
        .agg(count_if(is_vertex).alias("points"), count_if(~is_vertex).alias("edges"))
    )
    return (
        _pair_areas_by_border(borders)
        .groupBy("geo_id", "neighbour_id")
        .agg(
            expr("int(sum(points)) AS shared_points"),
            expr("sum(edges) > 0 AS shares_edge"),
        )
    )


def neighbour_links(polylines: DataFrame) -> DataFrame:
    """Return only the ID pairs of `find_adjacent_areas`, in a single pass over rings or ring pieces."""
    borders = (
        _shared(_explode_vertices(polylines), "x", "y").select("owners").distinct()
    )
    return _pair_areas_by_border(borders).distinct()


def connecting_links(polylines: DataFrame) -> DataFrame:
    """Link the smallest `geo_id` at each shared vertex to every shape at that vertex.

    This gives the same connected components as `neighbour_links` with fewer pairs.
    """
    vertices = materialize(_explode_vertices(polylines))
    id_bounds = vertices.groupBy("x", "y").agg(
        F.min("geo_id").alias("first"), F.max("geo_id").alias("last")
    )
    shared_vertices = materialize(id_bounds.filter("first < last").drop("last"))
    return (
        lookup_join(vertices, shared_vertices, ["x", "y"])
        .selectExpr("first AS geo_id", "geo_id AS neighbour_id")
        .distinct()
    )


def _explode_vertices(polylines: DataFrame) -> DataFrame:
    return polylines.selectExpr("*", "posexplode(xs) AS (i, x)").selectExpr(
        "geo_id", "x", "ys[i] AS y"
    )


def _shared(df: DataFrame, *coordinate_cols: str) -> DataFrame:
    """Return the vertices or edges shared by multiple shapes, with the shape IDs in `owners`.

    All shapes in one list are mutually adjacent, so its length is bounded by the square root of the pair count.
    """
    owners = sort_array(collect_set("geo_id")).alias("owners")
    return df.groupBy(*coordinate_cols).agg(owners).filter("size(owners) > 1")


def _pair_areas_by_border(borders: DataFrame) -> DataFrame:
    """Generate area pairs once per border rather than once per vertex."""
    return explode_pairs(borders, "owners", "geo_id", "neighbour_id")
