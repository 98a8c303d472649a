"""Find shapes whose interiors intersect.

Together, the boundaries divide the plane into faces, each entirely inside or outside any given
shape. Every face is bounded below by a segment of some edge. It is therefore enough to split edges at
their intersections, sample a point just north of each segment and find the points inside multiple shapes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, count, lag, sort_array

from blotter.operators.joins import explode_pairs
from blotter.operators.shape_index import ShapeIndex
from blotter.operators.shapes import extract_edges
from blotter.scratch import materialize

_EDGE_COLUMNS = ["x1", "y1", "x2", "y2"]

# Scaled to the coordinates: well above their rounding error, but under a micrometre on the globe.
_EPSILON_SQL = "((abs(x1) + abs(x2) + abs(y1) + abs(y2)) * 1e-14)"


def find_overlapping_pairs(index: ShapeIndex) -> DataFrame:
    """Return one row per pair of indexed shapes (`first` < `second`) with a point strictly inside both.

    Pairs are generated once per distinct set of overlapping shapes, and every such pair is a true overlap.
    """
    sample_points = _sample_points_above_segments(_split_edges(index)).distinct()
    overlap_sets = (
        index.containing(sample_points, "x", "y")
        .withColumn("depth", count("*").over(Window.partitionBy("x", "y")))
        .filter("depth > 1")
        .groupBy("x", "y")
        .agg(sort_array(collect_list(index.key)).alias("shapes"))
        .select("shapes")
        .distinct()
    )
    return (
        explode_pairs(overlap_sets, "shapes", "first", "second")
        .filter("first < second")
        .distinct()
    )


def _split_edges(index: ShapeIndex) -> DataFrame:
    """Split edges at their intersections, with `cut` holding the x coordinate of each segment's eastern end.

    Each edge is matched against edges on its own grid and coarser ones, and both are split where they intersect.
    """
    edges = materialize(
        extract_edges(index.gridded_pieces(), "_grid")
        .groupBy(*_EDGE_COLUMNS)
        .agg(F.min("_grid").alias("own"))
    )
    bounding_boxes = edges.toDF("u1", "v1", "u2", "v2", "own").selectExpr(
        "*",
        "u1 AS west",
        "least(v1, v2) AS south",
        "u2 AS east",
        "greatest(v1, v2) AS north",
    )
    intersections = (
        index.edges_in(bounding_boxes, where_grid="_grid >= own")
        .filter("u1 < x2 AND x1 < u2")
        .selectExpr(
            "stack(2, x1, y1, x2, y2, u1, v1, u2, v2, u1, v1, u2, v2, x1, y1, x2, y2)"
            " AS (x1, y1, x2, y2, u1, v1, u2, v2)"
        )
        .selectExpr(
            "*",
            "(x2 - x1) * (v1 - y1) - (y2 - y1) * (u1 - x1) AS side1",
            "(x2 - x1) * (v2 - y1) - (y2 - y1) * (u2 - x1) AS side2",
        )
        .filter("sign(side1) != sign(side2)")
        .selectExpr(
            *_EDGE_COLUMNS, "u1 + (u2 - u1) * try_divide(side1, side1 - side2) AS cut"
        )
        .filter("x1 < cut AND cut < x2")
    )
    return intersections.unionByName(edges.selectExpr(*_EDGE_COLUMNS, "x2 AS cut"))


def _sample_points_above_segments(segments: DataFrame) -> DataFrame:
    segment_start = coalesce(
        lag("cut").over(Window.partitionBy(*_EDGE_COLUMNS).orderBy("cut")), "x1"
    )
    return (
        segments.withColumn("start", segment_start)
        .filter(f"cut - start > {_EPSILON_SQL}")
        .selectExpr(
            "*", "(start + cut) / 2 AS x", "try_divide(y2 - y1, x2 - x1) AS slope"
        )
        .selectExpr(
            "x", f"y1 + slope * (x - x1) + (1 + abs(slope)) * {_EPSILON_SQL} AS y"
        )
    )
