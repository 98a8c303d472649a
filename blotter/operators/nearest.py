"""Nearest-shape search within a maximum distance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from blotter.functions.sphere import POINT_COLUMNS
from blotter.operators.shape_index import ShapeIndex

_TIE_TOLERANCE_DEGREES = 1e-9


def find_nearest_shape(
    points: DataFrame, index: ShapeIndex, max_distance: float
) -> DataFrame:
    """Return the key of the nearest shape for each distinct point with a ring within `max_distance` degrees.

    Distances that differ only by rounding error count as ties, which are broken by the smallest key.
    """
    margin = max_distance + 2 * _TIE_TOLERANCE_DEGREES
    search_boxes = points.selectExpr(
        *POINT_COLUMNS,
        f"longitude - {margin}D AS west",
        f"latitude - {margin}D AS south",
        f"longitude + {margin}D AS east",
        f"latitude + {margin}D AS north",
    )
    distances = (
        index.edges_in(search_boxes)
        .selectExpr(
            "*",
            "x2 - x1 AS dx",
            "y2 - y1 AS dy",
            "longitude - x1 AS px",
            "latitude - y1 AS py",
        )
        .selectExpr(
            "*",
            "least(1, greatest(0, try_divide(px * dx + py * dy, dx * dx + dy * dy))) AS along",
        )
        .selectExpr("*", "px - along * dx AS gap_x", "py - along * dy AS gap_y")
        .groupBy(*POINT_COLUMNS, index.key)
        .agg(expr("sqrt(min(gap_x * gap_x + gap_y * gap_y)) AS distance"))
    )
    return (
        distances.withColumn(
            "least", F.min("distance").over(Window.partitionBy(*POINT_COLUMNS))
        )
        .filter(
            (col("least") <= max_distance)
            & (col("distance") <= col("least") + _TIE_TOLERANCE_DEGREES)
        )
        .groupBy(*POINT_COLUMNS)
        .agg(F.min(index.key).alias(index.key))
    )
