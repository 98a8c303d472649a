"""3D Cartesian coordinates and a cubic spatial grid, which need no special cases for the poles or the antimeridian."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from blotter.functions.sphere import to_cartesian

AXES = ("_x", "_y", "_z")
CELL_COLUMNS = ("_x_cell", "_y_cell", "_z_cell")


def with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Add the `AXES` columns, in metres. Adding zero normalizes -0.0 to 0.0, so equal points also match as keys."""
    return df.withColumns(
        {axis: coordinate + 0.0 for axis, coordinate in zip(AXES, to_cartesian())}
    )


def cell_exprs(cell_size: float) -> list[str]:
    """Return SQL expressions for the `CELL_COLUMNS` of the grid cell that contains a row."""
    return [
        f"floor({axis} / {cell_size}D) AS {cell_col}"
        for axis, cell_col in zip(AXES, CELL_COLUMNS)
    ]


def explode_to_nearby_cells(
    df: DataFrame, radius: float, cell_size: float
) -> DataFrame:
    """Replicate each row once per grid cell that may contain a point within `radius` of it."""
    for axis, cell_col in zip(AXES, CELL_COLUMNS):
        min_cell, max_cell = (
            f"floor(({axis} {sign} {radius}D) / {cell_size}D)" for sign in "-+"
        )
        df = df.selectExpr(
            "*", f"explode(sequence({min_cell}, {max_cell})) AS {cell_col}"
        )
    return df


def is_within_distance(offsets: Iterable[str], max_distance: float) -> Column:
    """Check whether a vector, given as one SQL expression per axis, is no longer than `max_distance`."""
    return expr(
        " + ".join(f"({offset}) * ({offset})" for offset in offsets)
        + f" <= {max_distance * max_distance}D"
    )
