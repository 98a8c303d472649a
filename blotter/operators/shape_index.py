"""Point-in-polygon as an equi-join on grid cells.

Uses ray casting: a point is inside a shape if a northward ray crosses an odd number of its edges. Rings are
split into short pieces, and a piece only affects points in its bounding box extended down to the southern
bound of its ring. A point is therefore tested against only a few pieces, even in a lake with 10,000 edges.

Each piece is indexed under the cells of its extended box, on a grid chosen for its size. A point has one cell
per grid, so the join yields no duplicate pairs. Edge tests run in Spark's generated code.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from blotter.functions.sphere import POINT_COLUMNS
from blotter.operators.joins import SALT_COLUMN, find_hot_keys, lookup_join, salted_join
from blotter.operators.shapes import extract_edges, parse_shapes, shape_rings
from blotter.operators.sizing import fits_broadcast
from blotter.scratch import materialize

_EDGES_PER_PIECE = 64

# The level of a grid or piece is the base-2 logarithm of its size; dividing by a power of two is exact.
_LOWEST_LEVEL, _HIGHEST_LEVEL = -40, 1023
_LEVELS_PER_GRID = 3


@dataclass(frozen=True)
class EdgeModel:
    """SQL expressions that define the geometry of an edge between its endpoints.

    `south` and `north` bound a polyline through the vertices `xs`, `ys`. `passes_north` and `holds` test whether
    an edge `x1`, `y1`, `x2`, `y2` passes north of, or through, a point `_x`, `_y` within its x range.
    """

    south: str
    north: str
    passes_north: str
    holds: str


STRAIGHT = EdgeModel(
    south="array_min(ys)",
    north="array_max(ys)",
    passes_north="(x2 - x1) * (_y - y1) < (y2 - y1) * (_x - x1)",
    holds="_y >= least(y1, y2) AND _y <= greatest(y1, y2) AND (x2 - x1) * (_y - y1) = (y2 - y1) * (_x - x1)",
)


@dataclass(frozen=True)
class LocatedPoints:
    """A materialized lookup from each point to the `key` of every shape that strictly contains it."""

    found: DataFrame
    key: str

    def containing(self, df: DataFrame) -> DataFrame:
        """Return each row once per shape that contains its point, dropping unmatched rows."""
        return lookup_join(df, self.found, POINT_COLUMNS).select(*df.columns, self.key)


@dataclass(frozen=True)
class ShapeIndex:
    """A spatial index over the materialized ring pieces of a set of shapes.

    Attributes:
        pieces: `key`, the polyline `xs`, `ys`, its extended box `xmin`, `ymin`, `xmax`, `ymax`, and its `level`.
        grids: the grid level for each piece level. Most maps need only one grid.
        cells_per_piece: an upper bound on the mean number of cells that a piece is indexed under.
    """

    pieces: DataFrame
    grids: dict[int, int]
    cells_per_piece: float
    key: str
    edge_model: EdgeModel

    @classmethod
    def of_block_groups(cls, block_groups: DataFrame) -> "ShapeIndex":
        return cls.build(parse_shapes(block_groups))

    @classmethod
    def build(
        cls,
        shapes: DataFrame,
        key: str = "geo_id",
        edge_model: EdgeModel = STRAIGHT,
        lowest_level: int = _LOWEST_LEVEL,
    ) -> "ShapeIndex":
        """Index parsed shapes on grids no finer than `lowest_level`."""
        pieces = materialize(_split_into_pieces(shapes, key, edge_model, lowest_level))
        avg_width_ratio = expr("avg(least(xmax - xmin, ymax - ymin) / pow(2, level))")
        level_stats = pieces.groupBy("level").agg(
            F.count("*"), avg_width_ratio
        ).collect() or [(max(lowest_level, 0), 1, 1.0)]
        piece_counts = {level: count for level, count, _ in level_stats}
        width_ratios = {level: mean for level, _, mean in level_stats}
        grids = choose_grids(piece_counts, width_ratios)
        total_cells = sum(
            count * _max_cells_per_piece(level, grids[level], width_ratios[level])
            for level, count in piece_counts.items()
        )
        return cls(
            pieces, grids, total_cells / sum(piece_counts.values()), key, edge_model
        )

    def keys(self) -> DataFrame:
        """Return the distinct keys of the indexed shapes."""
        return self.pieces.select(self.key).distinct()

    def locate(self, df: DataFrame) -> DataFrame:
        """Return each row once per shape that strictly contains its point, dropping unmatched rows.

        Incidents are geocoded to a few points per street block, so containment is tested per distinct point.
        `df` is read several times.
        """
        return self.for_points_of(df).containing(df)

    def for_points_of(self, df: DataFrame) -> LocatedPoints:
        """Precompute point-in-polygon matches for reuse across jobs on `df` or its subsets."""
        return LocatedPoints(
            materialize(self.containing(df.select(*POINT_COLUMNS).distinct())), self.key
        )

    def containing(
        self, points: DataFrame, x: str = "longitude", y: str = "latitude"
    ) -> DataFrame:
        """Match points to shapes like `locate`, but in a single pass. Input rows must be distinct."""
        return self.touching(points, x, y).filter("NOT on_ring").drop("on_ring")

    def touching(
        self, points: DataFrame, x: str = "longitude", y: str = "latitude"
    ) -> DataFrame:
        """Return each row once per shape that has its point in the interior or on the boundary (`on_ring`).

        Input rows must be distinct. `x` and `y` are SQL expressions.
        """
        probes = self._rereadable(points).selectExpr(
            "*", f"{x} AS _x", f"{y} AS _y", self._each_grid()
        )
        probes_with_cells = probes.filter(
            "_x IS NOT NULL AND _y IS NOT NULL"
        ).selectExpr("*", _cell_id(_cell("_x"), _cell("_y")))
        candidates = self._with_pieces(probes_with_cells).filter(
            "_x >= xmin AND _x <= xmax AND _y >= ymin AND _y <= ymax"
        )
        # With a single grid, a point's candidates are all in one partition, so counting crossings needs no shuffle.
        partition_cols = (
            [name for name in ("_cell", SALT_COLUMN) if name in candidates.columns]
            if len(self._levels) == 1
            else []
        )
        crosses_ray = f"_x < x2 AND {self.edge_model.passes_north}"
        return (
            extract_edges(
                candidates, *partition_cols, *points.columns, self.key, "_x", "_y"
            )
            .filter("_x >= x1 AND _x <= x2")
            .groupBy(*partition_cols, *points.columns, self.key)
            .agg(
                expr(f"bool_or({self.edge_model.holds}) AS on_ring"),
                expr(f"count_if({crosses_ray}) AS _crossed"),
            )
            .filter("on_ring OR _crossed % 2 = 1")
            .drop(*partition_cols, "_crossed")
        )

    def edges_in(self, boxes: DataFrame, where_grid: str = "true") -> DataFrame:
        """Join each box (`west`, `south`, `east`, `north`) to the straight edges whose bounding boxes intersect it.

        The result may contain duplicate pairs. A box is replicated to every cell it covers, so it should not be
        much larger than a cell. Use the SQL predicate `where_grid` on the level `_grid` to filter the grids.
        """
        probes = (
            self._rereadable(boxes)
            .selectExpr("*", self._each_grid())
            .filter(where_grid)
        )
        candidates = self._with_pieces(
            _explode_to_cells(probes, "west", "south", "east", "north")
        ).filter("east >= xmin AND west <= xmax AND north >= ymin AND south <= ymax")
        return extract_edges(candidates, *boxes.columns, self.key).filter(
            "east >= x1 AND west <= x2 AND north >= least(y1, y2) AND south <= greatest(y1, y2)"
        )

    def gridded_pieces(self) -> DataFrame:
        """Return the pieces with their assigned grid level as `_grid`."""
        cases = " ".join(
            f"WHEN {level} THEN {grid}" for level, grid in self.grids.items()
        )
        return self.pieces.selectExpr(
            "* EXCEPT (level)", f"CASE level {cases} END AS _grid"
        )

    @property
    def _levels(self) -> list[int]:
        return sorted(set(self.grids.values()))

    @cached_property
    def _is_small(self) -> bool:
        return fits_broadcast(self.pieces, self.cells_per_piece)

    def _each_grid(self) -> str:
        return f"explode(array({', '.join(map(str, self._levels))})) AS _grid"

    def _rereadable(self, df: DataFrame) -> DataFrame:
        """Materialize `df` if the index is too large to broadcast, as it is scanned for hot cells before the shuffle."""
        return df if self._is_small else materialize(df)

    def _with_pieces(self, probes: DataFrame) -> DataFrame:
        pieces_by_cell = _explode_to_cells(
            self.gridded_pieces(), "xmin", "ymin", "xmax", "ymax"
        ).drop("_grid")
        if self._is_small:
            return probes.join(broadcast(pieces_by_cell), "_cell")
        # Spark's size estimate ignores the replication of pieces, so hint a sort-merge join to prevent a broadcast.
        return salted_join(
            probes,
            pieces_by_cell.hint("merge"),
            ["_cell"],
            find_hot_keys(probes, ["_cell"]),
        )


def choose_grids(
    piece_counts: dict[int, int], width_ratios: dict[int, float] | None = None
) -> dict[int, int]:
    """Choose a grid for each level from its piece count and relative piece width (square by default).

    Every point probes every grid, so pieces use the median piece's grid unless they would cover far
    more of its cells than all other pieces, or too many of them would fall into a single cell.
    """
    width_ratios = width_ratios or dict.fromkeys(piece_counts, 1.0)
    levels = sorted(piece_counts)
    total = sum(piece_counts.values())
    median_level = next(
        level
        for level, cumulative in zip(levels, accumulate(map(piece_counts.get, levels)))
        if 2 * cumulative >= total
    )

    def fits_median_grid(level: int) -> bool:
        if level >= median_level:
            return (
                piece_counts[level]
                * _max_cells_per_piece(level, median_level, width_ratios[level])
                <= 4 * total
            )
        return (
            min(piece_counts[level], _max_cells_per_piece(median_level, level)) <= 1_100
        )

    def round_to_grid_level(level: int) -> int:
        return min(
            median_level
            + _LEVELS_PER_GRID * round((level - median_level) / _LEVELS_PER_GRID),
            _HIGHEST_LEVEL,
        )

    return {
        level: median_level if fits_median_grid(level) else round_to_grid_level(level)
        for level in levels
    }


def _max_cells_per_piece(
    level: int, grid_level: int, width_ratio: float = 1.0
) -> float:
    """Return an upper bound on the cells covered by a piece whose shorter side is `width_ratio` of its level's size."""
    length = 2.0 ** min(max(level - grid_level, 0), _HIGHEST_LEVEL)
    return (length + 1) * min(length + 1, width_ratio * length + 2)


def _split_into_pieces(
    shapes: DataFrame, key: str, edge_model: EdgeModel, lowest_level: int
) -> DataFrame:
    # The last term keeps cell indices small, even for a tiny shape far from the origin.
    size_sql = "greatest(xmax - xmin, ymax - ymin, (1 + abs(xmin) + abs(ymin)) * 1e-9)"
    return (
        shape_rings(shapes, key)
        .selectExpr("*", f"{edge_model.south} AS ymin")
        .selectExpr(
            "*", f"explode(sequence(1, size(xs) - 1, {_EDGES_PER_PIECE})) AS start"
        )
        .selectExpr(
            key,
            "ymin",
            *(
                f"slice({axis}, start, {_EDGES_PER_PIECE + 1}) AS {axis}"
                for axis in ("xs", "ys")
            ),
        )
        .selectExpr(
            "*",
            "array_min(xs) AS xmin",
            "array_max(xs) AS xmax",
            f"{edge_model.north} AS ymax",
        )
        .selectExpr(
            "*",
            f"int(ceil(greatest(least(log2({size_sql}), {_HIGHEST_LEVEL}), {lowest_level}))) AS level",
        )
    )


def _explode_to_cells(
    boxes: DataFrame, west: str, south: str, east: str, north: str
) -> DataFrame:
    return (
        boxes.selectExpr(
            "*", f"explode(sequence({_cell(west)}, {_cell(east)})) AS _column"
        )
        .selectExpr("*", f"explode(sequence({_cell(south)}, {_cell(north)})) AS _row")
        .selectExpr("* EXCEPT (_column, _row)", _cell_id("_column", "_row"))
    )


def _cell(coordinate: str) -> str:
    return f"floor({coordinate} / pow(2, _grid))"


def _cell_id(column: str, row: str) -> str:
    """Return SQL that hashes the grid level, column and row into a single join key.

    One number sorts and hashes faster than three. The bounding box filter handles hash collisions.
    """
    return f"xxhash64(_grid, {column}, {row}) AS _cell"
