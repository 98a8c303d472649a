"""Link nearby sites with a cost that grows only linearly in dense areas.

Space and time are divided into cells small enough that all sites in a cell are within the proximity threshold.
A cell can then be treated as a single node, and one nearby pair of sites is enough to link two nodes.

Sites in sparse cells are compared with all surrounding sites; any site has a bounded number of sparse-cell
sites near it. Two dense cells are never compared pairwise. Their bounding boxes are subdivided until one
pair of sites confirms the link, or no pair of boxes remains within the threshold.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    expr,
    first,
    sequence,
    struct,
)

from blotter.functions.localtime import floor_div, to_micros
from blotter.functions.sphere import chord_length
from blotter.operators.joins import lookup_join
from blotter.operators.space import (
    AXES,
    CELL_COLUMNS,
    is_within_distance,
    cell_exprs,
    explode_to_nearby_cells,
    with_cartesian_coordinates,
)
from blotter.scratch import materialize

_DENSE_CELL_THRESHOLD = 32
# Slightly more than the diagonal of a unit cube.
_CELLS_PER_RADIUS = 1.75
# Join cells are much wider, so few sites lie near a cell boundary and need to be replicated across it.
_RADII_PER_JOIN_CELL = 4
_SPLITS = 4
# At this level a box is a trillionth of the radius, which is below the precision of the coordinates.
_FINEST_LEVEL = 20


@dataclass(frozen=True)
class ProximityThreshold:
    """A maximum distance on the globe in `metres` and an optional maximum time `span` on `at` (microseconds)."""

    metres: float
    span: timedelta | None = None

    @property
    def axes(self) -> tuple[str, ...]:
        return (*AXES, "at") if self.span else AXES

    def holds(self, delta_sql: Callable[[str], str]) -> Column:
        """Build the proximity predicate from a function that returns SQL for the difference along an axis."""
        within_radius = is_within_distance(
            map(delta_sql, AXES), chord_length(self.metres)
        )
        return (
            within_radius & expr(f"abs({delta_sql('at')}) <= {to_micros(self.span)}")
            if self.span
            else within_radius
        )

    def cell(self) -> Column:
        return (
            array_append(self.box(0), floor_div(col("at"), to_micros(self.span)))
            if self.span
            else self.box(0)
        )

    def box(self, level: int) -> Column:
        """Return the index of the subcell that contains a site after `level` subdivisions."""
        scaled_coords = [
            f"{axis} / {chord_length(self.metres) / _CELLS_PER_RADIUS}D"
            for axis in AXES
        ]
        scaled_coords += (
            [f"pmod(at, {to_micros(self.span)}) / {to_micros(self.span)}"]
            if self.span
            else []
        )
        return expr(
            "array("
            + ", ".join(f"floor({coord} * {_SPLITS**level})" for coord in scaled_coords)
            + ")"
        )


def assign_nodes(
    sites: DataFrame, threshold: ProximityThreshold, min_events: int = 1
) -> DataFrame:
    """Assign a `node` to each site and materialize the result for `find_nearby_node_pairs`.

    `sites` must be materialized, with a unique numeric `site` ID, an `events` count and valid coordinates. Sites
    in a cell with at least `min_events` share the smallest site ID as their node; any other site is its own node.
    """
    sites_with_cells = with_cartesian_coordinates(sites).withColumn(
        "_cell", threshold.cell()
    )
    cell_nodes = (
        sites_with_cells.groupBy("_cell")
        .agg(
            F.min("site").alias("node"),
            F.sum("events").alias("_events"),
            (count("*") > _DENSE_CELL_THRESHOLD).alias("_crowded"),
        )
        .filter(col("_events") >= min_events)
    )
    return materialize(
        lookup_join(sites_with_cells, cell_nodes, ["_cell"], "left").selectExpr(
            *sites.columns,
            *AXES,
            "coalesce(node, site) AS node",
            "_crowded IS TRUE AS _crowded",
        )
    )


def find_nearby_node_pairs(
    sites: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Pair each `node` with itself and with every `other` node that has a site near one of its own.

    A single-site node gets all its pairs, with `events` counting the other node's events within the threshold.
    Other pairs may appear in one direction only, and their `events` sum to at least the node's own count.
    """
    sparse_sites = sites.filter("NOT _crowded").select("node", *threshold.axes)
    all_sites = sites.selectExpr("node AS other", "events", *threshold.axes)
    sparse_pairs = _proximity_join(all_sites, sparse_sites, threshold).filter(
        threshold.holds(lambda axis: f"{axis} - _met.{axis}")
    )
    pair_dfs = [sparse_pairs.select("node", "other", "events")]

    dense_sites = sites.filter("_crowded")
    if not dense_sites.isEmpty():
        pair_dfs.append(dense_sites.selectExpr("node", "node AS other", "events"))
        pair_dfs.append(
            _link_dense_cells(dense_sites, threshold).selectExpr(
                "node", "other", "0 AS events"
            )
        )
    return (
        reduce(DataFrame.union, pair_dfs)
        .groupBy("node", "other")
        .agg(F.sum("events").alias("events"))
    )


def _proximity_join(
    left: DataFrame, right: DataFrame, threshold: ProximityThreshold, slack: int = 1
) -> DataFrame:
    """Return each pair that may be within `slack` times the threshold once, with `right`'s coordinates in `_met`."""
    radius = slack * chord_length(threshold.metres)
    join_keys = list(CELL_COLUMNS)
    left = explode_to_nearby_cells(left, radius, _RADII_PER_JOIN_CELL * radius)
    right = right.selectExpr("*", *cell_exprs(_RADII_PER_JOIN_CELL * radius))
    if threshold.span:
        span = slack * to_micros(threshold.span)
        first_period, period, last_period = (
            floor_div(col("at") + offset, _RADII_PER_JOIN_CELL * span)
            for offset in (-span, 0, span)
        )
        left = left.withColumn("_period", explode(sequence(first_period, last_period)))
        right = right.withColumn("_period", period)
        join_keys.append("_period")
    return lookup_join(
        left,
        right.withColumn("_met", struct(*threshold.axes)).drop(*threshold.axes),
        join_keys,
    )


def _link_dense_cells(
    dense_sites: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Return the pairs of dense cells (`node` < `other`) that have a pair of sites within the threshold."""
    cell_extents = _compute_extents(
        dense_sites.withColumn("part", threshold.box(0)), ["node", "part"], threshold
    )
    # Any two sites in linked cells are at most three times the threshold apart.
    candidates = _proximity_join(
        cell_extents.toDF("other", "other_part", "other_extent").select(
            "*", "other_extent.sample.*"
        ),
        cell_extents.select("*", "extent.sample.*"),
        threshold,
        slack=3,
    ).filter("node < other")
    boxes_in_range = threshold.holds(
        lambda axis: f"greatest(0, extent.low.{axis} - other_extent.high.{axis}, other_extent.low.{axis} - extent.high.{axis})"
    )
    samples_in_range = threshold.holds(
        lambda axis: f"extent.sample.{axis} - other_extent.sample.{axis}"
    ).alias("proven")

    links = []
    for level in range(_FINEST_LEVEL + 1):
        pairs = materialize(
            candidates.filter(boxes_in_range).select(
                "node", "part", "other", "other_part", samples_in_range
            )
        )
        links.append(pairs.filter("proven").select("node", "other").distinct())
        unresolved = pairs.join(links[-1], ["node", "other"], "left_anti").selectExpr(
            "node", "part AS box", "other", "other_part AS other_box"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, links)
        boxes = unresolved.selectExpr(
            "stack(2, node, box, other, other_box) AS (node, box)"
        ).distinct()
        sites_in_boxes = lookup_join(
            dense_sites.withColumn("box", threshold.box(level)),
            boxes,
            ["node", "box"],
            "left_semi",
        )
        subcells = _compute_extents(
            sites_in_boxes.withColumn("part", threshold.box(level + 1)),
            ["node", "box", "part"],
            threshold,
        )
        other_subcells = subcells.toDF(
            "other", "other_box", "other_part", "other_extent"
        )
        candidates = unresolved.join(subcells, ["node", "box"]).join(
            other_subcells, ["other", "other_box"]
        )
    raise ArithmeticError(
        "some sites are so nearly at the reach from each other that rounding decides their link"
    )


def _compute_extents(
    sites: DataFrame, keys: list[str], threshold: ProximityThreshold
) -> DataFrame:
    """Materialize an `extent` per key: the bounding box corners `low` and `high`, and one `sample` site."""
    low, high = (
        struct(*(agg_func(axis).alias(axis) for axis in threshold.axes))
        for agg_func in (F.min, F.max)
    )
    # All first() aggregates read the same row and, unlike min() on a struct, need no sort.
    sample = struct(*(first(axis).alias(axis) for axis in threshold.axes))
    extent = struct(low.alias("low"), high.alias("high"), sample.alias("sample"))
    return materialize(sites.groupBy(*keys).agg(extent.alias("extent")))
