"""Radius search on the globe without enumerating every pair of rows."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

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

# A distance check is much cheaper than another pass, so only very dense cells are subdivided.
DENSE_CELL_THRESHOLD = 512
_REFINEMENT_FACTOR = 4


def find_groups_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    metres: float,
    within: Sequence[str] = (),
    crowd: int = DENSE_CELL_THRESHOLD,
    where: str = "true",
    **aggregates: Callable[[str], Column],
) -> tuple[DataFrame, DataFrame]:
    """Group the targets and find the groups within `metres` of each probe.

    Returns two DataFrames: the probes, with one row per `group` in range, and the targets, with one row
    per `group` they belong to. Among rows that match on the `within` columns, a probe and a target share
    exactly one group if they are in range of each other, and none otherwise. Callers can therefore
    aggregate per group, regardless of its size.

    `aggregates` maps target columns to `F.sum`, `F.min` or `F.max`. Each probe row includes its group's aggregates.
    A group and all its subgroups are pruned unless the SQL predicate `where` holds for the probe and the group.

    Rows at the same point always form a group. A grid cell with more than `crowd` points is also a group
    for probes whose radius covers all of it; probes that cover only part of it continue on a finer grid.
    Both inputs need valid `longitude` and `latitude` values, and are read more than once.
    """
    radius = chord_length(metres)
    cell_key = [*within, *CELL_COLUMNS]
    cell_size = _REFINEMENT_FACTOR * radius
    agg_exprs = [
        F.count("*").alias("_parts"),
        *(agg_func(name).alias(name) for name, agg_func in aggregates.items()),
    ]
    bounds_exprs = [
        expr(f"{agg_name}({axis}) AS {axis}_{agg_name}")
        for axis in AXES
        for agg_name in ("min", "max")
    ]
    cartesian_targets = with_cartesian_coordinates(targets)
    sites = materialize(
        cartesian_targets.groupBy(*within, *AXES).agg(*agg_exprs).drop("_parts")
    )
    active_probes = explode_to_nearby_cells(
        with_cartesian_coordinates(probes), radius, cell_size
    )

    matches, dense_sites = [], []
    for level in count(1):
        sites = sites.drop(*CELL_COLUMNS).selectExpr("*", *cell_exprs(cell_size))
        dense_cells = materialize(
            sites.groupBy(*cell_key)
            .agg(*agg_exprs, *bounds_exprs)
            .filter(col("_parts") > crowd)
        )
        has_dense_cells = not dense_cells.isEmpty()
        sparse_sites = (
            lookup_join(sites, dense_cells, cell_key, "left_anti")
            if has_dense_cells
            else sites
        )
        site_candidates = lookup_join(
            active_probes,
            sparse_sites.select(*cell_key, *aggregates, _group_key(0, AXES)),
            cell_key,
        )
        matches.append(
            site_candidates.filter(
                expr(where)
                & is_within_distance(
                    (f"{axis} - group.{axis}" for axis in AXES), radius
                )
            )
        )
        if not has_dense_cells:
            break

        sites = materialize(lookup_join(sites, dense_cells, cell_key, "left_semi"))
        dense_sites.append(
            sites.select(*within, *AXES, _group_key(level, CELL_COLUMNS))
        )
        min_deltas = (
            f"greatest(0, {axis}_min - {axis}, {axis} - {axis}_max)" for axis in AXES
        )
        max_deltas = (
            f"greatest({axis} - {axis}_min, {axis}_max - {axis})" for axis in AXES
        )
        cell_candidates = materialize(
            lookup_join(active_probes, dense_cells, cell_key)
            .filter(expr(where) & is_within_distance(min_deltas, radius))
            .select(
                *active_probes.columns,
                *aggregates,
                is_within_distance(max_deltas, radius).alias("_whole"),
            )
        )
        matches.append(
            cell_candidates.filter("_whole").select(
                "*", _group_key(level, CELL_COLUMNS)
            )
        )
        cell_size /= _REFINEMENT_FACTOR
        subcells = sites.selectExpr(
            *cell_key, f"struct({', '.join(cell_exprs(cell_size))}) AS _part"
        ).distinct()
        active_probes = lookup_join(
            cell_candidates.filter("NOT _whole"), subcells, cell_key
        ).select(*probes.columns, *AXES, "_part.*")

    memberships = [cartesian_targets.select("*", _group_key(0, AXES))]
    if dense_sites:
        memberships.append(
            lookup_join(
                cartesian_targets,
                reduce(DataFrame.union, dense_sites),
                [*within, *AXES],
            )
        )
    return _union_parts(matches, [*probes.columns, *aggregates]), _union_parts(
        memberships, targets.columns
    )


def _group_key(level: int, coordinate_cols: Sequence[str]) -> Column:
    fields = ", ".join(
        f"double({name}) AS {axis}" for name, axis in zip(coordinate_cols, AXES)
    )
    return expr(f"struct({level} AS level, {fields}) AS group")


def _union_parts(dfs: list[DataFrame], columns: list[str]) -> DataFrame:
    return reduce(DataFrame.union, (df.select(*columns, "group") for df in dfs))
