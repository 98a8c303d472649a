"""Topology-preserving boundary simplification for adjacent shapes.

Vertices where borders meet or diverge are pinned. Between them, Douglas-Peucker selects the same
vertices in either direction, so both shapes sharing a border get the same line. A shortcut (a new edge
that skips vertices) is then reverted if it would sweep over any other vertex, so borders never cross.
"""

import sys
from itertools import count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    flatten,
    pandas_udf,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from blotter.operators.joins import lookup_join
from blotter.operators.shape_index import ShapeIndex
from blotter.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RING_KEYS = ["geo_id", "polygon_number", "ring_number"]


def simplify_shapes(shapes: DataFrame, tolerance: float) -> DataFrame:
    """Simplify parsed shapes so that every dropped vertex lies within `tolerance` of the new boundary.

    `shapes` is read several times.
    """
    rings = shapes.select(
        "geo_id", posexplode("polygons").alias("polygon_number", "polygon")
    ).select(
        "geo_id", "polygon_number", posexplode("polygon").alias("ring_number", "ring")
    )
    vertices = materialize(_find_vertices(rings))
    segments = materialize(
        _simplify_to_segments(_with_pinned_indices(rings, vertices), tolerance)
    )
    checked_segments = lookup_join(
        segments,
        materialize(_find_unsafe_shortcuts(segments, vertices)),
        ["shortcut"],
        "left",
    )
    retained_points = expr("slice(points, 1, IF(unsafe, size(points) - 1, 1))")
    return (
        checked_segments.repartition("geo_id")
        .groupBy(*_RING_KEYS)
        .agg(flatten(_collect_ordered("start", retained_points)).alias("open"))
        .groupBy("geo_id", "polygon_number")
        .agg(
            _collect_ordered(
                "ring_number", concat("open", F.slice("open", 1, 1))
            ).alias("polygon")
        )
        .groupBy("geo_id")
        .agg(_collect_ordered("polygon_number", col("polygon")).alias("polygons"))
    )


def _find_vertices(rings: DataFrame) -> DataFrame:
    """Return the distinct vertices, marking ring endpoints and junctions (differing neighbours) as `pinned`."""
    return (
        rings.selectExpr("""inline(transform(ring, (point, i) -> (
                point AS point,
                i IN (0, size(ring) - 1) AS ends_ring,
                sort_array(array(get(ring, i - 1), get(ring, i + 1))) AS between)))""")
        .selectExpr("point.x", "point.y", "ends_ring", "xxhash64(between) AS between")
        .groupBy("x", "y")
        .agg(expr("bool_or(ends_ring) OR min(between) != max(between) AS pinned"))
    )


def _with_pinned_indices(rings: DataFrame, vertices: DataFrame) -> DataFrame:
    ring_points = rings.select(
        *_RING_KEYS, posexplode("ring").alias("index", "point")
    ).select(*_RING_KEYS, "index", "point.*")
    pinned_points = ring_points.join(vertices.where("pinned"), ["x", "y"], "left_semi")
    return rings.join(
        pinned_points.groupBy(*_RING_KEYS).agg(collect_list("index").alias("pins")),
        _RING_KEYS,
    )


def _simplify_to_segments(rings: DataFrame, tolerance: float) -> DataFrame:
    """Return one row per simplified edge, with the original `points` from its start to its end."""

    @pandas_udf("array<int>")
    def find_retained_indices(
        xs: pd.Series, ys: pd.Series, pinned_indices: pd.Series
    ) -> pd.Series:
        ring_offsets = np.cumsum([0, *map(len, xs)])
        pinned_mask = np.zeros(ring_offsets[-1], dtype=bool)
        pinned_mask[
            np.concatenate(
                [
                    offset + indices
                    for offset, indices in zip(ring_offsets, pinned_indices)
                ]
            )
        ] = True
        keep_mask = douglas_peucker(
            np.concatenate(xs.values) + 1j * np.concatenate(ys.values),
            pinned_mask,
            tolerance,
        )
        return pd.Series(
            [
                np.flatnonzero(ring_mask)
                for ring_mask in np.split(keep_mask, ring_offsets[1:-1])
            ]
        )

    return (
        rings.withColumn(
            "kept",
            find_retained_indices.asNondeterministic()("ring.x", "ring.y", "pins"),
        )
        .selectExpr(
            *_RING_KEYS,
            """inline(transform(slice(kept, 2, size(kept)), (end, i) -> (
                kept[i] AS start, slice(ring, kept[i] + 1, end - kept[i] + 1) AS points)))""",
        )
        .withColumn("shortcut", xxhash64(sort_array("points")))
    )


def douglas_peucker(
    points: np.ndarray, pinned_mask: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep from polylines concatenated in a complex array.

    The endpoints of each polyline must be pinned. Regardless of tolerance, a non-collinear segment between
    pinned points keeps at least one interior point and a closed segment two, so that no ring collapses.
    """
    keep_mask = pinned_mask.copy()
    indices = np.arange(len(points))
    candidates = np.flatnonzero(~pinned_mask)
    min_depth = np.ones(len(points), dtype=int)
    for depth in count():
        if not len(candidates):
            return keep_mask
        start_idx = np.maximum.accumulate(np.where(keep_mask, indices, 0))[candidates]
        end_idx = np.minimum.accumulate(
            np.where(keep_mask, indices, len(points))[::-1]
        )[::-1][candidates]
        low = np.minimum(points[start_idx], points[end_idx])
        high = np.maximum(points[start_idx], points[end_idx])
        min_depth[candidates[low == high]] = 2
        chord = high - low
        offset = points[candidates] - low
        projection = np.clip((offset / np.where(chord == 0, 1, chord)).real, 0, 1)
        distance = np.abs(offset - projection * chord)

        max_distance = np.zeros(len(points))
        np.maximum.at(max_distance, start_idx, distance)
        should_split = max_distance[start_idx] > np.where(
            depth < min_depth[candidates], 0, tolerance
        )
        keep_mask[candidates[should_split & (distance == max_distance[start_idx])]] = (
            True
        )
        candidates = candidates[should_split & ~keep_mask[candidates]]


def _find_unsafe_shortcuts(segments: DataFrame, vertices: DataFrame) -> DataFrame:
    """Find shortcuts whose sliver polygon, between the original and simplified lines, touches any other vertex."""
    shortcuts = (
        segments.where("size(points) > 2")
        .select("shortcut", "points")
        .dropDuplicates(["shortcut"])
    )
    slivers = shortcuts.selectExpr(
        "shortcut", "array(array(concat(points, slice(points, 1, 1)))) AS polygons"
    )
    vertex_hits = (
        ShapeIndex.build(slivers, "shortcut")
        .touching(vertices, "x", "y")
        .selectExpr("shortcut", "1 AS points")
    )
    negated_own_counts = shortcuts.selectExpr(
        "shortcut", "-size(array_distinct(points)) AS points"
    )
    return (
        vertex_hits.unionByName(negated_own_counts)
        .groupBy("shortcut")
        .agg((F.sum("points") > 0).alias("unsafe"))
        .where("unsafe")
    )


def _collect_ordered(order_by: str, value: Column) -> Column:
    return sort_array(collect_list(struct(order_by, value.alias("value"))))["value"]
