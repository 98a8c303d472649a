"""Exact set similarity join using the Jaccard distance metric, based on Jacox and Samet (2008).

Pivots partition a region into Voronoi cells. Two sets within radius r of each other may fall in different cells, but
by the triangle inequality each is then at most 2r further from the other's pivot than from its own. Sets in that
window are replicated across the boundary, and the resulting regions are joined recursively: by Spark while they are
too large for one task, then locally within a task.

The output edges yield the same connected components as the full set of matching pairs. Sets already known to be
connected are never compared, which keeps the work linear for large clusters of near-duplicates.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from blotter.llm.batches import counts_to_offsets, members
from blotter.operators.joins import lookup_join
from blotter.operators.sizing import rows_per_task
from blotter.scratch import materialize

NUM_PIVOTS = 8
# Cost of a set for task sizing, measured in elements.
WEIGHT_SQL = "size + 50"
# Widen the windows slightly so that floating-point rounding cannot exclude a match.
_EPSILON = 1e-9
_EDGES_PER_BATCH = 10_000


def split_regions(sets: DataFrame, threshold_pct: int) -> tuple[DataFrame, DataFrame]:
    """Split regions of any size into task-sized regions. Return the new regions and the edges to the pivots.

    `sets` must be materialized, with `region`, `node`, `size`, `elements` and `oddness` (lowest become pivots).
    """
    assigned = materialize(_assign_pivots(sets, threshold_pct)).withColumn(
        "known", array_min("leaders")
    )
    pivot_edges = assigned.select("node", explode("leaders").alias("other"))

    # Shard oversized cells. All shards of a cell fall within each other's windows.
    num_shards = ceil(
        expr(f"sum({WEIGHT_SQL})") / rows_per_task(sets.sparkSession)
    ).alias("shards")
    cells = assigned.groupBy("region", "pivot", "known").agg(
        least(num_shards, count("*")).alias("shards")
    )
    layouts = cells.groupBy("region").agg(
        collect_list(struct("pivot", "known", "shards")).alias("cells")
    )

    own_shard_count = (
        "filter(cells, cell -> cell.pivot = pivot AND cell.known <=> known)[0].shards"
    )
    in_window = f"distances[cell.pivot] - distances[pivot] <= {_distance_window(threshold_pct)}D"
    needs_comparison = "(cell.known = known) IS NOT TRUE"
    shard_key = xxhash64(
        "pivot", "known", expr(f"pmod(xxhash64(node), {own_shard_count})")
    )
    neighbour_key = xxhash64("cell.pivot", "cell.known", "shard")
    replicated = (
        lookup_join(assigned, materialize(layouts), ["region"])
        .withColumn("home", shard_key)
        .withColumn(
            "cell",
            explode(expr(f"filter(cells, cell -> {in_window} AND {needs_comparison})")),
        )
        .withColumn("shard", explode(expr("sequence(0L, cell.shards - 1)")))
        .withColumn(
            "region",
            xxhash64(
                "region", least("home", neighbour_key), greatest("home", neighbour_key)
            ),
        )
    )
    return replicated.select("region", "node", "elements"), pivot_edges


def _assign_pivots(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Add each set's `distances` to its region's pivots, its nearest `pivot`, and the `leaders` of matching pivots.

    A pivot's leader is the first pivot it matches, so sets that share a leader are in the same connected component.
    """

    def overlaps_sql(prefix: str) -> str:
        intersections = f"transform(pivots, other -> bigint(size(array_intersect({prefix}elements, other.elements))))"
        return f"zip_with(pivots, {intersections}, (other, common) -> (common, {prefix}size + other.size - common AS total))"

    def filter_matches_sql(values: str, overlaps: str) -> str:
        is_match = f"100 * pair.common >= {threshold_pct} * pair.total"
        return f"array_compact(zip_with({values}, {overlaps}, (value, pair) -> IF({is_match}, value, NULL)))"

    candidate = min_by(
        struct("node", "size", "elements"), struct("oddness", "node")
    ).alias("pivot")
    pivots = (
        sets.groupBy("region", pmod(F.hash("node"), NUM_PIVOTS))
        .agg(candidate)
        .groupBy("region")
        .agg(collect_list("pivot").alias("pivots"))
        .selectExpr(
            "*",
            f"transform(pivots, own -> {filter_matches_sql('pivots.node', overlaps_sql('own.'))}[0]) AS leaders",
        )
    )
    return (
        lookup_join(sets, materialize(pivots), ["region"])
        .selectExpr(
            "region",
            "node",
            "size",
            "elements",
            "leaders",
            f"{overlaps_sql('')} AS compared",
        )
        .withColumn(
            "distances",
            expr("transform(compared, pair -> 1 - pair.common / pair.total)"),
        )
        .withColumn(
            "pivot", expr("int(array_position(distances, array_min(distances))) - 1")
        )
        .withColumn(
            "leaders",
            expr(f"array_distinct({filter_matches_sql('leaders', 'compared')})"),
        )
        .drop("compared")
    )


def join_regions(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return edges (`node`, `other`) connecting similar sets per `region`. Each region must fit in one task."""

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = []
        for _, rows in groupby(_rows(batches), itemgetter(0)):
            _, nodes, elements = zip(*rows)
            leaders = _Region(elements, threshold_pct).leaders()
            edges += [
                (nodes[member], nodes[leader])
                for member, leader in enumerate(leaders)
                if member != leader
            ]
            if len(edges) >= _EDGES_PER_BATCH:
                yield _to_edge_batch(edges)
                edges = []
        yield _to_edge_batch(edges)

    partitioned = (
        sets.select("region", "node", "elements")
        .repartition("region")
        .sortWithinPartitions("region")
    )
    return partitioned.mapInArrow(join_partition, "node long, other long")


def _distance_window(threshold_pct: int) -> float:
    return 2 * (1 - threshold_pct / 100) + _EPSILON


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in batches:
        elements = (row.values.to_numpy() for row in batch["elements"])
        yield from zip(batch["region"].to_pylist(), batch["node"].to_pylist(), elements)


def _to_edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "other"]
    )


class _Region:
    """In-memory similarity join for one region. Stores only elements that occur in at least two sets."""

    def __init__(self, sets: tuple[np.ndarray, ...], threshold_pct: int):
        self._percent = threshold_pct
        self._sizes = np.array([len(elements) for elements in sets])
        _, element_ids, frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = frequencies[element_ids] > 1
        self._elements = element_ids[is_shared]
        self._universe = len(frequencies)
        self._shared = np.add.reduceat(is_shared, counts_to_offsets(self._sizes)[:-1])
        self._firsts = counts_to_offsets(self._shared)
        self._leaders = np.arange(len(sets))

    def leaders(self) -> list[int]:
        """Return the lowest set index in each set's connected component."""
        pending = [np.flatnonzero(100 * self._shared >= self._percent * self._sizes)]
        while pending:
            set_ids = pending.pop()
            _, component, counts = np.unique(
                self._leaders[set_ids], return_inverse=True, return_counts=True
            )
            if len(counts) > 1:
                # Pivots come from the smallest components, so the largest is never compared with itself.
                pending += self._divide(
                    set_ids[np.argsort(counts[component], kind="stable")]
                )
        return self._leaders.tolist()

    def _divide(self, set_ids: np.ndarray) -> list[np.ndarray]:
        """Use the first sets as pivots, merge their matches, and return the subregions still to be joined."""
        distances = self._link_pivots(set_ids)[:, NUM_PIVOTS:]
        remaining = set_ids[NUM_PIVOTS:]
        if len(remaining) < 2:
            return []
        nearest_pivots = distances.argmin(axis=0)
        windows = distances - distances.min(axis=0) <= _distance_window(self._percent)
        # Similar sets fall in each other's windows, so replicating only to the lower-indexed pivot is enough.
        regions = [
            remaining[(nearest_pivots >= pivot) & in_window]
            for pivot, in_window in enumerate(windows)
        ]
        # If the windows cover nearly all sets, replication costs more than partitioning saves.
        return (
            regions
            if sum(len(region) ** 2 for region in regions) < len(remaining) ** 2
            else [remaining]
        )

    def _link_pivots(self, set_ids: np.ndarray) -> np.ndarray:
        """Merge each pivot's component with all sets within the radius. Return the (pivots, sets) distance matrix."""
        set_indices, positions = members(self._shared[set_ids])
        elements = self._elements[self._firsts[set_ids][set_indices] + positions]
        offsets = counts_to_offsets(self._shared[set_ids])
        distances = []
        for i, pivot in enumerate(set_ids[:NUM_PIVOTS]):
            in_pivot = np.zeros(self._universe, bool)
            in_pivot[elements[offsets[i] : offsets[i + 1]]] = True
            intersection_sizes = np.add.reduceat(in_pivot[elements], offsets[:-1])
            union_sizes = self._sizes[set_ids] + self._sizes[pivot] - intersection_sizes
            if len(
                matched_leaders := self._leaders[
                    set_ids[100 * intersection_sizes >= self._percent * union_sizes]
                ]
            ):
                merged_leaders = np.append(matched_leaders, self._leaders[pivot])
                leader_map = np.arange(len(self._leaders))
                leader_map[merged_leaders] = merged_leaders.min()
                self._leaders = leader_map[self._leaders]
            distances.append(1 - intersection_sizes / union_sizes)
        return np.array(distances)
