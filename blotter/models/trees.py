"""Regression trees over numeric and high-cardinality categorical features, grown level by level from histograms.

Each level takes one pass. Tasks route their rows through the current trees and sum the bootstrap weights and labels
per node and histogram cell, where a cell is a numeric bin or a single categorical value. The sums are merged in a
shuffle and scored, and only each node's best split is collected. Categorical features are never one-hot encoded, so
the cost per row does not depend on their cardinality. All sums are of integers, so aggregation order does not matter.

Memory use does not grow with the table. A histogram task holds one block of rows and one tree's cells for that block.
Cells are merged and scored in groups of bounded size, with a bounded number of groups per task.

Input tables store `features` as one array: the numeric features (measures) first, then an index for each categorical
feature, with -1 for a missing value.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, sequence, size, struct

from blotter.operators.sizing import rows_per_task
from blotter.scratch import dropping_shuffles, materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# All nodes are shipped to every task. A tree of depth d has fewer than 2^(d + 1) nodes, regardless of the data.
MAX_NODES = 2_000_000

# CDF of Poisson(1), the distribution of the number of times a row is drawn into a bootstrap sample.
DRAWS_CUMULATIVE = list(
    accumulate(math.exp(-1) / math.factorial(draws) for draws in range(12))
)

# Cell key layout, from high to low bits: node, feature, then bin or category code.
_VALUE_BITS, _FEATURE_BITS = 32, 8
_NODE_SHIFT = _VALUE_BITS + _FEATURE_BITS
_ROWS_AT_ONCE = 250_000
_CELLS_PER_GROUP = 1_000_000
_GROUPS_PER_TASK = 16
_DENSE_KEY_LIMIT = 1 << 17


class Nodes(NamedTuple):
    """The nodes of all trees as parallel arrays, roots first. `child` is -1 for a leaf.

    A row goes to `child` if its `feature` is <= `value` (numeric) or == `value` (categorical), otherwise to
    `child + 1`. `weight` is a node's sample weight, `total` its weighted label sum, and `gain` the reduction in
    squared error from its split.
    """

    weight: np.ndarray
    total: np.ndarray
    child: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @classmethod
    def leaves(cls, weight: np.ndarray, total: np.ndarray) -> "Nodes":
        return cls(
            weight,
            total,
            np.full(len(weight), -1),
            np.zeros(len(weight), int),
            *np.zeros((2, len(weight))),
        )


@dataclass(frozen=True)
class Forest:
    trees: int
    measures: int
    nodes: Nodes

    def predict(self, features: Column) -> Column:
        """Return the mean label of a row's leaf, averaged over the trees, or null if all bootstrap samples are empty."""
        fitted_trees = np.flatnonzero(self.nodes.weight[: self.trees])
        if not len(fitted_trees):
            return lit(None).cast("double")

        def predict_batch(batch: pa.Array) -> pa.Array:
            matrix = _feature_matrix(batch)
            means = self.nodes.total / np.maximum(self.nodes.weight, 1)
            row_idx = np.arange(len(matrix))
            return pa.array(
                sum(
                    means[self.leaves_of(matrix, row_idx, tree)]
                    for tree in fitted_trees
                )
                / len(fitted_trees)
            )

        return arrow_udf(predict_batch, "double")(features)

    def leaves_of(
        self, matrix: np.ndarray, row_idx: np.ndarray, tree: int
    ) -> np.ndarray:
        node = np.full(len(row_idx), tree)
        row_offsets = row_idx * matrix.shape[1]
        while (child := self.nodes.child[node]).max(initial=-1) >= 0:
            feature = self.nodes.feature[node]
            split_value = self.nodes.value[node]
            x = matrix.take(row_offsets + feature)
            node = np.where(
                child < 0,
                node,
                child
                + ((x > split_value) | (feature >= self.measures) & (x != split_value)),
            )
        return node


def fit_forest(
    df: DataFrame,
    thresholds: Sequence[Sequence[float]],
    trees: int,
    max_depth: int,
    leaf_rows: int,
) -> Forest:
    """Fit a forest to the integer `label` of a materialized DataFrame. The `lot` hash column seeds bootstrap sampling.

    `thresholds` lists each numeric feature's candidate split points in ascending order. All features are considered
    at every node.
    """
    spark, row_count = df.sparkSession, df.count()
    num_cores = spark.sparkContext.defaultParallelism
    num_blocks = math.ceil(max(row_count, 1) / rows_per_task(spark))
    num_categorical = (
        df.select(size("features")).first()[0] - len(thresholds) if row_count else 0
    )
    # If there are too few rows to use every core, also shard the trees across tasks.
    num_shards = max(1, min(num_cores // num_blocks, trees))
    train_df = _encode_features(df, thresholds).withColumn(
        "share", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    # Sorting makes rows with identical bins adjacent, so they can be pre-aggregated.
    sort_cols = "share", "codes", "lot"
    train_df = materialize(
        train_df.repartitionByRange(
            num_shards * num_blocks, *sort_cols
        ).sortWithinPartitions(*sort_cols)
    )
    num_row_blocks = (
        math.ceil(train_df.rdd.getNumPartitions() / num_shards)
        + row_count // _ROWS_AT_ONCE
    )

    forest = Forest(
        trees, len(thresholds), _init_root_nodes(train_df, trees, num_shards)
    )
    first_open = 0
    for _ in range(max_depth):
        with dropping_shuffles(spark):
            splits = _LevelSplitFinder(
                forest, first_open, thresholds, num_shards, leaf_rows
            ).best_splits(train_df, num_row_blocks, num_categorical)
        if not splits.num_rows:
            break
        first_open = len(forest.nodes.child)
        if first_open + 2 * splits.num_rows > MAX_NODES:
            raise ValueError(
                f"the forest outgrows {MAX_NODES} nodes; ask for fewer or shallower trees"
            )
        forest = Forest(trees, forest.measures, _apply_splits(forest.nodes, splits))
    return forest


def _encode_features(df: DataFrame, thresholds: Sequence[Sequence[float]]) -> DataFrame:
    """Bin each row's features and pack them into a binary `codes` column."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = enumerate(_feature_matrix(batch["features"]).T)
            codes = np.column_stack(
                [
                    _bin_feature_values(thresholds, feature, values)
                    for feature, values in columns
                ]
            )
            yield batch.select(["label", "lot"]).append_column(
                "codes", pa.array(map(bytes, codes), pa.binary())
            )

    input_df = df.select("features", col("label").cast("long"), "lot")
    return input_df.mapInArrow(encode_batches, "label long, lot long, codes binary")


def _bin_feature_values(
    thresholds: Sequence[Sequence[float]], feature: int, values: np.ndarray
) -> np.ndarray:
    """Return bin indices for a numeric feature, or category codes (0 for missing) for a categorical one."""
    return (
        np.searchsorted(thresholds[feature], values)
        if feature < len(thresholds)
        else values + 1
    ).astype(np.uint32)


def _init_root_nodes(train_df: DataFrame, trees: int, num_shards: int) -> Nodes:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, total = np.zeros((2, trees), np.int64)
        for batch in _rebatch_rows(batches):
            for tree, sample_idx, draws in _iter_bootstrap_samples(
                batch, trees, num_shards
            ):
                weight[tree] += draws.sum()
                total[tree] += draws @ batch["label"].to_numpy()[sample_idx]
        yield pa.record_batch(
            {"tree": np.arange(trees), "weight": weight, "total": total}
        )

    by_tree = (
        train_df.drop("codes")
        .mapInArrow(sum_partition, "tree long, weight long, total long")
        .groupBy("tree")
    )
    weights, totals = np.zeros((2, trees), np.int64)
    for tree, weight, total in by_tree.sum("weight", "total").collect():
        weights[tree], totals[tree] = weight, total
    return Nodes.leaves(weights, totals)


def _apply_splits(nodes: Nodes, splits: pa.Table) -> Nodes:
    node, gain, feature, value, weight, total = (
        column.to_numpy() for column in splits.sort_by("node").columns
    )
    child_stats = (
        np.stack([left, parent[node] - left], 1).ravel()
        for left, parent in zip((weight, total), nodes)
    )
    updated = Nodes(*map(np.concatenate, zip(nodes, Nodes.leaves(*child_stats))))
    updated.child[node] = len(nodes.child) + 2 * np.arange(len(node))
    updated.feature[node], updated.value[node], updated.gain[node] = (
        feature,
        value,
        gain,
    )
    return updated


@dataclass(frozen=True)
class _LevelSplitFinder:
    """Finds splits for the nodes from index `first_open` onward. Cell arrays have three rows: key, weight, total."""

    forest: Forest
    first_open: int
    thresholds: Sequence[Sequence[float]]
    shares: int
    leaf_rows: int

    def best_splits(
        self, train_df: DataFrame, num_row_blocks: int, num_categorical: int
    ) -> pa.Table:
        """Return the highest-gain split per node, breaking ties by highest feature index, then highest value."""
        first_groups, spans = self._groups(num_row_blocks, num_categorical)
        num_groups = int((first_groups + spans).max())
        num_cores = train_df.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            min(num_groups, num_cores), math.ceil(num_groups / _GROUPS_PER_TASK)
        )
        cells_df = train_df.mapInArrow(
            lambda batches: self._sum_cells(batches, first_groups, spans),
            "group int, cells binary",
        )
        grouped = cells_df.repartitionById(num_tasks, "group").groupBy("group")
        split_schema = "node long, gain double, feature long, value double, weight long, total long"
        scored_df = grouped.applyInArrow(lambda group: self._score(group), split_schema)
        best_df = scored_df.groupBy("node").agg(
            F.max(struct(*scored_df.columns[1:])).alias("split")
        )
        return best_df.select("node", "split.*").toArrow()

    def _groups(
        self, num_row_blocks: int, num_categorical: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each open node's first shuffle group and group count, based on an upper bound on its cell count."""
        weight = self.forest.nodes.weight[self.first_open :]
        num_bins = sum(len(edges) + 1 for edges in self.thresholds)
        max_cells = np.maximum(
            np.minimum(weight * self.forest.measures, num_row_blocks * num_bins)
            + weight * num_categorical,
            1,
        )
        return (max_cells.cumsum() - max_cells) // _CELLS_PER_GROUP, (
            max_cells - 1
        ) // _CELLS_PER_GROUP + 1

    def _sum_cells(
        self,
        batches: Iterator[pa.RecordBatch],
        first_groups: np.ndarray,
        spans: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        forest = self._coded_forest()
        for batch in _rebatch_rows(batches):
            for cells in self._cells_of(batch, forest):
                yield self._dealt_out(cells, first_groups, spans)

    def _coded_forest(self) -> Forest:
        """Return the forest with its split values encoded, so that it can route encoded rows."""
        nodes = self.forest.nodes
        split_codes = np.zeros(len(nodes.value), np.uint32)
        for feature in np.unique(nodes.feature):
            split_codes[nodes.feature == feature] = _bin_feature_values(
                self.thresholds, feature, nodes.value[nodes.feature == feature]
            )
        return Forest(
            self.forest.trees, self.forest.measures, nodes._replace(value=split_codes)
        )

    def _cells_of(self, batch: pa.RecordBatch, forest: Forest) -> Iterator[np.ndarray]:
        """Yield each tree's histogram cells. For numeric features, runs of rows with equal bins are pre-aggregated."""
        codes = _code_matrix(batch["codes"])
        labels = batch["label"].to_numpy()
        num_numeric = forest.measures
        is_run_start = np.append(
            True, (codes[1:, :num_numeric] != codes[:-1, :num_numeric]).any(axis=1)
        )
        run_ids = is_run_start.cumsum() - 1
        run_count = is_run_start.sum()
        columns = [
            codes[is_run_start, feature] for feature in range(num_numeric)
        ] + list(codes[:, num_numeric:].T.copy())
        bit_widths = [int(column.max()).bit_length() for column in columns]
        for tree, sample_idx, draws in _iter_bootstrap_samples(
            batch, forest.trees, self.shares
        ):
            leaves = forest.leaves_of(codes, sample_idx, tree)
            sample_idx, draws, leaves = (
                column[leaves >= self.first_open]
                for column in (sample_idx, draws, leaves)
            )
            if not len(sample_idx):
                continue
            first_leaf = leaves.min()
            by_row = leaves - first_leaf, sample_idx, draws, draws * labels[sample_idx]
            local_keys, *sums = _sum_by_key(
                (leaves - first_leaf) * run_count + run_ids[sample_idx], *by_row[2:]
            )
            by_run = (*np.divmod(local_keys, run_count), *sums)
            cells = []
            for feature, (column, bits) in enumerate(zip(columns, bit_widths)):
                node, indices, *sums = by_run if feature < num_numeric else by_row
                local_keys, *sums = _sum_by_key(node << bits | column[indices], *sums)
                keys = (
                    first_leaf + (local_keys >> bits) << _NODE_SHIFT
                    | feature << _VALUE_BITS
                    | local_keys & (1 << bits) - 1
                )
                cells.append(np.stack([keys, *sums], dtype=np.int64, casting="unsafe"))
            yield np.concatenate(cells, axis=1)

    def _dealt_out(
        self, cells: np.ndarray, first_groups: np.ndarray, spans: np.ndarray
    ) -> pa.RecordBatch:
        """Partition cells across their node's shuffle groups.

        A numeric feature's bins are scored together, so they share a group. Categorical values are spread across groups.
        """
        node, feature, value = _unpack_keys(cells[0])
        node -= self.first_open
        group_ids = (
            first_groups[node]
            + np.where(feature < len(self.thresholds), feature, value) % spans[node]
        )
        order = np.argsort(group_ids, kind="stable")
        starts = np.flatnonzero(np.diff(group_ids[order], prepend=-1))
        payloads = [
            _serialize_cells(cells.take(indices, axis=1))
            for indices in np.split(order, starts[1:])
        ]
        distinct_groups = group_ids[order[starts]].astype(np.int32)
        return pa.record_batch(
            {"group": distinct_groups, "cells": pa.array(payloads, pa.binary())}
        )

    def _score(self, group: pa.Table) -> pa.Table:
        cells = _merged(
            [_deserialize_cells(payload.as_buffer()) for payload in group["cells"]]
        )
        node, feature, value = _unpack_keys(cells[0])
        is_numeric = feature < len(self.thresholds)
        # A numeric split also sends all lower bins to the left child, so use cumulative sums.
        cumulative, (_, starts, segment_ids) = cells[1:].cumsum(axis=1), np.unique(
            cells[0] >> _VALUE_BITS, True, True
        )
        weight, total = np.where(
            is_numeric,
            cumulative - (cumulative - cells[1:])[:, starts[segment_ids]],
            cells[1:],
        )

        parent_weight, parent_total = (
            stat[node].astype(float) for stat in self.forest.nodes[:2]
        )
        is_valid = (np.minimum(weight, parent_weight - weight) >= self.leaf_rows) & (
            is_numeric | (value > 0)
        )
        denominator = np.maximum(parent_weight * weight * (parent_weight - weight), 1)
        gain = (
            is_valid
            * (total * parent_weight - weight * parent_total) ** 2
            / denominator
        )

        max_gain = np.zeros(len(self.forest.nodes.child))
        np.maximum.at(max_gain, node, gain)
        best = np.flatnonzero((gain > 0) & (gain == max_gain[node]))
        best = best[np.diff(node[best], append=-1) != 0]
        split_values = [
            self.thresholds[feature[i]][value[i]] if is_numeric[i] else value[i] - 1
            for i in best
        ]
        columns = [
            node[best],
            gain[best],
            feature[best],
            np.array(split_values, float),
            weight[best],
            total[best],
        ]
        return pa.table(
            columns, names=["node", "gain", "feature", "value", "weight", "total"]
        )


def _rebatch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_AT_ONCE:
            block, buffer = pa.concat_batches(buffer), []
            yield block
    if buffer:
        block, buffer = pa.concat_batches(buffer), []
        yield block


def _iter_bootstrap_samples(
    batch: pa.RecordBatch, trees: int, num_shards: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (tree, sampled row indices, draw counts) for each tree assigned to the batch's shards."""
    row_hashes = batch["lot"].to_numpy().view(np.uint64)
    shard_ids = batch["share"].to_numpy()
    # Derive an independent hash per tree by multiplying the row hash by a random odd number.
    multipliers = np.random.SeedSequence(0).generate_state(
        trees, np.uint64
    ) | np.uint64(1)
    for shard in np.unique(shard_ids):
        row_idx = np.flatnonzero(shard_ids == shard)
        for tree in range(shard, trees, num_shards):
            draws = np.searchsorted(
                DRAWS_CUMULATIVE, row_hashes[row_idx] * multipliers[tree] / 2.0**64
            )
            yield tree, row_idx[draws > 0], draws[draws > 0]


def _feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


def _code_matrix(codes: pa.Array) -> np.ndarray:
    """Return a zero-copy matrix view of the packed codes, which must have the same length in every row."""
    _, offsets, data = codes.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [codes.offset, codes.offset + len(codes)]
    ]
    return (
        np.frombuffer(data, np.uint8)[start:end].view(np.uint32).reshape(len(codes), -1)
    )


def _sum_by_key(
    keys: np.ndarray, weight: np.ndarray, total: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys with their summed weights and totals. A small key range is aggregated without a sort."""
    if keys.max() < _DENSE_KEY_LIMIT:
        weight = np.bincount(keys, weight)
        total = np.bincount(keys, total)
        distinct_keys = np.flatnonzero(weight)
        return distinct_keys, weight[distinct_keys], total[distinct_keys]
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    return distinct_keys, np.bincount(inverse, weight), np.bincount(inverse, total)


def _serialize_cells(cells: np.ndarray) -> bytes:
    """Serialize cells with bytes grouped by position (byte stream split), which compresses far better in a shuffle."""
    return cells.view(np.uint8).reshape(-1, 8).T.copy().tobytes()


def _deserialize_cells(payload: pa.Buffer) -> np.ndarray:
    return (
        np.column_stack(list(np.frombuffer(payload, np.uint8).reshape(8, -1)))
        .view(np.int64)
        .reshape(3, -1)
    )


def _merged(parts: list[np.ndarray]) -> np.ndarray:
    """Merge partial histograms by summing cells with equal keys. The result is sorted by key."""
    cells = np.concatenate(parts, axis=1)
    cells = cells[:, np.argsort(cells[0], kind="stable")]
    starts = np.flatnonzero(np.diff(cells[0], prepend=-1))
    return np.vstack([cells[0, starts], np.add.reduceat(cells[1:], starts, axis=1)])


def _unpack_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        keys >> _NODE_SHIFT,
        keys >> _VALUE_BITS & (1 << _FEATURE_BITS) - 1,
        keys & (1 << _VALUE_BITS) - 1,
    )
