"""Connected components by iterative graph contraction.

Each task finds the components within its partition. Only nodes that appear in several partitions
produce edges for the next iteration, linking their local leaders (component representatives).
Leaders are chosen at random in each iteration, so the graph shrinks by a steady fraction
regardless of its diameter.
"""

import math
import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from blotter.operators.joins import lookup_join
from blotter.operators.sizing import rows_per_task
from blotter.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Edge rows are narrow, so a task can process several times the usual row count.
_EDGES_PER_ROW = 4


def with_component_totals(
    df: DataFrame, node_col: str, edges_df: DataFrame, **agg_exprs: Column
) -> DataFrame:
    """Add aggregates over all rows whose `node_col` is in the same component. An isolated node is its own component."""
    labels_df = connected_components(edges_df).withColumnRenamed("node", node_col)
    joined_df = lookup_join(df, labels_df, [node_col], "left")
    labelled_df = materialize(
        joined_df.withColumn("component", coalesce("component", node_col))
    )
    totals_df = labelled_df.groupBy("component").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return lookup_join(labelled_df, totals_df, ["component"]).drop("component")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` of a two-column, undirected edge list with its `component`, identified by a member node.

    Self-loops are ignored. The input should have few duplicate edges, since duplicates go to the same partition.
    """
    edges_per_task = _EDGES_PER_ROW * rows_per_task(edges_df.sparkSession)
    edges_df = materialize(edges_df.toDF("one", "other").where("one != other"))
    leader_mappings = []
    for seed in count():
        num_tasks = max(1, math.ceil(edges_df.count() / edges_per_task))
        if num_tasks == 1:
            break
        merged_df = _merge_within_partitions(
            edges_df.repartitionByRange(num_tasks, "one", "other"), seed
        )
        # A node has at most one row per partition here, regardless of its degree.
        leader = min_by("component", xxhash64(lit(seed), "component")).over(
            Window.partitionBy("node")
        )
        merged_df = materialize(merged_df.withColumn("leader", leader))
        leader_mappings.append(merged_df.select("node", "leader").distinct())
        remaining_df = merged_df.where("leader != component").selectExpr(
            "leader AS one", "component AS other"
        )
        edges_df = materialize(remaining_df.distinct())

    labels_df = materialize(_merge_within_partitions(edges_df.coalesce(1), seed))
    for leaders_df in reversed(leader_mappings):
        joined_df = lookup_join(
            leaders_df,
            labels_df.withColumnRenamed("node", "leader"),
            ["leader"],
            "left",
        )
        labels_df = materialize(
            joined_df.select("node", coalesce("component", "leader").alias("component"))
        )
    return labels_df


def _merge_within_partitions(edges_df: DataFrame, seed: int) -> DataFrame:
    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if batches := list(batches):
            edges_pdf = pd.concat(batches)
            endpoint_idx, nodes = pd.factorize(
                pd.concat([edges_pdf["one"], edges_pdf["other"]])
            )
            node_hashes = np.empty(len(nodes), dtype=np.int64)
            node_hashes[endpoint_idx] = np.concatenate(
                [edges_pdf["one_lot"], edges_pdf["other_lot"]]
            )
            hash_order = np.argsort(node_hashes)
            leaders = min_component_labels(
                *np.split(np.argsort(hash_order)[endpoint_idx], 2), len(nodes)
            )
            yield pd.DataFrame(
                {"node": nodes[hash_order], "component": nodes[hash_order][leaders]}
            )

    node_type = edges_df.schema["one"].dataType.simpleString()
    hashed_df = edges_df.withColumns(
        {f"{name}_lot": xxhash64(lit(seed), name) for name in ("one", "other")}
    )
    return hashed_df.mapInPandas(
        label_partition, f"node {node_type}, component {node_type}"
    )


def min_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node from 0 to `num_nodes` - 1 with the smallest node ID in its component."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent
