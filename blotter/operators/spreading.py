"""Value propagation over the block group adjacency graph.

`values` is a stored table of `geo_id` and `value`. `edges` holds `geo_id` and `neighbour_id`, with each
pair once in each direction, and `weight`, the number of neighbours that `neighbour_id` represents.
"""

from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    first,
    flatten,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from blotter.operators.joins import find_hot_keys, lookup_join, salted_join
from blotter.operators.shapes import neighbour_links, shape_rings
from blotter.scratch import materialize

_STEPS_PER_PLAN = 5
_RINGS_PER_SWEEP = 6


class AreaGraph(NamedTuple):
    """Adjacency graph of block groups, with duplicate shapes collapsed into one node.

    Duplicates share the same vertices, so they have the same neighbours, including each other. Collapsing n copies of
    a shape leaves one edge instead of n squared. `members` maps each `geo_id` to its `node`, the smallest id among its
    duplicates.
    """

    members: DataFrame
    values: DataFrame
    links: DataFrame

    @classmethod
    def of(
        cls, shapes: DataFrame, values: DataFrame, alike: Column | str = "value"
    ) -> "AreaGraph":
        """Build the graph from stored shapes and their values.

        Duplicate shapes are collapsed only if they also match on `alike`; their node takes their mean value.
        """
        vertices = sort_array(array_distinct(flatten(flatten("polygons"))))
        shape_hashes = shapes.select(
            "geo_id",
            array(xxhash64(vertices), xxhash64(lit(1), vertices)).alias("outline"),
        )
        areas = materialize(
            shape_hashes.join(values, "geo_id").withColumn(
                "kind", struct("outline", alike)
            )
        )
        aggregates = (
            F.min("geo_id").alias("node"),
            avg("value").alias("value"),
            F.count("*").alias("twins"),
        )
        nodes = materialize(areas.groupBy("kind").agg(*aggregates))

        representatives = nodes.withColumnRenamed("node", "geo_id")
        edges = neighbour_links(
            shape_rings(shapes.join(representatives, "geo_id", "left_semi"))
        )
        duplicate_counts = materialize(
            nodes.filter("twins > 1").selectExpr(
                "node AS neighbour_id", "twins AS weight"
            )
        )
        weighted_edges = lookup_join(
            edges, duplicate_counts, ["neighbour_id"], "left", costly_facts=True
        ).fillna(1, ["weight"])
        self_loops = duplicate_counts.selectExpr(
            "neighbour_id", "neighbour_id AS geo_id", "weight - 1 AS weight"
        )
        members = lookup_join(areas, nodes.select("kind", "node"), ["kind"]).select(
            "geo_id", "value", "node"
        )
        return cls(
            members,
            representatives.select("geo_id", "value"),
            weighted_edges.unionByName(self_loops),
        )

    def for_members(self, results: DataFrame) -> DataFrame:
        """Left-join per-node `results` onto every block group, keeping the block group's own `value`."""
        node_results = materialize(results.withColumnRenamed("geo_id", "node"))
        return lookup_join(self.members, node_results, ["node"], "left").drop("node")


def impute_from_neighbours(values: DataFrame, edges: DataFrame) -> DataFrame:
    """Impute each reachable null `value` breadth-first, using the mean of the neighbours that already have one.

    `ring` is the hop count to the nearest original value; both columns stay null for unreachable nodes.
    A ring is adjacent only to the rings before and after it, so each iteration reads just the last two.
    """
    missing_ids = values.filter("value IS NULL").select("geo_id")
    pending_edges = materialize(edges.join(missing_ids, "geo_id", "left_semi"))
    rings = [
        values.filter("value IS NOT NULL").select(
            "geo_id", "value", lit(0).alias("ring")
        )
    ]
    for depth in count(1):
        messages = lookup_join(
            pending_edges,
            rings[-1].withColumnRenamed("geo_id", "neighbour_id"),
            ["neighbour_id"],
        )
        candidates = [
            messages.select("geo_id", "value", lit(depth).alias("ring"), "weight")
        ]
        candidates += [ring.withColumn("weight", lit(1)) for ring in rings[1:][-2:]]
        aggregated = (
            reduce(DataFrame.union, candidates)
            .groupBy("geo_id")
            .agg(_weighted_mean("value"), F.min("ring"))
        )
        ring = materialize(
            aggregated.toDF("geo_id", "value", "ring").filter(col("ring") == depth)
        )
        if ring.isEmpty():
            return values.select("geo_id").join(
                reduce(DataFrame.union, rings), "geo_id", "left"
            )
        rings.append(ring)
        # Most nulls are imputed within a few rings, so prune their edges to keep later iterations from reading them.
        if depth % _RINGS_PER_SWEEP == 0:
            imputed = reduce(DataFrame.union, rings[-_RINGS_PER_SWEEP:])
            pending_edges = materialize(
                lookup_join(pending_edges, imputed, ["geo_id"], "left_anti")
            )


def diffuse(
    values: DataFrame, edges: DataFrame, num_steps: int, self_weight: float
) -> DataFrame:
    """Add `score`, which starts as `value` and in every step blends `value` with the neighbours' mean score.

    Each step leaves the scores partitioned by the next step's join key, so it needs only one shuffle.
    """
    # An isolated block group gets a self-loop, which keeps its score constant.
    node_edges = values.join(edges, "geo_id", "left").fillna(1, ["weight"])
    in_edges = materialize(
        node_edges.withColumn("neighbour_id", coalesce("neighbour_id", "geo_id"))
    )
    hot_keys = find_hot_keys(in_edges, ["neighbour_id"])
    value = first("value")
    blended_score = self_weight * value + (1 - self_weight) * _weighted_mean("score")
    scores = values.withColumn("score", col("value").cast("double"))
    for step in range(num_steps):
        if step and step % _STEPS_PER_PLAN == 0:
            scores = materialize(scores)
        messages = salted_join(
            in_edges,
            scores.selectExpr("geo_id AS neighbour_id", "score"),
            ["neighbour_id"],
            hot_keys,
        )
        scores = messages.groupBy("geo_id").agg(
            value.alias("value"), blended_score.alias("score")
        )
    return scores


def _weighted_mean(column: str) -> Column:
    return F.sum(col(column) * col("weight")) / F.sum("weight")
