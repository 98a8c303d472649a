"""Incident versioning across the snapshot and the change feed.

The latest `updated_on` wins, with null treated as oldest. On a tie, a change takes precedence over the
snapshot, and then the higher `change_id` wins. The result is therefore independent of arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lit, max_by, struct, when

from blotter.operators.folding import MergeSpec
from blotter.operators.joins import lookup_join
from blotter.sources.schemas import INCIDENT_COLUMNS

# Struct comparison sorts nulls first, which matches the precedence rule above.
VERSION_ORDER = ("updated_on", "change_id")

VERSION_COLUMNS = (*INCIDENT_COLUMNS, "change_id", "is_deleted")


def snapshot_versions(incidents: DataFrame) -> DataFrame:
    return incidents.withColumns(
        {"change_id": lit(None).cast("long"), "is_deleted": lit(False)}
    )


def compute_count_deltas(
    incidents: DataFrame,
    changes: DataFrame,
    predicate: Column,
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute each change batch's deltas to the counts of incidents matching `predicate`, grouped by `group_cols`.

    `changes` are ordered by their `batch` column, which is null for those already applied. The result has
    `batch`, `group_cols` and a `step` of -1 when an incident leaves a group and +1 when it enters one. A
    change that is superseded, or that affects no count, produces no row.
    """
    group_key = when(~col("is_deleted") & predicate, struct(*group_cols)).alias("place")
    versions = snapshot_versions(incidents).unionByName(
        changes, allowMissingColumns=True
    )
    versions = versions.select("unique_key", "batch", *VERSION_ORDER, group_key)
    changed_keys = (
        changes.filter(col("batch").isNotNull()).select("unique_key").distinct()
    )
    versions = lookup_join(versions, changed_keys, ["unique_key"], "left_semi")

    # Deduplicate to the latest version per key and batch, so frequently updated keys do not skew the window.
    batch_window = Window.partitionBy("unique_key").orderBy("batch")
    return (
        MergeSpec(["unique_key", "batch"], VERSION_ORDER)
        .apply(versions)
        .withColumn("after", max_by("place", struct(*VERSION_ORDER)).over(batch_window))
        .withColumn("before", lag("after").over(batch_window))
        .filter("batch IS NOT NULL AND before IS DISTINCT FROM after")
        .selectExpr("batch", "stack(2, before, -1L, after, 1L) AS (place, step)")
        .filter("place IS NOT NULL")
        .select("batch", "place.*", "step")
    )
