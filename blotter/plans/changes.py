"""Incremental maintenance of stored tables from the source's change feed of inserts, updates and deletes.

The counting jobs first append new changes to a ledger in numbered batches, then store the last applied batch
with the counts as a high-water mark. Each change is counted exactly once, even if it is late or redelivered.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    expr,
    first,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from blotter.functions.localtime import month_index, month_name
from blotter.functions.sphere import POINT_COLUMNS
from blotter.operators.joins import lookup_join
from blotter.operators.ordering import with_running_aggregates
from blotter.operators.shape_index import ShapeIndex
from blotter.operators.versions import (
    VERSION_ORDER,
    VERSION_COLUMNS,
    compute_count_deltas,
    snapshot_versions,
)
from blotter.plans.counts import (
    count_by_area_hour,
    count_by_month,
    with_calendar_labels,
)
from blotter.scratch import materialize
from blotter.sinks.folded import MergeOnReadTable, count_table
from blotter.sinks.incident_store import IncidentStore
from blotter.sinks.table import TableFolder, VersionedTable
from blotter.sources.schemas import INCIDENT_COLUMNS
from blotter.sources.tables import (
    read_block_groups,
    read_incident_changes,
    read_incidents,
)
from blotter.study import HOMICIDES, Study

_HISTORY_COLUMNS = (
    "change_id",
    "date",
    "primary_type",
    "arrest",
    "latitude",
    "longitude",
)
_LEDGER_COLUMNS = (
    "change_id",
    "unique_key",
    "updated_on",
    "is_deleted",
    "primary_type",
)
# Exceeds the number of months in the timestamp range, so batch ids from different runs never collide.
_BATCHES_PER_RUN = 10**7


def merge_incident_changes(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Merge the change feed into the stored table `incidents`; the first run loads the snapshot.

    Daily changes are a small fraction of the table, so only they are written, atomically. The latest version of an
    incident replaces the whole row, so the merge is idempotent and order-independent. Stored changes are merged on
    read; `compact` rewrites the whole table to remove that overhead.

    Returns one row per current, non-deleted incident, read from the stored table.
    """
    store = IncidentStore(TableFolder(spark, target_dir))
    store.load_once(read_incidents(spark, source_dir))
    store.catch_up(read_incident_changes(spark, source_dir))
    if compact:
        store.compact()
    return store.read()


def incident_versions(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the table `incident_versions`, an SCD Type 2 history of each incident.

    Records are corrected for years, so their history is needed to explain figures the dashboard showed in the past.

    Returns one row per timestamped version, with `unique_key`, `valid_from`, `valid_to`, `is_current`, `change_id`
    (null for the snapshot) and the fields that counts depend on. A delete closes the previous version and has no row.
    """
    snapshot = snapshot_versions(read_incidents(spark, source_dir))
    versions = snapshot.unionByName(
        read_incident_changes(spark, source_dir).drop("published_at")
    )
    timestamped = versions.filter("updated_on IS NOT NULL").select(
        "unique_key", "updated_on", "is_deleted", *_HISTORY_COLUMNS
    )
    newest_first = [desc("updated_on"), desc_nulls_last("change_id")]
    # Duplicates and versions superseded at the same timestamp have an empty validity interval, so they are dropped.
    history = (
        with_running_aggregates(
            timestamped, ["unique_key"], newest_first, valid_to=(F.min, "updated_on")
        )
        .filter("NOT is_deleted AND valid_to IS DISTINCT FROM updated_on")
        .selectExpr(
            "unique_key",
            "updated_on AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
            *_HISTORY_COLUMNS,
        )
    )
    table = TableFolder(spark, target_dir).table("incident_versions")
    table.replace(history)
    return table.read()


def refresh_differences(
    spark: SparkSession, source_dir: str, study: Study = HOMICIDES
) -> DataFrame:
    """Preview the offences that the change feed would add, remove or update in the dashboard's incident list.

    Run it before a refresh is released. The list shows the study's offences since `profile_since` that lie in a block
    group. Only incidents with changes are compared and spatially joined.

    Returns `unique_key`, its `difference` (added, removed or changed), `geo_ids_before` and `geo_ids_after`, which are
    empty when it is not listed, and the `changed_columns`, which are empty if it has no record on one side.
    """
    changes = read_incident_changes(spark, source_dir).select(*VERSION_COLUMNS)
    changed_keys = materialize(changes.select("unique_key").distinct())
    snapshot = lookup_join(
        read_incidents(spark, source_dir), changed_keys, ["unique_key"], "left_semi"
    )
    location = when(
        study.offences_since(study.profile_since), struct(*POINT_COLUMNS)
    ).alias("spot")
    record = when(~col("is_deleted"), struct(*INCIDENT_COLUMNS, location))
    before = first(when(isnull("change_id"), record), True)
    after = max_by(record, struct(*VERSION_ORDER))
    diff_sql = ", ".join(
        f"IF(before.{name} <=> after.{name}, NULL, '{name}')"
        for name in sorted(INCIDENT_COLUMNS)
    )
    diffs = materialize(
        snapshot_versions(snapshot)
        .unionByName(changes)
        .groupBy("unique_key")
        .agg(before.alias("before"), after.alias("after"))
        .selectExpr(
            "unique_key",
            f"IF(before IS NULL OR after IS NULL, array(), array_compact(array({diff_sql}))) AS changed_columns",
            "stack(2, false, before.spot, true, after.spot) AS (is_after, spot)",
        )
        .filter("spot IS NOT NULL")
        .select("unique_key", "changed_columns", "is_after", "spot.*")
    )
    change_type_sql = """CASE WHEN size(geo_ids_before) = 0 THEN 'added' WHEN size(geo_ids_after) = 0 THEN 'removed'
                         WHEN size(changed_columns) > 0 THEN 'changed' END AS difference"""
    return (
        ShapeIndex.of_block_groups(read_block_groups(spark, source_dir))
        .locate(diffs)
        .groupBy("unique_key", "changed_columns")
        .agg(
            expr(
                "sort_array(collect_list(geo_id) FILTER (WHERE NOT is_after)) AS geo_ids_before"
            ),
            expr(
                "sort_array(collect_list(geo_id) FILTER (WHERE is_after)) AS geo_ids_after"
            ),
        )
        .selectExpr(
            "unique_key",
            change_type_sql,
            "geo_ids_before",
            "geo_ids_after",
            "changed_columns",
        )
        .filter("difference IS NOT NULL")
    )


def incremental_monthly_counts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    study: Study = HOMICIDES,
) -> DataFrame:
    """Update the stored monthly counts with each calendar month of changes, and report every count's net change.

    An update can move an offence from one month to another. Deltas for all pending months are computed in one pass,
    then committed month by month; after an interruption, the job resumes from the first uncommitted month.

    Returns `available_months`, `year`, `crimes_before` as of the snapshot, `crimes_after` and their `delta`. Each
    incident is counted once.
    """
    incidents = read_incidents(spark, source_dir)
    keys = ["available_months", "year"]
    tables = TableFolder(spark, target_dir)
    columns = ["date", "year"]
    table = count_table(tables.table("corrected_monthly_counts"), keys)
    if not table.exists():
        counts = count_by_month(
            incidents.select("unique_key", "primary_type", "date", "year").distinct(),
            study,
        )
        table.append(
            counts.selectExpr(
                *keys,
                "crimes AS crimes_before",
                "crimes AS crimes_after",
                "0L AS delta",
            )
        )

    feed = read_incident_changes(spark, source_dir)
    ledger = tables.table("monthly_count_changes")
    changes, pending_batches = _append_to_ledger(
        feed, columns, month_index("published_at"), ledger, table
    )
    if pending_batches:
        deltas = materialize(
            compute_count_deltas(incidents, changes, study.is_offence(), columns)
            .groupBy(
                "batch",
                month_name(study.local_time()).alias("available_months"),
                "year",
            )
            .agg(
                expr("0L AS crimes_before"),
                F.sum("step").alias("crimes_after"),
                F.sum("step").alias("delta"),
            )
            .filter("crimes_after != 0")
        )
        for batch_id in pending_batches:
            table.append_folded(
                deltas.filter(f"batch = {batch_id}").drop("batch"), batch=batch_id
            )
    return table.read()


def incremental_area_counts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    study: Study = HOMICIDES,
) -> DataFrame:
    """Update the stored hourly counts per block group from the change feed, spatially joining only changed incidents.

    The spatial join is the expensive step, so the first run counts the snapshot and later runs store only deltas.
    The result matches a full recomputation in which each incident is counted once.

    Returns the stored table: `geo_id`, `dates`, `hours` and `crimes`. Hours whose count drops to zero are omitted.
    """
    incidents = read_incidents(spark, source_dir)
    predicate = study.offences_since(study.counts_since)
    index = ShapeIndex.of_block_groups(read_block_groups(spark, source_dir))
    tables = TableFolder(spark, target_dir)
    columns = ["date", *POINT_COLUMNS]
    table = count_table(
        tables.table("corrected_area_hour_counts"), ["geo_id", "dates", "hours"]
    )

    def count_hourly(offences: DataFrame, count_sql: str) -> DataFrame:
        counts = with_calendar_labels(
            count_by_area_hour(offences, index, study, count_sql)
        )
        return counts.select(*table.fold.keys, "crimes")

    if not table.exists():
        table.append_folded(
            count_hourly(
                incidents.filter(predicate).select("unique_key", *columns).distinct(),
                "count(*)",
            )
        )

    feed = read_incident_changes(spark, source_dir)
    ledger = tables.table("area_count_changes")
    changes, pending_batches = _append_to_ledger(feed, columns, lit(0), ledger, table)
    if pending_batches:
        table.append(
            count_hourly(
                compute_count_deltas(incidents, changes, predicate, columns),
                "sum(step)",
            ),
            batch=pending_batches[-1],
        )
    return table.read()


def _append_to_ledger(
    changes: DataFrame,
    columns: Sequence[str],
    batch_key: Column,
    ledger: VersionedTable,
    counts: MergeOnReadTable,
) -> tuple[DataFrame, list[int]]:
    """Append new changes to the ledger, as one batch per value of `batch_key`, numbered after all earlier batches.

    Returns all ledger entries, with a null `batch` for those already applied to `counts`, and the pending batch ids.
    """
    ledger_table = MergeOnReadTable(ledger)
    version = ledger.manifest().version
    batch_id = (batch_key.cast("long") + version * _BATCHES_PER_RUN).alias("batch")
    incoming = changes.select(*_LEDGER_COLUMNS, *columns, batch_id).distinct()
    ledger_table.append(
        incoming.join(ledger_table.unfolded(), "change_id", "left_anti")
        if version
        else incoming
    )

    entries = ledger_table.unfolded()
    if (last_applied_batch := counts.tags().get("batch")) is not None:
        entries = entries.withColumn(
            "batch", when(col("batch") > last_applied_batch, col("batch"))
        )
    pending_batches = entries.select("batch").filter("batch IS NOT NULL").distinct()
    return entries, sorted(row.batch for row in pending_batches.collect())
