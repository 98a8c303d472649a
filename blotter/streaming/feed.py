"""Streaming jobs that maintain tables from the source's change feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from blotter.functions.localtime import epoch_micros, floor_div, to_micros
from blotter.operators.folding import MergeSpec
from blotter.operators.ordering import with_running_aggregates
from blotter.scratch import materialize
from blotter.sinks.folded import MergeOnReadTable
from blotter.sinks.incident_store import IncidentStore
from blotter.sinks.table import TableFolder
from blotter.sources.tables import read_incident_changes, read_incidents
from blotter.streaming.lookback import HistoryTable, deduplicate_batch
from blotter.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    read_source_stream,
    run_stream,
)
from blotter.study import HOMICIDES, Study


def stream_apply_changes(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Apply incoming changes to the `incidents` table and return the current state of each changed incident.

    This is the streaming equivalent of `merge_incident_changes`. Deleted incidents are hidden from readers
    of the table, and a late-arriving older version does not restore them.

    Returns `unique_key` and the latest version's `change_id`, `is_deleted`, `updated_on`, `date`, `primary_type`
    and `arrest`.
    """
    tables = TableFolder(spark, target_dir)
    store = IncidentStore(tables)
    store.load_once(read_incidents(spark, source_dir))
    changes_df = read_source_stream(spark, source_dir, "incident_changes", pace)
    run_stream(
        changes_df,
        lambda batch: batch.append_to(store, batch.rows),
        tables,
        "incidents",
        pace,
    )

    changed_keys_df = (
        read_incident_changes(spark, source_dir).select("unique_key").distinct()
    )
    return (
        store.read_with_withdrawn()
        .join(changed_keys_df, "unique_key", "left_semi")
        .select(
            "unique_key",
            "change_id",
            "is_deleted",
            "updated_on",
            "date",
            "primary_type",
            "arrest",
        )
    )


def stream_feed_delays(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    late_hours: int = 24,
) -> DataFrame:
    """Maintain `feed_delays`: delivery counts and publication delays of distinct changes, per UTC day.

    Dashboard freshness depends on this feed. Delay is measured from a record's update to its publication.

    Returns `published_day`, total `deliveries`, distinct `changes`, how many of those are deletes (`withdrawals`) or
    delayed by more than `late_hours` (`late`), and `max_delay_seconds`.
    """
    tables = TableFolder(spark, target_dir)
    daily_metrics = MergeOnReadTable(
        tables.table("feed_delays"),
        MergeSpec(["published_day"], extremes={"max_delay_seconds": "max"}),
    )
    deliveries_df = read_source_stream(
        spark, source_dir, "incident_changes", pace
    ).select(
        "change_id",
        "is_deleted",
        col("published_at").cast("date").alias("published_day"),
        (epoch_micros(col("published_at")) - epoch_micros(col("updated_on"))).alias(
            "delay"
        ),
    )

    def process_batch(batch: MicroBatch) -> None:
        changes_df = deduplicate_batch(
            batch,
            HistoryTable(tables, "feed_delays_seen", "published_day"),
            "change_id",
        ).select(
            "published_day",
            lit(0).alias("deliveries"),
            lit(1).alias("changes"),
            col("is_deleted").cast("int").alias("withdrawals"),
            (col("delay") > to_micros(timedelta(hours=late_hours)))
            .cast("int")
            .alias("late"),
            floor_div(col("delay"), to_micros(timedelta(seconds=1))).alias(
                "max_delay_seconds"
            ),
        )
        delivery_counts_df = batch.rows.selectExpr("published_day", "1 AS deliveries")
        metrics_df = changes_df.unionByName(
            delivery_counts_df, allowMissingColumns=True
        )
        batch.append_to(
            daily_metrics, metrics_df.fillna(0, ["changes", "withdrawals", "late"])
        )

    run_stream(deliveries_df, process_batch, tables, "feed_delays", pace)
    return daily_metrics.read()


def stream_arrest_followups(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    study: Study = HOMICIDES,
    pace: TriggerConfig = AVAILABLE_NOW,
    within_hours: int = 720,
) -> DataFrame:
    """Maintain `arrest_followups`: each offence notice without an arrest, matched to the next arrest notice.

    The table shows how quickly cases are cleared. Notices can arrive out of order, so both kinds are stored and each
    batch rematches those close in time to its own. A stream-stream join would pair every non-arrest notice of an
    incident with every arrest notice.

    Returns the non-arrest notice's `change_id`, `unique_key` and `published_at`, plus `arrest_published_at`, which is
    null unless an arrest follows within `within_hours`.
    """
    max_delay = timedelta(hours=within_hours)
    notice_keys = ["change_id", "unique_key", "published_at"]
    tables = TableFolder(spark, target_dir)
    notices = HistoryTable(tables, "notices", "published_at")
    followups = MergeOnReadTable(
        tables.table("arrest_followups"),
        MergeSpec(notice_keys, extremes={"arrest_published_at": "min"}),
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.append_to(notices, batch.rows.distinct())
        candidates_df = materialize(notices.near(batch.rows, "unique_key", max_delay))
        # Non-arrest notices sort first on timestamp ties, so they match only strictly later arrests.
        matched_df = with_running_aggregates(
            candidates_df,
            ["unique_key"],
            [desc("published_at"), "arrest"],
            next_arrest=(F.min, when(col("arrest"), col("published_at"))),
        )
        arrest_ts = when(
            col("next_arrest") - col("published_at") <= lit(max_delay),
            col("next_arrest"),
        )
        batch.append_to(
            followups,
            matched_df.filter("NOT arrest").select(
                *notice_keys, arrest_ts.alias("arrest_published_at")
            ),
        )

    is_notice = ~col("is_deleted") & (
        col("arrest") | (study.is_offence() & ~col("arrest"))
    )
    changes_df = read_source_stream(spark, source_dir, "incident_changes", pace).filter(
        is_notice
    )
    run_stream(
        changes_df.select(*notice_keys, "arrest"),
        process_batch,
        tables,
        "arrest_followups",
        pace,
    )
    return followups.read()
