"""Streaming jobs that maintain tables from incoming incident files."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, explode, lit

from blotter.functions.sphere import POINT_COLUMNS
from blotter.operators.bursts import merge_bursts
from blotter.operators.census import deduplicate_measures
from blotter.operators.folding import MergeSpec
from blotter.operators.joins import lookup_join
from blotter.operators.shape_index import ShapeIndex
from blotter.plans.counts import (
    LABELLED_AREA_HOUR_KEYS,
    count_by_area_hour,
    count_by_month,
    with_calendar_labels,
)
from blotter.scratch import materialize
from blotter.sinks.folded import MergeOnReadTable, count_table
from blotter.sinks.table import TableFolder
from blotter.sources.tables import read_area_profiles, read_block_groups
from blotter.streaming.lookback import YEAR_COLUMN, HistoryTable, deduplicate_batch
from blotter.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    read_source_stream,
    run_stream,
)
from blotter.study import HOMICIDES, Study

FEED_MEASURES = ("total_pop", "median_age", "income_per_capita")


def stream_monthly_counts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    study: Study = HOMICIDES,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `live_monthly_counts`. It has only one row per month, so each batch replaces the whole table.

    Returns the table, with the columns of `monthly_counts`. An offence reported years late still counts towards the
    month in which it occurred.
    """
    tables = TableFolder(spark, target_dir)
    table = tables.table("live_monthly_counts")
    counts_df = count_by_month(
        read_source_stream(spark, source_dir, "incidents", pace), study
    )
    run_stream(
        counts_df,
        lambda batch: table.replace(batch.rows),
        tables,
        "monthly_counts",
        pace,
        "complete",
    )
    return table.read()


def stream_area_hour_counts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    study: Study = HOMICIDES,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Assign incoming offences to block groups and add them to `live_area_hour_counts`, the job's only state.

    The spatial index is built once, at job startup.

    Returns the table, with the columns of `area_hour_counts`.
    """
    tables = TableFolder(spark, target_dir)
    table = count_table(tables.table("live_area_hour_counts"), LABELLED_AREA_HOUR_KEYS)
    index = ShapeIndex.of_block_groups(read_block_groups(spark, source_dir))

    def process_batch(batch: MicroBatch) -> None:
        batch.append_to(
            table, with_calendar_labels(count_by_area_hour(batch.rows, index, study))
        )

    offences_df = read_source_stream(spark, source_dir, "incidents", pace).filter(
        study.offences_since(study.counts_since)
    )
    run_stream(
        offences_df.select("date", *POINT_COLUMNS),
        process_batch,
        tables,
        "area_hour_counts",
        pace,
    )
    return table.read()


def stream_enriched_incidents(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    study: Study = HOMICIDES,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append each recent offence to `incident_feed` exactly once, enriched with its block group and key census measures.

    The feed is append-only, so consumers can read it incrementally. Redelivered offences are deduplicated.

    Returns the table: `unique_key`, `geo_id`, `local_ts`, `total_pop`, `median_age` and `income_per_capita`.
    """
    tables = TableFolder(spark, target_dir)
    table = tables.table("incident_feed")
    index = ShapeIndex.of_block_groups(read_block_groups(spark, source_dir))
    census_df = materialize(
        deduplicate_measures(read_area_profiles(spark, source_dir), FEED_MEASURES)
    )

    def process_batch(batch: MicroBatch) -> None:
        deduped_df = deduplicate_batch(
            batch, HistoryTable(tables, "incident_feed_seen", "date"), "unique_key"
        )
        enriched_df = lookup_join(
            index.containing(deduped_df),
            census_df,
            ["geo_id"],
            "left",
            costly_facts=True,
        )
        local_ts = study.local_time().alias("local_ts")
        batch.append_to(
            table, enriched_df.select("unique_key", "geo_id", local_ts, *FEED_MEASURES)
        )

    offences_df = read_source_stream(spark, source_dir, "incidents", pace).filter(
        study.offences_since(study.profile_since)
    )
    run_stream(
        offences_df.select("unique_key", "date", *POINT_COLUMNS),
        process_batch,
        tables,
        "incident_feed",
        pace,
    )
    return table.read()


def stream_area_alerts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    study: Study = HOMICIDES,
    pace: TriggerConfig = AVAILABLE_NOW,
    days: int = 7,
    min_crimes: int = 3,
) -> DataFrame:
    """Maintain `area_alerts`: sliding windows of `days` UTC days with at least `min_crimes` offences in a block group.

    An alert is emitted by the batch that reaches the threshold. Counts are stored per day, and each batch recomputes
    the windows around its days. Counts never decrease, so the maximum seen for a window is the correct value.

    Returns the table: `geo_id`, `window_start`, `crimes` and the time of the latest offence as `last_date`.
    """
    tables = TableFolder(spark, target_dir)
    index = ShapeIndex.of_block_groups(read_block_groups(spark, source_dir))
    daily_merge_spec = MergeSpec(
        ["geo_id", "day", YEAR_COLUMN], extremes={"last_date": "max"}
    )
    alert_merge_spec = MergeSpec(
        ["geo_id", "window_start"], extremes={"crimes": "max", "last_date": "max"}
    )
    daily_counts = HistoryTable(
        tables, "area_day_counts", "last_date", fold=daily_merge_spec
    )
    alerts = MergeOnReadTable(tables.table("area_alerts"), alert_merge_spec)

    def process_batch(batch: MicroBatch) -> None:
        located_df = index.containing(
            deduplicate_batch(
                batch, HistoryTable(tables, "area_alerts_seen", "date"), "unique_key"
            )
        )
        deltas_df = materialize(
            located_df.selectExpr(
                "geo_id", "date(date) AS day", "1L AS crimes", "date AS last_date"
            )
        )
        batch.append_to(daily_counts, deltas_df)
        window_counts_df = (
            daily_counts.near(deltas_df, "geo_id", timedelta(days=days))
            .withColumn("days_back", explode(lit(list(range(days)))))
            .groupBy("geo_id", date_sub("day", "days_back").alias("window_start"))
            .agg(F.sum("crimes").alias("crimes"), F.max("last_date").alias("last_date"))
        )
        batch.append_to(alerts, window_counts_df.filter(col("crimes") >= min_crimes))

    offences_df = read_source_stream(spark, source_dir, "incidents", pace).filter(
        study.is_offence() & col("date").isNotNull()
    )
    run_stream(
        offences_df.select("unique_key", "date", *POINT_COLUMNS),
        process_batch,
        tables,
        "area_alerts",
        pace,
    )
    return alerts.read()


def stream_block_bursts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    study: Study = HOMICIDES,
    pace: TriggerConfig = AVAILABLE_NOW,
    gap_hours: int = 72,
) -> DataFrame:
    """Maintain `block_bursts` by sessionizing incidents per street block, with a maximum gap of `gap_hours`.

    A burst indicates recurring incidents at one location. A late incident can link isolated ones, so `block_spans`
    also stores single-incident spans. Each batch retracts the spans near its incidents and appends the merged result.

    Returns bursts of two or more incidents: `block`, `burst_start`, `burst_end`, `incidents` of any type, and the
    study's offences as `homicides`.
    """
    tables = TableFolder(spark, target_dir)
    gap = timedelta(hours=gap_hours)
    keys = ["block", "burst_start", "burst_end"]
    count_cols = ["incidents", "homicides"]
    bursts = count_table(tables.table("block_bursts"), keys)
    spans = HistoryTable(
        tables,
        "block_spans",
        "burst_start",
        "burst_end",
        MergeSpec([*keys, YEAR_COLUMN]),
    )

    def process_batch(batch: MicroBatch) -> None:
        deduped_df = deduplicate_batch(
            batch, HistoryTable(tables, "block_bursts_seen", "date"), "unique_key"
        )
        new_df = deduped_df.selectExpr(
            "block",
            "date AS burst_start",
            "date AS burst_end",
            "1L AS incidents",
            "homicides",
        )
        existing_df = new_df.limit(0)
        if spans.exists():
            candidates_df = lookup_join(
                spans.around(new_df, gap),
                new_df.select("block").distinct(),
                ["block"],
                "left_semi",
            )
            existing_df = materialize(
                spans.fold.apply(candidates_df).select(new_df.columns).distinct()
            )
        retractions_df = existing_df.withColumns(
            {name: -col(name) for name in count_cols}
        )
        deltas_df = materialize(
            merge_bursts(existing_df.union(new_df), "block", gap, count_cols).union(
                retractions_df
            )
        )
        # Commit the spans last, so a retried batch starts from the same state.
        batch.append_to(bursts, deltas_df.filter("abs(incidents) >= 2"))
        batch.append_to(spans, deltas_df)

    incidents_df = read_source_stream(spark, source_dir, "incidents", pace).filter(
        "block IS NOT NULL AND date IS NOT NULL"
    )
    offence_flag = study.is_offence().eqNullSafe(True).cast("long").alias("homicides")
    run_stream(
        incidents_df.select("unique_key", "block", "date", offence_flag),
        process_batch,
        tables,
        "block_bursts",
        pace,
    )
    return bursts.read()
