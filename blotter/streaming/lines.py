"""Streaming ingestion of CSV export lines."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from blotter.operators.sizing import ensure_parallelism
from blotter.plans.quality import LINE_TABLES, target_table_name
from blotter.sinks.folded import MergeOnReadTable
from blotter.sinks.table import TableFolder
from blotter.sources.export_lines import ACCEPTED, REJECTED, SKIPPED, parse_export_lines
from blotter.streaming.runner import (
    AVAILABLE_NOW,
    MicroBatch,
    TriggerConfig,
    read_source_stream,
    run_stream,
)
from blotter.study import HOMICIDES, Study


def stream_load_lines(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    study: Study = HOMICIDES,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append incoming lines to `accepted_lines`, `rejected_lines` or `skipped_lines`, and count them per file.

    This is the streaming equivalent of `load_incident_lines`. Each line is written exactly once, even across restarts.

    Returns `file_name`, its `accepted`, `rejected` and `skipped` line counts, and the accepted offences as `homicides`.
    """
    tables = TableFolder(spark, target_dir)

    def process_batch(batch: MicroBatch) -> None:
        pending_tables = {
            name: columns
            for name, columns in LINE_TABLES.items()
            if batch.is_new_to(tables.table(name))
        }
        if pending_tables:
            parsed_df = parse_export_lines(ensure_parallelism(batch.rows, "line_id"))
            tables.route(
                parsed_df,
                target_table_name(),
                pending_tables,
                append=True,
                batch=batch.number,
            )
        for name in pending_tables:
            MergeOnReadTable(tables.table(name)).gather_small_folders()

    run_stream(
        read_source_stream(spark, source_dir, "incident_lines", pace),
        process_batch,
        tables,
        "lines",
        pace,
    )

    outcomes = (ACCEPTED, REJECTED, SKIPPED)
    outcome_dfs = (
        tables.table(f"{outcome}_lines").read().withColumn("outcome", lit(outcome))
        for outcome in outcomes
    )
    lines_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), outcome_dfs
    )
    outcome_counts = (
        count_if(col("outcome") == outcome).alias(outcome) for outcome in outcomes
    )
    return lines_df.groupBy("file_name").agg(
        *outcome_counts, count_if(study.is_offence()).alias("homicides")
    )
