"""Read a source table as a stream and apply each micro-batch to the target tables exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from blotter.scratch import temporary_results
from blotter.sinks.table import TableFolder
from blotter.sources.tables import read_table, table_path


class Appendable(Protocol):
    def tags(self) -> dict: ...

    def append(self, df: DataFrame, **tags) -> None: ...


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: maximum number of files per micro-batch.
        poll_every: processing-time trigger interval, such as "5 minutes", which keeps the job running.
            If unset, the job processes the available files and stops.
    """

    files_per_batch: int = 1_000
    poll_every: str | None = None


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and its ID. Spark may replay it after a restart, so each table records its last batch ID."""

    rows: DataFrame
    number: int

    def is_new_to(self, table: Appendable) -> bool:
        return table.tags().get("batch", -1) < self.number

    def append_to(self, table: Appendable, df: DataFrame) -> None:
        if self.is_new_to(table):
            table.append(df, batch=self.number)


def read_source_stream(
    spark: SparkSession, source_dir: str, name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read a source table as a file stream. At least one file must already exist so the schema can be validated."""
    path = table_path(source_dir, name)
    schema = read_table(spark, source_dir, name).schema
    # Spark can only stream a single-file table if its path is a glob pattern.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", trigger_config.files_per_batch)
        .parquet(pattern)
    )


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    tables: TableFolder,
    name: str,
    trigger_config: TriggerConfig,
    mode: str = "append",
) -> None:
    """Call `process_batch` on each micro-batch, using output mode `mode` and checkpointing to `checkpoints/<name>`."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_results(tables.spark):
            process_batch(MicroBatch(batch_df, batch_id))

    trigger = (
        {"processingTime": trigger_config.poll_every}
        if trigger_config.poll_every
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(mode).foreachBatch(on_batch).trigger(**trigger)
    )
    query = writer.start(checkpointLocation=f"{tables.path}/checkpoints/{name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()
