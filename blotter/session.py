"""SparkSession setup with the settings the jobs are tuned for. These settings do not affect results."""

from pyspark.sql import SparkSession

from blotter.files import MetadataDirectory

# Shuffled rows are several times their Parquet size, so this limits partitions to a few hundred megabytes.
_SOURCE_BYTES_PER_PARTITION = 64 * 1024 * 1024
# Above this limit, tracking shuffle blocks costs more than spilling to disk.
_MAX_PARTITIONS = 100_000

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # The JVM does not JIT-compile longer methods, which codegen would otherwise produce for the wide census rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Iterative jobs and micro-batches reuse their plans, but generate more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName("blotter").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_shuffle_partitions(
    spark: SparkSession,
    source_dir: str,
    bytes_per_partition: int = _SOURCE_BYTES_PER_PARTITION,
) -> None:
    """Choose spark.sql.shuffle.partitions by the size of the source tables, unless the user has set it.

    Adaptive execution merges partitions that turn out small, but it never makes more of them.
    """
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        directory = MetadataDirectory(spark, str(source_dir))
        total_bytes = sum(map(directory.bytes_under, directory.names("*.parquet")))
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            min(total_bytes // bytes_per_partition, _MAX_PARTITIONS),
        )
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)
