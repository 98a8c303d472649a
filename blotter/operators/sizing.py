"""Table size estimates for partitioning and broadcast decisions. They affect performance only, never results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

# A key with more rows than this is treated as skewed and split across several tasks.
ROWS_PER_TASK_SETTING = "spark.blotter.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 250_000

# Spark's broadcast threshold is meant for file sizes; uncompressed rows are about this many times larger.
_TYPICAL_COMPRESSION_RATIO = 4
_BYTES_PER_NARROW_ROW = 16
_MIN_BYTES_PER_TASK = 64 * 1024
_BYTES_PER_ROW_GROUP = 128 * 1024 * 1024


def rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_table_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a stored table, and an overestimate after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the table is small enough that no skewed key can overload a task."""
    return (
        estimate_table_bytes(df)
        <= rows_per_task(df.sparkSession) * _BYTES_PER_NARROW_ROW
    )


def fits_broadcast(df: DataFrame, replication_factor: float = 1) -> bool:
    """Whether so many copies of the rows are within spark.sql.autoBroadcastJoinThreshold."""
    return estimate_table_bytes(df) * replication_factor <= _broadcast_threshold(
        df.sparkSession
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of a flat row. File size can mislead, as repeated rows compress to almost nothing."""
    string_lengths = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return expr(" + ".join([f"{8 * (1 + len(df.columns))}L", *string_lengths]))


def uncompressed_fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Like `fits_broadcast`, but for an uncompressed size summed from `estimate_row_bytes`."""
    return size_bytes <= _TYPICAL_COMPRESSION_RATIO * _broadcast_threshold(spark)


def max_broadcast_keys(spark: SparkSession) -> int:
    """Return how many rows with a single numeric column fit within the broadcast threshold."""
    return (
        _TYPICAL_COMPRESSION_RATIO
        * _broadcast_threshold(spark)
        // _BYTES_PER_NARROW_ROW
    )


def ensure_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a stored table before expensive per-row work, unless its scan already uses every core.

    Passing a unique key as `partition_cols` avoids the sort that round-robin repartitioning requires.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_table_bytes(df)
    num_tasks = min(num_cores, 1 + size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks, *partition_cols)
        if num_tasks > 1 and size_bytes < num_cores * _BYTES_PER_ROW_GROUP
        else df
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
