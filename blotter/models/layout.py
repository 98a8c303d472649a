"""Deterministic partitioning and ordering of training rows, independent of storage layout and shuffle order."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence, xxhash64

from blotter.operators.joins import find_hot_keys

_ROWS_PER_PARTITION = 250_000
_COPIES_PER_BUNDLE = 500_000
_FEW_PARTITIONS = 8


def repartition_deterministically(
    df: DataFrame, row_count: int, rows_worth_a_task: int = 25_000
) -> DataFrame:
    """Partition and sort the rows by a hash of their values.

    MLlib seeds its random number generator per partition and samples in row order, so a seed alone does not
    make runs reproducible. The partition count must also be independent of the cluster.
    """
    min_partitions = min(_FEW_PARTITIONS, 1 + row_count // rows_worth_a_task)
    num_partitions = max(min_partitions, math.ceil(row_count / _ROWS_PER_PARTITION))

    def repartition_by_hash(hashed: DataFrame) -> DataFrame:
        return (
            hashed.repartition(num_partitions, "_lot")
            .sortWithinPartitions("_lot")
            .drop("_lot")
        )

    hashed = df.withColumn("_lot", xxhash64("*"))
    if find_hot_keys(hashed, ["_lot"]) is None:
        return repartition_by_hash(hashed)
    return (
        repartition_by_hash(_group_duplicate_rows(hashed))
        .selectExpr("*", "explode(sequence(1, _copies))")
        .select(df.columns)
    )


def _group_duplicate_rows(hashed: DataFrame) -> DataFrame:
    """Collapse duplicate rows into groups of `_copies`, salting their shared hash per group to avoid skew."""
    group_offset = explode(
        sequence(lit(0), col("_copies") - 1, lit(_COPIES_PER_BUNDLE))
    )
    return (
        hashed.groupBy(hashed.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_first", group_offset)
        .withColumn("_lot", col("_lot").bitwiseXOR(col("_first")))
        .withColumn(
            "_copies", least(col("_copies") - col("_first"), lit(_COPIES_PER_BUNDLE))
        )
    )
