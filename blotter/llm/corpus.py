"""Corpus table readers and helpers for adding result columns to documents with arbitrary schemas."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    crc32,
    expr,
    get,
    struct,
    transform,
    xxhash64,
)

from blotter.operators.sizing import ensure_parallelism
from blotter.scratch import materialize
from blotter.sources.tables import table_path

# Composite key that identifies documents even with null or duplicate IDs. Rows with equal keys are the same document.
DOC_KEY_COLUMNS = ("doc_id", "text_hash")

_KEYS_PER_BLOCK = 4
_MAX_BLOOM_BLOCKS = 1 << 20


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the `documents` table: doc_id, text, lang, source, n_chars."""
    return repartition_corpus(spark.read.parquet(table_path(source_dir, "documents")))


def read_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the `labels` table: doc_id, quality, toxic."""
    return spark.read.parquet(table_path(source_dir, "labels"))


def read_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the `benchmark` table: item_id, text."""
    return spark.read.parquet(table_path(source_dir, "benchmark"))


def repartition_corpus(df: DataFrame) -> DataFrame:
    """Repartition a file-backed corpus if it has too few input files to use all cores."""
    has_few_files = (
        len(df.inputFiles()) < df.sparkSession.sparkContext.defaultParallelism
    )
    return ensure_parallelism(df) if has_few_files else df


def is_held_out() -> Column:
    """Check whether a document is in the 25% holdout set, used only for evaluation. Null IDs are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def doc_key_exprs() -> list[Column]:
    """Return the expressions that compute `DOC_KEY_COLUMNS`."""
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, value: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting any existing columns with the same names."""
    name = temp_column_name()
    temp_df = df.withColumn(name, value)
    return temp_df.withColumns(
        {field: col(name)[field] for field in temp_df.schema[name].dataType.names}
    ).drop(name)


def with_lookup(
    df: DataFrame,
    keys: list[Column],
    lookup_df: DataFrame,
    func: Callable[[Column], Column],
) -> DataFrame:
    """Left join `lookup_df` and add the struct fields that `func` derives from each matched row (null if unmatched).

    The join is null-safe, and the join keys must be the leading columns of `lookup_df`. It should be materialized so
    that adaptive query execution can split skewed partitions when many documents share a key.
    """
    match_col = temp_column_name()
    join_conditions = [
        key.eqNullSafe(col(match_col)[name])
        for key, name in zip(keys, lookup_df.columns)
    ]
    joined_df = df.join(
        lookup_df.select(struct("*").alias(match_col)), join_conditions, "left"
    )
    return with_struct_fields(joined_df, func(col(match_col))).drop(match_col)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row. Inside a lambda, Spark would evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]


def bloom_might_contain(keys_df: DataFrame, *key_cols: str) -> Column:
    """Build a Bloom filter predicate that is true for every key in the materialized `keys_df`.

    The filter takes at most 8 MB. Applying it before a join avoids most of the shuffle.
    """
    num_blocks = min(1 + keys_df.count() // _KEYS_PER_BLOCK, _MAX_BLOOM_BLOCKS)
    hash_sql = f"xxhash64({', '.join(key_cols)})"
    block = expr(f"pmod({hash_sql}, {num_blocks})")
    bits = expr(f"shiftleft(1L, hash({hash_sql})) | shiftleft(1L, hash({hash_sql}, 1))")
    masks_df = keys_df.select(block, bits).union(
        keys_df.sparkSession.range(0, num_blocks, 1, 1).selectExpr("id", "0L")
    )
    blocks_df = (
        masks_df.toDF("block", "bits")
        .groupBy("block")
        .agg(bit_or("bits").alias("bits"))
    )
    bloom_df = materialize(
        blocks_df.selectExpr("sort_array(collect_list((block, bits))).bits AS blocks")
    )
    return get(bloom_df.scalar(), block.cast("int")).bitwiseAND(bits) == bits


@contextmanager
def setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Temporarily override a Spark session config value, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
