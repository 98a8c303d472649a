"""Random sampling with exact sample sizes.

Rows are selected by a hash of their values, so neither row order nor task retries change the sample.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, row_number, xxhash64

from blotter.operators.joins import null_safe_join
from blotter.scratch import materialize

_NUM_BUCKETS = 4_096


def mark_holdout(
    df: DataFrame, seed: int, fraction: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Materialize `df` and set `held_out` for exactly `fraction` of its rows, rounded up, without shuffling them."""
    hashed = materialize(
        df.selectExpr(
            "*", f"xxhash64({seed}, *) AS _lot", "monotonically_increasing_id() AS _id"
        )
    )
    return hashed.withColumn(
        "held_out", _exact_fraction_predicate(hashed, fraction)
    ).drop("_lot", "_id")


def _exact_fraction_predicate(hashed: DataFrame, fraction: Fraction) -> Column:
    """Build a predicate that matches exactly `fraction` of the materialized rows.

    Rows are bucketed by hash, and whole buckets are selected until the next would exceed the target count.
    That bucket is rehashed into new buckets, so four passes over two columns are enough for a trillion rows.
    Only bucket sizes are collected. Duplicate rows share a hash and are distinguished by their `_id`.
    """
    is_selected = lit(False)
    is_candidate = lit(True)
    hash_col = "_lot"
    remaining = None
    for iteration in count():
        bucket = expr(f"pmod(xxhash64({iteration}, {hash_col}), {_NUM_BUCKETS})")
        bucket_stats = (
            hashed.filter(is_candidate)
            .groupBy(bucket)
            .agg(F.count("*"), F.min("_lot") == F.max("_lot"))
        )
        buckets = sorted(bucket_stats.collect())
        if not buckets:
            return is_selected
        cumulative_counts = list(accumulate(size for _, size, _ in buckets))
        remaining = (
            math.ceil(cumulative_counts[-1] * fraction)
            if remaining is None
            else remaining
        )
        if remaining == 0:
            return is_selected

        cutoff_index = bisect_left(cumulative_counts, remaining)
        cutoff_bucket, size, all_duplicates = buckets[cutoff_index]
        if cumulative_counts[cutoff_index] == remaining:
            return is_selected | (is_candidate & (bucket <= cutoff_bucket))
        is_selected = is_selected | (is_candidate & (bucket < cutoff_bucket))
        is_candidate = is_candidate & (bucket == cutoff_bucket)
        remaining -= cumulative_counts[cutoff_index] - size
        hash_col = "_id" if all_duplicates else "_lot"


def sample_per_stratum(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample up to `sample_size` rows per stratum, adding `stratum_size` and the `weight` that scales up to it.

    Spark also applies the rank limit before the shuffle, so a task emits at most `sample_size` rows per stratum.
    """
    window = Window.partitionBy(*strata).orderBy(
        xxhash64(lit(seed), *df.columns), *df.columns
    )
    sampled = (
        df.withColumn("_rank", row_number().over(window))
        .filter(col("_rank") <= sample_size)
        .drop("_rank")
    )
    stratum_sizes = df.groupBy(*strata).agg(F.count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(sample_size))
    return null_safe_join(sampled, stratum_sizes, strata).withColumn("weight", weight)
