"""Skew-resistant joins that keep partitions balanced when one key accounts for a large share of the rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from blotter.operators.sizing import (
    fits_broadcast,
    fits_one_task,
    estimate_row_bytes,
    rows_per_task,
    shuffle_partitions,
    uncompressed_fits_broadcast,
)
from blotter.scratch import materialize

SALT_COLUMN = "_salt"

_SAMPLED_ROWS_PER_TASK = 1_000
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_TASK_WAVES = 4
# A key with at most this many rows on one side of a join causes negligible fan-out.
_LOW_FANOUT_THRESHOLD = 8
_TILES_PER_TASK = 8


@dataclass(frozen=True)
class HotKeys:
    """Hashes of keys with too many rows for one task, most frequent first, and the number of `tasks` each needs."""

    hashes: tuple[int, ...]
    tasks: tuple[int, ...]

    def contain(self, *key_cols: Column | str) -> Column:
        return xxhash64(*key_cols).isin(*self.hashes)

    def tasks_for(self, *key_cols: Column | str) -> Column:
        map_entries = ", ".join(
            f"{key_hash}L, {num_tasks}"
            for key_hash, num_tasks in zip(self.hashes, self.tasks)
        )
        return when(
            self.contain(*key_cols), expr(f"map({map_entries})")[xxhash64(*key_cols)]
        ).otherwise(1)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Estimate hot keys from a sample. The estimate affects only partitioning, never results."""
    return None if fits_one_task(df) else _sample_hot_keys(df, keys)


def _sample_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    spark = df.sparkSession
    task_rows = rows_per_task(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / task_rows)
    top_keys = (
        df.select(xxhash64(*keys).alias("hash"))
        .sample(fraction, seed=0)
        .groupBy("hash")
        .agg(expr(f"count(*) / {fraction * task_rows}D AS tasks"))
        .filter("tasks > 1")
        .orderBy(desc("tasks"))
        .take(_MAX_HOT_KEYS)
    )
    if not top_keys:
        return None
    # Cap the hot keys at a few task waves in total, which also bounds replication of the other side.
    scale = min(
        1.0,
        _TASK_WAVES * shuffle_partitions(spark) / sum(key.tasks for key in top_keys),
    )
    return HotKeys(
        tuple(key.hash for key in top_keys),
        tuple(math.ceil(key.tasks * scale) for key in top_keys),
    )


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    costly_facts: bool = False,
) -> DataFrame:
    """Join a possibly skewed `facts_df` to `lookup_df`. Supports inner, left, semi and anti joins.

    A lookup within the session's broadcast threshold is broadcast to avoid shuffling the facts. A larger one
    uses `salted_join`, which reads the facts twice; set `costly_facts` to materialize them first.
    """
    if fits_broadcast(lookup_df):
        return facts_df.join(broadcast(lookup_df), list(on), how)
    facts_df = materialize(facts_df) if costly_facts else facts_df
    return salted_join(facts_df, lookup_df, on, find_hot_keys(facts_df, on), how).drop(
        SALT_COLUMN
    )


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys | None,
    how: str = "inner",
) -> DataFrame:
    """Join by salting each hot key, including null, across several tasks and replicating its lookup rows to each.

    If there are hot keys, the result includes `SALT_COLUMN`; grouping by it and the join keys needs no extra shuffle.
    Adaptive query execution alone is not enough, as it splits a skewed partition only when neither side is
    aggregated directly before the join.
    """
    if hot_keys is None:
        return facts_df.join(lookup_df, list(on), how)

    # Salt by input partition ID: it spreads out exact duplicates and is stable across task retries.
    salt = spark_partition_id() % hot_keys.tasks_for(*on)
    lookup_key = [col(name).cast(facts_df.schema[name].dataType) for name in on]
    replicated_df = lookup_df.withColumn(
        SALT_COLUMN, explode(sequence(lit(0), hot_keys.tasks_for(*lookup_key) - 1))
    )
    return facts_df.withColumn(SALT_COLUMN, salt).join(
        replicated_df, [*on, SALT_COLUMN], how
    )


def many_to_many_left_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join that handles skew on either side, as well as skew caused only by many-to-many fan-out.

    `right_df` is read several times, `left_df` once. Only an inner join can split a key's right-side rows across
    tasks. That is sufficient for its high-fan-out keys, since they are guaranteed to match.
    """
    key_sizes_df = right_df.groupBy(*on).agg(
        count("*").alias("_right_rows"),
        F.sum(estimate_row_bytes(right_df)).alias("_bytes"),
    )
    max_fanout, total_bytes = (
        key_sizes_df.agg(F.max("_right_rows"), F.sum("_bytes")).fillna(0).first()
    )

    def join_low_fanout(facts_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        if uncompressed_fits_broadcast(right_df.sparkSession, total_bytes):
            return facts_df.join(broadcast(lookup_df), list(on), "left")
        facts_df = materialize(facts_df)
        return salted_join(
            facts_df, lookup_df.hint("merge"), on, find_hot_keys(facts_df, on), "left"
        ).drop(SALT_COLUMN)

    if max_fanout <= _LOW_FANOUT_THRESHOLD:
        return join_low_fanout(left_df, right_df)
    high_fanout_keys_df = materialize(
        key_sizes_df.drop("_bytes")
        .filter(f"_right_rows > {_LOW_FANOUT_THRESHOLD}")
        .dropna()
    )
    input_dfs = materialize(left_df), right_df
    low_fanout_df = join_low_fanout(
        *(lookup_join(df, high_fanout_keys_df, on, "left_anti") for df in input_dfs)
    )
    return low_fanout_df.unionByName(_tiled_join(*input_dfs, on, high_fanout_keys_df))


def _tiled_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Inner join on the keys in `keys_df`, splitting each key's cross product into tiles distributed across tasks."""
    key_sizes_df = (
        left_df.groupBy(*on).agg(count("*").alias("_left_rows")).join(keys_df, list(on))
    )
    key_sizes_df = materialize(
        key_sizes_df.withColumn(
            "_pairs", col("_left_rows").cast("double") * col("_right_rows")
        )
    )
    num_tasks, pairs_per_tile = _plan_tiling(key_sizes_df, "_pairs")
    # Square tiles minimize row replication.
    num_tiles = ceil(col("_pairs") / pairs_per_tile)
    grid_width = least(num_tiles, ceil(col("_right_rows") / math.sqrt(pairs_per_tile)))
    grids_df = key_sizes_df.select(
        *on, grid_width.alias("_columns"), ceil(num_tiles / grid_width).alias("_rows")
    )

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        # Row IDs distinguish exact duplicates. Materialize them so that they are stable across task retries.
        indexed_df = materialize(
            lookup_join(df, grids_df, on).withColumn(
                "_id", monotonically_increasing_id()
            )
        )
        tile_exprs = (
            f"pmod(xxhash64(_id), {hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0, {replica_axis}s - 1)) AS {replica_axis}",
        )
        return indexed_df.select(*df.columns, *map(expr, tile_exprs)).repartition(
            num_tasks, *on, "_row", "_column"
        )

    left_tiled_df = assign_tiles(left_df, "_row", "_column")
    right_tiled_df = assign_tiles(right_df, "_column", "_row")
    return left_tiled_df.join(
        right_tiled_df.hint("merge"), [*on, "_row", "_column"]
    ).drop("_row", "_column")


def explode_pairs(
    groups_df: DataFrame, array_col: str, left_col: str, right_col: str
) -> DataFrame:
    """Explode each row into one row per ordered pair of unequal `array_col` elements, for jobs that output these pairs.

    Long arrays are split into slices, and pairs of slices are repartitioned before they are exploded.
    """
    groups_df = materialize(groups_df)
    num_tasks, pairs_per_tile = _plan_tiling(groups_df, F.pow(size(array_col), 2))
    slice_size = math.ceil(math.sqrt(pairs_per_tile))
    slices_sql = f"explode(transform(sequence(1, size({array_col}), {slice_size}), start -> slice({array_col}, start, {slice_size})))"
    tiles_df = groups_df.selectExpr("*", f"{slices_sql} AS {left_col}").selectExpr(
        f"* EXCEPT ({array_col})", f"{slices_sql} AS {right_col}"
    )
    shuffled_df = tiles_df.repartition(num_tasks, left_col, right_col)
    return (
        shuffled_df.withColumn(left_col, explode(left_col))
        .withColumn(right_col, explode(right_col))
        .filter(f"{left_col} != {right_col}")
    )


def _plan_tiling(groups_df: DataFrame, pair_count: Column | str) -> tuple[int, float]:
    """Return the number of tasks and the number of pairs per tile, sized so that each task gets several tiles."""
    spark = groups_df.sparkSession
    total_pairs = groups_df.agg(F.sum(pair_count)).first()[0] or 1
    num_tasks = min(
        math.ceil(total_pairs / rows_per_task(spark)),
        _TASK_WAVES * shuffle_partitions(spark),
    )
    return num_tasks, total_pairs / (num_tasks * _TILES_PER_TASK)


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join that treats null join keys as equal, as `groupBy` does."""
    right_aliases = {name: f"_right_{name}" for name in on}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
