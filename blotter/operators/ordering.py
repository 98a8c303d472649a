"""Row numbering, running aggregates and quantiles without single-partition windows."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    exists,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from blotter.operators.joins import find_hot_keys, lookup_join
from blotter.scratch import materialize

# monotonically_increasing_id() is the partition ID followed by this many bits of row number.
_ROW_BITS = 33

# Functions that merge two partial aggregates; null represents an empty input.
_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.min: least,
    F.max: greatest,
}


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], within: str | None = None
) -> DataFrame:
    """Add the zero-based `position` by `order_by`, and `group_size`, the row count of the group being numbered.

    `within` names a non-null, low-cardinality column; numbering restarts for each of its values.
    Rows are range-partitioned, numbered within each partition and materialized. Only partition
    sizes are collected to the driver, to convert the local row numbers into positions.
    """
    group_cols = [within] if within else []
    numbered = materialize(
        df.orderBy(*group_cols, *order_by).withColumn(
            "_id", monotonically_increasing_id()
        )
    )
    partition = shiftright("_id", _ROW_BITS).cast("int")
    group = col(within) if within else lit(0)
    partition_stats = numbered.groupBy(
        partition.alias("partition"), group.alias("group")
    ).agg(count("*"), F.min("_id"))

    partition_sizes = defaultdict(int)
    group_sizes = defaultdict(int)
    group_offsets = {}
    offset = 0
    for partition_id, group_value, size, _ in sorted(
        partition_stats.collect(), key=lambda row: row[3]
    ):
        partition_sizes[partition_id] += size
        group_sizes[group_value] += size
        group_offsets.setdefault(group_value, offset)
        offset += size

    sizes = [
        partition_sizes[partition_id]
        for partition_id in range(max(partition_sizes, default=-1) + 1)
    ]
    partition_offsets = expr(
        f"array({', '.join(f'{start}L' for start in accumulate(sizes, initial=0))})"
    )
    global_position = get(partition_offsets, partition) + col("_id") % (1 << _ROW_BITS)
    return numbered.withColumns(
        {
            "position": global_position - _map_lookup(group, group_offsets),
            "group_size": _map_lookup(group, group_sizes),
        }
    ).drop("_id")


def _map_lookup(key: Column, mapping: dict) -> Column:
    if not mapping:
        return lit(0).cast("long")
    return create_map(*(lit(item) for pair in mapping.items() for item in pair))[
        key
    ].cast("long")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: tuple[Callable, Column | str],
) -> DataFrame:
    """Add aggregates over the preceding rows of each key, sorted by `order_by`. The first row gets null.

    Pass each aggregate as `name=(function, column)`, where the function is `F.sum`, `F.min` or `F.max`.
    A non-skewed key uses a single window. Hot keys are range-partitioned and processed in parallel, and each
    range is then merged with the aggregates of the preceding ranges. `df` is read more than once.
    """

    def apply_window_aggregates(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = _preceding_rows_window(partition_cols, order_by)
        return df.withColumns(
            {
                name: agg_func(column).over(window)
                for name, (agg_func, column) in aggregates.items()
            }
        )

    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return apply_window_aggregates(df, *keys)

    ranges = materialize(
        df.filter(hot_keys.contain(*keys))
        .withColumn("_tie_breaker", spark_partition_id())
        .repartitionByRange(sum(hot_keys.tasks), *keys, *order_by, "_tie_breaker")
        .withColumns({"_key": struct(*keys), "_range": spark_partition_id()})
    )
    preceding_ranges = _preceding_rows_window(["_key"], ["_range"])
    prefix_aggregates = (
        ranges.groupBy("_key", "_range")
        .agg(
            *(
                agg_func(column).alias(f"_{name}")
                for name, (agg_func, column) in aggregates.items()
            )
        )
        .withColumns(
            {
                f"_{name}": agg_func(f"_{name}").over(preceding_ranges)
                for name, (agg_func, _) in aggregates.items()
            }
        )
    )
    hot_key_results = (
        apply_window_aggregates(
            lookup_join(ranges, materialize(prefix_aggregates), ["_key", "_range"]),
            "_key",
            "_range",
        )
        .withColumns(
            {
                name: _MERGE_FUNCTIONS[agg_func](col(name), col(f"_{name}"))
                for name, (agg_func, _) in aggregates.items()
            }
        )
        .select(*df.columns, *aggregates)
    )
    return apply_window_aggregates(
        df.filter(~hot_keys.contain(*keys)), *keys
    ).unionByName(hot_key_results)


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Return each column's distinct quantiles in ascending order. An approximate sketch would vary between runs."""
    value_counts = materialize(
        df.unpivot([], list(columns), "name", "value").groupBy("name", "value").count()
    )
    row_count = df.count()
    target_ranks = lit(
        [max(1, math.ceil(row_count * probability)) for probability in probabilities]
    ).cast("array<long>")
    count_below = coalesce("below", lit(0))
    is_quantile = exists(
        target_ranks, lambda rank: (rank - count_below).between(1, col("count"))
    )
    quantile_rows = with_running_aggregates(
        value_counts, ["name"], ["value"], below=(F.sum, "count")
    ).filter(is_quantile)
    quantiles = {name: [] for name in columns}
    for name, value in sorted(quantile_rows.select("name", "value").collect()):
        quantiles[name].append(value)
    return quantiles


def _preceding_rows_window(
    partition_cols: Sequence[str], order_by: Sequence[Column | str]
):
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
