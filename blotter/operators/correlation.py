"""Pearson and Spearman correlations per group, where a group may be too large for one task to rank."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from blotter.operators.joins import lookup_join
from blotter.operators.ordering import with_running_aggregates
from blotter.scratch import materialize


def compute_correlations(
    df: DataFrame, group_col: str, value_col: str, count_col: str
) -> DataFrame:
    """Return the row count (`pairs`) and the `pearson` and `spearman` correlations for each non-null group.

    Correlations are null if either column is constant. `value_col` holds any finite number. `count_col` holds
    event counts, so it has low cardinality: k distinct counts require about k * k / 2 events.
    Ties get their average rank. `df` is read twice.
    """
    both_vary = (F.min(value_col) < F.max(value_col)) & (
        F.min(count_col) < F.max(count_col)
    )
    pearson = when(
        both_vary,
        try_divide(
            covar_pop(value_col, count_col),
            stddev_pop(value_col) * stddev_pop(count_col),
        ),
    )
    pearson_df = df.groupBy(group_col).agg(
        count("*").alias("pairs"), pearson.alias("pearson")
    )
    return pearson_df.join(_spearman(df, group_col, value_col, count_col), group_col)


def _spearman(
    df: DataFrame, group_col: str, value_col: str, count_col: str
) -> DataFrame:
    """Compute the Spearman correlation from mean-centered ranks, collapsing duplicate pairs into one weighted row."""
    weighted_df = materialize(
        df.groupBy(group_col, value_col, count_col).agg(count("*").alias("weight"))
    )
    group_window = Window.partitionBy(group_col)
    count_ranks_df = (
        weighted_df.groupBy(group_col, count_col)
        .agg(F.sum("weight").alias("tied"))
        .withColumn("middle", F.sum("tied").over(group_window) / 2)
        .withColumn(
            "count_rank",
            F.sum("tied").over(group_window.orderBy(count_col))
            - col("tied") / 2
            - col("middle"),
        )
    )
    tie_window = Window.partitionBy(group_col, value_col)
    value_position = (
        F.min(coalesce("below", lit(0))).over(tie_window)
        + F.sum("weight").over(tie_window) / 2
    )
    ranked_df = with_running_aggregates(
        weighted_df, [group_col], [value_col], below=(F.sum, "weight")
    ).withColumn("position", value_position)

    def weighted_product_sum(x_col: str, y_col: str) -> Column:
        return F.sum(col("weight") * col(x_col) * col(y_col))

    denominator = sqrt(
        weighted_product_sum("value_rank", "value_rank")
        * weighted_product_sum("count_rank", "count_rank")
    )
    return (
        lookup_join(
            ranked_df,
            materialize(count_ranks_df),
            [group_col, count_col],
            costly_facts=True,
        )
        .withColumn("value_rank", col("position") - col("middle"))
        .groupBy(group_col)
        .agg(
            try_divide(
                weighted_product_sum("value_rank", "count_rank"), denominator
            ).alias("spearman")
        )
    )
