"""One-hot encoding of categorical columns as 0/1 indicators named `<column>_<value>`.

Values are sorted by code point, no level is dropped, and a null is encoded as all zeros.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    concat_ws,
    count,
    lit,
    sort_array,
)

from blotter.operators.joins import lookup_join
from blotter.operators.ordering import with_position
from blotter.operators.sizing import fits_broadcast
from blotter.scratch import materialize

MAX_INDICATOR_COLUMNS = 1_000


def categorical_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `row_count` for each `column_name` and non-null `value`."""
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
    )


def feature_name() -> Column:
    """Return the indicator name for a row of `category_counts`."""
    return concat_ws("_", "column_name", "value").alias("feature")


def find_levels(
    df: DataFrame, columns: Sequence[str] | None = None
) -> dict[str, list[str]]:
    """Collect the distinct non-null values of `columns`, which defaults to all string columns.

    Raises ValueError if there are more than `MAX_INDICATOR_COLUMNS` values in total.
    """
    levels = {
        name: [] for name in (categorical_columns(df) if columns is None else columns)
    }
    categories = (
        category_counts(df, list(levels)).take(MAX_INDICATOR_COLUMNS + 1)
        if levels
        else []
    )
    if len(categories) > MAX_INDICATOR_COLUMNS:
        raise ValueError(
            f"more than {MAX_INDICATOR_COLUMNS} categories; encode them as slots instead"
        )
    for category in categories:
        levels[category.column_name].append(category.value)
    return levels


def one_hot_encode(
    df: DataFrame, levels: Mapping[str, Iterable[str]] | None = None
) -> DataFrame:
    """Replace categorical columns with one indicator column per value, appended after the remaining columns.

    If `levels` is omitted, every string column is encoded using its distinct values. Pass the same
    levels to get the same indicator columns for two DataFrames.
    """
    levels = find_levels(df) if levels is None else levels
    indicators = (
        col(name).eqNullSafe(value).cast("int").alias(f"{name}_{value}")
        for name, values in levels.items()
        for value in sorted(values)
    )
    return df.select(*(name for name in df.columns if name not in levels), *indicators)


def slot_layout(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign a zero-based `slot` index to each distinct value of `columns`, ordered by column and then by value.

    The layout is a DataFrame, so it supports high-cardinality columns.
    """
    sort_cols = [array_position(lit(list(columns)), col("column_name")), "value"]
    indexed_df = with_position(category_counts(df, columns), sort_cols)
    return indexed_df.select(
        col("position").cast("int").alias("slot"),
        feature_name(),
        "column_name",
        "value",
    )


def with_indicator_indices(
    df: DataFrame, layout_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add a sparse encoding: `slots`, the sorted indices of the active indicators, and `width`, the layout size.

    Values missing from the layout set no indicator. For a large layout, each column's lookup is materialized
    separately to get an accurate size estimate, so that only the large lookups require shuffling `df`.
    """
    encoded_df = df
    for name in columns:
        lookup_df = (
            layout_df.filter(col("column_name") == name)
            .select("value", "slot")
            .toDF(name, f"_{name}_slot")
        )
        encoded_df = lookup_join(
            encoded_df,
            lookup_df if fits_broadcast(lookup_df) else materialize(lookup_df),
            [name],
            "left",
        )
    slots = sort_array(array_compact(array(*(f"_{name}_slot" for name in columns))))
    return encoded_df.select(
        *df.columns, slots.alias("slots"), lit(layout_df.count()).alias("width")
    )
