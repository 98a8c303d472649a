"""Time series over a fixed range of months, years or hours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)

from blotter.operators.sizing import shuffle_partitions


def fill_gaps(
    df: DataFrame, keys: Sequence[str], index_col: str, index_range: range
) -> DataFrame:
    """Return a row per key for each `index_col` value in `index_range`; added rows are null in the other columns.

    `df` must have at most one row per key and index, all within the range, which bounds the group size.
    The result is partitioned by the keys, so windows over a series do not shuffle the filled rows.
    """
    value_cols = [name for name in df.columns if name not in (*keys, index_col)]
    values_by_index = map_from_entries(
        collect_list(struct(index_col, struct(*value_cols)))
    )
    # Repartition explicitly: AQE would size tasks by the small input rather than the much larger exploded output.
    return (
        df.repartition(shuffle_partitions(df.sparkSession), *keys)
        .groupBy(*keys)
        .agg(values_by_index.alias("_series"))
        .withColumn(
            index_col, explode(sequence(lit(index_range[0]), lit(index_range[-1])))
        )
        .withColumn("_found", try_element_at("_series", col(index_col)))
        .select(*keys, index_col, "_found.*")
    )
