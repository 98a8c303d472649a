"""Sessionization of closely spaced events into bursts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from blotter.functions.localtime import epoch_micros, floor_div, to_micros


def merge_bursts(
    intervals_df: DataFrame, key: str, max_gap: timedelta, count_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's [`burst_start`, `burst_end`] intervals that are at most `max_gap` apart, summing `count_cols`.

    An event is a zero-length interval, and results can be merged again with new events. Intervals that
    start in the same `max_gap`-wide time bucket always belong to the same burst, so they are pre-aggregated
    before the shuffle: the window processes one row per bucket, however many events the key has.
    """
    agg_exprs = [
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        *(F.sum(name).alias(name) for name in count_cols),
    ]
    time_bucket = floor_div(epoch_micros(col("burst_start")), to_micros(max_gap))
    window = Window.partitionBy(key).orderBy("_slot")
    latest_end = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.groupBy(key, time_bucket.alias("_slot"))
        .agg(*agg_exprs)
        .withColumn("_after_pause", col("burst_start") - latest_end > lit(max_gap))
        .withColumn("_burst", count_if("_after_pause").over(window))
        .groupBy(key, "_burst")
        .agg(*agg_exprs)
        .drop("_burst")
    )
