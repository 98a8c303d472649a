"""Offence counts by local time, used as input to the dashboard and the models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, hour, month, year

from blotter.functions.localtime import month_name, month_name_from_number, weekday_name
from blotter.functions.sphere import POINT_COLUMNS
from blotter.operators.shape_index import LocatedPoints, ShapeIndex
from blotter.sources.tables import read_block_groups, read_incidents
from blotter.study import HOMICIDES, Study

AREA_HOUR_KEYS = ("geo_id", "day", "hour")
LABELLED_AREA_HOUR_KEYS = ("geo_id", "dow", "month", "dates", "hours")


def local_calendar(
    spark: SparkSession, source_dir: str, study: Study = HOMICIDES
) -> DataFrame:
    """Derive each incident's local timestamp and calendar fields, and flag mismatches with the source year.

    Source timestamps are in UTC, where a local Saturday evening falls on Sunday morning.

    Returns one row per `unique_key` with `local_ts`, `dates`, `hour`, the `day` and `month` names, `local_year`
    and `year_differs`. All derived columns are null if the date is null.
    """
    local_ts = col("local_ts")
    incidents = (
        read_incidents(spark, source_dir)
        .select("unique_key", "date", "year")
        .distinct()
    )
    return incidents.withColumn("local_ts", study.local_time()).select(
        "unique_key",
        "local_ts",
        local_ts.cast("date").cast("string").alias("dates"),
        hour(local_ts).alias("hour"),
        weekday_name(local_ts).alias("day"),
        month_name(local_ts).alias("month"),
        year(local_ts).alias("local_year"),
        (col("year") != year(local_ts)).alias("year_differs"),
    )


def monthly_counts(
    spark: SparkSession, source_dir: str, study: Study = HOMICIDES
) -> DataFrame:
    """Count offences by local month name and source year over the full history.

    These counts feed the dashboard's monthly table and the forecasts. Coordinates are not required.

    Returns `crimes`, `available_months` and `year`. Offences with a missing date or year are grouped under null.
    """
    return count_by_month(read_incidents(spark, source_dir), study)


def area_hour_counts(
    spark: SparkSession, source_dir: str, study: Study = HOMICIDES
) -> DataFrame:
    """Count offences by block group, local date and local hour, starting at `counts_since`.

    These counts are the factor model's target. An offence inside two overlapping shapes counts in both. Offences
    outside every block group and hours with no offences are omitted.

    Returns `crimes`, `geo_id` and the string columns `dow`, `month`, `dates` and `hours`.
    """
    index = ShapeIndex.of_block_groups(read_block_groups(spark, source_dir))
    offences = read_incidents(spark, source_dir).filter(
        study.offences_since(study.counts_since)
    )
    return with_calendar_labels(count_by_area_hour(offences, index, study))


def count_by_month(incidents: DataFrame, study: Study) -> DataFrame:
    """Count `crimes` by `available_months` and `year`. Uses the source year even if the local year differs."""
    return (
        incidents.filter(study.is_offence())
        .groupBy(month(study.local_time()).alias("month"), "year")
        .agg(count("unique_key").alias("crimes"))
        .select(
            "crimes",
            month_name_from_number(col("month")).alias("available_months"),
            "year",
        )
    )


def count_by_area_hour(
    offences: DataFrame,
    index: ShapeIndex | LocatedPoints,
    study: Study,
    count_sql: str = "count(*)",
) -> DataFrame:
    """Count `crimes` by `AREA_HOUR_KEYS`. The hour repeated when daylight saving time ends forms a single group."""
    point_counts = (
        offences.withColumn("local_ts", study.local_time())
        .groupBy(
            *POINT_COLUMNS,
            expr("date(local_ts) AS day"),
            expr("hour(local_ts) AS hour"),
        )
        .agg(expr(f"{count_sql} AS crimes"))
    )
    return (
        index.containing(point_counts)
        .groupBy(*AREA_HOUR_KEYS)
        .agg(expr("sum(crimes) AS crimes"))
    )


def with_calendar_labels(counts: DataFrame) -> DataFrame:
    """Format `day` and `hour` as string labels. Applied after aggregation to avoid formatting every incident."""
    return counts.select(
        "crimes",
        "geo_id",
        weekday_name("day").alias("dow"),
        month_name("day").alias("month"),
        col("day").cast("string").alias("dates"),
        col("hour").cast("string").alias("hours"),
    )
