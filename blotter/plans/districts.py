"""Offence metrics by police district."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    dayofmonth,
    expr,
    hour,
    lag,
    min_by,
    month,
    sqrt,
    struct,
    try_divide,
    weekday,
    when,
    year,
)

from blotter.functions.localtime import (
    month_index,
    month_start_from_index,
    weekday_name_from_number,
)
from blotter.functions.numbers import annual_rate
from blotter.functions.sphere import POINT_COLUMNS
from blotter.operators.census import deduplicate_measures
from blotter.operators.series import fill_gaps
from blotter.operators.shape_index import ShapeIndex
from blotter.sources.tables import read_incidents, read_sources
from blotter.study import HOMICIDES, Study


def weekday_hour_grid(
    spark: SparkSession, source_dir: str, study: Study = HOMICIDES
) -> DataFrame:
    """Count recent offences and arrests by district and local hour of the week.

    Gaps are zero-filled because a heat map needs all 168 cells. A null district is treated as its own group.

    Returns `district`, `day`, `hour`, `crimes`, `arrests` and the cell's `share` of the district's offences.
    """
    counts = (
        read_incidents(spark, source_dir)
        .filter(study.offences_since(study.profile_since))
        .withColumn("local_ts", study.local_time())
        .groupBy(
            "district",
            (weekday("local_ts") * 24 + hour("local_ts")).alias("hour_of_week"),
        )
        .agg(count("*").alias("crimes"), count_if("arrest").alias("arrests"))
    )
    return (
        fill_gaps(counts, ["district"], "hour_of_week", range(7 * 24))
        .fillna(0, ["crimes", "arrests"])
        .select(
            "district",
            weekday_name_from_number(expr("int(hour_of_week div 24)")).alias("day"),
            (col("hour_of_week") % 24).alias("hour"),
            "crimes",
            "arrests",
            (
                col("crimes") / F.sum("crimes").over(Window.partitionBy("district"))
            ).alias("share"),
        )
    )


def district_monthly_trend(
    spark: SparkSession, source_dir: str, study: Study = HOMICIDES
) -> DataFrame:
    """Compute monthly counts per district with the trailing 12-month total and year-over-year change.

    Both metrics remove seasonality, which would mask a trend. The series uses local months, runs through the report
    month and is zero-filled.

    Returns `district`, `month_start`, `crimes`, `trailing_12`, the prior-year count `year_before` and the relative
    `change`. The last three are null if history is too short; `change` is also null if `year_before` is 0.
    """
    district_window = Window.partitionBy("district").orderBy("month_index")
    trailing_window = district_window.rowsBetween(-11, 0)
    return (
        district_series(read_incidents(spark, source_dir), study.as_of, study)
        .select(
            "district",
            month_start_from_index(col("month_index")).alias("month_start"),
            "crimes",
            when(
                count("*").over(trailing_window) == 12,
                F.sum("crimes").over(trailing_window),
            ).alias("trailing_12"),
            lag("crimes", 12).over(district_window).alias("year_before"),
        )
        .withColumn(
            "change", try_divide(col("crimes") - col("year_before"), "year_before")
        )
    )


def year_to_date_comparison(
    spark: SparkSession,
    source_dir: str,
    study: Study = HOMICIDES,
    lookback_years: int = 5,
) -> DataFrame:
    """Compare each district's year-to-date offence count with the same period in prior years.

    Every year is truncated after the month and day of `as_of`, since a partial year would look low against
    complete ones.

    Returns `district` (null is its own group), `this_year`, `last_year`, `usual` (the mean over the previous
    `lookback_years` years) and the relative `change` from last year.
    """
    local_ts = col("local_ts")
    report_date = study.as_of
    years_back = report_date.year - year(local_ts)
    return (
        read_incidents(spark, source_dir)
        .filter(
            study.offences_in(
                range(report_date.year - lookback_years, report_date.year + 1)
            )
        )
        .withColumn("local_ts", study.local_time())
        .filter(
            month(local_ts) * 100 + dayofmonth(local_ts)
            <= report_date.month * 100 + report_date.day
        )
        .groupBy("district")
        .agg(
            count_if(years_back == 0).alias("this_year"),
            count_if(years_back == 1).alias("last_year"),
            (count_if(years_back > 0) / lookback_years).alias("usual"),
        )
        .withColumn(
            "change", try_divide(col("this_year") - col("last_year"), "last_year")
        )
    )


def unusual_months(
    spark: SparkSession,
    source_dir: str,
    study: Study = HOMICIDES,
    lookback_years: int = 5,
    min_score: float = 2.0,
) -> DataFrame:
    """Find months in which a district's offence count is anomalously high relative to its seasonal baseline.

    The baseline is the mean for the same calendar month over the previous `lookback_years` years. Months with less
    history than that are skipped.

    Returns `district`, `month_start`, `crimes`, the baseline as `usual`, and `score` (an approximate z-score) for
    months scoring at least `min_score`.
    """
    same_month_window = Window.partitionBy("district", col("month_index") % 12).orderBy(
        "month_index"
    )
    lookback_window = same_month_window.rowsBetween(-lookback_years, -1)
    baseline = when(
        count("*").over(lookback_window) == lookback_years,
        avg("crimes").over(lookback_window),
    )
    return (
        district_series(read_incidents(spark, source_dir), study.as_of, study)
        .select(
            "district",
            month_start_from_index(col("month_index")).alias("month_start"),
            "crimes",
            baseline.alias("usual"),
        )
        # The Anscombe transform gives a Poisson count a standard deviation of about 1, regardless of its mean.
        .withColumn(
            "score", 2 * (sqrt(col("crimes") + 3 / 8) - sqrt(col("usual") + 3 / 8))
        )
        .filter(col("score") >= min_score)
    )


def district_population_rates(
    spark: SparkSession, source_dir: str, study: Study = HOMICIDES
) -> DataFrame:
    """Compute each district's annual offence rate from the population of its block groups.

    Neither the census nor the source has police district boundaries, so each block group is assigned to the most
    frequent district among its incidents. Ties go to the lowest district number.

    Returns `district`, `areas` (the block group count), `population`, `crimes` in the rate years (including those
    without a location) and `annual_rate`.
    """
    sources = read_sources(spark, source_dir)
    incidents = sources.incidents.filter(col("district").isNotNull())
    populations = (
        ShapeIndex.of_block_groups(sources.block_groups)
        .containing(incidents.groupBy("district", *POINT_COLUMNS).count())
        .groupBy("geo_id", "district")
        .agg(F.sum("count").alias("mentions"))
        .groupBy("geo_id")
        .agg(min_by("district", struct(-col("mentions"), "district")).alias("district"))
        .join(
            deduplicate_measures(sources.area_profiles, ["total_pop"]), "geo_id", "left"
        )
        .groupBy("district")
        .agg(count("*").alias("areas"), F.sum("total_pop").alias("population"))
    )
    counts = incidents.groupBy("district").agg(
        count_if(study.offences_in(study.rate_years)).alias("crimes")
    )
    rate = annual_rate(col("crimes"), col("population"), len(study.rate_years))
    return (
        populations.join(counts, "district", "right")
        .fillna(0, ["areas"])
        .withColumn("annual_rate", rate)
    )


def district_series(incidents: DataFrame, end_month: date, study: Study) -> DataFrame:
    """Count `crimes` by `district` and `month_index` from `history_since` through `end_month`, zero-filling gaps."""
    start_date = study.history_since
    months = range(
        start_date.year * 12 + start_date.month - 1,
        end_month.year * 12 + end_month.month,
    )
    end_date = date(months.stop // 12, months.stop % 12 + 1, 1)
    counts = (
        incidents.filter(
            study.offences_since(start_date)
            & study.offences_before(end_date)
            & col("district").isNotNull()
        )
        .groupBy("district", month_index(study.local_time()).alias("month_index"))
        .agg(count("*").alias("crimes"))
    )
    return fill_gaps(counts, ["district"], "month_index", months).fillna(0, ["crimes"])
