"""Offence counts and rates per block group, analysed by population, income and time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lag,
    left,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
    year,
)

from blotter.functions.localtime import month_index, month_start_from_index
from blotter.functions.numbers import annual_rate
from blotter.functions.sphere import POINT_COLUMNS
from blotter.operators.census import (
    add_missing_measures,
    unpivot_measures,
    deduplicate_measures,
)
from blotter.operators.correlation import compute_correlations
from blotter.operators.joins import lookup_join
from blotter.operators.ordering import with_position
from blotter.operators.series import fill_gaps
from blotter.operators.shape_index import ShapeIndex
from blotter.scratch import materialize
from blotter.sources.tables import (
    Sources,
    read_block_groups,
    read_incidents,
    read_sources,
)
from blotter.study import HOMICIDES, Study

# Length of the geo_id prefix that identifies each census level.
CENSUS_LEVELS = {"state": 2, "county": 5, "tract": 11}


def area_rates(
    spark: SparkSession, source_dir: str, study: Study = HOMICIDES
) -> DataFrame:
    """Compute annual offences per 100,000 residents for every block group.

    Raw counts mostly reflect population, so the dashboard's map is coloured by this rate.

    Returns `geo_id`, its `crimes` in the rate years, `population` and `annual_rate`. A block group without offences
    or without a parseable shape has 0 crimes; one without known residents has a null rate.
    """
    areas = _area_stats(read_sources(spark, source_dir), study)
    return areas.select("geo_id", "crimes", "population", _annual_rate_column(study))


def smoothed_area_rates(
    spark: SparkSession,
    source_dir: str,
    study: Study = HOMICIDES,
    prior_residents: float = 1_000.0,
) -> DataFrame:
    """Shrink each populated block group's rate towards its county's, more strongly for smaller populations.

    One offence among thirty residents gives an extreme outlier. To smooth this, every block group is treated as if
    it had `prior_residents` additional residents at the county's rate.

    Returns the columns of `area_rates`, then `county_rate` and `steadied_rate`.
    """
    populated = (
        _area_stats(read_sources(spark, source_dir), study)
        .filter("population > 0")
        .drop("income")
    )
    areas = materialize(
        populated.withColumn("county", left("geo_id", lit(CENSUS_LEVELS["county"])))
    )
    county_rates = (
        areas.groupBy("county")
        .agg(*_total_aggregates())
        .select("county", _annual_rate_column(study).alias("county_rate"))
    )
    area_weight = col("population") / (col("population") + prior_residents)
    return (
        lookup_join(areas, county_rates, ["county"])
        .select(
            "geo_id", "crimes", "population", _annual_rate_column(study), "county_rate"
        )
        .withColumn(
            "steadied_rate",
            area_weight * col("annual_rate") + (1 - area_weight) * col("county_rate"),
        )
    )


def census_level_rollup(
    spark: SparkSession, source_dir: str, study: Study = HOMICIDES
) -> DataFrame:
    """Roll up offences, population and population-weighted income to every tract, county and state.

    Used by the zoomed-out map. A block group's id is prefixed with the codes of its parent units.

    Returns one row per `level` and `code`, with its number of `areas`, their `crimes` in the rate years,
    `population`, `annual_rate` and `income_per_capita`.
    """
    level_codes_sql = ", ".join(
        f"'{level}', left(geo_id, {length})" for level, length in CENSUS_LEVELS.items()
    )
    income_weight = when(
        col("income").isNotNull() & (col("population") > 0), col("population")
    )
    return (
        _area_stats(read_sources(spark, source_dir), study)
        .selectExpr(
            "*", f"stack({len(CENSUS_LEVELS)}, {level_codes_sql}) AS (level, code)"
        )
        .groupBy("level", "code")
        .agg(
            *_total_aggregates(),
            (F.sum(income_weight * col("income")) / F.sum(income_weight)).alias(
                "income_per_capita"
            ),
        )
        .select(
            "level",
            "code",
            "areas",
            "crimes",
            "population",
            _annual_rate_column(study),
            "income_per_capita",
        )
    )


def income_decile_rates(
    spark: SparkSession, source_dir: str, study: Study = HOMICIDES
) -> DataFrame:
    """Compute the offence rate for each income decile of populated block groups, from lowest income to highest.

    Shows how unevenly risk is distributed. Block groups with unknown income are excluded, and ties in income are
    broken by id.

    Returns `decile` 1 to 10, with `areas`, `min_income`, `max_income`, `population`, `crimes` and `annual_rate`.
    """
    areas = _area_stats(read_sources(spark, source_dir), study).filter(
        "income IS NOT NULL AND population > 0"
    )
    return (
        with_position(areas, ["income", "geo_id"])
        .groupBy(expr("int(10 * position div group_size) + 1 AS decile"))
        .agg(
            *_total_aggregates(),
            F.min("income").alias("min_income"),
            F.max("income").alias("max_income"),
        )
        .select(
            "decile",
            "areas",
            "min_income",
            "max_income",
            "population",
            "crimes",
            _annual_rate_column(study),
        )
    )


def measure_correlations(
    spark: SparkSession, source_dir: str, study: Study = HOMICIDES
) -> DataFrame:
    """Correlate each census measure with offence counts across the block groups that have a parseable shape.

    Random forest feature importances are unsigned and favour high-cardinality measures; these correlations are a
    simple cross-check.

    Returns one row per `measure`: the number of `areas` where it is known, and the `pearson` and `spearman`
    correlations with their counts in the rate years, null where either side has zero variance.
    """
    sources = read_sources(spark, source_dir)
    counts = mapped_area_counts(
        sources.incidents, ShapeIndex.of_block_groups(sources.block_groups), study
    )
    areas = materialize(
        counts.join(deduplicate_measures(sources.area_profiles), "geo_id")
    )
    pairs = unpivot_measures(areas, "crimes").filter("value IS NOT NULL")
    return add_missing_measures(
        compute_correlations(pairs, "measure", "value", "crimes")
    ).selectExpr("measure", "coalesce(pairs, 0) AS areas", "pearson", "spearman")


def top_areas_by_year(
    spark: SparkSession, source_dir: str, study: Study = HOMICIDES, top_n: int = 10
) -> DataFrame:
    """Return the block groups with the most offences in each local year, and their share of that year's mapped total.

    Shows how concentrated the offences are, and whether the same areas rank highest year after year.

    Returns up to `top_n` rows per `local_year`, with `position`, `geo_id`, `crimes` and `share`. Ties are broken by
    ascending id.
    """
    index = ShapeIndex.of_block_groups(read_block_groups(spark, source_dir))
    offences = read_incidents(spark, source_dir).filter(
        study.is_offence() & col("date").isNotNull()
    )
    counts = count_by_area_year(offences, index, study)
    totals = counts.groupBy("local_year").agg(F.sum("crimes").alias("total"))
    position = row_number().over(
        Window.partitionBy("local_year").orderBy(desc("crimes"), "geo_id")
    )
    return (
        counts.withColumn("position", position)
        .filter(col("position") <= top_n)
        .join(totals, "local_year")
        .selectExpr(
            "local_year", "position", "geo_id", "crimes", "crimes / total AS share"
        )
    )


def hotspot_hit_rates(
    spark: SparkSession,
    source_dir: str,
    study: Study = HOMICIDES,
    lookback_years: int = 3,
    percents: Sequence[int] = (1, 5, 10, 25),
) -> DataFrame:
    """Compute the share of each year's offences that fell in the top block groups of the previous `lookback_years`.

    Backtests whether past hotspots are worth patrolling. For each of `percents`, that percentage of the block groups
    with a parseable shape is flagged, rounded up. Ties are broken by ascending id.

    Returns, per complete `local_year` and `percent`: the flagged `areas`, their `hits`, the `best_hits` achievable
    with that many block groups, all mapped `crimes` and the `hit_rate`, which is null for a year without any.
    """
    years = range(study.history_since.year + lookback_years, study.as_of.year)
    index = ShapeIndex.of_block_groups(read_block_groups(spark, source_dir))
    offences = read_incidents(spark, source_dir).filter(
        study.offences_in(range(years.start - lookback_years, years.stop))
    )
    exploded_years = explode(lit(list(years)).cast("array<int>")).alias("local_year")
    panel = materialize(
        count_by_area_year(offences, index, study)
        .withColumn("lag", explode(sequence(lit(0), lit(lookback_years))))
        .withColumn("local_year", col("local_year") + col("lag"))
        .filter(col("local_year").between(years.start, years.stop - 1))
        .unionByName(
            index.keys().select("geo_id", exploded_years), allowMissingColumns=True
        )
        .groupBy("local_year", "geo_id")
        .agg(
            expr("sum(IF(lag = 0, crimes, 0)) AS crimes"),
            expr("sum(IF(lag > 0, crimes, 0)) AS past"),
        )
    )
    # Compute both rankings in one sort: an even `list` ranks by past counts, and the next odd one by actual counts.
    stacked = panel.selectExpr(
        "*",
        "stack(2, 2 * local_year, past, 2 * local_year + 1, crimes) AS (list, merit)",
    )
    exploded_percents = explode(lit(list(percents)))
    cutoff_sql = f"({index.keys().count()}L * percent + 99) div 100"
    hit_counts = (
        with_position(stacked, [desc("merit"), "geo_id"], within="list")
        .filter("crimes > 0")
        .unionByName(spark.range(1).select(exploded_years), allowMissingColumns=True)
        .withColumn("percent", exploded_percents)
        .groupBy("local_year", "percent")
        .agg(
            expr(f"{cutoff_sql} AS areas"),
            expr(
                f"sum(IF(list % 2 = 0 AND position < {cutoff_sql}, crimes, 0)) AS hits"
            ),
            expr(
                f"sum(IF(list % 2 = 1 AND position < {cutoff_sql}, crimes, 0)) AS best_hits"
            ),
            expr("sum(IF(list % 2 = 0, crimes, 0)) AS crimes"),
        )
    )
    return hit_counts.withColumn("hit_rate", try_divide("hits", "crimes"))


def area_month_panel(
    spark: SparkSession, source_dir: str, study: Study = HOMICIDES
) -> DataFrame:
    """Build a zero-filled panel of every block group and month of the rate years, with lag features.

    The hourly counts are sparse, but a risk model also needs the rows with no offences.

    Returns `geo_id`, `month_start`, `crimes`, the counts of the `previous_month` and the `previous_12`, and
    `months_since_last`, which looks back over all history and is null before the first offence.
    """
    block_groups = read_block_groups(spark, source_dir)
    start_month = study.rate_years.start * 12
    stop_month = study.rate_years.stop * 12
    # Before the twelve-month lookback only the latest offence month matters, so all earlier months share one slot.
    history_slot = start_month - 13
    offences = read_incidents(spark, source_dir).filter(
        study.offences_before(date(study.rate_years.stop, 1, 1))
    )
    counts = (
        ShapeIndex.of_block_groups(block_groups)
        .containing(
            offences.groupBy(
                *POINT_COLUMNS, month_index(study.local_time()).alias("month")
            ).count()
        )
        .unionByName(block_groups.select("geo_id"), allowMissingColumns=True)
        .groupBy("geo_id", greatest("month", lit(history_slot)).alias("slot"))
        .agg(F.sum("count").alias("crimes"), F.max("month").alias("latest"))
    )
    area_window = Window.partitionBy("geo_id").orderBy("slot")
    last_offence_month = F.max("latest").over(
        area_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fill_gaps(counts, ["geo_id"], "slot", range(history_slot, stop_month))
        .fillna(0, ["crimes"])
        .select(
            "geo_id",
            month_start_from_index(col("slot")).alias("month_start"),
            "crimes",
            lag("crimes").over(area_window).alias("previous_month"),
            F.sum("crimes").over(area_window.rowsBetween(-12, -1)).alias("previous_12"),
            (col("slot") - last_offence_month).alias("months_since_last"),
        )
        .filter(year("month_start") >= study.rate_years.start)
    )


def count_by_area(incidents: DataFrame, index: ShapeIndex, study: Study) -> DataFrame:
    """Count `crimes` in the rate years per block group that has any.

    Coordinates repeat, so they are aggregated before the spatial join.
    """
    point_counts = (
        incidents.filter(study.offences_in(study.rate_years))
        .groupBy(*POINT_COLUMNS)
        .count()
    )
    return (
        index.containing(point_counts)
        .groupBy("geo_id")
        .agg(F.sum("count").alias("crimes"))
    )


def mapped_area_counts(
    incidents: DataFrame, index: ShapeIndex, study: Study
) -> DataFrame:
    """Count `crimes` in the rate years for every indexed block group, including those with none."""
    return (
        index.keys()
        .join(count_by_area(incidents, index, study), "geo_id", "left")
        .fillna(0)
    )


def count_by_area_year(
    offences: DataFrame, index: ShapeIndex, study: Study
) -> DataFrame:
    point_counts = offences.groupBy(
        *POINT_COLUMNS, year(study.local_time()).alias("local_year")
    ).count()
    return (
        index.containing(point_counts)
        .groupBy("geo_id", "local_year")
        .agg(F.sum("count").alias("crimes"))
    )


def _area_stats(sources: Sources, study: Study) -> DataFrame:
    """Return `crimes`, `population` and `income` for every block group, whether or not its shape is parseable."""
    counts = count_by_area(
        sources.incidents, ShapeIndex.of_block_groups(sources.block_groups), study
    )
    census = deduplicate_measures(
        sources.area_profiles, ["total_pop", "income_per_capita"]
    )
    return (
        sources.block_groups.join(counts, "geo_id", "left")
        .join(census, "geo_id", "left")
        .selectExpr(
            "geo_id",
            "coalesce(crimes, 0) AS crimes",
            "total_pop AS population",
            "income_per_capita AS income",
        )
    )


def _total_aggregates() -> list[Column]:
    return [
        count("*").alias("areas"),
        F.sum("crimes").alias("crimes"),
        F.sum("population").alias("population"),
    ]


def _annual_rate_column(study: Study) -> Column:
    return annual_rate(col("crimes"), col("population"), len(study.rate_years)).alias(
        "annual_rate"
    )
