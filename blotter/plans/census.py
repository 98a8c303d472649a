"""Summary statistics and data quality checks for the census profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    stddev_samp,
)

from blotter.functions.numbers import finite_sql
from blotter.operators.census import add_missing_measures, unpivot_measures
from blotter.operators.joins import many_to_many_left_join
from blotter.sources.schemas import MEASURES
from blotter.sources.tables import read_area_profiles, read_block_groups

LEGEND_PERCENTS = (10, 25, 50, 75, 90, 99)

INCOME_BANDS = tuple(
    name
    for name in MEASURES
    if name.startswith("income_") and name != "income_per_capita"
)

# Census totals and the measures that should add up to them.
SUBTOTALS = {
    "total_pop": ("male_pop", "female_pop"),
    "civilian_labor_force": ("employed_pop", "unemployed_pop"),
    "households": INCOME_BANDS,
}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def area_shape_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left-join every block group's boundary to its profile rows, for mapping census data.

    Returns `geo_id`, `blockgroup_geom` and the 41 measures, all unchanged. The id comes from the profile, so a block
    group without a profile is null in every column except its boundary.
    """
    profiles = read_area_profiles(spark, source_dir).selectExpr(
        "*", "geo_id AS profile_id"
    )
    joined = many_to_many_left_join(
        read_block_groups(spark, source_dir), profiles, ["geo_id"]
    )
    return joined.selectExpr("profile_id AS geo_id", "blockgroup_geom", *MEASURES)


def profile_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit the `geo_id` join key for missing, orphaned, duplicate and conflicting profile rows.

    A missing profile leaves an incident's measures null and a second one duplicates the incident in joins, so run
    this after every census delivery.

    Returns each `geo_id` of either table with `in_map`, `profile_rows`, `distinct_profiles` and the sorted names of
    the `differing` measures.
    """
    distinct_profiles = (
        read_area_profiles(spark, source_dir)
        .groupBy("geo_id", *MEASURES)
        .agg(count("*").alias("copies"))
    )
    conflicts_sql = ", ".join(
        f"IF(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in sorted(MEASURES)
    )
    profile_stats = distinct_profiles.groupBy("geo_id").agg(
        F.sum("copies").alias("profile_rows"),
        count("*").alias("distinct_profiles"),
        expr(f"array_compact(array({conflicts_sql})) AS differing"),
    )
    mapped_ids = read_block_groups(spark, source_dir).select(
        "geo_id", lit(True).alias("in_map")
    )
    return (
        mapped_ids.join(profile_stats, "geo_id", "full")
        .fillna({"in_map": False, "profile_rows": 0, "distinct_profiles": 0})
        .withColumn("differing", coalesce("differing", array()))
    )


def profile_total_mismatches(
    spark: SparkSession, source_dir: str, tolerance: float = 0.5
) -> DataFrame:
    """Find census totals that differ from the sum of their components by more than `tolerance`.

    Rates and models use these values without validation, and a mismatch indicates a corrupt row. A total is checked
    only where it and all its components are finite numbers.

    Returns distinct rows of `geo_id`, the total's name as `measure`, and its `stated` and `summed` values.
    """
    sum_exprs = {
        name: " + ".join(map(finite_sql, components))
        for name, components in SUBTOTALS.items()
    }
    checks = (
        f"'{name}', {finite_sql(name)}, {sum_expr}"
        for name, sum_expr in sum_exprs.items()
    )
    return (
        read_area_profiles(spark, source_dir)
        .selectExpr(
            "geo_id",
            f"stack({len(SUBTOTALS)}, {', '.join(checks)}) AS (measure, stated, summed)",
        )
        .filter(F.abs(col("stated") - col("summed")) > tolerance)
        .distinct()
    )


def profile_measure_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute summary statistics for each measure over the distinct profile rows, to decide which need imputation.

    Returns one row per `measure`: how many values are `present`, `missing` or `zeros`, and their `minimum`,
    `maximum`, `mean` and sample `stddev`. NaN and infinities count as missing.
    """
    summary = (
        unpivot_measures(read_area_profiles(spark, source_dir).distinct())
        .groupBy("measure")
        .agg(
            count("value").alias("present"),
            count_if(isnull("value")).alias("missing"),
            count_if(col("value") == 0).alias("zeros"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("stddev"),
        )
    )
    return add_missing_measures(summary).fillna(0, ["present", "missing", "zeros"])


def approx_measure_quantiles(
    spark: SparkSession, source_dir: str, percents: Sequence[int] = LEGEND_PERCENTS
) -> DataFrame:
    """Approximate the quantiles of each measure with a mergeable sketch, as class breaks for map legends.

    Returns one row per `measure` and `percent`, with the number `n` of finite values among the distinct profile
    rows. `value` is one of those values, with a rank error of at most `n` / 1000.
    """
    quantiles = percentile_approx(
        "value", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    measure_quantiles = (
        unpivot_measures(read_area_profiles(spark, source_dir).distinct())
        .groupBy("measure")
        .agg(count("value").alias("n"), quantiles.alias("quantiles"))
    )
    return (
        add_missing_measures(measure_quantiles)
        .select("*", posexplode(lit(list(percents))).alias("index", "percent"))
        .selectExpr(
            "measure",
            "percent",
            "coalesce(n, 0) AS n",
            "get(quantiles, index) AS value",
        )
    )
