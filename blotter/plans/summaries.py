"""Summaries across all incident types, small enough for a dashboard to load."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from blotter.functions.sphere import has_valid_coordinates
from blotter.operators.joins import lookup_join
from blotter.operators.sampling import sample_per_stratum
from blotter.scratch import materialize
from blotter.sources.adhoc import DEFAULT_WAIT_SECONDS, run_query
from blotter.sources.tables import read_incidents, read_sources
from blotter.study import HOMICIDES, Study

CUBE_DIMENSIONS = ("year", "primary_type", "district")

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14

OVERVIEW_QUERY = """
    SELECT primary_type, year,
           count(*) AS incidents,
           count(*) FILTER (WHERE arrest) AS arrests,
           max(updated_on) AS last_update,
           (SELECT count(*) FROM block_groups) AS block_groups,
           (SELECT count(*) FROM block_groups
            WHERE geo_id IN (SELECT DISTINCT geo_id FROM area_profiles)) AS profiled_areas
    FROM incidents
    GROUP BY primary_type, year
"""


def run_sql(
    spark: SparkSession,
    source_dir: str,
    text: str = OVERVIEW_QUERY,
    wait_seconds: float = DEFAULT_WAIT_SECONDS,
) -> DataFrame:
    """Run an ad hoc query over `incidents`, `block_groups` and `area_profiles`, defaulting to an overview query.

    `text` must be read-only Spark SQL. A query that takes longer than `wait_seconds` is cancelled with a
    TimeoutError.

    Returns the query result, preserving its schema even when it is empty.
    """
    return run_query(
        spark, text, read_sources(spark, source_dir)._asdict(), wait_seconds
    )


def dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a cube over the dashboard's filter dimensions. `level` has a bit set for each rolled-up dimension.

    Distinct case counts are not additive, so every combination is precomputed here. Nearly all cases fall in a single
    cube cell and can be summed. Only the few multi-cell cases are expanded into all eight grouping sets for a
    distinct count.

    Returns `level`, the dimensions `year` (4), `primary_type` (2) and `district` (1), and `incidents`, `cases`,
    `arrests`, `domestic` and `arrest_share`, which is computed over incidents with a non-null `arrest`.
    """
    count_exprs = {
        "incidents": count("*"),
        "arrests": count_if("arrest"),
        "domestic": count_if("domestic"),
        "decided": count("arrest"),
    }
    sum_exprs = [F.sum(name).alias(name) for name in count_exprs]
    incidents = read_incidents(spark, source_dir)
    cases = materialize(_cases_by_cell(incidents))
    multi_cell_cases = cases.filter("spanning_case IS NOT NULL").selectExpr(
        "spanning_case AS case_number", "spanning_case"
    )
    return (
        lookup_join(incidents, multi_cell_cases, ["case_number"], "left")
        .groupBy("spanning_case", *CUBE_DIMENSIONS)
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            lit(0).alias("other_cases"),
        )
        .unionByName(cases, allowMissingColumns=True)
        .cube(*CUBE_DIMENSIONS)
        .agg(
            *sum_exprs,
            grouping_id().cast("int").alias("level"),
            (F.sum("other_cases") + count_distinct("spanning_case")).alias("cases"),
        )
        .withColumn("arrest_share", try_divide("arrests", "decided"))
        .select(
            "level",
            *CUBE_DIMENSIONS,
            "incidents",
            "cases",
            "arrests",
            "domestic",
            "arrest_share",
        )
    )


def density_grid(
    spark: SparkSession,
    source_dir: str,
    study: Study = HOMICIDES,
    zooms: Sequence[int] = (6, 8, 10),
) -> DataFrame:
    """Count incidents per square grid cell of 2^-zoom degrees, rolling up coarser zoom levels from the finest.

    A density map can load these cells instead of individual incidents, and needs no block groups.

    Returns `zoom`, `cell_x`, `cell_y`, total `incidents`, the study's offences as `homicides`, and the most frequent
    offence type as `top_type`, for every non-empty cell.
    """
    max_zoom = max(zooms)
    sum_exprs = [
        F.sum("incidents").alias("incidents"),
        F.sum("homicides").alias("homicides"),
    ]
    type_sort_key = when(
        col("primary_type").isNotNull(), struct(-col("incidents"), "primary_type")
    )
    return (
        read_incidents(spark, source_dir)
        .filter(has_valid_coordinates())
        .groupBy(
            floor(col("longitude") * 2**max_zoom).alias("x"),
            floor(col("latitude") * 2**max_zoom).alias("y"),
            "primary_type",
        )
        .agg(
            count("*").alias("incidents"),
            count_if(study.is_offence()).alias("homicides"),
        )
        .withColumn("zoom", explode(lit(list(zooms))))
        .withColumns(
            {
                f"cell_{axis}": F.expr(f"int(shiftright({axis}, {max_zoom} - zoom))")
                for axis in "xy"
            }
        )
        .groupBy("zoom", "cell_x", "cell_y", "primary_type")
        .agg(*sum_exprs)
        .groupBy("zoom", "cell_x", "cell_y")
        .agg(*sum_exprs, F.min(type_sort_key)["primary_type"].alias("top_type"))
    )


def approx_distinct_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct cases and street blocks per year and district, plus yearly totals with a null district.

    Yearly totals merge the districts' HyperLogLog sketches, so incidents are scanned once and only sketches are
    shuffled. The standard error is under one percent.

    Returns `year`, `district`, the exact number of `incidents`, and the estimates `cases` and `blocks`.
    """

    def build_sketch(column: str) -> Column:
        # The sketch ignores empty strings, so hash the values to include them.
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), _SKETCH_BITS
        )

    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("cases", "blocks")
    )
    return (
        read_incidents(spark, source_dir)
        .filter("year IS NOT NULL AND district IS NOT NULL")
        .groupBy("year", "district")
        .agg(
            count("*").alias("incidents"),
            build_sketch("case_number").alias("cases"),
            build_sketch("block").alias("blocks"),
        )
        .withColumn("district", explode(array("district", lit(None))))
        .groupBy("year", "district")
        .agg(F.sum("incidents").alias("incidents"), *estimates)
    )


def approx_frequent_blocks(
    spark: SparkSession, source_dir: str, percent: float = 1.0
) -> DataFrame:
    """Find street blocks that account for at least `percent` of their district's incidents.

    Such a block is either a real hotspot or a default address, such as a police station. At most 100 / `percent`
    blocks can reach the threshold, so each task emits only its top N per district. This costs little more than a
    sketch and gives exact counts.

    Returns `district`, `block`, its incident count as `estimate`, and `district_rows`.
    """
    counts = (
        read_incidents(spark, source_dir)
        .filter("district IS NOT NULL AND block IS NOT NULL")
        .groupBy("district", "block")
        .agg(count("*").alias("estimate"))
    )
    return (
        counts.withColumn(
            "rank",
            row_number().over(Window.partitionBy("district").orderBy(desc("estimate"))),
        )
        .filter(col("rank") <= math.ceil(100 / percent))
        .join(
            counts.groupBy("district").agg(F.sum("estimate").alias("district_rows")),
            "district",
        )
        .filter(col("estimate") * 100 >= col("district_rows") * percent)
        .drop("rank")
    )


def stratified_sample(
    spark: SparkSession, source_dir: str, study: Study = HOMICIDES, size: int = 50
) -> DataFrame:
    """Randomly sample up to `size` incidents per year and offence type, weighted to represent the full stratum.

    A simple random sample would miss rare offence types. The sample is deterministic for a given input and seed.

    Returns `unique_key`, `year`, `primary_type`, `stratum_size` and `weight`.
    """
    strata = ["year", "primary_type"]
    incidents = (
        read_incidents(spark, source_dir).select("unique_key", *strata).distinct()
    )
    return sample_per_stratum(incidents, strata, size, study.seed)


def _cases_by_cell(incidents: DataFrame) -> DataFrame:
    """Count single-cell cases per cube cell as `other_cases`, and emit one row per multi-cell `spanning_case`."""
    cell = struct(*CUBE_DIMENSIONS)
    return (
        incidents.filter("case_number IS NOT NULL")
        .groupBy("case_number")
        .agg(F.min(cell).alias("cell"), (F.min(cell) != F.max(cell)).alias("spans"))
        .selectExpr("IF(spans, case_number, NULL) AS spanning_case", "cell.*")
        .groupBy("spanning_case", *CUBE_DIMENSIONS)
        .agg(count_if(isnull("spanning_case")).alias("other_cases"))
    )
