"""Incident ingestion and data quality checks that run before aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collate,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    expr,
    first,
    flatten,
    isnull,
    lit,
    regexp_replace,
    size,
    sort_array,
    when,
    year,
)

from blotter.functions.sphere import POINT_COLUMNS, has_valid_coordinates
from blotter.operators.encoding import category_counts
from blotter.operators.joins import lookup_join
from blotter.operators.shape_index import ShapeIndex
from blotter.operators.sizing import ensure_parallelism
from blotter.sinks.table import TableFolder
from blotter.sources.export_lines import ACCEPTED, REJECTED, SKIPPED, parse_export_lines
from blotter.sources.schemas import INCIDENT_COLUMNS
from blotter.sources.tables import read_incident_lines, read_incidents, read_sources
from blotter.study import HOMICIDES, Study

CODED_COLUMNS = ("primary_type", "location_description")

# Every export line is routed to one of these tables.
LINE_TABLES = {
    f"{ACCEPTED}_lines": ("line_id", "file_name", *INCIDENT_COLUMNS),
    f"{REJECTED}_lines": ("line_id", "file_name", "line", "reason"),
    f"{SKIPPED}_lines": ("line_id", "file_name"),
}


def load_incident_lines(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load CSV export lines into the typed table `accepted_lines`, routing malformed ones to `rejected_lines`.

    A malformed line never fails the job and is never partially loaded: it is stored with its file name and rejection
    reason. Headers and empty lines are recorded in `skipped_lines`, so the three tables reconcile with the input.

    Returns the accepted lines: `line_id` and the 22 incident columns.
    """
    tables = TableFolder(spark, target_dir)
    lines = ensure_parallelism(read_incident_lines(spark, source_dir), "line_id")
    tables.route(parse_export_lines(lines), target_table_name(), LINE_TABLES)
    return tables.table(f"{ACCEPTED}_lines").read().drop("file_name")


def target_table_name() -> Column:
    """Return an expression for the name of a parsed line's target table."""
    return concat("outcome", lit("_lines"))


def validate_incidents(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    study: Study = HOMICIDES,
) -> DataFrame:
    """Split incidents into `valid_incidents` and `quarantined_incidents`, and count the rows that fail each rule.

    Aggregations and spatial joins rely on the rules in `incident_rules`. Each quarantined row lists every rule it
    fails. Duplicates of an incident are quarantined as a single row, with their count in `copies`.

    Returns one row per `rule`, with `failed_rows` and `total_rows`.
    """
    rules = incident_rules(study)
    # Unlike array_compact, array_remove keeps the rules eligible for codegen.
    failed_rules = array_remove(
        array(
            *(when(condition, name).otherwise("") for name, condition in rules.items())
        ),
        "",
    )
    validated = (
        read_incidents(spark, source_dir)
        .groupBy(*INCIDENT_COLUMNS)
        .count()
        .selectExpr("*", "stack(2, false, 1L, true, count - 1) AS (is_repeat, copies)")
        .filter("copies > 0")
        .select(*INCIDENT_COLUMNS, failed_rules.alias("failed_rules"), "copies")
    )
    tables = TableFolder(spark, target_dir)
    tables.route(
        validated,
        when(size("failed_rules") > 0, "quarantined_incidents").otherwise(
            "valid_incidents"
        ),
        {
            "valid_incidents": INCIDENT_COLUMNS,
            "quarantined_incidents": validated.columns,
        },
    )

    valid_rows = tables.table("valid_incidents").read().select(lit(1).alias("copies"))
    all_rows = (
        tables.table("quarantined_incidents")
        .read()
        .unionByName(valid_rows, allowMissingColumns=True)
    )
    failure_counts = (
        f"sum(IF(array_contains(failed_rules, '{name}'), copies, 0)) AS {name}"
        for name in rules
    )
    report = all_rows.selectExpr("sum(copies) AS total_rows", *failure_counts).fillna(0)
    return report.unpivot("total_rows", list(rules), "rule", "failed_rows").select(
        "rule", "failed_rows", "total_rows"
    )


def incident_rules(study: Study) -> dict[str, Column]:
    """Map each validation rule to its failure condition. `is_repeat` flags duplicates after a key's first row."""
    is_missing_coords = isnull("latitude") | isnull("longitude")
    return {
        "repeated": col("is_repeat"),
        "no_date": isnull("date"),
        "no_point": is_missing_coords,
        "bad_point": ~is_missing_coords
        & (~has_valid_coordinates() | expr("latitude = 0 AND longitude = 0")),
        "year_mismatch": col("date").isNotNull()
        & ~col("year").eqNullSafe(year(study.local_time())),
        "updated_before_date": col("updated_on") < col("date"),
        "odd_type": coalesce("primary_type", lit("")).rlike(r"\A\z|[a-z]|\A | \z"),
    }


def category_misspellings(
    spark: SparkSession, source_dir: str, columns: Sequence[str] = CODED_COLUMNS
) -> DataFrame:
    """Find categorical values that differ from a more frequent one only in case, whitespace, accents or Unicode form.

    All jobs use exact string matching, so an offence recorded as " Homicide" is missing from every count. The result
    shows how many rows are affected and can be used as a lookup table to normalise them.

    Returns `column_name`, `value`, its `row_count` and the most frequent spelling as `usual_value`.
    """
    normalised_value = collate(regexp_replace("value", r"(?U)\s+", ""), "UNICODE_CI_AI")
    # The input is pre-aggregated, so the window holds one row per spelling regardless of the incident count.
    frequency_window = Window.partitionBy("column_name", normalised_value).orderBy(
        desc("row_count"), "value"
    )
    return (
        category_counts(read_incidents(spark, source_dir), columns)
        .withColumn("usual_value", first("value").over(frequency_window))
        .filter("value != usual_value")
    )


def location_coverage(
    spark: SparkSession, source_dir: str, study: Study = HOMICIDES
) -> DataFrame:
    """Count offences that the spatial join drops or duplicates, by year and cause, to reconcile with source totals.

    Returns the source `year` and its `homicides`, broken down into `no_point`, `one_area`, `several_areas`,
    `on_border` and `outside`. Separately, `no_profile` counts offences in a block group with no census profile.
    """
    sources = read_sources(spark, source_dir)
    points = (
        sources.incidents.filter(study.is_offence())
        .groupBy("year", *POINT_COLUMNS)
        .count()
    )
    spatial_matches = ShapeIndex.of_block_groups(sources.block_groups).touching(points)
    profiled_areas = sources.area_profiles.select(
        "geo_id", lit(True).alias("profiled")
    ).distinct()
    conditions = {
        "homicides": "true",
        "no_point": "NOT has_point",
        "one_area": "areas = 1",
        "several_areas": "areas > 1",
        "on_border": "areas = 0 AND rings > 0",
        "outside": "areas = 0 AND rings = 0 AND has_point",
        "no_profile": "profiled_areas < areas",
    }
    return (
        lookup_join(
            spatial_matches, profiled_areas, ["geo_id"], "left", costly_facts=True
        )
        .unionByName(points, allowMissingColumns=True)
        .groupBy(*points.columns)
        .agg(
            expr("count_if(NOT on_ring) AS areas"),
            expr("count_if(NOT on_ring AND profiled) AS profiled_areas"),
            expr("count_if(on_ring) AS rings"),
            expr("latitude IS NOT NULL AND longitude IS NOT NULL AS has_point"),
        )
        .groupBy("year")
        .agg(
            *(
                expr(f"sum(IF({condition}, count, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )


def multi_victim_cases(
    spark: SparkSession, source_dir: str, study: Study = HOMICIDES
) -> DataFrame:
    """Find cases with multiple victims, each of whom is counted as a separate offence.

    A single attack can therefore cause a spike in the counts. Only the incident keys are collected per case, because
    the output lists them.

    Returns `case_number`, `victims`, `first_date`, `last_date`, the number of street `blocks`, `any_arrest` and
    `unique_keys` in ascending order.
    """
    offences = read_incidents(spark, source_dir).filter(
        study.is_offence() & col("case_number").isNotNull()
    )
    return (
        offences.groupBy("case_number", "block")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count_if("arrest").alias("arrests"),
            collect_set("unique_key").alias("unique_keys"),
        )
        .groupBy("case_number")
        .agg(
            F.sum(size("unique_keys")).alias("victims"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            count("block").alias("blocks"),
            (F.sum("arrests") > 0).alias("any_arrest"),
            sort_array(flatten(collect_list("unique_keys"))).alias("unique_keys"),
        )
        .filter("victims >= 2")
    )
