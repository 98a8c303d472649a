"""Tests for source schema validation, export line parsing and ad hoc SQL queries."""

import time

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, expr, lit

from blotter.plans import quality, summaries
from blotter.sinks.table import TableFolder
from blotter.sources.export_lines import HEADER, parse_export_lines
from blotter.sources.schemas import INCIDENT_COLUMNS
from blotter.sources.tables import (
    SchemaMismatch,
    Sources,
    read_incident_lines,
    read_incidents,
    read_sources,
    table_path,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import frame, homicide, write_sources


def test_schema_drift_raises_error_listing_all_mismatches(spark, town, tmp_path):
    drifted_df = (
        read_incidents(spark, town)
        .drop("latitude")
        .withColumn("year", col("year").cast("string"))
    )
    drifted_df.write.parquet(table_path(tmp_path, "incidents"))
    with pytest.raises(
        SchemaMismatch, match="year is string, not int; latitude is missing"
    ):
        read_incidents(spark, tmp_path)


def test_read_ignores_extra_columns_column_order_and_case(spark, town, tmp_path):
    incidents_df = read_incidents(spark, town)
    reordered_df = incidents_df.select(
        lit(1).alias("extra"), *map(str.upper, reversed(INCIDENT_COLUMNS))
    )
    reordered_df.write.parquet(table_path(tmp_path, "incidents"))
    assert collect_sorted_rows(read_incidents(spark, tmp_path)) == collect_sorted_rows(
        incidents_df
    )


def test_enforces_schemas_on_external_dataframes_regardless_of_session_timezone(
    strained_spark, town
):
    stored_sources = read_sources(strained_spark, town)
    utc_incidents_df = stored_sources.incidents.withColumn(
        "DATE", expr("timestamp(string(date) || 'Z')")
    )
    external_sources = Sources.of(
        utc_incidents_df.withColumn("extra", lit(1)),
        stored_sources.block_groups,
        stored_sources.area_profiles,
    )
    assert_same_rows(
        external_sources.incidents.toArrow(), stored_sources.incidents.toArrow()
    )
    with pytest.raises(
        SchemaMismatch, match="block_groups: blockgroup_geom is missing"
    ):
        Sources.of(
            stored_sources.incidents,
            stored_sources.area_profiles,
            stored_sources.block_groups,
        )


def test_rejected_lines_include_reason(spark):
    def make_line(**fields: str) -> str:
        return ",".join(
            (
                dict.fromkeys(INCIDENT_COLUMNS, "") | {"unique_key": "1"} | fields
            ).values()
        )

    # The malformed lines are synthetic test data.
    expected_outcomes = {
        make_line(block='" a ""b"", c"'): ("accepted", None),
        HEADER: ("skipped", None),
        make_line(block='a"b'): ("rejected", "broken quoting"),
        make_line(block="a,b"): ("rejected", "23 fields instead of 22"),
        make_line(unique_key='""'): ("rejected", "unique_key is empty"),
        make_line(arrest="TRUE"): ("rejected", "arrest is not a valid boolean"),
        make_line(ward="2147483648"): ("rejected", "ward is not a valid int"),
        make_line(date="2019-02-29 00:00:00 UTC"): (
            "rejected",
            "date is not a valid timestamp_ntz",
        ),
    }
    parsed_df = parse_export_lines(
        frame(spark, [(line,) for line in expected_outcomes], "line string")
    )
    assert {
        row.line: (row.outcome, row.reason) for row in parsed_df.collect()
    } == expected_outcomes
    assert collect_sorted_rows(
        parsed_df.filter("outcome = 'accepted'").select("block")
    ) == [(' a "b", c',)]


def test_each_line_is_written_to_exactly_one_table(spark, odd_sources, tmp_path):
    quality.load_incident_lines(spark, odd_sources, tmp_path)
    tables = TableFolder(spark, tmp_path)
    line_ids_per_table = [
        collect_sorted_rows(tables.table(name).read().select("line_id"))
        for name in quality.LINE_TABLES
    ]
    assert all(line_ids_per_table)
    assert sorted(sum(line_ids_per_table, [])) == collect_sorted_rows(
        read_incident_lines(spark, odd_sources).select("line_id")
    )


def test_invalid_incidents_are_quarantined_with_failed_rules(spark, tmp_path):
    incidents = [
        *[homicide(1)] * 3,
        homicide(2, None, (None, 1.0)),
        homicide(3, point=(0.0, 0.0), primary_type="x"),
    ]
    quality.validate_incidents(
        spark, write_sources(tmp_path / "source", incidents=incidents), tmp_path
    )
    tables = TableFolder(spark, tmp_path)
    assert collect_sorted_rows(
        tables.table("valid_incidents").read().select("unique_key")
    ) == [(1,)]
    assert collect_sorted_rows(
        tables.table("quarantined_incidents")
        .read()
        .select("unique_key", "failed_rules", "copies")
    ) == [
        (1, ["repeated"], 2),
        (2, ["no_date", "no_point"], 1),
        (3, ["bad_point", "odd_type"], 1),
    ]


def test_run_sql_supports_ctes_braces_and_comments(spark, town):
    query = """WITH areas AS (SELECT geo_id FROM block_groups WHERE geo_id RLIKE '^[0-9]{12}$') -- all of them
              SELECT count(*) = (SELECT count(*) FROM block_groups) FROM areas;"""
    assert collect_sorted_rows(summaries.run_sql(spark, town, query)) == [(True,)]
    assert not spark.catalog.tableExists("block_groups")


def test_run_sql_preserves_row_order_and_empty_result_schema(spark, town):
    keys = summaries.run_sql(
        spark, town, "SELECT unique_key FROM incidents ORDER BY 1 DESC"
    ).collect()
    assert keys == sorted(keys, reverse=True)
    empty_df = summaries.run_sql(
        spark, town, "SELECT block, year FROM incidents WHERE year < 0"
    )
    assert empty_df.isEmpty() and empty_df.dtypes == [
        ("block", "string"),
        ("year", "int"),
    ]


@pytest.mark.parametrize(
    "text",
    ["DROP TABLE incidents", "INSERT OVERWRITE DIRECTORY '{}' USING parquet SELECT 1"],
)
def test_run_sql_rejects_non_query_statements(spark, town, tmp_path, text):
    with pytest.raises(AnalysisException):
        summaries.run_sql(spark, town, text.format(tmp_path))
    assert not list(tmp_path.iterdir())


def test_run_sql_cancels_query_on_timeout(spark, town):
    start_time = time.monotonic()
    with pytest.raises(TimeoutError):
        summaries.run_sql(
            spark,
            town,
            "SELECT max(xxhash64(id)) FROM range(10000000000000)",
            wait_seconds=1,
        )
    assert time.monotonic() - start_time < 30
