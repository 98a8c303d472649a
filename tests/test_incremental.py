"""Tests that incrementally updated tables match a full recomputation."""

import re

import pytest

from blotter.operators.shape_index import ShapeIndex
from blotter.plans import changes, geography
from blotter.sinks.incident_store import IncidentStore
from blotter.sinks.table import TableFolder
from blotter.sources.tables import read_sources
from blotter.study import HOMICIDES
from tests.support.compare import (
    assert_matches_definition,
    largest_partition_fraction,
    explain_plan,
    collect_sorted_rows,
)
from tests.support.failures import stopping_at
from tests.support.odd_rows import make_edge_case_tables
from tests.support.tables import (
    add_file,
    block_groups,
    homicide,
    polygon,
    square,
    write_sources,
)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (changes.merge_incident_changes, "incidents"),
        (changes.incremental_monthly_counts, "corrected_monthly_counts"),
        (changes.incremental_area_counts, "corrected_area_hour_counts"),
    ],
)
def test_out_of_order_changes_are_applied_exactly_once(spark, tmp_path, job, name):
    tables = make_edge_case_tables()
    target_dir = tmp_path / "target"
    unordered_changes = tables.pop("incident_changes")
    source_dir = write_sources(tmp_path / "source", **tables)
    table = TableFolder(spark, target_dir).table(name)
    versions = []
    for batch in (unordered_changes[:200], unordered_changes[200:], unordered_changes):
        add_file(source_dir, "incident_changes", batch)
        assert_matches_definition(job(spark, source_dir, target_dir), job, source_dir)
        versions.append(table.manifest().version)
    assert versions[0] < versions[1] == versions[2]
    assert_matches_definition(table.read(), job, source_dir)


def test_compacted_merge_is_read_without_a_shuffle(spark, odd_sources, tmp_path):
    merged_df = changes.merge_incident_changes(
        spark, odd_sources, tmp_path, compact=True
    )
    assert_matches_definition(merged_df, changes.merge_incident_changes, odd_sources)
    assert "Exchange" not in explain_plan(merged_df)


@pytest.mark.parametrize("after_commit", [False, True])
def test_monthly_counts_resume_from_first_uncommitted_month(
    spark, odd_sources, tmp_path, after_commit
):
    job = changes.incremental_monthly_counts
    with stopping_at("corrected_monthly_counts", version=3, after_commit=after_commit):
        job(spark, odd_sources, tmp_path)
    assert_matches_definition(job(spark, odd_sources, tmp_path), job, odd_sources)
    snapshot_and_monthly_commits = 1 + 4
    assert (
        TableFolder(spark, tmp_path)
        .table("corrected_monthly_counts")
        .manifest()
        .version
        == snapshot_and_monthly_commits
    )


def test_interrupted_merge_preserves_snapshot(spark, odd_sources, tmp_path):
    with stopping_at("incidents", version=2):
        changes.merge_incident_changes(spark, odd_sources, tmp_path)
    stored_df = (
        IncidentStore(TableFolder(spark, tmp_path))
        .read_with_withdrawn()
        .select("unique_key", "change_id")
    )
    assert collect_sorted_rows(stored_df) == sorted(
        {
            (incident["unique_key"], None)
            for incident in make_edge_case_tables()["incidents"]
        }
    )


def test_reprocessing_a_year_loads_only_its_late_arriving_records(spark, tmp_path):
    shapes = block_groups({"a": polygon(square(0, 0))})
    target_dir = tmp_path / "target"
    source_dir = write_sources(
        tmp_path, block_groups=shapes, incidents=[homicide(1, "2018-06-01")]
    )
    geography.stage_located_by_year(spark, source_dir, target_dir)
    add_file(
        source_dir,
        "incidents",
        [homicide(2, "2019-01-01 05:59"), homicide(3, "2020-01-01 05:59")],
    )
    assert collect_sorted_rows(
        geography.stage_located_by_year(spark, source_dir, target_dir)
    ) == [(2018, 1, 1, 1), (2019, 1, 1, 1)]


def test_staging_shuffles_full_rows_once_and_avoids_partition_skew(
    strained_spark, tmp_path
):
    shapes = block_groups({"a": polygon(square(0, 0)), "b": polygon(square(0.75, 0))})
    colocated_rows = [homicide(key) for key in range(100)]
    other_rows = [
        homicide(0, description="other"),
        homicide(100, "2017-06-01", (0.8, 0.5)),
        homicide(101, point=(9, 9)),
    ]
    sources = read_sources(
        strained_spark,
        write_sources(
            tmp_path, block_groups=shapes, incidents=2 * (colocated_rows + other_rows)
        ),
    )
    index = ShapeIndex.of_block_groups(sources.block_groups)
    located_df = geography._located_with_year(sources.incidents, index, HOMICIDES)
    assert (
        len(
            re.findall(r"\) Exchange\nInput .*\bdescription#", explain_plan(located_df))
        )
        == 1
    )
    assert largest_partition_fraction(located_df) < 0.3
    assert collect_sorted_rows(
        located_df.select("unique_key", "geo_id", "local_year")
    ) == [
        *((key, "a", 2016) for key in (0, *range(100))),
        (100, "a", 2017),
        (100, "b", 2017),
    ]
