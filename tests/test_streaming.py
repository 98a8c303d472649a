"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import re
from datetime import datetime

import pytest

from blotter.plans.changes import merge_incident_changes
from blotter.sinks.table import TableFolder
from blotter.streaming import feed, incidents, lines
from blotter.streaming.lookback import HistoryTable, deduplicate_batch
from blotter.streaming.runner import MicroBatch, TriggerConfig
from tests.support.compare import (
    assert_matches_definition,
    explain_plan,
    collect_sorted_rows,
)
from tests.support.tables import add_file, homicide, write_sources

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def test_streamed_table_exposes_complete_records_and_excludes_deletes(
    spark, odd_sources, tmp_path
):
    feed.stream_apply_changes(spark, odd_sources, tmp_path, ONE_FILE_PER_BATCH)
    stored_df = TableFolder(spark, tmp_path).table("incidents").read()
    assert_matches_definition(stored_df, merge_incident_changes, odd_sources)


def test_small_batch_with_very_late_row_prunes_history_files(spark, tmp_path):
    daily_df = spark.range(7_000).selectExpr(
        "id", "timestampadd(DAY, id, TIMESTAMP_NTZ '2001-01-01 12:00') AS date"
    )
    history = HistoryTable(TableFolder(spark, tmp_path), "seen", "date")
    assert (
        deduplicate_batch(
            MicroBatch(daily_df.filter("id < 6995"), 0), history, "id"
        ).count()
        == 6_995
    )

    batch = MicroBatch(daily_df.filter("id >= 6990 OR id = 500"), 1)
    lookback_df = history.around(batch.rows)
    assert (len(lookback_df.inputFiles()), len(history.unfolded().inputFiles())) == (
        2,
        20,
    )
    assert lookback_df.count() < 15 and re.search(
        r"PushedFilters.*GreaterThanOrEqual\(date", explain_plan(lookback_df)
    )
    assert collect_sorted_rows(
        deduplicate_batch(batch, history, "id").select("id")
    ) == [(key,) for key in range(6_995, 7_000)]


def test_burst_spanning_year_boundary_survives_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("blotter.sinks.folded._FOLDERS_BEFORE_COMPACTION", 1)
    days = ["2015-12-30", "2016-01-02", "2016-01-05", "2015-12-27"]
    rows = [homicide(key, day, block="MAIN") for key, day in enumerate(days)]
    bursts_df = incidents.stream_block_bursts(
        spark, write_sources(tmp_path, files=4, incidents=rows), pace=ONE_FILE_PER_BATCH
    )
    assert collect_sorted_rows(bursts_df) == [
        ("MAIN", datetime(2015, 12, 27), datetime(2016, 1, 5), 4, 4)
    ]


def test_stream_load_lines_compacts_output(spark, odd_sources, tmp_path, monkeypatch):
    monkeypatch.setattr("blotter.sinks.folded._FOLDERS_BEFORE_COMPACTION", 2)
    counts_df = lines.stream_load_lines(
        spark, odd_sources, tmp_path, pace=ONE_FILE_PER_BATCH
    )
    assert_matches_definition(counts_df, lines.stream_load_lines, odd_sources)
    assert (
        len(TableFolder(spark, tmp_path).table("accepted_lines").manifest().folders)
        <= 2
    )


def test_late_incident_merges_two_bursts(spark, tmp_path):
    def make_incidents(*days: int) -> list[dict]:
        return [homicide(day, f"2016-06-{day:02d}", block="MAIN") for day in days]

    def run_burst_stream() -> list[tuple]:
        return collect_sorted_rows(
            incidents.stream_block_bursts(spark, source_dir, tmp_path / "target")
        )

    source_dir = write_sources(tmp_path, incidents=make_incidents(1, 2, 8, 9))
    assert len(run_burst_stream()) == 2
    add_file(source_dir, "incidents", [])
    assert len(run_burst_stream()) == 2
    add_file(source_dir, "incidents", make_incidents(5, 9))
    assert run_burst_stream() == [
        ("MAIN", datetime(2016, 6, 1), datetime(2016, 6, 9), 5, 5)
    ]
