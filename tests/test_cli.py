"""Tests for the command-line interface."""

import json
import logging
import uuid
from datetime import date
from pathlib import Path

import pytest

from blotter.cli import main
from blotter.jobs import discover_jobs
from blotter.scratch import get_scratch_root
from blotter.session import configure_shuffle_partitions
from blotter.sinks.table import TableFolder
from tests.support.compare import collect_sorted_rows
from tests.support.fixtures import sample_dir
from tests.support.tables import block_groups, homicide, polygon, square, write_sources


@pytest.fixture
def source_dir(spark, tmp_path) -> str:
    return write_sources(
        tmp_path / "source",
        incidents=[homicide(1), homicide(2, "2011-12-31 23:30", primary_type="THEFT")],
        block_groups=block_groups({"a": polygon(square(0, 0))}),
        area_profiles=[{"geo_id": "a", "total_pop": 1_000.0}],
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_options_override_offence_time_zone_and_period(spark, source_dir, tmp_path):
    options = [
        "--offence",
        "THEFT",
        "--zone",
        "Europe/Berlin",
        "--as-of",
        "2014-05-01",
        "--rate-span",
        "2",
    ]
    assert (
        main(["area_rates", source_dir, *options, "--output", f"{tmp_path}/rates"]) == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/rates")) == [
        ("a", 1, 1_000.0, 50.0)
    ]


def test_report_as_of_date_defaults_to_today(spark, source_dir, tmp_path):
    assert main(["area_report", source_dir, "--target-dir", str(tmp_path)]) == 0
    report = TableFolder(spark, tmp_path).table("area_reports").read().first()
    assert (date.today() - report.as_of).days in (
        0,
        1,
    ) and report.first_year == report.as_of.year - 5


def test_run_cleans_up_scratch_files(spark, source_dir):
    scratch_root = Path(get_scratch_root(spark))
    files_before = {path for path in scratch_root.rglob("*") if path.is_file()}
    assert main(["run_sql", source_dir]) == main(["area_rates", source_dir]) == 0
    assert {path for path in scratch_root.rglob("*") if path.is_file()} == files_before


def test_unset_test_data_dir_raises_usage_error(monkeypatch):
    monkeypatch.delenv("TEST_DATA_DIR", raising=False)
    with pytest.raises(pytest.UsageError, match="set TEST_DATA_DIR"):
        sample_dir("sf0.01")


def test_shuffle_partitions_scale_with_source_size_unless_configured(spark, source_dir):
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    configure_shuffle_partitions(session, source_dir, bytes_per_partition=10)
    assert session.conf.get(conf_key) == spark.conf.get(conf_key)

    session.conf.unset(conf_key)
    configure_shuffle_partitions(session, source_dir, bytes_per_partition=10)
    source_bytes = sum(
        file.stat().st_size for file in Path(source_dir).glob("*/*.parquet")
    )
    assert int(session.conf.get(conf_key)) == source_bytes // 10


def test_job_failure_is_logged_and_returns_nonzero_exit_code(spark, tmp_path, caplog):
    assert main(["monthly_counts", str(tmp_path)]) == 1
    assert "monthly_counts failed" in caplog.text
