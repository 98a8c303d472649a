"""Tests that the jobs' physical plans contain no operators that scale poorly."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from blotter.jobs import discover_jobs
from blotter.plans.counts import area_hour_counts, monthly_counts
from tests.support.compare import explain_plan
from tests.support.running import results_of


@pytest.fixture(scope="module")
def plans_without_broadcasts(strained_spark, odd_sources) -> list[str]:
    """Capture the plan of every DataFrame the jobs write or return, with no table under the broadcast threshold."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(self, *args, **kwargs) -> None:
        plans.append(explain_plan(self._df))
        original_write(self, *args, **kwargs)

    def with_plan_capture(job):
        def run(spark, source_dir) -> DataFrame:
            result_df = job(spark, source_dir)
            plans.append(explain_plan(result_df))
            return result_df

        return run

    jobs = map(with_plan_capture, discover_jobs().values())
    writer_patch = patch.object(DataFrameWriter, "parquet", capture_plan_and_write)
    with writer_patch, results_of(jobs, strained_spark, odd_sources) as futures:
        for future in futures.values():
            future.result()
    return plans


@pytest.mark.parametrize(
    "step",
    ["CartesianProduct", "NestedLoopJoin", "BroadcastExchange", "BatchEvalPython"],
)
def test_no_plan_contains_disallowed_operator(plans_without_broadcasts, step):
    assert [plan for plan in plans_without_broadcasts if step in plan] == []


def test_every_window_is_partitioned(plans_without_broadcasts):
    first_spec_args = re.findall(
        r"windowspecdefinition\(([^,]*),", "\n".join(plans_without_broadcasts)
    )
    assert (
        first_spec_args
        and [arg for arg in first_spec_args if re.search("NULLS|windowframe", arg)]
        == []
    )


def test_offence_and_local_cutoff_filters_are_pushed_down(spark, town):
    pushed_filters = " ".join(
        re.findall("PushedFilters.*", explain_plan(area_hour_counts(spark, town)))
    )
    assert (
        "EqualTo(primary_type,HOMICIDE)" in pushed_filters
        and "GreaterThanOrEqual(date,2010-01-01T06:00)" in pushed_filters
    )


def test_unused_columns_are_pruned(spark, town):
    [schema] = re.findall("ReadSchema: (.*)", explain_plan(monthly_counts(spark, town)))
    assert re.findall(r"(\w+):", schema) == [
        "unique_key",
        "date",
        "primary_type",
        "year",
    ]
