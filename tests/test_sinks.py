"""Tests for atomic table writes, count tables and temporary results."""

import uuid
from pathlib import Path
from unittest.mock import patch

import pytest

from blotter.files import MetadataDirectory
from blotter.scratch import materialize, get_scratch_root, temporary_results
from blotter.sinks.folded import count_table
from blotter.sinks.table import TableFolder
from tests.support.compare import explain_plan, collect_sorted_rows
from tests.support.tables import frame


@pytest.fixture
def tables(spark, tmp_path) -> TableFolder:
    return TableFolder(spark, tmp_path)


def make_failing_df(spark):
    return spark.range(0, 100, 1, 4).selectExpr(
        "IF(id = 99, raise_error('broken on purpose'), id) AS id"
    )


def test_replace_overwrites_rows_and_preserves_old_snapshot(spark, tables):
    table = tables.table("numbers")
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(7, 8))
    assert collect_sorted_rows(table.read()) == [(7,)]
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(table.read(version=1))
        == [(0,), (1,)]
    )
    assert [Path(folder).name for folder in tables.unused_folders()] == [
        Path(table.manifest(1).folders[0]).name
    ]


def test_failed_write_is_not_committed(spark, tables):
    table = tables.table("numbers")
    table.replace(spark.range(1), step=1)
    with pytest.raises(Exception, match="broken on purpose"):
        table.append(make_failing_df(spark), step=2)
    assert (collect_sorted_rows(table.read()), table.tags()) == ([(0,)], {"step": 1})


def test_write_with_stale_manifest_fails(spark, tables):
    table = tables.table("numbers")
    stale_manifest = table.manifest()
    table.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        table.write(stale_manifest, [], spark.range(5))
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_missing_table_and_schema_mismatch_raise_errors(spark, tables):
    table = tables.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="do not fit"):
        table.append(spark.range(1).toDF("other"))


def test_replace_partition_overwrites_or_clears_only_target_partition(spark, tables):
    table = tables.table("yearly", partition_by="year")
    table.replace(
        frame(spark, [(2018, "a"), (2019, "b"), (2020, "c")], "year int, name string")
    )
    unchanged_folders = [
        folder for folder in table.manifest().folders if folder.endswith("2018")
    ]
    replacement_df = frame(
        spark, [(2018, "ignored"), (2019, "redone")], "year int, name string"
    )
    table.replace_partition(replacement_df, 2019)
    table.replace_partition(replacement_df, 2020)
    assert collect_sorted_rows(table.read()) == [(2018, "a"), (2019, "redone")]
    assert table.manifest().folders[:1] == unchanged_folders


def test_count_table_sums_deltas_drops_zeros_and_compacts(spark, tables):
    counts = count_table(tables.table("counts"), ["key"])
    for step in range(20):
        counts.append(
            frame(spark, [(None, 1), (step, 1), (step - 1, -1)], "key int, n long"),
            step=step,
        )
    assert collect_sorted_rows(counts.read()) == [(None, 20), (-1, -1), (19, 1)]
    assert len(counts.table.manifest().folders) < 10
    counts.compact()
    assert (collect_sorted_rows(counts.unfolded()), counts.tags()) == (
        [(None, 20), (-1, -1), (19, 1)],
        {"step": 19},
    )


def test_small_delta_to_large_table_preserves_other_keys(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    counts = count_table(TableFolder(session, tmp_path).table("counts"), ["key"])
    counts.append(session.range(2_000).selectExpr("nullif(id, 0) AS key", "1L AS n"))
    counts.append(frame(session, [(None, 1), (1, -1), (-5, 3)], "key long, n long"))
    assert collect_sorted_rows(counts.read()) == [
        (None, 2),
        (-5, 3),
        *((key, 1) for key in range(2, 2_000)),
    ]


def test_delta_above_broadcast_threshold_still_uses_broadcast_anti_join(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    counts = count_table(TableFolder(session, tmp_path).table("counts"), ["key"])
    for start in (0, 45_000):
        counts.append(session.range(start, 50_000).selectExpr("id AS key", "1L AS n"))
    assert "BroadcastHashJoin LeftAnti" in explain_plan(counts.read())
    assert collect_sorted_rows(counts.read().groupBy("n").count()) == [
        (1, 45_000),
        (2, 5_000),
    ]


def test_finds_latest_version_without_directory_listing(spark, tables, monkeypatch):
    monkeypatch.delattr(MetadataDirectory, "names")
    table = tables.table("numbers")
    schema = spark.range(1).schema
    for version in range(70):
        assert table.manifest().version == version
        table.commit(table.manifest(), [], [], schema, {})
    with patch.object(
        MetadataDirectory, "has", autospec=True, side_effect=MetadataDirectory.has
    ) as mock_has:
        assert table.manifest().version == 70 and mock_has.call_count <= 14


def test_retained_temporary_result_survives_context_exit(spark):
    with temporary_results(spark) as retain:
        retained_df = retain(materialize(spark.range(3)))
    assert retained_df.count() == 3


def test_temporary_results_cleans_up_only_its_own_scope(spark):
    outer_df = materialize(spark.range(3))
    scratch_root = Path(get_scratch_root(spark))
    paths_before = set(scratch_root.iterdir())
    with temporary_results(spark):
        materialize(outer_df)
        assert len(set(scratch_root.iterdir()) - paths_before) == 1
    assert set(scratch_root.iterdir()) == paths_before and outer_df.count() == 3
