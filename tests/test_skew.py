"""Tests that skew-aware operators match their standard Spark equivalents and distribute hot keys across tasks."""

import re

import pytest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, row_number, spark_partition_id

from blotter.models.layout import repartition_deterministically
from blotter.operators.joins import (
    find_hot_keys,
    lookup_join,
    many_to_many_left_join,
    null_safe_join,
    explode_pairs,
)
from blotter.operators.ordering import with_position, with_running_aggregates
from blotter.operators.sizing import ROWS_PER_TASK_SETTING, fits_broadcast
from tests.support.compare import (
    largest_partition_fraction,
    explain_plan,
    collect_sorted_rows,
)
from tests.support.tables import frame


def make_skewed_df(spark: SparkSession, num_rows: int = 900) -> DataFrame:
    """Build a DataFrame in which a third of the rows have key 0 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 200 END AS key"
    return spark.range(0, num_rows, 1, 16).selectExpr(
        "id", key_expr, "IF(id % 7 = 0, NULL, id * 37 % 101) AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(any_spark, how):
    lookup_df = frame(
        any_spark,
        [(0, "a"), (0, "b"), (4, "c"), (None, "d"), (999, "e")],
        "key int, name string",
    )
    facts_df = make_skewed_df(any_spark)
    assert collect_sorted_rows(
        lookup_join(facts_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(facts_df.join(lookup_df, "key", how))


def test_many_to_many_join_matches_standard_left_join(any_spark):
    left = frame(
        any_spark,
        [(0, "a"), (0, "b"), (None, "c"), (999, "d"), *[(4, "e")] * 60],
        "key int, name string",
    )
    right = make_skewed_df(any_spark)
    assert collect_sorted_rows(
        many_to_many_left_join(left, right, ["key"])
    ) == collect_sorted_rows(left.join(right, "key", "left"))


def test_highly_compressed_duplicates_are_not_broadcast(spark, tmp_path):
    spark.range(0, 400_000, 1, 2).selectExpr(
        "1L AS key", "repeat('x', 1000) AS text"
    ).write.parquet(f"{tmp_path}/rows")
    duplicates_df = spark.read.parquet(f"{tmp_path}/rows")
    assert fits_broadcast(duplicates_df)
    joined_df = many_to_many_left_join(
        spark.range(3).toDF("key"), duplicates_df, ["key"]
    )
    assert not re.search("BroadcastHashJoin (Inner|LeftOuter)", explain_plan(joined_df))
    assert collect_sorted_rows(joined_df.groupBy("key").count()) == [
        (0, 1),
        (1, 400_000),
        (2, 1),
    ]


def test_duplicate_training_rows_are_distributed_deterministically(
    strained_spark, monkeypatch
):
    monkeypatch.setattr("blotter.models.layout._COPIES_PER_BUNDLE", 70)
    df = strained_spark.range(3_000).selectExpr("IF(id % 3 = 0, NULL, id) AS value")
    first_df, second_df = (
        repartition_deterministically(
            input_df, 3_000, rows_worth_a_task=100
        ).withColumn("task", spark_partition_id())
        for input_df in (df, df.repartition(5))
    )
    assert first_df.collect() == second_df.collect() and collect_sorted_rows(
        first_df.select("value")
    ) == collect_sorted_rows(df)
    assert (
        first_df.filter("value IS NULL")
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 500
    )


def test_find_hot_keys_returns_only_keys_above_threshold(spark, strained_spark):
    assert len(find_hot_keys(make_skewed_df(strained_spark), ["key"]).hashes) == 2
    assert find_hot_keys(make_skewed_df(spark), ["key"]) is None


def test_tasks_per_hot_key_scale_with_row_count(strained_spark):
    df = strained_spark.range(0, 260, 1, 4).selectExpr(
        "IF(id < 200, -1, IF(id < 250, -2, id)) AS key"
    )
    assert find_hot_keys(df, ["key"]).tasks == (8, 2)


def test_joins_split_hot_keys_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(ROWS_PER_TASK_SETTING, "500")
    skewed_df = make_skewed_df(session, 30_000)
    uniform_df = session.range(200).toDF("key")
    for joined_df in (
        lookup_join(skewed_df, uniform_df, ["key"], "left"),
        many_to_many_left_join(uniform_df, skewed_df, ["key"]),
    ):
        assert (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 30_000 / 8
        )


def test_high_fanout_join_key_is_split_across_partitions(spark):
    left, right = (
        spark.range(0, num_rows, 1, 1).selectExpr("0 AS key", f"1 AS of_{num_rows}")
        for num_rows in (5_000, 2_000)
    )
    joined_df = many_to_many_left_join(left, right, ["key"])
    assert (
        joined_df.count() == 10_000_000
        and largest_partition_fraction(joined_df) < 1 / 4
    )


def test_explode_pairs_splits_large_array_across_partitions(spark):
    pairs_df = explode_pairs(
        spark.range(1).selectExpr("sequence(1, 2000) AS members"),
        "members",
        "one",
        "other",
    )
    assert (
        pairs_df.count() == 2_000 * 1_999
        and largest_partition_fraction(pairs_df) < 1 / 4
    )


def test_null_safe_join_matches_nulls(spark):
    left = frame(spark, [(None, 1), (2, 2)], "key int, a int")
    right = frame(spark, [(None, 3)], "key int, b int")
    assert collect_sorted_rows(null_safe_join(left, right, ["key"], "left")) == [
        (None, 1, 3),
        (2, 2, None),
    ]


def test_running_aggregates_match_window_functions(any_spark):
    df = make_skewed_df(any_spark)
    agg_funcs = {"total": F.sum, "least": F.min, "most": F.max}
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = with_running_aggregates(
        df,
        ["key"],
        [desc("id")],
        **{name: (agg_func, "value") for name, agg_func in agg_funcs.items()},
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        df.select(
            "*",
            *(
                agg_func("value").over(preceding_window)
                for agg_func in agg_funcs.values()
            ),
        )
    )


@pytest.mark.parametrize("within", [None, "part"])
def test_positions_are_consecutive_across_partitions(spark, within):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = make_skewed_df(session).selectExpr(
        "*", "IF(id % 10 = 0, 'few', 'many') AS part"
    )
    window = Window.partitionBy(within or lit(0))
    expected_df = df.select(
        "*",
        row_number().over(window.orderBy("value", "id")) - 1,
        count("*").over(window),
    )
    assert collect_sorted_rows(
        with_position(df, ["value", "id"], within)
    ) == collect_sorted_rows(expected_df)
