"""Tests for one-hot encoding, train/test splits and stratified sampling."""

import math
from fractions import Fraction

import pytest

from blotter.operators.encoding import (
    MAX_INDICATOR_COLUMNS,
    one_hot_encode,
    slot_layout,
    with_indicator_indices,
)
from blotter.operators.sampling import mark_holdout
from blotter.plans import features, summaries
from blotter.sinks.table import TableFolder
from blotter.sources.tables import read_table, table_path
from tests.support.compare import expected, collect_sorted_rows
from tests.support.tables import frame


@pytest.fixture
def categories(spark):
    return frame(
        spark,
        [("9", 1, "b"), ("10", 2, "B"), (None, 3, "b")],
        "hours string, n int, kind string",
    )


def test_one_hot_columns_are_appended_in_lexicographic_order(categories):
    encoded_df = one_hot_encode(categories)
    assert encoded_df.columns == ["n", "hours_10", "hours_9", "kind_B", "kind_b"]
    assert collect_sorted_rows(encoded_df) == [
        (1, 0, 1, 0, 1),
        (2, 1, 0, 1, 0),
        (3, 0, 0, 0, 1),
    ]


def test_sparse_indices_match_one_hot_encoding(categories):
    columns = ["hours", "kind"]
    indexed_df = with_indicator_indices(
        categories, slot_layout(categories, columns), columns
    )
    assert collect_sorted_rows(indexed_df.select("n", "slots", "width")) == [
        (n, [slot for slot, is_set in enumerate(indicators) if is_set], len(indicators))
        for n, *indicators in collect_sorted_rows(one_hot_encode(categories))
    ]


def test_one_hot_encode_rejects_high_cardinality_columns(spark):
    with pytest.raises(ValueError, match="slots"):
        one_hot_encode(
            spark.range(MAX_INDICATOR_COLUMNS + 1).selectExpr("string(id) AS name")
        )


def test_saved_layout_maps_every_slot_to_a_feature_name(spark, odd_sources, tmp_path):
    encoded_rows = features.encode_model_input(spark, odd_sources, tmp_path).collect()
    names = dict(
        TableFolder(spark, tmp_path)
        .table("slot_layout")
        .read()
        .select("slot", "feature")
        .collect()
    )
    assert sorted(names) == list(range(encoded_rows[0].width))
    for row in encoded_rows:
        assert (names[row.slots[0]], names[row.slots[3]]) == (
            f"geo_id_{row.geo_id}",
            f"hours_{row.hours}",
        )


def test_encoded_history_decodes_to_monthly_counts(spark, odd_sources):
    encoded = features.encode_monthly_history(spark, odd_sources).toPandas()
    month_indicators = encoded.filter(like="available_months_")
    decoded = month_indicators.dot(
        month_indicators.columns.str.removeprefix("available_months_")
    )
    query = "SELECT crimes, coalesce(available_months, ''), coalesce(year, 0) FROM monthly_homicides"
    expected_counts = expected(query, odd_sources)
    assert sorted(zip(encoded.crimes, decoded, encoded.year.fillna(0))) == sorted(
        map(tuple, expected_counts.values)
    )


@pytest.mark.parametrize("size", [0, 1, 5, 6, 99])
def test_default_holdout_is_exactly_one_fifth_despite_duplicates(spark, size):
    marked_df = mark_holdout(spark.range(size).selectExpr("id % 2 AS value"), seed=0)
    assert (marked_df.count(), marked_df.where("held_out").count()) == (
        size,
        math.ceil(size / 5),
    )


@pytest.mark.parametrize(
    "share", [Fraction(0), Fraction(1, 5), Fraction(3, 4), Fraction(1)], ids=str
)
def test_holdout_fraction_is_exact_and_deterministic_with_many_duplicates(spark, share):
    input_df = spark.range(60_001).selectExpr("IF(id % 3 = 0, NULL, id) AS value")
    holdouts = [
        collect_sorted_rows(mark_holdout(df, 3, share).where("held_out"))
        for df in (input_df, input_df.repartition(3))
    ]
    assert len(holdouts[0]) == math.ceil(60_001 * share) and holdouts[0] == holdouts[1]


@pytest.fixture(scope="module")
def reshuffled_city(spark, city, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("reshuffled"))
    for name in ("incidents", "block_groups"):
        read_table(spark, city, name).repartition(5).write.parquet(
            table_path(output_dir, name)
        )
    return output_dir


def test_split_is_exact_unbiased_and_independent_of_partitioning(
    spark, strained_spark, city, reshuffled_city
):
    split_df = features.train_test_split(spark, city)
    expected_counts = expected(
        "SELECT geo_id, dates, hours, crimes FROM hourly_homicides ORDER BY ALL", city
    )
    assert collect_sorted_rows(split_df.drop("split")) == list(
        map(tuple, expected_counts.values)
    )
    assert collect_sorted_rows(
        features.train_test_split(strained_spark, reshuffled_city)
    ) == collect_sorted_rows(split_df)

    rows = split_df.toPandas()
    is_test = rows.split == "test"
    assert is_test.sum() == math.ceil(len(rows) / 5)
    for group_key in (rows.geo_id, rows.dates.str[:4], rows.hours):
        stats = is_test.groupby(group_key).agg(["sum", "count"]).query("count >= 100")
        assert (
            len(stats)
            and (
                abs(stats["sum"] - stats["count"] / 5) <= 2.5 * stats["count"] ** 0.5
            ).all()
        )


def test_stratified_sample_is_exact_unbiased_and_independent_of_partitioning(
    spark, city, reshuffled_city
):
    sample_df = summaries.stratified_sample(spark, city)
    assert collect_sorted_rows(
        summaries.stratified_sample(spark, reshuffled_city)
    ) == collect_sorted_rows(sample_df)

    population = expected(
        """SELECT unique_key, min(unique_key) OVER strata AS stratum, count(*) OVER strata AS n,
                  row_number() OVER (strata ORDER BY unique_key) <= n // 2 AS early
           FROM (SELECT DISTINCT unique_key, year, primary_type FROM incidents)
           WINDOW strata AS (PARTITION BY year, primary_type)""",
        city,
    )
    sampled_rows = sample_df.toPandas().merge(
        population, on="unique_key", validate="one_to_one"
    )
    stratum_sizes = population.groupby("stratum").size()
    assert sampled_rows.groupby("stratum").size().equals(stratum_sizes.clip(upper=50))
    assert sampled_rows.groupby("stratum").weight.sum().values == pytest.approx(
        stratum_sizes.values
    )
    assert (sampled_rows.stratum_size == sampled_rows.n).all()
    in_first_half = sampled_rows.query("n >= 100").early
    assert abs(in_first_half.sum() - len(in_first_half) / 2) <= 3 * math.sqrt(
        len(in_first_half)
    )
