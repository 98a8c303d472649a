"""Tests for area segmentation and for holdout performance of risk scores and arrest probabilities."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from blotter.models.arrests import predict_arrests
from blotter.plans import predictions
from blotter.sources.tables import read_sources, table_path
from tests.support.compare import expected, collect_sorted_rows
from tests.support.tables import block_groups, homicide, write_sources


def write_modified_sources(
    spark, source_dir: str, output_dir, transform_incidents
) -> str:
    sources = read_sources(spark, source_dir)
    for name, df in (
        sources._replace(incidents=transform_incidents(sources.incidents))
        ._asdict()
        .items()
    ):
        df.repartition(3).write.parquet(table_path(output_dir, name))
    return str(output_dir)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_risk_scores_beat_mean_baseline_without_data_leakage(spark, town, tmp_path):
    yearly_counts = expected(
        """PIVOT (SELECT geo_id, year(local_ts) AS local_year
                  FROM block_groups LEFT JOIN located_homicides USING (geo_id))
           ON local_year IN (2014, 2015, 2016, 2017, 2018, 2019) USING count(*) ORDER BY geo_id""",
        town,
    )
    scores = predictions.area_risk_scores(spark, town).orderBy("geo_id").toPandas()
    expected_rows = yearly_counts[["geo_id", "2018", "2019"]].values.tolist()
    assert scores[["geo_id", "previous", "actual"]].values.tolist() == expected_rows
    training_mean = yearly_counts.loc[:, "2014":"2018"].values.mean()
    assert (
        abs(scores.predicted - scores.actual).mean()
        <= 0.9 * abs(training_mean - scores.actual).mean()
    )

    train_only_dir = write_modified_sources(
        spark,
        town,
        tmp_path,
        lambda df: df.where("date < TIMESTAMP_NTZ '2019-01-01 06:00'"),
    )
    train_only_scores = (
        predictions.area_risk_scores(spark, train_only_dir).orderBy("geo_id").toPandas()
    )
    assert list(train_only_scores.predicted) == list(scores.predicted)


@pytest.mark.parametrize("source_dir", ["town", "city"], indirect=True)
def test_segments_are_compact_and_deterministic(spark, strained_spark, source_dir):
    max_exprs = ", ".join(
        f"max({name}) FILTER (isfinite({name})) AS {name}"
        for name in predictions.SEGMENT_MEASURES
    )
    query = f"SELECT geo_id, {max_exprs} FROM area_profiles SEMI JOIN block_groups USING (geo_id) GROUP BY 1 ORDER BY 1"
    areas = expected(query, source_dir).dropna().set_index("geo_id")
    actual_rows = collect_sorted_rows(predictions.area_segments(spark, source_dir))
    assert [geo_id for geo_id, _ in actual_rows] == list(areas.index)

    z_scores = (areas - areas.mean()) / areas.std(ddof=0)
    segments = np.array([segment for _, segment in actual_rows])
    assert set(segments) == set(range(6))
    squared_distances = (
        (z_scores.values[:, None] - z_scores.groupby(segments).mean().values) ** 2
    ).sum(-1)
    assert (squared_distances.argmin(1) == segments).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(areas)), segments].sum()
        <= 0.55 * (z_scores.values**2).sum()
    )
    assert (
        collect_sorted_rows(predictions.area_segments(strained_spark, source_dir))
        == actual_rows
    )


def test_block_groups_with_identical_profiles_share_a_segment(spark, tmp_path):
    profiles = [
        {"geo_id": geo_id} | dict.fromkeys(predictions.SEGMENT_MEASURES, 0.1)
        for geo_id in "abc"
    ]
    source_dir = write_sources(
        tmp_path,
        block_groups=block_groups(dict.fromkeys("abcd")),
        area_profiles=profiles,
    )
    assert collect_sorted_rows(predictions.area_segments(spark, source_dir)) == [
        ("a", 0),
        ("b", 0),
        ("c", 0),
    ]


def test_arrest_model_auc_is_comparable_to_offence_type_baseline_without_label_leakage(
    spark, town, tmp_path
):
    labelled = expected(
        """SELECT DISTINCT unique_key, primary_type, arrest, local_ts < '2018-01-01' AS is_past
           FROM local_incidents WHERE date IS NOT NULL AND arrest IS NOT NULL ORDER BY unique_key""",
        town,
    )
    train = labelled[labelled.is_past]
    holdout = labelled[~labelled.is_past]
    scores = predictions.arrest_model(spark, town).orderBy("unique_key").toPandas()
    assert (
        scores[["unique_key", "arrest"]].values.tolist()
        == holdout[["unique_key", "arrest"]].values.tolist()
    )
    baseline = holdout.primary_type.map(
        train.groupby("primary_type").arrest.mean()
    ).fillna(train.arrest.mean())
    assert (
        area_under_curve(scores.arrest, scores.probability)
        >= area_under_curve(holdout.arrest, baseline) - 0.02
    )

    def flip_holdout_labels(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "arrest", expr("arrest = (date < TIMESTAMP_NTZ '2018-01-01 06:00')")
        )

    flipped_df = predictions.arrest_model(
        spark, write_modified_sources(spark, town, tmp_path, flip_holdout_labels)
    )
    assert list(flipped_df.orderBy("unique_key").toPandas().probability) == list(
        scores.probability
    )


def test_arrest_probabilities_match_offence_type_rates_with_high_cardinality_districts(
    spark,
):
    train_df = spark.range(200_000).selectExpr(
        "string(id % 10) AS primary_type",
        "pmod(hash(id), 40000) AS district",
        "pmod(hash(-id), 10) < id % 10 AS arrest",
    )
    scored_df = predict_arrests(train_df, train_df, ["primary_type", "district"])
    for primary_type, min_prob, max_prob in (
        scored_df.groupBy("primary_type")
        .agg(F.min("probability"), F.max("probability"))
        .collect()
    ):
        assert [min_prob, max_prob] == pytest.approx(
            [int(primary_type) / 10] * 2, abs=0.04
        )


@pytest.mark.parametrize(
    ("past", "probability"), [([], None), ([homicide(1, arrest=True)], 1.0)]
)
def test_arrest_model_handles_empty_or_single_row_training_set(
    spark, tmp_path, past, probability
):
    source_dir = write_sources(
        tmp_path,
        incidents=[*past, homicide(2, "2019-01-01", arrest=False, primary_type=None)],
    )
    assert collect_sorted_rows(predictions.arrest_model(spark, source_dir)) == [
        (2, False, probability)
    ]


def test_edge_case_inputs_produce_scores_in_valid_range(spark, odd_sources):
    risks = predictions.area_risk_scores(spark, odd_sources).toPandas().predicted
    assert np.isfinite(risks).all() and risks.min() >= 0
    assert (
        predictions.arrest_model(spark, odd_sources)
        .toPandas()
        .probability.between(0, 1)
        .all()
    )
    assert (
        predictions.area_segments(spark, odd_sources)
        .toPandas()
        .segment.between(0, 5)
        .all()
    )


@pytest.mark.parametrize(
    "job",
    [predictions.area_risk_scores, predictions.area_segments, predictions.arrest_model],
)
def test_empty_tables_produce_no_scores(spark, empty_sources, job):
    assert job(spark, empty_sources).isEmpty()
