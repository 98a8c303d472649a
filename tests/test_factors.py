"""Tests for the random forest model of hourly incident counts."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from blotter.functions.localtime import MONTHS, WEEKDAYS
from blotter.models.effects import partial_dependence
from blotter.models.factors import FactorModel
from blotter.models.trees import fit_forest
from blotter.plans import factors
from blotter.sources.schemas import MEASURES
from tests.support.compare import expected, collect_sorted_rows
from tests.support.running import results_of
from tests.support.tables import frame

JOBS = (
    factors.factor_importance,
    factors.factor_holdout_error,
    factors.factor_effects,
    factors.saved_model_scoring,
)
COUNT_COLUMNS = ["geo_id", "dates", "hours", "crimes"]


@pytest.fixture(scope="module")
def planted(spark):
    """Generate synthetic counts with known effects: +6 in one block group, +3 on Sundays and +1 for high rent."""
    rng, rows = random.Random(7), []
    for _ in range(3_000):
        area = min(rng.randrange(330), 300)
        day = rng.choice(WEEKDAYS)
        rent = rng.randrange(10) * 100.0
        crimes = 1 + 6 * (area == 300) + 3 * (day == "Sunday") + (rent >= 500)
        rows.append(
            (crimes, str(area), day, rng.choice(MONTHS), str(rng.randrange(24)), rent)
        )
    df = frame(
        spark,
        rows,
        "crimes long, geo_id string, dow string, month string, hours string, median_rent double",
    )
    return df.selectExpr(
        "*", *(f"0D AS {name}" for name in MEASURES if name != "median_rent")
    )


@pytest.fixture(scope="module")
def model(planted) -> FactorModel:
    return FactorModel.fit(planted, seed=0)


@pytest.fixture(scope="module", params=["town", "odd_sources"])
def run(request, spark):
    source_dir = request.getfixturevalue(request.param)
    rows = expected(
        "SELECT * FROM hourly_homicides LEFT JOIN area_profiles USING (geo_id)",
        source_dir,
    )
    with results_of(JOBS, spark, source_dir) as futures:
        return rows, {
            job: future.result().to_pandas() for job, future in futures.items()
        }


def test_importances_rank_known_factors_in_order(model):
    importances = model.importances()
    assert sorted(importances, key=importances.get, reverse=True) == [
        "geo_id_300",
        "dow_Sunday",
        "median_rent",
    ]
    assert sum(importances.values()) == pytest.approx(1)


def test_partial_dependence_recovers_known_effects(model, planted):
    effects_df = partial_dependence(
        model, planted, ["geo_id_300", "dow_Sunday", "median_rent"], [5, 95]
    )
    assert collect_sorted_rows(
        effects_df.select("feature", "value", F.round("effect"))
    ) == [
        ("dow_Sunday", 0, 0),
        ("dow_Sunday", 1, 3),
        ("geo_id_300", 0, 0),
        ("geo_id_300", 1, 6),
        ("median_rent", 0, 0),
        ("median_rent", 900, 1),
    ]


def test_rare_predictive_block_group_outranks_more_frequent_ones(spark):
    train_df = spark.range(300 * 60 + 40).selectExpr(
        "1 + pmod(hash(id), 2) + IF(id >= 300 * 60, 10L, 0L) AS crimes",
        "string(id div 60) AS geo_id",
        "'Monday' AS dow",
        "'May' AS month",
        "string(id % 24) AS hours",
        *(f"double(id % 7) AS {name}" for name in MEASURES),
    )
    assert FactorModel.fit(train_df, 0).importances()["geo_id_300"] > 0.95


def test_tree_splits_match_exhaustive_search(any_spark, monkeypatch):
    monkeypatch.setattr("blotter.models.trees.DRAWS_CUMULATIVE", [-1.0])
    rng = np.random.default_rng(0)
    features = np.column_stack(
        [rng.integers(0, 8, (400, 2)), rng.integers(-1, 30, 400)]
    ).astype(float)
    labels = (
        rng.integers(0, 20, 400) + 3 * (features[:, 0] > 4) + 9 * (features[:, 2] == -1)
    )
    rows = list(zip(features.tolist(), labels.tolist(), range(400)))
    train_df = frame(any_spark, rows, "features array<double>, label long, lot long")
    forest = fit_forest(train_df, [range(7)] * 2, trees=1, max_depth=3, leaf_rows=2)

    def compute_tree_sse(mask: np.ndarray, depth: int) -> float:
        conditions = [
            features[:, measure] <= value for measure in (0, 1) for value in range(7)
        ]
        conditions += [features[:, 2] == value for value in range(30)]
        splits = [
            (mask & cond, mask & ~cond)
            for cond in conditions
            if 2 <= (mask & cond).sum() <= mask.sum() - 2
        ]
        if not (depth and splits):
            return labels[mask].var() * mask.sum()
        best_split = min(
            splits, key=lambda split: sum(compute_tree_sse(child, 0) for child in split)
        )
        return sum(compute_tree_sse(child, depth - 1) for child in best_split)

    assert labels.var() * 400 - forest.nodes.gain.sum() == pytest.approx(
        compute_tree_sse(np.ones(400, bool), 3)
    )


def test_model_is_independent_of_partitioning(planted):
    noisy = planted.withColumn(
        "crimes", expr("crimes + pmod(hash(geo_id, month, hours), 3)")
    )
    assert (
        FactorModel.fit(noisy.repartition(7), 0).importances()
        == FactorModel.fit(noisy.coalesce(1), 0).importances()
    )


def test_save_and_load_preserves_predictions_including_unseen_categories(
    spark, model, planted, tmp_path
):
    input_df = planted.union(
        planted.withColumns({"geo_id": lit("unseen"), "dow": lit(None)})
    )
    model.save(spark, str(tmp_path / "model"))
    predictions = collect_sorted_rows(
        FactorModel.load(spark, str(tmp_path / "model")).predict(input_df)
    )
    assert len(predictions) == 6_000 and predictions == collect_sorted_rows(
        model.predict(input_df)
    )


def test_importance_ranks_every_feature(run):
    rows, results = run
    ranked = results[factors.factor_importance].sort_values(
        ["importance", "feature"], ascending=[False, True]
    )
    indicators = {
        f"{column}_{value}"
        for column in ("geo_id", "dow", "month", "hours")
        for value in rows[column]
    }
    assert sorted(ranked.feature) == sorted(indicators.union(MEASURES))
    assert list(ranked.position) == list(range(1, len(ranked) + 1))
    assert ranked.importance.min() >= 0 and ranked.importance.sum() == pytest.approx(1)


def test_mae_is_computed_on_holdout_rows(run):
    rows, results = run
    result = results[factors.factor_holdout_error]
    holdout = result[result.held_out]
    train = result[~result.held_out]
    assert sorted(result[COUNT_COLUMNS].values.tolist()) == sorted(
        rows[COUNT_COLUMNS].values.tolist()
    )
    assert len(holdout) == math.ceil(len(rows) / 5) and train.predicted.isna().all()
    assert holdout.predicted.between(train.crimes.min(), train.crimes.max()).all()
    assert list(result.mae.unique()) == pytest.approx(
        [abs(holdout.crimes - holdout.predicted).mean()]
    )
    if len(rows) >= 1_000:
        assert holdout.predicted.nunique() > 1
        assert result.mae[0] <= 1.05 * abs(holdout.crimes - train.crimes.mean()).mean()


def test_saved_model_scores_rows_after_training_period(run):
    rows, results = run
    result = results[factors.saved_model_scoring]
    train = rows[rows.dates < "2019"]
    assert sorted(result[COUNT_COLUMNS].values.tolist()) == sorted(
        rows[rows.dates >= "2019"][COUNT_COLUMNS].values.tolist()
    )
    assert result.predicted.between(train.crimes.min(), train.crimes.max()).all()
    if len(train) >= 1_000:
        assert (
            abs(result.crimes - result.predicted).mean()
            <= 1.1 * abs(result.crimes - train.crimes.mean()).mean()
        )


def test_effects_cover_top_five_features(run):
    _, results = run
    columns = ["position", "feature", "importance"]
    reported = results[factors.factor_effects][columns].drop_duplicates()
    assert (
        sorted(reported.values.tolist())
        == sorted(results[factors.factor_importance][columns].values.tolist())[:5]
    )


def test_empty_input_yields_zero_importances_and_empty_results(spark, empty_sources):
    with results_of(JOBS, spark, empty_sources) as futures:
        importances, *other_tables = (future.result() for future in futures.values())
    assert importances["importance"].to_pylist() == [0] * len(MEASURES)
    assert [table.num_rows for table in other_tables] == [0, 0, 0]
