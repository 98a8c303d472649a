"""Tests for the seasonal random forest and the forecasting jobs that use it."""

import random
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import expr
from blotter.models.seasonal import SeasonalForestConfig, predict_months
from blotter.plans import forecasts
from tests.support.compare import expected, collect_sorted_rows
from tests.support.tables import frame, homicide, write_sources

HISTORY_SCHEMA = "year int, month int, crimes long"


def make_seasonal_history(years: int = 19) -> list[tuple]:
    rng = random.Random(6)
    return [
        (year, month, 20 + month**2 + rng.randrange(10))
        for year in range(years)
        for month in range(1, 13)
    ]


def collect_predictions(
    spark, history: list[tuple], config: SeasonalForestConfig = SeasonalForestConfig()
) -> list[float]:
    predictions_df = predict_months(
        frame(spark, history, HISTORY_SCHEMA), [], 0, [config]
    )
    return [
        value
        for _, value in collect_sorted_rows(predictions_df.select("month", "predicted"))
    ]


@pytest.fixture(scope="module")
def town_history(town) -> pd.DataFrame:
    return expected("SELECT * FROM monthly_homicides", town).dropna()


@pytest.mark.parametrize(("depth", "features"), [(10, 8), (2, 12)])
def test_forest_predictions_match_mllib(spark, depth, features):
    one_hot_month = array_to_vector(
        expr("transform(sequence(1, 12), one -> double(one = month))")
    )
    history_df = frame(spark, make_seasonal_history(), HISTORY_SCHEMA).withColumn(
        "features", one_hot_month
    )
    regressor = RandomForestRegressor(
        labelCol="crimes",
        numTrees=300,
        maxDepth=depth,
        featureSubsetStrategy=str(features),
        seed=0,
    )
    mllib_rows = collect_sorted_rows(
        regressor.fit(history_df)
        .transform(history_df)
        .select("month", "prediction")
        .distinct()
    )
    actual = collect_predictions(
        spark,
        make_seasonal_history(),
        SeasonalForestConfig(300, depth, features, min_rows_to_split=2),
    )
    assert actual == pytest.approx([value for _, value in mllib_rows], abs=2)


def test_nodes_below_min_rows_are_not_split(spark):
    assert len(set(collect_predictions(spark, make_seasonal_history(years=3)))) == 1
    assert len(set(collect_predictions(spark, make_seasonal_history(years=19)))) > 8


@pytest.mark.parametrize("rows", [100, 103, 120])
@pytest.mark.parametrize(
    "season", [lambda month: month**2, lambda month: 60 - 10 * abs(month - 7)]
)
def test_short_history_predictions_approximate_monthly_means(spark, rows, season):
    history = pd.DataFrame(
        [
            (year, month, season(month) + year % 3)
            for year, month, _ in make_seasonal_history()[:rows]
        ]
    )
    errors = (
        collect_predictions(spark, history.values.tolist())
        - history.groupby(1)[2].mean()
    )
    assert np.sqrt((errors**2).mean()) <= history[2].std(ddof=0) / 4


def test_forecasts_months_missing_from_history(spark):
    history = [row for row in make_seasonal_history() if row[1] != 6]
    counts = [crimes for *_, crimes in history]
    predictions = collect_predictions(spark, history)
    assert len(predictions) == 12 and min(counts) <= predictions[5] <= max(counts)
    assert collect_predictions(spark, [(2001, 1, 7)]) == [7] * 12


def test_series_are_forecast_independently(any_spark):
    rows = [("a", *row) for row in make_seasonal_history()] + [
        ("b", year, month, 1_000) for year, month, _ in make_seasonal_history()
    ]
    result_df = predict_months(
        frame(any_spark, rows, f"name string, {HISTORY_SCHEMA}").repartition(5),
        ["name"],
        0,
    )
    predictions_a = [
        value
        for _, value in collect_sorted_rows(
            result_df.where("name = 'a'").select("month", "predicted")
        )
    ]
    assert predictions_a == collect_predictions(any_spark, make_seasonal_history())


def test_district_forecasts_fit_per_district_history(spark, city):
    counts = expected(
        """SELECT district, monthname(local_ts) AS month, count(*) AS crimes FROM homicide_rows
           WHERE district IS NOT NULL AND year(local_ts) BETWEEN 2001 AND 2019
           GROUP BY district, month, year(local_ts)""",
        city,
    )
    result = forecasts.district_forecasts(spark, city).toPandas()
    assert len(result) == 12 * counts.district.nunique()
    for district, history in counts.groupby("district"):
        district_forecast = result[result.district == district]
        series = np.pad(history.crimes.values, (0, 19 * 12 - len(history)))
        totals = (
            history.groupby("month")
            .crimes.sum()
            .reindex(district_forecast.available_months, fill_value=0)
        )
        assert district_forecast.history_mean.values == pytest.approx(
            totals.values / 19
        )
        assert district_forecast.crimes.between(series.min(), series.max()).all()
        assert (
            np.sqrt(
                (
                    (district_forecast.crimes - district_forecast.history_mean) ** 2
                ).mean()
            )
            <= series.std() / 4
        )


def test_backtest_mae_is_comparable_to_monthly_mean_baseline(spark, town, town_history):
    result = forecasts.forecast_backtest(spark, town).toPandas()
    assert len(result) == 60
    for row in result.itertuples():
        month_history = town_history[
            town_history.available_months == row.available_months
        ]
        assert row.actual == month_history.crimes[month_history.year == row.year].sum()
        assert row.baseline == pytest.approx(
            month_history.crimes[month_history.year < row.year].mean()
        )
    assert (
        abs(result.predicted - result.actual).mean()
        <= 1.15 * abs(result.baseline - result.actual).mean()
    )


def test_backtest_trains_only_on_prior_years(spark, tmp_path):
    incidents = [
        homicide(1, "2016-05-10"),
        *(homicide(key, "2019-05-10") for key in range(2, 50)),
    ]
    result_df = forecasts.forecast_backtest(
        spark, write_sources(tmp_path, incidents=incidents)
    )
    assert collect_sorted_rows(
        result_df.select("year", "baseline", "predicted").distinct()
    ) == [
        *((year, None, None) for year in (2015, 2016)),
        *((year, 1.0, 1.0) for year in (2017, 2018, 2019)),
    ]


def test_tuning_flags_hyperparameters_with_lowest_mae(spark, town, town_history):
    result = forecasts.forecast_tuning(spark, town).toPandas()
    result = result.sort_values(["mae", "trees", "max_depth", "max_features"])
    folds = town_history.year % 5
    training_means = folds.map(lambda fold: town_history.crimes[folds != fold].mean())
    assert list(result.is_best) == [True] + [False] * 11
    assert list(result.baseline_mae) == pytest.approx(
        [abs(town_history.crimes - training_means).mean()] * 12
    )
    assert result.mae.iloc[0] <= 1.1 * result.baseline_mae.iloc[0]
