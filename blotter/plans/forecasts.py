"""Seasonal forecasts of monthly counts. Month is the only feature, so predictions are the same for any year."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from blotter.functions.localtime import MONTHS, month_name_from_number
from blotter.functions.numbers import mean_absolute_error
from blotter.models.seasonal import (
    DASHBOARD_FOREST_CONFIG,
    SeasonalForestConfig,
    explode_months,
    predict_months,
)
from blotter.plans.counts import monthly_counts
from blotter.plans.districts import district_series
from blotter.scratch import materialize
from blotter.sources.tables import read_incidents
from blotter.study import HOMICIDES, Study

_TUNED_PARAMS = ["trees", "max_depth", "max_features"]


def build_month_spine(spark: SparkSession, year: int) -> DataFrame:
    """Return one row per month of the year, with `month`, `available_months` and `year` (as a string)."""
    months = spark.range(1, numPartitions=1).select(explode_months().alias("month"))
    return months.withColumns(
        {
            "available_months": month_name_from_number(col("month")),
            "year": lit(str(year)),
        }
    )


def forecast_year(
    counts: DataFrame,
    year: int,
    seed: int,
    forest: SeasonalForestConfig = DASHBOARD_FOREST_CONFIG,
) -> DataFrame:
    """Forecast `crimes` for each month of `year` from monthly counts. Predictions are null if there is no history."""
    predictions = predict_months(_prepare_history(counts), [], seed, [forest])
    forecast = build_month_spine(counts.sparkSession, year).join(
        predictions, "month", "left"
    )
    return forecast.selectExpr("predicted AS crimes", "available_months", "year")


def district_forecasts(
    spark: SparkSession,
    source_dir: str,
    study: Study = HOMICIDES,
    forest: SeasonalForestConfig = DASHBOARD_FOREST_CONFIG,
) -> DataFrame:
    """Forecast twelve months per district, training a separate forest on each district's complete years.

    Staffing is planned per district, and seasonality varies between them. Months without offences are zero-filled.

    Returns `district`, `available_months`, the report `year` as a string, the month's `history_mean` and the
    predicted `crimes`.
    """
    history = district_series(
        read_incidents(spark, source_dir), date(study.as_of.year - 1, 12, 1), study
    ).selectExpr(
        "district",
        "int(month_index div 12) AS year",
        "month_index % 12 + 1 AS month",
        "crimes",
    )
    monthly_means = history.groupBy("district", "month").agg(
        avg("crimes").alias("history_mean")
    )
    predictions = predict_months(history, ["district"], study.seed, [forest])
    return monthly_means.join(predictions, ["district", "month"]).select(
        "district",
        month_name_from_number(col("month")).alias("available_months"),
        lit(str(study.as_of.year)).alias("year"),
        "history_mean",
        col("predicted").alias("crimes"),
    )


def forecast_backtest(
    spark: SparkSession,
    source_dir: str,
    study: Study = HOMICIDES,
    forest: SeasonalForestConfig = DASHBOARD_FOREST_CONFIG,
) -> DataFrame:
    """Backtest the forecast for each month of the rate years against actual counts and a historical mean baseline.

    The forecast and the baseline use only years before the test year, which prevents data leakage.

    Returns `year`, `available_months`, `actual`, `baseline` and `predicted`. The last two are null if there are no
    prior years.
    """
    history = materialize(_prepare_history(monthly_counts(spark, source_dir, study)))
    test_year = explode(lit(list(study.rate_years))).alias("tested")
    history_by_test_year = history.select("*", test_year)
    training_crimes = when(col("year") < col("tested"), col("crimes"))
    monthly_stats = history_by_test_year.groupBy("tested", "month").agg(
        F.sum(training_crimes).alias("total"),
        count(training_crimes).alias("rows"),
        F.sum(when(col("year") == col("tested"), col("crimes"))).alias("actual"),
    )
    predictions = predict_months(
        history_by_test_year.filter("year < tested"), ["tested"], study.seed, [forest]
    )
    test_year_window = Window.partitionBy("tested")
    overall_mean = try_divide(
        F.sum("total").over(test_year_window), F.sum("rows").over(test_year_window)
    )
    return (
        spark.range(1, numPartitions=1)
        .select(test_year)
        .withColumn("month", explode_months())
        .join(monthly_stats, ["tested", "month"], "left")
        .join(predictions, ["tested", "month"], "left")
        .select(
            col("tested").alias("year"),
            month_name_from_number(col("month")).alias("available_months"),
            coalesce("actual", lit(0)).alias("actual"),
            coalesce(try_divide("total", "rows"), overall_mean).alias("baseline"),
            "predicted",
        )
    )


def forecast_tuning(
    spark: SparkSession,
    source_dir: str,
    study: Study = HOMICIDES,
    num_folds: int = 5,
    trees: Sequence[int] = (20, 50),
    max_depth: Sequence[int] = (3, 10),
    max_features: Sequence[int] = (4, 8, 12),
) -> DataFrame:
    """Run a cross-validated grid search over the forest hyperparameters, comparing against a mean baseline.

    Use it to check whether the forecast's hyperparameters still suit the data. Folds are grouped by year, and the
    forests for all folds are trained in one job.

    Returns `trees`, `max_depth`, `max_features`, `mae`, `baseline_mae` and `is_best`, which flags the lowest error.
    Ties go to the smallest forest.
    """
    forest_configs = [
        SeasonalForestConfig(*params)
        for params in product(trees, max_depth, max_features)
    ]
    history = materialize(_prepare_history(monthly_counts(spark, source_dir, study)))
    validation_fold = pmod("year", lit(num_folds))
    training = history.withColumn("fold", explode(lit(list(range(num_folds))))).filter(
        col("fold") != validation_fold
    )
    errors = (
        history.withColumn("fold", validation_fold)
        .join(training.groupBy("fold").agg(avg("crimes").alias("baseline")), "fold")
        .join(
            predict_months(training, ["fold"], study.seed, forest_configs),
            ["fold", "month"],
        )
        .groupBy(*_TUNED_PARAMS)
        .agg(
            mean_absolute_error("crimes", "predicted").alias("mae"),
            mean_absolute_error("crimes", "baseline").alias("baseline_mae"),
        )
    )
    param_grid = spark.range(1, numPartitions=1)
    for name, values in zip(_TUNED_PARAMS, (trees, max_depth, max_features)):
        param_grid = param_grid.withColumn(name, explode(lit(list(values))))
    sorted_results = sort_array(
        collect_list(struct("mae", *_TUNED_PARAMS, "baseline_mae"))
    )
    return (
        param_grid.join(errors, _TUNED_PARAMS, "left")
        .agg(sorted_results.alias("best_first"))
        .select(posexplode("best_first").alias("rank", "result"))
        .select("result.*", (col("rank") == 0).alias("is_best"))
        .select(*_TUNED_PARAMS, "mae", "baseline_mae", "is_best")
    )


def _prepare_history(counts: DataFrame) -> DataFrame:
    """Drop monthly counts with a null month or year, and convert month names to numbers."""
    month = (
        array_position(lit(list(MONTHS)), col("available_months"))
        .cast("int")
        .alias("month")
    )
    return counts.filter("available_months IS NOT NULL AND year IS NOT NULL").select(
        "year", month, "crimes"
    )
