"""Partial dependence of a model's predictions on individual features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, expr, first, inline, lit, struct

from blotter.functions.numbers import deterministic_mean
from blotter.models.factors import CATEGORIES, FactorModel
from blotter.operators.ordering import exact_quantiles
from blotter.operators.sizing import ensure_parallelism
from blotter.sources.schemas import MEASURES


def partial_dependence(
    model: FactorModel,
    df: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Return the mean `predicted` and its `effect` per `feature` and `value`, over the materialized `df`.

    The whole grid is scored in one pass: rows are replicated within each task, and only partial sums are shuffled.
    """
    measures = [feature for feature in features if feature in MEASURES]
    grid = [
        (feature, value)
        for feature in features
        if feature not in MEASURES
        for value in (0.0, 1.0)
    ]
    quantiles = (
        exact_quantiles(df, measures, [percentile / 100 for percentile in percentiles])
        if measures
        else {}
    )
    grid += [
        (measure, value) for measure, values in quantiles.items() for value in values
    ]
    grid_array = array(*(struct(lit(feature), lit(value)) for feature, value in grid))
    expanded = (
        ensure_parallelism(df)
        .select(
            "*",
            inline(grid_array.cast("array<struct<feature: string, value: double>>")),
        )
        .withColumns(
            {name: expr(f"IF(feature = '{name}', value, {name})") for name in measures}
        )
        .withColumns({name: _with_indicator_set(name) for name in CATEGORIES})
    )
    mean = deterministic_mean(col("predicted"))
    baseline = first("predicted").over(Window.partitionBy("feature").orderBy("value"))
    curves = (
        model.predict(expanded).groupBy("feature", "value").agg(mean.alias("predicted"))
    )
    return curves.withColumn("effect", col("predicted") - baseline)


def _with_indicator_set(column: str) -> Column:
    """Apply an indicator to a categorical column: 1 assigns the category, and 0 nulls it in rows that had it."""
    return expr(f"""CASE
            WHEN value = 1 AND startswith(feature, '{column}_') THEN substring(feature, {len(column) + 2})
            WHEN feature != '{column}_' || {column} THEN {column}
        END""")
