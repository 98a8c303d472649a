"""Predict arrest probability from categorical features with multiplicative effects on the odds."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, struct

from blotter.operators.joins import lookup_join
from blotter.scratch import materialize


def predict_arrests(
    train_df: DataFrame, incidents: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Fit `arrest` on `train_df` and add its `probability` to `incidents` (null if there is no training data).

    The logistic model is fitted stagewise: each feature explains the residual of the previous ones, so list the most
    predictive first. Each feature's effects are stored in a DataFrame with one row per value, so any cardinality works.
    Null is treated as its own category, and unseen values have no effect.
    """
    counts = materialize(
        train_df.groupBy(*features).agg(
            count("*").alias("cases"), count_if("arrest").alias("arrests")
        )
    )
    [base_rate] = counts.selectExpr("sum(arrests) / sum(cases)").first()
    stages: list[tuple[str, DataFrame]] = []

    def score(rows: DataFrame) -> DataFrame:
        return reduce(
            _apply_effect,
            stages,
            rows.withColumn("probability", lit(base_rate).cast("double")),
        )

    for feature in features:
        if (effects := _fit_feature_effects(score(counts), feature)) is not None:
            stages.append((feature, effects))
    return score(incidents).select(*incidents.columns, "probability")


def _fit_feature_effects(counts: DataFrame, feature: str) -> DataFrame | None:
    """Return the odds multiplier `_factor` per feature `_value`, or None if differences are within sampling noise."""
    # Sum as decimals because, unlike doubles, the result does not depend on row order.
    expected = expr(
        "double(sum(cast(cases * probability AS decimal(28, 9)))) AS expected"
    )
    totals = (F.sum(name).alias(name) for name in ("cases", "arrests"))
    value_stats = materialize(
        counts.groupBy(struct(feature).alias("_value")).agg(*totals, expected)
    )

    # A method-of-moments estimate of the true log-odds variance across values sets the shrinkage for rare values.
    variance = "expected * (cases - expected) / cases"
    terms = (
        f"pow(arrests - expected, 2) / cases - {variance} / cases",
        f"pow({variance}, 2) / cases",
    )
    excess, scale = value_stats.selectExpr(
        *(f"double(sum(cast({term} AS decimal(28, 9))))" for term in terms)
    ).first()
    if not scale or excess <= 0:
        return None
    prior = f"{2 * scale / excess}D"
    odds_ratio = f"(arrests + {prior}) / (expected + {prior}) * (cases - expected + {prior}) / (cases - arrests + {prior})"
    return value_stats.selectExpr("_value", f"{odds_ratio} AS _factor")


def _apply_effect(rows: DataFrame, stage: tuple[str, DataFrame]) -> DataFrame:
    feature, effects = stage
    scaled = col("probability") * coalesce("_factor", lit(1))
    joined = lookup_join(
        rows.withColumn("_value", struct(feature)),
        effects,
        ["_value"],
        "left",
        costly_facts=True,
    )
    return joined.withColumn(
        "probability", scaled / (scaled + (1 - col("probability")))
    ).drop("_value", "_factor")
