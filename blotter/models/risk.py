"""Predict a block group's annual crime count from lagged counts and census measures."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from blotter.sources.schemas import MEASURES

LAGS = ("one_year_before", "two_years_before", "three_years_before")

# The measures are nearly collinear, so a small ridge penalty keeps the normal equations solvable.
_RIDGE_PENALTY = 1e-3
# Round predictions because nondeterministic summation order affects the last digits of the coefficients.
_DECIMALS = 6


def predict_risk(train_df: DataFrame, areas: DataFrame) -> DataFrame:
    """Fit `crimes` on `train_df` and return `areas` with a non-negative `predicted` column in place of the measures.

    Both inputs need the `LAGS` columns and finite measures. A linear model trains in a single pass
    and, unlike a tree, can extrapolate to a block group with far higher counts than the others.
    """
    if train_df.filter("crimes > 0").isEmpty():
        return areas.drop(*MEASURES).withColumn("predicted", lit(0.0))
    regression = LinearRegression(
        labelCol="crimes", solver="normal", regParam=_RIDGE_PENALTY
    )
    scored = regression.fit(_with_features(train_df)).transform(_with_features(areas))
    predicted = greatest(F.round("prediction", _DECIMALS), lit(0.0))
    return scored.withColumn("predicted", predicted).drop("features", "prediction")


def _with_features(df: DataFrame) -> DataFrame:
    """Assemble the `features` vector, log-transforming the measures so that an outlier cannot dominate the fit."""
    other_columns = [name for name in df.columns if name not in MEASURES]
    log_scaled = df.selectExpr(
        *other_columns,
        *(f"sign({name}) * log1p(abs({name})) AS {name}" for name in MEASURES),
    )
    assembler = VectorAssembler(inputCols=[*LAGS, *MEASURES], outputCol="features")
    return assembler.transform(log_scaled).select(*other_columns, "features")
