"""Supervised quality scoring using regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a multivariate Gaussian over text statistics. Fitting takes one aggregation over all examples.
The two covariance matrices are factorised once, and the factors are embedded as literals in the scoring expression.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from blotter.llm.corpus import temp_column_name
from blotter.llm.gaussians import (
    MOMENTS,
    array_literal,
    factorise_covariances,
    mean_and_covariance,
    squared_mahalanobis_sql,
)
from blotter.llm.text_statistics import DIMENSIONS, statistic_vector, text_counts
from blotter.operators.joins import lookup_join
from blotter.scratch import materialize


@dataclass(frozen=True)
class DiscriminantModel:
    """Per-class parameters for labels 0 and 1: the mean, inverse Cholesky factor and log(prior * peak density)."""

    means: np.ndarray
    whitenings: np.ndarray
    log_peaks: np.ndarray

    def log_density(self, label: int, vector: str) -> str:
        """Build SQL for the joint log density of a label and a vector, up to a constant shared by both labels."""
        squared_distance = squared_mahalanobis_sql(
            vector,
            array_literal(self.means[label]),
            array_literal(self.whitenings[label]),
        )
        return f"({float(self.log_peaks[label])!r}D - ({squared_distance}) / 2)"


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add `statistics`, the feature vector used for scoring. Null text is treated as empty."""
    counts_column = temp_column_name()
    return (
        docs.withColumn(counts_column, text_counts())
        .withColumn("statistics", statistic_vector(col(counts_column)))
        .drop(counts_column)
    )


def fit_discriminant(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.05, shrinkage: float = 0.5
) -> DiscriminantModel:
    """Fit a model that predicts `quality` in `labels` from `statistics` in `docs`, joined on `doc_id`.

    Each class covariance is shrunk towards the pooled covariance by `pooling`, then towards the identity by `shrinkage`.
    Labels other than 0 and 1, null ids and ids with conflicting labels are ignored. If either class has no examples,
    every text gets the same score: the prior of label 1 with add-one smoothing.
    """
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    examples = lookup_join(
        docs.selectExpr("doc_id", "statistics AS vector"),
        materialize(doc_labels),
        ["doc_id"],
    )
    moments_agg = expr(f"array({', '.join(f'avg({term})' for term in MOMENTS)})")
    class_counts = np.zeros(2)
    moments = np.zeros((2, len(MOMENTS)))
    for label, count, class_moments in (
        examples.filter("label IN (0, 1)")
        .groupBy("label")
        .agg(F.count("*"), moments_agg)
        .collect()
    ):
        class_counts[int(label)], moments[int(label)] = count, class_moments

    priors = (class_counts + 1) / (class_counts.sum() + 2)
    means, covariances = mean_and_covariance(
        moments if class_counts.all() else np.zeros_like(moments)
    )
    pooled = (1 - pooling) * covariances + pooling * np.tensordot(
        priors, covariances, 1
    )
    whitenings, log_determinants = factorise_covariances(
        (1 - shrinkage) * pooled + shrinkage * np.eye(DIMENSIONS)
    )
    return DiscriminantModel(means, whitenings, np.log(priors) - log_determinants / 2)


def with_quality_score(docs: DataFrame, model: DiscriminantModel) -> DataFrame:
    """Add `score`, the probability of label 1 given `statistics`. It is never null, and identical texts score equally."""
    log_odds = (
        f"{model.log_density(1, 'statistics')} - {model.log_density(0, 'statistics')}"
    )
    return docs.withColumn("score", expr(f"1 / (1 + exp(-({log_odds})))"))
