"""Minimum covariance determinant (MCD) estimation for many groups at once.

Each estimate is fitted to the most tightly clustered fraction of a group's vectors, so outliers cannot distort it.
Fitting uses the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): compute each vector's distance
from the current estimate, then refit on the nearest vectors. Each step is one aggregation by group and distance
bucket. Map-side partial aggregation makes this tolerant of skewed groups.
"""

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, expr, lit, median, rint

from blotter.llm.batches import to_list_array, to_struct_array
from blotter.llm.gaussians import (
    MOMENTS,
    array_literal,
    factorise_covariances,
    mean_and_covariance,
    squared_mahalanobis_sql,
)
from blotter.llm.text_statistics import DIMENSIONS
from blotter.operators.joins import lookup_join
from blotter.scratch import materialize

_BANDS_PER_DOUBLING = 32
_LOG_DETERMINANT_TOLERANCE = 0.01
# An exact C-step never increases the determinant, but bucketing the distances could prevent convergence.
_MAX_ITERATIONS = 30

# Wilson-Hilferty: the cube root of (squared distance / dimensions) is approximately normal with these parameters.
_WILSON_HILFERTY_NORMAL = NormalDist(
    1 - 2 / (9 * DIMENSIONS), math.sqrt(2 / (9 * DIMENSIONS))
)


def chi_square_quantile(probability: float) -> float:
    """Approximate the squared Mahalanobis distance within which a Gaussian vector falls with the given probability."""
    return DIMENSIONS * _WILSON_HILFERTY_NORMAL.inv_cdf(probability) ** 3


def initial_median_estimates(points: DataFrame) -> DataFrame:
    """Initialise each `group`'s estimate from the coordinate-wise median of `vector`, with no prior."""
    # Rounding limits the exact median to a few thousand distinct values, regardless of group size.
    medians = array(
        *(median(rint(col("vector")[axis] * 16) / 16) for axis in range(DIMENSIONS))
    )
    [identity_whitening], _ = factorise_covariances(np.eye(DIMENSIONS)[None])
    zero_prior = array_literal(np.zeros(len(MOMENTS)))
    centres = points.groupBy("group").agg(medians.alias("mean"))
    return centres.selectExpr(
        "*",
        f"{array_literal(identity_whitening)} AS whitening",
        f"{zero_prior} AS prior",
    )


def run_concentration_steps(
    points: DataFrame,
    initial_estimates: DataFrame,
    coverage: float,
    prior_rows: float = 0,
) -> DataFrame:
    """Refine each `group`'s `mean` and `whitening` until all determinants converge or the iteration limit is reached.

    `prior` holds the moments of `prior_rows` pseudo-observations that count among each group's nearest vectors. Small
    groups therefore shrink towards the prior and can exclude more of their own vectors. The result includes `moments`.
    """
    estimates = materialize(
        initial_estimates.withColumn("log_determinant", lit(math.inf))
    )
    for _ in range(_MAX_ITERATIONS):
        moment_sums = _sum_nearest_moments(points, estimates, coverage, prior_rows)
        shrinkage_sql = f"zip_with(sums, prior, (own, assumed) -> (own + {prior_rows}D * assumed) / (taken + {prior_rows}D))"
        moments_df = moment_sums.join(estimates, "group").withColumn(
            "moments", expr(shrinkage_sql)
        )
        refitted_df = moments_df.select(
            "group",
            "prior",
            "moments",
            "log_determinant",
            _estimate_from_moments(coverage).alias("new"),
        )
        log_det_change = F.abs(col("new.log_determinant") - col("log_determinant"))
        estimates = materialize(
            refitted_df.select(
                "group", "prior", "moments", "new.*", log_det_change.alias("change")
            )
        )
        if estimates.filter(col("change") > _LOG_DETERMINANT_TOLERANCE).isEmpty():
            break
    return estimates.select("group", "mean", "whitening", "moments")


def _sum_nearest_moments(
    points: DataFrame, estimates: DataFrame, coverage: float, prior_rows: float
) -> DataFrame:
    """Return the count (`taken`) and moment `sums` of each group's nearest vectors, prorating the last bucket."""
    distance_sql = squared_mahalanobis_sql("vector", "mean", "whitening")
    buckets = (
        lookup_join(points, estimates.select("group", "mean", "whitening"), ["group"])
        .groupBy(
            "group",
            expr(f"floor(log2(1 + {distance_sql}) * {_BANDS_PER_DOUBLING}) AS band"),
        )
        .agg(
            expr("count(*) AS size"),
            expr(f"array({', '.join(f'sum({term})' for term in MOMENTS)}) AS sums"),
        )
    )
    target_count_sql = f"{coverage}D * (sum(size) OVER (PARTITION BY group) + {prior_rows}D) - {prior_rows}D"
    preceding_count_sql = "sum(size) OVER (PARTITION BY group ORDER BY band) - size"
    weighted_sums_sql = ", ".join(
        f"sum(share * sums[{index}])" for index in range(len(MOMENTS))
    )
    return (
        buckets.selectExpr(
            "*",
            f"greatest(0, least(1, ({target_count_sql} - ({preceding_count_sql})) / size)) AS share",
        )
        .groupBy("group")
        .agg(
            expr("sum(share * size) AS taken"),
            expr(f"array({weighted_sums_sql}) AS sums"),
        )
    )


def _estimate_from_moments(coverage: float) -> Column:
    """Compute the mean, whitening matrix and log determinant from the `moments` of the nearest vectors."""
    # Truncating a normal distribution reduces its variance by a known factor, so apply a consistency correction.
    half_quantile = chi_square_quantile(coverage) / 2
    shape = DIMENSIONS / 2
    consistency_factor = coverage / (
        coverage
        - half_quantile**shape * math.exp(-half_quantile) / math.gamma(shape + 1)
    )

    def fit_gaussians(moments: pa.Array) -> pa.Array:
        means, covariances = mean_and_covariance(
            moments.flatten().to_numpy().reshape(-1, len(MOMENTS))
        )
        # Regularise the covariance: most texts have no symbols or repeated lines, so it would otherwise be singular.
        whitenings, log_determinants = factorise_covariances(
            consistency_factor * covariances + np.eye(DIMENSIONS)
        )
        return to_struct_array(
            mean=_rows(means),
            whitening=_rows(whitenings),
            log_determinant=log_determinants,
        )

    return arrow_udf(
        fit_gaussians,
        "mean array<double>, whitening array<double>, log_determinant double",
    )("moments")


def _rows(matrix: np.ndarray) -> pa.Array:
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())
