"""Multivariate Gaussians over text statistics, with moments as SQL aggregates and distances as SQL expressions."""

import numpy as np

from blotter.llm.text_statistics import DIMENSIONS

_ROWS, _COLUMNS = np.tril_indices(DIMENSIONS)

# SQL expressions whose averages determine the mean and covariance of the `vector` column.
MOMENTS = (
    *(f"vector[{axis}]" for axis in range(DIMENSIONS)),
    *(f"vector[{row}] * vector[{column}]" for row, column in zip(_ROWS, _COLUMNS)),
)


def mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stacked mean vectors and covariance matrices, one per row of averaged `MOMENTS`."""
    means = moments[:, :DIMENSIONS]
    second_moments = np.empty((len(moments), DIMENSIONS, DIMENSIONS))
    second_moments[:, _ROWS, _COLUMNS] = second_moments[:, _COLUMNS, _ROWS] = moments[
        :, DIMENSIONS:
    ]
    return means, second_moments - means[:, :, None] * means[:, None, :]


def factorise_covariances(covariances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each covariance matrix's inverse Cholesky factor (as a packed lower triangle) and log-determinant."""
    factors = np.linalg.cholesky(covariances)
    return np.linalg.inv(factors)[:, _ROWS, _COLUMNS], 2 * np.log(
        factors.diagonal(axis1=1, axis2=2)
    ).sum(axis=1)


def squared_mahalanobis_sql(vector: str, mean: str, whitening: str) -> str:
    """Build SQL for the squared Mahalanobis distance.

    All arguments are SQL array expressions. `whitening` is a packed lower triangle from `factorise_covariances`.
    """
    terms_by_axis = [[] for _ in range(DIMENSIONS)]
    for index, (row, column) in enumerate(zip(_ROWS, _COLUMNS)):
        terms_by_axis[row].append(
            f"{whitening}[{index}] * ({vector}[{column}] - {mean}[{column}])"
        )
    return " + ".join(f"pow({' + '.join(terms)}, 2)" for terms in terms_by_axis)


def array_literal(values: np.ndarray) -> str:
    return f"array({', '.join(f'{value!r}D' for value in values.tolist())})"
