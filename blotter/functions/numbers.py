"""Numeric expressions that handle nulls, NaN, infinities and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    expr,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

RESIDENTS_PER_RATE = 100_000


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return expr(finite_sql(column))


def finite_sql(column: str) -> str:
    """Return `finite_or_null` as a SQL string, which needs far fewer JVM calls across dozens of columns."""
    return f"CASE WHEN abs(`{column}`) < double('Infinity') THEN `{column}` END"


def annual_rate(count: Column, population: Column, years: int) -> Column:
    """Return events per 100,000 residents per year, or null if the population is not positive."""
    return when(population > 0, count / years / population * RESIDENTS_PER_RATE)


def deterministic_mean(value: Column) -> Column:
    """Aggregate the mean using decimals rather than doubles, so that the result does not depend on row order."""
    return avg(value.cast("decimal(28, 12)")).cast("double")


def mean_absolute_error(actual_col: str, predicted_col: str) -> Column:
    return deterministic_mean(F.abs(col(actual_col) - col(predicted_col)))


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def uniform(*seeds: Column | str) -> Column:
    """Hash `seeds` to a uniform value in [0, 1). The result is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(2**53)
