"""Census measures per block group. The source may contain duplicate block groups, possibly with conflicting values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from blotter.functions.numbers import finite_or_null, finite_sql
from blotter.sources.schemas import MEASURES


def deduplicate_measures(
    profiles_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return one row per `geo_id` with the maximum finite value of each measure, so joins on it do not fan out."""
    return profiles_df.groupBy("geo_id").agg(
        *(expr(f"max({finite_sql(name)}) AS {name}") for name in measures)
    )


def unpivot_measures(profiles_df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot to one row per input row and `measure`, replacing any non-finite `value` with null."""
    return profiles_df.unpivot(
        list(id_cols), list(MEASURES), "measure", "value"
    ).withColumn("value", finite_or_null("value"))


def measure_names(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row per `measure` name."""
    return spark.range(1, numPartitions=1).selectExpr(
        f"explode(array{MEASURES}) AS measure"
    )


def add_missing_measures(stats_df: DataFrame) -> DataFrame:
    """Add a row of nulls for each missing measure. The input must have at most one row per `measure`."""
    return measure_names(stats_df.sparkSession).join(stats_df, "measure", "left")
