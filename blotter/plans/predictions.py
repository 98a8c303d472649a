"""Model training and scoring jobs for block groups and individual incidents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, floor, hour

from blotter.functions.localtime import local_midnight
from blotter.models.arrests import predict_arrests
from blotter.models.risk import LAGS, predict_risk
from blotter.models.segments import assign_segments
from blotter.operators.census import deduplicate_measures
from blotter.operators.shape_index import ShapeIndex
from blotter.plans.areas import count_by_area_year
from blotter.scratch import materialize
from blotter.sources.tables import (
    read_area_profiles,
    read_block_groups,
    read_incidents,
    read_sources,
)
from blotter.study import HOMICIDES, Study

SEGMENT_MEASURES = ("median_age", "income_per_capita", "median_rent", "total_pop")
ARREST_FEATURES = (
    "primary_type",
    "location_description",
    "domestic",
    "district",
    "quarter_of_day",
)


def area_risk_scores(
    spark: SparkSession,
    source_dir: str,
    study: Study = HOMICIDES,
    training_years: int = 5,
) -> DataFrame:
    """Predict each block group's offence count for the last rate year and compare it with the actual count.

    The model is trained on the preceding `training_years`, using three lagged yearly counts and census measures as
    features. The target year is held out from training.

    Returns `geo_id`, the `previous` year's count, the `actual` count and `predicted`, which is never negative.
    """
    sources = read_sources(spark, source_dir)
    target_year = study.rate_years[-1]
    years = range(target_year - training_years - len(LAGS), target_year + 1)
    offences = sources.incidents.filter(study.offences_in(years))
    counts = count_by_area_year(
        offences, ShapeIndex.of_block_groups(sources.block_groups), study
    )
    yearly_sums = (
        expr(f"sum(IF(local_year = {year}, crimes, 0)) AS in_{year}") for year in years
    )
    area_features = materialize(
        sources.block_groups.select("geo_id")
        .join(counts.groupBy("geo_id").agg(*yearly_sums), "geo_id", "left")
        .join(deduplicate_measures(sources.area_profiles), "geo_id", "left")
        .fillna(0)
    )

    def build_examples(label_years: range) -> DataFrame:
        columns = ", ".join(
            f"in_{year - lag}" for year in label_years for lag in range(len(LAGS) + 1)
        )
        return area_features.selectExpr(
            "*", f"stack({len(label_years)}, {columns}) AS (crimes, {', '.join(LAGS)})"
        )

    predictions = predict_risk(
        build_examples(range(target_year - training_years, target_year)),
        build_examples(range(target_year, target_year + 1)),
    )
    return predictions.selectExpr(
        "geo_id", f"{LAGS[0]} AS previous", "crimes AS actual", "predicted"
    )


def area_segments(
    spark: SparkSession, source_dir: str, study: Study = HOMICIDES, segments: int = 6
) -> DataFrame:
    """Cluster block groups by age, income, rent and population, excluding those with a missing feature.

    This lets the dashboard compare a block group with similar ones instead of with the whole city.

    Returns `geo_id` and `segment`, a zero-based, unordered cluster label.
    """
    features = deduplicate_measures(
        read_area_profiles(spark, source_dir), SEGMENT_MEASURES
    ).dropna()
    areas = features.join(read_block_groups(spark, source_dir), "geo_id", "left_semi")
    return assign_segments(areas, SEGMENT_MEASURES, segments, study.seed)


def arrest_model(
    spark: SparkSession,
    source_dir: str,
    study: Study = HOMICIDES,
    first_year: int = 2018,
) -> DataFrame:
    """Predict the arrest probability of each incident from `first_year` onwards, training on earlier incidents.

    Features are the offence type, location type, domestic flag, district and time of day. The predictions provide a
    baseline for comparing arrest rates where the mix of offences differs.

    Returns `unique_key`, the actual `arrest` and its `probability`, for incidents with a non-null date and outcome.
    """
    incidents = (
        read_incidents(spark, source_dir)
        .filter("date IS NOT NULL AND arrest IS NOT NULL")
        .withColumn("quarter_of_day", floor(hour(study.local_time()) / 6))
        .select("unique_key", "date", "arrest", *ARREST_FEATURES)
        .distinct()
    )
    is_training = col("date") < local_midnight(date(first_year, 1, 1), study.zone)
    predictions = predict_arrests(
        incidents.filter(is_training), incidents.filter(~is_training), ARREST_FEATURES
    )
    return predictions.select("unique_key", "arrest", "probability")
