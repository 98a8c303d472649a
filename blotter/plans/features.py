"""Feature engineering: census joins, one-hot encoding and the train/test split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, hour, lit

from blotter.functions.localtime import month_name, weekday_name
from blotter.models.factors import CALENDAR_LEVELS, CATEGORIES
from blotter.operators.encoding import (
    category_counts,
    feature_name,
    one_hot_encode,
    slot_layout,
    with_indicator_indices,
)
from blotter.operators.joins import many_to_many_left_join
from blotter.operators.ordering import with_position
from blotter.operators.sampling import mark_holdout
from blotter.plans.counts import area_hour_counts, monthly_counts
from blotter.scratch import materialize
from blotter.sinks.table import TableFolder
from blotter.sources.schemas import MEASURES
from blotter.sources.tables import read_area_profiles, read_incidents
from blotter.study import HOMICIDES, Study

# Measures that are often null in the census data.
ZERO_FILL_COLUMNS = ("median_age", "median_rent", "income_per_capita")
INCIDENT_CATEGORIES = (
    "block",
    "iucr",
    "primary_type",
    "description",
    "location_description",
    "fbi_code",
)


def model_input(
    spark: SparkSession,
    source_dir: str,
    study: Study = HOMICIDES,
    zero_fill_columns: Sequence[str] = ZERO_FILL_COLUMNS,
) -> DataFrame:
    """Left join hourly counts to profiles on `geo_id` (many-to-many), filling nulls in `zero_fill_columns` with 0.

    Intended for export to external modelling tools. Other nulls and duplicate rows are preserved.

    Returns `crimes`, the categorical columns `geo_id`, `dow`, `month` and `hours`, and the 41 measures.
    """
    counts = area_hour_counts(spark, source_dir, study)
    profiles = read_area_profiles(spark, source_dir)
    joined = many_to_many_left_join(counts, profiles, ["geo_id"])
    filled = joined.withColumns(
        {name: coalesce(name, lit(0.0)) for name in zero_fill_columns}
    )
    return filled.selectExpr("crimes", *CATEGORIES, *MEASURES)


def encode_calendar_wide(
    spark: SparkSession, source_dir: str, study: Study = HOMICIDES
) -> DataFrame:
    """One-hot encode each offence's local weekday, month and hour as 43 indicator columns.

    The schema is fixed regardless of the data, so outputs from different runs are compatible.

    Returns one row per `unique_key`, with columns `dow_friday` to `hours_9` in lexicographic order. All indicators
    are 0 if the date is null.
    """
    calendar = (
        read_incidents(spark, source_dir)
        .filter(study.is_offence())
        .select("unique_key", study.local_time().alias("local_ts"))
        .distinct()
        .select(
            "unique_key",
            weekday_name("local_ts").alias("dow"),
            month_name("local_ts").alias("month"),
            hour("local_ts").cast("string").alias("hours"),
        )
    )
    encoded = one_hot_encode(calendar, CALENDAR_LEVELS)
    return encoded.toDF(*(name.lower() for name in encoded.columns))


def encode_monthly_history(
    spark: SparkSession, source_dir: str, study: Study = HOMICIDES
) -> DataFrame:
    """One-hot encode the months present in the monthly counts, for fitting other seasonal models.

    Returns `crimes`, `year` and `available_months_April` to `available_months_September` in lexicographic order.
    """
    return one_hot_encode(materialize(monthly_counts(spark, source_dir, study)))


def encode_model_input(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    study: Study = HOMICIDES,
) -> DataFrame:
    """Sparse-encode the four categorical columns of the hourly counts and write the index mapping to `slot_layout`.

    Block group cardinality is too high for one column per value, so each row stores only the indices of its active
    indicators.

    Returns `geo_id`, `dates`, `hours`, `crimes`, `slots` (the indices, ascending) and the layout's `width`.
    """
    counts = materialize(area_hour_counts(spark, source_dir, study))
    layout = TableFolder(spark, target_dir).table("slot_layout")
    layout.replace(slot_layout(counts, CATEGORIES))
    return with_indicator_indices(counts, layout.read(), CATEGORIES).select(
        "geo_id", "dates", "hours", "crimes", "slots", "width"
    )


def category_dictionary(
    spark: SparkSession, source_dir: str, columns: Sequence[str] = INCIDENT_CATEGORIES
) -> DataFrame:
    """Build the one-hot vocabulary of the incidents' categorical columns, with each value's index and frequency.

    Use it before encoding to check cardinality and identify values that are too rare to train on.

    Returns `column_name`, `value`, `feature` (the indicator name), the 0-based `position` within the column, and
    `row_count`. Values are matched exactly, and nulls are excluded.
    """
    counts = category_counts(read_incidents(spark, source_dir), columns)
    indexed = with_position(counts, ["value"], within="column_name")
    return indexed.select(
        "column_name", "value", feature_name(), "position", "row_count"
    )


def train_test_split(
    spark: SparkSession, source_dir: str, study: Study = HOMICIDES
) -> DataFrame:
    """Randomly label exactly 20% of the hourly counts as `test` and the rest as `train`.

    The split is deterministic for a given dataset and seed, so models from different runs are evaluated on the same
    rows.

    Returns `geo_id`, `dates`, `hours`, `crimes` and `split`.
    """
    counts = area_hour_counts(spark, source_dir, study).select(
        "geo_id", "dates", "hours", "crimes"
    )
    return mark_holdout(counts, study.seed).selectExpr(
        *counts.columns, "IF(held_out, 'test', 'train') AS split"
    )
