"""Random forest analysis of hourly counts: holdout error, feature importance and partial dependence."""

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    desc,
    element_at,
    from_json,
    lit,
    try_element_at,
    when,
    year,
)

from blotter.functions.numbers import finite_sql, mean_absolute_error
from blotter.models.effects import partial_dependence
from blotter.models.factors import (
    CATEGORIES,
    DEFAULT_FACTOR_FOREST_CONFIG,
    FactorForestConfig,
    FactorModel,
)
from blotter.operators.census import measure_names
from blotter.operators.encoding import category_counts, feature_name
from blotter.operators.joins import many_to_many_left_join
from blotter.operators.ordering import with_position
from blotter.operators.sampling import mark_holdout
from blotter.plans.counts import area_hour_counts
from blotter.scratch import materialize
from blotter.sinks.table import TableFolder
from blotter.sources.schemas import MEASURES
from blotter.sources.tables import read_area_profiles
from blotter.study import HOMICIDES, Study

logger = logging.getLogger(__name__)

EFFECT_PERCENTS = (10, 30, 50, 70, 90)
_COUNT_COLUMNS = ("geo_id", "dates", "hours", "crimes")


@dataclass(frozen=True)
class FactorAnalysis:
    """A model trained on 80% of the materialized `rows`, with its mean absolute error on the `held_out` rows."""

    rows: DataFrame
    model: FactorModel
    mae: float | None

    @classmethod
    def of(
        cls,
        hourly_counts: DataFrame,
        profiles: DataFrame,
        seed: int,
        forest: FactorForestConfig,
    ) -> "FactorAnalysis":
        rows = mark_holdout(with_measures(hourly_counts, profiles), seed)
        model = FactorModel.fit(rows.filter("NOT held_out"), seed, forest)
        mae = (
            model.predict(rows.filter("held_out"))
            .agg(mean_absolute_error("crimes", "predicted"))
            .first()[0]
        )
        logger.info("mean absolute error on the held-out rows: %s", mae)
        return cls(rows, model, mae)

    def importances(self) -> DataFrame:
        """Return every measure and category value as a `feature`, with its `importance` and rank (`position`)."""
        indicators = category_counts(self.rows, CATEGORIES).select(feature_name())
        features = indicators.union(measure_names(self.rows.sparkSession))
        importance_map = from_json(
            lit(json.dumps(self.model.importances())), "map<string, double>"
        )
        importance = coalesce(try_element_at(importance_map, col("feature")), lit(0.0))
        ranked = with_position(
            features.withColumn("importance", importance),
            [desc("importance"), "feature"],
        )
        return ranked.selectExpr(
            "feature", "importance", "int(position + 1) AS position"
        )


def factor_importance(
    spark: SparkSession,
    source_dir: str,
    study: Study = HOMICIDES,
    forest: FactorForestConfig = DEFAULT_FACTOR_FOREST_CONFIG,
) -> DataFrame:
    """Rank the block group, calendar and census features by their importance in predicting hourly counts.

    The ranking helps select metrics for the dashboard. The forest is trained on 80% of the rows, and its
    mean absolute error on the holdout set is logged.

    Returns every measure and category value as a `feature`, with its `importance` and 1-based `position`.
    Importances are shares of the reduction in squared error, so they sum to 1 unless no tree has a split.
    """
    return _build_factor_analysis(spark, source_dir, study, forest).importances()


def factor_holdout_error(
    spark: SparkSession,
    source_dir: str,
    study: Study = HOMICIDES,
    forest: FactorForestConfig = DEFAULT_FACTOR_FOREST_CONFIG,
) -> DataFrame:
    """Return all model input rows, with predictions and the mean absolute error for the 20% holdout set.

    Feature importances are only meaningful if the model generalizes to unseen data.

    Returns `geo_id`, `dates`, `hours`, `crimes`, `held_out`, `predicted` (null for training rows) and `mae`, which
    is the same in every row.
    """
    analysis = _build_factor_analysis(spark, source_dir, study, forest)
    predicted = when(col("held_out"), col("predicted")).alias("predicted")
    mae = lit(analysis.mae).cast("double").alias("mae")
    return analysis.model.predict(analysis.rows).select(
        *_COUNT_COLUMNS, "held_out", predicted, mae
    )


def factor_effects(
    spark: SparkSession,
    source_dir: str,
    study: Study = HOMICIDES,
    forest: FactorForestConfig = DEFAULT_FACTOR_FOREST_CONFIG,
    top: int = 5,
    percents: Sequence[int] = EFFECT_PERCENTS,
) -> DataFrame:
    """Compute partial dependence for the `top` most important features.

    Partial dependence is the mean prediction over all rows with one feature fixed at a `value`. Unlike importance,
    it shows the direction of an effect. Measures are evaluated at the percentiles in `percents`, and indicators at
    0 and 1.

    Returns `feature`, `position`, `importance`, `value`, `predicted` and `effect` (the difference from the
    prediction at the lowest value).
    """
    analysis = _build_factor_analysis(spark, source_dir, study, forest)
    importances = dict.fromkeys(MEASURES, 0.0) | analysis.model.importances()
    top_features = sorted(
        importances, key=lambda feature: (-importances[feature], feature)
    )[:top]
    curves = partial_dependence(analysis.model, analysis.rows, top_features, percents)
    position = array_position(lit(top_features), col("feature")).cast("int")
    importance = element_at(
        lit([importances[feature] for feature in top_features]), position
    )
    return curves.select(
        "feature",
        position.alias("position"),
        importance.alias("importance"),
        "value",
        "predicted",
        "effect",
    )


def saved_model_scoring(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    study: Study = HOMICIDES,
    forest: FactorForestConfig = DEFAULT_FACTOR_FOREST_CONFIG,
) -> DataFrame:
    """Train on the years before the last rate year, save the model under `models`, reload it and score the rest.

    The encoding is saved with the model, so new rows map to the same features by name. Rows with an unseen
    category value are still scored, with no indicator set for that value.

    Returns `geo_id`, `dates`, `hours`, `crimes` and `predicted` for rows from the last rate year onwards.
    """
    counts = area_hour_counts(spark, source_dir, study)
    rows = materialize(with_measures(counts, read_area_profiles(spark, source_dir)))
    is_training = year(col("dates").cast("date")) < study.rate_years[-1]
    path = f"{TableFolder(spark, target_dir).path}/models/{uuid.uuid4().hex}"
    FactorModel.fit(rows.filter(is_training), study.seed, forest).save(spark, path)
    logger.info("stored the model at %s", path)
    return (
        FactorModel.load(spark, path)
        .predict(rows.filter(~is_training))
        .select(*_COUNT_COLUMNS, "predicted")
    )


def with_measures(hourly_counts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join counts to profiles on `geo_id` (many-to-many), replacing null and non-finite measures with 0."""
    joined = many_to_many_left_join(hourly_counts, profiles, ["geo_id"])
    measure_exprs = (f"coalesce({finite_sql(name)}, 0) AS {name}" for name in MEASURES)
    return joined.selectExpr(*hourly_counts.columns, *measure_exprs)


def _build_factor_analysis(
    spark: SparkSession, source_dir: str, study: Study, forest: FactorForestConfig
) -> FactorAnalysis:
    counts = area_hour_counts(spark, source_dir, study)
    return FactorAnalysis.of(
        counts, read_area_profiles(spark, source_dir), study.seed, forest
    )
