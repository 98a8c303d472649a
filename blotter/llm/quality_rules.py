"""Quality filters that reject short or repetitive texts and outliers within each language and source."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from blotter.llm.gaussians import squared_mahalanobis_sql
from blotter.llm.robust_covariance import (
    chi_square_quantile,
    run_concentration_steps,
    initial_median_estimates,
)
from blotter.llm.text_statistics import statistic_vector, text_counts
from blotter.operators.joins import lookup_join
from blotter.scratch import materialize, temporary_results


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and outlier detection settings for rejecting documents.

    Attributes:
        least_words: minimum word count required to pass the base rules.
        most_repeated_percent: maximum percentage of words in repeated trigrams allowed by the base rules.
        coverage: fraction of each group used to fit its estimate; the rest may be arbitrary outliers.
        prior_rows: weight, in documents, of the language-level prior in each source's estimate.
        false_alarm_rate: fraction of normally distributed vectors that would be flagged as outliers.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    coverage: float = 0.6
    prior_rows: int = 50
    false_alarm_rate: float = 1e-6

    def base_failed(self, counts: Column) -> Column:
        is_repetitive = (
            100 * counts.n_repeat_words > self.most_repeated_percent * counts.n_words
        )
        return (counts.n_words < self.least_words) | is_repetitive


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, the text counts, `base_failed`, `distance` and `kept` for each input row.

    `distance` is the Mahalanobis distance of the statistic vector from the robust estimate for the document's
    language and source; null group keys are treated as ordinary values. `distance` is null when the base rules fail,
    as they do for null or empty text. Duplicates count once in an estimate and get the same result. A document that
    is the only one in its language is never an outlier.
    """
    counts_df = _materialize_text_counts(docs)
    return _apply_quality_rules(
        counts_df, _fit_group_estimates(counts_df, rules), rules
    )


def keep_typical(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that `evaluate_quality` keeps, unchanged. Counts are computed twice to avoid shuffling text."""
    with temporary_results(docs.sparkSession) as retain:
        estimates = retain(_fit_group_estimates(_materialize_text_counts(docs), rules))
    counts_df = docs.select(
        struct("*").alias("row"), "lang", "source", text_counts().alias("counts")
    )
    return (
        _apply_quality_rules(counts_df, estimates, rules).filter("kept").select("row.*")
    )


def _materialize_text_counts(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select("doc_id", "lang", "source", text_counts().alias("counts"))
    )


def _fit_group_estimates(counts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit per-language estimates on texts that pass the base rules, then use them as priors for each source."""
    valid_df = counts_df.filter(~rules.base_failed(col("counts")))
    points = materialize(
        valid_df.select(
            "lang", "source", statistic_vector(col("counts")).alias("vector")
        ).distinct()
    )
    language_points = points.withColumn("group", struct("lang"))
    language_estimates = run_concentration_steps(
        language_points, initial_median_estimates(language_points), rules.coverage
    )

    source_priors = lookup_join(
        language_points.drop("vector").distinct(), language_estimates, ["group"]
    )
    initial_estimates = source_priors.select(
        _group_key(), "mean", "whitening", col("moments").alias("prior")
    )
    return run_concentration_steps(
        points.select(_group_key(), "vector"),
        initial_estimates,
        rules.coverage,
        rules.prior_rows,
    ).drop("moments")


def _apply_quality_rules(
    counts_df: DataFrame, estimates: DataFrame, rules: QualityRules
) -> DataFrame:
    counts = col("counts")
    cutoff = chi_square_quantile(1 - rules.false_alarm_rate) ** 0.5
    features_df = lookup_join(
        counts_df.select("*", _group_key()), estimates, ["group"], "left"
    ).withColumns(
        {"vector": statistic_vector(counts), "base_failed": rules.base_failed(counts)}
    )
    distance_sql = f"if(base_failed, NULL, sqrt({squared_mahalanobis_sql('vector', 'mean', 'whitening')})) AS distance"
    passthrough_columns = [name for name in counts_df.columns if name != "counts"]
    scored_df = features_df.selectExpr(
        *passthrough_columns, "counts.*", "base_failed", distance_sql
    )
    return scored_df.withColumn("kept", coalesce(col("distance") <= cutoff, lit(False)))


def _group_key() -> Column:
    return struct("lang", "source").alias("group")
