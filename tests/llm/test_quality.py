"""Tests for the quality rules and classifier. The low-quality samples are deliberately corrupted prose."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from blotter.llm.corpus import read_labels
from blotter.llm.quality_classifier import (
    fit_discriminant,
    with_quality_score,
    with_statistics,
)
from blotter.llm.quality_rules import keep_typical, evaluate_quality
from blotter.llm.queries import quality_outliers, quality_scores
from blotter.llm.robust_covariance import (
    run_concentration_steps,
    initial_median_estimates,
)
from blotter.llm.text_statistics import DIMENSIONS, text_counts
from tests.llm.corpora import (
    assert_other_columns_preserved,
    edge_case_rows,
    make_corpus,
    random_paragraphs,
    split_words,
)
from tests.support.tables import frame


def shouted(text: str) -> str:
    return text.upper().replace(" ", "!! ")


def tabled(text: str) -> str:
    return text.replace(" ", " | ")


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    parts = [
        "a ",
        "a ",
        "b ",
        "É",
        "#",
        "|",
        "\n",
        "\n",
        "\t",
        "\u00a0",
        "😀",
        "long-enough-for-two-blocks ",
    ]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(0, 40))))
        for doc_id in range(2000)
    ]
    for text, counts in (
        make_corpus(spark, rows + edge_case_rows())
        .select("text", text_counts())
        .collect()
    ):
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        repeated_indices = {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
        num_symbols = sum(character in "#*$%&|<>" for character in text or "")
        assert counts[:5] == (
            len(words),
            len("".join(words)),
            num_symbols,
            len(lines) - len(set(lines)),
            len(repeated_indices),
        )
        assert counts[5:7] == (len(lines), len(set(words)))


def test_robust_covariance_tolerates_one_third_outliers(any_spark):
    rng = np.random.default_rng(0)
    mixing_matrix = 10 * np.eye(DIMENSIONS) + 2 * rng.normal(
        size=(DIMENSIONS, DIMENSIONS)
    )
    inliers = rng.normal(size=(6000, DIMENSIONS)) @ mixing_matrix
    vectors = np.concatenate([inliers, 80 + 10 * rng.normal(size=(3000, DIMENSIONS))])
    points_df = frame(
        any_spark,
        [(1, vector) for vector in vectors.tolist()],
        "group int, vector array<double>",
    )

    estimate = run_concentration_steps(
        points_df, initial_median_estimates(points_df), coverage=0.6
    ).first()
    whitening = np.zeros((DIMENSIONS, DIMENSIONS))
    whitening[np.tril_indices(DIMENSIONS)] = estimate.whitening
    distances = np.square((vectors - estimate.mean) @ whitening.T).sum(axis=1)
    assert distances[:6000].max() < distances[6000:].min()
    assert np.allclose(
        estimate.mean, vectors[np.argsort(distances)[:5400]].mean(axis=0), atol=0.1
    )
    assert np.allclose(
        np.corrcoef((inliers @ whitening.T).T), np.eye(DIMENSIONS), atol=0.08
    )


def test_detects_outliers_per_language_and_source(any_spark):
    rng = random.Random(0)

    def make_rows(
        count: int,
        lang: str | None,
        source: str | None,
        should_keep: bool,
        transform=str,
    ) -> list[tuple]:
        return [
            (
                transform(random_paragraphs(rng, rng.randint(100, 400))),
                lang,
                source,
                should_keep,
            )
            for _ in range(count)
        ]

    rows = (
        make_rows(200, "aa", "web", True)
        + make_rows(20, "aa", "web", False, shouted)
        + make_rows(20, "aa", "web", False, tabled)
    )
    rows += make_rows(1, "aa", "web", False, tabled) * 400
    rows += make_rows(60, "bb", "sheets", True, tabled) + make_rows(
        3, "bb", "sheets", False, shouted
    )
    rows += (
        make_rows(1, "aa", None, True)
        + make_rows(1, "aa", None, False, shouted)
        + make_rows(1, None, None, True)
    )
    schema = "doc_id long, text string, lang string, source string"
    docs = frame(
        any_spark, [(doc_id, *row[:3]) for doc_id, row in enumerate(rows)], schema
    )
    assert [row.kept for row in evaluate_quality(docs).orderBy("doc_id").collect()] == [
        row[3] for row in rows
    ]


def test_rules_handle_edge_case_corpora(spark):
    def make_docs(rows: list[tuple]):
        return make_corpus(spark, rows).withColumns(
            {"lang": lit(None).cast("string"), "source": lit("web")}
        )

    valid_rows = keep_typical(make_docs(edge_case_rows())).collect()
    assert Counter(row[:2] for row in valid_rows) == Counter(
        row for row in edge_case_rows() if len(split_words(row[1])) >= 50
    )
    assert_other_columns_preserved(valid_rows)
    assert evaluate_quality(make_docs([])).isEmpty()
    result = evaluate_quality(make_docs([(1, None)])).first()
    assert (result.base_failed, result.distance, result.kept) == (True, None, False)


def test_rules_agree_with_labels(spark, town):
    rows = (
        quality_outliers(spark, town)
        .join(read_labels(spark, town), "doc_id")
        .filter("NOT base_failed")
        .collect()
    )
    assert np.mean([row.kept for row in rows if row.quality == 1]) > 0.98
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.1


def test_scores_match_reference_discriminant_analysis(spark):
    rng = np.random.default_rng(1)
    class_samples = [
        2 * rng.normal(size=(40, DIMENSIONS)) + 0.5,
        rng.normal(size=(60, DIMENSIONS)),
    ]
    vectors = np.concatenate(class_samples)
    rows = list(enumerate([*vectors.tolist(), [9.0] * DIMENSIONS]))
    docs = frame(spark, rows, "doc_id long, statistics array<double>")
    ignored_labels = [
        (100, 0),
        (100, 1),
        (0, None),
        (1, 7),
        (None, 1),
        (500, 1),
        (99, 1),
    ]
    labels_df = frame(
        spark,
        [(doc_id, int(doc_id >= 40)) for doc_id in range(100)] + ignored_labels,
        "doc_id long, quality int",
    )
    scored_df = with_quality_score(
        docs, fit_discriminant(docs, labels_df, pooling=0.2, shrinkage=0.1)
    ).orderBy("doc_id")

    priors = np.array([41, 61]) / 102
    covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    densities = []
    for samples, prior, covariance in zip(class_samples, priors, covariances):
        shrunk_covariance = 0.9 * (
            0.8 * covariance + 0.2 * np.average(covariances, 0, priors)
        ) + 0.1 * np.eye(DIMENSIONS)
        deviations = vectors - samples.mean(axis=0)
        distances = (deviations @ np.linalg.inv(shrunk_covariance) * deviations).sum(
            axis=1
        )
        densities.append(
            prior * np.exp(-distances / 2) / np.linalg.det(shrunk_covariance) ** 0.5
        )
    assert np.allclose(
        [row.score for row in scored_df.take(100)], densities[1] / sum(densities)
    )


@pytest.mark.parametrize(
    ("labels", "constant"),
    [([], 1 / 2), ([(8009, 1)], 2 / 3), ([(8009, 1), (8000, 0)], None)],
)
def test_scoring_handles_edge_case_corpora(spark, labels, constant):
    docs = with_statistics(make_corpus(spark, edge_case_rows()))
    model = fit_discriminant(docs, frame(spark, labels, "doc_id long, quality int"))
    rows = with_quality_score(docs, model).collect()
    assert len(rows) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert constant is None or all(row.score == pytest.approx(constant) for row in rows)
    assert_other_columns_preserved(rows, but=("statistics",))
    assert with_quality_score(with_statistics(make_corpus(spark, [])), model).isEmpty()


def test_held_out_accuracy(spark, town):
    rows = (
        quality_scores(spark, town)
        .join(read_labels(spark, town), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert all(
        np.mean([row.predicted == label for row in rows if row.quality == label]) > 0.9
        for label in (0, 1)
    )
