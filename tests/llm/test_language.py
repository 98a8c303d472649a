import random
from collections import Counter

import numpy as np
import pytest

from blotter.llm.corpus import read_documents
from blotter.llm.language import MAX_LANGUAGES, fit_language_model, with_language
from blotter.llm.queries import predicted_languages
from tests.llm.corpora import (
    assert_other_columns_preserved,
    edge_case_rows,
    make_corpus,
    random_words,
)
from tests.support.tables import frame

STYLES = {"aa": "ka lo mi", "bb": "ka zür öß", "cc": "да нет lo"}


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rng = random.Random(0)
    return [
        (" ".join(random_words(rng, 8, STYLES[lang])), lang)
        for lang in ["aa", *STYLES]
        for _ in range(5)
    ]


def fit(spark, examples):
    return fit_language_model(
        frame(spark, examples, "text string, lang string").repartition(3)
    )


def count_ngrams(text: str) -> Counter:
    padded = [f" {word} " for word in text.lower().split()]
    ngrams = (
        word[i : i + size]
        for word in padded
        for size in range(1, 5)
        for i in range(len(word) - size + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def test_posteriors_match_reference_naive_bayes(spark, examples):
    counts = {
        lang: sum(
            (count_ngrams(text) for text, label in examples if label == lang), Counter()
        )
        for lang in STYLES
    }
    vocabulary = set().union(*counts.values())

    def log_joint(text: str, lang: str) -> float:
        total = counts[lang].total() + 0.1 * len(vocabulary)
        terms = (
            n * np.log((counts[lang][ngram] + 0.1) / total)
            for ngram, n in count_ngrams(text).items()
            if ngram in vocabulary
        )
        return np.log(sum(label == lang for _, label in examples)) + sum(terms)

    docs = make_corpus(
        spark, list(enumerate(["ka", "Lo", "ka lo", "KA ZÜR", "да", "qqq"]))
    )
    for row in with_language(
        docs, fit(spark, [*examples, (None, "dd"), ("1 2", "ee"), ("ka", None)])
    ).collect():
        log_probs = np.array([log_joint(row.text, lang) for lang in STYLES])
        assert row.lang_pred == list(STYLES)[log_probs.argmax()]
        assert row.score == pytest.approx(
            1 / np.exp(log_probs - log_probs.max()).sum(), abs=0.01
        )


def test_handles_edge_case_rows(spark, examples):
    rows = with_language(
        make_corpus(spark, edge_case_rows()), fit(spark, examples)
    ).collect()
    assert len(rows) == len(edge_case_rows())
    assert_other_columns_preserved(rows)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in STYLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_handles_empty_tables(spark, examples):
    assert with_language(make_corpus(spark, []), fit(spark, examples)).isEmpty()
    assert (
        with_language(make_corpus(spark, [(1, "ka")]), fit(spark, [])).first().lang_pred
        == "und"
    )


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than"):
        fit(spark, [("ka", str(i)) for i in range(MAX_LANGUAGES + 1)])


def test_held_out_accuracy(spark, town):
    rows = (
        predicted_languages(spark, town)
        .join(read_documents(spark, town), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert (
        200 < len(rows) < 300
        and np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
    )
