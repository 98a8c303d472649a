import hashlib
import random
from collections import Counter

import pytest

from blotter.llm.corpus import read_documents
from blotter.llm.queries import deduplicated_passages
from blotter.llm.substring_dedup import PassageDedupConfig, remove_duplicate_passages
from tests.llm.corpora import (
    assert_other_columns_preserved,
    edge_case_rows,
    make_corpus,
    edited,
    random_words,
    split_words,
)


def brute_force(rows: list[tuple], ngram_size: int = 50) -> Counter:
    def build_ngrams(words: list[str]) -> list[str]:
        return [
            " ".join(words[i : i + ngram_size])
            for i in range(len(words) - ngram_size + 1)
        ]

    docs_with_ids = sorted(
        ((doc_id, split_words(text)) for doc_id, text in rows if doc_id is not None),
        reverse=True,
    )
    min_id_by_ngram = {
        ngram: doc_id
        for doc_id, words in docs_with_ids
        for ngram in build_ngrams(words)
    }
    results = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, ngram in enumerate(build_ngrams(words))
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
        ]
        removed_indices = {i + offset for i in starts for offset in range(ngram_size)}
        results[
            doc_id,
            len(removed_indices),
            " ".join(word for i, word in enumerate(words) if i not in removed_indices),
        ] += 1
    return results


def assert_equals_brute_force(
    spark, rows: list[tuple], config: PassageDedupConfig = PassageDedupConfig()
) -> None:
    deduped_rows = remove_duplicate_passages(make_corpus(spark, rows), config).collect()
    actual = Counter(
        (row.doc_id, row.n_removed, " ".join(split_words(row.text)))
        for row in deduped_rows
    )
    assert actual == brute_force(rows, config.least_words)
    assert_other_columns_preserved(deduped_rows)


@pytest.mark.parametrize(
    "repeats",
    [PassageDedupConfig(), PassageDedupConfig(9, 2), PassageDedupConfig(6, 6)],
)
def test_removed_words_match_brute_force(any_spark, repeats):
    rng = random.Random(repeats.least_words)
    passages = [random_words(rng, 140) for _ in range(4)] + [
        ["ha"] * 140,
        ["to", "fro"] * 70,
        rng.choices("ab", k=140),
    ]

    def sample_excerpt() -> list[str]:
        start = rng.randrange(70)
        return edited(
            rng,
            rng.choice(passages)[start : start + rng.randint(30, 110)],
            rng.randint(0, 2),
        )

    texts = [
        random_words(rng, rng.randint(0, 3)) + sample_excerpt() + sample_excerpt()
        for _ in range(250)
    ]
    assert_equals_brute_force(
        any_spark,
        [(i * 7 % 241, " ".join(words)) for i, words in enumerate(texts)],
        repeats,
    )


def test_preserves_text_outside_removed_passages(spark):
    docs = make_corpus(
        spark, [(1, "a b c d é f"), (2, " x\ta\nb c  d y\nd é f z A b c\n")]
    )
    result = (
        remove_duplicate_passages(docs, PassageDedupConfig(3, 2))
        .filter("doc_id = 2")
        .first()
    )
    assert (result.text, list(map(tuple, result.removed))) == (
        " x\ty\nz A b c\n",
        [(1, 5), (6, 9)],
    )


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(1, "short")], []], ids=["awkward", "short", "empty"]
)
def test_handles_edge_case_corpora(spark, rows):
    assert_equals_brute_force(spark, rows)


def test_report_matches_brute_force(spark, town):
    rows = list(
        map(tuple, read_documents(spark, town).select("doc_id", "text").collect())
    )
    expected = {
        (
            doc_id,
            num_removed + len(split_words(deduped_text)),
            num_removed,
            hashlib.sha256(deduped_text.encode()).hexdigest(),
        )
        for doc_id, num_removed, deduped_text in brute_force(rows)
    }
    assert {row[:4] for row in deduplicated_passages(spark, town).collect()} == expected
