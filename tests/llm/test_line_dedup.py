import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import asc_nulls_last, xxhash64

from blotter.llm.corpus import bloom_might_contain
from blotter.llm.line_dedup import deduplicate_lines
from blotter.llm.line_sets import compute_line_features
from tests.llm.corpora import (
    assert_other_columns_preserved,
    edge_case_rows,
    make_corpus,
    edited,
    random_words,
    split_words,
)
from tests.support.compare import explain_plan


def brute_force(docs, percent: int) -> Counter:
    rows = (
        docs.select("doc_id", "text")
        .orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
        .collect()
    )
    seen_by_size, results = defaultdict(set), {}

    def is_near_duplicate(words: frozenset) -> bool:
        sizes = range(len(words) * percent // 100, len(words) * 100 // percent + 1)
        has_match = any(
            100 * len(words & seen) >= percent * len(words | seen)
            for size in sizes
            for seen in seen_by_size[size]
        )
        seen_by_size[len(words)].add(words)
        return has_match

    for doc_id, text in dict.fromkeys(rows):
        lines = (text or "").split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        removed_indices = {
            i
            for i in nonblank_indices
            if is_near_duplicate(frozenset(split_words(lines[i])))
        }
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(nonblank_indices),
            len(removed_indices),
            tuple(sorted(removed_indices)),
        )
    return Counter(results[tuple(row)] for row in rows)


def assert_equals_brute_force(docs, percent: int = 80) -> None:
    rows = deduplicate_lines(docs, percent).collect()
    actual = Counter(
        (row.doc_id, row.text, row.n_lines, row.n_removed, tuple(row.removed_lines))
        for row in rows
    )
    assert actual == brute_force(docs, percent)
    assert_other_columns_preserved(rows)


@pytest.mark.parametrize("percent", [80, 50])
def test_removed_lines_match_brute_force(any_spark, percent):
    rng, lines = random.Random(percent), [[]] * 20
    for length in (4, 9, 20, 60, 300):
        for num_copies in (2, 3, 5, 60):
            base = random_words(rng, length)
            lines += [
                edited(rng, base, rng.randint(0, 1 + length // 4))
                for _ in range(num_copies)
            ]
    lines += [rng.choices("abcdefgA", k=rng.randint(1, 9)) for _ in range(300)]
    texts = [
        rng.choice([" ", "\t", " \r"]).join(words)
        for words in rng.sample(lines, len(lines))
    ]
    rows = [
        (i * 7 % 1009, "\n".join(texts[i : i + 5])) for i in range(0, len(texts), 5)
    ]
    assert_equals_brute_force(make_corpus(any_spark, rows), percent)


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    docs = make_corpus(
        spark, [(1, "a b c d\n\na b c"), (2, "e d c b a a"), (3, "keep\nb c d e\n")]
    )
    deduped_rows = deduplicate_lines(docs).orderBy("doc_id").collect()
    assert [row.text for row in deduped_rows] == ["a b c d\n\na b c", "", "keep\n"]


@pytest.mark.parametrize("percent", [80, 20])
def test_matches_lines_across_size_buckets(spark, percent):
    rows = []
    for size in range(2, 140):
        words = [f"{size}-{i}" for i in range(size)]
        pair = [" ".join(words), " ".join(words[: -(-size * percent // 100)])]
        rows.append((size, "\n".join(pair if size % 2 else reversed(pair))))
    deduped_rows = deduplicate_lines(make_corpus(spark, rows), percent).collect()
    assert [row.removed_lines for row in deduped_rows] == [[1]] * len(rows)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(20_000).selectExpr("nullif(id, 0) AS id")
    keys_df = ids_df.filter("id IS NULL OR id % 10 = 3")
    matched_rows = set(ids_df.filter(bloom_might_contain(keys_df, "id")).collect())
    assert matched_rows >= set(keys_df.collect()) and len(matched_rows) < 3_000


def test_preserves_session_config(spark):
    config_key = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
    original_value = spark.conf.get(config_key)
    compute_line_features(make_corpus(spark, [(1, "a b")]), 80)
    assert spark.conf.get(config_key) == original_value


def test_rarity_lookup_uses_subquery_instead_of_per_row_column(spark):
    plan = explain_plan(compute_line_features(make_corpus(spark, [(1, "a b")]), 80))
    assert "Subquery" in plan and "rarities" not in plan and "Python" not in plan


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "empty"])
def test_handles_edge_case_corpora(spark, rows):
    assert_equals_brute_force(make_corpus(spark, rows))
