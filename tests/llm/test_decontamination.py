"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import random

from blotter.llm.corpus import read_benchmark, read_documents
from blotter.llm.decontamination import (
    ContaminationRule,
    filter_uncontaminated,
    with_contamination,
)
from blotter.llm.queries import benchmark_leaks
from tests.llm.corpora import (
    assert_other_columns_preserved,
    edge_case_rows,
    make_corpus,
    random_paragraphs,
)
from tests.support.tables import frame

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and then {3} {4} to visit {1}. If {1} walks back home with {5},"
    " how far has {0} walked by the end of the trip?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Alice", "Bob", "3", "3", "miles", "her")
BENCHMARK_ITEMS = [
    (1, BENCHMARK_ITEM),
    (7, BENCHMARK_ITEM),
    (2, "Which planet has most moons?"),
    (3, "Say yes"),
    (4, None),
    (5, ""),
]
BENCHMARK_ITEMS += [(None, "水是由哪两种元素组成的")]

# Maps each text to its expected leaks as (item_id, reparameterised).
CONTAMINATION_CASES = {
    BENCHMARK_ITEM: [(1, False)],
    BENCHMARK_ITEM.upper().replace(" ", "!!\n"): [(1, False)],
    BENCHMARK_ITEM.lower(): [(1, False)],
    " ".join(BENCHMARK_ITEM.split()[5:20]): [(1, False)],
    QUESTION_TEMPLATE.format(
        "Mary Ann", "Émile", "1,200.5", "twenty-five", "km", "him"
    ): [(1, True)],
    QUESTION_TEMPLATE.format("Zoe", "Yan", "4", "5", "km", "her").replace(
        "has Zoe", "has Xia"
    ): [],
    QUESTION_TEMPLATE.format("Zoe", "Zoe", "4", "5", "km", "her"): [],
    QUESTION_TEMPLATE.format("Zoe", "Yan", "4", "5", "km", "her").replace(
        "5 km", "5 hours"
    ): [],
    "walked by the end of the trip": [],
    "which planet has most moons": [(2, False)],
    "say yes": [],
    "问：水是由哪两种元素组成的？": [(None, False)],
}


def benchmark(spark, items=BENCHMARK_ITEMS):
    return frame(spark, items, "item_id long, text string")


def test_detects_copies_and_consistently_reparameterised_items(any_spark):
    rng = random.Random(0)
    texts = list(CONTAMINATION_CASES)
    rows = [
        (doc_id, f"{random_paragraphs(rng, 50)} {text}. {random_paragraphs(rng, 50)}")
        for doc_id, text in enumerate(texts)
    ]
    for row in with_contamination(
        make_corpus(any_spark, rows), benchmark(any_spark)
    ).collect():
        expected = CONTAMINATION_CASES[texts[row.doc_id]]
        assert [
            (leak.item_id, leak.reparameterised) for leak in row.leaks
        ] == expected, texts[row.doc_id]
        assert row.contaminated == bool(expected)


def test_tied_numbers_requires_consistent_number_substitution(spark):
    rows = [
        (
            doc_id,
            QUESTION_TEMPLATE.format("Zoe", "Yan", "4", second_number, "km", "her"),
        )
        for doc_id, second_number in enumerate("45")
    ]
    clean_df = filter_uncontaminated(
        make_corpus(spark, rows), benchmark(spark), ContaminationRule(tied_numbers=True)
    )
    assert [row.doc_id for row in clean_df.collect()] == [1]


def test_handles_edge_case_rows(any_spark):
    contaminated_rows = [
        (9000, BENCHMARK_ITEM),
        (9000, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (1, f"{BENCHMARK_ITEM} " * 2000),
    ]
    clean_rows = filter_uncontaminated(
        make_corpus(any_spark, edge_case_rows() + contaminated_rows),
        benchmark(any_spark),
    ).collect()
    assert sorted((row[:2] for row in clean_rows), key=str) == sorted(
        edge_case_rows(), key=str
    )
    assert_other_columns_preserved(clean_rows)


def test_handles_empty_tables(spark):
    assert with_contamination(make_corpus(spark, []), benchmark(spark)).isEmpty()
    assert (
        not with_contamination(
            make_corpus(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
        )
        .first()
        .contaminated
    )


def test_report_includes_all_verbatim_matches(spark, town):
    items = read_benchmark(spark, town).collect()
    rows = (
        benchmark_leaks(spark, town)
        .join(read_documents(spark, town), "doc_id")
        .collect()
    )
    for row in rows:
        assert {item.item_id for item in items if item.text in row.text} <= {
            leak.item_id for leak in row.leaks
        }
    assert 0 < sum(row.contaminated for row in rows) < 0.05 * len(rows)
