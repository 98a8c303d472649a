import random
from collections import Counter
from itertools import combinations

import pytest

from blotter.llm.corpus import read_documents
from blotter.llm.jaccard_join import (
    SimilarityConfig,
    keep_one_per_group,
    with_duplicate_group,
)
from blotter.llm.queries import near_duplicate_groups
from blotter.llm.voronoi import join_regions, split_regions
from tests.llm.corpora import (
    assert_other_columns_preserved,
    edge_case_rows,
    make_corpus,
    edited,
    random_words,
    split_words,
)
from tests.support.tables import frame


def label_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        if labels[src] != labels[dst]:
            low, high = sorted((labels[src], labels[dst]))
            labels = [low if label == high else label for label in labels]
    return labels


def find_similar_pairs(sets: list[set], percent: int):
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if (overlap := len(left & right)) and 100 * overlap >= percent * (
            len(left) + len(right) - overlap
        ):
            yield i, j


def brute_force(
    rows: list[tuple], similarity: SimilarityConfig = SimilarityConfig()
) -> Counter:
    shingle_size = similarity.shingle_words
    shingle_sets = []
    for _, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets.append(
            {
                b" ".join(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    labels = label_components(
        len(rows), find_similar_pairs(shingle_sets, similarity.percent)
    )
    labelled_ids = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, rows)
        if doc_id is not None
    ]
    min_id_by_label = dict(sorted(labelled_ids, reverse=True))
    return Counter(
        (doc_id, len(shingles), min_id_by_label.get(label))
        for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels)
    )


def collect_components(docs) -> Counter:
    return Counter(
        map(tuple, docs.select("doc_id", "n_shingles", "component_id").collect())
    )


def near_duplicate_rows(seed: int) -> list[tuple]:
    """Generate near-duplicate clusters around the threshold, cumulative edits, shared passages and very short texts."""
    rng, texts = random.Random(seed), []
    for length in (12, 60, 150):
        base = mutated = random_words(rng, length)
        texts += [edited(rng, base, rng.randint(0, 5)) for _ in range(45)]
        texts += [base + random_words(rng, rng.randint(1, length)) for _ in range(15)]
        texts += [mutated := edited(rng, mutated, 2) for _ in range(25)]
    texts += [rng.choices("aAbÉé", k=rng.randint(1, 8)) for _ in range(60)]
    rng.shuffle(texts)
    return [
        (doc_id, rng.choice([" ", "\t\n"]).join(words))
        for doc_id, words in enumerate(texts)
    ]


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SimilarityConfig(2, 55)])
def test_groups_match_brute_force(any_spark, similarity):
    rows = near_duplicate_rows(similarity.percent)
    assert collect_components(
        with_duplicate_group(make_corpus(any_spark, rows), similarity)
    ) == brute_force(rows, similarity)


def test_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(105)]
    rows = [
        (1, " ".join(words[:84])),
        (2, " ".join(words[:104])),
        (3, " ".join(words[21:])),
    ]
    assert set(collect_components(with_duplicate_group(make_corpus(spark, rows)))) == {
        (1, 80, 1),
        (2, 100, 1),
        (3, 80, 3),
    }


def test_voronoi_partitioning_preserves_components_and_reduces_comparisons(spark):
    rng = random.Random(3)
    sets = [set(range(start, start + 100)) for start in rng.sample(range(500), 70)]
    rows = [(0, node, 100, sorted(elements), 0.0) for node, elements in enumerate(sets)]
    region_df = frame(
        spark,
        rows,
        "region long, node long, size int, elements array<long>, oddness double",
    )
    expected = label_components(len(sets), find_similar_pairs(sets, 80))
    assert (
        label_components(len(sets), join_regions(region_df, 80).collect()) == expected
    )

    cells_df, edges_df = split_regions(region_df, 80)
    assert (
        label_components(
            len(sets), join_regions(cells_df, 80).union(edges_df).collect()
        )
        == expected
    )
    assert (
        cells_df.groupBy("region").count().agg({"count": "max"}).first()[0]
        < len(sets) / 2
    )


def test_handles_edge_case_rows(any_spark):
    result_df = with_duplicate_group(make_corpus(any_spark, edge_case_rows()))
    assert collect_components(result_df) == brute_force(edge_case_rows())
    assert_other_columns_preserved(result_df.collect())


def test_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b"),
        (2, "A b"),
        (2, "A b"),
        (2, "a  B"),
        (None, "c"),
        (None, "c"),
        (5, None),
        (6, ""),
        (7, "d"),
    ]
    deduped_rows = keep_one_per_group(make_corpus(spark, rows)).collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter([2, None, 5, 6, 7])
    assert_other_columns_preserved(deduped_rows)


def test_handles_empty_corpus(spark):
    assert with_duplicate_group(make_corpus(spark, [])).isEmpty()


def test_report_matches_brute_force(spark, town):
    rows = list(
        map(tuple, read_documents(spark, town).select("doc_id", "text").collect())
    )
    assert collect_components(near_duplicate_groups(spark, town)) == brute_force(rows)
