"""Tests for the corpus pipeline. The low-quality documents and the benchmark item are synthetic."""

import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from blotter.llm.queries import PIECE_MODEL
from blotter.llm.sentence_pieces import PieceModel
from tests.llm.corpora import (
    assert_other_columns_preserved,
    edge_case_rows,
    make_corpus,
    random_paragraphs,
)
from tests.support.tables import frame

BENCHMARK_ITEM = random_paragraphs(random.Random(1), 30).replace("\n", " ")


def documents(spark, rows: list[tuple]):
    metadata_columns = {
        "lang": lit("aa"),
        "source": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    return make_corpus(spark, rows).withColumns(metadata_columns)


def write_corpus(spark, directory, rows: list[tuple]) -> str:
    documents(spark, rows).write.parquet(f"{directory}/documents.parquet")
    frame(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{directory}/benchmark.parquet"
    )
    return str(directory)


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = random.Random(0)
    clean_docs = {doc_id: random_paragraphs(rng, 300) for doc_id in range(30)}
    unique_text = random_paragraphs(rng, 300)
    dirty_docs = {
        100: random_paragraphs(rng, 300).replace(" ", " ### "),
        101: f"{clean_docs[0].splitlines()[0]}\n{unique_text}",
        102: clean_docs[1],
        103: clean_docs[2].replace("\n", " "),
        104: f"{random_paragraphs(rng, 300)} {BENCHMARK_ITEM}",
        105: None,
    }
    result_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, list((clean_docs | dirty_docs).items()))
    )
    decoded_df = result_df.select(
        "doc_id", PieceModel(spark, PIECE_MODEL).decode("ids")
    )
    assert dict(decoded_df.collect()) == clean_docs | {101: unique_text}


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "empty"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_corpora(spark, tmp_path, name, stage, rows):
    docs = documents(spark, rows)
    result_df = stage(spark, docs, write_corpus(spark, tmp_path, []))
    result_rows = result_df.collect()
    assert bool(result_rows) == bool(rows)
    if stage is not corpus_pipeline.encode_pieces:
        assert result_df.dtypes == docs.dtypes
        assert all(
            row.n_chars == (None if row.text is None else len(row.text))
            for row in result_rows
        )
        assert_other_columns_preserved(result_rows)
