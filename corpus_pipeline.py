"""Convert raw documents to token IDs: filter, deduplicate lines and documents, decontaminate, tokenise.

Each stage takes a SparkSession, the output of the previous stage, and the source directory. All but the last
preserve the schema of `documents`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from blotter.llm.corpus import repartition_corpus, read_benchmark, read_documents
from blotter.llm.decontamination import filter_uncontaminated
from blotter.llm.jaccard_join import keep_one_per_group
from blotter.llm.line_dedup import deduplicate_lines
from blotter.llm.quality_rules import keep_typical
from blotter.llm.queries import PIECE_MODEL, round_trip
from blotter.llm.sentence_pieces import PieceModel
from blotter.scratch import temporary_results


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return keep_typical(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates of earlier lines, and any documents left with no words as a result.

    `n_chars` is recomputed from the new text. Documents that already had no words are kept, as are duplicate rows.
    """
    deduped_df = deduplicate_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))
    )
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_lines")
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    return filtered_df.select(
        *(
            updated_columns.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group. Documents with no words are kept."""
    return keep_one_per_group(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return filter_uncontaminated(docs, read_benchmark(spark, sf_dir))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document, returning `doc_id`, `lang`, `source`, token `ids`, byte offsets and round-trip hashes.

    Null text is encoded as an empty string.
    """
    encoded = round_trip(
        PieceModel(spark, PIECE_MODEL), keep=("ids", "starts", "ends")
    ).alias("encoded")
    return docs.select("doc_id", "lang", "source", encoded).select(
        "doc_id", "lang", "source", "encoded.*"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each result in the shared directory."""
    docs, (*filters, (_, last_stage)) = read_documents(spark, sf_dir), STAGES
    with temporary_results(spark) as materialise_result:
        for _, stage in filters:
            with temporary_results(spark) as materialise_stage:
                docs = repartition_corpus(materialise_stage(stage(spark, docs, sf_dir)))
        return materialise_result(last_stage(spark, docs, sf_dir))
