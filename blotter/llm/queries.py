"""Jobs that run each operator over the full `documents` table and return one compact row per document.

When an operator's output is as large as the corpus, the job reports digests instead so that runs can be compared.
"""

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    expr,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)
from sentencepiece import SentencePieceProcessor

from blotter.llm import personal_data, secret_scan
from blotter.llm.corpus import is_held_out, read_benchmark, read_documents, read_labels
from blotter.llm.decontamination import with_contamination
from blotter.llm.jaccard_join import with_duplicate_group
from blotter.llm.language import fit_language_model, with_language
from blotter.llm.line_dedup import deduplicate_lines
from blotter.llm.quality_classifier import (
    fit_discriminant,
    with_quality_score,
    with_statistics,
)
from blotter.llm.quality_rules import evaluate_quality
from blotter.llm.sentence_pieces import PieceModel, decode_all, split_id_rows
from blotter.llm.substring_dedup import remove_duplicate_passages
from blotter.scratch import materialize

PIECE_MODEL = "piece_bpe_32k.model"


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 75% of documents that are not `held_out`."""
    docs = read_documents(spark, source_dir)
    predictions = with_language(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise PII per document. Counts and the digest cover plain matches; `spans` also includes obfuscated ones."""
    pii_df = personal_data.with_personal_data(
        read_documents(spark, source_dir).select("doc_id", "text")
    )
    return pii_df.select(
        "doc_id",
        *_span_summary_columns("personal_data", "disguised", personal_data.PII_KINDS),
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that contain items from the `benchmark` table and list the matching items."""
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    return with_contamination(docs, read_benchmark(spark, source_dir)).drop("text")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and Jaccard similarity >= 0.8."""
    return with_duplicate_group(
        read_documents(spark, source_dir).select("doc_id", "text")
    ).drop("text")


def quality_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the quality rules."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = evaluate_quality(read_documents(spark, source_dir))
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove lines with similarity >= 0.8 to an earlier line, and report which were removed from each document."""
    return deduplicate_lines(read_documents(spark, source_dir).select("doc_id", "text"))


def quality_scores(
    spark: SparkSession, source_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's quality with a model trained on the `labels` of the 75% that are not `held_out`."""
    features_df = materialize(
        with_statistics(
            read_documents(spark, source_dir).select("doc_id", "text")
        ).drop("text")
    )
    model = fit_discriminant(
        features_df, read_labels(spark, source_dir).filter(~is_held_out())
    )
    scored_df = with_quality_score(features_df, model)
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def piece_round_trips(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text."""
    summary = round_trip(PieceModel(spark, PIECE_MODEL, tokenizer_dir))
    return (
        read_documents(spark, source_dir)
        .select("doc_id", summary.alias("trip"))
        .select("doc_id", "trip.*")
    )


def deduplicated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words, and report word counts and a digest of each remaining text."""
    deduplicated_df = remove_duplicate_passages(
        read_documents(spark, source_dir).select("doc_id", "text")
    )
    normalised_df = deduplicated_df.withColumn(
        "kept", trim(regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))
    )
    n_kept = expr(
        "if(kept = '', 0, 1 + octet_length(kept) - octet_length(replace(kept, ' ')))"
    )
    n_words = (n_kept + col("n_removed")).alias("n_words")
    return normalised_df.select(
        "doc_id",
        n_words,
        "n_removed",
        sha2("kept", 256).alias("kept_sha256"),
        "removed",
    )


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise secrets per document. Counts and the digest cover strong matches; `spans` adds linked weak ones."""
    secrets_df = secret_scan.find_secrets(read_documents(spark, source_dir))
    return secrets_df.select(
        "doc_id", *_span_summary_columns("secrets", "linked", secret_scan.STRONG_KINDS)
    )


def round_trip(model: PieceModel, keep: Sequence[str] = ()) -> Column:
    """Encode and decode `text`, returning `n_tokens`, `ids_sha256`, `decoded_sha256` and the encoding fields in `keep`.

    Ids are hashed as little-endian 32-bit integers. Both steps run in the same Python worker, so only these fields
    are sent back to the JVM.
    """
    broadcast_model = model.serialised

    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=broadcast_model.value)
        for encoded in batches:
            ids = encoded.field("ids")
            fields = {
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "ids_sha256": _sha256_digests(
                    row.astype("<u4").tobytes() for row in split_id_rows(ids)
                ),
                "decoded_sha256": _sha256_digests(
                    text.encode() for text in decode_all(processor, ids)
                ),
            } | {name: encoded.field(name) for name in keep}
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema_fields = [
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
        *(f"{name} array<int>" for name in keep),
    ]
    return arrow_udf(compute_digests, ", ".join(schema_fields))(model.encode("text"))


def _sha256_digests(values: Iterator[bytes]) -> pa.Array:
    return pa.array([hashlib.sha256(value).hexdigest() for value in values])


def _span_summary_columns(
    spans_column: str, exclude_flag: str, kinds: Sequence[str]
) -> list[Column]:
    """Build per-kind counts and a digest of spans without `exclude_flag`, plus all `spans` as "kind:start:end,..."."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter(spans_column, lambda span: ~span[exclude_flag])
    return [
        *map(count_kind, kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col(spans_column)).alias("spans"),
    ]
