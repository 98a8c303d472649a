"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training takes one pass, with counts pre-aggregated in each task. Scoring takes one pass without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from blotter.llm.batches import (
    TextBatch,
    build_alphabet,
    changes,
    lowercase_code_points,
    map_text_batches,
    sanitize_text,
    iter_slices,
    to_struct_array,
)
from blotter.llm.corpus import with_struct_fields

UNDETERMINED = "und"

# Each language adds 1 MB to the model, so this limits how much data is collected and broadcast.
MAX_LANGUAGES = 256
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
_MAX_LANGUAGES_PER_TASK = 32
_WORD_BOUNDARY = np.uint32(ord(" "))
_BUCKET_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: each language's log prior and log probability for each n-gram bucket."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest_gram: int


def fit_language_model(
    examples: DataFrame, max_ngram_length: int = 4, smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns, ignoring rows with a null `lang` or no letters.

    Duplicate rows count each time. Raises ValueError if `lang` has more than `MAX_LANGUAGES` distinct values.
    """
    examples = examples.filter(col("lang").isNotNull()).select(
        "lang", sanitize_text("text").alias("text")
    )
    languages = sorted(
        row.lang for row in examples.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    indexed_examples = examples.select(
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1, "text"
    )
    totals = (
        indexed_examples.toDF("language", "text")
        .mapInArrow(
            lambda batches: _aggregate_ngram_counts(batches, max_ngram_length),
            "language long, bucket long, count long",
        )
        .groupBy("language", "bucket")
        .sum("count")
    )
    language, bucket, count = (column.to_numpy() for column in totals.toArrow().columns)
    counts = np.zeros((len(languages), _BUCKETS + 1), np.float32)
    counts[language, bucket] = count

    trained_indices = np.flatnonzero(counts[:, _BUCKETS])
    doc_counts = counts[trained_indices, _BUCKETS]
    ngram_weights = counts[trained_indices, :_BUCKETS]
    # Skip buckets unseen in training: they carry no signal, and smoothing would bias them towards the rarest language.
    seen = ngram_weights.any(axis=0)
    smoothed = ngram_weights[:, seen] + smoothing
    ngram_weights[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(
        tuple(languages[i] for i in trained_indices),
        np.log(doc_counts / doc_counts.sum()),
        ngram_weights,
        max_ngram_length,
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the whole text, and `score`, its posterior probability.

    Ties go to the language that sorts first. Null texts and texts without letters get "und" and 0, as do all
    texts if the model had no usable training examples.
    """
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    labels = [*model.languages, UNDETERMINED]
    log_priors = model.log_priors
    max_ngram_length = model.longest_gram

    def predict(texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), len(log_priors))
        scores = np.zeros(len(texts))
        rows, buckets, counts = _count_ngrams(texts, max_ngram_length)
        if len(log_priors) and len(rows):
            starts = np.flatnonzero(changes(rows))
            log_likelihoods = [
                np.add.reduceat(weights.take(buckets) * counts, starts)
                for weights in broadcast_log_probs.value
            ]
            log_joint = np.stack(log_likelihoods, axis=1) + log_priors
            predictions[rows[starts]] = log_joint.argmax(axis=1)
            scores[rows[starts]] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return to_struct_array(
            lang_pred=pa.array(labels).take(predictions), score=scores
        )

    return with_struct_fields(
        docs, map_text_batches(predict, "lang_pred string, score double")
    )


def _count_ngrams(
    texts: pa.Array, max_ngram_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse text-by-bucket count matrix in COO format (rows, columns, counts), sorted by row.

    N-grams are extracted from lowercased runs of letters, each padded with a word boundary on both sides.
    """
    code_points, offsets = TextBatch(texts).code_points()
    alphabet = build_alphabet(code_points)
    normalised = np.where(
        np.char.isalpha(alphabet), lowercase_code_points(alphabet), _WORD_BOUNDARY
    ).take(code_points)
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS, np.diff(offsets)
    )

    # Arrays are indexed by each n-gram's last character. Rolling wraps the last text's word boundary to the front.
    hashes = normalised * _BUCKET_HASH_MULTIPLIER
    is_letter = normalised != _WORD_BOUNDARY
    is_valid, packed_keys = is_letter, []
    for length in range(1, max_ngram_length + 1):
        packed_keys.append((row_bits | (hashes >> (32 - _BUCKET_BITS)))[is_valid])
        hashes = (
            np.roll(hashes ^ (hashes >> 15), 1) + normalised
        ) * _BUCKET_HASH_MULTIPLIER
        is_valid = (
            is_letter | np.roll(is_letter, 1)
            if length == 1
            else np.roll(is_valid & is_letter, 1)
        )

    packed_keys = np.sort(np.concatenate(packed_keys))
    starts = np.flatnonzero(changes(packed_keys))
    unique_keys = packed_keys[starts].astype(np.intp)
    return (
        unique_keys >> _BUCKET_BITS,
        unique_keys & (_BUCKETS - 1),
        np.diff(starts, append=len(packed_keys)),
    )


def _aggregate_ngram_counts(
    batches: Iterator[pa.RecordBatch], max_ngram_length: int
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's n-gram counts by language and bucket. An extra bucket holds the document count."""
    totals = defaultdict(lambda: np.zeros(_BUCKETS + 1, np.int64))

    def flush_totals() -> Iterator[pa.RecordBatch]:
        while totals:
            language, bucket_counts = totals.popitem()
            nonzero_buckets = np.flatnonzero(bucket_counts)
            columns = [
                np.full(len(nonzero_buckets), language),
                nonzero_buckets,
                bucket_counts[nonzero_buckets],
            ]
            yield pa.record_batch(columns, names=["language", "bucket", "count"])

    for batch in batches:
        for batch_slice in iter_slices(batch["text"]):
            rows, buckets, counts = _count_ngrams(
                batch["text"][batch_slice], max_ngram_length
            )
            labels = batch["language"][batch_slice].to_numpy()
            offsets = np.searchsorted(rows, np.arange(len(labels) + 1))
            for row in np.flatnonzero(np.diff(offsets)):
                row_slice, bucket_counts = (
                    slice(offsets[row], offsets[row + 1]),
                    totals[labels[row]],
                )
                bucket_counts[buckets[row_slice]] += counts[row_slice]
                bucket_counts[_BUCKETS] += 1
            if len(totals) > _MAX_LANGUAGES_PER_TASK:
                yield from flush_totals()
    yield from flush_totals()
