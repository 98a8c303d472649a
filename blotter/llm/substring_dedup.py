"""Seed-and-extend deduplication of long passages that already appear in an earlier document.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) assigns each minimum-length window an anchor: its word n-gram with
the smallest hash. Identical windows have the same anchor, and about twenty consecutive windows share one.
A seed is one occurrence of an anchor, and its `stretch` hashes the span of words that those windows cover.

Each seed is joined only to the first seed with the same anchor, and the match is extended in both directions. A window
left uncovered might still match another later seed, so it is reseeded with its full hash. The result is exact, and a
passage that appears in n documents takes n comparisons.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_set,
    count,
    inline,
    lit,
    size,
    struct,
    when,
)

from blotter.llm.batches import (
    TextBatch,
    changes,
    combine,
    group_values_by_text,
    members,
    map_text_batches,
    sanitize_text,
    iter_slices,
    rolling_reduce,
    to_struct_array,
)
from blotter.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_key_exprs,
    temp_column_name,
    with_struct_fields,
    with_lookup,
)
from blotter.operators.joins import lookup_join
from blotter.scratch import materialize, temporary_results

_SPAN_KEY_COLUMNS = [*DOC_KEY_COLUMNS, "start", "end"]
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class PassageDedupConfig:
    """`least_words` is the minimum length of a duplicate passage. `anchor_words` affects performance, not results."""

    least_words: int = 50
    anchor_words: int = 10

    def __post_init__(self):
        if not 0 < self.anchor_words <= self.least_words:
            raise ValueError("anchor_words must lie between 1 and least_words")


def remove_duplicate_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove from `text` every window of `least_words` words that also appears in a document with a smaller `doc_id`.

    Words are delimited by ASCII whitespace and compared verbatim, and windows are matched against the original input.
    Adds `removed`, the maximal spans of removed words (`start` and exclusive `end` word offsets), and `n_removed`, their
    total word count. Each word is removed with its trailing whitespace; everything else, including null text, is
    unchanged. Rows with the same id are not deduplicated against each other, and rows with a null id are never matched.
    """
    temp_column = temp_column_name()
    duplicate_spans = _find_duplicate_spans(docs, config)
    joined_df = with_lookup(
        docs,
        doc_key_exprs(),
        duplicate_spans,
        lambda row: struct(row["spans"].alias(temp_column)),
    )
    affected_text = when(col(temp_column).isNotNull(), col("text"))
    deduplicated_df = joined_df.withColumn(
        temp_column,
        _remove_duplicate_windows(config.least_words, affected_text, col(temp_column)),
    )
    removed = col(temp_column)["removed"]
    result = struct(
        when(size(removed) > 0, col(temp_column)["text"])
        .otherwise(col("text"))
        .alias("text"),
        removed.alias("removed"),
        aggregate(
            removed, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        ).alias("n_removed"),
    )
    return with_struct_fields(deduplicated_df, result).drop(temp_column)


def _find_duplicate_spans(docs: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return duplicate word `spans` per document. A window that repeats within a document may be listed only once."""
    docs = docs.filter(col("doc_id").isNotNull())
    window_size = config.least_words
    with temporary_results(docs.sparkSession) as retain:
        seeds = docs.select(
            *doc_key_exprs(), _extract_seeds(config).alias("seeds")
        ).select(*DOC_KEY_COLUMNS, inline("seeds"))
        matches = _with_first_seed(seeds)
        # Seeds with equal span hashes match in full and need no extension.
        full_matches = matches.filter(
            "stretch = first.stretch AND first.doc_id < doc_id"
        )
        extended_matches = _extend_seed_matches(
            docs, matches.filter("stretch != first.stretch"), window_size
        )
        partial_matches = extended_matches.filter(
            f"source_id < doc_id AND `end` - start >= {window_size}"
        )
        reseeded_matches = _find_duplicate_windows(
            extended_matches.filter("seeds > 2").select(
                *DOC_KEY_COLUMNS, inline("uncovered")
            ),
            window_size,
        )

        spans = (
            full_matches.select(*_SPAN_KEY_COLUMNS)
            .union(partial_matches.select(*_SPAN_KEY_COLUMNS))
            .union(reseeded_matches.select(*_SPAN_KEY_COLUMNS))
        )
        return retain(_collect_spans_by_document(spans))


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_set(struct("start", "end")).alias("spans")
    )


def _extract_seeds(config: PassageDedupConfig) -> Column:
    """Extract seeds from `text`: the `anchor` hash, its `offset`, and the span's `start`, `end` and hash (`stretch`)."""
    window_size = config.least_words
    anchor_words = config.anchor_words

    def winnow(texts: pa.Array) -> pa.Array:
        words = TextBatch(texts).words()
        text_indices, window_starts = words.windows(window_size)
        anchor_hashes = rolling_reduce(words.hashes, anchor_words)
        window_hashes = rolling_reduce(words.hashes, window_size)[window_starts]
        sort_keys = anchor_hashes & ~_POSITION_MASK | np.arange(
            len(anchor_hashes), dtype=np.uint64
        )
        anchor_positions = (
            rolling_reduce(sort_keys, window_size - anchor_words + 1, np.minimum)[
                window_starts
            ]
            & _POSITION_MASK
        ).astype(np.int64)

        first_windows = np.flatnonzero(changes(anchor_positions))
        last_windows = (
            first_windows + np.diff(first_windows, append=len(anchor_positions)) - 1
        )
        # A seed's span is shorter than two windows, so its first and last windows cover it.
        span_hashes = combine(
            combine(window_hashes[first_windows], window_hashes[last_windows]),
            last_windows - first_windows,
        )
        # Deduplicate spans within each text, keeping the first occurrence.
        unique_indices = np.sort(
            np.unique(
                combine(text_indices[first_windows], span_hashes), return_index=True
            )[1]
        )
        first_windows = first_windows[unique_indices]
        last_windows = last_windows[unique_indices]
        starts = (
            window_starts[first_windows] - words.bounds[text_indices[first_windows]]
        )
        seeds = to_struct_array(
            anchor=anchor_hashes[anchor_positions[first_windows]],
            start=starts.astype(np.int32),
            end=(starts + last_windows - first_windows + window_size).astype(np.int32),
            offset=(
                anchor_positions[first_windows] - window_starts[first_windows]
            ).astype(np.int32),
            stretch=span_hashes[unique_indices],
        )
        return group_values_by_text(text_indices[first_windows], len(texts), seeds)

    return map_text_batches(
        winnow,
        "array<struct<anchor long, start int, end int, offset int, stretch long>>",
    )


def _with_first_seed(seeds: DataFrame) -> DataFrame:
    """Join each seed to its anchor's `first` seed and seed count (`seeds`), excluding the first seed itself."""
    seed = struct(*DOC_KEY_COLUMNS, "start", "end", "offset", "stretch")
    with temporary_results(seeds.sparkSession) as retain:
        seeds = materialize(seeds)
        first_seeds = seeds.groupBy("anchor").agg(
            F.min(seed).alias("first"), count("*").alias("seeds")
        )
        shared_anchors = materialize(first_seeds.filter("seeds > 1"))
        return retain(
            lookup_join(seeds, shared_anchors, ["anchor"]).filter(seed != col("first"))
        )


def _extend_seed_matches(
    docs: DataFrame, matches: DataFrame, window_size: int
) -> DataFrame:
    """Extend each seed's match with the first seed, returning its `start`, `end` and any `uncovered` windows."""
    first_span_key = struct(
        *(col("first")[name].alias(name) for name in _SPAN_KEY_COLUMNS)
    )
    span_keys = matches.select(
        inline(array(struct(*_SPAN_KEY_COLUMNS), first_span_key))
    )
    with temporary_results(docs.sparkSession) as retain:
        span_words = _read_span_words(docs, span_keys)
        matches_with_words = lookup_join(
            matches.withColumn("first_place", first_span_key),
            span_words,
            _SPAN_KEY_COLUMNS,
        )
        first_span_words = span_words.select(
            struct(*_SPAN_KEY_COLUMNS).alias("first_place"),
            col("words").alias("first_words"),
        )
        extended_matches = lookup_join(
            matches_with_words, first_span_words, ["first_place"], costly_facts=True
        ).withColumn("match", _extend_from_anchor(window_size))
        return retain(
            extended_matches.select(
                *DOC_KEY_COLUMNS,
                col("first.doc_id").alias("source_id"),
                "seeds",
                "match.*",
            )
        )


def _read_span_words(docs: DataFrame, span_keys: DataFrame) -> DataFrame:
    """Return the distinct rows of `span_keys`, each with its document's `words` from `start` to `end`."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            texts = TextBatch(chunk["text"])
            spans = chunk["spans"].flatten()
            words, (text_indices, _) = texts.words(), members(
                chunk["spans"].value_lengths().to_numpy()
            )
            starts = words.starts[
                words.bounds[text_indices] + spans.field("start").to_numpy()
            ]
            ends = words.ends[
                words.bounds[text_indices] + spans.field("end").to_numpy() - 1
            ]
            data = texts.data.tobytes()
            passages = pa.array(
                [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
                pa.string(),
            )
            columns = [
                *chunk.select(DOC_KEY_COLUMNS).take(text_indices).columns,
                *spans.flatten(),
                passages,
            ]
            yield pa.record_batch(
                columns, names=[*DOC_KEY_COLUMNS, "start", "end", "words"]
            )

    spans_by_doc = materialize(_collect_spans_by_document(span_keys))
    matched_docs = (
        docs.select(*doc_key_exprs(), "text")
        .join(spans_by_doc, list(DOC_KEY_COLUMNS))
        .withColumn("text", sanitize_text("text"))
    )
    schema = span_keys.withColumn("words", lit("")).schema
    return materialize(
        matched_docs.mapInArrow(extract_passages, schema).dropDuplicates(
            span_keys.columns
        )
    )


def _extend_from_anchor(window_size: int) -> Column:
    """Extend the match between `words` and `first_words` from the anchor to the first mismatch on each side."""

    def extend_matches(
        words: pa.Array, first_words: pa.Array, *offset_arrays: pa.Array
    ) -> pa.Array:
        words = TextBatch(words).words()
        first_words = TextBatch(first_words).words()
        span_starts, anchor_offsets, first_anchor_offsets = (
            values.to_numpy() for values in offset_arrays
        )
        text_indices, positions = members(np.diff(words.bounds))
        aligned_indices = (
            positions
            + (first_anchor_offsets - anchor_offsets + first_words.bounds[:-1])[
                text_indices
            ]
        )
        is_out_of_bounds = (aligned_indices < first_words.bounds[text_indices]) | (
            aligned_indices >= first_words.bounds[text_indices + 1]
        )
        is_mismatch = is_out_of_bounds | (
            words.hashes != first_words.hashes.take(aligned_indices, mode="clip")
        )

        left = np.zeros(len(span_starts), np.int64)
        right = np.diff(words.bounds)
        is_left_mismatch = is_mismatch & (positions < anchor_offsets[text_indices])
        is_right_mismatch = is_mismatch & (positions >= anchor_offsets[text_indices])
        np.maximum.at(
            left, text_indices[is_left_mismatch], positions[is_left_mismatch] + 1
        )
        np.minimum.at(
            right, text_indices[is_right_mismatch], positions[is_right_mismatch]
        )

        text_indices, window_starts = words.windows(window_size)
        positions = window_starts - words.bounds[text_indices]
        is_uncovered = (positions < left[text_indices]) | (
            positions + window_size > right[text_indices]
        )
        starts = (positions + span_starts[text_indices])[is_uncovered].astype(np.int32)
        uncovered = to_struct_array(
            start=starts,
            window=rolling_reduce(words.hashes, window_size)[
                window_starts[is_uncovered]
            ],
        )
        start = (span_starts + left).astype(np.int32)
        end = (span_starts + right).astype(np.int32)
        return to_struct_array(
            start=start,
            end=end,
            uncovered=group_values_by_text(
                text_indices[is_uncovered], len(span_starts), uncovered
            ),
        )

    extend_udf = arrow_udf(
        extend_matches,
        "start int, end int, uncovered array<struct<start int, window long>>",
    )
    return extend_udf("words", "first_words", "start", "offset", "first.offset")


def _find_duplicate_windows(windows: DataFrame, window_size: int) -> DataFrame:
    """Return the rows of `windows` whose hash also appears in a row with a smaller `doc_id`."""
    doc_id_ranges = windows.groupBy("window").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    shared_windows = materialize(
        doc_id_ranges.filter("first_id < last_id").drop("last_id")
    )
    return (
        lookup_join(windows, shared_windows, ["window"])
        .filter("first_id < doc_id")
        .withColumn("end", col("start") + window_size)
    )


def _remove_duplicate_windows(window_size: int, text: Column, spans: Column) -> Column:
    """Remove every window that matches one within `spans`, returning the remaining `text` and the `removed` spans."""

    def remove_windows(text_array: pa.Array, spans: pa.Array) -> pa.Array:
        texts = TextBatch(text_array)
        words, flat_spans = texts.words(), spans.flatten()
        span_text_indices, _ = members(spans.value_lengths().fill_null(0).to_numpy())
        starts, ends = (
            words.bounds[span_text_indices] + flat_spans.field(name).to_numpy()
            for name in ("start", "end")
        )
        span_indices, positions = members(ends - starts - window_size + 1)
        window_hashes, (text_indices, window_starts) = rolling_reduce(
            words.hashes, window_size
        ), words.windows(window_size)
        duplicate_keys = combine(
            span_text_indices[span_indices],
            window_hashes[starts[span_indices] + positions],
        )
        is_duplicate = np.isin(
            combine(text_indices, window_hashes[window_starts]), duplicate_keys
        )
        text_indices, window_starts = (
            text_indices[is_duplicate],
            window_starts[is_duplicate],
        )

        is_span_start = changes(text_indices) | (
            np.diff(window_starts, prepend=0) > window_size
        )
        text_indices, starts, ends = (
            text_indices[is_span_start],
            window_starts[is_span_start],
            window_starts[np.roll(is_span_start, -1)] + window_size,
        )
        text_ends = texts.bounds[1:] - 1
        removal_ends = np.minimum(
            np.append(words.starts, len(texts.data))[ends], text_ends[text_indices]
        )
        retained_ranges = [
            [[start, end]]
            for start, end in zip(texts.bounds.tolist(), text_ends.tolist())
        ]
        for text_index, start, end in zip(
            text_indices.tolist(), words.starts[starts].tolist(), removal_ends.tolist()
        ):
            retained_ranges[text_index].append(
                [end, retained_ranges[text_index][-1][1]]
            )
            retained_ranges[text_index][-2][1] = start
        data = texts.data.tobytes()
        deduplicated_texts = pa.array(
            [
                b"".join(data[start:end] for start, end in ranges)
                for ranges in retained_ranges
            ],
            pa.string(),
        )
        starts, ends = (
            (offsets - words.bounds[text_indices]).astype(np.int32)
            for offsets in (starts, ends)
        )
        return to_struct_array(
            text=deduplicated_texts,
            removed=group_values_by_text(
                text_indices, len(text_array), to_struct_array(start=starts, end=ends)
            ),
        )

    def process_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            yield from (
                remove_windows(texts[rows], spans[rows]) for rows in iter_slices(texts)
            )

    remove_udf = arrow_udf(
        process_batches, "text string, removed array<struct<start int, end int>>"
    ).asNondeterministic()
    return remove_udf(sanitize_text(text), spans)
