"""Per-text counts and the feature vector derived from them for the quality models."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, log, sqrt

from blotter.llm.batches import (
    TextBatch,
    TokenBatch,
    build_alphabet,
    changes,
    combine,
    hash_ranges,
    map_text_batches,
    rolling_reduce,
    to_struct_array,
)

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_letters",
    "n_capitals",
    "n_digits",
)
DIMENSIONS = 9

_SYMBOLS = "#*$%&|<>"
_REPEAT_WIDTH = 3
_CLASSES = _SPACE, _SYMBOL, _CAPITAL, _OTHER_LETTER, _DIGIT, _OTHER = range(6)


def text_counts() -> Column:
    """Return a struct of `COUNT_FIELDS` computed over the full `text`, all 0 if it is null or empty.

    Words are delimited by ASCII whitespace, and `word_chars` counts their code points. Symbols are the
    characters #*$%&|<>. Only non-blank lines are counted; `n_dup_lines` counts duplicates of an earlier line.
    `n_repeat_words` counts the words covered by a trigram that occurs more than once in the text.
    """
    return map_text_batches(
        _compute_text_counts, ", ".join(f"{name} long" for name in COUNT_FIELDS)
    )


def statistic_vector(counts: Column) -> Column:
    """Return `DIMENSIONS` features that are approximately normally distributed for prose of any length.

    Ratios are log-transformed and proportions use the arcsine square root transform. Each feature is then divided
    by a difference too small to indicate quality, so 1 is a sensible variance floor for all features.
    """

    def log_ratio(count: Column, total: Column) -> Column:
        return log((count + 1) / (total + 1))

    def arcsine_sqrt(count: Column, total: Column) -> Column:
        return asin(sqrt(count / (total + 1)))

    n_punctuation = (
        counts.word_chars - counts.n_letters - counts.n_digits - counts.n_symbols
    )
    return F.array(
        log_ratio(counts.word_chars, counts.n_words) / 0.1,
        log_ratio(counts.n_words, counts.n_lines) / 1.0,
        log(counts.n_distinct_words + 2) / log(counts.n_words + 2) / 0.04,
        arcsine_sqrt(counts.n_symbols, counts.word_chars) / 0.03,
        arcsine_sqrt(counts.n_capitals, counts.n_letters) / 0.08,
        arcsine_sqrt(counts.n_digits, counts.word_chars) / 0.08,
        arcsine_sqrt(n_punctuation, counts.word_chars) / 0.05,
        arcsine_sqrt(counts.n_dup_lines, counts.n_lines) / 0.25,
        arcsine_sqrt(counts.n_repeat_words, counts.n_words) / 0.25,
    )


def _compute_text_counts(array: pa.Array) -> pa.Array:
    texts = TextBatch(array)
    words = texts.words()
    n_words = np.diff(words.bounds)
    word_text_ids = np.repeat(np.arange(len(array)), n_words)
    line_text_ids, line_hashes = _lines(texts, words)
    char_counts = _character_counts(texts)

    def count_per_text(text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, minlength=len(array))

    def count_distinct(text_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        keys = combine(text_ids, hashes)
        order = np.argsort(keys)
        return count_per_text(text_ids[order[changes(keys[order])]])

    def count_chars(classes: Iterable[int]) -> np.ndarray:
        return char_counts[:, list(classes)].sum(axis=1)

    return to_struct_array(
        n_words=n_words,
        word_chars=count_chars(set(_CLASSES) - {_SPACE}),
        n_symbols=count_chars([_SYMBOL]),
        n_dup_lines=count_per_text(line_text_ids)
        - count_distinct(line_text_ids, line_hashes),
        n_repeat_words=count_per_text(word_text_ids[_repeated_window_mask(words)]),
        n_lines=count_per_text(line_text_ids),
        n_distinct_words=count_distinct(word_text_ids, words.hashes),
        n_letters=count_chars([_CAPITAL, _OTHER_LETTER]),
        n_capitals=count_chars([_CAPITAL]),
        n_digits=count_chars([_DIGIT]),
    )


def _lines(texts: TextBatch, words: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each non-blank line."""
    ends = np.flatnonzero(texts.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_words = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts, ends = starts[has_words], ends[has_words]
    return np.searchsorted(texts.bounds, starts, "right") - 1, hash_ranges(
        texts.data, starts, ends
    )


def _character_counts(texts: TextBatch) -> np.ndarray:
    code_points, bounds = texts.code_points()
    alphabet = build_alphabet(code_points)
    n_texts = len(bounds) - 1
    class_masks = {
        _SPACE: np.isin(alphabet, list(" \t\n\v\f\r")),
        _SYMBOL: np.isin(alphabet, list(_SYMBOLS)),
        _CAPITAL: np.char.isupper(alphabet) & np.char.isalpha(alphabet),
        _OTHER_LETTER: np.char.isalpha(alphabet),
        _DIGIT: np.char.isdecimal(alphabet),
    }
    bin_indices = np.select(list(class_masks.values()), list(class_masks), _OTHER).take(
        code_points
    )
    bin_indices += np.repeat(np.arange(n_texts) * len(_CLASSES), np.diff(bounds))
    return np.bincount(bin_indices, minlength=n_texts * len(_CLASSES)).reshape(
        n_texts, -1
    )


def _repeated_window_mask(words: TokenBatch) -> np.ndarray:
    text_ids, starts = words.windows(_REPEAT_WIDTH)
    keys = combine(text_ids, rolling_reduce(words.hashes, _REPEAT_WIDTH)[starts])
    order = np.argsort(keys)
    duplicates = np.flatnonzero(~changes(keys[order]))
    mask = np.zeros(len(words.hashes), bool)
    mask[
        starts[order[np.concatenate([duplicates, duplicates - 1])], None]
        + np.arange(_REPEAT_WIDTH)
    ] = True
    return mask
