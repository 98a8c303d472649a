"""Vectorized text processing within a Spark task, using flat NumPy arrays of characters, words and their hashes.

Hashes are 64-bit and are used in place of the original values.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Intermediate arrays are tens of times larger than their input slice, so this limit bounds worker memory.
_BYTES_PER_SLICE = 512 * 1024
ROWS_PER_SLICE = 4096

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply `func` to slices of a text column in an Arrow UDF. Nulls become empty and invalid UTF-8 becomes U+FFFD."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (func(texts[row_slice]) for row_slice in iter_slices(texts))

    # Mark the UDF nondeterministic so that the optimizer does not re-evaluate it for every filter on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()(
        sanitize_text(text)
    )


def sanitize_text(text: Column | str) -> Column:
    return make_valid_utf8(coalesce(text, lit("")))


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of at most `ROWS_PER_SLICE` rows and roughly 512 KiB, keeping each text whole."""
    weights = np.maximum(
        pc.binary_length(texts).fill_null(0).to_numpy(),
        _BYTES_PER_SLICE // ROWS_PER_SLICE,
    )
    starts = np.flatnonzero(
        changes(counts_to_offsets(weights)[:-1] // _BYTES_PER_SLICE)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


class TokenBatch(NamedTuple):
    """Flattened tokens for a batch of texts. The tokens of text i are at `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first token index of every `width`-token sliding window within a single text."""
        text_indices, positions = members(
            np.maximum(np.diff(self.bounds) - width + 1, 0)
        )
        return text_indices, self.bounds[text_indices] + positions


class TextBatch:
    """Texts in a single UTF-8 buffer, each newline-terminated so that no word or line spans two texts."""

    def __init__(self, texts: pa.Array):
        self._closed = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, self.bounds = get_binary_buffers(self._closed)

    def words(self) -> TokenBatch:
        """Split on ASCII whitespace and return the word hashes with their byte ranges."""
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        return TokenBatch(
            hash_ranges(self.data, starts, ends),
            starts,
            ends,
            np.searchsorted(starts, self.bounds),
        )

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened Unicode code points and each text's offset into them."""
        code_points = np.frombuffer(
            str(self.data, "utf-8").encode("utf-32-le"), np.uint32
        )
        return code_points, counts_to_offsets(pc.utf8_length(self._closed).to_numpy())


def build_alphabet(code_points: np.ndarray) -> np.ndarray:
    """Return all characters up to the largest in the input, for building lookup tables indexed by code point."""
    return np.arange(code_points.max(initial=0) + 1, dtype=np.uint32).view("U1")


def lowercase_code_points(alphabet: np.ndarray) -> np.ndarray:
    """Return the lowercase code point of each character."""
    lowercase = alphabet.copy()
    is_upper = np.char.isupper(alphabet)
    lowercase[is_upper] = np.char.lower(alphabet[is_upper])
    return lowercase.view(np.uint32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def combine(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Hash ordered pairs element-wise. At least one of the inputs must already contain hashes."""
    return mix64(
        one.astype(np.uint64, copy=False) * _HASH_MULTIPLIER
        + other.astype(np.uint64, copy=False)
    )


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte range in 8-byte blocks."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )

    def hash_block(start: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).astype(np.uint64)
        return mix64(mix64(remaining_bytes) ^ (uint64_view[start] << excess_bits))

    lengths = ends - starts
    hashes = hash_block(starts, lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_ranges] - 1) // 8
    range_ids, block_indices = members(extra_block_counts)
    offsets = 8 * block_indices + 8
    block_hashes = hash_block(
        starts[long_ranges][range_ids] + offsets,
        lengths[long_ranges][range_ids] - offsets,
    )
    hashes[long_ranges] += np.add.reduceat(
        block_hashes, counts_to_offsets(extra_block_counts)[:-1]
    )
    return hashes


def rolling_reduce(
    values: np.ndarray, width: int, merge: Callable = combine
) -> np.ndarray:
    """Reduce each sliding window of `width` values with `merge` (a hash by default), doubling the span each pass."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = merge(values[:-step], values[step:])
        current_width = current_width + step
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets in a flat array, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def members(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within that group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sorted_unique_per_group(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each group. Return the remaining values and the distinct count per group."""
    values, (group_ids, _) = values.copy(), members(counts)
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        values[start:end].sort()
    unique_mask = changes(values) | changes(group_ids)
    return values[unique_mask], np.bincount(
        group_ids[unique_mask], minlength=len(counts)
    )


def take_per_group(
    values: np.ndarray, counts: np.ndarray, take_counts: np.ndarray
) -> pa.ListArray:
    """Return a list array holding the first `take_counts[i]` values of each group i."""
    group_ids, positions = members(take_counts)
    return to_list_array(
        counts_to_offsets(take_counts),
        values[counts_to_offsets(counts)[group_ids] + positions],
    )


def get_binary_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a newly created (unsliced) string or binary array."""
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(strings) + 1).astype(np.int64)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [_to_spark_compatible_array(values) for values in fields.values()], list(fields)
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), _to_spark_compatible_array(values)
    )


def group_values_by_text(
    text_indices: np.ndarray, num_texts: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group `values` into one list per text. The inputs must be sorted by text index."""
    return to_list_array(
        np.searchsorted(text_indices, np.arange(num_texts + 1)), values
    )


def _to_spark_compatible_array(values: np.ndarray | pa.Array) -> pa.Array:
    if isinstance(values, pa.Array):
        return values
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)
