"""Batched SentencePiece normalization that tracks the source offset of each byte.

Texts are concatenated into one stream, each terminated by `END`. That byte never occurs in UTF-8, so no rule can
match across texts.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from blotter.llm.batches import TextBatch, members

_ERASED = 0xFD
BEGIN = 0xFE
END = 0xFF
SPACE = 0x20
SPACE_MARK = "▁"


class Stream(NamedTuple):
    """Bytes, each paired with the offset of its source character or rule match in the original text."""

    data: np.ndarray
    origins: np.ndarray

    def without(self, indices: np.ndarray) -> "Stream":
        return (
            Stream(np.delete(self.data, indices), np.delete(self.origins, indices))
            if len(indices)
            else self
        )


@dataclass(frozen=True)
class Normaliser:
    """A model's normalization rules: its precompiled character map (possibly empty) and whitespace options."""

    compiled_map: bytes
    adds_leading_space: bool
    squeezes_spaces: bool

    def normalise(self, texts: TextBatch) -> Stream:
        """Normalize each text and wrap it in `BEGIN` and `END`, using a plain space for the model's space marker."""
        data = texts.data.copy()
        data[texts.bounds[1:] - 1] = END
        is_lead_byte = (data & 0xC0) != 0x80
        char_starts = np.maximum.accumulate(
            np.arange(len(data), dtype=np.int32) * is_lead_byte
        )
        stream = Stream(
            data,
            char_starts
            - np.repeat(texts.bounds[:-1].astype(np.int32), np.diff(texts.bounds)),
        )

        if self.compiled_map:
            stream = _apply_character_map(
                stream, np.flatnonzero(is_lead_byte), self.compiled_map
            )
        prefix_origins = (
            _first_non_space_offsets(stream)
            if self.squeezes_spaces
            else np.zeros(len(texts.bounds) - 1)
        )
        stream = stream.without(np.flatnonzero(stream.data == _ERASED))
        if self.squeezes_spaces:
            follows_separator = np.isin(np.roll(stream.data, 1), (SPACE, END))
            stream = stream.without(
                np.flatnonzero((stream.data == SPACE) & follows_separator)
            )
        stream = _replace_space_marks(stream)
        if self.squeezes_spaces:
            stream = _strip_trailing_spaces(stream)
        return self._opened(stream, prefix_origins)

    def _opened(self, stream: Stream, prefix_origins: np.ndarray) -> Stream:
        starts = np.flatnonzero(np.roll(stream.data, 1) == END)
        # A text emptied by normalization still gets a leading space, unless extra whitespace is being removed.
        has_text = (stream.data[starts] != END) | (
            (stream.origins[starts] > 0) & (not self.squeezes_spaces)
        )
        padded = np.flatnonzero(has_text & self.adds_leading_space)
        rows = np.append(np.arange(len(starts)), padded)
        prefix = np.repeat([BEGIN, SPACE], [len(starts), len(padded)])
        offsets = starts[rows]
        return Stream(
            np.insert(stream.data, offsets, prefix),
            np.insert(stream.origins, offsets, prefix_origins[rows]),
        )


def _apply_character_map(
    stream: Stream, char_starts: np.ndarray, compiled_map: bytes
) -> Stream:
    """Replace the longest matching prefixes from left to right, marking deletions with `_ERASED`.

    The map consists of the trie size, the trie, and the null-terminated replacement strings.
    """
    trie_bytes = int.from_bytes(compiled_map[:4], "little")
    units = np.frombuffer(compiled_map, "<u4", trie_bytes // 4, 4).astype(np.int64)
    replacements = np.frombuffer(compiled_map, np.uint8, offset=4 + trie_bytes)
    lengths, values = _longest_prefix_matches(units, stream.data, char_starts)

    starts = np.flatnonzero(lengths)
    ends = starts + lengths[starts]
    keep_mask = np.ones(len(starts), bool)
    # Only multi-character rules can overlap the next match, and those are rare.
    for match_idx in np.flatnonzero(ends[:-1] > starts[1:]):
        if keep_mask[match_idx]:
            keep_mask[match_idx + 1 : np.searchsorted(starts, ends[match_idx])] = False
    starts = starts[keep_mask]

    # Map each source byte to a range in the combined source and replacement buffer: itself, a replacement or nothing.
    range_starts = np.arange(len(lengths))
    counts = np.ones(len(lengths), np.int64)
    match_idx, positions = members(lengths[starts])
    counts[starts[match_idx] + positions] = 0
    terminators = np.flatnonzero(replacements == 0)
    counts[starts] = np.maximum(
        terminators[np.searchsorted(terminators, values[starts])] - values[starts], 1
    )
    range_starts[starts] = len(lengths) + values[starts]
    source_indices, positions = members(counts)
    buffer = np.concatenate(
        [stream.data, np.where(replacements == 0, np.uint8(_ERASED), replacements)]
    )
    return Stream(
        buffer[range_starts[source_indices] + positions], stream.origins[source_indices]
    )


def _longest_prefix_matches(
    units: np.ndarray, data: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse a double-array trie from all `starts` at once. Return the longest match's length and value per byte."""
    # Decode the bit layout of a Darts trie unit.
    labels = units & 0x800000FF
    has_value = (units & 0x100) > 0
    offsets = (units >> 10) << ((units & 0x200) >> 6)

    lengths, values = np.zeros((2, len(data)), np.int64)
    nodes, depth = np.full(len(starts), offsets[0]), 0
    while len(starts):
        byte = data[starts + depth]
        nodes ^= byte
        has_transition = (labels[nodes] == byte) & (byte != END)
        starts = starts[has_transition]
        nodes = nodes[has_transition]
        depth = depth + 1
        is_key = has_value[nodes]
        nodes = nodes ^ offsets[nodes]
        lengths[starts[is_key]], values[starts[is_key]] = (
            depth,
            units[nodes[is_key]] & 0x7FFFFFFF,
        )
    return lengths, values


def _first_non_space_offsets(stream: Stream) -> np.ndarray:
    non_space_indices = np.flatnonzero(stream.data != SPACE)
    return stream.origins[
        non_space_indices[np.roll(stream.data[non_space_indices], 1) == END]
    ]


def _replace_space_marks(stream: Stream) -> Stream:
    """Replace literal space markers with plain spaces, since the model treats them identically."""
    first, second, third = SPACE_MARK.encode()
    starts = np.flatnonzero(stream.data == first)
    starts = starts[
        (stream.data[starts + 1] == second) & (stream.data[starts + 2] == third)
    ]
    stream.data[starts] = SPACE
    return stream.without(np.concatenate([starts + 1, starts + 2]))


def _strip_trailing_spaces(stream: Stream) -> Stream:
    non_space_indices = np.flatnonzero(stream.data != SPACE)
    is_end = stream.data[non_space_indices] == END
    ends = non_space_indices[is_end]
    trimmed_ends = np.concatenate([[0], non_space_indices[:-1] + 1])[is_end]
    stream.origins[ends] = stream.origins[trimmed_ends]
    text_indices, positions = members(ends - trimmed_ends)
    return stream.without(trimmed_ends[text_indices] + positions)
