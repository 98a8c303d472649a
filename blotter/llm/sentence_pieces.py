"""SentencePiece encoding with source byte offsets, and decoding.

Texts are normalised here so that every byte's source offset can be tracked. The normalised text is split into words,
whose boundaries no piece crosses, and each task caches the sentencepiece library's tokenization of each distinct word.
Piece lengths are then mapped through the tracked offsets to source byte ranges. This takes one pass and no shuffle.
"""

import os
from array import array
from collections.abc import Iterator
from io import BytesIO
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from blotter.llm.batches import (
    TextBatch,
    counts_to_offsets,
    get_binary_buffers,
    to_list_array,
    sanitize_text,
    iter_slices,
    to_struct_array,
)
from blotter.llm.character_map import BEGIN, END, SPACE, SPACE_MARK, Normaliser
from blotter.llm.corpus import with_struct_fields

_WORD_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_LENGTH = 32

# Protobuf field numbers in the model and in its normaliser spec.
_NORMALISER = 3
_COMPILED_MAP = 2
_ADDS_LEADING_SPACE = 3
_SQUEEZES_SPACES = 4
# Appending this to a model clears those three settings, because protobuf uses the last value of a field.
_NO_NORMALISER = bytes(
    [
        _NORMALISER << 3 | 2,
        6,
        _COMPILED_MAP << 3 | 2,
        0,
        _ADDS_LEADING_SPACE << 3,
        0,
        _SQUEEZES_SPACES << 3,
        0,
    ]
)


class PieceModel:
    """A broadcast SentencePiece model. The model file only needs to exist on the driver.

    The model must support byte fallback, define BOS and EOS ids, and have no piece that crosses a word boundary.
    Otherwise a ValueError is raised.
    """

    def __init__(
        self, spark: SparkSession, file_name: str, tokenizer_dir: str | None = None
    ):
        """Load the model from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
        model_proto = Path(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name
        ).read_bytes()
        Codec(model_proto)
        self.serialised = spark.sparkContext.broadcast(model_proto)

    def encode(self, text: Column | str) -> Column:
        """Encode text as a struct of `ids`, including BOS and EOS, and each piece's byte range in `starts` and `ends`."""
        broadcast_model = self.serialised

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = Codec(broadcast_model.value)
            for texts in batches:
                yield from (codec.encode(texts[rows]) for rows in iter_slices(texts))

        return arrow_udf(encode, "ids array<int>, starts array<int>, ends array<int>")(
            sanitize_text(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode a list of token ids to text. A null list decodes to an empty string."""
        broadcast_model = self.serialised

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            processor = SentencePieceProcessor(model_proto=broadcast_model.value)
            return (
                pa.array(decode_all(processor, batch), pa.string()) for batch in batches
            )

        return arrow_udf(decode, "string")(ids)


def with_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add `ids`, identical to the library's encoding of the full text, and UTF-8 byte offsets `starts` and `ends`.

    BOS, EOS and an inserted leading space have empty ranges. When one character produces several pieces, the last
    piece gets its byte range. Null text is encoded like empty text, as just the BOS and EOS ids.
    """
    return with_struct_fields(docs, model.encode("text"))


def split_id_rows(ids: pa.ListArray) -> list[np.ndarray]:
    return np.split(
        ids.flatten().to_numpy(),
        counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())[1:-1],
    )


def decode_all(processor: SentencePieceProcessor, ids: pa.ListArray) -> list[str]:
    return [
        processor.decode(row.tolist()) if len(row) else "" for row in split_id_rows(ids)
    ]


class Codec:
    """Per-task encoder that caches token ids by word."""

    def __init__(self, model_proto: bytes):
        settings = dict(
            _fields(
                b"".join(
                    value
                    for field_number, value in _fields(model_proto)
                    if field_number == _NORMALISER
                )
            )
        )
        flags = (
            bool(settings.get(field_number, True))
            for field_number in (_ADDS_LEADING_SPACE, _SQUEEZES_SPACES)
        )
        self._normaliser = Normaliser(settings.get(_COMPILED_MAP, b""), *flags)
        self._splitter = processor = SentencePieceProcessor(
            model_proto=model_proto + _NO_NORMALISER
        )

        vocab_ids = list(range(processor.vocab_size()))
        pieces = [
            piece.replace(SPACE_MARK, " ").encode()
            for piece in processor.id_to_piece(vocab_ids)
        ]
        is_byte = np.array(processor.is_byte(vocab_ids))
        sentinel_ids = {BEGIN: processor.bos_id(), END: processor.eos_id()}
        crosses_words = any(b" " in piece.lstrip(b" ") for piece in pieces)
        if (
            crosses_words
            or b" " not in pieces
            or not is_byte.any()
            or min(sentinel_ids.values()) < 0
        ):
            raise ValueError(
                "the model must fall back to bytes, have begin and end ids, and keep pieces within words"
            )

        self._lengths = np.where(is_byte, 1, [len(piece) for piece in pieces])
        self._lengths[list(sentinel_ids.values())] = 1
        self._marks = {
            bytes([sentinel]): np.int32(token_id).tobytes()
            for sentinel, token_id in sentinel_ids.items()
        }
        self._known = dict(self._marks)

    def encode(self, texts: pa.Array) -> pa.StructArray:
        data, source_offsets = self._normaliser.normalise(TextBatch(texts))
        previous_bytes = np.roll(data, 1)
        word_starts = np.flatnonzero(
            ((data == SPACE) & (previous_bytes != SPACE))
            | (data >= BEGIN)
            | (previous_bytes == BEGIN)
        )
        words = _to_binary_array(
            np.append(word_starts, len(data)), data
        ).dictionary_encode()
        ids = get_binary_buffers(
            self._packed_ids(words.dictionary).take(words.indices)
        )[0].view(np.int32)

        piece_offsets = counts_to_offsets(self._lengths.take(ids))[:-1]
        eos_indices = np.flatnonzero(data.take(piece_offsets) == END)
        starts = source_offsets.take(piece_offsets)
        ends = np.roll(starts, -1)
        ends[eos_indices] = starts[eos_indices]
        row_offsets = np.concatenate([[0], eos_indices + 1])
        return to_struct_array(
            ids=to_list_array(row_offsets, ids),
            starts=to_list_array(row_offsets, starts),
            ends=to_list_array(row_offsets, ends),
        )

    def _packed_ids(self, distinct_words: pa.Array) -> pa.Array:
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known = dict(self._marks)
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, words))
        for index in (index for index, ids in enumerate(packed) if ids is None):
            word = words[index]
            packed[index] = array("i", self._splitter.encode(word)).tobytes()
            if len(word) <= _MAX_CACHED_WORD_LENGTH:
                self._known[word] = packed[index]
        return pa.array(packed, pa.binary())


def _to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message with only varint and length-delimited fields."""
    stream = BytesIO(message)

    def read_varint() -> int:
        [byte] = stream.read(1)
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, stream.read(read_varint()) if wire_type else read_varint()
