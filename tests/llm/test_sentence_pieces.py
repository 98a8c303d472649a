import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from blotter.llm.corpus import read_documents
from blotter.llm.queries import PIECE_MODEL, piece_round_trips
from blotter.llm.sentence_pieces import Codec, PieceModel, with_pieces
from tests.llm.corpora import (
    assert_other_columns_preserved,
    edge_case_rows,
    make_corpus,
)

# Protobuf fragment that enables remove_extra_whitespaces when appended to a serialised model.
REMOVE_EXTRA_WHITESPACE_SPEC = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def serialised() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL).read_bytes()


def serialize_character_map(rule: str) -> bytes:
    """Return the bytes to append to a model so it uses one of SentencePiece's precompiled character maps."""
    normalizer = SentencePieceNormalizer(
        rule_name=rule, add_dummy_prefix=True, escape_whitespaces=True
    )
    return normalizer.serialized_model_proto()


@pytest.mark.parametrize(
    "squeezing", [b"", REMOVE_EXTRA_WHITESPACE_SPEC], ids=["spaces", "squeezed"]
)
@pytest.mark.parametrize("rule", [None, "nmt_nfkc", "nfkc_cf"])
def test_ids_and_byte_offsets_match_sentencepiece(serialised, rule, squeezing):
    model = serialised + (serialize_character_map(rule) if rule else b"") + squeezing
    reference = SentencePieceProcessor(model_proto=model)
    codec = Codec(model)
    rng = random.Random(0)
    parts = [
        *"  ae.\n\t\r▁😀ﬃ①ｶﾞ½¨한",
        *"\u0301\u0323\u1100\u1161\u11a8\u3000\u200b\x00\x01\ufffd",
    ]
    parts += ["The", "ing", "<s>", " " * 20]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    for text, actual in zip(
        texts, codec.encode(pa.array(texts)).to_pylist(), strict=True
    ):
        assert actual["ids"] == reference.encode(
            text, add_bos=True, add_eos=True
        ), repr(text)
        expected_offsets = reference.encode_as_offset_mapping(text.encode())["offsets"]
        assert list(zip(actual["starts"], actual["ends"]))[1:-1] == list(
            map(tuple, expected_offsets)
        ), repr(text)


def test_edge_case_rows_round_trip_losslessly(spark):
    model = PieceModel(spark, PIECE_MODEL)
    rows = (
        with_pieces(make_corpus(spark, edge_case_rows()), model)
        .withColumn("decoded", model.decode("ids"))
        .collect()
    )
    assert len(rows) == len(edge_case_rows())
    assert_other_columns_preserved(rows)
    for row in rows:
        text_bytes = (row.text or "").encode()
        assert (
            row.decoded.encode()
            == text_bytes
            == b"".join(
                text_bytes[start:end] for start, end in zip(row.starts, row.ends)
            )
        )
    assert with_pieces(make_corpus(spark, []), model).isEmpty()


def test_report_matches_sentencepiece(spark, town, serialised):
    reference = SentencePieceProcessor(model_proto=serialised)
    for row in (
        piece_round_trips(spark, town)
        .join(read_documents(spark, town), "doc_id")
        .collect()
    ):
        ids = reference.encode(row.text, add_bos=True, add_eos=True)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = reference.decode(ids).encode()
        assert row[1:4] == (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(decoded).hexdigest(),
        )
