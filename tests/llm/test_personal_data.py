"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from blotter.llm.corpus import read_documents
from blotter.llm.disguises import PREFILTER_PATTERN
from blotter.llm.personal_data import (
    PII_KINDS,
    find_personal_data,
    with_personal_data,
    redact_personal_data,
)
from blotter.llm.queries import personal_data_spans
from tests.llm.corpora import (
    assert_other_columns_preserved,
    edge_case_rows,
    make_corpus,
)

OBFUSCATED_PII = [
    ("email", "jo.doe [at] example [dot] com", "jo.doe@example.com"),
    ("email", "jo(at)example(.)org", "jo@example.org"),
    ("email", "jo AT mail DOT example DOT com", "jo@mail.example.com"),
    ("email", "jo at example [dot] de", "jo@example.de"),
    ("email", "jo.54 at mail6.example.com", "jo.54@mail6.example.com"),
    ("email", "jo @ example.com", "jo@example.com"),
    ("email", "jо＠exаmple．com", "jo@example.com"),
    ("email", "jo\u200b@\u200bexample.com", "jo@example.com"),
    ("email", "ﬁn arroba example punto com", "fin@example.com"),
    ("ip", "192[.]0[.]2[.]7", "192.0.2.7"),
    ("ip", "one nine two dot zero dot two dot seven", "192.0.2.7"),
    ("card", "４１１１ １１１１ １１１１ １１１１", "4111 1111 1111 1111"),
    ("card", "4l11 1111 1111 111I", "4111 1111 1111 1111"),
    ("card", "four" + " one" * 15, "4111111111111111"),
    ("phone", "plus one two zero two five-five-five zero one four two", "+12025550142"),
    ("phone", "+1 (202) five five five 𝟎𝟏𝟒𝟐", "+1 (202) 555 0142"),
    ("phone", "+33 un deux trois 45 67 89", "+33 123 45 67 89"),
]


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(candidate: str) -> str:
        return re.sub("[^0-9]", "", candidate)

    def is_luhn_valid(number: str) -> bool:
        return (
            sum(
                sum(map(int, str(int(digit) << i % 2)))
                for i, digit in enumerate(reversed(number))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate: 14 <= len(extract_digits(candidate)) <= 19
            and is_luhn_valid(extract_digits(candidate)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(("kind", "written", "value"), OBFUSCATED_PII)
def test_obfuscated_pii_maps_to_original_offsets(kind, written, value):
    text = f"😀 ﬃ\u00ad so: {written}; thanks"
    [actual] = [finding for finding in find_personal_data(text) if finding.disguised]
    assert (actual.kind, text[actual.start : actual.end], actual.value) == (
        kind,
        written,
        value,
    )


@pytest.mark.parametrize(
    "text",
    [
        "look at the dot product",
        "read it at example.com",
        "meet @ 5.30",
        "one or two",
        "v1.2.3 at 9 pm",
        "two " * 17,
    ],
)
def test_no_false_positives_on_ordinary_text(text):
    assert find_personal_data(text) == []


def test_unobfuscated_findings_match_reference_and_prefilter_has_no_false_negatives():
    rng = random.Random(0)
    parts = [
        *"a@._+- ()0٣",
        "@b.c",
        "1.",
        "255.",
        "256",
        "0007",
        "4111 ",
        "1111",
        "+1 20",
    ]
    parts += [" at ", " dot ", "com", "two "]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(20_000)]
    for text, passes_prefilter in zip(
        texts, pc.match_substring_regex(pa.array(texts), PREFILTER_PATTERN).to_pylist()
    ):
        findings = find_personal_data(text)
        assert [
            finding[:3] for finding in findings if not finding.disguised
        ] == reference_spans(text)
        assert passes_prefilter or not findings


def test_handles_edge_case_rows_and_long_repetitive_text(spark):
    repetitive_texts = [
        "1" * 200_000,
        "1." * 100_000,
        "a" * 200_000 + "@",
        "one " * 50_000,
        "a at " * 50_000,
    ]
    texts = [
        *repetitive_texts,
        "0" * 5000 + "1.2.3.4",
        *(obfuscated for _, obfuscated, _ in OBFUSCATED_PII),
    ]
    rows = with_personal_data(
        make_corpus(spark, [*edge_case_rows(), *enumerate(texts)])
    ).collect()
    assert len(rows) == len(edge_case_rows()) + len(texts)
    assert all(
        list(map(tuple, row.personal_data)) == find_personal_data(row.text or "")
        for row in rows
    )
    assert_other_columns_preserved(rows)
    assert with_personal_data(make_corpus(spark, [])).isEmpty()


def test_redaction(spark):
    docs = make_corpus(
        spark,
        [
            (1, "é jo [at] example.com or 192.0.2.7@example.com!"),
            (2, None),
            (3, "fine"),
        ],
    )
    assert [
        row.text for row in redact_personal_data(docs).orderBy("doc_id").collect()
    ] == [
        "é <email> or <email>!",
        None,
        "fine",
    ]


def test_report_matches_reference_spans(spark, town):
    for row in (
        personal_data_spans(spark, town)
        .join(read_documents(spark, town), "doc_id")
        .collect()
    ):
        spans = reference_spans(row.text)
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
            serialised_spans,
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in PII_KINDS
        )
