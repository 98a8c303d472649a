"""PII detection and redaction for plain or obfuscated email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the original text and again after deobfuscation. Additional matches from the second run are
mapped back to source offsets. Processing takes one pass without a shuffle, in time linear in the text length.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from blotter.llm.batches import map_text_batches
from blotter.llm.disguises import PREFILTER_PATTERN, deobfuscate

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind stops the search from retrying every suffix of a long run.
_EMAIL_AFTER_BREAK = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    value: str
    disguised: bool


_FINDINGS_SCHEMA = (
    "array<struct<kind string, start int, end int, value string, disguised boolean>>"
)
_FINDING_TYPES = (pa.string(), pa.int32(), pa.int32(), pa.string(), pa.bool_())


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Add `personal_data`, all PII findings in the text, sorted by start, then `PII_KINDS` order, then end.

    Each finding has a `kind`, `start` and exclusive `end` offsets in source code points, a deobfuscated `value` and a
    `disguised` flag. Findings of different kinds may overlap. Null or empty text gives an empty list.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _findings_per_text(texts),
            pa.list_(pa.struct(zip(Finding._fields, _FINDING_TYPES))),
        )

    return docs.withColumn(
        "personal_data", map_text_batches(detect_batch, _FINDINGS_SCHEMA)
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each finding in `text` with a placeholder for its kind, such as "<email>".

    Overlapping findings share one placeholder. Null text stays null.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact, texts.to_pylist(), _findings_per_text(texts)), pa.string()
        )

    return docs.withColumn(
        "text", when(col("text").isNotNull(), map_text_batches(redact_batch, "string"))
    )


def find_personal_data(text: str) -> list[Finding]:
    matches = {
        (kind, *match.span()): (match[0], False) for kind, match in _detect_pii(text)
    }
    deobfuscated = deobfuscate(text)
    if deobfuscated.text != text:
        for kind, match in _detect_pii(deobfuscated.text):
            # A single repeated number word is a false positive, even if it passes card validation.
            if len(set(match[0])) > 1:
                matches.setdefault(
                    (kind, *deobfuscated.source_of(*match.span())), (match[0], True)
                )
    findings = (
        Finding(*kind_and_span, *details) for kind_and_span, details in matches.items()
    )
    return sorted(
        findings,
        key=lambda finding: (finding.start, PII_KINDS.index(finding.kind), finding.end),
    )


def _findings_per_text(texts: pa.Array) -> list[list[Finding]]:
    findings = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN)):
        findings[row] = find_personal_data(texts[row].as_py())
    return findings


def _redact(text: str, findings: list[Finding]) -> str:
    pieces, offset = [], 0
    for finding in findings:
        if finding.start >= offset:
            pieces += [text[offset : finding.start], f"<{finding.kind}>"]
        offset = max(offset, finding.end)
    return "".join([*pieces, text[offset:]])


def _detect_pii(text: str) -> Iterator[tuple[str, re.Match]]:
    """Yield the leftmost non-overlapping matches of each PII kind.

    A match that fails validation is discarded without retrying a shorter span.
    """
    yield from (("email", match) for match in _find_emails(text))
    yield from (
        ("ip", match)
        for match in _IP.finditer(text)
        if all(map(_is_octet, match[0].split(".")))
    )
    yield from (
        ("card", match)
        for match in _CARD.finditer(text)
        if _is_valid_card_number(_extract_digits(match[0]))
    )
    yield from (
        ("phone", match)
        for match in _PHONE.finditer(text)
        if 10 <= len(_extract_digits(match[0])) <= 15
    )


def _find_emails(text: str) -> Iterator[re.Match]:
    offset, last_at_index = 0, text.rfind("@")
    while offset < last_at_index and (
        match := _EMAIL.match(text, offset) or _EMAIL_AFTER_BREAK.search(text, offset)
    ):
        yield match
        offset = match.end()


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_octet(part: str) -> bool:
    return int(part.lstrip("0")[:4] or 0) <= 255


def _is_valid_card_number(digits: list[int]) -> bool:
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
