"""Text transducers that reverse common PII obfuscations while tracking each character's source offsets."""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# A text edit as (start, end, replacement).
Edit = tuple[int, int, str]

# Maps Cyrillic letters, Greek letters and other symbols to their ASCII lookalikes.
_HOMOGLYPHS = dict(
    zip(
        "асеһіјорѕхуАВСЕНІЈКМОРЅТХ" "αιορνΑΒΕΗΙΚΜΝΟΡΤΧΥΖ" "。·−",
        "acehijopsxyABCEHIJKMOPSTX" "aiopvABEHIKMNOPTXYZ" "..-",
        strict=True,
    )
)
_LETTERS_AS_DIGITS = {"O": "0", "o": "0", "I": "1", "l": "1"}

# The digits 0 to 9 in English, French, German and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT = f"(?:{'|'.join(_DIGITS)})"
_AT = "(?:at|arobase|arroba)"
_DOT = "(?:dot|point|punkt|punto)"
# Common email top-level domains, excluding those that are also ordinary words.
_TLD = "(?:biz|ca|ch|co|com|edu|fr|gov|info|io|mil|net|nl|org|uk)"


def _bracketed(pattern: str) -> str:
    return rf"[\[({{<] ?{pattern} ?[\])}}>]"


_DIGIT_SEPARATOR = rf"(?: {_DOT} | ?{_bracketed(_DOT)} ?|, |[ -])"
_DIGIT_RUN = re.compile(
    rf"(?i)\b(?:plus )?(?:{_DIGIT}|[0-9]++)(?:{_DIGIT_SEPARATOR}(?:{_DIGIT}|[0-9]++)\b)++"
)
_NUMBER_WORD = re.compile(rf"(?i)(plus) |\b({_DIGIT})\b(?:(?:, |[ -])(?={_DIGIT}\b))?")
_MIXED_NUMBER = re.compile(r"(?<![\w@])(?=[OoIl]*+[0-9])[0-9OoIl]++(?![\w@])")
_OBFUSCATED_DOT = rf" ?{_bracketed(f'(?:{_DOT}|[.])')} ?|(?<=\w) {_DOT} (?=\w)"
_DOMAIN_LABEL = "[a-z0-9-]++"
_OBFUSCATED_AT_RE = re.compile(
    rf"(?i) ?{_bracketed(f'(?:{_AT}|@)')} ?"
    rf"| @ (?=(?:{_DOMAIN_LABEL}(?:\.|{_OBFUSCATED_DOT})){{1,8}}[a-z]{{2,}}\b)"
    # A bare "at" is common in prose, so require an obfuscated dot after it or a non-word user name before it.
    rf"| {_AT} (?=(?:{_DOMAIN_LABEL}(?:\.|{_OBFUSCATED_DOT})){{0,8}}{_DOMAIN_LABEL}(?:{_OBFUSCATED_DOT}){_TLD}\b)"
    rf"| {_AT} (?=(?:{_DOMAIN_LABEL}\.){{0,8}}{_DOMAIN_LABEL} ?{_bracketed(f'(?:{_DOT}|[.])')})"
)
_USER_NAME = r"(?<![\w.])[a-z]++[._0-9][\w.]*+(?<!\.)"
_AT_AFTER_USER_NAME = re.compile(
    rf"(?i){_USER_NAME}( {_AT} )(?:{_DOMAIN_LABEL}\.){{1,8}}{_TLD}\b"
)
_OBFUSCATED_DOT_RE = re.compile(f"(?i){_OBFUSCATED_DOT}")

# Matches anything that can normalise to a digit or an at sign. RE2 evaluates it on a whole batch at once.
PREFILTER_PATTERN = (
    rf"(?i)[@＠﹫\pN]|{_DIGIT}{_DIGIT_SEPARATOR}{_DIGIT}|{_bracketed(_AT)}"
    rf"| {_AT} [a-z0-9-]+(?:\.[a-z0-9-]| {_DOT} | ?[\[({{<])|[^\x00-\x7FÀ-ÿ]"
)


class Aligned(NamedTuple):
    """Rewritten text with the source span of each character."""

    text: str
    sources: np.ndarray

    def source_of(self, start: int, end: int) -> tuple[int, int]:
        return int(self.sources[start, 0]), int(self.sources[end - 1, 1])

    def edited(self, edits: Iterable[Edit]) -> "Aligned":
        pieces, sources, offset = [], [], 0
        for start, end, replacement in edits:
            pieces += [self.text[offset:start], replacement]
            sources += [
                self.sources[offset:start],
                np.full((len(replacement), 2), self.source_of(start, end)),
            ]
            offset = end
        if not pieces:
            return self
        return Aligned(
            "".join([*pieces, self.text[offset:]]),
            np.concatenate([*sources, self.sources[offset:]]),
        )


def deobfuscate(text: str) -> Aligned:
    """Apply the transducers in sequence, so that layered obfuscations are also reversed."""
    aligned = Aligned(text, np.arange(len(text))[:, None] + [0, 1])
    for transducer in (
        _homoglyph_edits,
        _letter_to_digit_edits,
        _spelled_digit_edits,
        _at_sign_edits,
        _at_after_user_name_edits,
        _dot_edits,
    ):
        aligned = aligned.edited(transducer(aligned.text))
    return aligned


def _homoglyph_edits(text: str) -> Iterator[Edit]:
    non_ascii = (
        () if text.isascii() else (char for char in set(text) if not char.isascii())
    )
    replacements = {
        char: normalised
        for char in non_ascii
        if (normalised := _normalise_character(char)).isascii()
    }
    if replacements:
        yield from (
            (*match.span(), replacements[match[0]])
            for match in re.finditer(f"[{''.join(replacements)}]", text)
        )


def _normalise_character(char: str) -> str:
    if char.isdecimal():
        return str(unicodedata.decimal(char))
    category_replacements = {"Cf": "", "Pd": "-", "Zs": " "}
    normalised = _HOMOGLYPHS.get(char) or unicodedata.normalize("NFKC", char)
    return category_replacements.get(unicodedata.category(char), normalised)


def _letter_to_digit_edits(text: str) -> Iterator[Edit]:
    for match in _MIXED_NUMBER.finditer(text):
        for offset, char in enumerate(match[0], match.start()):
            if char in _LETTERS_AS_DIGITS:
                yield offset, offset + 1, _LETTERS_AS_DIGITS[char]


def _spelled_digit_edits(text: str) -> Iterator[Edit]:
    for run in _DIGIT_RUN.finditer(text):
        words = list(_NUMBER_WORD.finditer(text, *run.span()))
        # Treat a single "one" or "un" next to a number as prose rather than a digit.
        if len(words) > 1 or any(
            word[1] or (run.start() < word.start() and word.end() < run.end())
            for word in words
        ):
            yield from (
                (
                    *word.span(),
                    "+" if word[1] else _DIGITS.get(word[2].lower(), word[0]),
                )
                for word in words
            )


def _at_sign_edits(text: str) -> Iterator[Edit]:
    return ((*match.span(), "@") for match in _OBFUSCATED_AT_RE.finditer(text))


def _at_after_user_name_edits(text: str) -> Iterator[Edit]:
    return ((*match.span(1), "@") for match in _AT_AFTER_USER_NAME.finditer(text))


def _dot_edits(text: str) -> Iterator[Edit]:
    return ((*match.span(), ".") for match in _OBFUSCATED_DOT_RE.finditer(text))
