"""Tokenise texts into templates: lowercase words, with typed slots replacing numbers, names, units and pronouns."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from blotter.llm.batches import (
    TextBatch,
    TokenBatch,
    build_alphabet,
    changes,
    hash_ranges,
    lowercase_code_points,
    mix64,
)

WORD, NUMBER, NAME, UNIT, PRONOUN = range(5)

# English vocabulary by slot kind. WORD entries often start a sentence and are never treated as names.
_VOCABULARY = {
    WORD: """a after all an and are as at before but by calculate can did do does each every find for from given how
        if in is it its of on or so that the then there these they this to was we were what when where which while who
        why will with you""",
    NUMBER: """zero one two three four five six seven eight nine ten eleven twelve fifteen twenty thirty forty fifty
        sixty seventy eighty ninety hundred thousand million billion dozen half""",
    UNIT: """$ € £ ¥ % ° cent cents dollar dollars euro euros percent degree degrees
        mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet yard yards
        mile miles mph mg g kg gram grams kilogram kilograms ounce ounces lb lbs pound pounds ton tons
        ml liter liters litre litres cup cups gallon gallons
        second seconds minute minutes hour hours day days week weeks month months year years""",
    PRONOUN: "he him his she her hers",
}

_GAP, _LETTER, _DIGIT, _ALONE = range(4)
_SIGNS = "$€£¥%°"
# Scripts from this code point onwards are written without spaces, so each character is its own token.
_FIRST_IDEOGRAPH = "⺀"


class Template(NamedTuple):
    """Tokens with slots hashed by kind only, plus each token's kind and the hash of its literal value."""

    tokens: TokenBatch
    kinds: np.ndarray
    values: np.ndarray


def tokenise_literal_and_template(texts: pa.Array) -> tuple[Template, Template]:
    """Return the literal tokenisation (no slots) and the template tokenisation of the texts.

    Names are detected by capitalisation, so only the literal tokenisation is case-insensitive.
    """
    tokens, is_number, is_capitalised = _tokenise(texts)
    vocab, _, _ = _tokenise(pa.array(_VOCABULARY.values()))
    order = np.argsort(vocab.hashes)
    vocab_kinds = np.repeat(list(_VOCABULARY), np.diff(vocab.bounds))[order]
    vocab_indices = np.minimum(
        np.searchsorted(vocab.hashes[order], tokens.hashes), len(order) - 1
    )
    in_vocab = vocab.hashes[order][vocab_indices] == tokens.hashes
    kinds = np.select(
        [in_vocab, is_number, is_capitalised],
        [vocab_kinds[vocab_indices], NUMBER, NAME],
        WORD,
    )
    return Template(tokens, np.zeros_like(kinds), tokens.hashes), _build_template(
        tokens, kinds
    )


def _build_template(tokens: TokenBatch, kinds: np.ndarray) -> Template:
    """Build a template, merging each multi-word name or number ("Mary Ann", "twenty-five") into one slot."""
    is_start = (
        changes(kinds)
        | ((kinds != NAME) & (kinds != NUMBER))
        | (tokens.starts - np.roll(tokens.ends, 1) != 1)
    )
    is_start[tokens.bounds[tokens.bounds < len(is_start)]] = True
    offsets = np.flatnonzero(is_start)
    values = np.add.reduceat(tokens.hashes, offsets)
    kinds = kinds[offsets]
    hashes = np.where(kinds == WORD, values, mix64(np.arange(PRONOUN + 1))[kinds])
    starts = tokens.starts[offsets]
    ends = tokens.ends[np.roll(is_start, -1)]
    return Template(
        TokenBatch(hashes, starts, ends, np.searchsorted(offsets, tokens.bounds)),
        kinds,
        values,
    )


def _tokenise(texts: pa.Array) -> tuple[TokenBatch, np.ndarray, np.ndarray]:
    """Return lowercase word, number and symbol tokens, plus masks for numeric and originally capitalised tokens."""
    code_points, bounds = TextBatch(texts).code_points()
    alphabet = build_alphabet(code_points)
    is_letter = np.char.isalpha(alphabet)
    is_standalone = np.isin(alphabet, list(_SIGNS)) | (
        is_letter & (alphabet >= _FIRST_IDEOGRAPH)
    )
    class_lookup = np.select(
        [is_standalone, is_letter, np.char.isdecimal(alphabet)],
        [_ALONE, _LETTER, _DIGIT],
        _GAP,
    )
    classes = class_lookup.astype(np.uint8).take(code_points)
    lowercased = lowercase_code_points(alphabet).take(code_points)

    # A point or comma between digits is part of the number.
    after_digit = np.flatnonzero(classes == _DIGIT) + 1
    after_digit = after_digit[np.isin(code_points[after_digit], [ord("."), ord(",")])]
    classes[after_digit[classes[after_digit + 1] == _DIGIT]] = _DIGIT

    boundaries = np.flatnonzero(changes(classes) | (classes == _ALONE))
    token_runs = np.flatnonzero(classes[boundaries])
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]
    hashes = hash_ranges(lowercased.view(np.uint8), 4 * starts, 4 * ends)
    tokens = TokenBatch(hashes, starts, ends, np.searchsorted(starts, bounds))
    return tokens, classes[starts] == _DIGIT, code_points[starts] != lowercased[starts]
