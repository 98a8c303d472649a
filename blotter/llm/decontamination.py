"""Detect documents that contain a benchmark item, either verbatim or with different numbers, names and units.

Documents and items are converted to templates, whose token windows are joined by hash. A fixed-size Bloom filter
prunes nearly all corpus windows before the join; a larger benchmark only raises its false positive rate.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    inline,
    posexplode,
    size,
    sort_array,
    struct,
)

from blotter.llm.batches import (
    counts_to_offsets,
    combine,
    to_list_array,
    group_values_by_text,
    map_text_batches,
    rolling_reduce,
    to_struct_array,
)
from blotter.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_key_exprs,
    temp_column_name,
    with_lookup,
)
from blotter.llm.templates import (
    NAME,
    NUMBER,
    UNIT,
    WORD,
    Template,
    tokenise_literal_and_template,
)
from blotter.operators.joins import lookup_join
from blotter.scratch import materialize, temporary_results

# The Bloom filter has 2^20 64-bit words. Each window sets two bits in one word, all selected by parts of its hash.
_FILTER_WORDS = 1 << 20
_BIT_SHIFTS = (20, 26)

_WINDOWS_SCHEMA = "array<struct<window long, slotted boolean, position int, length int, slots array<long>>>"


@dataclass(frozen=True)
class ContaminationRule:
    """Criteria for deciding whether a document contains a benchmark item.

    Attributes:
        window_tokens: Number of consecutive tokens that must match. Shorter items must match in full.
        least_item_tokens: Minimum item length. Shorter items are too generic to detect and are ignored.
        matched_tokens: Minimum number of the item's tokens that matching windows must cover.
        matched_percent: Minimum percentage of the item's tokens covered. Meeting either threshold is sufficient.
        tied_numbers: Whether numbers must be substituted consistently, like names and units. Disabled by default
            because two numbers in a question are often equal by chance.
    """

    window_tokens: int = 8
    least_item_tokens: int = 5
    matched_tokens: int = 13
    matched_percent: int = 80
    tied_numbers: bool = False


def with_contamination(
    df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Add a `contaminated` flag and `leaks`, the `benchmark_df` items (`item_id`, `text`) found anywhere in each text.

    Each leak has an `item_id`, the fraction of the item's tokens `covered`, and `reparameterised`, which is true if
    only the template matches. Matching ignores case and punctuation. Within a passage, the item's names and units must
    map one-to-one to the document's. Null and empty texts on either side never match. Items with identical text are
    deduplicated to the smallest ID, and duplicate rows get identical results.
    """

    def build_result(match: Column) -> Column:
        return struct(
            match.isNotNull().alias("contaminated"),
            coalesce(match["leaks"], array()).alias("leaks"),
        )

    return with_lookup(
        df, doc_key_exprs(), _find_leaks(df, benchmark_df, rule), build_result
    )


def filter_uncontaminated(
    df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return the rows that `with_contamination` would not flag, with their columns unchanged."""
    is_clean_col = temp_column_name()
    leaks_df = _find_leaks(df, benchmark_df, rule).drop("leaks")
    flagged_df = with_lookup(
        df,
        doc_key_exprs(),
        leaks_df,
        lambda match: struct(match.isNull().alias(is_clean_col)),
    )
    return flagged_df.filter(is_clean_col).drop(is_clean_col)


def _find_leaks(
    df: DataFrame, benchmark_df: DataFrame, rule: ContaminationRule
) -> DataFrame:
    with temporary_results(df.sparkSession) as keep_result:
        items_df = (
            benchmark_df.groupBy("text")
            .agg(F.min("item_id").alias("item_id"))
            .withColumn("all", _item_windows(rule))
        )
        item_windows_df = materialize(items_df.select("item_id", inline("all")))
        candidates_df = df.select(
            *doc_key_exprs(), _candidate_windows(item_windows_df, rule).alias("all")
        )
        doc_windows_df = materialize(
            candidates_df.select(*DOC_KEY_COLUMNS, inline("all")).drop(
                "slotted", "length"
            )
        )
        lookup_df = item_windows_df.withColumnsRenamed(
            {"position": "item_position", "slots": "item_slots"}
        )
        matches_df = lookup_join(doc_windows_df, lookup_df, ["window"])

        meets_threshold = f"covered >= {rule.matched_tokens} OR 100L * covered >= {rule.matched_percent}L * length"
        leaks_df = (
            _consistent_passages(matches_df)
            .groupBy(*DOC_KEY_COLUMNS, "item_id", "slotted", "length")
            .agg(size(array_distinct(flatten(collect_set("tokens")))).alias("covered"))
            .filter(meets_threshold)
            .groupBy(*DOC_KEY_COLUMNS, "item_id")
            .agg(
                expr("max(covered / length) AS covered"),
                bool_and("slotted").alias("reparameterised"),
            )
        )
        sorted_leaks = sort_array(
            collect_list(struct("item_id", "covered", "reparameterised"))
        )
        return keep_result(
            leaks_df.groupBy(*DOC_KEY_COLUMNS).agg(sorted_leaks.alias("leaks"))
        )


def _consistent_passages(matches_df: DataFrame) -> DataFrame:
    """Return the passages whose slot values map one-to-one, with the matched item positions in `tokens`.

    A passage is the set of window matches that share the same offset between document and item positions.
    """
    shift = (col("position") - col("item_position")).alias("shift")
    slot_pairs = posexplode(arrays_zip("item_slots", "slots")).alias(
        "offset", "filling"
    )
    return (
        matches_df.select(
            *DOC_KEY_COLUMNS,
            "item_id",
            "slotted",
            "length",
            "item_position",
            shift,
            slot_pairs,
        )
        .groupBy(*DOC_KEY_COLUMNS, "item_id", "slotted", "length", "shift")
        .agg(
            expr("collect_set(item_position + offset) AS tokens"),
            collect_set("filling").alias("fillings"),
        )
        .filter("size(array_distinct(fillings.item_slots)) = size(fillings)")
        .filter("size(array_distinct(fillings.slots)) = size(fillings)")
    )


def _item_windows(rule: ContaminationRule) -> Column:
    def select_starts(template: Template, width: int, hashes: np.ndarray) -> np.ndarray:
        text_indices, starts = template.tokens.windows(width)
        return starts[
            np.minimum(np.diff(template.tokens.bounds), rule.window_tokens)[
                text_indices
            ]
            == width
        ]

    return _extract_windows(
        list(
            range(
                min(rule.least_item_tokens, rule.window_tokens), rule.window_tokens + 1
            )
        ),
        select_starts,
        rule,
    )


def _candidate_windows(item_windows_df: DataFrame, rule: ContaminationRule) -> Column:
    """Return the text's windows that pass a Bloom filter built from `item_windows_df`."""
    bits = " | ".join(
        f"shiftleft(1L, int(window >> {shift} & 63))" for shift in _BIT_SHIFTS
    )
    masks = (
        item_windows_df.groupBy(expr(f"window & {_FILTER_WORDS - 1}"))
        .agg(expr(f"bit_or({bits})"))
        .toArrow()
    )
    bitset = np.zeros(_FILTER_WORDS, np.int64)
    bitset[masks[0].to_numpy()] = masks[1].to_numpy()
    bloom_filter = item_windows_df.sparkSession.sparkContext.broadcast(bitset)

    def select_starts(template: Template, width: int, hashes: np.ndarray) -> np.ndarray:
        hashes = hashes.view(np.int64)
        filter_words = bloom_filter.value.take(hashes & (_FILTER_WORDS - 1))
        starts = np.flatnonzero(filter_words)
        for shift in _BIT_SHIFTS:
            starts = starts[
                filter_words[starts] >> (hashes[starts] >> shift & 63) & 1 > 0
            ]
        return starts

    widths = {
        rule.window_tokens,
        *(
            width
            for [width] in item_windows_df.select(size("slots")).distinct().collect()
        ),
    }
    return _extract_windows(sorted(widths), select_starts, rule)


def _extract_windows(
    widths: list[int], select_starts: Callable, rule: ContaminationRule
) -> Column:
    """Extract windows from both the literal and the template tokenization of each text.

    `select_starts` receives the hashes of all windows and returns the start positions to keep.
    `slots` holds a hash for each token that must be substituted consistently, and 0 for all others.
    """
    constrained_kinds = [NAME, UNIT, *[NUMBER] * rule.tied_numbers]

    def iter_windows(
        template: Template, is_slotted: bool
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        bounds = template.tokens.bounds
        for width in widths:
            hashes = combine(
                np.array([2 * width + is_slotted]),
                rolling_reduce(template.tokens.hashes, width),
            )
            starts = select_starts(template, width, hashes)
            text_indices = np.searchsorted(bounds, starts, "right") - 1
            positions = starts[:, None] + np.arange(width)
            # Skip windows that are mostly slots, since they would match any table of numbers or list of names.
            has_enough_words = (
                2 * (template.kinds[positions] == WORD).sum(axis=1) >= width
            )
            is_valid = has_enough_words & (starts + width <= bounds[text_indices + 1])
            text_indices = text_indices[is_valid]
            starts = starts[is_valid]
            positions = positions[is_valid].ravel()
            slots = np.where(
                np.isin(template.kinds[positions], constrained_kinds),
                template.values[positions],
                np.uint64(0),
            )
            yield text_indices, to_struct_array(
                window=hashes[starts],
                slotted=np.full(len(starts), is_slotted),
                position=(starts - bounds[text_indices]).astype(np.int32),
                length=np.diff(bounds)[text_indices].astype(np.int32),
                slots=to_list_array(
                    counts_to_offsets(np.full(len(starts), width)), slots
                ),
            )

    def extract_batch_windows(texts: pa.Array) -> pa.Array:
        literal, template = tokenise_literal_and_template(texts)
        text_indices, window_arrays = zip(
            *iter_windows(literal, False), *iter_windows(template, True)
        )
        text_indices = np.concatenate(text_indices)
        order = np.argsort(text_indices, kind="stable")
        return group_values_by_text(
            text_indices[order], len(texts), pa.concat_arrays(window_arrays).take(order)
        )

    return map_text_batches(extract_batch_windows, _WINDOWS_SCHEMA)
