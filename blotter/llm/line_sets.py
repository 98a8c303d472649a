"""Per-line features for the similarity join, computed entirely with Spark SQL functions.

Each row has the document's `DOC_KEY_COLUMNS`, the line `number`, and these features of the line's word set:

- `fingerprint`, `rarest`: hashes of the whole set and of its rarest word. Together with `bits`, they identify the set.
- `size`: the number of distinct words.
- `prefix`: short hashes of the `prefix_length_sql` rarest words plus one more, rarest first.
- `bits`: a 64-bit XOR bitmap in which each word toggles one bit.
- `half_bits`: the same bitmap over a fixed half of the vocabulary, or null if the line is too short to need it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode, split

from blotter.llm.corpus import DOC_KEY_COLUMNS, doc_key_exprs, setting
from blotter.operators.sizing import estimate_table_bytes
from blotter.scratch import materialize

# Words are counted in slots indexed by the top bits of their hashes. The table grows with the corpus, up to 16 MB.
_BYTES_PER_SLOT = 2048
_FEWEST_SLOT_BITS, _MOST_SLOT_BITS = 12, 21
_FAST_HASH_MAP_CAPACITY_KEY = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"

LONG_LINE_THRESHOLD = 64


def explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per line, with the document's `DOC_KEY_COLUMNS`, the line `number` and its `text`."""
    lines = posexplode(split("text", "\n")).alias("number", "text")
    return docs.select(*doc_key_exprs(), "text").select(*DOC_KEY_COLUMNS, lines)


def compute_line_features(docs: DataFrame, percent: int) -> DataFrame:
    """Compute each line's features for a join with a similarity threshold of `percent`.

    Spark evaluates lambdas in interpreted mode for every word, so they are kept as short as possible.
    """
    slot_bits = min(
        max(
            (estimate_table_bytes(docs) // _BYTES_PER_SLOT).bit_length(),
            _FEWEST_SLOT_BITS,
        ),
        _MOST_SLOT_BITS,
    )
    # Make the array elements non-nullable so that Spark sorts them without boxing.
    token_sql = (
        f"coalesce(word ^ rarities[shiftrightunsigned(word, {64 - slot_bits})], 0L)"
    )
    return (
        explode_lines(docs)
        .withColumn("rarities", _build_frequency_rank_table(docs, slot_bits).scalar())
        # The optimizer inlines the table at its only use, so it is not copied into every row.
        .selectExpr(
            *DOC_KEY_COLUMNS,
            "number",
            f"sort_array(transform({word_set_sql('text')}, word -> {token_sql})) AS tokens",
        )
        .selectExpr(
            *DOC_KEY_COLUMNS,
            "number",
            "xxhash64(tokens) AS fingerprint",
            "get(tokens, 0) AS rarest",
            "size(tokens) AS size",
            f"transform(slice(tokens, 1, {prefix_length_sql('size(tokens)', percent)} + 1), one -> hash(one)) AS prefix",
            f"{_bitmap_sql(one_in=1)} AS bits",
            f"IF(size(tokens) > {LONG_LINE_THRESHOLD}, {_bitmap_sql(one_in=2)}, NULL) AS half_bits",
        )
    )


def _bitmap_sql(one_in: int) -> str:
    """Build SQL for the bitmap of a fixed 1/`one_in` sample of `tokens`. A mask lookup is cheaper than hashing."""
    bit_masks = f"array({', '.join(f'shiftleft(1L, {bit})' for bit in range(64))})"
    mask_lookup = f"concat({bit_masks}, array_repeat(0L, {64 * (one_in - 1)}))"
    return f"aggregate(tokens, 0L, (bits, token) -> bits ^ {mask_lookup}[token & {64 * one_in - 1}])"


def _build_frequency_rank_table(docs: DataFrame, slot_bits: int) -> DataFrame:
    """Materialize one row of per-slot XOR masks that replace a word hash's slot bits with the slot's frequency rank.

    The resulting tokens sort by ascending frequency, and distinct hashes give distinct tokens. Slot collisions are
    harmless, because any word order gives the same result as long as all lines use it.
    """
    num_slots = 1 << slot_bits
    low_bits = 64 - slot_bits
    words = docs.selectExpr("explode(split(text, ' ')) AS word")
    slot_counts = words.groupBy(
        expr(f"shiftrightunsigned(xxhash64(word), {low_bits}) AS slot")
    ).count()
    packed_counts = f"sort_array(collect_list(least(count, {1 << low_bits - 2}L) * {num_slots} + slot))"
    slots_by_rank = f"concat(array_except(sequence(0L, {num_slots - 1}L), used), used)"
    masks_by_slot = f"sort_array(transform({slots_by_rank}, (slot, rank) -> slot * {num_slots} + (rank ^ slot)))"
    rank_table = slot_counts.selectExpr(
        f"transform({packed_counts}, entry -> entry & {num_slots - 1}) AS used"
    ).selectExpr(
        # Tokens are signed, so the top bit of the rank is flipped too.
        f"transform({masks_by_slot}, entry -> shiftleft(entry ^ {num_slots // 2}, {low_bits})) AS masks"
    )
    with setting(docs.sparkSession, _FAST_HASH_MAP_CAPACITY_KEY, slot_bits):
        return materialize(rank_table)


def prefix_length_sql(size: str, percent: int) -> str:
    """Build SQL for the prefix length: the maximum number of a line's words that a match can lack, plus one."""
    return f"int({size} * {100 - percent}L div 100 + 1)"


def word_set_sql(line: str) -> str:
    """Build SQL for the hashes of a line's distinct words, avoiding a regex when spaces are the only whitespace."""
    has_other_whitespace = " OR ".join(
        f"contains(binary({line}), X'{byte:02X}')" for byte in b"\t\v\f\r"
    )
    words = (
        rf"IF({has_other_whitespace}, split({line}, '[ \t-\r]'), split({line}, ' '))"
    )
    return (
        f"array_except(transform({words}, word -> xxhash64(word)), array(xxhash64('')))"
    )
