"""Near-duplicate line removal using an exact set-similarity join built entirely from Spark SQL functions.

The join follows Xiao, Wang, Lin and Yu (2008). With words in a global order, rarest first, two similar lines must
share a word in their prefixes. Lines are joined on prefix words only, then pruned by length, positional and bitmap
filters. The few remaining candidate pairs are verified against their full word sets.

One earlier match is enough to remove a line. Identical sets are therefore deduplicated up front, and large clusters of
near-duplicates are first checked against a few representatives. Lines removed this way are never compared pairwise.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from blotter.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_key_exprs,
    bloom_might_contain,
    evaluate_once,
    with_lookup,
)
from blotter.llm.line_sets import (
    compute_line_features,
    explode_lines,
    prefix_length_sql,
    word_set_sql,
)
from blotter.operators.joins import lookup_join, null_safe_join
from blotter.scratch import materialize, temporary_results

_BITMAPS = ("bits", "half_bits")
_COUNTED_SIGNATURES = 2
_MIN_HOT_BUCKET_SIZE = 32

# Sort key for lines: by document (null ids last), then by line number.
_LINE_POSITION_SQL = (
    "struct(doc_id IS NULL AS unnamed, doc_id, text_hash, number) AS place"
)


def deduplicate_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Drop each line of `text` whose word set has a Jaccard similarity of at least `percent` to an earlier line.

    Text is split into lines on line feeds and into words on ASCII whitespace, without normalisation. Lines are ordered
    by `doc_id`, then by line number. An earlier line counts as a match even if it is itself dropped.
    Adds `n_lines` (the original non-blank line count), `removed_lines` (zero-based numbers of the dropped lines) and
    `n_removed` (their count). Blank lines and null texts are preserved. Null ids sort last, texts that share an id are
    ordered by hash, and duplicate rows get identical results.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    with temporary_results(docs.sparkSession) as keep_result:
        lines = materialize(_first_occurrences(compute_line_features(docs, percent)))
        hot_bucket_duplicates = _verify_candidates(
            docs, lines, _hot_bucket_candidates(lines, percent), percent
        )
        prefix_duplicates = _verify_candidates(
            docs,
            lines,
            _prefix_candidates(lines, hot_bucket_duplicates, percent),
            percent,
        )
        remaining_lines = keep_result(
            _remaining_line_numbers(
                lines, hot_bucket_duplicates.union(prefix_duplicates)
            )
        )
    return with_lookup(
        docs,
        doc_key_exprs(),
        remaining_lines,
        lambda match: _rebuild_document(coalesce(match["numbers"], array())),
    )


def _remaining_line_numbers(lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return, per document, the `numbers` of the `lines` that are not in `duplicates`."""
    tagged_lines = lines.selectExpr("place.*", "int(NULL) AS gone").union(
        duplicates.selectExpr("place.*", "place.number")
    )
    # After deduplication a group is no larger than one text, and map-side aggregation would not shrink the shuffle.
    by_document = tagged_lines.repartition(*DOC_KEY_COLUMNS).groupBy(*DOC_KEY_COLUMNS)
    return by_document.agg(
        expr("array_except(collect_list(number), collect_list(gone)) AS numbers")
    )


def _rebuild_document(remaining_numbers: Column) -> Column:
    """Build a document's output struct from the numbers of the non-blank lines to keep."""

    def line_numbers_except(lines: Column, excluded: Column) -> Column:
        return array_except(sequence(lit(0), size(lines) - 1), excluded)

    def get_removed_numbers(lines: Column) -> Column:
        return F.filter(
            line_numbers_except(lines, remaining_numbers),
            lambda number: lines[number].rlike(r"[^\x20\x09-\x0D]"),
        )

    def build_result(lines: Column, removed_numbers: Column) -> Column:
        remaining_lines = transform(
            line_numbers_except(lines, removed_numbers), lambda number: lines[number]
        )
        return struct(
            when(size(removed_numbers) > 0, array_join(remaining_lines, "\n"))
            .otherwise(col("text"))
            .alias("text"),
            (size(remaining_numbers) + size(removed_numbers))
            .cast("long")
            .alias("n_lines"),
            size(removed_numbers).cast("long").alias("n_removed"),
            removed_numbers.alias("removed_lines"),
        )

    lines = split(coalesce("text", lit("")), "\n")
    return evaluate_once(
        lines,
        lambda lines: evaluate_once(
            get_removed_numbers(lines),
            lambda removed_numbers: build_result(lines, removed_numbers),
        ),
    )


def _first_occurrences(line_features: DataFrame) -> DataFrame:
    """Return the first line for each distinct word set, with a `line` id and its `place` sort key."""
    word_set_window = Window.partitionBy("fingerprint", "rarest", "bits")
    ordered_window = word_set_window.orderBy(
        asc_nulls_last("doc_id"), "text_hash", "number"
    )
    # Spark also applies this window limit before the shuffle, so each task emits only one line per word set.
    first_lines = line_features.withColumn(
        "rank", row_number().over(ordered_window)
    ).filter("rank = 1 AND size > 0")
    return first_lines.selectExpr(
        "monotonically_increasing_id() AS line",
        _LINE_POSITION_SQL,
        "size",
        "prefix",
        *_BITMAPS,
    )


def _bitmap_distance_sql() -> str:
    """Build SQL for the bitmap Hamming distance of `one` and `other`, a lower bound on how many words differ."""
    bits_xor = "one.bits ^ other.bits"
    half_bits_xor = "coalesce(one.half_bits ^ other.half_bits, 0)"
    return f"(bit_count({half_bits_xor}) + bit_count({bits_xor} ^ {half_bits_xor}))"


def _candidate_filter_sql(percent: int) -> str:
    """Build SQL for the bitmap and length filters on `one` and `other`."""
    length_filter = f"100L * least(one.size, other.size) >= {percent}L * greatest(one.size, other.size)"
    return f"{100 + percent}L * {_bitmap_distance_sql()} <= {100 - percent}L * (one.size + other.size) AND {length_filter}"


def _hot_bucket_candidates(lines: DataFrame, percent: int) -> DataFrame:
    """Pair each line in a hot bucket with the closest of a few earlier representatives.

    Lines are bucketed by signature (`mark`), a hash of two adjacent prefix tokens. This step is only an optimisation.
    Words specific to a near-duplicate are rarer than those its cluster shares, so cluster signatures appear at the end
    of the prefixes. The earlier a signature appears in a line's prefix, the better that line represents the cluster.
    """
    adjacent_tokens = lines.selectExpr(
        "*", "posexplode(slice(prefix, 2, size)) AS (position, token)"
    )
    signatures = adjacent_tokens.selectExpr(
        "*", "xxhash64(prefix[position], token) AS mark"
    )
    trailing_signature_counts = (
        signatures.filter(f"position + 1 + {_COUNTED_SIGNATURES} >= size(prefix)")
        .groupBy("mark")
        .count()
    )
    hot_buckets = materialize(
        trailing_signature_counts.filter(f"count >= {_MIN_HOT_BUCKET_SIZE}").select(
            "mark"
        )
    )
    line_struct = struct("place", "line", "size", *_BITMAPS).alias("one")
    hot_lines = _materialize_compacted(
        lookup_join(signatures.drop("prefix"), hot_buckets, ["mark"]).select(
            "mark", "position", line_struct
        )
    )

    position_window = Window.partitionBy("mark").orderBy("position")
    first_lines = hot_lines.groupBy("mark", "position").agg(F.min("one").alias("first"))
    representatives = materialize(
        first_lines.select(
            "mark", F.min("first").over(position_window).alias("other")
        ).distinct()
    )
    candidates = lookup_join(hot_lines, representatives, ["mark"]).filter(
        f"other.place < one.place AND {_candidate_filter_sql(percent)}"
    )
    return (
        candidates.groupBy("one.line")
        .agg(expr(f"min_by(other.line, {_bitmap_distance_sql()})"))
        .toDF("one", "other")
    )


def _prefix_candidates(
    lines: DataFrame, known_duplicates: DataFrame, percent: int
) -> DataFrame:
    """Return all pairs that pass the filters, except those that could only remove a line in `known_duplicates`."""

    def explode_prefixes(lines: DataFrame, doc_id_sql: str) -> DataFrame:
        prefix = f"posexplode(slice(prefix, 1, {prefix_length_sql('size', percent)})) AS (position, token)"
        # Positional filter: if this is the first shared word, only it and later words can contribute to the overlap.
        max_match_size = f"int({100 + percent}L * (size - position) div {percent} - size) AS longest_partner"
        exploded = lines.selectExpr(
            "line",
            f"{doc_id_sql} AS doc_id",
            "settled",
            "size",
            "least_class",
            *_BITMAPS,
            prefix,
        )
        return exploded.selectExpr("*", max_match_size)

    # The join key combines a token with the probe line's size class, which avoids most pairs of mismatched lengths.
    size_class = "int(log2({}))".format
    min_probe_size = f"IF(settled, (size * {percent}L + 99) div 100, size)"
    lines = lookup_join(
        lines, known_duplicates.selectExpr("line", "true AS settled"), ["line"], "left"
    )
    lines = lines.withColumn("least_class", expr(size_class(min_probe_size)))
    probes = explode_prefixes(
        lines.filter("settled IS NULL"), "place.doc_id"
    ).selectExpr("*", "hash(token, least_class) AS key")
    # When both lines probe, the longer one finds the shorter, so only about half of the shorter prefix is indexed.
    prefix_index = (
        explode_prefixes(lines, "IF(settled, place.doc_id, NULL)")
        .filter("settled OR longest_partner >= size")
        .selectExpr(
            "*",
            f"explode(sequence(least_class, {size_class('longest_partner')})) AS class",
        )
        .selectExpr("*", "hash(token, class) AS key")
    )
    join_condition = (
        f"one.key = other.key AND {_candidate_filter_sql(percent)}"
        " AND other.size <= one.longest_partner AND one.size <= other.longest_partner"
        " AND one.line != other.line AND (other.doc_id <= one.doc_id) IS NOT FALSE"
    )
    pairs = probes.alias("one").join(prefix_index.alias("other"), expr(join_condition))
    return pairs.selectExpr(
        "least(one.line, other.line) AS one", "greatest(one.line, other.line) AS other"
    )


def _verify_candidates(
    docs: DataFrame, lines: DataFrame, pairs: DataFrame, percent: int
) -> DataFrame:
    """Return the later `line` and its `place` for each pair whose full word sets meet the similarity threshold."""
    with temporary_results(docs.sparkSession) as keep_result:
        pairs = materialize(pairs.distinct())
        candidate_ids = pairs.selectExpr("explode(array(one, other)) AS line")
        candidate_lines = lines.filter(bloom_might_contain(candidate_ids, "line")).join(
            candidate_ids, "line", "left_semi"
        )
        word_sets = materialize(_read_word_sets(docs, candidate_lines))
        for side in ("one", "other"):
            pairs = pairs.join(
                word_sets.selectExpr(
                    f"line AS {side}", f"(place, words) AS {side}_set"
                ),
                side,
            )
        intersection_size = "size(array_intersect(one_set.words, other_set.words))"
        total_size = "size(one_set.words) + size(other_set.words)"
        similar_pairs = pairs.filter(
            f"{100 + percent}L * {intersection_size} >= {percent}L * ({total_size})"
        )
        later_line = "greatest((one_set.place, one AS line), (other_set.place, other AS line)) AS later"
        return keep_result(
            similar_pairs.selectExpr(later_line).select("later.*").distinct()
        )


def _read_word_sets(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each `line` with its `place` and the hashes of its distinct `words`."""
    join_keys = (*DOC_KEY_COLUMNS, "number")
    target_lines = _materialize_compacted(
        lines.select("line", "place", *(f"place.{name}" for name in join_keys))
    )
    prefiltered_lines = explode_lines(
        docs.filter(bloom_might_contain(target_lines, "doc_id"))
    ).filter(bloom_might_contain(target_lines, *join_keys))
    word_sets = null_safe_join(prefiltered_lines, target_lines, join_keys).selectExpr(
        "line", "place", f"{word_set_sql('text')} AS words"
    )
    return word_sets.dropDuplicates(["line"])


def _materialize_compacted(df: DataFrame) -> DataFrame:
    """Rebalance and materialize a small subset of a large table, to avoid writing one small file per task."""
    return materialize(df.hint("rebalance"))
