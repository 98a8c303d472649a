"""Secrets, and the scattered parts of credentials, found with SQL functions alone.

Some parts speak for themselves: a long value assigned to a password, an access key id, a long hex string. Others are
weak: a user name, a host, a short password or a random-looking word is harmless alone. An interval join reports those
only where the rest of a credential stands close by in the same scope, which is a paragraph or a section of a
configuration file. The texts are read once; only offsets are stored and shuffled, never the secrets.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from blotter.llm.corpus import evaluate_once
from blotter.scratch import materialize

STRONG_KINDS = ("assign", "access", "hex")
WEAK_KINDS = ("secret", "identifier", "endpoint")
_KINDS = (*STRONG_KINDS, *WEAK_KINDS)
# These parts prove who one is. The others say who, or where to log in.
_SECRET_KINDS = ("assign", "hex", "secret")

_ASSIGNMENT_OPERATOR = r"""["']?\x20*+[:=]\x20*+["']?"""
_VALUE = r"""[^\s"',;]"""
_BASE64 = "[A-Za-z0-9+/]"
_URL_USER = r"[^\s:/@]{1,64}"
_URL_PASSWORD = r"[^\s/@]{1,128}"
_WORD_START = "(?<![A-Za-z0-9])"

_PATTERNS = {
    "assign": rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
    "secret": (
        rf"{_WORD_START}(?:(?i:key|pass(?:code|phrase|wd|word)?|pin|pwd|secret|token){_ASSIGNMENT_OPERATOR}{_VALUE}{{4,}}"
        rf"|(?={_BASE64}{{20}})(?<![+/=_.:-])(?={_BASE64}*?[A-Z])(?={_BASE64}*?[a-z])(?={_BASE64}*?[0-9]){_BASE64}+=*"
        rf"|(?<=:)(?={_URL_PASSWORD}@)(?<=://{_URL_USER}:){_URL_PASSWORD})"
    ),
    "identifier": (
        rf"{_WORD_START}(?:(?i:(?:account|app|client|key|tenant|user)_?(?:id|name|sid)|login|uid|user){_ASSIGNMENT_OPERATOR}{_VALUE}+"
        rf"|ASIA[A-Z0-9]{{12,}}|(?<=://){_URL_USER}(?=:{_URL_PASSWORD}@))"
    ),
    "endpoint": (
        rf"{_WORD_START}(?:(?i:endpoint|host|hostname|server){_ASSIGNMENT_OPERATOR}[\w.-]++(?!://)(?::[0-9]+)?"
        rf"|[a-z][a-z0-9+]{{1,20}}://(?!{_URL_USER}:{_URL_PASSWORD}@){_VALUE}+"
        rf"|(?<=@)(?<=://{_URL_USER}:{_URL_PASSWORD}@){_VALUE}+)"
    ),
    # An empty line, a section heading, the fence of a code block, or the start of a YAML document.
    "break": r"\n(?=[\x20\t\r]*+(?:\n|\[[^\]\n]+\][\x20\t\r]*+\n|```|---))",
}


def find_secrets(docs: DataFrame, reach: int = 300) -> DataFrame:
    """One row per input row: `doc_id` and `secrets`, ordered by start and then by kind, strong kinds first.

    Each has its `kind`, its `start` and exclusive `end` in code points, and `linked`, which is true for weak kinds.
    A weak secret needs an identifier or endpoint at most `reach` characters away in its scope, and those need
    a secret. A weak part inside a strong one is left out. A null or empty text has an empty list. Rows with a
    null or repeated `doc_id` are scanned each on its own; other columns are ignored.
    """
    scanned = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            _scan_text().alias("matches"),
        )
    )
    parts = materialize(_resolve_offsets(scanned.select("row", inline("matches"))))
    reported = parts.filter(~col("linked")).unionByName(
        _filter_paired_weak_parts(parts, reach), allowMissingColumns=True
    )

    ordered = sort_array(
        collect_set(
            struct("start", _kind_rank().alias("number"), "end", "kind", "linked")
        )
    )
    fields = ("kind", "start", "end", "linked")
    secrets = transform(
        ordered, lambda part: struct(*(part[name].alias(name) for name in fields))
    )
    found = reported.groupBy("row").agg(secrets.alias("secrets"))
    return scanned.join(found, "row", "left").select(
        "doc_id", coalesce("secrets", array()).alias("secrets")
    )


def _scan_text() -> Column:
    """All matches in a text. Identifiers, endpoints and scopes matter only where there may be a secret."""

    def has_long_value(match: Column) -> Column:
        return length(regexp_extract(match, _PATTERNS["assign"], 2)) >= 8

    def with_context(secrets: Column) -> Column:
        context = map(_find_matches, ("identifier", "endpoint", "break"))
        return when(size(secrets) > 0, concat(secrets, *context)).otherwise(secrets)

    secrets = concat(
        _find_matches("assign", has_long_value),
        _find_matches("hex"),
        _find_matches("secret"),
    )
    return concat(evaluate_once(secrets, with_context), _find_matches("access"))


def _find_matches(
    kind: str, is_valid: Callable[[Column], Column] = lambda _: lit(True)
) -> Column:
    """The leftmost matches of a kind, each with its `length` and the `gap` since the one before."""
    pattern = _PATTERNS[kind]

    def measured(found: Column, gaps: Column) -> Column:
        return transform(
            found,
            lambda match, number: struct(
                lit(kind).alias("kind"),
                number.alias("number"),
                length(gaps[number]).alias("gap"),
                length(match).alias("length"),
                is_valid(match).alias("valid"),
            ),
        )

    return evaluate_once(
        regexp_extract_all(coalesce("text", lit("")), lit(pattern), 0),
        lambda found: evaluate_once(
            when(size(found) > 0, split("text", pattern)),
            lambda gaps: measured(found, gaps),
        ),
    )


def _resolve_offsets(matches: DataFrame) -> DataFrame:
    """Turn gaps and lengths into offsets, and number the scopes. Every window lies within one text."""
    of_kind = (
        Window.partitionBy("row", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    so_far = (
        Window.partitionBy("row")
        .orderBy("start", _kind_rank())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    strong_end = F.max(when(col("kind").isin(*STRONG_KINDS), col("end")).otherwise(0))
    return (
        matches.repartition("row")
        .withColumn("end", F.sum(col("gap") + col("length")).over(of_kind).cast("int"))
        .filter("valid")
        .withColumns(
            {
                "start": col("end") - col("length"),
                "linked": col("kind").isin(*WEAK_KINDS),
            }
        )
        .withColumns(
            {
                "scope": count_if(col("kind") == "break").over(so_far),
                "covered": strong_end.over(so_far),
            }
        )
        .filter("kind != 'break' AND NOT (linked AND `end` <= covered)")
        .select(
            "row",
            "scope",
            "kind",
            "start",
            "end",
            "linked",
            col("kind").isin(*_SECRET_KINDS).alias("is_secret"),
        )
    )


def _filter_paired_weak_parts(parts: DataFrame, reach: int) -> DataFrame:
    """The weak parts that start within `reach` after a complementary part, or end within it before one.

    Points and intervals meet on bins as wide as an interval, so a part sees only its neighbours however long the text.
    """
    width = reach + 1
    points = (
        parts.filter("linked")
        .selectExpr("*", "stack(2, 'after', start, 'before', `end`) AS (side, point)")
        .withColumn("bin", floor(col("point") / width))
    )
    sides = f"stack(2, 'after', `end`, 'before', start - {reach}) AS (side, low)"
    bins = sequence(floor(col("low") / width), floor((col("low") + reach) / width))
    intervals = parts.selectExpr(
        "row", "scope", "NOT is_secret AS is_secret", sides
    ).withColumn("bin", explode(bins))

    same = [
        col(f"points.{key}") == col(f"intervals.{key}")
        for key in ("row", "scope", "is_secret", "side", "bin")
    ]
    inside = col("point").between(col("low"), col("low") + reach)
    return points.alias("points").join(
        intervals.alias("intervals"), [*same, inside], "left_semi"
    )


def _kind_rank() -> Column:
    return array_position(lit(list(_KINDS)), col("kind"))
