"""Strict parsing of the source's CSV export lines against the declared incident schema.

Spark's CSV reader tolerates stray quotes, padded numbers and `TRUE`, so it would accept malformed
lines as valid-looking incidents.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    isnull,
    lit,
    regexp_extract_all,
    when,
)

from blotter.sources.schemas import INCIDENT_COLUMNS, INCIDENTS_SCHEMA

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"
HEADER = ",".join(INCIDENT_COLUMNS)

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_INTEGER_PATTERN = r"-?\d+"

# Expected export format for each data type.
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": rf"{_INTEGER_PATTERN}(?:\.\d+)?(?:[eE][-+]?\d+)?",
    "boolean": "true|false",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC",
}


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each `line`, adding its `outcome`, a `reason` if it is rejected, and the incident columns.

    Null, empty and header lines are skipped. The incident columns are valid only for accepted lines.
    """
    raw_fields = when(
        col("line").rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        regexp_extract_all(concat("line", lit(",")), lit(f"({_FIELD_PATTERN}),")),
    )
    column_types = {
        field.name: field.dataType.simpleString() for field in INCIDENTS_SCHEMA
    }
    type_checks_sql = " ".join(
        f"WHEN _{name} IS NOT NULL AND `{name}` IS NULL THEN '{name} is not a valid {data_type}'"
        for name, data_type in column_types.items()
        if data_type in _TYPE_PATTERNS
    )
    reason_sql = f"""CASE
        WHEN _skipped THEN NULL
        WHEN _fields IS NULL THEN 'broken quoting'
        WHEN size(_fields) != {len(column_types)} THEN size(_fields) || ' fields instead of {len(column_types)}'
        WHEN _unique_key IS NULL THEN 'unique_key is empty'
        {type_checks_sql}
    END"""
    outcome = (
        when(col("_skipped"), SKIPPED)
        .when(isnull("reason"), ACCEPTED)
        .otherwise(REJECTED)
    )
    return (
        # `explode` blocks predicate pushdown, so downstream filters do not split the line again.
        lines_df.withColumn("_fields", explode(array(raw_fields)))
        .selectExpr(
            "*",
            f"coalesce(line, '') IN ('', '{HEADER}') AS _skipped",
            *(
                f"{_unquote_field(f'get(_fields, {index})')} AS _{name}"
                for index, name in enumerate(column_types)
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{_cast_field(f'_{name}', data_type)} AS `{name}`"
                for name, data_type in column_types.items()
            ),
        )
        .withColumn("reason", expr(reason_sql))
        .select(*lines_df.columns, outcome.alias("outcome"), "reason", *column_types)
    )


def _unquote_field(field: str) -> str:
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN startswith({field}, '"') THEN {unquoted} ELSE {field} END"""


def _cast_field(field: str, data_type: str) -> str:
    """Build SQL that casts `field` to `data_type`, yielding null if the value is malformed or out of range."""
    if data_type not in _TYPE_PATTERNS:
        return field
    cast_sql = f"try_cast({f'left({field}, 19)' if data_type == 'timestamp_ntz' else field} AS {data_type})"
    range_check_sql = (
        f" AND abs({cast_sql}) < double('Infinity')" if data_type == "double" else ""
    )
    return rf"CASE WHEN {field} RLIKE r'\A(?:{_TYPE_PATTERNS[data_type]})\z'{range_check_sql} THEN {cast_sql} END"
