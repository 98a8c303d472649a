"""Parse and serialize polygons in well-known text (WKT).

A parsed shape is an array of polygons; a polygon is an array of rings; a ring is an array of
`struct<x, y>` whose last point repeats the first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _bracketed_list(item_pattern: str) -> str:
    return rf"\s*+\({item_pattern}(?:,{item_pattern})*+\)\s*+"


# Possessive quantifiers keep the match iterative, so long rings cannot overflow the stack.
_NUMBER = r"[-+]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:e[-+]?+\d++)?+"
_POLYGON = _bracketed_list(_bracketed_list(rf"\s*+{_NUMBER}\s++{_NUMBER}\s*+"))
_WKT_PATTERN = (
    rf"(?i)\A\s*+(?:POLYGON{_POLYGON}|MULTIPOLYGON{_bracketed_list(_POLYGON)})\z"
)

# Splitting on a single character is several times faster than matching a regex.
_RING_COORDINATES_SQL = (
    "array_remove(split(replace(substring_index(ring, '(', -1), ',', ' '), ' '), '')"
)
_PARSE_SQL = rf"""
    transform(
        split(regexp_replace({{text}}, r'[\t-\r]', ' '), r'\) *+\) *+,'),
        polygon -> transform(
            transform(
                filter(split(polygon, r'\)'), ring -> contains(ring, '(')),
                ring -> CAST({_RING_COORDINATES_SQL} AS ARRAY<DOUBLE>)),
            numbers -> transform(
                sequence(0, size(numbers) - 2, 2),
                i -> named_struct('x', numbers[i], 'y', numbers[i + 1]))))
"""

_VALID_RING_SQL = """
    size(ring) >= 4
    AND ring[0].x = element_at(ring, -1).x AND ring[0].y = element_at(ring, -1).y
    AND array_max(concat(ring.x, ring.y)) < double('Infinity')
    AND array_min(concat(ring.x, ring.y)) > double('-Infinity')
"""


def parse_readable(column: str) -> Column:
    """Parse WKT into a single-element array holding the shape. Invalid input gives null or an empty array.

    Valid input is one complete 2D POLYGON or MULTIPOLYGON whose rings are closed and have at least
    four points. Exploding this array parses each value once, whereas a filter on a parsed column
    would be pushed below the projection and parse it again.
    """
    quoted = f"`{column}`"
    return expr(f"""CASE WHEN {quoted} RLIKE r'{_WKT_PATTERN}' THEN
            filter(array({_PARSE_SQL.format(text=quoted)}), shape -> forall(flatten(shape), ring -> {_VALID_RING_SQL}))
        END""")


def to_wkt(column: str) -> Column:
    """Serialize a parsed shape to WKT."""
    polygons = f"""concat_ws(', ', transform(`{column}`, polygon ->
        '(' || concat_ws(', ', transform(polygon, ring ->
            '(' || concat_ws(', ', transform(ring, point -> point.x || ' ' || point.y)) || ')')) || ')'))"""
    return expr(
        f"IF(size(`{column}`) = 1, 'POLYGON' || {polygons}, 'MULTIPOLYGON(' || {polygons} || ')')"
    )
