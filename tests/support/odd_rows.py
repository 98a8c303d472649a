"""Small source tables of edge-case values. All data, including the malformed text, is synthetic."""

import math
import random
from datetime import datetime, timedelta

from blotter.sources.export_lines import HEADER
from blotter.sources.schemas import INCIDENT_COLUMNS, MEASURES
from tests.support.tables import block_groups, multipolygon, polygon, square

# The block group side length is a power of two, so that points can lie exactly on its boundary.
CELL_SIZE = 2**-9

_EDGE_CASE_TIMES = (
    "1969-12-31 23:59:59.999999",
    "2001-01-01 05:59:59",
    "2010-01-01 05:59:59.999999",
    "2010-01-01 06:00",
    "2015-01-01 05:30",
    "2015-01-01 06:00",
    "2016-02-29 23:00",
    "2019-03-10 02:30",
    "2019-03-10 07:59",
    "2019-03-10 08:30",
    "2019-11-03 06:30",
    "2019-11-03 07:30",
    "2020-01-01 03:00",
    "2020-04-01 04:59",
    "2020-04-01 05:00",
    "2150-07-01 00:00",
)
_EDGE_CASE_POINTS = (
    (None, None),
    (None, CELL_SIZE / 2),
    (CELL_SIZE / 2, None),
    (0.0, 0.0),
    (-0.0, CELL_SIZE / 2),
    (math.nan, CELL_SIZE / 2),
    (CELL_SIZE / 2, math.nan),
    (math.nan, None),
    (math.inf, -math.inf),
    (1e300, 1e-300),
    (180.0, 90.0),
    (31.3, -103.2),
)
_PRIMARY_TYPES = (
    "THEFT",
    "THEFT",
    "ASSAULT",
    "homicide",
    " HOMICIDE",
    "HOMICIDE ",
    "THEFT \n",
    "",
    None,
    "Ａ",
    "😀",
)
_MALFORMED_FIELDS = (
    *(
        "",
        '""',
        '"',
        'a"b',
        '"a""b"',
        '"a,b"',
        '"a\nb"',
        "a\\",
        " 1",
        "+1",
        "-0",
        "007",
        "1.",
        ".5",
        "1e3",
        "-1.5E-2",
    ),
    *(
        "2147483648",
        "9223372036854775808",
        "NaN",
        "TRUE",
        "true",
        '"false"',
        '"12"',
        "١٢",
        "null",
        "1\n",
    ),
    *(
        "2019-02-29 10:00:00 UTC",
        "2020-02-29 10:00:00 UTC",
        "2019-03-10 02:30:00 UTC",
        "2019-03-10 24:00:00 UTC",
    ),
    *("2019-03-10 23:59:60 UTC", "2019-03-10 02:30:00", "2019-3-10 02:30:00 UTC"),
)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    shapes = _make_shapes()
    incidents = [_make_incident(rng, key) for key in (*range(-5, 400), 2**63 - 1)]
    return {
        "block_groups": block_groups(shapes),
        "area_profiles": _with_duplicates(rng, _make_profiles(rng, list(shapes))),
        "incidents": _with_duplicates(rng, incidents),
        "incident_changes": _with_duplicates(
            rng, [_make_change(rng, index) for index in range(300)]
        ),
        "incident_lines": [_make_export_line(rng, line_id) for line_id in range(600)],
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate some rows once, and add skew by repeating one row until it makes up about a third of the table."""
    eligible = (
        row
        for row in rows
        if row.get("primary_type", "HOMICIDE") == "HOMICIDE" and row.get("year") != 1999
    )
    all_rows = (
        rows + rng.sample(rows, len(rows) // 10) + [next(eligible)] * (len(rows) // 2)
    )
    return rng.sample(all_rows, len(all_rows))


def _make_shapes() -> dict[str, str | None]:
    def scale_ring(ring: list[tuple]) -> list[tuple]:
        return [(x * CELL_SIZE, y * CELL_SIZE) for x, y in ring]

    def make_cell(column: float, row: float, side: float = 1) -> list[tuple]:
        return scale_ring(square(column, row, side))

    grid = {
        f"0{row // 2}00{row}00000{column + 1}{index}": polygon(
            make_cell(column, row)[:: 1 - 2 * (column % 2)]
        )
        for row in range(4)
        for index, column in enumerate(range(-1, 4))
    }
    return grid | {
        "holed": polygon(make_cell(4, 0, 2), make_cell(4.5, 0.5)),
        "enclave": polygon(make_cell(4.5, 0.5))
        .lower()
        .replace(" ", " \t\n")
        .replace("(", " ( "),
        "detached": multipolygon(
            polygon(make_cell(4, 2)),
            polygon(make_cell(5, 3)),
            polygon(make_cell(40_000, 40_000)),
        ),
        "oversized": polygon(
            scale_ring([(0.5, 0.5), (2.5, 0.5), (0.5, 2.5), (0.5, 0.5)])
        ),
        "stutter": polygon(
            scale_ring(
                [(0, 4), (0, 4), (1, 4), (1, 5), (0, 4), (-1, 5), (-1, 4.5), (0, 4)]
            )
        ),
        "island": polygon(make_cell(2.25, 4.25, 0.5)),
        "open": polygon(make_cell(0, 0)[:-1]),
        "short": "POLYGON((0 0, 1 1, 0 0))",
        "cut": polygon(make_cell(0, 0))[:-1],
        "solid": "POLYGON Z((0 0 0, 1 0 0, 1 1 0, 0 0 0))",
        "x": "POLYGON EMPTY",
        "": None,
    }


def _make_profiles(rng: random.Random, geo_ids: list[str]) -> list[dict]:
    def sample_value(missing_rate: float) -> float | None:
        if rng.random() < missing_rate:
            return rng.choice([None, None, math.nan, math.inf, -math.inf])
        return rng.choice(
            [0.0, -3.0, 10.0, *(float(rng.randrange(5_000)) for _ in range(7))]
        )

    missing_rates = dict.fromkeys(MEASURES, 0.15) | {
        "income_per_capita": 0.8,
        "asian_pop": 1,
    }
    profile_geo_ids = [
        *rng.sample(geo_ids, len(geo_ids) - 5),
        *rng.sample(geo_ids, 6),
        "without a shape",
    ]
    return [
        {"geo_id": geo_id}
        | {name: sample_value(rate) for name, rate in missing_rates.items()}
        | {"households": 0.1}
        for geo_id in profile_geo_ids
    ]


def _make_incident(rng: random.Random, key: int) -> dict:
    clustered_time = datetime(2017, 12, 1) + timedelta(
        hours=24 * rng.randrange(90), microseconds=rng.randrange(2)
    )
    uniform_time = datetime(2008, 1, 1) + timedelta(minutes=rng.randrange(6_400_000))
    edge_case_time = datetime.fromisoformat(rng.choice(_EDGE_CASE_TIMES))
    [date] = rng.choices(
        [clustered_time, uniform_time, edge_case_time, None], [10, 5, 4, 1]
    )
    grid_point = (
        rng.randrange(-12, 56) * CELL_SIZE / 8,
        rng.randrange(-12, 44) * CELL_SIZE / 8,
    )
    [point] = rng.choices(
        [
            grid_point,
            (0.75 * CELL_SIZE, 0.75 * CELL_SIZE),
            rng.choice(_EDGE_CASE_POINTS),
        ],
        [7, 2, 1],
    )
    return {
        "unique_key": key,
        "case_number": rng.choice([f"C{key}", f"C{key // 3}", "shared", "", None]),
        "date": date,
        "block": rng.choice(
            ["MAIN", "MAIN", "main", "MAIN ", "", None, f"{key // 20} ELM"]
        ),
        "primary_type": (
            "HOMICIDE" if rng.random() < 0.75 else rng.choice(_PRIMARY_TYPES)
        ),
        "description": rng.choice(["é", "é", "x" * 3_000, None]),
        "arrest": rng.choice([True, False, False, None]),
        "domestic": rng.choice([True, False, None]),
        "district": rng.choice([1, 1, 2, -7, 2**31 - 1, None]),
        "year": rng.choice([date and date.year] * 8 + [None, 1999]),
        "updated_on": rng.choice(
            [None, *(datetime(2019, 3, day, 2, 30) for day in range(8, 12))]
        ),
        "longitude": point[0],
        "latitude": point[1],
    }


def _make_change(rng: random.Random, index: int) -> dict:
    record = _make_incident(
        rng, rng.choice([7, rng.randrange(30), rng.randrange(380, 420)])
    )
    is_deleted = rng.random() < 0.2
    return {
        "change_id": 3 * index,
        "published_at": datetime(2019, 3, 10, 2, 30)
        + timedelta(days=index // 3, microseconds=index % 3 // 2),
        "is_deleted": is_deleted,
        **(
            {name: record[name] for name in ("unique_key", "updated_on")}
            if is_deleted
            else record
        ),
    }


def _make_export_line(rng: random.Random, line_id: int) -> dict:
    fields = dict.fromkeys(INCIDENT_COLUMNS, "") | {
        "unique_key": str(line_id // 2),
        "date": "2019-11-03 06:30:00 UTC",
        "primary_type": rng.choice(["HOMICIDE", '"HOMICIDE"', " HOMICIDE"]),
        "latitude": "31.25",
        "location": '"(31.25, -103.5)"',
    }
    fields[rng.choice([*INCIDENT_COLUMNS, "date", "unique_key"])] = rng.choice(
        _MALFORMED_FIELDS
    )
    full_line = ",".join(fields.values())
    line = rng.choice(
        [full_line] * 30
        + [None, "", " ", HEADER, HEADER + " ", full_line[:-3], full_line + ","]
    )
    return {
        "line_id": line_id,
        "file_name": rng.choice(["a.csv", "A.csv", ""]),
        "line": line,
    }
