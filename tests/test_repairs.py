"""Tests for detecting misspelt categories, swapped coordinates and mismatched census totals.

The invalid values are synthetic test data.
"""

import math
import unicodedata

from blotter.plans.census import INCOME_BANDS, profile_total_mismatches
from blotter.plans.geography import repair_swapped_points
from blotter.plans.quality import CODED_COLUMNS, category_misspellings
from tests.support.compare import expected, collect_sorted_rows
from tests.support.geometry import classify_point, rings_of
from tests.support.tables import block_groups, homicide, polygon, square, write_sources


def test_flags_case_whitespace_and_unicode_variants_as_misspellings(
    any_spark, tmp_path
):
    locations = ["CAF\u00c9"] * 3 + [
        "CAFE\u0301",
        "cafe\u00a0",
        "CAR PARK",
        "CARPARK",
        "CAFES",
        "",
        None,
    ]
    incidents = [
        homicide(key, location_description=location)
        for key, location in enumerate(locations)
    ]
    incidents += [homicide(20, primary_type=" Homicide")] * 2 + [
        homicide(21, primary_type="cafe")
    ]
    assert collect_sorted_rows(
        category_misspellings(
            any_spark, write_sources(tmp_path, files=2, incidents=incidents)
        )
    ) == [
        ("location_description", "CAFE\u0301", 1, "CAF\u00c9"),
        ("location_description", "CARPARK", 1, "CAR PARK"),
        ("location_description", "cafe\u00a0", 1, "CAF\u00c9"),
        ("primary_type", " Homicide", 2, "HOMICIDE"),
    ]


def test_misspellings_match_reference_normalisation(spark, town):
    def normalise(value: str) -> str:
        return "".join(unicodedata.normalize("NFKC", value).casefold().split())

    expected_rows = []
    for column in CODED_COLUMNS:
        query = f"SELECT {column}, count(*) FROM incidents WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1"
        canonical_values = {}
        for value, row_count in expected(query, town).values:
            if canonical_values.setdefault(normalise(value), value) != value:
                expected_rows.append(
                    (column, value, row_count, canonical_values[normalise(value)])
                )
    assert expected_rows and collect_sorted_rows(
        category_misspellings(spark, town)
    ) == sorted(expected_rows)


def test_swaps_coordinates_only_for_unmatched_points(spark, tmp_path):
    shapes = {"east": polygon(square(10, 0, 2)), "diagonal": polygon(square(4, 4, 2))}
    points = [
        (11.0, 1.0),
        (1.0, 11.0),
        (0.0, 11.0),
        (4.5, 5.5),
        (None, 11.0),
        (math.nan, 11.0),
        (30.0, 40.0),
    ]
    incidents = [homicide(key, point=point) for key, point in enumerate(points)]
    source_dir = write_sources(
        tmp_path, block_groups=block_groups(shapes), incidents=incidents * 2
    )
    assert collect_sorted_rows(repair_swapped_points(spark, source_dir)) == [
        (1, "east", 11.0, 1.0)
    ]


def test_swapped_point_repairs_match_brute_force(any_spark, odd_sources):
    valid_shapes = expected(
        "SELECT * FROM block_groups SEMI JOIN shape_rings USING (geo_id)", odd_sources
    )
    shapes = {geo_id: rings_of(wkt) for geo_id, wkt in valid_shapes.values}

    def find_containing_areas(x: float, y: float) -> list[str]:
        return [
            geo_id
            for geo_id, rings in shapes.items()
            if classify_point(rings, x, y) == "inside"
        ]

    query = "SELECT DISTINCT unique_key, longitude, latitude FROM incidents WHERE isfinite(longitude + latitude)"
    points = expected(query, odd_sources).itertuples(index=False)
    expected_rows = sorted(
        (key, geo_id, y, x)
        for key, x, y in points
        if not find_containing_areas(x, y)
        for geo_id in find_containing_areas(y, x)
    )
    assert (
        expected_rows
        and collect_sorted_rows(repair_swapped_points(any_spark, odd_sources))
        == expected_rows
    )


def test_total_validation_skips_null_or_nan_components(spark, tmp_path):
    population = {"total_pop": 10.0, "male_pop": 4.0}
    profiles = [
        {"geo_id": "sound", "female_pop": 6.0} | population,
        {"geo_id": "short", "female_pop": 5.0} | population,
        {"geo_id": "unknown"} | population,
        {"geo_id": "nonsense", "female_pop": math.nan} | population,
        {"geo_id": "bands", "households": 20.0} | dict.fromkeys(INCOME_BANDS, 1.0),
    ]
    mismatches_df = profile_total_mismatches(
        spark, write_sources(tmp_path, area_profiles=profiles * 2)
    )
    assert collect_sorted_rows(mismatches_df) == [
        ("bands", "households", 20.0, 16.0),
        ("short", "total_pop", 10.0, 9.0),
    ]
