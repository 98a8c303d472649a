"""Tests for overlaps, geodesic edges and boundary simplification against brute-force reference implementations."""

import random
from collections import defaultdict

import numpy as np
import pytest

from blotter.plans import geography
from tests.support.compare import expected, collect_sorted_rows
from tests.support.geometry import (
    distances_to_rings,
    ring_edges,
    inside_on_globe,
    brute_force_overlaps,
    rings_of,
    random_star_ring,
)
from tests.support.tables import block_groups, homicide, polygon, square, write_sources


@pytest.fixture(scope="module")
def town_shapes(town) -> dict:
    valid_shapes = expected(
        "SELECT * FROM block_groups SEMI JOIN shape_rings USING (geo_id)", town
    )
    return {geo_id: rings_of(wkt) for geo_id, wkt in valid_shapes.values}


@pytest.fixture(scope="module")
def town_overlaps(town_shapes) -> list[tuple]:
    return brute_force_overlaps(town_shapes)


def write_map(output_dir, shapes: dict, points: list[tuple] = ()) -> str:
    wkt_by_geo_id = {geo_id: polygon(*rings) for geo_id, rings in shapes.items()}
    incidents = [homicide(key, point=point) for key, point in enumerate(points)]
    return write_sources(
        output_dir, block_groups=block_groups(wkt_by_geo_id), incidents=incidents
    )


def test_overlaps_include_containment_and_exclude_touching(spark, tmp_path):
    shapes = {
        "frame": [square(0, 0, 6), square(1, 1, 2), square(4, 4)],
        "fills hole": [square(1, 1, 2)[::-1]],
        "in hole": [square(4.25, 4.25, 0.5)],
        "beside": [square(6, 1)],
        "at corner": [square(6, 6)],
        "twin": [square(6, 6)[::-1]],
        "within": [square(4, 1)],
        "bar": [[(10, 1), (13, 1), (13, 2), (10, 2), (10, 1)]],
        "post": [[(10.1, 0), (10.2, 0), (10.2, 9), (10.1, 9), (10.1, 0)]],
        "flat": [[(0, 0), (3, 3), (5, 5), (0, 0)]],
    }
    overlaps_df = geography.overlapping_areas(spark, write_map(tmp_path, shapes))
    assert collect_sorted_rows(overlaps_df) == [
        ("at corner", "twin"),
        ("bar", "post"),
        ("frame", "within"),
    ]


def test_overlaps_match_brute_force_for_random_shapes_of_mixed_sizes(
    any_spark, tmp_path
):
    rng = random.Random(2)
    shapes = {
        str(i): [
            random_star_ring(
                rng, (rng.randrange(30), rng.randrange(30)), 3, rng.randrange(3, 7)
            )
        ]
        for i in range(120)
    }
    shapes["needle"] = [
        [(-9_000, -8_990), (9_000, 9_010), (9_000, 9_011), (-9_000, -8_990)]
    ]
    shapes["lake"] = [random_star_ring(rng, (15, -150), 160, 150)]
    assert collect_sorted_rows(
        geography.overlapping_areas(any_spark, write_map(tmp_path, shapes))
    ) == brute_force_overlaps(shapes)


def test_overlaps_match_brute_force_on_town_dataset(spark, town, town_overlaps):
    assert town_overlaps
    assert (
        collect_sorted_rows(geography.overlapping_areas(spark, town)) == town_overlaps
    )


def test_geodesic_join_handles_poles_and_antimeridian(spark, tmp_path):
    shapes = {
        "bulging": [[(-50, 40), (50, 40), (50, 60), (-50, 60), (-50, 40)]],
        "sagging": [[(-50, -40), (50, -40), (50, -60), (-50, -60), (-50, -40)]],
        "date line": [
            [(150, -30), (-140, -20), (-150, 30), (160, 20), (150, -30)],
            [(170, -10), (-170, -10), (180, 10), (170, -10)],
        ],
        "arctic": [[(0, 60), (120, 65), (-120, 70), (0, 60)]],
        "antarctic": [[(10, -60), (100, -55), (-170, -70), (-80, -60), (10, -60)]],
        "sector": [[(60, 10), (100, 10), (80, 90), (60, 10)]],
    }
    shapes |= {
        f"{name} reversed": [ring[::-1] for ring in rings]
        for name, rings in shapes.items()
    }
    rng = random.Random(3)
    points = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(3_000)]
    points += [(180.0, 15.0), (-180.0, 15.0), (0.0, -90.0)]
    source_dir = write_map(
        tmp_path,
        shapes | {"off the globe": [square(-100, -100, 200)]},
        [*points, (190.0, 15.0)],
    )

    assert collect_sorted_rows(
        geography.locate_incidents_geodesic(spark, source_dir)
    ) == sorted(
        (key, name)
        for name, rings in shapes.items()
        for key in np.flatnonzero(inside_on_globe(rings, points))
    )


def test_geodesic_join_matches_brute_force_on_town_dataset(spark, town, town_shapes):
    incidents = expected(
        """SELECT DISTINCT unique_key, longitude, latitude FROM homicide_rows
           WHERE abs(latitude) <= 90 AND abs(longitude) <= 180""",
        town,
    ).set_index("unique_key")
    expected_rows = {
        (key, geo_id)
        for geo_id, rings in town_shapes.items()
        for key in incidents.index[inside_on_globe(rings, incidents.values)]
    }
    actual_rows = collect_sorted_rows(geography.locate_incidents_geodesic(spark, town))

    assert len(actual_rows) == len(set(actual_rows)) > 2_000
    for key, geo_id in expected_rows.symmetric_difference(actual_rows):
        assert distances_to_rings([incidents.loc[key]], town_shapes[geo_id])[0] < 1e-9


def test_simplification_preserves_shared_boundaries_within_tolerance(
    spark, town, town_shapes, town_overlaps
):
    tolerance = 2e-4
    result = geography.simplify_shapes_for_map(spark, town, tolerance).toPandas()
    simplified = dict(zip(result.geo_id, map(rings_of, result.blockgroup_geom)))

    assert simplified.keys() == town_shapes.keys()
    assert result.points_after.sum() < result.points_before.sum() / 2
    for geo_id, rings in simplified.items():
        for ring, original in zip(rings, town_shapes[geo_id], strict=True):
            assert len(ring) >= 4 and ring[0] == ring[-1]
            assert distances_to_rings(original, [ring]).max() <= tolerance
    assert set(brute_force_overlaps(simplified)) <= set(town_overlaps)

    retained_vertices = {
        point for rings in simplified.values() for ring in rings for point in ring
    }
    for geo_id, rings in town_shapes.items():
        assert set(sum(simplified[geo_id], [])) == retained_vertices.intersection(
            sum(rings, [])
        )
    assert shapes_sharing_edges(simplified) == shapes_sharing_edges(town_shapes)


def shapes_sharing_edges(shapes: dict) -> set[frozenset]:
    geo_ids_by_edge = defaultdict(set)
    for geo_id, rings in shapes.items():
        for start, end in ring_edges(rings):
            if start != end:
                geo_ids_by_edge[frozenset((start, end))].add(geo_id)
    return set(map(frozenset, geo_ids_by_edge.values()))


def test_simplification_does_not_create_overlap_with_island(spark, tmp_path):
    coast = [
        (0, 0),
        (100, 0),
        (100, 50),
        (60, 50),
        (50, 46),
        (40, 50),
        (0, 50),
        (1, 25),
        (0, 0),
    ]
    shapes = {"mainland": [coast], "island": [square(49, 48)]}
    result_df = geography.simplify_shapes_for_map(
        spark, write_map(tmp_path, shapes), tolerance_degrees=5
    )
    simplified = {
        row.geo_id: rings_of(row.blockgroup_geom) for row in result_df.collect()
    }
    assert (1, 25) not in simplified["mainland"][0]
    assert brute_force_overlaps(simplified) == []
