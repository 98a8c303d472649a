"""Tests for WKT boundary parsing and point-in-polygon joins."""

import math
import random
import re

import pytest

from blotter.functions.wkt import to_wkt
from blotter.operators.shape_index import ShapeIndex, choose_grids
from blotter.operators.shapes import parse_shapes
from blotter.plans import geography
from blotter.sinks.table import TableFolder
from tests.support.compare import expected, explain_plan, collect_sorted_rows
from tests.support.geometry import classify_point, rings_of, random_star_ring
from tests.support.tables import (
    block_groups,
    frame,
    homicide,
    multipolygon,
    polygon,
    square,
    write_sources,
)

SHAPES_SCHEMA = "geo_id string, blockgroup_geom string"
POINTS_SCHEMA = "longitude double, latitude double"


def test_wkt_formatting_variants_parse_to_same_shape(spark):
    wkt_variants = [
        "POLYGON((0 0,2 0,2 0.5,0 0))",
        " polygon ( ( 0  0 , 2.0 0 ,\n+2.\t.5 , 0.00 0e0 ) ) \r\n",
        "MultiPolygon(((0 0, 20E-1 0, 2 5e-1, 0 0)))",
    ]
    parsed_df = parse_shapes(
        frame(spark, [(wkt, wkt) for wkt in wkt_variants], SHAPES_SCHEMA)
    )
    assert (
        collect_sorted_rows(parsed_df.select(to_wkt("polygons")))
        == [("POLYGON((0.0 0.0, 2.0 0.0, 2.0 0.5, 0.0 0.0))",)] * 3
    )


def test_invalid_wkt_is_rejected_without_raising(spark):
    # The invalid values are synthetic test data.
    valid_wkt = polygon(square(0, 0))
    invalid_wkts = [
        None,
        "",
        "MULTIPOLYGON EMPTY",
        "POINT(0 0)",
        valid_wkt[:-1],
        valid_wkt + ")",
        valid_wkt + valid_wkt,
        valid_wkt.replace("POLYGON", "MULTIPOLYGON"),
        valid_wkt.replace("1 1", "NaN 1"),
        valid_wkt.replace("1 1", "1e999 1"),
        valid_wkt.replace("1 1", "1 1 1"),
        polygon(square(0, 0), [(0, 0), (1, 1), (0, 0)]),
        multipolygon(valid_wkt, polygon(square(5, 5)[:-1])),
    ]
    shapes_df = frame(spark, [(str(wkt), wkt) for wkt in invalid_wkts], SHAPES_SCHEMA)
    assert parse_shapes(shapes_df).isEmpty()
    assert parse_shapes(shapes_df, keep_unreadable=True).filter(
        "polygons IS NULL"
    ).count() == len(invalid_wkts)


def test_wkt_round_trip_preserves_large_rings(spark):
    input_wkt = multipolygon(
        polygon(random_star_ring(random.Random(0), (0, 0), 1e6, 50_000), square(0, 0)),
        polygon(square(2e6, 0)),
    )
    [(output_wkt,)] = (
        parse_shapes(frame(spark, [("lake", input_wkt)], SHAPES_SCHEMA))
        .select(to_wkt("polygons"))
        .collect()
    )
    assert output_wkt.startswith("MULTIPOLYGON") and output_wkt.count(")), ((") == 1
    assert rings_of(output_wkt) == rings_of(input_wkt)


def test_point_in_polygon_handles_boundaries_holes_concavity_and_overlaps(
    spark, tmp_path
):
    shapes = {
        "holed": polygon(square(0, 0, 4), square(1, 1)),
        "notched": polygon([(4, 0), (8, 0), (8, 4), (6, 2), (4, 4), (4, 0)]),
        "scattered": multipolygon(polygon(square(3, 3, 0.5)), polygon(square(20, 20))),
    }
    cases = [
        ((0.5, 0.5), ["holed"]),
        ((1.5, 1.5), []),
        ((1.0, 1.5), []),
        ((4.0, 2.0), []),
        ((4.0, 4.0), []),
        ((6.0, 3.0), []),
        ((7.0, 3.0), []),
        ((6.0, 1.0), ["notched"]),
        ((20.5, 20.5), ["scattered"]),
        ((3.25, 3.25), ["holed", "scattered"]),
        ((None, 0.5), []),
        ((math.nan, 0.5), []),
    ]
    incidents = [homicide(key, point=point) for key, (point, _) in enumerate(cases)]
    source_dir = write_sources(
        tmp_path, block_groups=block_groups(shapes), incidents=incidents * 2
    )
    assert collect_sorted_rows(geography.locate_incidents(spark, source_dir)) == [
        (key, geo_id, len(areas))
        for key, (_, areas) in enumerate(cases)
        for geo_id in areas or [None]
    ]


def test_spatial_index_matches_brute_force(any_spark):
    rng = random.Random(1)
    sizes = [(4, 7)] * 40 + [
        (30, 200),
        (35, 64),
        (35, 65),
        (35, 129),
        (5_000, 9),
        (10**7, 300),
    ]
    shapes = {
        str(i): [
            random_star_ring(
                rng,
                (rng.randrange(-30, 30), rng.randrange(-30, 30)),
                radius,
                num_vertices,
            )
        ]
        for i, (radius, num_vertices) in enumerate(sizes)
    }
    shapes["tangled"] = [
        [(-20, -20), (20, 20), (20, -20), (-20, 20), (-20, -20)],
        square(-5, -5, 30),
    ]
    points = [
        (float(x), float(y)) for x in range(-36, 36, 2) for y in range(-36, 36, 3)
    ]

    index = ShapeIndex.of_block_groups(
        frame(any_spark, [(k, polygon(*v)) for k, v in shapes.items()], SHAPES_SCHEMA)
    )

    assert len(set(index.grids.values())) >= 3
    assert collect_sorted_rows(
        index.touching(frame(any_spark, points, POINTS_SCHEMA))
    ) == sorted(
        (*point, geo_id, relation == "border")
        for point in points
        for geo_id, rings in shapes.items()
        if (relation := classify_point(rings, *point)) != "outside"
    )


def test_index_handles_extreme_shapes_without_overflow_or_excessive_cells(spark):
    shapes = [
        ("vast", polygon(square(-1e150, -1e150, 2e150))),
        ("far", polygon(square(1e300, 1e300))),
        ("tiny", polygon(square(0, 0, 1e-100))),
        ("point", polygon([(3, 3)] * 4)),
        ("plain", polygon(square(0, 0))),
    ]
    index = ShapeIndex.of_block_groups(frame(spark, shapes, SHAPES_SCHEMA))
    assert index.cells_per_piece < 25
    matches_df = index.containing(frame(spark, [(5e-101, 5e-101)], POINTS_SCHEMA))
    assert collect_sorted_rows(matches_df.select("geo_id")) == [
        ("plain",),
        ("tiny",),
        ("vast",),
    ]


@pytest.mark.parametrize(
    ("counts", "grids"),
    [
        ({-20: 3, -9: 400, -8: 1_000, -5: 10}, {-8}),
        ({-8: 1_000, 4: 1}, {-8, 4}),
        ({-20: 50_000, -8: 100_000}, {-20, -8}),
    ],
)
def test_only_size_outliers_get_a_separate_grid(counts, grids):
    assert set(choose_grids(counts).values()) == grids


def test_narrow_pieces_use_the_primary_grid():
    counts = {-8: 1_000, -3: 20}
    assert set(choose_grids(counts, {-8: 0.5, -3: 0.02}).values()) == {-8}
    assert set(choose_grids(counts, {-8: 0.5, -3: 0.9}).values()) == {-8, -2}


def test_salted_join_shuffles_each_side_once_with_a_skewed_cell(strained_spark):
    shapes = [(f"{x} {y}", polygon(square(x, y))) for x in range(6) for y in range(6)]
    points = [(2 + step / 400, 3.5) for step in range(1, 400)] + [
        (x + 0.5, 0.25) for x in range(6)
    ]
    index = ShapeIndex.of_block_groups(frame(strained_spark, shapes, SHAPES_SCHEMA))
    matches_df = index.containing(
        frame(strained_spark, points, POINTS_SCHEMA).repartition(4)
    )
    assert (
        len(re.findall(r"hashpartitioning\(_cell\S+ _salt", explain_plan(matches_df)))
        == 2
    )
    assert explain_plan(matches_df).count("hashpartitioning") == 2
    assert collect_sorted_rows(matches_df) == sorted(
        (x, y, f"{int(x)} {int(y)}") for x, y in points
    )


def test_snaps_to_nearest_area_within_tolerance_and_breaks_ties_by_lowest_id(
    spark, tmp_path
):
    shapes = {
        "b": polygon(square(0, 0)),
        "a": polygon(square(1, 0)),
        "c": polygon(square(2.003, 0)),
    }
    points = [
        (0.5, 0.5),
        (1.0, 0.5),
        (0.5, 1.0019),
        (0.5, 1.0021),
        (2.002, 0.5),
        (-0.0015, -0.0015),
        (0.5, 91.0),
    ]
    incidents = [homicide(key, point=point) for key, point in enumerate(points)]
    source_dir = write_sources(
        tmp_path, block_groups=block_groups(shapes), incidents=incidents
    )
    snapped_df = geography.snap_unlocated_incidents(spark, source_dir)
    assert collect_sorted_rows(snapped_df) == [
        (1, "a"),
        (2, "b"),
        (3, None),
        (4, "c"),
        (5, None),
    ]


def test_stored_shapes_can_be_indexed_without_reparsing(spark, odd_sources, tmp_path):
    geography.prepare_shapes(spark, odd_sources, tmp_path)
    index = ShapeIndex.build(TableFolder(spark, tmp_path).table("shapes").read())
    expected_rows = list(
        expected("SELECT * FROM point_areas ORDER BY ALL", odd_sources).itertuples(
            index=False, name=None
        )
    )
    assert (
        collect_sorted_rows(
            index.containing(frame(spark, expected_rows, POINTS_SCHEMA).distinct())
        )
        == expected_rows
    )
