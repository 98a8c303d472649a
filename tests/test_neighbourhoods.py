"""Tests for neighbourhood jobs on long chains of adjacent areas and on duplicate geometries."""

import pytest

from blotter.operators.shapes import parse_shapes
from blotter.operators.spreading import AreaGraph
from blotter.plans import areas, census, geography, neighbourhoods
from blotter.sources.tables import SHAPES_DIR_SETTING
from tests.support.compare import assert_matches_definition, collect_sorted_rows
from tests.support.tables import (
    block_groups,
    frame,
    homicide,
    polygon,
    square,
    write_sources,
)


def test_income_is_imputed_from_both_ends_of_a_long_gap(spark, tmp_path):
    shapes = {f"{i:02d}": polygon(square(i, 0)) for i in range(17)}
    profiles = [
        {"geo_id": "00", "income_per_capita": 10.0},
        {"geo_id": "16", "income_per_capita": 30.0},
    ]
    source_dir = write_sources(
        tmp_path, block_groups=block_groups(shapes), area_profiles=profiles
    )
    expected_incomes = [10.0] * 8 + [20.0] + [30.0] * 8
    assert collect_sorted_rows(
        neighbourhoods.fill_income_from_neighbours(spark, source_dir)
    ) == [
        (f"{i:02d}", income, min(i, 16 - i))
        for i, income in enumerate(expected_incomes)
    ]


def test_duplicate_shapes_collapse_to_one_node_with_weighted_edges(spark):
    corners = [(0, 0)] * 2_000 + [(1, 0)]
    rows = [(f"{i:04d}", polygon(square(*corner))) for i, corner in enumerate(corners)]
    shapes_df = parse_shapes(
        frame(
            spark, [*rows, (None, rows[0][1])], "geo_id string, blockgroup_geom string"
        )
    )
    graph = AreaGraph.of(shapes_df, shapes_df.selectExpr("geo_id", "1 AS value"))
    assert shapes_df.count() == 2_001
    assert collect_sorted_rows(
        graph.links.select("geo_id", "neighbour_id", "weight")
    ) == [
        ("0000", "0000", 1_999),
        ("0000", "2000", 1),
        ("2000", "0000", 2_000),
    ]


@pytest.mark.parametrize(
    "job", [census.area_shape_profiles, areas.area_rates, neighbourhoods.hotspot_scores]
)
def test_prepared_shapes_are_not_reparsed(
    spark, odd_sources, tmp_path, monkeypatch, job
):
    geography.prepare_shapes(spark, odd_sources, tmp_path)
    monkeypatch.delattr("blotter.operators.shapes.parse_readable")
    session = spark.newSession()
    session.conf.set(SHAPES_DIR_SETTING, str(tmp_path))
    assert_matches_definition(job(session, odd_sources), job, odd_sources)


@pytest.mark.parametrize(
    "job",
    [
        geography.area_neighbours,
        neighbourhoods.hotspot_regions,
        neighbourhoods.hotspot_scores,
        neighbourhoods.smooth_area_counts,
        neighbourhoods.fill_income_from_neighbours,
    ],
)
def test_jobs_handle_many_duplicate_shapes(spark, tmp_path, job):
    corners = [(min(i, 20), 0) for i in range(30)]
    shapes = {f"{i:02d}": polygon(square(*corner)) for i, corner in enumerate(corners)}
    incidents = [
        homicide(key, point=(min_x + 0.5, 0.5))
        for key, min_x in enumerate([3, 4, 6, 19, 20] * 5)
    ]
    profiles = [{"geo_id": str(i), "income_per_capita": i**2} for i in (18, 22, 25)]
    source_dir = write_sources(
        tmp_path,
        block_groups=block_groups(shapes),
        incidents=incidents,
        area_profiles=profiles,
    )
    assert_matches_definition(job(spark, source_dir), job, source_dir)
