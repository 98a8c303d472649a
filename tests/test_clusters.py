"""Tests for spatiotemporal clustering, validated against a full pairwise distance matrix."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from blotter.operators.components import connected_components
from blotter.operators.linkage import (
    ProximityThreshold,
    find_nearby_node_pairs,
    assign_nodes,
)
from blotter.operators.proximity import find_groups_within_radius
from blotter.plans import clusters
from blotter.sources.tables import read_incidents
from tests.support.compare import (
    assert_matches_definition,
    expected,
    collect_sorted_rows,
)
from tests.support.geometry import haversine_distances
from tests.support.tables import frame, homicide, write_sources


@pytest.fixture(scope="module")
def crowded_sources(tmp_path_factory) -> str:
    """Write a hotspot with hundreds of distinct points within one street block and two weeks.

    Also includes sparse points around the antimeridian and the North Pole.
    """
    rng = random.Random(4)
    points = [
        (10 + rng.gauss(0, 0.0012), 50 + rng.gauss(0, 0.0008)) for _ in range(700)
    ]
    points += [
        (10 + rng.uniform(0, 0.03), 50 + rng.uniform(0, 0.01)) for _ in range(250)
    ]
    points += [
        ((rng.uniform(359.99, 360.01)) % 360 - 180, rng.uniform(0, 0.002))
        for _ in range(80)
    ]
    points += [(rng.uniform(-180, 180), 90 - rng.uniform(0, 0.004)) for _ in range(60)]
    times = (
        datetime(2016, 1, 1) + timedelta(hours=12 * rng.randrange(70)) for _ in points
    )
    incidents = [
        homicide(key, str(time), point)
        for key, (time, point) in enumerate(zip(times, points))
    ]
    return write_sources(
        tmp_path_factory.mktemp("crowded"), files=2, incidents=incidents
    )


@pytest.fixture(scope="module")
def facing_sources(tmp_path_factory) -> str:
    """Write pairs of dense clusters whose gaps are just under or just over the distance or time thresholds."""
    rng = random.Random(8)
    degrees_per_metre = 1 / 111_195
    incidents = []
    gaps = [
        (148, 0),
        (150.1, 0),
        (197, 0),
        (200.1, 0),
        (0, 355),
        (0, 360.1),
        (190, 340),
    ]
    for pair_index, (metres, hours) in enumerate(gaps):
        for side in [0, 1] * 150:
            north = side * (20 + metres) + rng.uniform(0, 20)
            east = rng.uniform(0, 20)
            time = datetime(2016, 1, 1) + timedelta(
                hours=side * hours + rng.uniform(0, 24)
            )
            point = (
                pair_index + 10 + east * degrees_per_metre,
                40 + north * degrees_per_metre,
            )
            incidents.append(homicide(len(incidents), str(time), point))
    return write_sources(
        tmp_path_factory.mktemp("facing"), files=2, incidents=incidents
    )


SCENARIOS = [
    ("spark", "town"),
    ("strained_spark", "odd_sources"),
    ("spark", "crowded_sources"),
    ("strained_spark", "facing_sources"),
]


@pytest.fixture(params=SCENARIOS, ids=str)
def setting(request) -> tuple:
    return tuple(map(request.getfixturevalue, request.param))


def load_offences(source_dir: str, condition: str) -> pd.DataFrame:
    return expected(
        f"""SELECT DISTINCT unique_key, date, longitude, latitude FROM homicide_rows
            WHERE {condition} AND abs(latitude) <= 90 AND abs(longitude) <= 180 ORDER BY unique_key""",
        source_dir,
    )


def label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(0) & (labels < 0))
    return labels


def test_near_repeat_chains_match_brute_force(setting):
    session, source_dir = setting
    events = load_offences(source_dir, "date IS NOT NULL")
    within_window = abs(
        events.date.values[:, None] - events.date.values
    ) <= np.timedelta64(336, "h")
    within_radius = (
        haversine_distances(events.longitude.values, events.latitude.values) <= 200
    )
    assert collect_sorted_rows(
        clusters.near_repeat_chains(session, source_dir)
    ) == sorted(
        (key, chain.unique_key.min(), len(chain), chain.date.min(), chain.date.max())
        for _, chain in events.groupby(label_components(within_window & within_radius))
        for key in chain.unique_key
    )


def test_density_clusters_match_brute_force_dbscan(setting):
    session, source_dir = setting
    events = load_offences(source_dir, "local_ts >= '2015-01-01'")
    within_radius = (
        haversine_distances(events.longitude.values, events.latitude.values) <= 150
    )
    is_core = within_radius.sum(1) >= 10
    cluster_ids = events.unique_key.values[
        label_components(within_radius & is_core & is_core[:, None])
    ]

    def label_point(index: int) -> tuple:
        nearby_ids = cluster_ids[within_radius[index] & is_core]
        return (
            ("core" if is_core[index] else "border", nearby_ids.min())
            if len(nearby_ids)
            else ("noise", None)
        )

    expected_rows = [
        (key, *label_point(index)) for index, key in enumerate(events.unique_key)
    ]
    assert (
        collect_sorted_rows(clusters.density_clusters(session, source_dir))
        == expected_rows
    )


def test_near_repeat_counts_match_sql_on_dense_data(spark, crowded_sources):
    job = clusters.near_repeat_counts
    assert_matches_definition(job(spark, crowded_sources), job, crowded_sources)


def test_preceding_event_counts_match_sql_when_hotspot_is_split_repeatedly(
    spark, crowded_sources
):
    events_df = read_incidents(spark, crowded_sources)
    counts_df = clusters.count_preceding_events(
        events_df, 200, timedelta(hours=336), crowd=8
    )
    assert_matches_definition(counts_df, clusters.near_repeat_counts, crowded_sources)


def test_large_hotspot_is_connected_by_few_edges(spark):
    sites_df = spark.range(250_000).selectExpr(
        "id AS site",
        "1 AS events",
        "10 + id % 500 * 6e-6 AS longitude",
        "50 + (id div 500) * 6e-6 AS latitude",
    )
    edges_df = find_nearby_node_pairs(
        assign_nodes(sites_df, ProximityThreshold(150)), ProximityThreshold(150)
    ).select("node", "other")
    assert edges_df.count() < 1_000
    assert connected_components(edges_df).select("component").distinct().count() == 1


def test_radius_search_avoids_quadratic_output_in_hotspot(spark):
    points_df = spark.range(2_000).selectExpr(
        "id", "10 + id % 50 * 1e-6 AS longitude", "50 + id * 1e-8 AS latitude"
    )
    matches_df, members_df = find_groups_within_radius(points_df, points_df, metres=200)
    assert matches_df.count() + members_df.count() < 10 * 2_000
    counts_df = (
        matches_df.join(members_df.groupBy("group").count(), "group")
        .groupBy("id")
        .sum("count")
    )
    assert collect_sorted_rows(counts_df) == [
        (point_id, 2_000) for point_id in range(2_000)
    ]


def test_connected_components_labels_path_and_star_graphs_across_partitions(any_spark):
    path = random.Random(5).sample(range(600), 600)
    edges = [
        *zip(path, path[1:]),
        *((1_000, leaf) for leaf in range(1_001, 1_300)),
        (-1, -2),
        (-3, -3),
    ]
    labels = connected_components(
        frame(any_spark, edges, "one long, other long")
    ).toPandas()
    assert sorted(sorted(nodes) for _, nodes in labels.groupby("component").node) == [
        [-2, -1],
        list(range(600)),
        list(range(1_000, 1_300)),
    ]
