"""Brute-force geometry reference implementations for validating the distributed operators."""

import math
import multiprocessing
import random
import re
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np

from blotter.functions.sphere import EARTH_RADIUS_METRES

Ring = list[tuple]

_PROCESSES = 4


def rings_of(wkt: str) -> list[Ring]:
    rings = re.findall(r"\(([^()]+)\)", wkt)
    return [
        [tuple(map(float, point.split())) for point in ring.split(",")]
        for ring in rings
    ]


def ring_edges(rings: list[Ring]) -> list[tuple]:
    return [edge for ring in rings for edge in pairwise(ring)]


def random_star_ring(
    rng: random.Random, centre: tuple, radius: float, num_vertices: int
) -> Ring:
    """Generate a random star-shaped ring with integer coordinates, so that arithmetic on it is exact."""
    polar = [
        (rng.uniform(0.4, 1) * radius, 2 * math.pi * index / num_vertices)
        for index in range(num_vertices)
    ]
    ring = [
        (round(centre[0] + r * math.cos(angle)), round(centre[1] + r * math.sin(angle)))
        for r, angle in polar
    ]
    return [*ring, ring[0]]


def classify_point(rings: list[Ring], x, y) -> str:
    """Classify a point as `inside`, `border` or `outside` using eastward ray casting."""
    crossings = 0
    for (x1, y1), (x2, y2) in ring_edges(rings):
        orientation = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if (
            orientation == 0
            and min(x1, x2) <= x <= max(x1, x2)
            and min(y1, y2) <= y <= max(y1, y2)
        ):
            return "border"
        crossings += (y1 > y) != (y2 > y) and (orientation > 0) == (y2 > y1)
    return "inside" if crossings % 2 else "outside"


def brute_force_overlaps(shapes: dict[str, list[Ring]]) -> list[tuple[str, str]]:
    """Return the pairs of shapes whose interiors intersect, using exact rational arithmetic."""
    bbox_min = {name: np.concatenate(rings).min(0) for name, rings in shapes.items()}
    bbox_max = {name: np.concatenate(rings).max(0) for name, rings in shapes.items()}
    futures = {}
    with ProcessPoolExecutor(_PROCESSES, multiprocessing.get_context("spawn")) as pool:
        for a, b in combinations(sorted(shapes), 2):
            low, high = np.maximum(bbox_min[a], bbox_min[b]), np.minimum(
                bbox_max[a], bbox_max[b]
            )
            if (low < high).all():
                futures[a, b] = pool.submit(
                    _overlap_in_box, shapes[a], shapes[b], *low.tolist(), *high.tolist()
                )
    return [pair for pair, future in futures.items() if future.result()]


def _overlap_in_box(
    one: list[Ring], other: list[Ring], west, south, east, north
) -> bool:
    """Check each vertical strip between edge endpoints for overlap within the bounding box.

    Edges north of the box are skipped because they cannot affect containment inside it.
    """
    edges = [
        (*start, *end, shape_id)
        for shape_id, rings in enumerate((one, other))
        for start, end in map(sorted, ring_edges(rings))
        if start[0] < east and end[0] > west and min(start[1], end[1]) <= north
    ]
    strip_bounds = sorted(
        {x for x1, _, x2, *_ in edges for x in (x1, x2) if west <= x <= east}
        | {west, east}
    )
    for left, right in pairwise(strip_bounds):
        active_edges = [edge for edge in edges if edge[0] <= left < edge[2]]
        lines = [
            _line(*edge) for edge in active_edges if max(edge[1], edge[3]) >= south
        ]
        counts_below = Counter(
            edge[4] for edge in active_edges if max(edge[1], edge[3]) < south
        )
        lines += [
            _line(left, south, right, south, shape_id)
            for shape_id, count in counts_below.items()
            if count % 2
        ]
        if _overlap_in_strip(lines, Fraction(left), Fraction(right), south, north):
            return True
    return False


def _line(x1, y1, x2, y2, shape_id: int) -> tuple:
    slope = (Fraction(y2) - Fraction(y1)) / (Fraction(x2) - Fraction(x1))
    return slope, Fraction(y1) - slope * Fraction(x1), shape_id


def _overlap_in_strip(
    lines: list[tuple], west: Fraction, east: Fraction, south, north
) -> bool:
    crossings = (
        (b[1] - a[1]) / (a[0] - b[0]) for a, b in combinations(lines, 2) if a[0] != b[0]
    )
    for left, right in pairwise(
        sorted({west, east, *(x for x in crossings if west < x < east)})
    ):
        heights = sorted(
            (slope * (left + right) / 2 + intercept, shape_id)
            for slope, intercept, shape_id in lines
        )
        inside = set()
        for (y, shape_id), (next_y, _) in pairwise([*heights, (north, None)]):
            inside ^= {shape_id}
            if len(inside) == 2 and max(y, south) < min(next_y, north):
                return True
    return False


def distances_to_rings(points: list[tuple], rings: list[Ring]) -> np.ndarray:
    starts, ends = np.array(ring_edges(rings)).transpose(1, 0, 2)
    offsets = np.array(points)[:, None] - starts
    edge_vectors = ends - starts
    edge_fractions = np.clip(
        (offsets * edge_vectors).sum(-1)
        / np.maximum((edge_vectors**2).sum(-1), 1e-300),
        0,
        1,
    )
    return np.linalg.norm(
        offsets - edge_fractions[..., None] * edge_vectors, axis=-1
    ).min(1)


def haversine_distances(longitudes: np.ndarray, latitudes: np.ndarray) -> np.ndarray:
    """Compute pairwise great-circle distances in metres using the haversine formula."""
    x = np.radians(longitudes)
    y = np.radians(latitudes)
    haversine = (
        np.sin((y[:, None] - y) / 2) ** 2
        + np.outer(np.cos(y), np.cos(y)) * np.sin((x[:, None] - x) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_METRES * np.arcsin(np.sqrt(haversine.clip(0, 1)))


def inside_on_globe(rings: list[Ring], points: list[tuple]) -> np.ndarray:
    """Return a mask of the points inside a spherical polygon.

    Uses a gnomonic projection centred on each ring, which maps great circles to straight lines.
    """
    vectors = _unit_vectors(points)
    inside = np.zeros(len(points), dtype=bool)
    for ring in rings:
        vertices = _unit_vectors(ring)
        centre = vertices.mean(0)
        plane_basis = np.linalg.svd(centre[None])[2][1:].T
        ring_xy = vertices @ plane_basis / (vertices @ centre)[:, None]
        points_xy = vectors @ plane_basis / (vectors @ centre)[:, None]
        in_bbox = (vectors @ centre > 0) & (
            (points_xy > ring_xy.min(0)) & (points_xy < ring_xy.max(0))
        ).all(1)
        for index in np.flatnonzero(in_bbox):
            inside[index] ^= (
                classify_point([ring_xy.tolist()], *points_xy[index].tolist())
                == "inside"
            )
    return inside


def _unit_vectors(points: list[tuple]) -> np.ndarray:
    x, y = np.radians(points).T
    return np.stack([np.cos(y) * np.cos(x), np.cos(y) * np.sin(x), np.sin(y)], 1)
