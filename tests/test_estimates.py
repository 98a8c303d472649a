"""Tests that sketch-based estimates are within tolerance of the exact values."""

import numpy as np
import pytest

from blotter.plans import census, summaries
from blotter.sources.schemas import MEASURES
from tests.support.compare import expected

pytestmark = pytest.mark.parametrize(
    "source_dir", ["city", "odd_sources", "empty_sources"], indirect=True
)


def test_approx_distinct_counts_are_within_tolerance(spark, source_dir):
    exact = expected(
        """SELECT year, district, count(*) AS incidents, count(DISTINCT case_number) AS cases,
                  count(DISTINCT block) AS blocks
           FROM incidents WHERE year IS NOT NULL AND district IS NOT NULL
           GROUP BY year, ROLLUP (district) ORDER BY year, district NULLS FIRST""",
        source_dir,
    ).astype(float)
    approx = (
        summaries.approx_distinct_cases(spark, source_dir)
        .orderBy("year", "district")
        .toPandas()
        .astype(float)
    )
    np.testing.assert_array_equal(approx.iloc[:, :3], exact.iloc[:, :3])
    np.testing.assert_allclose(
        approx[["cases", "blocks"]], exact[["cases", "blocks"]], rtol=0.04
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, source_dir):
    profiles = expected("SELECT DISTINCT * FROM area_profiles", source_dir)
    rows = census.approx_measure_quantiles(spark, source_dir).collect()
    assert (
        len({(row.measure, row.percent) for row in rows})
        == len(rows)
        == len(MEASURES) * len(census.LEGEND_PERCENTS)
    )
    for measure, percent, n, value in rows:
        values = profiles[measure][np.isfinite(profiles[measure])]
        assert n == len(values)
        if n == 0:
            assert value is None
        else:
            ranks = np.flatnonzero(np.sort(values) == value) + 1
            assert abs(ranks - n * percent / 100).min() <= 0.005 * n + 1
