"""Tests that each factor forest task reads and holds a bounded number of cells."""

import random
from unittest.mock import patch

import numpy as np
import pytest

from blotter.models import trees
from blotter.models.factors import FactorForestConfig
from blotter.plans import factors
from blotter.sources.schemas import MEASURES
from tests.support.compare import collect_sorted_rows
from tests.support.tables import block_groups, homicide, polygon, square, write_sources

FOREST = FactorForestConfig(trees=48, max_depth=2)
CELLS_PER_GROUP = 2_000


@pytest.fixture(scope="module")
def sources(tmp_path_factory) -> str:
    """Write synthetic sources: 40 block groups, each with random measures and incidents in ten consecutive years."""
    rng, areas = random.Random(3), range(40)
    return write_sources(
        tmp_path_factory.mktemp("street"),
        block_groups=block_groups(
            {str(area): polygon(square(area, 0)) for area in areas}
        ),
        area_profiles=[
            {"geo_id": str(area)} | {name: rng.random() for name in MEASURES}
            for area in areas
        ],
        incidents=[
            homicide(
                1000 * year + 10 * area + victim,
                f"{year}-06-01 12:00",
                (area + 0.5, 0.5),
            )
            for year in range(2010, 2020)
            for area in areas
            for victim in range(3 if area == 7 else 1)
        ],
    )


@pytest.fixture
def small_groups(monkeypatch) -> None:
    """Reduce the group size and fail any task that merges more than two groups' worth of cells at once."""
    original_merge = trees._merged
    max_cells = 2 * CELLS_PER_GROUP

    def merge_with_limit(parts: list[np.ndarray]) -> np.ndarray:
        if sum(part.shape[1] for part in parts) > max_cells:
            raise MemoryError("too many cells at once")
        return original_merge(parts)

    monkeypatch.setattr(trees, "_CELLS_PER_GROUP", CELLS_PER_GROUP, raising=False)
    monkeypatch.setattr(trees, "_merged", merge_with_limit)


def test_forest_is_independent_of_batch_and_group_size(spark, request, monkeypatch):
    features_expr = "array(double(id div 3 % 32), double(pmod(hash(id div 3), 32)), double(id div 2 - 1)) AS features"
    train_df = spark.range(25_000).selectExpr(
        features_expr, "pmod(hash(id), 3) + id % 96 div 48 AS label", "xxhash64(id) lot"
    )
    baseline_forest = trees.fit_forest(
        train_df, [range(31)] * 2, trees=4, max_depth=3, leaf_rows=1
    )
    request.getfixturevalue("small_groups")
    monkeypatch.setattr(trees, "_ROWS_AT_ONCE", 10_000)
    batched_forest = trees.fit_forest(
        train_df, [range(31)] * 2, trees=4, max_depth=3, leaf_rows=1
    )
    assert 2 in baseline_forest.nodes.feature and all(
        map(np.array_equal, baseline_forest.nodes, batched_forest.nodes)
    )


def test_factor_effects_are_computed_in_bounded_memory(spark, sources, small_groups):
    effects_df = factors.factor_effects(spark, sources, forest=FOREST, top=1)
    assert collect_sorted_rows(effects_df.select("feature", "value", "effect")) == [
        ("geo_id_7", 0, 0),
        ("geo_id_7", 1, 2),
    ]


def max_scoring_tasks(job, spark, source_dir: str) -> int:
    """Return the maximum number of tasks the job uses for a tree level's cells when default parallelism is 1."""
    dataframe_cls = type(spark.range(0))
    with (
        patch.object(type(spark.sparkContext), "defaultParallelism", 1),
        patch.object(
            dataframe_cls,
            "repartitionById",
            autospec=True,
            side_effect=dataframe_cls.repartitionById,
        ) as repartition_spy,
    ):
        job(spark, source_dir, forest=FOREST)
    return max(call.args[1] for call in repartition_spy.call_args_list)


def test_saved_model_training_scales_tasks_with_cell_count(
    spark, sources, small_groups
):
    assert max_scoring_tasks(factors.saved_model_scoring, spark, sources) >= 4


def test_holdout_evaluation_scales_tasks_with_cell_count(spark, sources, small_groups):
    assert max_scoring_tasks(factors.factor_holdout_error, spark, sources) >= 4
