"""Random forest regression of a monthly count on the twelve month indicators, for any number of series at once.

Each split isolates one month in a leaf, so a tree is a single chain ending in the unsplit months (`trunk`),
and three sums per month are sufficient statistics for its bootstrap sample. Training therefore reduces to plain
aggregations. MLlib would run several jobs for each of thousands of districts, and it does not
support a minimum node size for splitting.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    struct,
)

from blotter.functions.numbers import deterministic_mean, uniform
from blotter.models.trees import DRAWS_CUMULATIVE


@dataclass(frozen=True)
class SeasonalForestConfig:
    """Random forest hyperparameters. The defaults match the dashboard's forecast.

    `min_rows_to_split` applies to all history rows for a node's months, which is the expected bootstrap sample size.
    """

    trees: int = 20
    max_depth: int = 10
    max_features: int = 8
    min_rows_to_split: int = 40


DASHBOARD_FOREST_CONFIG = SeasonalForestConfig()
FOREST_PARAM_NAMES = tuple(field.name for field in fields(SeasonalForestConfig))


def explode_months() -> Column:
    return explode(sequence(lit(1), lit(12)))


def predict_months(
    history: DataFrame,
    series_keys: Sequence[str],
    seed: int,
    configs: Sequence[SeasonalForestConfig] = (DASHBOARD_FOREST_CONFIG,),
) -> DataFrame:
    """Fit a forest per config and series. Each series has one `crimes` row per `year` and `month` (1 to 12).

    Returns the series keys, the hyperparameters, all twelve values of `month` and `predicted`.
    For an unsplit or unseen month, a tree predicts the mean over its unsplit months.
    """
    config_structs = ", ".join(f"struct{astuple(config)}" for config in configs)
    return (
        _bootstrap_samples(
            history, series_keys, max(config.trees for config in configs), seed
        )
        .selectExpr(
            "*", f"inline(array({config_structs})) AS ({', '.join(FOREST_PARAM_NAMES)})"
        )
        .filter("tree < trees")
        .withColumn("trunk", _unsplit_months(seed))
        .selectExpr(
            "*",
            f"{_array_sum_sql('trunk.total')} / {_array_sum_sql('trunk.weight')} AS trunk_mean",
            "trunk.month AS trunk_months",
            "map_from_arrays(sample.month, transform(sample, part -> part.total / part.weight)) AS means",
        )
        .withColumn("month", explode_months())
        .withColumn(
            "estimate",
            expr(
                "IF(array_contains(trunk_months, month), NULL, try_element_at(means, month))"
            ),
        )
        .groupBy(*series_keys, *FOREST_PARAM_NAMES, "month")
        .agg(deterministic_mean(coalesce("estimate", "trunk_mean")).alias("predicted"))
    )


def _bootstrap_samples(
    history: DataFrame, series_keys: Sequence[str], num_trees: int, seed: int
) -> DataFrame:
    """Return one row per series and `tree`, with each month's row count and bootstrap sums in `sample`."""
    draws_sql = " + ".join(
        f"int(lot >= {threshold}D)" for threshold in DRAWS_CUMULATIVE
    )
    return (
        history.withColumn("tree", explode(sequence(lit(0), lit(num_trees - 1))))
        .withColumn("lot", uniform(lit(seed), "tree", "year", "month"))
        .withColumn("draws", expr(draws_sql))
        .groupBy(*series_keys, "tree", "month")
        .agg(
            expr("count(*) AS rows"),
            expr("sum(draws) AS weight"),
            expr("sum(draws * crimes) AS total"),
        )
        .filter("weight > 0")
        .groupBy(*series_keys, "tree")
        .agg(collect_list(struct("month", "rows", "weight", "total")).alias("sample"))
    )


def _unsplit_months(seed: int) -> Column:
    """Return the months of `sample` that remain unsplit once the tree is fully grown.

    Each level randomly orders the indicators and picks the one among the first `max_features` that most
    reduces the squared error. If none of them gives a valid split, it uses the next indicator that does.
    """
    feature_orders = f"""transform(sequence(1, max_depth), depth -> sort_array(transform(sequence(1, 12),
        month -> struct(xxhash64({seed}, 'split', tree, depth, month), month AS month))).month)"""
    node_totals = f"struct({_array_sum_sql('node.weight')} AS weight, {_array_sum_sql('node.total')} AS total)"
    best_split = f"""array_max(zip_with(node, array_repeat({node_totals}, size(node)), (part, whole) -> struct(
        -greatest(array_position(drawn, part.month), max_features),
        pow(part.total * whole.weight - part.weight * whole.total, 2) / (part.weight * (whole.weight - part.weight)),
        part AS part))).part"""
    can_split = f"size(node) > 1 AND {_array_sum_sql('node.rows')} >= min_rows_to_split"
    return expr(
        f"aggregate({feature_orders}, sample, (node, drawn) -> IF({can_split}, array_remove(node, {best_split}), node))"
    )


def _array_sum_sql(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (so_far, number) -> so_far + number)"
