"""Random forest regression of hourly counts on block group, calendar features and census measures."""

import json
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64

from blotter.files import MetadataDirectory
from blotter.functions.localtime import HOURS, MONTHS, WEEKDAYS
from blotter.models.trees import Forest, Nodes, fit_forest
from blotter.operators.joins import lookup_join
from blotter.operators.ordering import exact_quantiles, with_position
from blotter.scratch import materialize, temporary_results
from blotter.sources.schemas import MEASURES

CALENDAR_LEVELS = {"dow": WEEKDAYS, "month": MONTHS, "hours": HOURS}
CATEGORIES = ("geo_id", *CALENDAR_LEVELS)

_FEATURES = (*MEASURES, *CATEGORIES)


@dataclass(frozen=True)
class FactorForestConfig:
    """Random forest hyperparameters.

    Attributes:
        trees: the number of trees, each grown on a bootstrap sample.
        max_depth: the maximum tree depth. Much deeper trees increase the held-out squared error.
        leaf_rows: the minimum number of sampled rows per leaf.
        bins: the number of quantile bins per measure. The bin edges are the candidate split thresholds.
    """

    trees: int = 100
    max_depth: int = 10
    leaf_rows: int = 1
    bins: int = 32


DEFAULT_FACTOR_FOREST_CONFIG = FactorForestConfig()


@dataclass(frozen=True)
class FactorModel:
    """A fitted forest and the category index of each block group used in its splits.

    Input rows must have the `CATEGORIES` columns as strings and finite values for all measures.
    """

    forest: Forest
    areas: dict[str, int]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        seed: int,
        config: FactorForestConfig = DEFAULT_FACTOR_FOREST_CONFIG,
    ) -> "FactorModel":
        """Fit `crimes` on a materialized DataFrame. Each split considers every measure and every category value."""
        with temporary_results(df.sparkSession):
            bin_edges = exact_quantiles(
                df, MEASURES, [i / config.bins for i in range(1, config.bins)]
            )
            indexed = with_position(df.select("geo_id").distinct(), ["geo_id"])
            areas = indexed.selectExpr("geo_id", "position AS _area")
            hashed = lookup_join(
                df.withColumn("lot", xxhash64(lit(seed), "*")),
                areas,
                ["geo_id"],
                "left",
            )
            train_df = materialize(
                hashed.select(
                    _feature_vector().alias("features"),
                    col("crimes").alias("label"),
                    "lot",
                )
            )
            forest = fit_forest(
                train_df,
                list(bin_edges.values()),
                config.trees,
                config.max_depth,
                config.leaf_rows,
            )

            used_indices = np.unique(
                forest.nodes.value[forest.nodes.feature == _FEATURES.index("geo_id")]
            ).astype(np.int64)
            used_areas = df.sparkSession.createDataFrame(
                pa.table({"_area": used_indices})
            )
            return cls(
                forest,
                dict(
                    lookup_join(areas, used_areas, ["_area"])
                    .select("geo_id", "_area")
                    .collect()
                ),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        payload = json.loads(MetadataDirectory(spark, path).read_text("model.json"))
        if payload["encoding"] != _feature_encoding():
            raise ValueError(f"the model at {path} was trained on other features")
        return cls(
            Forest(
                payload["trees"], len(MEASURES), Nodes(*map(np.array, payload["nodes"]))
            ),
            payload["areas"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest and its feature encoding. The directory must not already contain a model."""
        nodes = [values.tolist() for values in self.forest.nodes]
        payload = {
            "encoding": _feature_encoding(),
            "areas": self.areas,
            "trees": self.forest.trees,
            "nodes": nodes,
        }
        MetadataDirectory(spark, path).create_text("model.json", json.dumps(payload))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted`, which is null if there were no training rows. An unseen category sets no indicator."""
        area_lookup = {
            "geo_id": pa.array(self.areas, pa.string()),
            "_area": pa.array(self.areas.values(), pa.int64()),
        }
        indexed = lookup_join(
            df,
            df.sparkSession.createDataFrame(pa.table(area_lookup)),
            ["geo_id"],
            "left",
        )
        return indexed.select(
            *df.columns, self.forest.predict(_feature_vector()).alias("predicted")
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total squared error reduction, omitting features with no gain."""
        nodes = self.forest.nodes
        importances = defaultdict(float)
        levels = {
            "geo_id": {index: name for name, index in self.areas.items()}
        } | CALENDAR_LEVELS
        total_gain = nodes.gain.sum()
        for node in np.flatnonzero(nodes.gain):
            column = _FEATURES[nodes.feature[node]]
            feature = (
                f"{column}_{levels[column][int(nodes.value[node])]}"
                if column in levels
                else column
            )
            importances[feature] += float(nodes.gain[node] / total_gain)
        return dict(importances)


def _feature_vector() -> Column:
    calendar_indices = (
        f"array_position(array{tuple(levels)}, {name}) - 1"
        for name, levels in CALENDAR_LEVELS.items()
    )
    category_indices = (
        f"double(coalesce({index}, -1))" for index in ("_area", *calendar_indices)
    )
    return expr(f"array({', '.join([*MEASURES, *category_indices])})")


def _feature_encoding() -> list[list[str]]:
    return [list(names) for names in (_FEATURES, *CALENDAR_LEVELS.values())]
