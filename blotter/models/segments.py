"""Segment block groups using k-means clustering on standardised measures."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from blotter.models.layout import repartition_deterministically
from blotter.scratch import materialize

# K-means has converged when no centroid moves by more than this many standard deviations.
_TOLERANCE = 5e-3
_MAX_ITERATIONS = 100


def assign_segments(
    areas: DataFrame, measures: Sequence[str], num_segments: int, seed: int
) -> DataFrame:
    """Return each `geo_id` with its zero-based `segment`. The measures must be finite."""
    areas = materialize(areas)
    row_count = areas.count()
    if row_count == 0:
        return areas.select("geo_id", lit(0).alias("segment"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(measures), outputCol="measures"),
            StandardScaler(inputCol="measures", outputCol="features", withMean=True),
            # The default solver fails when there are fewer distinct rows than segments.
            KMeans(
                k=num_segments,
                seed=seed,
                tol=_TOLERANCE,
                maxIter=_MAX_ITERATIONS,
                solver="row",
            ),
        ]
    )
    model = pipeline.fit(repartition_deterministically(areas, row_count))
    return model.transform(areas).selectExpr("geo_id", "prediction AS segment")
