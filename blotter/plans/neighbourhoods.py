"""Spatial analysis over the block group adjacency graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, sqrt, try_divide

from blotter.functions.numbers import annual_rate
from blotter.operators.census import deduplicate_measures
from blotter.operators.components import with_component_totals
from blotter.operators.joins import lookup_join
from blotter.operators.shape_index import ShapeIndex
from blotter.operators.shapes import connecting_links, parse_shapes
from blotter.operators.spreading import AreaGraph, diffuse, impute_from_neighbours
from blotter.plans.areas import count_by_area, mapped_area_counts
from blotter.scratch import materialize
from blotter.sinks.table import TableFolder
from blotter.sources.tables import read_area_profiles, read_block_groups, read_incidents
from blotter.study import HOMICIDES, Study


def hotspot_scores(
    spark: SparkSession, source_dir: str, study: Study = HOMICIDES
) -> DataFrame:
    """Compute the Getis-Ord z-score of every block group with a parseable geometry.

    The score measures how far a block group and its neighbours deviate from the mean. A single high count may be
    noise, but a cluster of them rarely is. Scores above 2 indicate hotspots.

    Returns `geo_id`, its `crimes` in the rate years, its number of `neighbours`, their combined `local_crimes`
    (including its own), and `z_score`, which is null when the standard error is zero or undefined.
    """
    return score_hotspots(_build_count_graph(spark, source_dir, study))


def hotspot_regions(
    spark: SparkSession, source_dir: str, study: Study = HOMICIDES, min_crimes: int = 5
) -> DataFrame:
    """Group adjacent high-crime block groups into connected components, each identified by its smallest id.

    Patrols are planned for contiguous regions rather than census areas. A block group qualifies if it has at least
    `min_crimes` offences in the rate years.

    Returns `geo_id`, `crimes`, `region_id`, `region_areas` and `region_crimes` for each qualifying block group.
    """
    index = ShapeIndex.of_block_groups(read_block_groups(spark, source_dir))
    counts = count_by_area(read_incidents(spark, source_dir), index, study)
    hotspots = materialize(counts.filter(col("crimes") >= min_crimes))
    return with_component_totals(
        hotspots,
        "geo_id",
        connecting_links(index.pieces.join(hotspots, "geo_id", "left_semi")),
        region_id=F.min("geo_id"),
        region_areas=count("*"),
        region_crimes=F.sum("crimes"),
    )


def smooth_area_counts(
    spark: SparkSession,
    source_dir: str,
    study: Study = HOMICIDES,
    steps: int = 10,
    own_share: float = 0.5,
) -> DataFrame:
    """Smooth the counts of block groups with parseable geometries to reduce noise in the risk map.

    Each of the `steps` iterations sets the score to a weighted average of the block group's own count (with weight
    `own_share`) and the mean of its neighbours' scores.

    Returns `geo_id`, its `crimes` in the rate years and `smoothed`.
    """
    graph = _build_count_graph(spark, source_dir, study)
    scores = graph.for_members(
        diffuse(graph.values, graph.links, steps, own_share).drop("value")
    )
    return scores.selectExpr("geo_id", "value AS crimes", "score AS smoothed")


def fill_income_from_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every block group's per-capita income, imputing missing census values from its neighbours.

    Filling nulls with zero would rank those block groups as the poorest. Instead, values propagate outwards from
    known incomes in rounds, with each block group taking the mean of the neighbours that already have a value.

    Returns `geo_id`, `income` and `filled_round`, the number of hops to the nearest known income. Both are null if
    no known income is reachable.
    """
    block_groups = read_block_groups(spark, source_dir)
    census_incomes = deduplicate_measures(
        read_area_profiles(spark, source_dir), ["income_per_capita"]
    ).toDF("geo_id", "value")
    incomes = materialize(
        block_groups.select("geo_id").join(census_incomes, "geo_id", "left")
    )
    graph = AreaGraph.of(
        materialize(parse_shapes(block_groups)), incomes, alike=isnull("value")
    )
    imputed = graph.for_members(
        impute_from_neighbours(graph.values, graph.links).withColumnRenamed(
            "value", "filled"
        )
    )
    return incomes.join(imputed.drop("value"), "geo_id", "left").selectExpr(
        "geo_id",
        "coalesce(value, filled) AS income",
        "IF(value IS NULL, ring, 0) AS filled_round",
    )


def area_report(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    study: Study | None = None,
) -> DataFrame:
    """Write a snapshot of rates and hotspot scores for the complete years before `as_of` to `area_reports`.

    The reporting period is relative to `as_of`, which is today unless the study overrides it. Each snapshot is a
    partition that is overwritten atomically, so a rerun leaves other snapshots unchanged.

    Returns all stored snapshots: `as_of`, each `geo_id` with a parseable geometry, the period's `first_year`,
    `crimes`, `annual_rate` and `z_score`.
    """
    study = study or Study()
    population = deduplicate_measures(
        read_area_profiles(spark, source_dir), ["total_pop"]
    )
    snapshot = score_hotspots(_build_count_graph(spark, source_dir, study)).join(
        population, "geo_id", "left"
    )
    rate = annual_rate(col("crimes"), col("total_pop"), study.rate_span).alias(
        "annual_rate"
    )
    as_of = lit(study.as_of).alias("as_of")
    first_year = lit(study.rate_years.start).alias("first_year")
    table = TableFolder(spark, target_dir).table("area_reports", partition_by="as_of")
    table.replace_partition(
        snapshot.select(as_of, "geo_id", first_year, "crimes", rate, "z_score"),
        study.as_of,
    )
    return table.read()


def score_hotspots(graph: AreaGraph) -> DataFrame:
    global_stats = graph.members.selectExpr(
        "count(*)", "avg(value)", "stddev_pop(value)"
    ).first()
    num_areas, mean, stddev = (lit(stat).cast("double") for stat in global_stats)
    neighbour_totals = (
        lookup_join(
            graph.links,
            graph.values.toDF("neighbour_id", "value"),
            ["neighbour_id"],
            costly_facts=True,
        )
        .groupBy("geo_id")
        .agg(
            expr("int(sum(weight)) AS neighbours"),
            expr("sum(weight * bigint(value)) AS nearby"),
        )
    )
    neighbourhood_size = col("neighbours") + 1
    standard_error = stddev * sqrt(
        try_divide(neighbourhood_size * (num_areas - neighbourhood_size), num_areas - 1)
    )
    return (
        graph.for_members(neighbour_totals)
        .fillna(0)
        .selectExpr(
            "geo_id", "value AS crimes", "neighbours", "value + nearby AS local_crimes"
        )
        .withColumn(
            "z_score",
            try_divide(col("local_crimes") - mean * neighbourhood_size, standard_error),
        )
    )


def _build_count_graph(spark: SparkSession, source_dir: str, study: Study) -> AreaGraph:
    shapes = materialize(parse_shapes(read_block_groups(spark, source_dir)))
    counts = mapped_area_counts(
        read_incidents(spark, source_dir), ShapeIndex.build(shapes), study
    )
    return AreaGraph.of(shapes, counts.withColumnRenamed("crimes", "value"))
