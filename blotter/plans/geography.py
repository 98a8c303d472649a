"""Block group geometry jobs and spatial joins between incidents and block groups."""

import math
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    flatten,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    size,
    struct,
    when,
)

from blotter.functions.localtime import local_midnight
from blotter.functions.sphere import POINT_COLUMNS, has_valid_coordinates
from blotter.functions.wkt import to_wkt
from blotter.operators.geodesic import geodesic_spatial_join
from blotter.operators.joins import lookup_join
from blotter.operators.nearest import find_nearest_shape
from blotter.operators.overlaps import find_overlapping_pairs
from blotter.operators.shape_index import ShapeIndex
from blotter.operators.shapes import (
    find_adjacent_areas,
    describe_shapes,
    parse_shapes,
    shape_rings,
)
from blotter.operators.simplify import simplify_shapes
from blotter.operators.sizing import rows_per_task
from blotter.scratch import materialize
from blotter.sinks.table import TableFolder, VersionedTable
from blotter.sources.tables import read_block_groups, read_incidents, read_table
from blotter.study import HOMICIDES, Study

_SHAPE_STAT_COLUMNS = ("rings", "edges", "xmin", "ymin", "xmax", "ymax")


def prepare_shapes(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Parse the block group geometries once and compute statistics for each.

    Spatial joins silently drop incidents in an unparseable geometry, so such geometries are flagged here. Parsed
    geometries are written to `shapes` and the rest to `unreadable_shapes`. Jobs given this directory as
    `--shapes-dir` skip parsing.

    Returns `geo_id`, `readable` and, for parsed geometries, the counts of `polygons`, `rings` and `edges` and the
    bounding box `xmin`, `ymin`, `xmax`, `ymax`.
    """
    tables = TableFolder(spark, target_dir)
    wkt_column = "blockgroup_geom"
    tables.route(
        describe_shapes(
            parse_shapes(
                read_table(spark, source_dir, "block_groups"),
                wkt_column,
                keep_unreadable=True,
            )
        ),
        when(isnull("polygons"), "unreadable_shapes").otherwise("shapes"),
        {
            "shapes": ["geo_id", wkt_column, "polygons", *_SHAPE_STAT_COLUMNS],
            "unreadable_shapes": ["geo_id", wkt_column],
        },
    )
    readable = tables.table("shapes").read()
    unreadable = tables.table("unreadable_shapes").read()
    return readable.unionByName(unreadable, allowMissingColumns=True).selectExpr(
        "geo_id",
        "rings IS NOT NULL AS readable",
        "array_size(polygons) AS polygons",
        *_SHAPE_STAT_COLUMNS
    )


def area_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find adjacent block group pairs, in both directions, and whether they share an edge or only vertices.

    Adjacency is the basis for smoothing and hotspot analysis. Census geometries use identical vertices along a shared
    boundary, so two block groups are adjacent if they share a vertex.

    Returns `geo_id`, `neighbour_id`, `shared_points` and `shares_edge`.
    """
    return find_adjacent_areas(
        materialize(shape_rings(parse_shapes(read_block_groups(spark, source_dir))))
    )


def overlapping_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find block group pairs whose interiors intersect, which would double-count incidents.

    Sharing an edge or a vertex does not count as an overlap, nor does filling another geometry's hole.

    Returns each pair once, with `geo_id_a` < `geo_id_b`.
    """
    index = ShapeIndex.of_block_groups(read_block_groups(spark, source_dir))
    return find_overlapping_pairs(index).toDF("geo_id_a", "geo_id_b")


def simplify_shapes_for_map(
    spark: SparkSession, source_dir: str, tolerance_degrees: float = 2e-4
) -> DataFrame:
    """Simplify the parseable geometries for rendering, preserving shared boundaries between adjacent areas.

    Geometries such as lakes with 10,000 vertices are too large to render in a browser. No boundary moves by more
    than `tolerance_degrees`, and no new boundary crossings are introduced.

    Returns `geo_id`, the simplified `blockgroup_geom`, `points_before` and `points_after`.
    """
    shapes = materialize(parse_shapes(read_block_groups(spark, source_dir)))
    vertex_count = size(flatten(flatten("polygons")))
    return (
        simplify_shapes(shapes, tolerance_degrees)
        .join(shapes.select("geo_id", vertex_count.alias("points_before")), "geo_id")
        .select(
            "geo_id",
            to_wkt("polygons").alias("blockgroup_geom"),
            "points_before",
            vertex_count.alias("points_after"),
        )
    )


def locate_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join incidents to the block groups that contain them, and count each incident's `matches`.

    Unmatched incidents are kept with a null `geo_id`, which helps debug incidents missing from the map. Points on a
    boundary or in a hole do not match.

    Returns distinct rows of `unique_key`, `geo_id` and `matches`.
    """
    index = ShapeIndex.of_block_groups(read_block_groups(spark, source_dir))
    incidents = read_incidents(spark, source_dir).select("unique_key", *POINT_COLUMNS)
    match_count = count("*").over(Window.partitionBy(*POINT_COLUMNS))
    areas = materialize(
        index.containing(incidents.select(*POINT_COLUMNS).distinct()).withColumn(
            "matches", match_count
        )
    )
    located = lookup_join(incidents, areas, POINT_COLUMNS, "left")
    return located.selectExpr(
        "unique_key", "geo_id", "int(coalesce(matches, 0)) AS matches"
    ).distinct()


def locate_incidents_geodesic(
    spark: SparkSession, source_dir: str, study: Study = HOMICIDES
) -> DataFrame:
    """Join offences to the block groups that contain them, treating edges as great-circle arcs.

    Data warehouses interpret geometries this way, so use this job to reconcile results with theirs. It differs from
    the planar join only near long edges and across the poles and the antimeridian.

    Returns distinct pairs of `unique_key` and `geo_id`. Unmatched offences are dropped.
    """
    offences = (
        read_incidents(spark, source_dir)
        .filter(study.is_offence())
        .select("unique_key", *POINT_COLUMNS)
        .distinct()
    )
    return geodesic_spatial_join(offences, read_block_groups(spark, source_dir)).select(
        "unique_key", "geo_id"
    )


def snap_unlocated_incidents(
    spark: SparkSession, source_dir: str, reach_degrees: float = 0.002
) -> DataFrame:
    """Snap incidents on a boundary, in a gap or outside the map to the nearest block group within `reach_degrees`.

    Near misses are common because both boundaries and incidents lie along streets. Distances are planar and measured
    in degrees. Ties are broken by the smallest id.

    Returns `unique_key` and `geo_id` for each incident with valid coordinates that no block group contains. `geo_id`
    is null if none is in range.
    """
    shapes = parse_shapes(read_block_groups(spark, source_dir))
    index = ShapeIndex.build(shapes, lowest_level=math.ceil(math.log2(reach_degrees)))
    incidents = (
        read_incidents(spark, source_dir)
        .filter(has_valid_coordinates())
        .select("unique_key", *POINT_COLUMNS)
    )
    points = incidents.select(*POINT_COLUMNS).distinct()
    unmatched = materialize(
        points.join(index.containing(points), list(POINT_COLUMNS), "left_anti")
    )
    snapped = materialize(
        unmatched.join(
            find_nearest_shape(unmatched, index, reach_degrees),
            list(POINT_COLUMNS),
            "left",
        )
    )
    return (
        lookup_join(incidents, snapped, POINT_COLUMNS)
        .select("unique_key", "geo_id")
        .distinct()
    )


def repair_swapped_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correct incidents that match a block group only when their latitude and longitude are swapped.

    Swapped coordinates are a common data entry error and can be reversed exactly.

    Returns `unique_key`, the `geo_id` of each block group containing the corrected point, and the corrected
    `longitude` and `latitude`.
    """
    index = ShapeIndex.of_block_groups(read_block_groups(spark, source_dir))
    incidents = read_incidents(spark, source_dir).select("unique_key", *POINT_COLUMNS)
    # Very few points match with swapped coordinates, so apply this more selective filter first.
    candidates = materialize(
        index.containing(
            incidents.select(*POINT_COLUMNS).distinct(), x="latitude", y="longitude"
        )
    )
    already_matched = index.containing(candidates.select(*POINT_COLUMNS).distinct())
    return (
        lookup_join(
            incidents,
            candidates.join(already_matched, list(POINT_COLUMNS), "left_anti"),
            POINT_COLUMNS,
        )
        .selectExpr(
            "unique_key", "geo_id", "latitude AS longitude", "longitude AS latitude"
        )
        .distinct()
    )


def fill_missing_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute missing incident coordinates with the most frequent point on the same street block.

    The source geocodes incidents to a few points per block, so the mode is a good estimate. Points out of range or at
    (0, 0) are ignored. Ties are broken by lowest longitude, then lowest latitude.

    Returns, for incidents missing a coordinate, `unique_key`, `longitude`, `latitude` and `support`, the incident
    count at that point. If the block has no valid point, the coordinates are null and `support` is 0.
    """
    incidents = read_incidents(spark, source_dir)
    most_frequent_points = (
        incidents.filter(
            has_valid_coordinates()
            & expr("block IS NOT NULL AND (latitude != 0 OR longitude != 0)")
        )
        .groupBy("block", *POINT_COLUMNS)
        .agg(count_distinct("unique_key").alias("support"))
        .groupBy("block")
        .agg(F.min(struct(-col("support"), *POINT_COLUMNS, "support")).alias("usual"))
    )
    missing_coords = (
        incidents.filter("latitude IS NULL OR longitude IS NULL")
        .select("unique_key", "block")
        .distinct()
    )
    return lookup_join(
        missing_coords, most_frequent_points, ["block"], "left", costly_facts=True
    ).selectExpr(
        "unique_key",
        "usual.longitude",
        "usual.latitude",
        "coalesce(usual.support, 0) AS support",
    )


def stage_located_by_year(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    study: Study = HOMICIDES,
    redo_year: int | None = None,
) -> DataFrame:
    """Create the year-partitioned `located_incidents` table if missing, reprocess one year and summarise the table.

    Downstream readers need no spatial join of their own. `redo_year` defaults to the last complete year, which is
    most affected by late-arriving reports. Other partitions are left unchanged.

    Returns each stored `local_year` with its `row_count` and distinct counts of `incidents` and `areas`.
    """
    incidents = read_incidents(spark, source_dir).filter(col("date").isNotNull())
    index = ShapeIndex.of_block_groups(read_block_groups(spark, source_dir))
    table = TableFolder(spark, target_dir).table(
        "located_incidents", partition_by="local_year"
    )
    if not table.exists():
        table.replace(_located_with_year(incidents, index, study))
    restage_year(table, incidents, index, redo_year or study.as_of.year - 1, study)

    area_counts = table.read().groupBy("local_year", "geo_id").count()
    area_counts = area_counts.groupBy("local_year").agg(
        F.sum("count").alias("row_count"), count("*").alias("areas")
    )
    incident_counts = (
        table.read()
        .groupBy("local_year")
        .agg(count_distinct("unique_key").alias("incidents"))
    )
    return area_counts.join(incident_counts, "local_year").select(
        "local_year", "row_count", "incidents", "areas"
    )


def restage_year(
    table: VersionedTable,
    incidents: DataFrame,
    index: ShapeIndex,
    year: int,
    study: Study,
) -> None:
    """Rerun the spatial join for one local year and overwrite only that year's partition."""
    start, end = (
        local_midnight(date(boundary_year, 1, 1), study.zone)
        for boundary_year in (year, year + 1)
    )
    year_incidents = incidents.filter((col("date") >= start) & (col("date") < end))
    table.replace_partition(_located_with_year(year_incidents, index, study), year)


def _located_with_year(
    incidents: DataFrame, index: ShapeIndex, study: Study
) -> DataFrame:
    """Deduplicate incidents, join them to their block groups and add `local_year`.

    Only the points go through the spatial join. Full rows are shuffled once, to the task that deduplicates and writes
    them. Each shuffle partition holds one year, so a year gets a few large files instead of a small one per task.
    """
    with_year = incidents.withColumn("local_year", F.year(study.local_time()))
    num_partitions, partition_id = _plan_year_partitions(with_year)
    with_partition_id = with_year.withColumn("_task", partition_id)
    join_keys = ["_task", *POINT_COLUMNS]
    deduplicated, located_points = (
        df.repartitionById(num_partitions, "_task").distinct()
        for df in (with_partition_id, index.locate(with_partition_id[join_keys]))
    )
    return deduplicated.join(located_points.hint("shuffle_hash"), join_keys).select(
        *incidents.columns, index.key, "local_year"
    )


def _plan_year_partitions(df: DataFrame) -> tuple[int, Column]:
    """Return a partition count sized by rows per year, and a partition id expression that co-locates duplicates."""
    year_counts = dict(df.groupBy("local_year").count().dropna().collect())
    partition_counts = [
        math.ceil(row_count / rows_per_task(df.sparkSession))
        for row_count in year_counts.values()
    ]

    def lookup_by_year(values: list[int]) -> Column:
        return map_from_arrays(
            *(lit(items).cast("array<int>") for items in (list(year_counts), values))
        )[col("local_year")]

    *offsets, num_partitions = accumulate(partition_counts, initial=0)
    partition_id = lookup_by_year(offsets) + pmod(
        F.hash("unique_key", "date", *POINT_COLUMNS), lookup_by_year(partition_counts)
    )
    return max(num_partitions, 1), coalesce(partition_id, lit(0))
