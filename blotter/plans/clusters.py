"""Spatial and spatiotemporal clustering of offences, independent of block group boundaries.

The data is skewed: one street block can hold a large share of all offences, so these jobs avoid enumerating
neighbour pairs in dense areas. Counts use pre-aggregated groups of points, and clustering links whole grid cells.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from blotter.functions.localtime import epoch_micros, floor_div, to_micros
from blotter.functions.sphere import POINT_COLUMNS, has_valid_coordinates
from blotter.operators.components import with_component_totals
from blotter.operators.joins import lookup_join
from blotter.operators.linkage import (
    ProximityThreshold,
    find_nearby_node_pairs,
    assign_nodes,
)
from blotter.operators.ordering import with_running_aggregates
from blotter.operators.proximity import DENSE_CELL_THRESHOLD, find_groups_within_radius
from blotter.scratch import materialize
from blotter.sources.tables import read_incidents
from blotter.study import HOMICIDES, Study

NEAR_REPEAT_METRES = 200.0
NEAR_REPEAT_HOURS = 336


def near_repeat_counts(
    spark: SparkSession,
    source_dir: str,
    study: Study = HOMICIDES,
    metres: float = NEAR_REPEAT_METRES,
    hours: int = NEAR_REPEAT_HOURS,
) -> DataFrame:
    """Count the nearby offences preceding each offence, and compute the minutes since the most recent one.

    Retaliatory violence tends to occur nearby and soon after. A preceding offence is within `metres` and strictly
    earlier by at most `hours`, so victims of the same attack do not count towards each other.

    Returns `unique_key`, `forerunners` and `minutes_since` for every offence with a date and valid coordinates.
    """
    return count_preceding_events(
        _load_dated_offences(spark, source_dir, study), metres, timedelta(hours=hours)
    )


def near_repeat_chains(
    spark: SparkSession,
    source_dir: str,
    study: Study = HOMICIDES,
    metres: float = NEAR_REPEAT_METRES,
    hours: int = NEAR_REPEAT_HOURS,
) -> DataFrame:
    """Assign each offence to a near-repeat chain: a connected component of offences close in space and time.

    A long chain suggests an ongoing feud. Each link spans at most `metres` and `hours`; chain length is unbounded.

    Returns `unique_key`, `chain_id` (the smallest key in the chain), `chain_size`, `chain_start` and `chain_end` for
    every offence with a date and valid coordinates.
    """
    return link_chains(
        _load_dated_offences(spark, source_dir, study), metres, timedelta(hours=hours)
    )


def density_clusters(
    spark: SparkSession,
    source_dir: str,
    study: Study = HOMICIDES,
    metres: float = 150.0,
    min_offences: int = 10,
) -> DataFrame:
    """Cluster recent offences with DBSCAN, labelling each as core, border or noise.

    Aggregating by block group dilutes hot spots that straddle a boundary. An offence is a core point if at least
    `min_offences` offences, including itself, lie within `metres` of it. Core points within that distance of each
    other form a cluster.

    Returns `unique_key`, `role` and `cluster_id` (the smallest key among the cluster's core points). A border point
    of several clusters gets the smallest id, and noise gets null.
    """
    offences = read_incidents(spark, source_dir).filter(
        study.offences_since(study.profile_since) & has_valid_coordinates()
    )
    return cluster_by_density(
        materialize(offences.select("unique_key", *POINT_COLUMNS).distinct()),
        metres,
        min_offences,
    )


def count_preceding_events(
    events: DataFrame,
    metres: float,
    lookback: timedelta,
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Compute `forerunners` and `minutes_since` for materialized events with `unique_key`, `date` and coordinates.

    Time is bucketed into periods of length `lookback`, so an event affects only its own period and the next.
    Most groups within the radius fall entirely inside an event's lookback window and are counted in full.
    Partially overlapping groups are resolved with running aggregates over their members.
    """
    event_micros = epoch_micros(col("date"))
    window_start_sql = f"at - {to_micros(lookback)}"
    probes = events.select(
        "unique_key",
        *POINT_COLUMNS,
        event_micros.alias("at"),
        floor_div(event_micros, to_micros(lookback)).alias("period"),
    )
    targets = probes.selectExpr(
        *POINT_COLUMNS,
        "explode(array(period, period + 1)) AS period",
        "at AS earliest",
        "at AS latest",
        "1L AS recent",
    )
    overlap_sql = f"earliest < at AND latest >= {window_start_sql}"
    aggregations = {"earliest": F.min, "latest": F.max, "recent": F.sum}
    nearby_groups, members = find_groups_within_radius(
        probes, targets, metres, ["period"], crowd, overlap_sql, **aggregations
    )
    partial_group = expr(
        f"IF(latest < at AND earliest >= {window_start_sql}, NULL, group) AS group"
    )
    group_stats = materialize(
        nearby_groups.groupBy("unique_key", "period", "at", partial_group).agg(
            F.sum("recent").alias("recent"), F.max("latest").alias("latest")
        )
    )
    partial_stats = _with_recent_member_stats(
        group_stats.filter("group IS NOT NULL").drop("recent", "latest"),
        members,
        lookback,
    )
    return (
        group_stats.filter("group IS NULL")
        .unionByName(partial_stats)
        .unionByName(events.select("unique_key"), allowMissingColumns=True)
        .groupBy("unique_key")
        .agg(
            expr("coalesce(sum(recent), 0) AS forerunners"),
            expr(
                f"min(IF(recent > 0, at - latest, NULL)) div {to_micros(timedelta(minutes=1))} AS minutes_since"
            ),
        )
    )


def link_chains(events: DataFrame, metres: float, max_gap: timedelta) -> DataFrame:
    """Assign each event to a chain. Expects materialized events with `unique_key`, `date` and coordinates."""
    threshold = ProximityThreshold(metres, max_gap)
    timed_events = events.withColumns(
        {"at": epoch_micros(col("date")), "events": lit(1)}
    )
    sites = assign_nodes(
        timed_events.withColumnRenamed("unique_key", "site"), threshold
    )
    return with_component_totals(
        sites.selectExpr("site AS unique_key", "date", "node"),
        "node",
        find_nearby_node_pairs(sites, threshold).select("node", "other"),
        chain_id=F.min("unique_key"),
        chain_size=count("*"),
        chain_start=F.min("date"),
        chain_end=F.max("date"),
    ).drop("date", "node")


def cluster_by_density(events: DataFrame, metres: float, min_events: int) -> DataFrame:
    """Compute the DBSCAN `role` and `cluster_id` for materialized events with `unique_key` and coordinates.

    Events at the same point get the same label. So do events in a cell with at least `min_events`, since all are
    core points. Each such group is collapsed into one node, which bounds the number of neighbours per node.
    """
    threshold = ProximityThreshold(metres)
    points = events.groupBy(*POINT_COLUMNS).agg(
        F.min("unique_key").alias("site"), count("*").alias("events")
    )
    sites = assign_nodes(materialize(points), threshold, min_events)
    is_core = F.sum("events").over(Window.partitionBy("node")) >= min_events
    neighbour_pairs = materialize(
        find_nearby_node_pairs(sites, threshold).select(
            "node", "other", is_core.alias("is_core")
        )
    )

    core_nodes = neighbour_pairs.filter("is_core AND node = other").select("other")
    core_edges = (
        neighbour_pairs.filter("is_core")
        .join(core_nodes, "other", "left_semi")
        .select("node", "other")
    )
    labels = materialize(
        neighbour_pairs.join(
            with_component_totals(
                core_nodes, "other", core_edges, cluster=F.min("other")
            ),
            "other",
        )
        .groupBy("node")
        .agg(
            expr("IF(bool_or(is_core), 'core', 'border') AS role"),
            F.min("cluster").alias("cluster_id"),
        )
    )
    labelled_points = materialize(
        lookup_join(sites.select(*POINT_COLUMNS, "node"), labels, ["node"])
    )
    return lookup_join(events, labelled_points, POINT_COLUMNS, "left").selectExpr(
        "unique_key", "coalesce(role, 'noise') AS role", "cluster_id"
    )


def _load_dated_offences(
    spark: SparkSession, source_dir: str, study: Study
) -> DataFrame:
    is_valid = study.is_offence() & col("date").isNotNull() & has_valid_coordinates()
    return materialize(
        read_incidents(spark, source_dir)
        .filter(is_valid)
        .select("unique_key", "date", *POINT_COLUMNS)
        .distinct()
    )


def _with_recent_member_stats(
    probes: DataFrame, members: DataFrame, lookback: timedelta
) -> DataFrame:
    """Add the count (`recent`) of group members in each probe's lookback window and the `latest` prior timestamp.

    The count is a running sum: each member contributes +1 at its event time and -1 once `lookback` has elapsed.
    """
    deltas = members.selectExpr(
        "period",
        "group",
        f"stack(2, latest, 1, latest + {to_micros(lookback)}, -1) AS (at, step)",
    )
    period_deltas = deltas.filter(col("at") < (col("period") + 1) * to_micros(lookback))
    # Probes have a null `step`, so they sort first on timestamp ties and include only strictly earlier deltas.
    running_totals = with_running_aggregates(
        probes.unionByName(period_deltas, allowMissingColumns=True),
        ["period", "group"],
        ["at", "step"],
        recent=(F.sum, "step"),
        latest=(F.max, when(col("step") > 0, col("at"))),
    )
    return running_totals.filter("step IS NULL").drop("step")
