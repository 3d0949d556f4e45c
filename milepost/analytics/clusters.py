"""Cluster transitively connected incidents into hotspots, cascades and corridors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.analytics.geography import SECONDARY_INCIDENT_PROXIMITY, grid_cell_columns
from milepost.analytics.lifecycle import get_geolocated_incidents
from milepost.functions.times import utc_day
from milepost.operators.graph import connected_components, node_id
from milepost.operators.proximity import (
    EVENTS_PER_TASK,
    LinkThreshold,
    compute_hops_from_roots,
    assign_chain_ids,
)
from milepost.operators.rows import skew_safe_join
from milepost.operators.spatial import with_cartesian_position
from milepost.session import checkpoint

CLOSURE_CATEGORIES = ("Lane Closed", "Road Closed", "Road Works")


def find_hotspots(
    history: DataFrame, cells_per_degree: int = 128, min_incidents: int = 3
) -> DataFrame:
    """Cluster dense grid cells that share an edge or a corner into hotspots of arbitrary shape.

    Adjacent cells always share a corner point, so connecting the four corners of each dense cell lets
    connected components find the clusters without a neighbour lookup.
    """

    def corner_node_id(dx: int, dy: int) -> Column:
        return node_id(F.col("cell_x") + dx, F.col("cell_y") + dy)

    dense_cells = checkpoint(
        get_geolocated_incidents(history)
        .groupBy(*grid_cell_columns(cells_per_degree))
        .agg(
            F.count("*").alias("n"),
            F.sum("lon").alias("lon_sum"),
            F.sum("lat").alias("lat_sum"),
        )
        .filter(F.col("n") >= min_incidents)
        .withColumn("node", corner_node_id(0, 0))
    )
    edges = dense_cells.select(
        F.col("node").alias("a"),
        F.explode(
            F.array(corner_node_id(1, 0), corner_node_id(0, 1), corner_node_id(1, 1))
        ).alias("b"),
        F.expr("xxhash64(cell_x >> 8, cell_y >> 8) AS near"),
    )
    return (
        dense_cells.join(connected_components(edges), "node")
        .groupBy("component")
        .agg(
            F.expr("min(struct(cell_x, cell_y)) AS anchor"),
            F.count("*").alias("cells"),
            F.sum("n").alias("incidents"),
            F.expr("sum(lon_sum) / sum(n) AS centre_lon"),
            F.expr("sum(lat_sum) / sum(n) AS centre_lat"),
        )
        .select("anchor.*", "cells", "incidents", "centre_lon", "centre_lat")
    )


def find_incident_cascades(
    history: DataFrame,
    threshold: LinkThreshold = SECONDARY_INCIDENT_PROXIMITY,
    events_per_task: int = EVENTS_PER_TASK,
) -> DataFrame:
    """Find chains of successive incidents on a road, returning each incident with its root and hop count.

    Incidents with the same road, location and start time are collapsed into a single event for the search.
    """
    event_key = ["road", "first_seen", "lon", "lat"]
    incidents = checkpoint(
        get_geolocated_incidents(history)
        .filter("road IS NOT NULL")
        .select(*event_key, "incedent_id", "category")
    )
    events = (
        incidents.groupBy(*event_key)
        .agg(
            F.expr("min(struct(first_seen, incedent_id, category)) AS leader"),
            F.count("*").alias("n"),
        )
        .selectExpr("*", "leader.incedent_id AS event", "unix_micros(first_seen) AS t")
    )
    chained_events = assign_chain_ids(
        with_cartesian_position(events), ["road"], threshold
    )
    chains = chained_events.groupBy("chain").agg(
        F.expr("min(leader).incedent_id AS root"),
        F.expr("min(leader).category AS root_category"),
        F.sum("n").alias("cascade_size"),
    )
    cascade_events = checkpoint(
        skew_safe_join(chained_events, chains.filter("cascade_size > 1"), "chain")
    )
    return (
        cascade_events.join(
            compute_hops_from_roots(cascade_events, threshold, events_per_task), "event"
        )
        .join(incidents, event_key)
        .selectExpr(
            "incedent_id",
            "root AS root_id",
            "root_category",
            "cascade_size",
            "if(incedent_id = root, 0, greatest(hops, 1)) AS hops",
        )
    )


def find_closure_corridors(history: DataFrame) -> DataFrame:
    """Group closures and road works into corridors per day and road, connecting segments that share a street."""
    endpoint_cols = ["from_street", "to_street"]
    segments = checkpoint(
        history.filter(F.col("category").isin(*CLOSURE_CATEGORIES))
        .dropna(subset=["incedent_id", "road", *endpoint_cols])
        .groupBy(utc_day("date").alias("day"), "road", *endpoint_cols, "incedent_id")
        .agg(F.min("date").alias("first_seen"), F.max("date").alias("last_seen"))
        .withColumn("node", node_id("day", "road", "from_street"))
    )
    edges = segments.select(
        F.col("node").alias("a"),
        node_id("day", "road", "to_street").alias("b"),
        F.expr("xxhash64(day, road) AS near"),
    )
    return (
        skew_safe_join(segments, connected_components(edges), "node")
        .withColumn("street", F.explode(F.array(*endpoint_cols)))
        .groupBy("day", "road", "component")
        .agg(
            F.min("street").alias("first_street"),
            F.count_distinct("street").alias("streets"),
            F.count_distinct("incedent_id").alias("incidents"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .drop("component")
    )
