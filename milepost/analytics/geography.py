"""Geospatial incident reports: grid density, nearest cities, secondary incidents and bounding box coverage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.analytics.lifecycle import (
    drop_null_incident_ids,
    summarize_incidents,
    get_geolocated_incidents,
    with_coordinates,
)
from milepost.functions.geo import haversine_km
from milepost.functions.times import (
    MICROS_PER_MINUTE,
    MINUTE,
    micros_between,
    time_slot,
)
from milepost.operators.cities import get_city_sites
from milepost.operators.proximity import LinkThreshold
from milepost.operators.spatial import (
    AXES,
    grid_cell,
    explode_to_nearby_cells,
    join_nearest_site,
    join_points_to_boxes,
    with_cartesian_position,
)
from milepost.session import checkpoint

MAX_CITY_DISTANCE_KM = 25

# Maximum distance and time between onsets for one incident to count as secondary to another.
SECONDARY_INCIDENT_PROXIMITY = LinkThreshold(km=2, seconds=30 * MINUTE)

_BBOX_EDGES = ("south", "west", "north", "east")
_BBOX_PATTERN = r"\A" + ",".join([r"-?\d+(?:\.\d+)?"] * len(_BBOX_EDGES)) + r"\z"


def grid_cell_columns(cells_per_degree: Column | int) -> list[Column]:
    """Return the ``cell_x`` and ``cell_y`` grid indices for a row's ``lon`` and ``lat``."""
    axes = {"cell_x": "lon", "cell_y": "lat"}
    return [
        F.floor(F.col(coord_col) * cells_per_degree).cast("int").alias(name)
        for name, coord_col in axes.items()
    ]


def compute_grid_density(
    history: DataFrame, cells_per_degree: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Aggregate incidents by the grid cell of their onset location at each zoom level."""
    return (
        get_geolocated_incidents(history)
        .withColumn("cells_per_degree", F.explode(F.lit(list(cells_per_degree))))
        .groupBy("cells_per_degree", *grid_cell_columns(F.col("cells_per_degree")))
        .agg(
            F.count("*").alias("incidents"),
            F.count_if(F.col("category") == "Accident").alias("accidents"),
            F.sum("minutes").alias("total_minutes"),
            F.max("max_delay").alias("max_delay"),
        )
    )


def with_nearest_city(points: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the slug and distance of the nearest listed city within 25 km. Expects distinct rows with ``lon, lat``."""
    return join_nearest_site(points, get_city_sites(cities), MAX_CITY_DISTANCE_KM)


def assign_incidents_to_cities(
    history: DataFrame, cities: DataFrame, *columns: str
) -> DataFrame:
    """Return each incident with the given summary ``columns`` and the city nearest to its onset location."""
    incidents = with_coordinates(
        summarize_incidents(history).select("incedent_id", *columns, "location")
    )
    return with_nearest_city(incidents, cities).drop("lon", "lat")


def find_secondary_incidents(
    history: DataFrame, threshold: LinkThreshold = SECONDARY_INCIDENT_PROXIMITY
) -> DataFrame:
    """Pair each accident with every later incident that started within the distance and time ``threshold``.

    Accidents are first joined to the distinct later start times in nearby cells, and only then to the incidents
    themselves. This splits hot cells by time and never generates pairs of incidents with the same start time.
    """
    cell_size_km = 2 * threshold.km
    onset_cols = ("incedent_id", "first_seen", "road", "lon", "lat")
    positioned = with_cartesian_position(
        get_geolocated_incidents(history).select(*onset_cols, "category")
    )
    incidents = checkpoint(
        positioned.withColumns(
            {
                "cell": grid_cell(cell_size_km),
                "slot": time_slot("first_seen", threshold.seconds),
            }
        )
    )
    candidate_slots = F.explode(F.array("slot", F.col("slot") + 1)).alias("slot")
    accident_cols = [F.col(name).alias(f"accident_{name}") for name in onset_cols]
    accidents = incidents.filter("category = 'Accident'").select(
        *accident_cols, *AXES, candidate_slots
    )
    start_times = incidents.select("cell", "slot", "first_seen").distinct()
    lag_micros = micros_between("accident_first_seen", "first_seen")
    return (
        explode_to_nearby_cells(accidents, threshold.km, cell_size_km)
        .join(start_times, ["cell", "slot"])
        .filter(lag_micros.between(1, threshold.micros))
        .join(incidents, ["cell", "first_seen"])
        .withColumn(
            "distance_km", haversine_km("accident_lon", "accident_lat", "lon", "lat")
        )
        .filter(F.col("distance_km") <= threshold.km)
        .select(
            F.col("accident_incedent_id").alias("accident_id"),
            F.col("incedent_id").alias("secondary_id"),
            "distance_km",
            F.floor(lag_micros / MICROS_PER_MINUTE).cast("int").alias("minutes_after"),
            F.col("category").alias("secondary_category"),
            (F.col("road") == F.col("accident_road"))
            .eqNullSafe(True)
            .alias("same_road"),
        )
    )


def parse_valid_bboxes(regions: DataFrame) -> DataFrame:
    """Parse ``bounding_box`` into ``south, west, north, east`` columns.

    Regions are dropped unless their box consists of four plain decimal numbers with correctly ordered bounds.
    """
    parts = F.split("bounding_box", ",")
    bounds = {
        edge: F.get(parts, index).try_cast("double")
        for index, edge in enumerate(_BBOX_EDGES)
    }
    return (
        regions.filter(F.col("bounding_box").rlike(_BBOX_PATTERN))
        .withColumns(bounds)
        .filter("south <= north AND west <= east")
    )


def compute_bbox_coverage(regions: DataFrame, history: DataFrame) -> DataFrame:
    """For each region with a valid bounding box, compare the incidents inside the box with those it reported.

    Bounding boxes are deduplicated before the spatial join, so a box shared by several regions is matched once.
    """
    valid_regions = parse_valid_bboxes(regions)
    incidents = drop_null_incident_ids(history)
    points = with_coordinates(incidents.select("incedent_id", "location").distinct())
    matches = join_points_to_boxes(points, valid_regions.drop("region").distinct())
    incidents_in_bbox = checkpoint(
        matches.selectExpr(
            "bounding_box", "incedent_id", "true AS is_inside"
        ).distinct()
    )
    bbox_counts = incidents_in_bbox.groupBy("bounding_box").agg(
        F.count("*").alias("inside")
    )
    region_counts = (
        incidents.select("region", "incedent_id")
        .distinct()
        .join(valid_regions, "region")
        .join(incidents_in_bbox, ["bounding_box", "incedent_id"], "left")
        .groupBy("region")
        .agg(F.count("*").alias("reported"), F.count("is_inside").alias("agreed"))
    )
    return (
        valid_regions.join(bbox_counts, "bounding_box", "left")
        .join(region_counts, "region", "left")
        .fillna(0, ["inside", "reported", "agreed"])
        .selectExpr(
            "region",
            "inside",
            "reported",
            "inside - agreed AS missed",
            "reported - agreed AS strays",
        )
    )
