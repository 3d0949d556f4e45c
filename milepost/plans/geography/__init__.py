"""Geospatial incident queries: density, proximity, and weather in the nearest city."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import clusters, conditions, geography
from milepost.jobs.reports import publish_hourly_conditions
from milepost.session import new_run_dir
from milepost.sources.tables import read_table, read_tables


def incident_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident density grids at three zoom levels.

    One row per occupied cell at 1, 8 and 64 cells per degree. Incidents are counted at their initial location.
    """
    return geography.compute_grid_density(
        read_table(spark, data_dir, "incident_history")
    )


def incident_nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each incident's nearest listed city within 25 km, which is the join key between the two feeds.

    City and distance are null if the incident has no valid coordinates or no city within that radius.
    """
    return geography.assign_incidents_to_cities(
        *read_tables(spark, data_dir, "incident_history", "cities")
    )


def secondary_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each accident with the incidents that began within 2 km and up to half an hour after it.

    One row per pair, regardless of road or region. An incident may match several accidents.
    """
    return geography.find_secondary_incidents(
        read_table(spark, data_dir, "incident_history")
    )


def region_box_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the incidents inside each region's bounding box with those the region reported.

    ``missed`` incidents were inside the box but reported only by other regions. ``strays`` were reported by the
    region but were never inside its box.
    """
    return geography.compute_bbox_coverage(
        *read_tables(spark, data_dir, "poll_regions", "incident_history")
    )


def incident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspots of any shape as connected components of adjacent dense grid cells.

    A cell is 1/128 of a degree wide and is dense with at least three incidents. A hotspot's ID is its minimum cell.
    """
    return clusters.find_hotspots(read_table(spark, data_dir, "incident_history"))


def congestion_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group successive incidents along a road into cascades, and identify each cascade's root incident.

    Two incidents on the same road are linked if they began within 2 km and half an hour of each other. One row per
    linked incident, with the minimum ``hops`` from the earliest incident in its cascade.
    """
    return clusters.find_incident_cascades(
        read_table(spark, data_dir, "incident_history")
    )


def closure_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each day's closures and road works into corridors connected by shared streets.

    One row per day, road and corridor. A corridor is identified by the street that sorts first.
    """
    return clusters.find_closure_corridors(
        read_table(spark, data_dir, "incident_history")
    )


def incident_onset_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incident to the weather in its nearest city at onset.

    Uses the city's latest observation in the two hours up to when the incident was first seen, with no fallback.
    """
    return conditions.join_onset_weather(
        *read_tables(spark, data_dir, "incident_history", "cities", "weather_archive")
    )


def city_hour_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of weather, alerts and new incidents per city and hour.

    One row per city and hour with an observation. An incident is attributed to its nearest city and the hour it
    began.
    """
    tables = read_tables(
        spark,
        data_dir,
        "weather_archive",
        "alert_archive",
        "incident_history",
        "cities",
    )
    return publish_hourly_conditions(*tables, new_run_dir(spark, "city-hours"))


def incident_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incident onset rates in fog, rain, frost and wind with the fair-weather baseline.

    One row per category in :data:`milepost.analytics.conditions.WEATHER_CATEGORIES`, plus ``fair`` and ``unknown``.
    The rate is per observed city-hour.
    """
    return conditions.compute_incident_rate_by_weather(
        *read_tables(spark, data_dir, "weather_archive", "incident_history", "cities")
    )


def incidents_during_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incidents that began during each alert, compared with the same window a day earlier.

    One row per city and distinct window. ``already_open`` counts the incidents active at the start of the window.
    """
    return conditions.count_incidents_by_alert_window(
        *read_tables(spark, data_dir, "alert_archive", "incident_history", "cities")
    )
