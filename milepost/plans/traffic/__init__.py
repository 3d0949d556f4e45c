"""Incident lifecycle analytics and traffic reports by day, hour, region and road."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import lifecycle, traffic
from milepost.operators.incidents import parse_valid_snapshots
from milepost.sources.tables import read_table


def incident_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per incident with its initial attributes, duration and maximum delay.

    An id identifies the same incident across all regions. Region, category, magnitude, road and point come from its
    first sighting, which other reports call its *onset*.
    """
    return lifecycle.compute_lifetimes(read_table(spark, data_dir, "incident_history"))


def incident_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each incident's sightings into episodes.

    Returns one row per region, id and episode number. A gap of more than 15 minutes between sightings ends an episode.
    """
    return lifecycle.sessionize_incidents(
        read_table(spark, data_dir, "incident_history")
    )


def incident_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of incidents that opened, changed or cleared between consecutive snapshots.

    Category, magnitude and delay are tracked, and each row has the before and after values. An empty snapshot
    clears all open incidents, while a rejected response clears none.
    """
    return lifecycle.diff_snapshots(
        parse_valid_snapshots(read_table(spark, data_dir, "incident_responses"))
    )


def incident_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each incident, with a validity interval per version.

    Versions track category, magnitude, estimated end and delay. The latest version for a region and id has a null
    ``valid_to``.
    """
    return lifecycle.build_incident_versions(
        read_table(spark, data_dir, "incident_history")
    )


def clearance_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident clearance times by category and magnitude.

    Incidents seen in the history's last 15 minutes are still open, so they are counted but excluded from durations.
    """
    return lifecycle.compute_clearance_times(
        read_table(spark, data_dir, "incident_history")
    )


def estimated_end_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error between the feed's first estimated end and an incident's last sighting.

    Returns one row per onset category of cleared incidents. Errors are in minutes and are positive for overruns.
    """
    return lifecycle.compute_end_estimate_errors(
        read_table(spark, data_dir, "incident_history")
    )


def magnitude_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count magnitude transitions between consecutive sightings.

    Returns one row per magnitude pair, for sightings at most 15 minutes apart. ``direction`` is ``up``, ``down``,
    ``same``, or ``unranked`` if either magnitude is outside the Minor to Major scale.
    """
    return lifecycle.count_magnitude_transitions(
        read_table(spark, data_dir, "incident_history")
    )


def incident_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up incident counts and delay by day, region and category, with subtotals and a grand total.

    ``level`` is the number of grouping columns for the row. Incident counts are distinct, so they are not additive.
    """
    return traffic.build_daily_rollup(read_table(spark, data_dir, "incident_history"))


def worst_roads_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 roads by delay for each day.

    Each incident contributes its peak delay for the day once, regardless of how many snapshots and regions list it.
    """
    return traffic.rank_roads_by_delay(read_table(spark, data_dir, "incident_history"))


def region_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's open incidents and total delay per snapshot with the trailing hour.

    ``delay_change`` is relative to the region's previous snapshot, provided it is at most 15 minutes older.
    """
    return traffic.compute_delay_trend(read_table(spark, data_dir, "incident_history"))


def incident_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incident onsets by region, weekday and hour.

    Monday is weekday 1. Each row breaks the count down into accidents, jams, closures, weather and others.
    """
    return traffic.build_weekly_profile(read_table(spark, data_dir, "incident_history"))


def recurring_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find road segments with recurring traffic jams.

    Returns one row per segment and direction with jams on at least three days, with its longest streak and peak hour.
    """
    return traffic.find_bottlenecks(read_table(spark, data_dir, "incident_history"))


def unusual_incident_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with an anomalously high incident count in each region.

    An anomaly has at least five incidents and over three times that hour's median for the previous seven days.
    """
    return traffic.find_anomalous_hours(read_table(spark, data_dir, "incident_history"))
