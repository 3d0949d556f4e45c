"""Jobs that write a cleaned copy of a table without modifying the source. A rerun overwrites the copy.

The location migrations set invalid coordinates to null rather than inferring them. The copy preserves the raw
value as ``original_location``, and migrations always read from that column, so migrating an already migrated
table can't swap the coordinates twice.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost import schemas
from milepost.functions.geo import (
    geojson_point,
    read_incident_point,
    read_weather_point,
)
from milepost.functions.times import utc_day
from milepost.operators.rows import with_column_evaluated_once
from milepost.sinks.partitioned import PartitionedTable, partition_by_day
from milepost.sinks.warehouse import history_table

_MIGRATED_LOCATION_SCHEMA: schemas.Schema = {
    "original_location": "string",
    "lon": "double",
    "lat": "double",
}


def compact_history(history: DataFrame, output: str) -> DataFrame:
    """Write a deduplicated copy of the history, partitioned by day, and report row counts per region and day.

    ``conflicts`` counts the incidents that still have differing rows within one snapshot.
    """
    compacted_table = history_table(history.sparkSession, output)
    compacted_table.overwrite_all(history.distinct())
    day = utc_day("date").alias("day")
    counts_before = history.groupBy("region", day).agg(
        F.count("*").alias("rows_before")
    )
    counts_after = (
        compacted_table.read()
        .groupBy("region", "date", "incedent_id")
        .count()
        .groupBy("region", day)
        .agg(
            F.sum("count").alias("rows_after"),
            F.expr("count_if(count > 1 AND incedent_id IS NOT NULL) AS conflicts"),
        )
    )
    return counts_before.join(counts_after, ["region", "day"])


def migrate_incident_locations(history: DataFrame, output: str) -> DataFrame:
    """Copy the history with ``location`` as valid GeoJSON, and return the copy."""
    return _migrate_locations(
        history, output, schemas.INCIDENT_HISTORY, "date", read_incident_point
    )


def migrate_weather_locations(archive: DataFrame, output: str) -> DataFrame:
    """Copy the weather archive with ``location`` as GeoJSON, longitude first, and return the copy."""
    return _migrate_locations(
        archive, output, schemas.WEATHER_ARCHIVE, "ts", read_weather_point
    )


def _migrate_locations(
    df: DataFrame,
    output: str,
    schema: schemas.Schema,
    time_col: str,
    parse_point: Callable[[str], Column],
) -> DataFrame:
    if "original_location" not in df.columns:
        df = df.withColumn("original_location", F.col("location"))
    migrated = with_column_evaluated_once(
        df, "point", parse_point("original_location")
    ).withColumns(
        {
            "location": F.when(
                F.col("point").isNotNull(), geojson_point("point.lon", "point.lat")
            ),
            "lon": F.col("point.lon"),
            "lat": F.col("point.lat"),
        }
    )
    target_table = PartitionedTable(
        df.sparkSession,
        output,
        {**schema, **_MIGRATED_LOCATION_SCHEMA},
        partition_by_day(time_col),
    )
    target_table.overwrite_all(migrated)
    return target_table.read()
