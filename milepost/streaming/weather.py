"""Streaming views of the weather feed: new alerts, and incident sightings enriched with their city's latest weather."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost.analytics.geography import with_nearest_city
from milepost.analytics.weather import MAX_OBSERVATION_AGE_SECONDS
from milepost.feeds import INCIDENTS, WEATHER
from milepost.functions.times import HOUR, time_slot
from milepost.operators.forecasts import (
    project_alerts,
    project_current_weather,
    validate_alerts,
    validate_forecast_responses,
)
from milepost.operators.incidents import (
    ROW_KEY,
    extract_clustered_incidents,
    parse_valid_snapshots,
)
from milepost.operators.responses import union_feeds
from milepost.operators.rows import latest_per_key
from milepost.operators.temporal import as_of_join
from milepost.schemas import Schema
from milepost.session import checkpoint, meanwhile
from milepost.sinks.partitioned import (
    PartitionedTable,
    partition_by_day,
    partition_by_hour,
)
from milepost.streaming.runner import start

_NEW_ALERT_SCHEMA: Schema = {
    "city": "string",
    "ts": "bigint",
    "expires": "timestamp",
    "title": "string",
    "uri": "string",
}
_INCIDENT_SCHEMA: Schema = {
    "response_id": "bigint",
    "poi_pos": "int",
    "child_pos": "int",
    "incedent_id": "string",
    "date": "timestamp",
    "city": "string",
}
_OBSERVATION_SCHEMA: Schema = {
    "weather_ts": "bigint",
    "temp": "double",
    "precip_intensity": "double",
}
_OBSERVATION_KEY = ("city", "weather_ts")


def new_alert_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table of alerts emitted by :func:`stream_new_alerts`."""
    return PartitionedTable(
        spark,
        f"{output}/new_alerts",
        _NEW_ALERT_SCHEMA,
        partition_by_day("ts"),
        sort_by=("city", "ts"),
    )


def stream_new_alerts(
    responses: DataFrame, output: str, drain: bool = False
) -> StreamingQuery:
    """Emit each alert when it first appears, and again if its expiry changes. The output is append-only."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        alerts = project_alerts(
            validate_alerts(validate_forecast_responses(batch_df))
        ).selectExpr(*_NEW_ALERT_SCHEMA)
        new_alert_table(batch_df.sparkSession, output).append_missing(
            checkpoint(alerts), list(_NEW_ALERT_SCHEMA)
        )

    return start(responses, process_batch, output, WEATHER, drain)


def enriched_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table of sightings enriched by :func:`stream_incident_weather`."""
    return PartitionedTable(
        spark,
        f"{output}/sightings",
        {**_INCIDENT_SCHEMA, **_OBSERVATION_SCHEMA},
        partition_by_hour("date"),
        ROW_KEY,
    )


def stream_incident_weather(
    incident_responses: DataFrame,
    forecast_responses: DataFrame,
    cities: DataFrame,
    output: str,
    drain: bool = False,
) -> StreamingQuery:
    """Enrich each sighting with the latest weather for its nearest city, regardless of arrival order.

    Sightings are appended immediately with the available weather. A late-arriving forecast reprocesses its city's
    sightings for the two hours after the observation. An hourly partition is rewritten only if a row changes.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        observation_table = _observation_table(spark, output)
        target_table = enriched_table(spark, output)
        new_observations = checkpoint(
            _extract_observations(
                batch_df.filter(F.col("feed") == WEATHER.name)
            ).select(*observation_table.schema)
        )
        deduplicate = partial(latest_per_key, keys=_OBSERVATION_KEY)
        with meanwhile(
            spark,
            partial(
                observation_table.upsert,
                new_observations,
                _OBSERVATION_KEY,
                deduplicate,
            ),
        ):
            new_sightings = checkpoint(
                _extract_incidents(
                    batch_df.filter(F.col("feed") == INCIDENTS.name), cities
                )
            )

        affected_hours = _explode_validity_hours(
            new_observations, F.col("weather_ts")
        ).withColumnRenamed("at", "date")
        city_hour = F.struct("city", time_slot("date", HOUR)).alias("city_hour")
        stored_sightings = target_table.read_for_update(affected_hours).select(
            "*", city_hour
        )
        affected_sightings = stored_sightings.join(
            affected_hours.select(city_hour), "city_hour", "left_semi"
        ).drop("city_hour")
        sightings = new_sightings.unionByName(
            affected_sightings.select(*_INCIDENT_SCHEMA)
        ).distinct()
        lookback_hours = _explode_validity_hours(
            sightings, F.unix_seconds("date") - MAX_OBSERVATION_AGE_SECONDS
        )
        observations = observation_table.read_for_update(
            lookback_hours.withColumnRenamed("at", "weather_ts")
        ).select("city", *_OBSERVATION_SCHEMA)
        enriched_sightings = as_of_join(
            sightings,
            observations,
            "city",
            "date",
            "weather_ts",
            MAX_OBSERVATION_AGE_SECONDS,
        )
        updates = checkpoint(enriched_sightings.subtract(affected_sightings))
        target_table.replace(updates, scope=updates.select("date", *ROW_KEY))

    return start(
        union_feeds(incident_responses, forecast_responses),
        process_batch,
        output,
        INCIDENTS,
        drain,
    )


def _extract_observations(forecast_responses: DataFrame) -> DataFrame:
    observations = project_current_weather(
        validate_forecast_responses(forecast_responses)
    )
    return observations.withColumnRenamed("ts", "weather_ts")


def _extract_incidents(incident_responses: DataFrame, cities: DataFrame) -> DataFrame:
    incidents = extract_clustered_incidents(parse_valid_snapshots(incident_responses))
    points = incidents.select(
        *ROW_KEY, "incedent_id", F.col("minute").alias("date"), "lon", "lat"
    )
    return with_nearest_city(points, cities).select(*_INCIDENT_SCHEMA)


def _explode_validity_hours(df: DataFrame, start_ts: Column) -> DataFrame:
    """Return ``city, at`` rows with one Unix timestamp per hour in which an observation made at ``start_ts`` is valid."""
    hourly_timestamps = F.sequence(
        start_ts, start_ts + MAX_OBSERVATION_AGE_SECONDS, F.lit(HOUR)
    )
    return df.select("city", F.explode(hourly_timestamps).alias("at"))


def _observation_table(spark: SparkSession, output: str) -> PartitionedTable:
    schema = {
        "city": "string",
        **_OBSERVATION_SCHEMA,
        "fetched_at": "timestamp",
        "response_id": "bigint",
    }
    return PartitionedTable(
        spark,
        f"{output}/readings",
        schema,
        partition_by_hour("weather_ts"),
        _OBSERVATION_KEY,
    )
