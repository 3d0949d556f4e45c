"""Jobs that populate the archives. Each reads back and returns the data it wrote."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.feeds import Feed
from milepost.jobs import archive, export
from milepost.jobs.poll import poll_incidents, poll_weather
from milepost.jobs.store_migration import migrate_store
from milepost.operators.forecasts import ALERTS, CURRENT
from milepost.operators.incidents import ROW_KEY
from milepost.operators.responses import union_feeds
from milepost.plans.ingestion import REPLAYED_INCIDENTS, REPLAYED_WEATHER
from milepost.session import new_run_dir
from milepost.sinks.incident_archive import normalize_csv_values, read_incident_archive
from milepost.sinks.locations import ensure_dir
from milepost.sinks.objects import list_objects, read_objects
from milepost.sinks.weather_archive import read_weather_archive
from milepost.sources.objects import weather_object_records
from milepost.sources.tables import read_table, read_tables, table_path
from milepost.sources.transports import RecordedTransport
from milepost.streaming.polling import (
    poll_incidents_on_schedule,
    poll_log,
    poll_weather_on_schedule,
)


def incident_poll_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incident poll job end to end against recorded responses, and return each request's outcome.

    One row per region and tick. Archived responses include the snapshot name, derived from the Date header rather
    than the tick, and the snapshot's row count in the archive.
    """
    regions, ticks, recorded_responses = read_tables(
        spark, data_dir, "poll_regions", "poll_ticks", "incident_responses"
    )
    output_dir = new_run_dir(spark, "incident-poll")
    return poll_incidents(
        regions,
        ticks,
        RecordedTransport(recorded_responses),
        output_dir,
        REPLAYED_INCIDENTS,
    )


def weather_poll_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weather poll job end to end against recorded responses, and return each request's outcome.

    One row per site and tick. Archived responses include the object key and the archived time and temperature.
    """
    ticks, recorded_responses = read_tables(
        spark, data_dir, "poll_ticks", "forecast_responses"
    )
    output_dir = new_run_dir(spark, "weather-poll")
    return poll_weather(
        table_path(data_dir, "cities"),
        ticks,
        RecordedTransport(recorded_responses),
        output_dir,
        REPLAYED_WEATHER,
    )


def live_feed_polling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate live polling by triggering both pollers once for every region and city, without backfill.

    Recorded responses replace the live services, and each clock is fixed at its feed's last scheduled run.
    """
    regions_path, cities_path = (
        table_path(data_dir, name) for name in ("poll_regions", "cities")
    )
    ticks, (incident_transport, weather_transport) = read_table(
        spark, data_dir, "poll_ticks"
    ), _build_recorded_transports(spark, data_dir)
    output_dirs = new_run_dir(spark, "live-incidents"), new_run_dir(
        spark, "live-weather"
    )

    def build_replay_options(feed: Feed) -> dict:
        last_run = (
            ticks.filter(F.col("feed") == feed.name)
            .agg(F.max(F.unix_seconds("tick_at")))
            .first()[0]
        )
        return {"feed": feed, "once": True, "clock": lambda: last_run or 0}

    pollers = [
        poll_incidents_on_schedule(
            spark,
            regions_path,
            incident_transport,
            output_dirs[0],
            **build_replay_options(REPLAYED_INCIDENTS),
        ),
        poll_weather_on_schedule(
            spark,
            cities_path,
            weather_transport,
            output_dirs[1],
            **build_replay_options(REPLAYED_WEATHER),
        ),
    ]
    for poller in pollers:
        poller.awaitTermination()
    return union_feeds(
        *[poll_log(spark, output_dir).read() for output_dir in output_dirs]
    ).selectExpr("feed", "* EXCEPT (feed)")


def polled_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both poll jobs against recorded responses and write to a legacy object store.

    One row per stored object, with its decompressed text: a snapshot for each region and minute, and an
    observation for each city and minute.
    """
    regions, cities, ticks = read_tables(
        spark, data_dir, "poll_regions", "cities", "poll_ticks"
    )
    (incident_transport, weather_transport), run_dir = _build_recorded_transports(
        spark, data_dir
    ), new_run_dir(spark, "polled-objects")
    store_dir = ensure_dir(spark, f"{run_dir}/store")
    poll_incidents(
        regions,
        ticks,
        incident_transport,
        f"{run_dir}/roads",
        REPLAYED_INCIDENTS,
        store_dir,
    )
    poll_weather(
        cities, ticks, weather_transport, f"{run_dir}/sky", REPLAYED_WEATHER, store_dir
    )
    return read_objects(list_objects(spark, store_dir).select("path"), store_dir)


def incident_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed incident responses to the gzip CSV archive.

    Keeps the rows of the latest accepted response per region and minute, and quarantines rejected responses. Returns
    the archive as a standard CSV read would, with empty strings as null and embedded CRLF as LF.
    """
    output_dir = new_run_dir(spark, "incident-archive")
    archive.incident_pipeline(
        spark, table_path(data_dir, "incident_responses"), output_dir
    )
    return normalize_csv_values(read_incident_archive(spark, output_dir).drop(*ROW_KEY))


def weather_current_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current conditions from the landed forecasts to a gzip JSON archive.

    Keeps the observation from the latest accepted response per city and minute. Readings aren't range-checked.
    """
    return _run_weather_job(spark, data_dir, CURRENT)


def weather_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the alerts from the landed forecasts to a gzip JSON archive.

    For each city and alert start minute, keeps the alerts from the latest response that had any for that key.
    Malformed alerts are quarantined.
    """
    return _run_weather_job(spark, data_dir, ALERTS)


def weather_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both weather archives in one run, and list their contents by city, type and minute.

    ``records`` counts the records written from the retained response, and ``replaced`` counts the superseded
    responses that had records for the same key.
    """
    responses = read_table(spark, data_dir, "forecast_responses")
    return archive.archive_and_list_weather(
        responses, new_run_dir(spark, "weather-archives")
    )


def incident_object_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each snapshot as one gzip CSV object with the key and format that legacy readers expect.

    One row per object with its decompressed text. Empty snapshots are header-only, and locations are single-quoted.
    """
    output_dir = new_run_dir(spark, "incident-objects")
    listing = export.export_incident_objects(
        read_table(spark, data_dir, "incident_responses"), output_dir
    )
    return read_objects(listing, output_dir).drop("path")


def weather_object_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each observation as one gzip JSON object with the key and schema that legacy readers expect.

    One row per object. The legacy schema leaves precipitation type and error null, and the city appears only in the
    object key.
    """
    return _run_weather_export(spark, data_dir, CURRENT)


def alert_object_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export alerts as one gzip JSON object per city and minute, named like the legacy observations.

    One row per alert, with the key of the object that contains it.
    """
    return _run_weather_export(spark, data_dir, ALERTS)


def object_store_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the latest upload of every stored object to a new store, under the same key.

    One row per path, with the size and digest of the data read back. Uncompressed objects are compressed, and
    corrupt objects and invalid paths are quarantined.
    """
    run_dir = new_run_dir(spark, "store-migration")
    return migrate_store(
        spark,
        read_table(spark, data_dir, "stored_objects"),
        f"{run_dir}/store",
        run_dir,
    )


def _build_recorded_transports(
    spark: SparkSession, data_dir: str
) -> list[RecordedTransport]:
    return list(
        map(
            RecordedTransport,
            read_tables(spark, data_dir, "incident_responses", "forecast_responses"),
        )
    )


def _run_weather_job(spark: SparkSession, data_dir: str, record_type: str) -> DataFrame:
    output_dir = new_run_dir(spark, f"weather-{record_type}")
    archive.weather_pipeline(
        spark, table_path(data_dir, "forecast_responses"), output_dir, [record_type]
    )
    return read_weather_archive(spark, output_dir, record_type)


def _run_weather_export(
    spark: SparkSession, data_dir: str, record_type: str
) -> DataFrame:
    output_dir = new_run_dir(spark, f"{record_type}-objects")
    listing = export.export_weather_objects(
        read_table(spark, data_dir, "forecast_responses"), output_dir, record_type
    )
    return (
        weather_object_records(listing, output_dir, record_type)
        .withColumnRenamed("path", "object_key")
        .drop("position")
    )
