"""Streaming plans that use a table's directory as the landing source and run until all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators.csv_files import LOADED_COLUMNS
from milepost.operators.forecasts import CURRENT
from milepost.session import new_run_dir, new_table_name
from milepost.sinks.incident_archive import read_incident_archive
from milepost.sinks.weather_archive import read_weather_archive
from milepost.sources.tables import read_table, stream_table
from milepost.streaming import archives, incidents, outages, weather


def incident_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incident responses into the incident archive and return the archive.

    A late response is stored under its own snapshot minute, and a newer response replaces one from an earlier
    micro-batch. Text is returned exactly as the feed sent it.
    """
    responses = stream_table(spark, data_dir, "incident_responses")
    output_dir = new_run_dir(spark, "incident-stream")
    archives.stream_incidents(responses, output_dir, drain=True).awaitTermination()
    return read_incident_archive(spark, output_dir)


def weather_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream forecasts into the current-weather and alert archives and return the current-weather archive.

    Both archives match the output of the batch jobs, regardless of the order in which forecasts arrive.
    """
    responses = stream_table(spark, data_dir, "forecast_responses")
    output_dir = new_run_dir(spark, "weather-stream")
    archives.stream_weather(responses, output_dir, drain=True).awaitTermination()
    return read_weather_archive(spark, output_dir, CURRENT)


def warehouse_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each uploaded CSV snapshot to a catalog table exactly once and return the table.

    The table is append-only, so unlike in the batch load, a re-upload of an object is also appended.
    """
    output_dir = new_run_dir(spark, "warehouse-stream")
    table_name = new_table_name("incidents")
    files = stream_table(spark, data_dir, "incident_csv_files")
    archives.stream_warehouse_load(
        files, table_name, output_dir, f"{output_dir}/table", drain=True
    ).awaitTermination()
    return spark.table(table_name).selectExpr(*LOADED_COLUMNS)


def open_incidents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents in each region's latest snapshot.

    An incident is removed as soon as a newer snapshot omits it. Older snapshots that arrive late are ignored.
    """
    responses = stream_table(spark, data_dir, "incident_responses")
    output_dir = new_run_dir(spark, "open-incidents")
    incidents.stream_open_incidents(
        responses, output_dir, drain=True
    ).awaitTermination()
    return incidents.read_open_incidents(spark, output_dir)


def incident_window_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct incidents per region and category in 30-minute sliding windows.

    Windows slide every 15 minutes. Counts are exact and include late rows and incomplete windows.
    """
    responses = stream_table(spark, data_dir, "incident_responses")
    output_dir = new_run_dir(spark, "window-counts")
    incidents.stream_window_counts(responses, output_dir, drain=True).awaitTermination()
    return incidents.read_window_counts(spark, output_dir)


def incident_episodes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incidents into episodes across micro-batches, recording when each episode first became major.

    A gap of more than 15 minutes between sightings ends an episode. A late sighting may extend one or merge two.
    """
    responses = stream_table(spark, data_dir, "incident_responses")
    output_dir = new_run_dir(spark, "episodes")
    incidents.stream_episodes(responses, output_dir, drain=True).awaitTermination()
    return incidents.read_episodes(spark, output_dir)


def new_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate weather alerts across forecasts, emitting an alert again when its expiry changes.

    The deduplication key is city, start, expiry, title and URI. The output is append-only, so it can drive
    notifications.
    """
    responses = stream_table(spark, data_dir, "forecast_responses")
    output_dir = new_run_dir(spark, "new-alerts")
    weather.stream_new_alerts(responses, output_dir, drain=True).awaitTermination()
    return weather.new_alert_table(spark, output_dir).read()


def incident_weather_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incident sighting with the latest weather observation for its nearest city.

    The observation must be from the two hours up to the sighting, and is matched even if its forecast arrives later.
    """
    feeds = [
        stream_table(spark, data_dir, name)
        for name in ("incident_responses", "forecast_responses")
    ]
    cities = read_table(spark, data_dir, "cities")
    output_dir = new_run_dir(spark, "incident-weather")
    weather.stream_incident_weather(
        *feeds, cities, output_dir, drain=True
    ).awaitTermination()
    return weather.enriched_table(spark, output_dir).read()


def feed_outage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages (three consecutive failed requests) and recoveries per region or city.

    Returns one row per failure streak. Only the status and error are checked, not the response body.
    """
    feeds = [
        stream_table(spark, data_dir, name)
        for name in ("incident_responses", "forecast_responses")
    ]
    output_dir = new_run_dir(spark, "outages")
    outages.stream_outages(*feeds, output_dir, drain=True).awaitTermination()
    return outages.outage_table(spark, output_dir).read()
