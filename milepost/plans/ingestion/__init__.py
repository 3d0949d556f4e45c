"""Ingestion queries: plan requests from the schedule, then fetch, validate and flatten the responses."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from milepost.feeds import INCIDENTS, WEATHER
from milepost.jobs.screening import quarantine_rejected_responses
from milepost.operators import forecasts, incidents, json_lines
from milepost.operators.cities import catalog_cities
from milepost.operators.incidents import DetailLevel
from milepost.operators.requests import fan_out_cities, fan_out_regions
from milepost.session import new_run_dir
from milepost.sources.cities import read_cities
from milepost.sources.fetch import fetch_forecasts, fetch_incidents
from milepost.sources.tables import read_table, read_tables, table_path
from milepost.sources.transports import RecordedTransport

# Replaying recorded responses needs no delay between retries.
REPLAYED_INCIDENTS = replace(INCIDENTS, retry_wait_seconds=0)
REPLAYED_WEATHER = replace(WEATHER, retry_wait_seconds=0)


def city_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated city list with each entry's slug and whether it can be polled safely.

    ``copies`` counts an entry's source rows. ``state`` is ``no_name``, ``bad_point``, ``shared_slug`` (its object
    keys would collide with another entry's) or ``ok``.
    """
    return catalog_cities(read_cities(spark, table_path(data_dir, "cities")))


def incident_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request URL for each region and five-minute run.

    Regions without a bounding box are skipped. The box is inserted unparsed, and the API key is a placeholder.
    """
    requests = fan_out_regions(
        *read_tables(spark, data_dir, "poll_regions", "poll_ticks")
    )
    return requests.selectExpr("request_key AS region", "tick_at", "url")


def forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request URL for each city and hourly run.

    Each valid site is requested by its own coordinates, so a slug listed at two locations gets two requests.
    """
    requests = fan_out_cities(*read_tables(spark, data_dir, "cities", "poll_ticks"))
    return requests.selectExpr("request_key AS city", "url", "tick_at")


def incident_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every incident request against the recorded responses, with retries, and land the results.

    One row per request, with its attempt count and last response. A response only counts as successful if it is
    a single JSON value and has a Date header.
    """
    regions, ticks, recorded_responses = read_tables(
        spark, data_dir, "poll_regions", "poll_ticks", "incident_responses"
    )
    landing_dir = new_run_dir(spark, "incident-fetch")
    landed_df = fetch_incidents(
        regions,
        ticks,
        RecordedTransport(recorded_responses),
        landing_dir,
        REPLAYED_INCIDENTS,
    )
    return landed_df.selectExpr(
        "request_key AS region",
        "tick_at",
        "attempts",
        "outcome",
        "response_id",
        "status",
        "http_date",
        "body",
    )


def forecast_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every forecast request against the recorded responses, with retries, and land the results.

    One row per request, with its attempt count and last response.
    """
    cities, ticks, recorded_responses = read_tables(
        spark, data_dir, "cities", "poll_ticks", "forecast_responses"
    )
    landing_dir = new_run_dir(spark, "forecast-fetch")
    landed_df = fetch_forecasts(
        cities,
        ticks,
        RecordedTransport(recorded_responses),
        landing_dir,
        REPLAYED_WEATHER,
    )
    return landed_df.selectExpr(
        "request_key AS city",
        "url",
        "tick_at",
        "attempts",
        "outcome",
        "response_id",
        "status",
        "body",
    )


def incident_response_verdicts(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate each incident response. Rejected responses are quarantined, or fail the run if ``strict``.

    The verdict is the first failed check: ``http_error``, ``transport_error``, ``bad_json``, ``bad_shape``
    or ``bad_date``. Otherwise it is ``ok``.
    """
    validated_df = incidents.validate_incident_responses(
        read_table(spark, data_dir, "incident_responses"), DetailLevel.OUTLINE
    )
    return quarantine_rejected_responses(
        validated_df, new_run_dir(spark, "incident-verdicts"), strict
    )


def forecast_response_verdicts(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate each forecast response. Rejected responses are quarantined, or fail the run if ``strict``.

    The checks match the incident feed's, except that the last is ``bad_time``, which validates the observation
    timestamp.
    """
    validated_df = forecasts.validate_forecast_responses(
        read_table(spark, data_dir, "forecast_responses")
    )
    return quarantine_rejected_responses(
        validated_df, new_run_dir(spark, "forecast-verdicts"), strict
    )


def alert_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each alert in the accepted forecasts.

    One row per response and ``position``. An alert missing a required key is ``bad_shape``, and one with an invalid
    start or expiry is ``bad_time``. Neither affects other alerts in the response.
    """
    validated_df = forecasts.validate_forecast_responses(
        read_table(spark, data_dir, "forecast_responses")
    )
    return forecasts.build_alert_report(forecasts.validate_alerts(validated_df))


def incident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the clustered incidents from every accepted response, with category and magnitude labels.

    One row per response and payload position. Duplicates and superseded responses are included, and values of
    the wrong JSON type become null.
    """
    return incidents.extract_clustered_incidents(
        _read_snapshots(spark, data_dir)
    ).selectExpr(*incidents.ROW_COLUMNS)


def incident_snapshot_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every snapshot, including empty ones, with its object key and source response.

    Snapshots are keyed by region and Date header minute. The last response fetched is retained; ``n_rows`` counts
    its incidents and ``replaced`` counts the accepted responses it superseded.
    """
    return incidents.build_snapshot_manifest(
        _read_snapshots(spark, data_dir, DetailLevel.OUTLINE)
    ).select(
        "region",
        "date",
        "object_key",
        "response_id",
        "traffic_model_id",
        "n_rows",
        "replaced",
    )


def unclustered_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the unclustered incidents, which the archive omits, from each snapshot's latest response.

    One row per snapshot and non-cluster entry. These entries have no required fields, so any field may be
    null.
    """
    return incidents.extract_unclustered_incidents(
        incidents.get_latest_snapshots(
            _read_snapshots(spark, data_dir, DetailLevel.LONE)
        )
    ).select(
        "region",
        "date",
        "poi_pos",
        "incedent_id",
        "lon",
        "lat",
        "category",
        "magnitude",
        "delay",
        "road",
    )


def keyed_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each location document to JSON lines, ordered numerically by key.

    Keys within a line are sorted recursively. A document that isn't an object with integer keys gets only a
    verdict.
    """
    return json_lines.to_keyed_json_lines(
        read_table(spark, data_dir, "location_documents")
    )


def _read_snapshots(
    spark: SparkSession, data_dir: str, detail: DetailLevel = DetailLevel.CLUSTERS
) -> DataFrame:
    return incidents.parse_valid_snapshots(
        read_table(spark, data_dir, "incident_responses"), detail
    )
