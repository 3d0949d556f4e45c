"""Health and data quality monitoring for the two feeds."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import monitoring, payloads
from milepost.sources.tables import read_table, read_tables

_RESPONSE_TABLES = ("incident_responses", "forecast_responses")


def request_error_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both feeds' error messages with API keys redacted.

    Errors may contain the request URL, so they must be redacted before sharing.
    """
    return monitoring.get_redacted_errors(
        *read_tables(spark, data_dir, *_RESPONSE_TABLES)
    )


def feed_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid responses and failures by reason, per feed and hour.

    Retries and replays are included. ``keys_without_data`` is the number of regions or cities that were polled in
    the hour but got no valid response.
    """
    return monitoring.compute_hourly_health(
        *read_tables(spark, data_dir, *_RESPONSE_TABLES)
    )


def retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outcomes by attempt number, to show whether retries justify the extra requests.

    One row per feed and attempt, with the request count, how often no retry was needed, and the latency of those
    responses from the scheduled tick.
    """
    return monitoring.summarize_attempt_outcomes(
        *read_tables(spark, data_dir, "poll_ticks", *_RESPONSE_TABLES)
    )


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive scheduled runs in which a region or city got no valid response.

    One row per gap, with its first and last tick. A key with no valid responses has one gap over the whole schedule.
    """
    return monitoring.find_coverage_gaps(
        *read_tables(
            spark, data_dir, "poll_regions", "cities", "poll_ticks", *_RESPONSE_TABLES
        )
    )


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of the latest data and the response lag for each region and city.

    Age is measured from the feed's latest response. A response is late if its data was older than one polling
    interval.
    """
    return monitoring.compute_freshness(
        *read_tables(spark, data_dir, *_RESPONSE_TABLES)
    )


def frozen_snapshot_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a region's feed kept returning the same traffic model.

    One row per run of three or more consecutive snapshots with the same model ID, meaning the feed is responding
    but its data is stale.
    """
    return monitoring.find_stale_periods(
        read_table(spark, data_dir, "incident_responses")
    )


def incident_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw category and magnitude codes with their labels, to detect unmapped codes.

    One row per field (``ic`` or ``ty``) and code. Non-integer values are counted under the null code.
    """
    return payloads.audit_codes(read_table(spark, data_dir, "incident_responses"))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in the payloads to detect schema drift.

    One row per scope (``incident``, ``forecast`` or ``currently``), key and type, with its share of the scope's
    objects. Unknown keys and bodies missing required keys are included.
    """
    return payloads.profile_fields(*read_tables(spark, data_dir, *_RESPONSE_TABLES))


def forecast_location_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forecasts whose coordinates don't match the city they are stored under.

    ``problem`` is ``unknown_city``, ``no_point``, ``swapped`` (latitude and longitude match when exchanged) or
    ``elsewhere``.
    """
    return payloads.find_location_mismatches(
        *read_tables(spark, data_dir, "forecast_responses", "cities")
    )
