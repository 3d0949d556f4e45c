"""Validate landed responses. Each is accepted or rejected as a whole, with the reason recorded in ``verdict``.

All transformations here are row-level, so they need no shuffle and work on both batch and streaming DataFrames.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.feeds import INCIDENTS, WEATHER, Feed
from milepost.functions.json_values import is_json_value, parse_json_object
from milepost.operators.rows import with_column_evaluated_once


class RejectedResponseError(ValueError):
    """Raised in strict mode for a response that would otherwise be quarantined."""


def union_feeds(incidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Union both feeds, adding a ``feed`` column to identify each row's source."""
    tagged = incidents.withColumn("feed", F.lit(INCIDENTS.name))
    return tagged.unionByName(weather.withColumn("feed", F.lit(WEATHER.name)))


def classify_request_failure() -> Column:
    """Return ``http_error`` or ``transport_error`` for a failed attempt, and null otherwise."""
    return F.expr("""CASE WHEN status >= 400 THEN 'http_error'
                WHEN status IS NULL OR error IS NOT NULL THEN 'transport_error' END""")


def attempt_succeeded(feed: Feed) -> Column:
    """Check that an attempt needs no retry: it returned one JSON value, and a Date header if the feed requires it."""
    date_header_ok = F.col("http_date").isNotNull() | F.lit(not feed.needs_date_header)
    return classify_request_failure().isNull() & date_header_ok & is_json_value("body")


def split_http_errors(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split attempts into ``(successful, failed)`` without inspecting their bodies."""
    failure = classify_request_failure()
    return responses.filter(failure.isNull()), responses.filter(failure.isNotNull())


def parse_payloads(responses: DataFrame, fields_ddl: str) -> DataFrame:
    """Add ``payload``, the body parsed with ``fields_ddl``. It is null on a schema mismatch or failed attempt."""
    payload = F.when(
        classify_request_failure().isNull(), parse_json_object("body", fields_ddl)
    )
    return with_column_evaluated_once(responses, "payload", payload)


def has_fields(column: str, paths: Iterable[str]) -> Column:
    """Check whether the struct ``column`` has a variant at all ``paths``. A JSON null counts as present."""
    return F.expr(" AND ".join(f"{column}.{path} IS NOT NULL" for path in paths))


def validate_required(
    parsed: DataFrame, is_complete: Column, data_time: Column, untimed: str
) -> DataFrame:
    """Add ``data_time`` and ``verdict``, which is ``ok`` or names the first failed check.

    ``is_complete`` indicates whether ``payload`` has all fields the feed requires. ``data_time`` is the response's
    event time, and ``untimed`` is the verdict to assign when it is null.
    """
    parse_error = F.when(is_json_value("body"), "bad_shape").otherwise("bad_json")
    payload_verdict = (
        F.when(F.isnull("payload"), parse_error)
        .when(~is_complete.eqNullSafe(True), "bad_shape")
        .when(F.isnull("data_time"), untimed)
        .otherwise("ok")
    )
    return parsed.withColumn("data_time", data_time).withColumn(
        "verdict", F.coalesce(classify_request_failure(), payload_verdict)
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, dropping ``verdict``."""
    return validated.filter("verdict = 'ok'").drop("verdict")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, keeping ``verdict``."""
    return validated.filter("verdict != 'ok'")


def require_all_accepted(validated: DataFrame) -> None:
    """Strict mode: raise :class:`RejectedResponseError` if any response is rejected."""
    rejected = (
        filter_rejected(validated)
        .select("response_id", "request_key", "verdict")
        .first()
    )
    if rejected is not None:
        raise RejectedResponseError(
            f"Response {rejected.response_id} for {rejected.request_key!r} was rejected: {rejected.verdict}"
        )
