"""Transform forecast responses into current-weather and alert records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost import schemas
from milepost.functions.geo import weather_point
from milepost.functions.json_values import json_epoch, json_number, json_text
from milepost.functions.times import MINUTE, epoch_timestamp, time_slot
from milepost.operators.responses import (
    filter_accepted,
    has_fields,
    parse_payloads,
    validate_required,
)
from milepost.operators.rows import (
    RESPONSE_ORDER,
    latest_per_key,
    with_column_evaluated_once,
)

CURRENT = "current"
ALERTS = "alerts"
RECORD_TYPES = (CURRENT, ALERTS)
RECORD_FIELDS = {CURRENT: schemas.OBSERVATION, ALERTS: schemas.ALERT}

# Maps each output column to its source field in `currently`.
_READINGS = {
    "summary": "summary",
    "nearest_storm_distance": "nearestStormDistance",
    "visibility": "visibility",
    "temp": "temperature",
    "apparent_temp": "apparentTemperature",
    "wind_speed": "windSpeed",
    "wind_gust": "windGust",
    "uv_index": "uvIndex",
    "cloud_cover": "cloudCover",
    "precip_type": "precipType",
    "precip_prob": "precipProbability",
    "precip_intensity": "precipIntensity",
    "precip_intensity_error": "precipIntensityError",
}
# The API omits these in dry weather, and the legacy layout never populates them.
_OPTIONAL_READINGS = ("precip_type", "precip_intensity_error")

_REQUIRED_IN_FORECAST = (
    "latitude",
    "longitude",
    "timezone",
    "currently.time",
    *[
        f"currently.{key}"
        for field, key in _READINGS.items()
        if field not in _OPTIONAL_READINGS
    ],
)
_REQUIRED_IN_ALERT = ("time", "expires", "title", "description", "uri")


def validate_forecast_responses(responses: DataFrame) -> DataFrame:
    """Validate each response. Alerts and the Date header never affect ``verdict``."""
    currently_ddl = (
        f"currently: struct<{_variant_fields_ddl('time', *_READINGS.values())}>"
    )
    parsed = parse_payloads(
        responses,
        f"{_variant_fields_ddl('latitude', 'longitude', 'timezone', 'alerts')}, {currently_ddl}",
    )
    observed_at = epoch_timestamp(json_epoch(F.col("payload.currently.time")))
    return validate_required(
        parsed,
        has_fields("payload", _REQUIRED_IN_FORECAST),
        observed_at,
        untimed="bad_time",
    )


def project_current_weather(validated: DataFrame, legacy: bool = False) -> DataFrame:
    """Return one record per accepted forecast, with numeric ``lat`` and ``lon``. Readings aren't range-checked."""
    lat, lon = extract_forecast_coordinates("payload")
    fields = {
        "ts": F.unix_seconds("data_time"),
        "timezone": F.col("payload.timezone").try_cast("string"),
        "location": weather_point(lat, lon, legacy),
        **{field: _extract_reading(field, legacy) for field in _READINGS},
        "lat": lat,
        "lon": lon,
    }
    columns = [value.alias(name) for name, value in fields.items()]
    return filter_accepted(validated).select(
        *RESPONSE_ORDER, F.col("request_key").alias("city"), *columns
    )


def validate_alerts(validated: DataFrame) -> DataFrame:
    """Explode accepted forecasts into one row per alert and validate each alert independently.

    ``alerts`` may be an array or a single value. ``sent`` holds the raw alert and ``alert`` its parsed fields.
    """
    raw_alerts = F.col("payload.alerts")
    alert_array = F.coalesce(raw_alerts.try_cast("array<variant>"), F.array(raw_alerts))
    lat, lon = extract_forecast_coordinates("payload")
    alerts = filter_accepted(validated).select(
        *RESPONSE_ORDER,
        F.col("request_key").alias("city"),
        lat.alias("forecast_lat"),
        lon.alias("forecast_lon"),
        F.posexplode(
            F.when(raw_alerts.isNotNull() & ~F.is_variant_null(raw_alerts), alert_array)
        ).alias("position", "sent"),
    )
    alert_struct = F.col("sent").try_cast(
        f"struct<{_variant_fields_ddl(*_REQUIRED_IN_ALERT, 'latitude', 'longitude')}>"
    )
    with_start = with_column_evaluated_once(
        with_column_evaluated_once(alerts, "alert", alert_struct),
        "ts",
        json_epoch(F.col("alert.time")),
    )
    with_expiry = with_column_evaluated_once(
        with_start, "expires", epoch_timestamp(json_epoch(F.col("alert.expires")))
    )
    verdict = (
        F.when(~has_fields("alert", _REQUIRED_IN_ALERT), "bad_shape")
        .when(F.expr("ts IS NULL OR expires IS NULL"), "bad_time")
        .otherwise("ok")
    )
    return with_expiry.withColumn("verdict", verdict)


def build_alert_report(validated_alerts: DataFrame) -> DataFrame:
    """Return each alert's position in its response, its ``uri`` (null unless a string) and its verdict."""
    uri = json_text(F.col("alert.uri")).alias("uri")
    return validated_alerts.select("response_id", "position", "city", uri, "verdict")


def project_alerts(validated_alerts: DataFrame, legacy: bool = False) -> DataFrame:
    """Return one record per accepted alert, using the forecast's coordinates if the alert lacks either one."""
    lat, lon = extract_forecast_coordinates("alert")
    has_coordinates = lat.isNotNull() & lon.isNotNull()
    coordinates = {
        "lat": F.when(has_coordinates, lat).otherwise(F.col("forecast_lat")),
        "lon": F.when(has_coordinates, lon).otherwise(F.col("forecast_lon")),
    }
    string_columns = {
        key: F.col(f"alert.{key}").try_cast("string")
        for key in ("title", "description", "uri")
    }
    return (
        filter_accepted(validated_alerts)
        .withColumns({**coordinates, **string_columns})
        .withColumn("location", weather_point("lat", "lon", legacy))
        .selectExpr(*RESPONSE_ORDER, "position", *schemas.ALERT_ARCHIVE, "lat", "lon")
    )


def route_weather(
    validated: DataFrame,
    record_types: Sequence[str] = RECORD_TYPES,
    legacy: bool = False,
) -> dict[str, DataFrame]:
    """Split accepted forecasts by record type. A malformed alert never drops the current-weather record."""
    routes = {
        CURRENT: lambda: project_current_weather(validated, legacy),
        ALERTS: lambda: project_alerts(validate_alerts(validated), legacy),
    }
    return {record_type: routes[record_type]() for record_type in record_types}


def get_latest_per_city_minute(records: DataFrame) -> DataFrame:
    """Return the latest response's records for each city and minute of ``ts``, deduplicating redeliveries.

    Records with no source response, such as imported ones, are kept until a response supersedes their minute.
    """
    keys = ["city", "_minute"]
    latest = latest_per_key(
        records.withColumn("_minute", time_slot("ts", MINUTE)), keys, keep_ties=True
    )
    record_key = "position" if "position" in records.columns else "ts"
    return latest_per_key(latest, [*keys, record_key]).drop("_minute")


def extract_forecast_coordinates(column: str) -> tuple[Column, Column]:
    """Return the latitude and longitude of the forecast or alert struct in ``column``."""
    return json_number(f"{column}.latitude"), json_number(f"{column}.longitude")


def _extract_reading(field: str, legacy: bool) -> Column:
    data_type = schemas.OBSERVATION[field]
    path = f"payload.currently.{_READINGS[field]}"
    if legacy and field in _OPTIONAL_READINGS:
        return F.lit(None).cast(data_type)
    return (
        json_number(path) if data_type == "double" else F.col(path).try_cast(data_type)
    )


def _variant_fields_ddl(*fields: str) -> str:
    return ", ".join(f"{field}: variant" for field in fields)
