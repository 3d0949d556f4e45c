"""Slugs, object keys, request URLs and other string formats that external consumers depend on."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.feeds import KEY_PLACEHOLDER
from milepost.functions import ColumnOrName, as_column, let
from milepost.functions.times import format_minute, parse_iso_time

# Object keys: by minute for incidents, and by city, record type and minute for weather.
INCIDENT_KEY_TEMPLATE = "traffic/incident_details/%s.csv.gz"
WEATHER_KEY_TEMPLATE = "traffic/weather/%s/%s/%s.json.gz"

# Request URLs: the service's base URL, followed by the bounding box or the latitude and longitude.
INCIDENT_URL_TEMPLATE = f"%s/4/incidentDetails/s3/%s/7/-1/json?projection=EPSG4326&key={KEY_PLACEHOLDER}&expandCluster=true"
FORECAST_URL_TEMPLATE = f"%s/{KEY_PLACEHOLDER}/%s,%s"

# Matches the access key in either request URL.
_ACCESS_KEY_PATTERN = r"([?&]key=)[^&\s]+|(/forecast/)[^/\s]+"

# Enough optional decimal places for the smallest double.
_DECIMAL_FORMAT = "0.0" + "#" * 339


def city_slug(name: ColumnOrName) -> Column:
    """Replace each space in a city name with an underscore, leaving other characters unchanged."""
    return F.translate(name, " ", "_")


def format_decimal(number: ColumnOrName) -> Column:
    """Format a double as the shortest decimal that round-trips, with at least one decimal place and no exponent."""

    def trim_redundant_digit(text: Column) -> Column:
        # For some long decimals, the JVM emits one more digit than is needed to round-trip.
        decimal_places = F.length(F.substring_index(text, ".", -1))
        rounded = F.printf(
            F.concat(F.lit("%."), (decimal_places - 1).cast("string"), F.lit("f")),
            number,
        )
        return F.when(
            (decimal_places > 12) & (rounded.cast("double") == as_column(number)),
            rounded,
        ).otherwise(text)

    return let(
        F.call_function("format_number", number, F.lit(_DECIMAL_FORMAT)),
        trim_redundant_digit,
    )


def incident_archive_key(time: ColumnOrName) -> Column:
    """Build the object key of the incident snapshot for the minute of ``time``."""
    return F.format_string(INCIDENT_KEY_TEMPLATE, format_minute(time))


def weather_archive_key(
    city: ColumnOrName, record_type: Column, time: ColumnOrName
) -> Column:
    """Build the object key of a city's ``current`` or ``alerts`` record for the minute of ``time``."""
    return F.format_string(WEATHER_KEY_TEMPLATE, city, record_type, format_minute(time))


def parse_incident_key_time(object_key: ColumnOrName) -> Column:
    """Parse the timestamp from an incident object key, or return null if the key has a different format."""
    pattern = r"\A" + INCIDENT_KEY_TEMPLATE.replace(".", r"\.") % "(.*)" + r"\z"
    return parse_iso_time(F.regexp_extract(object_key, pattern, 1))


def incident_request_url(base_url: str, bounding_box: ColumnOrName) -> Column:
    """Build the incident request URL for a bounding box, which is inserted verbatim."""
    return F.format_string(INCIDENT_URL_TEMPLATE, F.lit(base_url), bounding_box)


def forecast_request_url(base_url: str, lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Build the forecast request URL for a location, latitude first."""
    return F.format_string(
        FORECAST_URL_TEMPLATE, F.lit(base_url), format_decimal(lat), format_decimal(lon)
    )


def redact_keys(text: ColumnOrName) -> Column:
    """Replace the access key of every request URL in the text with ``***``."""
    return F.regexp_replace(text, _ACCESS_KEY_PATTERN, "$1$2***")


def format_csv_record(fields: Sequence[Column]) -> Column:
    """Format string fields as a CRLF-terminated CSV record with minimal quoting. Nulls become empty fields."""

    def quote_if_needed(field: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(field.rlike('[,"\r\n]'), quoted).otherwise(field)

    return F.concat(
        F.array_join(F.transform(F.array(*fields), quote_if_needed), ",", ""),
        F.lit("\r\n"),
    )
