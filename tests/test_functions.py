"""Test column functions against explicit expected values and equivalent Python library functions."""

import ast
import csv
import io
import json
from datetime import UTC, datetime

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from milepost.functions import codes, geo, json_values, text, times
from tests.support.builders import at, evaluate_expression


def assert_expression_results(spark, data_type, expression, cases):
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, data_type, cases, expression),
                strict=True,
            )
        )
        == cases
    )


def test_http_date_is_validated_and_truncated_to_minute(spark):
    minute = "2019-11-05T14:07:00"
    invalid_headers = [
        "Sun, 31 Nov 2019 14:07:42 GMT",
        "Tue, 05 Nov 2019 24:00:00 GMT",
        "Tue, 05 Nov 2019 14:07:60 GMT",
        "Tue, 05 Nov 2019 14:07:42 EST",
        "Tue, 05 Nov 2019 14:07:42 GMT\n",
        "Xyz, 05 Nov 2019 14:07:42 GMT",
        "2019-11-05T14:07:42Z",
        "",
        None,
    ]
    cases = {
        "Tue, 05 Nov 2019 14:07:42 GMT": minute,
        "Sat, 5 Nov 2019 14:07:59 UTC": minute,
        "Sun, 10 Mar 2024 02:30:00 GMT": "2024-03-10T02:30:00",
        **dict.fromkeys(invalid_headers),
    }
    assert_expression_results(spark, "string", times.http_date_minute("v"), cases)


def test_epoch_seconds_convert_to_minute_strings_and_timestamps(spark):
    cases = {
        1572962862: "2019-11-05T14:07:00",
        -1: "1969-12-31T23:59:00",
        253402300799: "9999-12-31T23:59:00",
    }
    assert_expression_results(spark, "bigint", times.format_minute("v"), cases)
    assert_expression_results(
        spark,
        "bigint",
        times.epoch_timestamp("v"),
        {1572984030: datetime(2019, 11, 5, 20, 0, 30, tzinfo=UTC)},
    )


def test_only_zoned_time_parser_accepts_utc_offsets(spark):
    invalid = dict.fromkeys(
        ["2024-11-31T00:00:00", "2024-11-07", " 2024-11-07T14:00:00", "now", None]
    )
    zoned = ["2024-11-07T14:00:00Z", "2024-11-07T09:00:00-05:00"]
    naive = {"2024-11-07T14:00:00": at()}
    assert_expression_results(
        spark,
        "string",
        times.parse_iso_time("v"),
        naive | invalid | dict.fromkeys(zoned),
    )
    assert_expression_results(
        spark,
        "string",
        times.parse_zoned_time("v"),
        naive | invalid | dict.fromkeys(zoned, at()),
    )


def test_parse_json_value_requires_exactly_one_valid_value(spark):
    # The malformed inputs are synthetic test data.
    malformed = [
        "",
        " ",
        "{}x",
        "{} {}",
        "1,2",
        "1]",
        "[1",
        "1],[2",
        "{'a': 1}",
        "[1,]",
        "NaN",
        "01",
        '"a\nb"',
        None,
    ]
    cases = {
        "null": "null",
        ' {"a" : 1}\n': '{"a":1}',
        '"x"': '"x"',
        "[]": "[]",
        **dict.fromkeys(malformed),
    }
    assert_expression_results(
        spark, "string", F.to_json(json_values.parse_json_value("v")), cases
    )


def test_json_numbers_are_distinguished_from_other_types(spark):
    value = json_values.parse_json_value("v")
    non_numeric = dict.fromkeys(['"6"', '"NaN"', "true", "null", "[6]", "{}"])
    assert_expression_results(
        spark,
        "string",
        json_values.json_number(value),
        {"6": 6.0, "-0.125": -0.125, "1e-3": 0.001, **non_numeric},
    )
    integers = {"6.0": 6, "6e1": 60, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    assert_expression_results(
        spark,
        "string",
        json_values.json_integer(value),
        integers | non_numeric | dict.fromkeys(["6.5", "1e-30", str(2**63)]),
    )
    types = {
        "1": "number",
        "1.5": "number",
        "1e3": "number",
        '"double"': "string",
        "null": "null",
        "[1]": "array",
    }
    assert_expression_results(
        spark,
        "string",
        json_values.json_type(value),
        types | {'{"void": 1}': "object", "false": "boolean"},
    )


def test_codes_decode_to_label_or_fallback(spark):
    categories = "Unknown|Accident|Fog|Dangerous Conditions|Rain|Ice|Jam|Lane Closed|Road Closed|Road Works|Wind|Flooding|Detour"
    magnitudes = "Unknown|Minor|Moderate|Major|Undefined"
    for decode, labels, fallback in [
        (codes.decode_category, categories.split("|"), "Invalid Category"),
        (codes.decode_magnitude, magnitudes.split("|"), "Invalid Magnitude"),
    ]:
        invalid = dict.fromkeys([-1, len(labels), 2**32, None], fallback)
        assert_expression_results(
            spark, "bigint", decode("v"), dict(enumerate(labels)) | invalid
        )


def test_city_slug_replaces_only_spaces(spark):
    assert_expression_results(
        spark,
        "string",
        text.city_slug("v"),
        {"St. Louis": "St._Louis", " Peña  A\tb": "_Peña__A\tb", None: None},
    )


def test_archive_keys_encode_timestamp_truncated_to_minute(spark):
    incident_key = "traffic/incident_details/2024-11-07T14:07:00.csv.gz"
    weather_key = "traffic/weather/New_Ash/alerts/2024-11-07T14:07:00.json.gz"
    assert_expression_results(
        spark, "timestamp", text.incident_archive_key("v"), {at(7, 42): incident_key}
    )
    assert_expression_results(
        spark,
        "timestamp",
        text.weather_archive_key(F.lit("New_Ash"), F.lit("alerts"), "v"),
        {at(7, 42): weather_key},
    )
    assert_expression_results(
        spark,
        "string",
        text.parse_incident_key_time("v"),
        {incident_key: at(7), f"x/{incident_key}": None},
    )


def test_redaction_masks_all_api_keys_and_is_idempotent(spark):
    # The API keys are dummy values.
    cases = {
        "GET /a?key=FAKE1&b=1 then /a?b=1&key=FAKE2\n": "GET /a?key=***&b=1 then /a?b=1&key=***\n",
        "https://x/forecast/FAKE3/1.0,2.0": "https://x/forecast/***/1.0,2.0",
        "?key=&KEY=a monkey=b /forecast//c": "?key=&KEY=a monkey=b /forecast//c",
    }
    assert_expression_results(spark, "string", text.redact_keys("v"), cases)
    assert_expression_results(
        spark, "string", text.redact_keys(text.redact_keys("v")), cases
    )


@given(
    st.lists(
        st.decimals(-180, 180, places=7).map(float) | st.floats(-180, 180), min_size=50
    )
)
def test_format_decimal_returns_shortest_round_trip_representation(spark, numbers):
    numbers = [*numbers, 41.0, 1e-5, 2e-3, 12345678.5, 5e-324, 0.1 + 0.2]
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert evaluate_expression(
        spark, "double", [*numbers, None], text.format_decimal("v")
    ) == [*expected, None]


@given(st.lists(st.text('ab ,"\r\n\\ñ😀') | st.none(), min_size=20))
def test_format_csv_record_matches_csv_module(spark, fields):
    expected = io.StringIO()
    csv.writer(expected).writerows([field, "x"] for field in fields)
    assert (
        "".join(
            evaluate_expression(
                spark,
                "string",
                fields,
                text.format_csv_record([F.col("v"), F.lit("x")]),
            )
        )
        == expected.getvalue()
    )


def test_points_serialize_in_current_and_legacy_formats(spark):
    def serialize(point_fn, legacy):
        return evaluate_expression(
            spark, "double", [41.0, None], point_fn(F.lit(-74.25), "v", legacy)
        )

    points = [
        {"type": "Point", "coordinates": [-74.25, coordinate]}
        for coordinate in (41.0, None)
    ]
    assert list(map(json.loads, serialize(geo.incident_point, False))) == points
    assert list(map(json.loads, serialize(geo.weather_point, False))) == points
    assert serialize(geo.incident_point, True) == [repr(point) for point in points]
    assert serialize(geo.weather_point, True) == [
        json.dumps(point, sort_keys=True) for point in points
    ]
    assert list(map(ast.literal_eval, serialize(geo.incident_point, True))) == points


def test_parses_stored_points_and_returns_null_for_invalid_coordinates(spark):
    invalid = [
        "[1, None]",
        "[1, 2, 3]",
        "[1]",
        "[36, -107]",
        '["1", 2]',
        "null",
        "[1, 2",
    ]
    cases = {
        "{'type': 'Point', 'coordinates': [-180, 9e1]}": {"lon": -180.0, "lat": 90.0},
        '{ "coordinates" : [0,0], "type":"Point"}': {"lon": 0.0, "lat": 0.0},
        **dict.fromkeys(f'{{"coordinates": {coordinates}}}' for coordinates in invalid),
    }
    assert_expression_results(spark, "string", geo.read_incident_point("v"), cases)
    assert_expression_results(
        spark,
        "string",
        geo.read_weather_point("v"),
        {'{"coordinates": [36, -107]}': {"lon": -107.0, "lat": 36.0}},
    )


def test_haversine_distance_across_antimeridian(spark):
    df = spark.sql("SELECT 179.5D AS a, -179.5D AS b, 0D AS lat")
    assert df.select(geo.haversine_km("a", "lat", "b", "lat")).first()[
        0
    ] == pytest.approx(111.19492664)
