"""Tests for response validation and flattening. The malformed payloads are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from milepost import schemas
from milepost.jobs.screening import quarantine_rejected_responses
from milepost.operators import forecasts, incidents
from milepost.operators.responses import RejectedResponseError, split_http_errors
from milepost.sinks.quarantine import response_quarantine
from tests.support.builders import (
    ABSENT,
    alert,
    at,
    epoch,
    forecast_body,
    incident,
    incident_body,
    response,
    responses,
    rows,
)


def assert_verdicts(spark, validate, cases):
    responses_df = responses(
        spark,
        *[response(i, body, **columns) for i, (_, body, columns) in enumerate(cases)],
    )
    assert rows(validate(responses_df), "response_id", "verdict") == [
        (i, case[0]) for i, case in enumerate(cases)
    ]


@pytest.mark.parametrize("detail", incidents.DetailLevel)
def test_incident_response_validation(spark, detail):
    valid_body = incident_body(incident())
    incomplete_incidents = [
        incident(**{key: ABSENT}) for key in ("id", "ic", "ty", "p")
    ] + [incident(p={"x": 1}), incident(p=None)]
    bad_shape_bodies = [
        "null",
        [valid_body],
        {"TM": valid_body["tm"]},
        {"tm": {"poi": []}},
        {"tm": ""},
        '{"tm": {"@id": "m", "poi": [{}, {"cpo\\u0069"\n: null}]}}',
        *[
            {"tm": {"@id": "m", "poi": [{"cpoi": cpoi}, {}]}}
            for cpoi in ("", 0, False, [[]])
        ],
        *[
            {"tm": {"@id": "m", "poi": poi}}
            for poi in (None, {}, [None], [1], [{"cpoi": None}], [{"cpoi": {}}])
        ],
        *[
            incident_body(incident(), child)
            for child in [*incomplete_incidents, None, "x"]
        ],
    ]
    cases = [
        ("ok", valid_body, {"status": 399}),
        ("ok", incident_body(model=None), {}),
        (
            "ok",
            incident_body(incident(None, ic=None, ty="3", p={"x": None, "y": None})),
            {},
        ),
        ("ok", {"tm": {"@id": "m", "poi": [{}, {"cpoi": []}]}}, {}),
        (
            "ok",
            {
                "tm": {"@id": "m", "poi": [{"p": 1, "id": [], "l": {}, "taxi": None}]},
                "cpoi": None,
            },
            {},
        ),
        ("http_error", None, {"status": 403, "error": "refused"}),
        ("transport_error", valid_body, {"status": None}),
        ("transport_error", valid_body, {"error": ""}),
        ("bad_json", None, {}),
        *[
            ("bad_json", json.dumps(valid_body) + suffix, {"http_date": None})
            for suffix in ("}x", ",{}", "]}", ',"x":1', "],[{}")
        ],
        *[
            ("bad_json", text, {})
            for text in (
                "",
                str(valid_body),
                '{"tm": 1, "x": NaN}',
                '{"tm": [1, 2}',
                '{"x": "\\q"}',
            )
        ],
        *[("bad_shape", body, {"http_date": None}) for body in bad_shape_bodies],
        ("bad_date", valid_body, {"http_date": "soon"}),
    ]
    assert_verdicts(
        spark, lambda df: incidents.validate_incident_responses(df, detail), cases
    )


def test_forecast_response_validation(spark):
    cases = [
        (
            "ok",
            forecast_body(nearestStormDistance=None, temperature="warm", alerts=7),
            {"http_date": None},
        ),
        *[("ok", forecast_body(time), {}) for time in (0, 1.7e9, 253402300799)],
        ("bad_shape", forecast_body(nearestStormDistance=ABSENT), {}),
        ("bad_shape", forecast_body(ABSENT), {}),
        ("bad_shape", forecast_body(root={"latitude": ABSENT}), {}),
        ("bad_shape", forecast_body(root={"currently": None}), {}),
        *[
            ("bad_time", forecast_body(time), {})
            for time in (None, "1700000000", 1.5, -1, 253402300800, True)
        ],
    ]
    assert_verdicts(spark, forecasts.validate_forecast_responses, cases)


def test_splits_successful_and_failed_requests(spark):
    responses_df = responses(
        spark,
        response(1, "{x"),
        response(2, "{}", status=500),
        response(3, "{}", status=None),
    )
    assert [rows(df, "response_id") for df in split_http_errors(responses_df)] == [
        [(1,)],
        [(2,), (3,)],
    ]


def test_quarantine_preserves_rejected_responses_and_is_idempotent(spark, out):
    malformed_response = response(2, "{x")
    validated_df = incidents.validate_incident_responses(
        responses(spark, response(1, incident_body()), malformed_response)
    )
    for _ in range(2):
        assert rows(quarantine_rejected_responses(validated_df, out)) == [
            (1, "north", "ok"),
            (2, "north", "bad_json"),
        ]
    assert rows(response_quarantine(spark, out).read()) == [
        (*malformed_response.values(), "bad_json")
    ]


def test_strict_mode_fails_on_any_rejected_response(spark, out):
    validated_df = incidents.validate_incident_responses(
        responses(spark, response(1, incident_body()), response(2, "{x"))
    )
    assert (
        quarantine_rejected_responses(
            validated_df.filter("response_id = 1"), out, strict=True
        ).count()
        == 1
    )
    with pytest.raises(RejectedResponseError, match="Response 2 .* bad_json"):
        quarantine_rejected_responses(validated_df, out, strict=True)


def test_snapshot_is_flattened_in_payload_order(spark):
    full_incident = incident(
        d='slow, "stop and go"',
        ed="soon",
        c="crash",
        f="Cañon St",
        t="",
        l=1200.0,
        dl=340,
        r=95,
    )
    entries = [
        {"cpoi": [full_incident, incident("b", ic=13, ty=5, l=412.5, dl="6")]},
        incident("lone", ic=1, ty=ABSENT, p=ABSENT),
        {"cpoi": []},
        {"cpoi": [incident(ic=None, ty=0, dl=0)]},
    ]
    responses_df = responses(
        spark, response(1, {"tm": {"@id": "m1", "poi": entries}}, at(7, 42))
    )
    snapshots_df = incidents.parse_valid_snapshots(responses_df)
    clustered_df = incidents.extract_clustered_incidents(snapshots_df)
    assert rows(
        clustered_df,
        "poi_pos",
        "child_pos",
        "incedent_id",
        "category",
        "magnitude",
        "length",
        "delay",
    ) == [
        (0, 0, "a", "Jam", "Major", 1200, 340),
        (0, 1, "b", "Invalid Category", "Invalid Magnitude", None, None),
        (3, 0, "a", "Invalid Category", "Unknown", None, 0),
    ]
    expected_prefix = (
        "m1",
        "a",
        "2024-11-07T14:07:00",
        '{"type":"Point","coordinates":[-74.25,40.5]}',
        "Jam",
        "Major",
    )
    expected_suffix = (
        'slow, "stop and go"',
        "soon",
        "crash",
        "Cañon St",
        "",
        1200,
        340,
        "95",
    )
    assert rows(clustered_df.filter("delay = 340"), *schemas.INCIDENT) == [
        expected_prefix + expected_suffix
    ]
    legacy_df = incidents.extract_clustered_incidents(snapshots_df, legacy=True)
    assert set(rows(legacy_df, "location")) == {
        ("{'type': 'Point', 'coordinates': [-74.25, 40.5]}",)
    }
    unclustered_df = incidents.extract_unclustered_incidents(
        incidents.parse_valid_snapshots(responses_df, incidents.DetailLevel.LONE)
    )
    assert rows(
        unclustered_df, "poi_pos", "incedent_id", "lon", "category", "magnitude"
    ) == [(1, "lone", None, "Accident", "Invalid Magnitude")]


@given(st.lists(st.lists(st.integers(0, 4), max_size=4), min_size=1, max_size=10))
def test_each_cluster_child_produces_one_row(spark, cluster_sizes):
    bodies = [
        {"tm": {"@id": "m", "poi": [{"cpoi": [incident()] * n} for n in sizes]}}
        for sizes in cluster_sizes
    ]
    snapshots_df = incidents.parse_valid_snapshots(
        responses(spark, *[response(i, body, at(i)) for i, body in enumerate(bodies)])
    )
    assert incidents.extract_clustered_incidents(snapshots_df).count() == sum(
        map(sum, cluster_sizes)
    )
    assert rows(
        incidents.build_snapshot_manifest(snapshots_df), "response_id", "n_rows"
    ) == list(enumerate(map(sum, cluster_sizes)))


def test_keeps_latest_valid_response_per_minute_even_if_empty(spark):
    responses_df = responses(
        spark,
        response(9, incident_body(incident()), at(7, 5)),
        response(1, incident_body(incident()), at(7, 42)),
        response(2, incident_body(), at(7, 42)),
        response(3, "{x", at(7, 50)),
    )
    manifest_df = incidents.build_snapshot_manifest(
        incidents.parse_valid_snapshots(responses_df)
    )
    assert rows(manifest_df, "response_id", "n_rows", "replaced") == [(2, 0, 2)]


def test_projects_current_weather_in_default_and_legacy_formats(spark):
    body = forecast_body(
        epoch(7, 42), precipType="rain", precipIntensityError=0.125, windGust="12"
    )
    validated_df = forecasts.validate_forecast_responses(
        responses(spark, response(1, body))
    )
    time_values = (epoch(7, 42), "America/New_York")
    weather_values = ("Clear", 0.0, 6.5, 52.25, 50.5, 7.5, None, 1.0, 0.75)
    assert rows(
        forecasts.project_current_weather(validated_df), *schemas.OBSERVATION
    ) == [
        (
            *time_values,
            '{"type":"Point","coordinates":[40.5,-74.0]}',
            *weather_values,
            "rain",
            0.5,
            0.25,
            0.125,
        )
    ]
    assert rows(
        forecasts.project_current_weather(validated_df, legacy=True),
        *schemas.OBSERVATION,
    ) == [
        (
            *time_values,
            '{"coordinates": [40.5, -74.0], "type": "Point"}',
            *weather_values,
            None,
            0.5,
            0.25,
            None,
        )
    ]


def test_alerts_accept_array_or_object_and_are_validated_individually(spark):
    mixed_alerts = [
        alert(latitude=1, longitude=2),
        None,
        alert(uri=ABSENT),
        alert(expires="soon"),
        alert(latitude=1),
    ]
    payloads = [ABSENT, None, [], alert(), "see bulletin", mixed_alerts]
    responses_df = responses(
        spark,
        *[
            response(i, forecast_body(alerts=alerts))
            for i, alerts in enumerate(payloads)
        ],
    )
    validated_df = forecasts.validate_forecast_responses(responses_df)
    assert rows(
        forecasts.validate_alerts(validated_df), "response_id", "position", "verdict"
    ) == [
        (3, 0, "ok"),
        (4, 0, "bad_shape"),
        *[
            (5, i, verdict)
            for i, verdict in enumerate(
                ["ok", "bad_shape", "bad_shape", "bad_time", "ok"]
            )
        ],
    ]
    routed = forecasts.route_weather(validated_df)
    assert routed["current"].count() == len(payloads)
    assert rows(routed["alerts"], "lat", "lon", "expires") == [
        (1.0, 2.0, at(90)),
        *[(40.5, -74.0, at(90))] * 2,
    ]


def test_ignores_unknown_keys_and_nulls_fractional_values_in_integer_fields(spark):
    delays = {
        "9007199254740993.5": None,
        "1.00000000000000001": None,
        "9007199254740993.0": 2**53 + 1,
        "12e1": 120,
    }
    body = json.dumps(
        incident_body(*[incident(dl=f"<{delay}>") for delay in delays]) | {"_seal": "x"}
    )
    snapshots_df = incidents.parse_valid_snapshots(
        responses(spark, response(1, body.replace('"<', "").replace('>"', "")))
    )
    assert rows(
        incidents.extract_clustered_incidents(snapshots_df), "child_pos", "delay"
    ) == list(enumerate(delays.values()))
