"""Test feed monitoring reports against hand-computed rows. The malformed payloads are synthetic test data."""

from tests.support.builders import (
    at,
    csv_file,
    csv_text,
    epoch,
    forecast_body,
    incident,
    incident_body,
    response,
    sighting,
)

VALID_BODY = incident_body()


def ticks(feed, *minutes):
    return [{"feed": feed, "tick_at": at(minute)} for minute in minutes]


def test_hourly_feed_health(report):
    responses = [
        response(1, VALID_BODY, at(0), status=399),
        response(2, VALID_BODY, at(0), status=400),
        response(3, VALID_BODY, at(59, 59), "North", status=None),
        response(4, None, at(30), "North"),
        response(5, VALID_BODY, at(60), "North", http_date=None),
    ]
    forecasts = [response(1, forecast_body())]
    assert report(
        "feed_health_hourly", incident_responses=responses, forecast_responses=forecasts
    ) == [
        ("incidents", at(0), 4, 1, 2, 1, 0.25, 2, 1),
        ("incidents", at(60), 1, 0, 0, 1, 0.0, 1, 1),
        ("weather", at(0), 1, 1, 0, 0, 1.0, 1, 0),
    ]


def test_retry_yield_counts_truncated_body_and_missing_date_as_failures(report):
    responses = [
        response(1, '{"tm": ', at(0, 10), "cut"),
        response(2, VALID_BODY, at(0, 10), "cut"),
        response(3, VALID_BODY, at(0, 50), "cut"),
        response(4, VALID_BODY, at(0), "undated", http_date=None),
        response(5, VALID_BODY, at(5), "undated"),
    ]
    forecasts = [response(1, "null", at(0, 4), http_date=None)]
    schedule = ticks("incidents", 0) + ticks("weather", 0)
    assert report(
        "retry_yield",
        poll_ticks=schedule,
        incident_responses=responses,
        forecast_responses=forecasts,
    ) == [
        ("incidents", 1, 2, 0, 0.0, None),
        ("incidents", 2, 1, 1, 1.0, 10.0),
        ("weather", 1, 1, 1, 1.0, 4.0),
    ]


def test_poll_gaps(report):
    responses = [
        response(1, VALID_BODY, at(5)),
        response(2, VALID_BODY, at(9, 59)),
        response(3, None, at(10)),
    ]
    responses += [
        response(4, VALID_BODY, at(20)),
        response(5, VALID_BODY, at(0), "unlisted"),
    ]
    assert report(
        "poll_gaps",
        poll_regions=[{"region": "north", "bounding_box": "any"}, {"region": "no box"}],
        cities=[{"city_name": "New Ash", "lon": lon, "lat": 1.0} for lon in (1.0, 2.0)],
        poll_ticks=ticks("incidents", 0, 5, 10, 15, 20) + ticks("weather", 0, 180),
        incident_responses=responses,
    ) == [
        ("incidents", "north", at(0), at(0), 1),
        ("incidents", "north", at(10), at(15), 2),
        ("weather", "New_Ash", at(0), at(180), 2),
    ]


def test_feed_freshness(report):
    http_date = response(0, None, at(0, 7))["http_date"]
    responses = [
        response(n, VALID_BODY, at(5, second), http_date=http_date)
        for n, second in enumerate([7.9, 8, 8])
    ]
    responses.append(response(9, None, at(10, 0.9), "broken"))
    forecasts = [response(1, forecast_body(epoch(1)))]
    assert report(
        "feed_freshness", incident_responses=responses, forecast_responses=forecasts
    ) == [
        ("incidents", "broken", None, None, None, 0),
        ("incidents", "north", at(0, 7), 593, 301, 2),
        ("weather", "north", at(1), -60, -60, 0),
    ]


def test_frozen_snapshot_runs(report):
    models = ["a", "a", "a", None, None, None, "a", "a", "b"]
    responses = [
        response(n + 1, incident_body(model=model), at(100 * n))
        for n, model in enumerate(models)
    ]
    responses += [
        response(0, incident_body(model="loses"), at(100)),
        response(20, "{cut", at(150)),
    ]
    assert report("frozen_snapshot_runs", incident_responses=responses) == [
        ("north", at(0), at(200), "a", 3)
    ]


def test_incident_code_audit(report):
    children = [
        incident(ic=12, ty=4),
        incident(ic=12.0, ty="4"),
        incident(ic=13, ty=None),
    ]
    responses = [
        response(1, incident_body(*children)),
        response(2, incident_body(incident(ic=12, ty=3.5))),
    ]
    assert report("incident_code_audit", incident_responses=responses) == [
        ("ic", 12, "Detour", 3, 2),
        ("ic", 13, "Invalid Category", 1, 1),
        ("ty", None, "Invalid Magnitude", 3, 2),
        ("ty", 4, "Undefined", 1, 1),
    ]


def test_payload_field_profile(report):
    children = [{"id": "a", "Id": None}, {"id": "a"}, {}, {"id": [1]}, 7]
    entries = [{"cpoi": children}, {"cpoi": {"id": 1}}, {"id": "lone"}]
    responses = [
        response(1, {"tm": {"poi": entries}}, status=399),
        response(2, {"tm": {"poi": entries}}, status=400),
    ]
    forecasts = [
        response(1, r'{"currently": {"a": true}}'),
        response(2, {"currently": 1.5}),
        response(3, "[]"),
    ]
    assert report(
        "payload_field_profile",
        incident_responses=responses,
        forecast_responses=forecasts,
    ) == [
        ("currently", "a", "boolean", 1, 1.0),
        ("forecast", "currently", "number", 1, 0.5),
        ("forecast", "currently", "object", 1, 0.5),
        ("incident", "Id", "null", 1, 0.25),
        ("incident", "id", "array", 1, 0.25),
        ("incident", "id", "string", 2, 0.5),
    ]


def test_forecast_location_mismatch(report):
    cities = [
        {"city_name": name, "lat": 0.0, "lon": lon}
        for name, lon in [("A b", 5.0), ("A_b", 5.0), ("A b", 9.0)]
    ]
    locations = [
        ("A_b", 0.099, 9.0),
        ("A_b", 0.1, 5.0),
        ("A_b", 5.0, 0.0),
        ("A_b", "0", 5.0),
        ("C", None, 181.0),
    ]
    responses = [
        response(n, forecast_body(root={"latitude": lat, "longitude": lon}), key=city)
        for n, (city, lat, lon) in enumerate(locations)
    ]
    cities.append({"city_name": "C", "lat": 0.0, "lon": 181.0})
    assert report(
        "forecast_location_mismatch", forecast_responses=responses, cities=cities
    ) == [
        (1, "A_b", 0.1, 5.0, "elsewhere"),
        (2, "A_b", 5.0, 0.0, "swapped"),
        (3, "A_b", None, 5.0, "no_point"),
        (4, "C", None, 181.0, "unknown_city"),
    ]


def test_warehouse_reconciliation(report):
    files = [
        csv_file(minute, csv_text(*[{}] * count), minute)
        for minute, count in enumerate([0, 2, 2, 2, 0])
    ]
    files += [
        csv_file(
            5,
            csv_text({}),
            object_key="traffic/incident_details/2024-02-30T14:00:00.csv.gz",
        )
    ]
    files += [files[1] | {"file_id": -1}, csv_file(6, "no header\r\n1,2", 6)]
    history = [
        sighting(incident_id, at(minute))
        for incident_id, minute in [(None, 1), (None, 1), ("a", 3), ("a", 4)]
    ]
    history += [sighting("a", at(2), region="North"), sighting("a", at(2, 1))]
    assert report(
        "warehouse_reconciliation", incident_csv_files=files, incident_history=history
    ) == [
        (0, "north", at(0), 0, 0, "equal"),
        (1, "north", at(1), 2, 2, "equal"),
        (2, "north", at(2), 2, 0, "missing"),
        (3, "north", at(3), 2, 1, "short"),
        (4, "north", at(4), 0, 1, "surplus"),
        (5, "north", None, 1, 0, "bad_key"),
    ]
