"""Test weather and geospatial reports against hand-computed rows, covering ties, nulls and boundary values."""

import math
from datetime import date

from tests.support.builders import alert, at, epoch, forecast_body, response, sighting

ELM = [{"city_name": "Elm", "lon": -74.25, "lat": 40.5}]
MIDNIGHT_OFFSET_MINUTES = 600


def make_observation(minute, second=0, city="Elm", **overrides):
    return {"city": city, "ts": epoch(minute, second), "location": "{}", **overrides}


def make_alert(start, end, title="Flood", city="Elm", **overrides):
    return {
        "city": city,
        "ts": epoch(start),
        "expires": at(end),
        "location": "{}",
        "title": title,
        **overrides,
    }


def test_value_audit(report):
    temps = [-130.0, 140.0, 140.0, 140.5, math.nan, -math.inf, None]
    archive = [
        make_observation(minute, temp=temp, visibility=10.1)
        for minute, temp in enumerate(temps)
    ]
    stats_by_measure = {
        measure: stats
        for _, measure, *stats in report("weather_value_audit", weather_archive=archive)
    }
    assert (stats_by_measure.pop("temp"), stats_by_measure.pop("visibility")) == (
        [1, 3, 3, -130.0, 140.0],
        [0, 7, 0, None, None],
    )
    assert list(stats_by_measure.values()) == [[7, 0, 0, None, None]] * 6


def test_daily_weather_by_local_date(report):
    local_midnight = MIDNIGHT_OFFSET_MINUTES + 300
    timezone = "America/New_York"
    archive = [
        make_observation(
            0,
            timezone=timezone,
            temp=140.0,
            summary="Rain",
            precip_intensity=0.0,
            wind_gust=260.0,
        ),
        make_observation(1, timezone="Nowhere/Land", temp=-999.0, wind_gust=261.0),
        make_observation(
            local_midnight,
            -1,
            timezone=timezone,
            temp=40.0,
            summary="Fog",
            precip_intensity=0.1,
        ),
        make_observation(local_midnight, timezone=timezone),
        make_observation(MIDNIGHT_OFFSET_MINUTES),
    ]
    assert report("weather_daily_local", weather_archive=archive) == [
        ("Elm", date(2024, 11, 7), 3, 40.0, 140.0, 90.0, 260.0, 1, "Fog"),
        ("Elm", date(2024, 11, 8), 2, None, None, None, None, 0, None),
    ]


def test_hourly_grid(report):
    archive = [
        make_observation(0, temp=1.0, wind_speed=5.0),
        make_observation(59, 59, temp=-999.0),
        make_observation(300, temp=3.0),
    ]
    source_reading = (epoch(59, 59), -999.0, None, None, None)
    assert report("weather_hourly_grid", weather_archive=archive) == [
        ("Elm", at(0), "observed", *source_reading),
        *[("Elm", at(minute), "carried", *source_reading) for minute in (60, 120, 180)],
        ("Elm", at(240), "missing", *[None] * 5),
        ("Elm", at(300), "observed", epoch(300), 3.0, None, None, None),
    ]


def test_precipitation_spells(report):
    readings = [
        (0, 0.5, None),
        (60, None, "snow"),
        (90, math.nan, None),
        (120, 0.5, "Snow"),
        (241, 0.1, "sleet"),
    ]
    readings += [(250, 0.0, None), (260, 0.2, None)]
    archive = [
        make_observation(minute, precip_intensity=intensity, precip_type=precip_type)
        for minute, intensity, precip_type in readings
    ]
    assert report("precipitation_spells", weather_archive=archive) == [
        ("Elm", epoch(0), epoch(120), 2, 0.5, epoch(0), False),
        ("Elm", epoch(241), epoch(241), 1, 0.1, epoch(241), True),
        ("Elm", epoch(260), epoch(260), 1, 0.2, epoch(260), False),
    ]


def test_alert_periods(report):
    alerts = [
        make_alert(0, 60),
        make_alert(0, 60, description="reworded"),
        make_alert(0, 30, None),
        make_alert(60, 2000, "Wind"),
    ]
    assert report(
        "alert_periods",
        alert_archive=[*alerts, make_alert(2000, 2000), make_alert(2001, 2002, None)],
    ) == [
        ("Elm", at(0), at(2000), 3, 2, 2),
        ("Elm", at(2001), at(2002), 1, 0, 1),
    ]


def test_city_catalog(report):
    city_rows = [
        ("A b", 180.0, 90.0),
        ("A b", 180.0, 90.0),
        ("A_b", 1.0, 1.0),
        ("a b ", 1.0, 1.0),
        ("a b ", 1.0, 90.5),
    ]
    city_rows += [
        (None, None, None),
        (None, None, None),
        ("", 1.0, 1.0),
        ("C", None, 1.0),
    ]
    assert report(
        "city_catalog",
        cities=[dict(zip(ELM[0], row, strict=True)) for row in city_rows],
    ) == [
        (None, None, None, None, 2, "no_name"),
        ("", 1.0, 1.0, "", 1, "no_name"),
        ("A b", 180.0, 90.0, "A_b", 2, "shared_slug"),
        ("A_b", 1.0, 1.0, "A_b", 1, "shared_slug"),
        ("C", None, 1.0, "C", 1, "bad_point"),
        ("a b ", 1.0, 1.0, "a_b_", 1, "ok"),
        ("a b ", 1.0, 90.5, "a_b_", 1, "bad_point"),
    ]


def test_routing(report):
    raw_responses = [
        response(1, forecast_body(epoch(0, 59), [alert(), alert(), alert(time=None)])),
        response(2, forecast_body(epoch(0), "see bulletin")),
        response(3, forecast_body(epoch(1)), at(-5)),
        response(4, forecast_body(None, alert()), at(5)),
    ]
    expected = [
        ("alerts", "00", 1, 2, 0),
        ("current", "00", 2, 1, 1),
        ("current", "01", 3, 1, 0),
    ]
    assert report("weather_routing_job", forecast_responses=raw_responses) == [
        (
            "north",
            kind,
            f"2024-11-07T14:{m}:00",
            f"traffic/weather/north/{kind}/2024-11-07T14:{m}:00.json.gz",
            *counts,
        )
        for kind, m, *counts in expected
    ]


def test_grid_density(report):
    history = [
        sighting("a", at(0), -0.125, 0.0, category="Accident", delay=4),
        sighting("a", at(0), -0.125, 0.0),
        sighting("a", at(10), 50.0, 50.0, delay=6),
        sighting("b", at(0), -0.13, 0.124),
        sighting("nowhere", at(0), None, 0.0),
    ]
    assert report("incident_grid_density", incident_history=history) == [
        (1, -1, 0, 2, 1, 20, 6),
        (8, -2, 0, 1, 0, 5, None),
        (8, -1, 0, 1, 1, 15, 6),
        (64, -9, 7, 1, 0, 5, None),
        (64, -8, 0, 1, 1, 15, 6),
    ]


def test_bounding_box_coverage(report):
    boxes = {
        "north": "-1,0,1,2.5",
        "point": "1,2.5,1,2.5",
        "far": "50,50,60,60",
        "reversed": "1,0,-1,2",
        "none": None,
    }
    history = [
        sighting("corner", at(0), 2.5, 1.0),
        sighting("corner", at(5), 2.5, 1.0),
        sighting("missed", at(0), 0.0, -1.0, region="unlisted"),
        sighting("outside", at(0), 2.51, 1.0),
        sighting("nowhere", at(0), None, None),
        sighting(None, at(0), 1.0, 0.0),
    ]
    regions = [
        {"region": name, "bounding_box": box}
        for name, box in (boxes | {"spaced": "-1, 0,1,2"}).items()
    ]
    assert report(
        "region_box_coverage", poll_regions=regions, incident_history=history
    ) == [("far", 0, 0, 0, 0), ("north", 2, 3, 1, 2), ("point", 1, 0, 1, 0)]


def test_closure_corridors(report):
    def make_closure(
        incident_id, minute, start, end, category="Road Works", **overrides
    ):
        return sighting(
            incident_id,
            at(minute),
            road="R",
            from_street=start,
            to_street=end,
            category=category,
            **overrides,
        )

    history = [
        make_closure("a", 0, "c", "b"),
        make_closure("a", 0, "c", "b"),
        make_closure("b", MIDNIGHT_OFFSET_MINUTES - 1, "d", "c", region="south"),
    ]
    history += [
        make_closure("c", 5, "z", "z", "Lane Closed"),
        make_closure("b", MIDNIGHT_OFFSET_MINUTES, "d", "z", "Road Closed"),
    ]
    history += [
        make_closure("jam", 0, "d", "z", "Jam"),
        make_closure(None, 0, "d", "z"),
        make_closure("open end", 0, "d", None),
    ]
    assert report("closure_corridors", incident_history=history) == [
        (date(2024, 11, 7), "R", "b", 3, 2, at(0), at(MIDNIGHT_OFFSET_MINUTES - 1)),
        (date(2024, 11, 7), "R", "z", 1, 1, at(5), at(5)),
        (
            date(2024, 11, 8),
            "R",
            "d",
            2,
            1,
            at(MIDNIGHT_OFFSET_MINUTES),
            at(MIDNIGHT_OFFSET_MINUTES),
        ),
    ]


def test_onset_weather(report):
    onsets = {
        "at once": at(0),
        "before": at(-31),
        "just in time": at(120),
        "stale": at(120, 1),
    }
    history = [
        *map(sighting, onsets, onsets.values()),
        sighting("far", at(0), -74.25, 40.73),
    ]
    archive = [
        make_observation(-30, temp=1.0, summary="Fog"),
        make_observation(0, temp=-999.0),
        make_observation(110, city="Oak", temp=3.0),
    ]
    colocated_cities = [*ELM, ELM[0] | {"city_name": "Oak"}]
    matched_reading = (epoch(0), None, -999.0, *[None] * 4)
    nulls = [None] * 7
    assert report(
        "incident_onset_weather",
        incident_history=history,
        cities=colocated_cities,
        weather_archive=archive,
    ) == [
        ("at once", at(0), "Jam", "Elm", *matched_reading),
        ("before", at(-31), "Jam", "Elm", *nulls),
        ("far", at(0), "Jam", None, *nulls),
        ("just in time", at(120), "Jam", "Elm", *matched_reading),
        ("stale", at(120, 1), "Jam", "Elm", *nulls),
    ]


def test_rate_by_weather(report):
    fair_weather = {
        "temp": 32.5,
        "precip_intensity": 0.0,
        "visibility": 2.0,
        "wind_speed": 19.9,
    }
    hourly_overrides = [
        {},
        {"temp": 32.0},
        {"temp": 32.0, "precip_intensity": 0.5},
        {"precip_intensity": 0.1},
    ]
    hourly_overrides += [
        {"precip_intensity": 0.09},
        {"visibility": 1.9, "wind_speed": 20.0},
        {"wind_speed": 20.0},
    ]
    hourly_overrides += [{"temp": None}]
    archive = [
        make_observation(0),
        *[
            make_observation(60 * hour + 1, **fair_weather | overrides)
            for hour, overrides in enumerate(hourly_overrides)
        ],
    ]
    history = [
        sighting("a", at(119, 59)),
        sighting("b", at(120), category="Accident"),
        sighting("c", at(179)),
    ]
    history.append(sighting("no weather", at(-1)))
    assert report(
        "incident_rate_by_weather",
        weather_archive=archive,
        incident_history=history,
        cities=ELM,
    ) == [
        ("fair", 2, 1, 0, 0.5, 1.0),
        ("fog", 1, 0, 0, 0.0, 0.0),
        ("freezing", 1, 2, 1, 2.0, 4.0),
        *[
            (condition, 1, 0, 0, 0.0, 0.0)
            for condition in ("heavy_rain", "light_rain", "unknown", "wind")
        ],
    ]


def test_incidents_during_alerts(report):
    minutes_by_incident = {
        "at start": [0],
        "at expiry": [60],
        "until start": [-5, 0],
        "over": [-5, -1],
        "day before": [-1440],
    }
    history = [
        sighting(incident_id, at(minute), delay=len(incident_id))
        for incident_id, minutes in minutes_by_incident.items()
        for minute in minutes
    ]
    alerts = [
        make_alert(0, 60),
        make_alert(0, 60, "Wind"),
        make_alert(0, 0),
        make_alert(0, 60, city="Oak"),
    ]
    assert report(
        "incidents_during_alerts",
        alert_archive=alerts,
        incident_history=history,
        cities=ELM,
    ) == [
        ("Elm", epoch(0), at(60), 1, 1, 1, len("at start")),
        ("Oak", epoch(0), at(60), 0, 0, 0, None),
    ]
