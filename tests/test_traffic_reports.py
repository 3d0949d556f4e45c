"""Test incident reports against hand-computed rows. Each case covers a tie, a null and a boundary value."""

from datetime import date

from tests.support.builders import at, incident, incident_body, response, sighting

TODAY = date(2024, 11, 7)
TOMORROW = date(2024, 11, 8)
MIDNIGHT_OFFSET_MINUTES = 600


def test_incident_lifetimes(report):
    history = [
        sighting(
            "a",
            at(0),
            2.0,
            1.0,
            region="south",
            category="Accident",
            road=None,
            delay=5,
        ),
        sighting("a", at(0), 180.0, -90.0, magnitude="Major", road="R2"),
        sighting("a", at(61, 59), road="R1", delay=7, length=3),
        sighting("a", at(61, 59), road="R1", delay=7, length=3),
        sighting("b", at(5), 180.5, 0.0),
        sighting(None),
    ]
    assert report("incident_lifetimes", incident_history=history) == [
        (
            "a",
            at(0),
            at(61, 59),
            66,
            2,
            2,
            7,
            3,
            "north",
            "Accident",
            "Major",
            "R2",
            180.0,
            -90.0,
        ),
        (
            "b",
            at(5),
            at(5),
            5,
            1,
            1,
            None,
            None,
            "north",
            "Jam",
            "Minor",
            None,
            None,
            None,
        ),
    ]


def test_incident_episodes(report):
    samples = [(at(0), 3), (at(0), 9), (at(15), None), (at(30, 1), None)]
    history = [
        *[sighting("a", ts, delay=delay) for ts, delay in samples],
        sighting("a", at(20), region="south"),
    ]
    assert report(
        "incident_episodes", incident_history=[*history, sighting(None, at(20))]
    ) == [
        ("north", "a", 1, at(0), at(15), 2, 9),
        ("north", "a", 2, at(30, 1), at(30, 1), 1, None),
        ("south", "a", 1, at(20), at(20), 1, None),
    ]


def test_snapshot_changes(report):
    raw_responses = [
        response(
            1,
            incident_body(
                incident("a", dl=5), incident("a", dl=9), incident("b"), incident(None)
            ),
            at(0),
        ),
        response(2, incident_body(incident("loses")), at(5)),
        response(3, incident_body(incident("a"), incident("b", d="reworded")), at(5)),
        response(4, "{cut", at(10)),
        response(5, incident_body(), at(500, 59)),
    ]
    defaults = ("Jam", "Major")
    nulls = (None, None, None)
    assert report("incident_snapshot_changes", incident_responses=raw_responses) == [
        ("north", at(0), "a", "opened", *defaults, 5, *nulls),
        ("north", at(0), "b", "opened", *defaults, None, *nulls),
        ("north", at(5), "a", "changed", *defaults, None, *defaults, 5),
        ("north", at(500), "a", "cleared", *nulls, *defaults, None),
        ("north", at(500), "b", "cleared", *nulls, *defaults, None),
    ]


def test_incident_versions(report):
    samples = [
        (0, {}),
        (500, {}),
        (505, {"delay": 4, "category": "Fog"}),
        (505, {}),
        (510, {}),
    ]
    history = [sighting("a", at(minute), **overrides) for minute, overrides in samples]
    assert report("incident_versions", incident_history=history) == [
        ("north", "a", 1, at(0), at(505), at(500), 2, "Jam", "Minor", None, None),
        ("north", "a", 2, at(505), at(510), at(505), 1, "Jam", "Minor", None, 4),
        ("north", "a", 3, at(510), None, at(510), 1, "Jam", "Minor", None, None),
    ]


def test_clearance_times(report):
    durations = {"a": 0, "b": 55, "c": 55, "d": 56, "e": 84, "f": 84, "open": 85}
    history = [
        sighting(incident_id, at(minute))
        for incident_id, end in durations.items()
        for minute in (0, end)
    ]
    history += [sighting(None, at(100)), sighting("fog", at(100), category="Fog")]
    assert report("clearance_times", incident_history=history) == [
        ("Fog", "Minor", 0, 1, None, None, None, None),
        ("Jam", "Minor", 6, 1, (5 + 60 + 60 + 61 + 89 + 89) / 6, 60, 89, 0.5),
    ]


def test_estimated_end_accuracy(report):
    history = [
        sighting("a", at(0), estimated_end="2024-02-30T14:00:00Z"),
        sighting("a", at(5), estimated_end="2024-11-07T14:20:00Z"),
        sighting("a", at(5), estimated_end="2024-11-07T15:10:30+01:00"),
        sighting("a", at(30), estimated_end="2024-11-07T14:00:00Z"),
        sighting("punctual", at(10), estimated_end="2024-11-07T14:10:00"),
        sighting("early", at(10), estimated_end="2024-11-07T09:16:00-05:00"),
        sighting("none", at(44, 59), category="Fog"),
        sighting("open", at(45), estimated_end="2024-11-07T14:00:00Z"),
        sighting(None, at(60)),
    ]
    assert report("estimated_end_accuracy", incident_history=history) == [
        ("Fog", 1, 0, None, None, None),
        ("Jam", 3, 3, (19.5 - 6) / 3, (19.5 + 6) / 3, 1 / 3),
    ]


def test_magnitude_transitions(report):
    samples = [
        (0, "Minor"),
        (15, "Undefined"),
        (15, "Major"),
        (20, "Major"),
        (25, "Minor"),
        (41, "Minor"),
    ]
    samples += [(45, "Unknown"), (45, "Undefined")]
    history = [
        sighting(incident_id, at(minute), magnitude=label)
        for minute, label in samples
        for incident_id in ("a", None)
    ]
    assert report("magnitude_transitions", incident_history=history) == [
        ("Major", "Major", 1, 0.5, "same"),
        ("Major", "Minor", 1, 0.5, "down"),
        ("Minor", "Major", 1, 0.5, "up"),
        ("Minor", "Undefined", 1, 0.5, "unranked"),
    ]


def test_daily_rollup(report):
    history = [
        sighting("a", at(MIDNIGHT_OFFSET_MINUTES - 1), delay=10),
        sighting("a", at(MIDNIGHT_OFFSET_MINUTES - 1), category="Fog", delay=2),
        sighting("a", at(0), region="south", delay=20),
        sighting("a", at(MIDNIGHT_OFFSET_MINUTES)),
        sighting(None, delay=99),
    ]
    assert report("incident_daily_rollup", incident_history=history) == [
        (0, None, None, None, 3, 1, 15.0, 20),
        (1, TODAY, None, None, 2, 1, 15.0, 20),
        (1, TOMORROW, None, None, 1, 1, None, None),
        (2, TODAY, "north", None, 1, 1, 10.0, 10),
        (2, TODAY, "south", None, 1, 1, 20.0, 20),
        (2, TOMORROW, "north", None, 1, 1, None, None),
        (3, TODAY, "north", "Fog", 1, 1, 10.0, 10),
        (3, TODAY, "south", "Jam", 1, 1, 20.0, 20),
        (3, TOMORROW, "north", "Jam", 1, 1, None, None),
    ]


def test_worst_roads(report):
    history = [sighting(f"tied {n}", road=f"r{n:02}", delay=1) for n in range(20)]
    history += [
        sighting("a", at(minute), road="z", delay=delay)
        for minute, delay in [(0, 5), (5, 50), (MIDNIGHT_OFFSET_MINUTES, 7)]
    ]
    south_delays = [("b", 30), ("c", 0), (None, 9)]
    history += [
        sighting(incident_id, region="south", road="z", delay=delay)
        for incident_id, delay in south_delays
    ]
    assert report(
        "worst_roads_daily", incident_history=[*history, sighting("no road", delay=9)]
    ) == [
        (TODAY, 1, "z", 80, 2, 0.8),
        *[(TODAY, n + 2, f"r{n:02}", 1, 1, 0.01) for n in range(19)],
        (TOMORROW, 1, "z", 7, 1, 1.0),
    ]


def test_region_delay_trend(report):
    start = MIDNIGHT_OFFSET_MINUTES - 10
    samples = [
        ("a", 0, 4, 1),
        ("a", 0, 10, None),
        ("b", 0, 20, 2),
        ("a", 15, None, None),
    ]
    samples += [("a", 31, 3, 0), ("a", 60, 6, 0)]
    history = [
        sighting(incident_id, at(start + offset), delay=delay, length=length)
        for incident_id, offset, delay, length in samples
    ]
    assert report(
        "region_delay_trend",
        incident_history=[*history, sighting(None, at(start + 50), delay=9)],
    ) == [
        ("north", at(start), 2, 30, 3, 1, 30.0, None),
        ("north", at(start + 15), 1, 0, 0, 2, 15.0, -30),
        ("north", at(start + 31), 1, 3, 0, 3, 11.0, None),
        ("north", at(start + 60), 1, 6, 0, 3, 3.0, None),
    ]


def test_weekly_profile(report):
    history = [
        sighting(category, at(59), category=category)
        for category in ("Jam", "Lane Closed", "Ice", "Road Works")
    ]
    history += [
        sighting("tie", at(0), category=category) for category in ("Jam", "Accident")
    ] + [sighting("tie", at(60))]
    history += [
        sighting("sunday", at(MIDNIGHT_OFFSET_MINUTES - 1, days=3)),
        sighting("tie", at(MIDNIGHT_OFFSET_MINUTES, days=3), region="south"),
    ]
    assert report(
        "incident_weekly_profile", incident_history=[*history, sighting(None)]
    ) == [
        ("north", 4, 14, 5, 1, 1, 1, 1, 1, 5 / 6),
        ("north", 7, 23, 1, 0, 1, 0, 0, 0, 1 / 6),
        ("south", 1, 0, 1, 0, 1, 0, 0, 0, 1.0),
    ]


def test_recurring_bottlenecks(report):
    def make_jam(incident_id, hour, day, endpoints="xy", **overrides):
        ts = at(60 * (hour - 14), days=day)
        return sighting(
            incident_id,
            ts,
            road="R",
            from_street=endpoints[0],
            to_street=endpoints[1],
            **overrides,
        )

    history = [
        make_jam("a", 23, 0),
        make_jam("a", 0, 1),
        make_jam("b", 23, 3, region="south"),
        make_jam("c", 7, 3),
        make_jam("d", 7, 3),
    ]
    history += [
        make_jam(None, 7, 2),
        make_jam("fog", 7, 2, category="Fog"),
        make_jam("e", 7, 1, "yx"),
        make_jam("e", 7, 2, "yx", delay=5),
    ]
    assert report("recurring_bottlenecks", incident_history=history) == [
        ("R", "x", "y", 3, 2, 4, 7, None)
    ]


def test_unusual_hours(report):
    counts_by_region = {
        "just above": [9, 2, 2, 2, 0, 0, 0, 7],
        "exactly thrice": [2, 2, 2, 2, 0, 0, 0, 6],
        "five after quiet": [0, 0, 0, 0, 0, 0, 8, 5],
        "four after quiet": [0, 0, 0, 0, 0, 0, 0, 4],
    }
    history = [
        sighting(incident_id, at(59, days=day), region=region)
        for region, daily_counts in counts_by_region.items()
        for day, count in enumerate(daily_counts)
        for incident_id in [None, *map(str, range(count))] * 2
    ]
    assert report("unusual_incident_hours", incident_history=history) == [
        ("five after quiet", at(days=7), 5, 0, 8),
        ("just above", at(days=7), 7, 2, 9),
    ]
