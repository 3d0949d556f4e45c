"""Generate small random tables from a few edge-case values, so ties, duplicates and boundary conditions are common.

All data here is synthetic, including the corrupted payloads and the access keys.
"""

import json
import math
import random
from datetime import timedelta

from milepost import schemas
from tests.support.builders import (
    ABSENT,
    alert,
    at,
    csv_file,
    csv_text,
    epoch,
    forecast_body,
    incident,
    response,
    sighting,
)

# Minutes from the start of the test clock to midnight.
MIDNIGHT_OFFSET_MINUTES = 600

_REGIONS = ["north", "north", "North", "sü/d ", "ring"]
_SLUGS = ["New_Ash", "New_Ash", "Date_Line", "Pole", "Twin", "Nowhere"]
_TEXTS = [
    "plain",
    "",
    " outer ",
    'a, "b"',
    "x\r\ny",
    "x\ny",
    "x\ry",
    "back\\slash",
    "null",
    "ñ😀",
    "～",
    "#",
    None,
]
_COORDINATES = [
    (-74.25, 40.5),
    (-74.25, 40.5),
    (179.99, -16.5),
    (-179.99, -16.5),
    (12.0, 89.99),
    (0.0, 0.0),
]
_CATEGORIES = [
    "Jam",
    "Jam",
    "Accident",
    "Accident",
    "Road Works",
    "Lane Closed",
    "Fog",
    "Invalid Category",
]
_MAGNITUDES = ["Minor", "Moderate", "Major", "Unknown", "Undefined"]
_READINGS = [
    0.0,
    0.0,
    0.05,
    0.1,
    1.0,
    2.0,
    10.0,
    20.0,
    32.0,
    140.0,
    261.0,
    -999.0,
    math.nan,
    math.inf,
    None,
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "cities": _make_cities(),
        "poll_regions": _make_regions(),
        "poll_ticks": [
            *[
                {"feed": "incidents", "tick_at": at(MIDNIGHT_OFFSET_MINUTES + m)}
                for m in (-20, -15, -13, -10, -5, -5, 0, 15, 20, 90)
            ],
            *[
                {"feed": "weather", "tick_at": at(MIDNIGHT_OFFSET_MINUTES + m)}
                for m in (-180, -120, -90, -60, 0, 0, 300)
            ],
        ],
        "incident_responses": [
            _make_incident_response(rng, i) for i in rng.sample(range(1000), 260)
        ],
        "forecast_responses": [
            _make_forecast_response(rng, i) for i in rng.sample(range(1000), 220)
        ],
        "incident_csv_files": [_make_csv_file(rng, i) for i in range(90)],
        "incident_history": _make_incident_history(rng),
        "weather_archive": _make_observations(rng),
        "alert_archive": [_make_stored_alert(rng) for _ in range(160)],
        "location_documents": [
            {"document_id": 1, "payload": '{"10": 1, "2": {"b": 1, "a": null}}'}
        ],
    }


def _make_cities() -> list[dict]:
    rows = [
        ("New Ash", -74.2, 40.5),
        ("New Ash", -74.2, 40.5),
        ("New_Ash", -74.0, 40.45),
        ("Twin", -74.2, 40.5),
        ("Date Line", -180.0, -16.45),
        ("Pole", -168.0, 89.95),
        ("", 0.0, 0.0),
        (None, 0.0, 0.0),
        ("Off Map", 181.0, 0.0),
        ("No Number", math.nan, 0.0),
        ("Twin", None, 40.5),
    ]
    return [dict(zip(schemas.CITY, row, strict=True)) for row in rows]


def _make_regions() -> list[dict]:
    bounding_boxes = {
        "north": "40.5,-74.25,41,-74",
        "North": "40.5,-74.25,41,-74",
        "sü/d ": "-95,-200,95.5,200",
        "ring": "0,0,0,0",
        "strip": "-16.5,-180,-16.49,180",
        "reversed": "41,-74,40,-75",
        "spaced": "40, -75, 41, -74",
        "trailing": "40,-75,41,-74\n",
        "blank": "",
        "undrawn": None,
    }
    return [
        {"region": region, "bounding_box": bbox}
        for region, bbox in bounding_boxes.items()
    ]


def _random_coordinates(rng: random.Random) -> tuple[float, float]:
    lon, lat = rng.choice(_COORDINATES)
    return round(lon + 0.008 * rng.randint(-3, 3), 3), round(
        lat + 0.008 * rng.randint(-2, 2), 3
    )


def _maybe_inject_fault(rng: random.Random, response_row: dict) -> dict:
    faults = [
        {"status": 400},
        {"status": None},
        {
            "status": 503,
            "error": "503 for https://x/forecast/FAKE1/1,2?key=FAKE2&key=\tkey=FAKE3",
        },
        {"error": ""},
        {"status": 399},
        {"body": None},
        {"body": response_row["body"] + "]"},
        {"body": response_row["body"][:-1]},
        {"body": " null "},
        {"body": f"[{response_row['body']}]"},
        {"http_date": None},
        {"http_date": "Sun, 31 Nov 2024 00:00:00 GMT"},
        {
            "fetched_at": response_row["fetched_at"]
            + timedelta(seconds=rng.choice([300, 301.5, 3601]))
        },
    ]
    if response_row["request_key"] in ("ring", "Nowhere") and rng.random() < 0.7:
        return response_row | rng.choice(faults[:4])
    return response_row | rng.choice(faults) if rng.random() < 0.35 else response_row


def _make_incident_response(rng: random.Random, response_id: int) -> dict:
    def make_incident() -> dict:
        lon, lat = _random_coordinates(rng)
        return incident(
            rng.choice(["a", "b", "c", "A", 7, "", None]),
            p={"x": rng.choice([lon] * 8 + [None, "1.5"]), "y": lat},
            ic=rng.choice(
                [0, 1, 6, 6, 6.0, 12, 13, -1, "6", 3.5, None, True, 2**40] * 6
                + [ABSENT]
            ),
            ty=rng.choice([1, 2, 3, 3, 4, 5, None]),
            dl=rng.choice([0, 60, 60, -5, 2**40, 1e2, 412.5, "n/a", None, ABSENT]),
            l=rng.choice([100, 2**53 + 1, [1], ABSENT]),
            **{key: rng.choice([*_TEXTS, 45, ABSENT]) for key in ("d", "c", "r")},
        )

    def make_poi() -> dict:
        return (
            make_incident()
            if rng.random() < 0.25
            else {"cpoi": [make_incident() for _ in range(rng.randrange(4))]}
        )

    body = {
        "tm": {
            "@id": rng.choice(["m1"] * 6 + ["m2", 5, None]),
            "poi": [make_poi() for _ in range(rng.randrange(4))],
        }
    }
    timestamp = at(
        MIDNIGHT_OFFSET_MINUTES
        + rng.choice([-60, -20, -15, -14, -10, -5, 0, 15, 31, 46]),
        rng.choice([0, 0, 20, 59.5]),
    )
    return _maybe_inject_fault(
        rng, response(response_id, body, timestamp, rng.choice(_REGIONS))
    )


def _make_forecast_response(rng: random.Random, response_id: int) -> dict:
    def make_alert() -> object:
        alert_payload = alert(
            time=rng.choice(
                [
                    epoch(MIDNIGHT_OFFSET_MINUTES, seconds)
                    for seconds in (-30, -1, 0, 59)
                ]
                * 3
                + [1.5, None, -1, 0]
            ),
            expires=rng.choice(
                [
                    epoch(900),
                    epoch(900),
                    float(epoch(960)),
                    253402300799,
                    253402300800,
                    0,
                ]
            ),
            title=rng.choice(["Flood", "", None]),
            description=rng.choice([*_TEXTS, ABSENT]),
            uri=rng.choice(["u1", "u2", None]),
            latitude=rng.choice([1.5, "1.5", ABSENT]),
            longitude=rng.choice([2, ABSENT]),
        )
        return rng.choice([alert_payload] * 8 + ["see bulletin", None, [alert_payload]])

    minute = MIDNIGHT_OFFSET_MINUTES + rng.choice(
        [-180, -140, -120, -75, -60, -15, 0, 15]
    )
    ts = epoch(minute, rng.choice([-1, 0, 0, 1, 59]))
    lat, lon = rng.choice(
        [
            (40.5, -74.2),
            (40.5, -74.2),
            (-74.2, 40.5),
            (40.55, -74.31),
            (None, -74),
            ("40.5", -74),
        ]
    )
    body = forecast_body(
        rng.choice([ts] * 12 + [float(ts), ts * 1000, str(ts), None]),
        rng.choice(
            [
                ABSENT,
                None,
                [],
                make_alert(),
                [make_alert() for _ in range(3)],
                [make_alert()] * 2,
            ]
        ),
        {
            "latitude": lat,
            "longitude": lon,
            "timezone": rng.choice(["UTC", "", None] * 8 + [ABSENT]),
        },
        summary=rng.choice(_TEXTS),
        temperature=rng.choice([50, -0.5, "52.1", None, False]),
        precipType=rng.choice(["rain", None, ABSENT]),
    )
    return _maybe_inject_fault(
        rng,
        response(
            response_id,
            body,
            at(minute, rng.choice([0, 0, 30, 3599.5])),
            rng.choice(_SLUGS),
        ),
    )


def _make_csv_file(rng: random.Random, file_id: int) -> dict:
    minute = MIDNIGHT_OFFSET_MINUTES + 5 * rng.randint(-6, 6)
    dates = [f"{at(minute + offset):%Y-%m-%dT%H:%M:%S}" for offset in (0, 0, 0, 5)]
    records = [
        {
            "incedent_id": rng.choice("ab"),
            "date": rng.choice(
                dates * 12 + ["2024-11-31T00:00:00", "2024-11-07 14:00:00", ""]
            ),
            "description": rng.choice(_TEXTS),
            "road": rng.choice(_TEXTS),
            "delay": rng.choice(
                ["", "60", "+7", "-0", "007", 2**63 - 1] * 8 + [2**63, "1.0", " 1"]
            ),
        }
        for _ in range(rng.randrange(4))
    ]
    text = csv_text(*records, line_end=rng.choice(["\r\n", "\n"]))
    variants = [text] * 6 + [
        "",
        "\n\r\n" + text + "\r\n\n",
        text.rstrip("\r\n"),
        text + "a,b\r\n",
        text + '"open',
        text + " ",
    ]
    upload = csv_file(
        file_id,
        rng.choice(variants),
        minute,
        region=rng.choice(_REGIONS),
        uploaded_at=at(rng.randrange(3)),
    )
    return upload | ({"object_key": "notes.csv.gz"} if rng.random() < 0.05 else {})


def _make_incident_history(rng: random.Random) -> list[dict]:
    history = []
    for i in range(420):
        day = rng.choice([-9, -8, -7, -4, -3, -2, -1, 0, 0, 0, 0, 0])
        observed_at, (lon, lat) = at(
            MIDNIGHT_OFFSET_MINUTES + 5 * rng.randint(-16, 6), days=day
        ), _random_coordinates(rng)
        attributes = {
            "region": rng.choice(_REGIONS),
            "category": rng.choice(_CATEGORIES),
            "magnitude": "Minor",
        }
        attributes |= {
            column: rng.choice(["A", "B", "a", "～", "😀", "", None])
            for column in ("from_street", "to_street")
        }
        for _ in range(rng.randint(1, 6)):
            end_times = [
                f"{observed_at + timedelta(minutes=10):%Y-%m-%dT%H:%M:%S}{tz_suffix}"
                for tz_suffix in ("Z", "", "-05:00", " ")
            ]
            candidate_updates = {
                "region": rng.choice(_REGIONS),
                "category": rng.choice(_CATEGORIES),
                "magnitude": rng.choice(_MAGNITUDES),
                "estimated_end": rng.choice(
                    [*end_times, "2024-11-31T06:00:00Z", "soon", None]
                ),
                "delay": rng.choice([0, 60, 60, -5, 2**40, None]),
                "length": rng.choice([100, 900, None]),
                "road": rng.choice(["T-1", "T-1", "T-1", "t-1", "", None]),
                "location": rng.choice(
                    [
                        f"{{'type': 'Point', 'coordinates': [{lon}, {rng.choice([lat, None])}]}}",
                        json.dumps(
                            {
                                "coordinates": rng.choice([[lat, lon], [lon, lat, 1]]),
                                "type": "Point",
                            },
                            indent=1,
                        ),
                    ]
                ),
            }
            attributes |= {
                column: value
                for column, value in candidate_updates.items()
                if rng.random() < (0.8 if column == "road" else 0.3)
            }
            incident_id = rng.choice([f"i{i}"] * 20 + [None, "", "hot"])
            history += [
                sighting(incident_id, observed_at, lon, lat, **attributes)
            ] * rng.choice([1, 1, 2])
            observed_at += timedelta(
                seconds=rng.choice([0, 300, 300, 300, 900, 900.5, 960, 3600])
            )
    return history


def _make_observations(rng: random.Random) -> list[dict]:
    keys = {
        (
            rng.choice(_SLUGS),
            epoch(
                MIDNIGHT_OFFSET_MINUTES + 60 * rng.randint(-7, 7),
                rng.choice([-1, 0, 0, 1, 1800]),
                rng.choice([-5, -1, 0]),
            ),
        )
        for _ in range(420)
    }
    points = [
        "[40.5, -74.25]",
        "[-90, 180]",
        "[-174.25, 40.5]",
        "[null, 1]",
        '["1", 2]',
        "[1, 2, 3]",
        "[1, 2]} {",
    ]
    measures = [
        column
        for column, data_type in schemas.OBSERVATION.items()
        if data_type == "double"
    ]
    return [
        {
            "city": city,
            "ts": ts,
            "timezone": rng.choice(
                [
                    "America/New_York",
                    "Asia/Kathmandu",
                    "EST",
                    "+05:00",
                    "Nowhere/Unset",
                    "",
                    None,
                ]
            ),
            "location": f'{{"coordinates": {rng.choice(points)}, "type": "Point"}}',
            "summary": rng.choice(["Clear", "clear", "Rain", None]),
            "precip_type": rng.choice(["rain", "snow", "sleet", "Snow", None, None]),
            **{measure: rng.choice(_READINGS) for measure in measures},
        }
        for city, ts in sorted(keys)
    ]


def _make_stored_alert(rng: random.Random) -> dict:
    start = at(
        MIDNIGHT_OFFSET_MINUTES + 30 * rng.randint(-12, 12),
        rng.choice([0, 0, 0, 1]),
        rng.choice([-8, -1, 0, 0, 1]),
    )
    return {
        "city": rng.choice(_SLUGS),
        "location": "{}",
        "ts": int(start.timestamp()),
        "expires": start
        + timedelta(
            seconds=rng.choice([-60, 0, 0.5, 1800, 1800, 3600, 7200] * 4 + [9e4, 4e6])
        ),
        "title": rng.choice(["Flood", "Wind", None]),
        "description": rng.choice(_TEXTS),
        "uri": rng.choice(["u1", "u2", None]),
    }
