"""Test temporal joins against brute-force reference implementations."""

import random

from pyspark.sql import functions as F

from milepost.operators.temporal import (
    MIN_TIME_MICROS,
    as_of_join,
    join_intervals_to_tiles,
)
from tests.support.builders import at, epoch, make_df, rows

MICROS_PER_HOUR = 3_600_000_000


def test_as_of_join_matches_latest_reading_within_tolerance(spark):
    rng = random.Random(1)

    def random_offset_seconds():
        return 3600 * rng.randrange(72) + rng.choice([-1, 0, 0, 1])

    readings = {
        (rng.choice("ab"), random_offset_seconds()): rng.choice([None, rng.random()])
        for _ in range(40)
    }
    lookups = [
        (rng.choice(["a", "b", "unknown", None]), random_offset_seconds())
        for _ in range(600)
    ]
    expected = []
    for i, (key, time) in enumerate(lookups):
        latest_ts = max(
            (
                ts
                for reading_key, ts in readings
                if reading_key == key and 0 <= time - ts <= 7200
            ),
            default=None,
        )
        expected.append(
            (i, None, None)
            if latest_ts is None
            else (i, epoch(0, latest_ts), readings[key, latest_ts])
        )

    left_rows = [
        {"number": i, "key": key, "time": at(0, time)}
        for i, (key, time) in enumerate(lookups)
    ]
    right_rows = [
        {"key": key, "ts": epoch(0, time), "value": value}
        for (key, time), value in readings.items()
    ]
    joined_df = as_of_join(
        make_df(
            spark, {"number": "int", "key": "string", "time": "timestamp"}, left_rows
        ),
        make_df(
            spark, {"key": "string", "ts": "bigint", "value": "double"}, right_rows
        ),
        "key",
        "time",
        "ts",
        7200,
    )
    assert rows(joined_df, "number", "ts", "value") == expected


def test_tiles_aggregate_exactly_the_events_in_each_interval(spark):
    rng = random.Random(2)

    def random_time_micros():
        return MICROS_PER_HOUR * rng.choice([1, 32, 1024]) * rng.randint(
            -3, 3
        ) + rng.choice([-1, 0, 0, 1, 12_345])

    events = [
        {
            "key": rng.choice("ab"),
            "at": random_time_micros(),
            "n": rng.randrange(1, 1000),
        }
        for _ in range(300)
    ]
    bounds = [
        sorted(
            [
                rng.choice(
                    [random_time_micros(), random_time_micros(), MIN_TIME_MICROS]
                ),
                random_time_micros(),
            ]
        )
        for _ in range(300)
    ]
    intervals = sorted(
        {(rng.choice("abc"), start, stop) for start, stop in bounds if start < stop}
    )
    expected = [
        (
            key,
            start,
            stop,
            sum(
                event["n"]
                for event in events
                if event["key"] == key and start <= event["at"] < stop
            )
            or None,
        )
        for key, start, stop in intervals
    ]
    schema = {"key": "string", "start": "bigint", "stop": "bigint"}
    tiles_df = join_intervals_to_tiles(
        make_df(
            spark,
            schema,
            [dict(zip(schema, interval, strict=True)) for interval in intervals],
        ),
        make_df(spark, {"key": "string", "at": "bigint", "n": "bigint"}, events),
        "key",
        {"n": F.sum},
    )
    assert rows(tiles_df.groupBy(*schema).agg(F.sum("n"))) == expected
