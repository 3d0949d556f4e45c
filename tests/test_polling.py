"""Tests for the city source, request planning, fetching and polling jobs. No test uses a network or a database.

All API keys, passwords and URLs are fake.
"""

import email.message
import gzip
import io
import json
import time
import urllib.error
import urllib.request
import urllib.response
from contextlib import nullcontext
from dataclasses import dataclass, replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from milepost import schemas
from milepost.feeds import INCIDENTS, WEATHER
from milepost.jobs.poll import poll_incidents, poll_weather
from milepost.operators.requests import (
    Schedule,
    fan_out,
    fan_out_cities,
    fan_out_regions,
)
from milepost.plans import archives
from milepost.sinks.incident_archive import read_incident_archive
from milepost.sinks.quarantine import response_quarantine
from milepost.sinks.weather_archive import read_weather_archive
from milepost.sources.cities import CitySourceError, read_cities
from milepost.sources.fetch import fetch_incidents, landing_table
from milepost.sources.transports import (
    TransportResponse,
    HttpTransport,
    RecordedTransport,
    Sender,
)
from milepost.streaming.polling import Poller, poll_incidents_on_schedule, poll_log
from tests.support.builders import (
    alert,
    arrow_table,
    at,
    epoch,
    forecast_body,
    make_df,
    incident,
    incident_body,
    response,
    responses,
    rows,
)
from tests.support.compare import run_statement
from tests.support.faults import fail_and_rerun
from tests.support.plans import get_physical_plan

ROADS = replace(INCIDENTS, retry_wait_seconds=0)
SKY = replace(WEATHER, retry_wait_seconds=0)
API_KEY = "FAKE/key+1"


@dataclass
class StubTransport:
    send: Sender
    requests_in_flight: int = 4

    def distributor(self, schedule, feed):
        return nullcontext(lambda requests, attempt: requests.repartition(1))

    def sender(self):
        return self.send


def make_regions_df(spark, *names):
    return make_df(
        spark,
        schemas.REGION,
        [{"region": name, "bounding_box": "1,2,3,4"} for name in names],
    )


def ticks(spark, feed, *minutes):
    return make_df(
        spark,
        schemas.TICK,
        [{"feed": feed.name, "tick_at": at(minute)} for minute in minutes],
    )


def make_cities_df(spark, *entries):
    return make_df(
        spark,
        schemas.CITY,
        [dict(zip(schemas.CITY, entry, strict=True)) for entry in entries],
    )


def test_reads_cities_from_path_catalog_table_or_jdbc(spark, out, monkeypatch):
    cities_df = spark.sql(
        "SELECT 7 AS id, 'New Ash' AS city_name, -74.25 AS lon, 40.5 AS lat"
    )
    cities_df.write.parquet(out)
    cities_df.createOrReplaceTempView("listed_cities")
    monkeypatch.setattr(
        DataFrameReader,
        "jdbc",
        lambda _, url, table: {("jdbc:fake://h/db", "places"): cities_df}[url, table],
    )
    for source in (out, "table:listed_cities", "jdbc:fake://h/db"):
        assert rows(read_cities(spark, source, table="places")) == [
            ("New Ash", -74.25, 40.5)
        ]


def test_unreadable_city_source_raises_without_leaking_password(spark, out):
    spark.range(1).write.parquet(out)
    for source in (
        out,
        f"{out}/absent",
        "table:absent",
        "jdbc:fake://h/db?password=FAKE",
    ):
        with pytest.raises(
            CitySourceError, match="Cannot read city_name, lon and lat"
        ) as exc_info:
            read_cities(spark, source)
        assert "FAKE" not in str(exc_info.value)


def test_each_site_is_requested_with_its_own_coordinates(spark):
    cities_df = make_cities_df(
        spark,
        ("A b", -74.0, 1e-5),
        ("A b", -74.0, 1e-5),
        ("A_b", 2.5, 1.0),
        ("", 1.0, 1.0),
        ("C", 1.0, 91.0),
    )
    assert rows(
        fan_out_cities(
            cities_df, ticks(spark, WEATHER, 0).union(ticks(spark, INCIDENTS, 5))
        )
    ) == [
        ("A_b", "https://sky.example/forecast/API_KEY/0.00001,-74.0", at()),
        ("A_b", "https://sky.example/forecast/API_KEY/1.0,2.5", at()),
    ]


def test_fan_out_distributes_requests_across_all_partitions(spark):
    requests_df = fan_out(
        spark.range(200, numPartitions=1),
        ticks(spark, INCIDENTS, 0, 5, 10).select("tick_at"),
    )
    assert rows(requests_df) == [
        (target, at(minute)) for target in range(200) for minute in (0, 5, 10)
    ]
    partition_ids = {
        row.task
        for row in requests_df.selectExpr("*", "spark_partition_id() AS task").collect()
    }
    assert len(partition_ids) == int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("max_broadcast_ticks", [0, 1])
def test_retries_twice_and_writes_every_attempt_to_landing_table(
    spark, out, max_broadcast_ticks
):
    recorded_df = responses(
        spark,
        response(
            1, None, at(0, 1), "recovers", status=503, error="503 for /json?key=FAKE1"
        ),
        response(2, "[NaN]", at(0, 2), "recovers"),
        response(3, "{}", at(0, 3), "recovers"),
        *[
            response(
                10 + i, "{}", at(0, i), "too_late", http_date=None if i < 3 else "now"
            )
            for i in range(4)
        ],
        response(20, "{}", at(0), "runs_out", status=500),
        response(21, "{}", at(5), "runs_out"),
    )
    regions_df = make_regions_df(spark, "recovers", "too_late", "runs_out", "silent")
    transport = RecordedTransport(recorded_df, max_broadcast_ticks=max_broadcast_ticks)
    fetched_df = fetch_incidents(
        regions_df, ticks(spark, INCIDENTS, 0), transport, out, ROADS
    )
    assert rows(fetched_df, "request_key", "attempts", "outcome", "response_id") == [
        ("recovers", 3, "ok", 3),
        ("runs_out", 3, "failed", 20),
        ("silent", 3, "failed", None),
        ("too_late", 3, "failed", 12),
    ]
    assert rows(
        landing_table(spark, out).read().filter("outcome = 'retried'"),
        "response_id",
        "error",
    ) == [
        *[(None, "no answer")] * 3,
        (1, "503 for /json?key=***"),
        (2, None),
        (10, None),
        (11, None),
        (20, None),
    ]


def test_replay_pushes_down_schedule_time_range(spark, out):
    responses(spark, response(1, "{}")).write.parquet(out)
    ticks_df = ticks(spark, INCIDENTS, 0)
    transport = RecordedTransport(spark.read.parquet(out))
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    with transport.distributor(Schedule.of(ticks_df, ROADS), ROADS) as distribute:
        plan = get_physical_plan(
            distribute(fan_out_regions(make_regions_df(spark, "north"), ticks_df), 1)
        )
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert (
        "GreaterThanOrEqual(fetched_at" in plan and "LessThanOrEqual(fetched_at" in plan
    )


def flaky_service(calls_dir):
    """Return a stub where ``down`` always raises and ``slow`` succeeds on its second attempt.

    Each call writes a marker file to ``calls_dir``.
    """
    responses_by_tick = {
        at(minute): response(0, incident_body(incident()), at(minute))
        for minute in (0, 5, 10)
    }

    def send(request, attempt):
        key = request["request_key"]
        resp = responses_by_tick[request["tick_at"]]
        (calls_dir / f"{key} {attempt} {time.time_ns()}.call").touch()
        if key == "down":
            raise RuntimeError("this message quotes FAKE1")
        status = 500 if (key, attempt) == ("slow", 1) else 200
        return TransportResponse(
            time.time_ns(), request["tick_at"], status, resp["http_date"], resp["body"]
        )

    return StubTransport(send)


def read_recorded_calls(calls_dir):
    return sorted(file.name.rsplit(" ", 1)[0] for file in calls_dir.glob("*.call"))


def test_successful_responses_are_archived_before_first_retry(
    spark, out, tmp_path, monkeypatch
):
    def fake_sleep(seconds):
        sleep_calls.append((seconds, rows(read_incident_archive(spark, out), "region")))

    sleep_calls = []
    regions_df = make_regions_df(spark, "up", "slow", "down")
    monkeypatch.setattr(
        "milepost.sources.fetch.time", SimpleNamespace(sleep=fake_sleep)
    )
    report_df = poll_incidents(
        regions_df, ticks(spark, INCIDENTS, 0), flaky_service(tmp_path), out
    )
    assert sleep_calls == [(120, [("up",)]), (120, [("slow",), ("up",)])]
    assert rows(report_df, "region", "outcome") == [
        ("down", "fetch_failed"),
        ("slow", "stored"),
        ("up", "stored"),
    ]
    errors_df = landing_table(spark, f"{out}/landing").read().select("error").dropna()
    assert rows(errors_df) == [("RuntimeError",)] * 3


def test_restart_between_retries_does_not_repeat_attempts(spark, out, tmp_path):
    regions_df = make_regions_df(spark, "up", "slow", "down")
    ticks_df = ticks(spark, INCIDENTS, 0)
    fail_and_rerun(
        lambda: fetch_incidents(
            regions_df, ticks_df, flaky_service(tmp_path), out, ROADS
        ),
        write=2,
    )
    assert read_recorded_calls(tmp_path) == [
        "down 1",
        "down 2",
        "down 3",
        "slow 1",
        "slow 2",
        "up 1",
    ]


def test_poller_reloads_regions_and_misses_no_tick_when_one_hangs(
    spark, out, tmp_path, monkeypatch
):
    sleep_durations = []
    regions_dir = tmp_path / "regions"
    regions_dir.mkdir()

    def clock():
        return (
            epoch() + sum(sleep_durations) + 30 * len(list(tmp_path.glob("down*.call")))
        )

    monkeypatch.setattr(
        "milepost.streaming.polling.time", SimpleNamespace(sleep=sleep_durations.append)
    )
    monkeypatch.setattr(Poller, "start", lambda poller, once: poller)
    poller = poll_incidents_on_schedule(
        spark, str(regions_dir), flaky_service(tmp_path), out, clock=clock
    )
    for minute, new_regions in [(0, ["up", "down"]), (5, ["new"])]:
        boxes = arrow_table(
            schemas.REGION,
            [{"region": name, "bounding_box": "1,2,3,4"} for name in new_regions],
        )
        pq.write_table(boxes, regions_dir / f"{minute}.parquet")
        sleep_durations.append(epoch(minute) - clock())
        poller.fire()
        assert clock() <= epoch(minute + 5)
    assert rows(poll_log(spark, out).read(), "request_key", "tick_at", "outcome") == [
        ("down", at(0), "fetch_failed"),
        ("down", at(5), "retrying"),
        ("new", at(5), "stored"),
        ("up", at(0), "stored"),
        ("up", at(5), "stored"),
    ]


@pytest.mark.parametrize("outcome", ["answer", "refusal", "timeout"])
def test_http_transport_sends_api_key_and_redacts_it_from_output(monkeypatch, outcome):
    urlopen_calls = []
    headers = email.message.Message()
    headers["Date"] = "now"

    def fake_urlopen(url, timeout):
        urlopen_calls.append((url, timeout))
        body = io.BytesIO(f"ñ {API_KEY}".encode())
        if outcome == "timeout":
            raise TimeoutError(f"no answer from {url}")
        if outcome == "refusal":
            raise urllib.error.HTTPError(url, 403, "Forbidden", headers, body)
        return urllib.response.addinfourl(body, headers, url, 200)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport(API_KEY, timeout_seconds=5)
    request = {
        "request_key": "A",
        "url": "https://sky.example/API_KEY/1.0,2.0",
        "tick_at": at(),
    }
    resp = transport.sender()(request, 1)
    assert urlopen_calls == [("https://sky.example/FAKE%2Fkey%2B1/1.0,2.0", 5)]
    assert (
        resp[2:]
        == {
            "answer": (200, "now", "ñ ***", None),
            "refusal": (403, "now", "ñ ***", None),
            "timeout": (
                None,
                None,
                None,
                "TimeoutError: no answer from https://sky.example/***/1.0,2.0",
            ),
        }[outcome]
    )
    assert resp.response_id != transport.sender()(request, 2).response_id
    assert "FAKE" not in repr(transport)


def test_http_transport_runs_on_executors(spark, out):
    feed = replace(ROADS, base_url="nowhere://roads")
    fetched_df = fetch_incidents(
        make_regions_df(spark, "a"),
        ticks(spark, feed, 0),
        HttpTransport(API_KEY, tasks=2),
        out,
        feed,
    )
    assert rows(fetched_df, "attempts", "outcome", "error") == [
        (3, "failed", "URLError: <urlopen error unknown url type: nowhere>")
    ]


def test_incident_job_reports_every_request_and_does_not_refetch(spark, out):
    same_minute_date = response(0, None, at(4))["http_date"]
    recorded_df = responses(
        spark,
        response(1, incident_body(incident("old")), at(4)),
        response(
            2,
            incident_body(incident("new"), incident("new")),
            at(6),
            http_date=same_minute_date,
        ),
        response(3, {"notice": "box too large"}, at(10)),
        response(4, incident_body(), at(15)),
    )
    ticks_df = ticks(spark, INCIDENTS, 0, 5, 10, 15, 20)
    for replay_df in (
        recorded_df,
        responses(spark, response(5, incident_body(incident("again")), at(20))),
    ):
        assert rows(
            poll_incidents(
                make_regions_df(spark, "north"),
                ticks_df,
                RecordedTransport(replay_df),
                out,
                ROADS,
            )
        ) == [
            ("north", at(0), "replaced", 1, None, None),
            (
                "north",
                at(5),
                "stored",
                2,
                "traffic/incident_details/2024-11-07T14:04:00.csv.gz",
                2,
            ),
            ("north", at(10), "rejected", 3, None, None),
            (
                "north",
                at(15),
                "stored",
                4,
                "traffic/incident_details/2024-11-07T14:15:00.csv.gz",
                0,
            ),
            ("north", at(20), "fetch_failed", None, None, None),
        ]
        assert rows(read_incident_archive(spark, out), "incedent_id") == [
            ("new",),
            ("new",),
        ]
        assert rows(
            response_quarantine(spark, out).read(), "response_id", "verdict"
        ) == [(3, "bad_shape")]


def test_weather_is_fetched_per_city(spark, out):
    body = forecast_body()

    def send(request, attempt):
        lat = float(request["url"].rsplit("/", 1)[1].split(",")[0])
        payload = body | {"currently": body["currently"] | {"temperature": lat}}
        return TransportResponse(
            int(lat), request["tick_at"], 200, None, json.dumps(payload)
        )

    cities_df = make_cities_df(spark, ("New Ash", 0.0, 10.0), ("Elm", 0.0, 20.0))
    report_df = poll_weather(
        cities_df, ticks(spark, WEATHER, 0), StubTransport(send), out, SKY
    )
    assert rows(report_df, "city", "outcome", "ts", "temp") == [
        ("Elm", "stored", epoch(), 20.0),
        ("New_Ash", "stored", epoch(), 10.0),
    ]


def test_response_shared_by_two_requests_is_deduplicated(spark, out):
    transport = RecordedTransport(
        responses(spark, response(1, forecast_body(), key="Twin"))
    )
    cities_df = make_cities_df(spark, ("Twin", 1.0, 1.0), ("Twin", 2.0, 2.0))
    assert (
        rows(
            poll_weather(cities_df, ticks(spark, WEATHER, 0), transport, out, SKY),
            "outcome",
        )
        == [("stored",)] * 2
    )
    assert read_weather_archive(spark, out, "current").count() == 1


def test_poller_runs_current_tick_without_backfilling(spark, out):
    transport = RecordedTransport(
        responses(
            spark,
            *[response(m, incident_body(incident()), at(m, 9)) for m in (0, 5, 10)],
        )
    )
    for now in (epoch(1), epoch(2), epoch(14)):
        poller = poll_incidents_on_schedule(
            spark,
            make_regions_df(spark, "north"),
            transport,
            out,
            ROADS,
            once=True,
            clock=lambda t=now: t,
        )
        poller.awaitTermination()
    assert rows(poll_log(spark, out).read(), "tick_at", "outcome") == [
        (at(0), "stored"),
        (at(10), "stored"),
    ]
    assert rows(read_incident_archive(spark, out), "response_id") == [(0,), (10,)]


def test_live_feed_polling_matches_last_tick_of_both_poll_jobs(spark, sample_dir):
    expected = []
    for feed, job, key in [
        ("incidents", "incident_poll_job", "region"),
        ("weather", "weather_poll_job", "city"),
    ]:
        requests = run_statement(job, sample_dir).to_pylist()
        last_tick = max(request["tick_at"] for request in requests)
        fields = (key, "outcome", "response_id", "object_key")
        expected += [
            (feed, *map(request.get, fields))
            for request in requests
            if request["tick_at"] == last_tick
        ]
    actual = rows(archives.live_feed_polling(spark, str(sample_dir)).drop("tick_at"))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_poll_writes_objects_and_older_response_does_not_overwrite_them(spark, out):
    for minute in (60, 0):
        body = forecast_body(alerts=alert(title=f"{minute}"), temperature=minute)
        transport = RecordedTransport(
            responses(spark, response(minute, body, at(minute), "Elm"))
        )
        cities_df = make_cities_df(spark, ("Elm", 1.0, 1.0))
        ticks_df = ticks(spark, WEATHER, minute)
        poll_weather(
            cities_df,
            ticks_df,
            transport,
            out,
            SKY,
            store=f"{out}/store",
            with_alerts=True,
        )
    current, alerts = (
        json.loads(
            gzip.decompress(
                Path(
                    out, "store/traffic/weather/Elm", kind, f"{at():%FT%T}.json.gz"
                ).read_bytes()
            )
        )
        for kind in ("current", "alerts")
    )
    assert (current["temp"], alerts["title"]) == (60, "60")


def test_polled_objects_match_stored_responses(spark, sample_dir):
    objects = dict(rows(archives.polled_objects(spark, str(sample_dir))))
    snapshots, observations = (
        [
            request
            for request in run_statement(job, sample_dir).to_pylist()
            if request["outcome"] == "stored"
        ]
        for job in ("incident_poll_job", "weather_poll_job")
    )
    assert {
        path: json.loads(text)["ts"]
        for path, text in objects.items()
        if path.endswith(".json.gz")
    } == {request["object_key"]: request["ts"] for request in observations}
    assert {
        path: text.count("'Point'")
        for path, text in objects.items()
        if not path.endswith(".json.gz")
    } == {
        f"{request['region']}/{request['object_key']}": request["n_rows"]
        for request in snapshots
    }
