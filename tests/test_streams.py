"""Check that streams match the batch results regardless of arrival order, batch boundaries, replays and restarts."""

import gzip
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from milepost import schemas
from milepost.operators.csv_files import LOADED_COLUMNS
from milepost.session import checkpoint, new_table_name
from milepost.sinks.incident_archive import read_incident_archive
from milepost.sinks.quarantine import response_quarantine
from milepost.sinks.weather_archive import read_weather_archive
from milepost.sources.tables import read_landing_stream, read_table
from milepost.streaming import archives, incidents, outages, weather
from tests.support.builders import (
    alert,
    arrow_table,
    at,
    list_data_files,
    epoch,
    forecast_body,
    make_df,
    incident,
    incident_body,
    response,
    rows,
)
from tests.support.compare import diff_tables, run_statement
from tests.support.faults import fail_and_rerun

INCIDENTS = "incident_responses"
FORECASTS = "forecast_responses"
FILES = "incident_csv_files"


class LandingZone:
    """Landing directories that tests populate one Parquet file at a time."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        for table in (INCIDENTS, FORECASTS, FILES):
            (root / table).mkdir()

    def land(self, table, *records):
        table_dir = self.root / table
        pq.write_table(
            arrow_table(schemas.TABLES[table], records),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )

    def stream(self, table):
        return read_landing_stream(
            self.spark,
            str(self.root / table),
            schemas.TABLES[table],
            max_files_per_batch=1,
        )


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


@pytest.fixture
def run_roughly(landing, awkward_dir):
    """Return a runner that writes shuffled, overlapping input batches and restarts the stream after each.

    A write failure is injected into the second batch, which is then rerun.
    """

    def run(start_query, *tables, fail_at_write=2):
        records_by_table = {
            table: pq.read_table(awkward_dir / f"{table}.parquet").to_pylist()
            for table in tables
        }
        for table in tables:
            random.Random(table).shuffle(records_by_table[table])

        def process_batch():
            start_query(*map(landing.stream, tables)).awaitTermination()

        for batch_index in range(3):
            for table, records in records_by_table.items():
                landing.land(table, *records[batch_index::3], *records[:15])
            if batch_index == 1:
                fail_and_rerun(process_batch, fail_at_write)
            else:
                process_batch()

    return run


@pytest.fixture
def assert_as_stated(awkward_dir):
    def check(result_df, statement_name):
        assert (
            diff_tables(result_df.toArrow(), run_statement(statement_name, awkward_dir))
            == ""
        )

    return check


def test_incident_archive(spark, out, run_roughly, assert_as_stated, awkward_dir):
    run_roughly(
        lambda stream: archives.stream_incidents(stream, out, drain=True),
        INCIDENTS,
        fail_at_write=3,
    )
    assert_as_stated(read_incident_archive(spark, out), "incident_snapshot_stream")
    verdicts = run_statement("incident_response_verdicts", awkward_dir).to_pylist()
    rejected = sorted(
        (row["response_id"], row["verdict"])
        for row in verdicts
        if row["verdict"] != "ok"
    )
    assert (
        rows(response_quarantine(spark, out).read(), "response_id", "verdict")
        == rejected
    )


def test_weather_archives(spark, out, run_roughly, assert_as_stated):
    run_roughly(
        lambda stream: archives.stream_weather(stream, out, drain=True),
        FORECASTS,
        fail_at_write=4,
    )
    assert_as_stated(read_weather_archive(spark, out, "current"), "weather_current_job")
    assert_as_stated(read_weather_archive(spark, out, "alerts"), "weather_alert_job")


def test_warehouse_load(spark, out, run_roughly, assert_as_stated):
    table = new_table_name("incidents")
    run_roughly(
        lambda stream: archives.stream_warehouse_load(
            stream, table, out, f"{out}/table", drain=True
        ),
        FILES,
    )
    assert_as_stated(
        spark.table(table).select(*LOADED_COLUMNS), "warehouse_load_stream"
    )
    batch_ids, row_counts = zip(
        *rows(archives.load_log(spark, out).read(), "batch_id", "rows_loaded"),
        strict=True,
    )
    assert (batch_ids, sum(row_counts)) == ((0, 1, 2), spark.table(table).count())


def test_open_incidents(spark, out, run_roughly, assert_as_stated):
    run_roughly(
        lambda stream: incidents.stream_open_incidents(stream, out, drain=True),
        INCIDENTS,
        fail_at_write=1,
    )
    assert_as_stated(incidents.read_open_incidents(spark, out), "open_incidents_stream")


def test_window_counts(spark, out, run_roughly, assert_as_stated):
    run_roughly(
        lambda stream: incidents.stream_window_counts(stream, out, drain=True),
        INCIDENTS,
    )
    assert_as_stated(
        incidents.read_window_counts(spark, out), "incident_window_counts_stream"
    )


@pytest.mark.parametrize("write", [1, 2])
def test_episodes(spark, out, run_roughly, assert_as_stated, write):
    run_roughly(
        lambda stream: incidents.stream_episodes(stream, out, drain=True),
        INCIDENTS,
        fail_at_write=write,
    )
    assert_as_stated(incidents.read_episodes(spark, out), "incident_episodes_stream")


def test_new_alerts(spark, out, run_roughly, assert_as_stated):
    run_roughly(
        lambda stream: weather.stream_new_alerts(stream, out, drain=True),
        FORECASTS,
        fail_at_write=1,
    )
    assert_as_stated(weather.new_alert_table(spark, out).read(), "new_alerts_stream")


def test_incident_weather(spark, out, run_roughly, assert_as_stated, awkward_dir):
    cities_df = read_table(spark, str(awkward_dir), "cities")
    run_roughly(
        lambda *streams: weather.stream_incident_weather(
            *streams, cities_df, out, drain=True
        ),
        INCIDENTS,
        FORECASTS,
    )
    assert_as_stated(
        weather.enriched_table(spark, out).read(), "incident_weather_stream"
    )


def test_outages(spark, out, run_roughly, assert_as_stated):
    run_roughly(
        lambda *streams: outages.stream_outages(*streams, out, drain=True),
        INCIDENTS,
        FORECASTS,
        fail_at_write=3,
    )
    assert_as_stated(outages.outage_table(spark, out).read(), "feed_outage_stream")


def test_late_snapshot_does_not_replace_newer_empty_snapshot(spark, out, landing):
    for response_id, minute, incident_ids, expected in [
        (1, 5, "a", [("a",)]),
        (2, 10, "", []),
        (3, 0, "late", []),
    ]:
        landing.land(
            INCIDENTS,
            response(
                response_id, incident_body(*map(incident, incident_ids)), at(minute)
            ),
        )
        incidents.stream_open_incidents(
            landing.stream(INCIDENTS), out, drain=True
        ).awaitTermination()
        assert (
            rows(incidents.read_open_incidents(spark, out), "incedent_id") == expected
        )


def test_late_sighting_merges_two_episodes(spark, out, landing):
    for minutes, expected in [
        ((0, 30), [(at(0), at(0), 1), (at(30), at(30), 1)]),
        ((15,), [(at(0), at(30), 3)]),
    ]:
        landing.land(
            INCIDENTS,
            *[
                response(minute, incident_body(incident()), at(minute))
                for minute in minutes
            ],
        )
        incidents.stream_episodes(
            landing.stream(INCIDENTS), out, drain=True
        ).awaitTermination()
        assert (
            rows(incidents.read_episodes(spark, out), "started", "ended", "sightings")
            == expected
        )


def test_repeated_alert_is_deduplicated_unless_expiry_changes(spark, out, landing):
    files_by_batch = []
    for response_id, payload in enumerate(
        [alert(), alert(description="reworded"), alert(expires=epoch(120))]
    ):
        landing.land(FORECASTS, response(response_id, forecast_body(alerts=payload)))
        weather.stream_new_alerts(
            landing.stream(FORECASTS), out, drain=True
        ).awaitTermination()
        files_by_batch.append(list_data_files(f"{out}/new_alerts"))
    assert files_by_batch[0] == files_by_batch[1] < files_by_batch[2]
    assert rows(weather.new_alert_table(spark, out).read(), "expires") == [
        (at(90),),
        (at(120),),
    ]


def test_late_forecast_enriches_existing_sightings(spark, out, landing):
    cities_df = make_df(
        spark, schemas.CITY, [{"city_name": "Elm", "lon": -74.2, "lat": 40.5}]
    )
    for table, record, expected in [
        (INCIDENTS, response(1, incident_body(incident()), at(120)), None),
        (FORECASTS, response(2, forecast_body(epoch(0)), at(200), "Elm"), epoch(0)),
    ]:
        landing.land(table, record)
        streams = landing.stream(INCIDENTS), landing.stream(FORECASTS)
        weather.stream_incident_weather(
            *streams, cities_df, out, drain=True
        ).awaitTermination()
        assert rows(
            weather.enriched_table(spark, out).read(), "city", "weather_ts"
        ) == [("Elm", expected)]


def test_late_success_splits_multi_day_outage(spark, out, landing):
    failures = [response(day, None, at(days=day), status=503) for day in range(5)]
    for records, expected in [
        (failures, [(0, 5, None)]),
        ([response(9, "{x", at(1, days=2))], [(0, 3, at(1, days=2))]),
    ]:
        landing.land(INCIDENTS, *records)
        outages.stream_outages(
            landing.stream(INCIDENTS), landing.stream(FORECASTS), out, drain=True
        ).awaitTermination()
        assert (
            rows(
                outages.outage_table(spark, out).read(),
                "first_response_id",
                "failures",
                "recovered",
            )
            == expected
        )


def test_outage_updates_incrementally_without_reading_earlier_attempts(
    spark, out, landing
):
    attempts = [
        response(day, None, at(days=day), status=503) for day in (0, 1, 3, 4)
    ] + [response(5, "", at(days=6))]
    expected_by_batch = [[], [], [(0, 3, None)], [(0, 4, None)], [(0, 4, at(days=6))]]
    for attempt, expected in zip(attempts, expected_by_batch, strict=True):
        for file in list_data_files(f"{out}/attempts"):
            file.write_text("made unreadable for the test")
        landing.land(INCIDENTS, attempt)
        outages.stream_outages(
            landing.stream(INCIDENTS), landing.stream(FORECASTS), out, drain=True
        ).awaitTermination()
        assert (
            rows(
                outages.outage_table(spark, out).read(),
                "first_response_id",
                "failures",
                "recovered",
            )
            == expected
        )


def test_stream_stays_active_with_periodic_trigger(spark, out, landing):
    landing.land(INCIDENTS, response(1, incident_body(incident())))
    query = archives.stream_incidents(landing.stream(INCIDENTS), out)
    try:
        while query.lastProgress is None:
            assert not query.awaitTermination(0.2)
        assert query.isActive and read_incident_archive(spark, out).count() == 1
    finally:
        query.stop()


def test_late_response_does_not_overwrite_newer_object(spark, out, landing):
    for second, name in [(40, "newer"), (10, "older")]:
        landing.land(
            INCIDENTS, response(second, incident_body(incident(name)), at(0, second))
        )
        landing.land(
            FORECASTS,
            response(
                second,
                forecast_body(alerts=alert(title=name), summary=name),
                at(0, second),
            ),
        )
        for query in (
            archives.stream_incident_objects(
                landing.stream(INCIDENTS), f"{out}/store", f"{out}/roads", drain=True
            ),
            archives.stream_weather_objects(
                landing.stream(FORECASTS), f"{out}/store", f"{out}/sky", drain=True
            ),
        ):
            query.awaitTermination()
    assert [
        b"newer" in gzip.decompress(file.read_bytes())
        for file in Path(out, "store").rglob("*.gz")
    ] == [True] * 3


def test_late_attempt_recomputes_only_affected_key(spark, out, landing, monkeypatch):
    def process_batch(*records):
        landing.land(INCIDENTS, *records)
        outages.stream_outages(
            landing.stream(INCIDENTS), landing.stream(FORECASTS), out, drain=True
        ).awaitTermination()

    def make_attempt(day, key, status):
        return response(day, "", at(days=day), key, status=status)

    process_batch(
        *[
            make_attempt(day, key, 503 if day < 4 else 200)
            for day in range(1, 5)
            for key in "abcdefghijkl"
        ]
    )
    checkpointed = []
    monkeypatch.setattr(
        outages,
        "checkpoint",
        lambda df: checkpointed.append(checkpoint(df)) or checkpointed[-1],
    )
    process_batch(
        make_attempt(0, "a", 503), *[make_attempt(9, key, 200) for key in "bcdefghijkl"]
    )
    assert rows(checkpointed[-1], "request_key", "failures") == [("a", 4)]
    outages_df = outages.outage_table(spark, out).read()
    assert rows(outages_df, "request_key", "failures") == [
        (key, 4 if key == "a" else 3) for key in "abcdefghijkl"
    ]


def test_late_sighting_does_not_read_later_episodes_or_other_hour_partitions(
    spark, out, landing
):
    def process_batch(*minutes):
        landing.land(
            INCIDENTS,
            *[
                response(minute, incident_body(incident()), at(minute))
                for minute in minutes
            ],
        )
        incidents.stream_episodes(
            landing.stream(INCIDENTS), out, drain=True
        ).awaitTermination()

    process_batch(10_000, 50_000)
    later_episode_files = list_data_files(f"{out}/episodes")
    process_batch(*range(0, 601, 15))
    backups = {
        file: file.read_bytes()
        for file in later_episode_files | list_data_files(f"{out}/minutes")
        if "07T15" not in str(file)
    }
    for file in backups:
        file.write_text("made unreadable for the test")
    process_batch(60, 61)
    for file, content in backups.items():
        file.write_bytes(content)
    assert rows(incidents.read_episodes(spark, out), "ended", "sightings") == [
        (at(600), 42),
        (at(10_000), 1),
        (at(50_000), 1),
    ]


def test_new_sightings_are_appended_and_unrelated_forecast_rewrites_no_files(
    spark, out, landing
):
    cities_df = make_df(
        spark, schemas.CITY, [{"city_name": "Elm", "lon": -74.2, "lat": 40.5}]
    )
    files_by_batch = []
    for minute in (0, 5):
        landing.land(INCIDENTS, response(minute, incident_body(incident()), at(minute)))
        landing.land(
            FORECASTS,
            response(
                minute,
                forecast_body(epoch(-minute)),
                at(minute),
                "Oak" if minute else "Elm",
            ),
        )
        streams = landing.stream(INCIDENTS), landing.stream(FORECASTS)
        weather.stream_incident_weather(
            *streams, cities_df, out, drain=True
        ).awaitTermination()
        files_by_batch.append(list_data_files(f"{out}/sightings"))
    assert (
        files_by_batch[0] < files_by_batch[1]
        and rows(weather.enriched_table(spark, out).read(), "weather_ts")
        == [(epoch(),)] * 2
    )
