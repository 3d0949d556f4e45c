"""The archives and the exported objects: what lies on disk, and what reruns and late responses do to it."""

import csv
import gzip
import hashlib
import io
import json
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost import schemas
from milepost.jobs.archive import archive_incidents, archive_weather
from milepost.jobs.export import export_incident_objects, export_weather_objects
from milepost.jobs.store_migration import migrate_store
from milepost.jobs.takeover import import_incident_objects, import_weather_objects
from milepost.operators.csv_files import parse_loaded_rows, validate_uploads
from milepost.operators.responses import RejectedResponseError
from milepost.sinks.incident_archive import manifest_table, read_incident_archive
from milepost.sinks.objects import ObjectStore
from milepost.sinks.quarantine import (
    alert_quarantine,
    file_quarantine,
    object_quarantine,
    response_quarantine,
)
from milepost.sinks.warehouse import history_table
from milepost.sinks.weather_archive import read_weather_archive
from milepost.sources.objects import (
    catalog_store,
    read_incident_objects,
    read_weather_objects,
)
from tests.support.builders import (
    alert,
    at,
    csv_text,
    list_data_files,
    epoch,
    forecast_body,
    make_df,
    incident,
    incident_body,
    response,
    responses,
    rows,
)
from tests.support.faults import fail_and_rerun


def read_gzip_text(file):
    return gzip.decompress(Path(file).read_bytes()).decode()


def make_snapshot(response_id, when, *names, key="north"):
    return response(response_id, incident_body(*map(incident, names)), when, key)


def test_the_incident_archive_is_gzip_csv_in_payload_order(spark, out):
    archive_incidents(
        responses(
            spark, response(1, incident_body(incident("z", d='a, "b"'), incident("a")))
        ),
        out,
    )
    (file,) = list_data_files(f"{out}/incidents")
    records = list(csv.DictReader(io.StringIO(read_gzip_text(file))))
    assert list(records[0])[-14:] == list(schemas.INCIDENT)
    assert [(record["incedent_id"], record["description"]) for record in records] == [
        ("z", 'a, "b"'),
        ("a", ""),
    ]


@settings(max_examples=3)
@given(
    st.lists(
        st.text('a ,"\r\n\\#\t\0\ufeff\uffff😀') | st.text() | st.none(), min_size=100
    )
)
def test_any_text_survives_the_incident_archive(spark, tmp_path_factory, texts):
    out, texts = str(tmp_path_factory.mktemp("archive")), [
        *texts,
        "",
        '"',
        '""',
        "\r",
        "a\r\nb",
        "\\",
        "null",
        " a ",
    ]
    archive_incidents(
        responses(
            spark,
            response(1, incident_body(*[incident(d=text, r=text) for text in texts])),
        ),
        out,
    )
    stored = rows(read_incident_archive(spark, out), "child_pos", "description", "road")
    assert stored == [(i, text, text) for i, text in enumerate(texts)]


def test_a_later_response_replaces_its_snapshot_whole_and_an_earlier_one_does_not(
    spark, out
):
    archive_incidents(
        responses(
            spark,
            make_snapshot(1, at(0, 20), "a", "b"),
            make_snapshot(2, at(0, 20), "s", key="south"),
        ),
        out,
    )
    archive_incidents(
        responses(
            spark, make_snapshot(3, at(0, 30), "c"), make_snapshot(4, at(60), "d")
        ),
        out,
    )
    archive_incidents(
        responses(
            spark, make_snapshot(5, at(0, 10), "stale"), make_snapshot(6, at(60, 30))
        ),
        out,
    )
    archive_incidents(responses(spark, make_snapshot(4, at(60), "d")), out)
    assert rows(read_incident_archive(spark, out), "incedent_id") == [("c",), ("s",)]
    assert rows(manifest_table(spark, out).read(), "response_id", "n_rows") == [
        (2, 1),
        (3, 1),
        (6, 0),
    ]
    found = read_incident_archive(
        spark, out, region="south", minute="2024-11-07T14:00:00"
    )
    assert rows(found, "incedent_id") == [("s",)]
    assert len(found.inputFiles()) == 1


@pytest.mark.parametrize("write", [1, 2, 3])
def test_a_stopped_incident_job_is_completed_by_its_rerun(spark, out, write):
    archive_incidents(
        responses(spark, make_snapshot(1, at(0), "a"), make_snapshot(2, at(5), "b")),
        out,
    )
    news = responses(spark, make_snapshot(3, at(5, 30), "c"), response(4, None))
    fail_and_rerun(lambda: archive_incidents(news, out), write)
    assert rows(read_incident_archive(spark, out), "incedent_id") == [("a",), ("c",)]
    assert rows(manifest_table(spark, out).read(), "response_id") == [(1,), (3,)]
    assert rows(response_quarantine(spark, out).read(), "response_id") == [(4,)]


def test_an_emptied_snapshot_leaves_a_file_with_only_the_header(spark, out):
    archive_incidents(responses(spark, make_snapshot(1, at(0, 10), "a")), out)
    archive_incidents(responses(spark, make_snapshot(2, at(0, 20))), out)
    (file,) = list_data_files(f"{out}/incidents")
    (header,) = csv.reader(io.StringIO(read_gzip_text(file)))
    assert header[-14:] == list(schemas.INCIDENT)


def test_a_replay_changes_no_file_and_new_keys_unzip_none(spark, out):
    def archive(response_id):
        when = at(response_id)
        body = forecast_body(epoch(response_id), alert(time=epoch(response_id)))
        archive_incidents(responses(spark, make_snapshot(response_id, when, "a")), out)
        archive_weather(responses(spark, response(response_id, body, when)), out)
        return set(Path(out).rglob("part-*"))

    files = archive(1)
    for file in Path(out).rglob("*.gz"):
        file.write_text("made unreadable for the test")
    assert archive(1) == files < archive(2)


def test_a_repeated_alert_touches_no_gzip_file_and_a_changed_one_only_its_bucket(
    spark, out
):
    def archive(*sent):
        listed = [
            response(minute, forecast_body(alerts=own), at(minute), city)
            for minute, city, own in sent
        ]
        archive_weather(responses(spark, *listed), out, ["alerts"])
        return list_data_files(f"{out}/alerts")

    files = archive(*[(0, city, alert()) for city in "abcdefghijkl"])
    assert len(files) > 3 and archive((60, "a", alert())) == files
    assert archive((30, "a", alert(expires=epoch(100)))) == files
    assert len(files - archive((90, "a", alert(expires=epoch(200))))) == 1
    found = read_weather_archive(spark, out, "alerts", "a", "2024-11-07T14:00:00")
    assert rows(found, "expires") == [(at(200),)] and len(found.inputFiles()) == 1
    assert read_weather_archive(spark, out, "alerts").count() == 12


def test_records_appended_by_a_stopped_run_are_not_appended_again(spark, out):
    archive_incidents(responses(spark, make_snapshot(1, at(0), "a")), out)
    fail_and_rerun(
        lambda: archive_incidents(responses(spark, make_snapshot(2, at(5), "b")), out),
        write=3,
    )
    assert rows(read_incident_archive(spark, out), "incedent_id") == [("a",), ("b",)]


def test_a_strict_run_writes_nothing_if_a_response_is_rejected(spark, out):
    with pytest.raises(RejectedResponseError):
        archive_incidents(
            responses(spark, make_snapshot(1, at(), "a"), response(2, None)),
            out,
            strict=True,
        )
    assert not Path(out).exists()


def test_the_weather_archive_keeps_nulls_and_the_rest_of_the_day(spark, out):
    def observed(response_id, minute, second, fetched):
        return response(
            response_id,
            forecast_body(epoch(minute, second), temperature=response_id),
            at(fetched),
        )

    archive_weather(
        responses(spark, observed(1, 0, 40, fetched=1), observed(2, 60, 0, fetched=61)),
        out,
    )
    archive_weather(
        responses(
            spark, observed(3, 0, 10, fetched=2), observed(4, 60, 30, fetched=60)
        ),
        out,
    )
    assert rows(read_weather_archive(spark, out, "current"), "ts", "temp") == [
        (epoch(0, 10), 3.0),
        (epoch(60), 2.0),
    ]
    assert rows(
        read_weather_archive(spark, out, "current", "north", "2024-11-07T15:00:00"),
        "temp",
    ) == [(2.0,)]
    (file,) = list_data_files(f"{out}/current")
    record = json.loads(read_gzip_text(file).splitlines()[0])
    assert set(schemas.OBSERVATION) <= set(record) and record["precip_type"] is None


@pytest.mark.parametrize("write", [2, 3, 4, 5, 6])
def test_a_stopped_weather_job_completes_both_archives_without_duplicates(
    spark, out, write
):
    forecasts = responses(
        spark,
        response(1, forecast_body(alerts=[alert(), "see bulletin", alert()])),
        response(2, forecast_body(epoch(60)), at(60)),
    )
    fail_and_rerun(lambda: archive_weather(forecasts, out), write)
    assert read_weather_archive(spark, out, "current").count() == 2
    assert (
        rows(read_weather_archive(spark, out, "alerts"), "uri", "expires")
        == [("u1", at(90))] * 2
    )
    assert rows(
        alert_quarantine(spark, out).read(), "position", "alert", "verdict"
    ) == [(1, '"see bulletin"', "bad_shape")]


def test_incident_objects_have_exact_names_and_text_and_are_replaced_whole(spark, out):
    export_incident_objects(
        responses(
            spark, make_snapshot(1, at(7, 5), "a", "b"), make_snapshot(2, at(12), "c")
        ),
        out,
    )
    export_incident_objects(
        responses(spark, make_snapshot(3, at(7, 42))), f"file://{out}"
    )
    location = str({"type": "Point", "coordinates": [-74.25, 40.5]})
    record = {
        "traffic_model_id": "m1",
        "incedent_id": "c",
        "date": "2024-11-07T14:12:00",
        "magnitude": "Major",
    }
    assert {
        file.name: read_gzip_text(file)
        for file in Path(out, "north/traffic/incident_details").iterdir()
    } == {
        "2024-11-07T14:07:00.csv.gz": csv_text(),
        "2024-11-07T14:12:00.csv.gz": csv_text(record | {"location": location}),
    }


def test_overlapping_requests_to_a_store_keep_each_text_with_its_name():
    store = ObjectStore("mock:///")
    names = [f"{number}.gz" for number in range(200)]
    for version in ("old", "ñew"):
        texts = [f"{version} {name}" for name in names]
        store.for_each(store.put, names, texts)
        assert store.for_each(store.get, names) == texts


def test_a_name_from_the_data_cannot_lead_out_of_the_output(spark, tmp_path):
    root = tmp_path / "deep" / "the störe %41"
    hostile = [
        make_snapshot(i, at(), key=key)
        for i, key in enumerate(["..", "../..", "/top", "", "."])
    ]
    export_incident_objects(responses(spark, *hostile), str(root))
    assert (
        len(list(root.rglob("*.gz")))
        == len(list(tmp_path.rglob("*.gz")))
        == len(hostile)
    )


def test_a_weather_object_has_the_legacy_layout(spark, out):
    export_weather_objects(
        responses(
            spark,
            response(1, forecast_body(epoch(7, 42), precipType="rain"), key="Peña_"),
        ),
        out,
    )
    record = json.loads(
        read_gzip_text(
            f"{out}/traffic/weather/Peña_/current/2024-11-07T14:07:00.json.gz"
        )
    )
    assert list(record) == list(schemas.OBSERVATION)
    assert (record["location"], record["precip_type"]) == (
        '{"coordinates": [40.5, -74.0], "type": "Point"}',
        None,
    )


def test_stored_incident_objects_can_be_loaded_even_if_they_were_never_compressed(
    spark, out
):
    export_incident_objects(
        responses(spark, make_snapshot(1, at(0), "a", "b"), make_snapshot(2, at(5))),
        out,
    )
    plain = csv_text({"incedent_id": "c", "date": "2024-11-07T14:10:00"})
    Path(out, "north/traffic/incident_details/2024-11-07T14:10:00.csv.gz").write_text(
        plain
    )
    for root in (out, f"{out}/north"):
        files = read_incident_objects(
            catalog_store(spark, root, root_region="north"), root
        )
        assert dict(files.dtypes) == schemas.CSV_FILE
        assert rows(
            parse_loaded_rows(validate_uploads(files)), "incedent_id", "date"
        ) == [("a", at()), ("b", at()), ("c", at(10))]


def test_stored_weather_objects_can_be_read_as_archive_rows(spark, out):
    forecasts = responses(
        spark,
        response(1, forecast_body(alerts=[alert(), alert(uri="u2")]), key="New_Ash"),
    )
    for record_type, schema, count in [
        ("current", schemas.WEATHER_ARCHIVE, 1),
        ("alerts", schemas.ALERT_ARCHIVE, 2),
    ]:
        export_weather_objects(forecasts, out, record_type)
        records = read_weather_objects(catalog_store(spark, out), out, record_type)
        assert dict(records.drop("path", "modified_at", "position").dtypes) == schema
        assert rows(records, "city", "ts") == [("New_Ash", epoch())] * count


def test_an_import_sets_damaged_snapshots_aside_and_never_doubles_one(spark, out):
    export_incident_objects(
        responses(
            spark, make_snapshot(1, at(0), "a", "a"), make_snapshot(2, at(5), "b")
        ),
        f"{out}/store",
    )
    # The damage is made up for the test.
    cut = Path(out, "store/north/traffic/incident_details/2024-11-07T14:05:00.csv.gz")
    cut.write_bytes(cut.read_bytes()[:-12])
    history = history_table(spark, f"{out}/history")
    for _ in range(2):
        import_incident_objects(f"{out}/store", history, out)
    assert rows(history.read(), "incedent_id") == [("a",), ("a",)]
    assert rows(file_quarantine(spark, out).read(), "object_key") == [
        (f"traffic/incident_details/{cut.name}",)
    ]


def test_imported_weather_yields_to_what_a_response_stored(spark, out):
    def observed(response_id, minute, temp):
        return response(
            response_id,
            forecast_body(epoch(minute), [alert(), alert()], temperature=temp),
            at(minute),
        )

    past = responses(spark, observed(1, 0, 1), observed(2, 60, 1))
    for record_type in ("current", "alerts"):
        export_weather_objects(past, f"{out}/store", record_type)
    # The damage is made up for the test.
    damaged = {
        "empty.json.gz": b"",
        "binary.json.gz": b"\xff",
        "cut.json.gz": gzip.compress(b'{"ts": '),
    }
    for name, data in damaged.items():
        Path(out, "store/traffic/weather/north/current", name).write_bytes(data)

    archive_weather(responses(spark, observed(3, 60, 2)), out, ["current"])
    for record_type in ("current", "alerts") * 2:
        import_weather_objects(spark, f"{out}/store", out, record_type)
    assert rows(read_weather_archive(spark, out, "current"), "ts", "temp") == [
        (epoch(0), 1.0),
        (epoch(60), 2.0),
    ]
    assert read_weather_archive(spark, out, "alerts").count() == 2
    assert [
        Path(path).name for path, *_ in rows(object_quarantine(spark, out).read())
    ] == sorted(damaged)


def test_an_import_finds_every_region_and_city_in_the_store_and_notes_what_has_none(
    spark, out
):
    store = f"{out}/store"
    owners = ["..", "_never listed", "weather"]
    export_incident_objects(
        responses(spark, *[make_snapshot(1, at(), "a", key=key) for key in owners]),
        store,
    )
    export_weather_objects(
        responses(spark, *[response(2, forecast_body(), key=key) for key in owners]),
        store,
    )
    export_incident_objects(
        responses(spark, make_snapshot(3, at(), "b")), store, folder_per_region=False
    )
    export_incident_objects(
        responses(spark, make_snapshot(4, at(), "c")), f"{store}/backup"
    )
    history = history_table(spark, f"{out}/history")

    import_incident_objects(store, history, out)
    import_weather_objects(spark, store, out)
    assert (
        rows(history.read(), "region")
        == rows(read_weather_archive(spark, out, "current"), "city")
        == [*zip(owners)]
    )
    assert [
        (path.split("/")[0], reason)
        for path, _, reason in rows(object_quarantine(spark, out).read())
    ] == [("backup", "stray"), ("traffic", "no_region")]
    assert rows(import_incident_objects(store, history, out, root_region="wide")) == [
        ("wide", at(), 1)
    ]


def test_a_migration_copies_the_latest_uploads_and_sets_the_damaged_aside(spark, out):
    whole = gzip.compress(b"one", mtime=5) + gzip.compress(b"two")
    # The damage is made up for the test.
    cases = {
        "a/x:1.gz": (whole, "copied", b"onetwo"),
        "a/plain.gz": (b"\xfftext", "compressed", b"\xfftext"),
        "empty.gz": (b"", "compressed", b""),
        "_notes/X.GZ": (whole[:-3], "other", whole[:-3]),
        "cut.gz": (whole[:-3], "damaged", None),
        "checksum.gz": (whole[:-8] + bytes(4) + whole[-4:], "damaged", None),
        **dict.fromkeys(
            ["a/", "/b.gz", "../c.gz", "a/./d.gz"], (whole, "bad_path", None)
        ),
    }
    uploads = [
        {
            "object_id": object_id,
            "path": path,
            "modified_at": at(minute),
            "content": content,
        }
        for path, (latest, *_) in cases.items()
        for object_id, minute, content in [(9, 0, whole), (1, 5, whole), (2, 5, latest)]
    ]
    for _ in range(2):
        report = migrate_store(
            spark,
            make_df(spark, schemas.TABLES["stored_objects"], uploads),
            f"{out}/new",
            out,
        )
    assert rows(report) == [
        (
            path,
            2,
            outcome,
            *(
                (None, None)
                if data is None
                else (len(data), hashlib.sha256(data).hexdigest())
            ),
        )
        for path, (_, outcome, data) in sorted(cases.items())
    ]
    target = Path(out, "new")
    stored = {
        str(file.relative_to(target)): file.read_bytes()
        for file in target.rglob("*")
        if file.is_file()
    }
    assert (
        set(stored) == {path for path, case in cases.items() if case[2] is not None}
        and stored["a/x:1.gz"] == whole
    )
    left_behind = sorted(
        (path, outcome) for path, (_, outcome, data) in cases.items() if data is None
    )
    assert rows(object_quarantine(spark, out).read(), "path", "reason") == left_behind
