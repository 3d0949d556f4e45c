"""Test warehouse table loads, merges and maintenance. The malformed files are synthetic test data."""

import json
import os

from hypothesis import given
from hypothesis import strategies as st

from milepost import schemas
from milepost.jobs import maintenance, merge, register, reports, warehouse
from milepost.operators.csv_files import (
    build_load_report,
    parse_loaded_rows,
    validate_uploads,
)
from milepost.session import new_table_name
from milepost.sinks.quarantine import file_quarantine
from milepost.sinks.warehouse import history_table, observation_table
from tests.support.builders import (
    at,
    csv_file,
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
    sighting,
)
from tests.support.faults import leave_uncommitted_copy, fail_and_rerun


def make_uploads_df(spark, *files):
    return make_df(spark, schemas.CSV_FILE, files)


def make_history_df(spark, *sightings):
    return make_df(spark, schemas.INCIDENT_HISTORY, sightings)


def test_file_load_is_all_or_nothing(spark):
    valid_csv = csv_text({"delay": "+7"}, {"road": "x\r\ny"})
    cases = [
        ("", "loaded", 0),
        ("any header at all", "loaded", 0),
        ("\r\n" + valid_csv.replace("\r\n", "\n\n").rstrip(), "loaded", 2),
        ('"never closed', "bad_csv", 0),
        (valid_csv + "," * 12, "bad_csv", 0),
        (valid_csv + "," * 14, "bad_csv", 0),
        (valid_csv + "," * 13, "bad_value", 0),
        (csv_text({}, {"date": "2024-11-31T00:00:00"}), "bad_value", 0),
        *[
            (csv_text({}, {"length": value}), "bad_value", 0)
            for value in ("1.0", "1e3", " 1", "١", 2**63)
        ],
    ]
    uploads_df = make_uploads_df(
        spark, *[csv_file(i, case[0], minute=i) for i, case in enumerate(cases)]
    )
    report = rows(
        build_load_report(validate_uploads(uploads_df)),
        "file_id",
        "outcome",
        "rows_loaded",
    )
    assert report == [(i, *case[1:]) for i, case in enumerate(cases)]


def test_invalid_latest_upload_does_not_fall_back_to_earlier_upload(spark):
    uploads_df = make_uploads_df(
        spark,
        csv_file(1, csv_text({})),
        csv_file(2, '"'),
        csv_file(3, csv_text({}), region="south"),
    )
    assert rows(validate_uploads(uploads_df), "file_id", "outcome") == [
        (1, "superseded"),
        (2, "bad_csv"),
        (3, "loaded"),
    ]


@given(st.lists(st.text('a ,"\r\n\\#\t\0\ufeff😀') | st.text(), min_size=100))
def test_arbitrary_text_round_trips_through_csv_load(spark, texts):
    texts = [
        *texts,
        " a ",
        'say "hi", twice',
        '"',
        '""',
        '"\0',
        '\\"',
        "null",
        "NULL",
        "a\nb",
        "a\rb",
        "a\r\nb",
        "",
    ]
    records = [
        {"traffic_model_id": text, "road": text, "length": i}
        for i, text in enumerate(texts)
    ]
    loaded_df = parse_loaded_rows(
        validate_uploads(make_uploads_df(spark, csv_file(1, csv_text(*records))))
    )
    expected = [
        (i, *[text.replace("\r\n", "\n") or None] * 2) for i, text in enumerate(texts)
    ]
    assert rows(loaded_df, "length", "traffic_model_id", "road") == expected


def test_load_is_idempotent_even_after_partial_commit(spark, out):
    table = new_table_name("incidents")
    location = f"{out}/table"
    first_batch = [
        csv_file(1, csv_text({}, {}, {"date": "2024-11-08T00:00:00"})),
        csv_file(2, '"', minute=5),
    ]

    def load(*files):
        return warehouse.load_files(
            validate_uploads(make_uploads_df(spark, *files)), table, out, location
        )

    assert (load(*first_batch), load(*first_batch)) == (3, 0)
    leave_uncommitted_copy(location)
    max(list_data_files(location)).unlink()
    assert load(*first_batch, csv_file(3, csv_text({}), minute=10)) == 2
    assert rows(spark.table(table), "file_id") == [(1,), (1,), (1,), (3,)]
    assert rows(
        file_quarantine(spark, out).read(), "file_id", "content", "outcome"
    ) == [(2, '"', "bad_csv")]


def test_table_missing_from_catalog_is_recovered_from_its_location(spark, out):
    def load(*file_ids):
        uploads_df = make_uploads_df(
            spark,
            *[csv_file(file_id, csv_text({}), minute=file_id) for file_id in file_ids],
        )
        return warehouse.load_files(
            validate_uploads(uploads_df),
            new_table_name("incidents"),
            out,
            f"{out}/table",
        )

    assert (load(1, 2), load(2, 3)) == (2, 1)
    assert rows(spark.read.parquet(f"{out}/table"), "file_id") == [(1,), (2,), (3,)]


def test_relative_table_location_resolves_against_working_directory(spark, out):
    validated_df = validate_uploads(make_uploads_df(spark, csv_file(1, csv_text({}))))
    warehouse.load_files(
        validated_df, new_table_name("incidents"), out, os.path.relpath(f"{out}/table")
    )
    assert len(list_data_files(f"{out}/table")) == 1


def test_rows_in_unregistered_partition_are_not_reloaded(spark, out):
    table = new_table_name("incidents")
    validated_df = validate_uploads(make_uploads_df(spark, csv_file(1, csv_text({}))))
    warehouse.load_files(validated_df, table, out, f"{out}/the table's place")
    spark.sql(f"ALTER TABLE {table} DROP PARTITION (day = '2024-11-07')")
    assert warehouse.load_files(validated_df, table, out) == 0
    assert spark.table(table).count() == 1


def test_backfill_adds_only_missing_snapshots_and_is_idempotent(spark, out):
    table = history_table(spark, f"{out}/history")
    table.overwrite(make_history_df(spark, sighting("held")))
    files_before = list_data_files(table.path)
    missing_row = {"incedent_id": "new", "date": "2024-11-07T14:05:00"}
    uploads_df = make_uploads_df(
        spark,
        csv_file(1, csv_text({"incedent_id": "other"})),
        csv_file(2, csv_text(missing_row, missing_row), 5),
    )
    fail_and_rerun(lambda: warehouse.backfill(uploads_df, table, out), write=2)
    assert warehouse.backfill(uploads_df, table, out).count() == 0
    assert rows(table.read(), "incedent_id") == [("held",), ("new",), ("new",)]
    assert files_before < list_data_files(table.path)


def test_merge_replaces_whole_snapshots_without_rewriting_other_partitions(spark, out):
    table = history_table(spark, f"{out}/history")
    existing_rows = [
        sighting("a"),
        sighting(None),
        sighting("s", region="south"),
        sighting("old", at(days=-1)),
    ]
    table.overwrite(
        make_history_df(spark, *existing_rows, sighting("cleared", at(days=1)))
    )
    files_before = list_data_files(table.path)
    updates_df = responses(
        spark,
        response(1, incident_body(incident("b", d="")), at(0, 30)),
        response(2, incident_body(), at(days=1)),
        response(3, "{x", at(days=-1)),
    )
    fail_and_rerun(lambda: merge.merge_snapshots(updates_df, table, out), write=2)
    assert rows(table.read(), "incedent_id", "description") == [
        ("b", None),
        ("old", None),
        ("s", None),
    ]
    assert {
        file.parent.name for file in files_before & list_data_files(table.path)
    } == {"day=2024-11-06"}


def test_upsert_replaces_all_rows_in_matching_minutes_only(spark, out):
    table = observation_table(spark, f"{out}/observations")
    seconds = (10, 50, 70, 80)
    table.overwrite(
        make_df(
            spark,
            table.schema,
            [{"city": "north", "ts": epoch(0, s), "temp": 1.0} for s in seconds],
        )
    )
    updates_df = responses(
        spark,
        response(1, forecast_body(epoch(0, 30), temperature=None)),
        response(2, forecast_body(epoch(9))),
    )
    assert rows(merge.upsert_observations(updates_df, table, out), "ts", "origin") == [
        (epoch(0, 30), "replaced"),
        (epoch(9), "added"),
    ]
    fail_and_rerun(lambda: merge.upsert_observations(updates_df, table, out), write=2)
    assert rows(table.read(), "ts", "temp") == [
        (epoch(0, 30), None),
        (epoch(0, 70), 1.0),
        (epoch(0, 80), 1.0),
        (epoch(9), 52.25),
    ]


def test_upsert_of_new_minutes_is_append_only(spark, out):
    table = observation_table(spark, f"{out}/observations")
    table.overwrite(make_df(spark, table.schema, [{"city": "north", "ts": epoch()}]))
    files_before = list_data_files(table.path)
    merge.upsert_observations(
        responses(spark, response(1, forecast_body(epoch(60)))), table, out
    )
    assert rows(table.read(), "ts") == [(epoch(),), (epoch(60),)]
    assert files_before < list_data_files(table.path)


def test_late_snapshot_does_not_overwrite_newer_registry_state(spark, out):
    table = register.get_registry_table(spark, out)
    register.build_registry(
        make_history_df(
            spark, sighting("a", at(10), category="Wind", delay=5), sighting("h")
        ),
        table,
    )
    late_df = responses(
        spark,
        response(
            1, incident_body(incident("a", dl=9), incident("n"), incident(None)), at(5)
        ),
    )
    fail_and_rerun(lambda: register.update_registry(late_df, table), write=1)
    assert rows(table.read()) == [
        ("a", at(5), at(10), 9, "Wind", "Minor", "both"),
        ("h", at(0), at(0), None, "Jam", "Minor", "history"),
        ("n", at(5), at(5), None, "Jam", "Major", "new"),
    ]


def test_registry_update_does_not_rewrite_partitions_of_cleared_incidents(spark, out):
    table = register.get_registry_table(spark, out)
    register.build_registry(
        make_history_df(
            spark, sighting("cleared", at(days=-9)), sighting("back", at(days=-5))
        ),
        table,
    )
    files_before = list_data_files(table.path)
    register.update_registry(
        responses(spark, response(1, incident_body(incident("back")))), table
    )
    assert rows(table.read(), "incedent_id", "first_seen", "last_seen") == [
        ("back", at(days=-5), at()),
        ("cleared", at(days=-9), at(days=-9)),
    ]
    assert {
        file.parent.name for file in files_before & list_data_files(table.path)
    } == {"day=2024-10-29"}


def test_compaction_drops_only_exact_duplicates_and_overwrites_output(spark, out):
    maintenance.compact_history(
        make_history_df(spark, sighting("gone", at(days=3))), out
    )
    duplicates_df = make_history_df(
        spark,
        *[sighting("a")] * 3,
        sighting("a", delay=1),
        sighting(None),
        sighting(None, delay=1),
    )
    assert rows(maintenance.compact_history(duplicates_df, out)) == [
        ("north", at().date(), 6, 4, 1)
    ]
    rerun_report_df = maintenance.compact_history(
        history_table(spark, out).read(), f"{out}-again"
    )
    assert rows(rerun_report_df) == [("north", at().date(), 4, 4, 1)]


def test_location_migrations_are_idempotent_and_preserve_other_columns(spark, out):
    expected = {"type": "Point", "coordinates": [20.0, 10.0]}
    weather_row = {
        "city": "Elm",
        "ts": epoch(),
        "location": '{"coordinates": [10, 20], "type": "Point"}',
        "temp": 3.5,
    }
    for migrate, source_df in [
        (
            maintenance.migrate_weather_locations,
            make_df(spark, schemas.WEATHER_ARCHIVE, [weather_row]),
        ),
        (
            maintenance.migrate_incident_locations,
            make_history_df(spark, sighting(None, location=str(expected), road="")),
        ),
    ]:
        remigrated_df = migrate(
            migrate(source_df, f"{out}/{migrate.__name__}/once"),
            f"{out}/{migrate.__name__}/twice",
        )
        assert json.loads(remigrated_df.first().location) == expected
        assert rows(remigrated_df, *source_df.drop("location").columns) == rows(
            source_df.drop("location")
        )


def test_hourly_conditions_rerun_overwrites_only_affected_partitions(spark, out):
    empty_dfs = [
        make_df(spark, schema, [])
        for schema in (schemas.ALERT_ARCHIVE, schemas.INCIDENT_HISTORY, schemas.CITY)
    ]

    def publish(temp, *days):
        readings = [
            {"city": "Elm", "ts": epoch(days=day), "temp": temp} for day in days
        ]
        return reports.publish_hourly_conditions(
            make_df(spark, schemas.WEATHER_ARCHIVE, readings), *empty_dfs, out
        )

    publish(1.0, 0, 1)
    assert rows(publish(2.0, 1), "hour", "temp") == [(at(), 1.0), (at(days=1), 2.0)]


def test_unsorted_multi_partition_input_writes_one_file_per_day(spark, out):
    history_df = make_df(
        spark,
        schemas.INCIDENT_HISTORY,
        [sighting(str(n), at(days=n % 14)) for n in range(1000)],
    )
    maintenance.migrate_incident_locations(history_df.repartition(32), out)
    assert len(list_data_files(out)) == 14
    maintenance.migrate_incident_locations(history_df.repartition(32), out)
    assert len(list_data_files(out)) == 14
