"""Smoke tests for every CLI command. The access key and service URL are dummy values."""

import re
from pathlib import Path

import pytest

from milepost import cli
from milepost.plans.catalog import named_queries
from milepost.session import new_table_name
from tests.support.builders import (
    alert,
    csv_file,
    csv_text,
    forecast_body,
    incident,
    incident_body,
    response,
    sighting,
    write_tables,
)

INCIDENTS = "{data}/incident_responses.parquet"
FORECASTS = "{data}/forecast_responses.parquet"
FILES = "{data}/incident_csv_files.parquet"
HISTORY = "{data}/incident_history.parquet"
CITIES = "{data}/cities.parquet"
POLL_ARGS = "--url nowhere://service --key-variable MADE_UP_KEY --output {out} --once --retry-wait 0"
DRAIN_ARGS = "--output {out} --drain"
INCIDENT_WEATHER_ARGS = (
    f"--incident-landing {INCIDENTS}* --weather-landing {FORECASTS}* {DRAIN_ARGS}"
)

COMMANDS = [
    ("query --name incident_rows --data {data} --output {out}", "part-*"),
    (
        f"poll-incidents --regions {{data}}/poll_regions.parquet {POLL_ARGS}",
        "polls/*/part-*",
    ),
    (f"poll-weather --cities {CITIES} {POLL_ARGS}", "polls/*/part-*"),
    (
        f"archive-incidents --source {INCIDENTS} --output {{out}} --strict",
        "incidents/*/*/*.csv.gz",
    ),
    (f"archive-weather --source {FORECASTS} --output {{out}}", "alerts/*/*/*.json.gz"),
    (
        f"export-incidents --source {INCIDENTS} --output {{out}}",
        "north/traffic/incident_details/*.csv.gz",
    ),
    (
        f"export-weather --source {FORECASTS} --output {{out}} --alerts",
        "traffic/weather/north/alerts/*.json.gz",
    ),
    (
        f"load-warehouse --source {FILES} --table {{table}} --quarantine {{out}} --location {{out}}/t",
        "t/*/part-*",
    ),
    (
        f"backfill-history --source {FILES} --history {{out}}/t --quarantine {{out}}",
        "t/*/part-*",
    ),
    (
        f"merge-history --source {INCIDENTS} --history {{out}}/t --quarantine {{out}}",
        "t/*/part-*",
    ),
    (
        f"upsert-weather --source {FORECASTS} --observations {{out}}/t --quarantine {{out}}",
        "t/*/part-*",
    ),
    (
        f"update-register --source {INCIDENTS} --output {{out}} --rebuild-from {HISTORY}",
        "*/part-*",
    ),
    (f"compact-history --source {HISTORY} --output {{out}}", "*/part-*"),
    (
        f"migrate-locations --feed incidents --source {HISTORY} --output {{out}}",
        "*/part-*",
    ),
    (f"publish-id-summaries --source {HISTORY} --output {{out}}", "day=*/part-*"),
    (
        f"stream --name new-alerts --landing {FORECASTS}* --output {{out}} --drain",
        "new_alerts/*/part-*",
    ),
    (
        f"stream-warehouse --landing {FILES}* --table {{table}} --location {{out}}/t {DRAIN_ARGS}",
        "t/*/part-*",
    ),
    (
        f"stream-incident-objects --landing {INCIDENTS}* --store {{out}}/s --single-region {DRAIN_ARGS}",
        "s/traffic/*/*.gz",
    ),
    (
        f"stream-weather-objects --landing {FORECASTS}* --store {{out}}/s {DRAIN_ARGS}",
        "s/traffic/weather/*/alerts/*.gz",
    ),
    (f"stream-outages {INCIDENT_WEATHER_ARGS}", "attempts/*/*/part-*"),
    (
        f"stream-incident-weather --cities {CITIES} {INCIDENT_WEATHER_ARGS}",
        "sightings/*/part-*",
    ),
]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        cities=[{"city_name": "north", "lon": 1.0, "lat": 2.0}],
        poll_regions=[{"region": "north", "bounding_box": "1,2,3,4"}],
        incident_responses=[response(1, incident_body(incident()))],
        forecast_responses=[response(2, forecast_body(alerts=alert()))],
        incident_csv_files=[csv_file(3, csv_text({}))],
        incident_history=[sighting("a")],
    )


@pytest.mark.parametrize(
    ("command", "written"),
    COMMANDS,
    ids=[command.split()[0] for command, _ in COMMANDS],
)
def test_command_writes_its_output(spark, data, out, monkeypatch, command, written):
    monkeypatch.setenv("MADE_UP_KEY", "FAKE1")
    cli.main(
        command.format(data=data, out=out, table=new_table_name("incidents")).split(),
        spark,
    )
    assert list(Path(out).glob(written))


def test_exported_store_can_be_migrated_and_imported(spark, data, out):
    for command in [
        f"export-incidents --source {INCIDENTS} --output {{out}}/s --single-region",
        f"export-weather --source {FORECASTS} --output {{out}}/s",
        "migrate-store --store {out}/s --target {out}/t --quarantine {out}",
        "import-incidents --store {out}/t --root-region north --history {out}/h --quarantine {out}",
        "import-weather --store {out}/t --output {out}",
    ]:
        cli.main(command.format(data=data, out=out).split(), spark)
    assert list(Path(out).glob("h/*/part-*")) and list(
        Path(out).glob("current/*/*/part-*")
    )


def test_publish_conditions_partitions_output_by_day(spark, awkward_dir, out):
    cli.main(["publish-conditions", "--data", str(awkward_dir), "--output", out], spark)
    assert list(Path(out).glob("day=*/part-*"))


@pytest.mark.parametrize(
    ("name", "answer"),
    [
        ("duration", "predicted_minutes"),
        ("magnitude", "predicted"),
        ("risk", "risk"),
        ("regimes", "regime"),
    ],
)
def test_trained_model_scores_unseen_data(
    spark, sample_dir, awkward_dir, out, name, answer
):
    model_args = ["--name", name, "--model", f"{out}/model"]
    cli.main(["train", *model_args, "--data", str(sample_dir)], spark)
    cli.main(
        ["score", *model_args, "--data", str(awkward_dir), "--output", f"{out}/scores"],
        spark,
    )
    predictions = {row[answer] for row in spark.read.parquet(f"{out}/scores").collect()}
    assert len(predictions) > 1 and None not in predictions


def test_every_query_is_listed_with_a_description(capsys):
    cli.main(["queries"])
    assert re.findall(
        r"^(\w+)\n    \w.+\.\n\n    \S", capsys.readouterr().out, re.MULTILINE
    ) == list(named_queries())


def test_documentation_lists_every_query():
    section = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "queries.md")
        .read_text()
        .partition("## Named queries")[2]
    )
    assert re.findall(r"^\| `(\w+)`", section, re.MULTILINE) == list(named_queries())


def test_unknown_query_and_missing_access_key_exit_with_error_message(spark, data, out):
    with pytest.raises(SystemExit, match="Choose one of: .*incident_rows"):
        cli.main(["query", "--name", "incidents", "--data", str(data)], spark)
    with pytest.raises(SystemExit, match="MADE_UP_KEY holds no access key"):
        cli.main(
            f"poll-weather --cities {CITIES} {POLL_ARGS}".format(
                data=data, out=out
            ).split(),
            spark,
        )
