"""Run Milepost's jobs, streams and named queries from the command line."""

import argparse
import inspect
import logging
import os
import textwrap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from milepost import schemas
from milepost.feeds import INCIDENTS, WEATHER
from milepost.jobs import (
    archive,
    export,
    maintenance,
    merge,
    register,
    reports,
    store_migration,
    takeover,
    warehouse,
)
from milepost.jobs.learning import MODEL_SPECS
from milepost.operators.forecasts import ALERTS, CURRENT
from milepost.plans.catalog import named_queries
from milepost.session import build_session
from milepost.sinks.warehouse import history_table, observation_table
from milepost.sources.cities import read_cities
from milepost.sources.tables import read_landing_stream, read_parquet, read_tables
from milepost.sources.transports import HttpTransport
from milepost.streaming import archives, incidents, outages, polling, weather

_COMMANDS: dict[str, Callable[..., None]] = {}

_SINGLE_FEED_STREAMS = {
    "incident-archive": archives.stream_incidents,
    "weather-archive": archives.stream_weather,
    "open-incidents": incidents.stream_open_incidents,
    "window-counts": incidents.stream_window_counts,
    "episodes": incidents.stream_episodes,
    "new-alerts": weather.stream_new_alerts,
}

# Help text is shared because each option has the same meaning across commands.
_OPTION_HELP = {
    "alerts": "work on alerts instead of current conditions",
    "cities": "the city list: a JDBC URL, table:<catalog table> or a Parquet location",
    "data": "a folder that holds the tables as <name>.parquet",
    "drain": "work off what has landed and end, instead of running on the feed's cadence",
    "feed": "'incidents' or 'weather'",
    "history": "the location of the incident history",
    "incident_landing": "the folder in which incident responses land",
    "key_variable": "the environment variable that holds the access key",
    "landing": "the folder in which Parquet files land",
    "location": "where the catalog table is created if it is missing",
    "model": "the location of the saved model",
    "name": "which one to run; an unknown name lists the choices",
    "observations": "the location of the observation table",
    "once": "run the tick that is due and end",
    "output": "the location under which the command writes",
    "quarantine": "the location under which rejected input is set aside",
    "rebuild_from": "an incident history from which to build the register first",
    "regions": "the Parquet table of regions and their bounding boxes",
    "retry_wait": "the seconds to wait before a retry (default: %(default)s)",
    "root_region": "the region of the snapshots that lie in no region's folder",
    "single_region": "the store belongs to one region and has no folder per region",
    "source": "the Parquet file or folder to read",
    "store": "the root of the store that has one gzip object per minute",
    "strict": "fail on any rejected response instead of quarantining it",
    "table": "the name of the catalog table",
    "target": "the root of the store to copy to",
    "url": "the service's base address",
    "weather_landing": "the folder in which forecast responses land",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse arguments and run a subcommand. Its options are derived from the function of the same name."""
    parser = argparse.ArgumentParser(prog="milepost", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if it isn't configured elsewhere"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in _COMMANDS.items():
        _add_options(
            subparsers.add_parser(
                name, help=function.__doc__, description=function.__doc__
            ),
            function,
        )
    subparsers.add_parser(
        "queries", help="List the named queries and what each returns."
    )
    options = vars(parser.parse_args(argv))
    if options["command"] == "queries":
        print(_describe_queries())
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("milepost").setLevel(logging.INFO)
    command = _COMMANDS[options.pop("command")]
    master = options.pop("master")
    command(spark or build_session(master), **options)


def _command(function: Callable[..., None]) -> Callable[..., None]:
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@_command
def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query on a directory of tables, and show the first rows or write the result to a new Parquet path."""
    result = _resolve_choice(named_queries(), name)(spark, data)
    if output is None:
        result.show()
    else:
        result.write.parquet(output)


@_command
def poll_incidents(
    spark: SparkSession,
    regions: str,
    url: str,
    key_variable: str,
    output: str,
    once: bool,
    retry_wait: float = INCIDENTS.retry_wait_seconds,
    store: str | None = None,
    single_region: bool = False,
) -> None:
    """Poll the incident service every five minutes, using the API key from an environment variable."""
    feed = replace(INCIDENTS, base_url=url, retry_wait_seconds=retry_wait)
    polling.poll_incidents_on_schedule(
        spark,
        regions,
        _create_http_transport(key_variable),
        output,
        feed,
        once,
        store=store,
        folder_per_region=not single_region,
    ).awaitTermination()


@_command
def poll_weather(
    spark: SparkSession,
    cities: str,
    url: str,
    key_variable: str,
    output: str,
    once: bool,
    retry_wait: float = WEATHER.retry_wait_seconds,
    store: str | None = None,
) -> None:
    """Poll the weather service every hour for the cities in a JDBC database, catalog table or Parquet path."""
    feed = replace(WEATHER, base_url=url, retry_wait_seconds=retry_wait)
    polling.poll_weather_on_schedule(
        spark,
        cities,
        _create_http_transport(key_variable),
        output,
        feed,
        once,
        store=store,
    ).awaitTermination()


@_command
def archive_incidents(
    spark: SparkSession, source: str, output: str, strict: bool
) -> None:
    """Write landed incident responses to the gzip CSV archive."""
    archive.incident_pipeline(spark, source, output, strict)


@_command
def archive_weather(
    spark: SparkSession, source: str, output: str, strict: bool
) -> None:
    """Write landed forecasts to the current-weather and alert archives."""
    archive.weather_pipeline(spark, source, output, strict=strict)


@_command
def export_incidents(
    spark: SparkSession, source: str, output: str, single_region: bool
) -> None:
    """Export landed responses as one legacy gzip CSV object per snapshot."""
    export.export_incident_objects(
        _responses(spark, source), output, folder_per_region=not single_region
    )


@_command
def export_weather(spark: SparkSession, source: str, output: str, alerts: bool) -> None:
    """Export observations or alerts as one legacy gzip JSON object per city and minute."""
    export.export_weather_objects(
        _responses(spark, source), output, ALERTS if alerts else CURRENT
    )


@_command
def import_incidents(
    spark: SparkSession,
    store: str,
    history: str,
    quarantine: str,
    root_region: str | None = None,
) -> None:
    """Import snapshots from a legacy object store, skipping those already in the incident history."""
    takeover.import_incident_objects(
        store, history_table(spark, history), quarantine, root_region
    )


@_command
def import_weather(spark: SparkSession, store: str, output: str, alerts: bool) -> None:
    """Import observations or alerts from a legacy object store into the weather archive."""
    takeover.import_weather_objects(spark, store, output, ALERTS if alerts else CURRENT)


@_command
def migrate_store(
    spark: SparkSession, store: str, target: str, quarantine: str
) -> None:
    """Copy all objects from one legacy store to another, preserving their names, and show counts by outcome."""
    store_migration.migrate_store(spark, store, target, quarantine).groupBy(
        "outcome"
    ).count().show()


@_command
def load_warehouse(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    location: str | None = None,
) -> None:
    """Append uploaded CSV snapshots to a catalog table."""
    warehouse.load_incident_table(spark, source, table, quarantine, location)


@_command
def backfill_history(
    spark: SparkSession, source: str, history: str, quarantine: str
) -> None:
    """Backfill missing snapshots in the incident history from uploaded CSV files."""
    warehouse.backfill(
        read_parquet(spark, source, schemas.CSV_FILE),
        history_table(spark, history),
        quarantine,
    )


@_command
def merge_history(
    spark: SparkSession, source: str, history: str, quarantine: str
) -> None:
    """Merge snapshots from landed responses into the incident history."""
    merge.merge_snapshots(
        _responses(spark, source), history_table(spark, history), quarantine
    )


@_command
def upsert_weather(
    spark: SparkSession, source: str, observations: str, quarantine: str
) -> None:
    """Upsert observations from landed forecasts into the observation table."""
    merge.upsert_observations(
        _responses(spark, source), observation_table(spark, observations), quarantine
    )


@_command
def update_register(
    spark: SparkSession, source: str, output: str, rebuild_from: str | None = None
) -> None:
    """Merge landed responses into the incident registry, optionally rebuilding it from an incident history first."""
    table = register.get_registry_table(spark, output)
    if rebuild_from is not None:
        register.build_registry(
            read_parquet(spark, rebuild_from, schemas.INCIDENT_HISTORY), table
        )
    register.update_registry(_responses(spark, source), table)


@_command
def compact_history(spark: SparkSession, source: str, output: str) -> None:
    """Copy an incident history, partitioning by day and dropping exact duplicates."""
    maintenance.compact_history(
        read_parquet(spark, source, schemas.INCIDENT_HISTORY), output
    )


@_command
def migrate_locations(spark: SparkSession, feed: str, source: str, output: str) -> None:
    """Copy the 'incidents' or 'weather' feed's table, converting its locations to GeoJSON."""
    jobs = {
        INCIDENTS.name: maintenance.migrate_incident_locations,
        WEATHER.name: maintenance.migrate_weather_locations,
    }
    _resolve_choice(jobs, feed)(spark.read.parquet(source), output)


@_command
def publish_conditions(spark: SparkSession, data: str, output: str) -> None:
    """Write weather, alerts and new incidents per city and hour, overwriting the days covered by the input."""
    tables = read_tables(
        spark, data, "weather_archive", "alert_archive", "incident_history", "cities"
    )
    reports.publish_hourly_conditions(*tables, output)


@_command
def publish_id_summaries(spark: SparkSession, source: str, output: str) -> None:
    """Write HyperLogLog sketches of incident IDs per region and day, overwriting the days covered by the input."""
    reports.publish_id_sketches(
        read_parquet(spark, source, schemas.INCIDENT_HISTORY), output
    )


@_command
def train(spark: SparkSession, name: str, data: str, model: str) -> None:
    """Train a model on all labeled data in a directory of tables, and save it to a new path."""
    _resolve_choice(MODEL_SPECS, name).train(spark, data, model)


@_command
def score(spark: SparkSession, name: str, data: str, model: str, output: str) -> None:
    """Apply a saved model to a directory of tables, and write the result to a new Parquet path."""
    _resolve_choice(MODEL_SPECS, name).score(spark, data, model).write.parquet(output)


@_command
def stream(
    spark: SparkSession, name: str, landing: str, output: str, drain: bool
) -> None:
    """Stream one feed's landed responses into an archive or a live view."""
    _resolve_choice(_SINGLE_FEED_STREAMS, name)(
        read_landing_stream(spark, landing, schemas.RESPONSE), output, drain
    ).awaitTermination()


@_command
def stream_incident_objects(
    spark: SparkSession,
    landing: str,
    store: str,
    output: str,
    drain: bool,
    single_region: bool,
) -> None:
    """Stream incident snapshots from landed responses to a legacy object store."""
    responses = read_landing_stream(spark, landing, schemas.RESPONSE)
    archives.stream_incident_objects(
        responses, store, output, drain, not single_region
    ).awaitTermination()


@_command
def stream_weather_objects(
    spark: SparkSession, landing: str, store: str, output: str, drain: bool
) -> None:
    """Stream observations and alerts from landed forecasts to a legacy object store."""
    responses = read_landing_stream(spark, landing, schemas.RESPONSE)
    archives.stream_weather_objects(responses, store, output, drain).awaitTermination()


@_command
def stream_warehouse(
    spark: SparkSession,
    landing: str,
    table: str,
    output: str,
    drain: bool,
    location: str | None = None,
) -> None:
    """Append CSV snapshots to a catalog table as they are uploaded."""
    files = read_landing_stream(spark, landing, schemas.CSV_FILE)
    archives.stream_warehouse_load(
        files, table, output, location, drain
    ).awaitTermination()


@_command
def stream_outages(
    spark: SparkSession,
    incident_landing: str,
    weather_landing: str,
    output: str,
    drain: bool,
) -> None:
    """Continuously update a table of outages for both feeds."""
    feed_streams = [
        read_landing_stream(spark, landing, schemas.RESPONSE)
        for landing in (incident_landing, weather_landing)
    ]
    outages.stream_outages(*feed_streams, output, drain).awaitTermination()


@_command
def stream_incident_weather(
    spark: SparkSession,
    incident_landing: str,
    weather_landing: str,
    cities: str,
    output: str,
    drain: bool,
) -> None:
    """Stream both feeds and enrich each incident sighting with the latest weather for its nearest city."""
    feed_streams = [
        read_landing_stream(spark, landing, schemas.RESPONSE)
        for landing in (incident_landing, weather_landing)
    ]
    weather.stream_incident_weather(
        *feed_streams, read_cities(spark, cities), output, drain
    ).awaitTermination()


def _add_options(
    parser: argparse.ArgumentParser, function: Callable[..., None]
) -> None:
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        help_text = _OPTION_HELP[parameter.name]
        if parameter.annotation is bool:
            parser.add_argument(flag, action="store_true", help=help_text)
        elif parameter.annotation is float:
            parser.add_argument(
                flag, type=float, default=parameter.default, help=help_text
            )
        else:
            parser.add_argument(
                flag, required=parameter.default is parameter.empty, help=help_text
            )


def _describe_queries() -> str:
    descriptions = (
        f"{name}\n{textwrap.indent(inspect.getdoc(query_fn), '    ')}"
        for name, query_fn in named_queries().items()
    )
    return "\n\n".join(descriptions)


def _resolve_choice[Choice](choices: Mapping[str, Choice], name: str) -> Choice:
    if name not in choices:
        raise SystemExit(
            f"Unknown name {name!r}. Choose one of: {', '.join(sorted(choices))}"
        )
    return choices[name]


def _create_http_transport(key_variable: str) -> HttpTransport:
    if not os.environ.get(key_variable):
        raise SystemExit(
            f"The environment variable {key_variable} holds no access key."
        )
    return HttpTransport(os.environ[key_variable])


def _responses(spark: SparkSession, source: str) -> DataFrame:
    return read_parquet(spark, source, schemas.RESPONSE)
