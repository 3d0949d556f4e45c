"""End-to-end ingestion of both feeds: plan requests, fetch, land, validate and archive.

All data is written under one output location. Each round's responses are archived before waiting for the next
retry, so a failing request doesn't block the others. A rerun resumes from the responses that have already landed.
"""

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.feeds import INCIDENTS, WEATHER, Feed
from milepost.functions.text import weather_archive_key
from milepost.functions.times import format_minute
from milepost.jobs.archive import write_weather_archives
from milepost.jobs.export import export_forecasts, export_snapshots
from milepost.jobs.screening import screened_responses
from milepost.operators.forecasts import (
    CURRENT,
    RECORD_TYPES,
    validate_forecast_responses,
)
from milepost.operators.incidents import (
    build_incident_snapshots,
    validate_incident_responses,
)
from milepost.operators.requests import (
    REQUEST_KEY,
    build_city_targets,
    build_region_targets,
)
from milepost.operators.responses import filter_accepted
from milepost.operators.rows import union_all
from milepost.session import checkpoint
from milepost.sinks.incident_archive import (
    manifest_table,
    record_table,
    write_incident_archive,
)
from milepost.sinks.weather_archive import weather_archive
from milepost.sources.cities import read_cities
from milepost.sources.fetch import FetchRound, fetch_in_rounds, run_rounds
from milepost.sources.transports import Transport


def poll_incidents(
    regions: DataFrame,
    ticks: DataFrame,
    transport: Transport,
    output: str,
    feed: Feed = INCIDENTS,
    store: str | None = None,
) -> DataFrame:
    """Archive a snapshot per region and tick, export it to the legacy ``store`` if given, and report on each request.

    ``outcome`` is ``fetch_failed``, ``rejected``, ``replaced`` (by a later response for the same minute) or
    ``stored``. ``n_rows`` is counted from the archive.
    """
    return run_rounds(
        iter_incident_poll_rounds(regions, ticks, transport, output, feed, store), feed
    )


def poll_weather(
    cities: DataFrame | str,
    ticks: DataFrame,
    transport: Transport,
    output: str,
    feed: Feed = WEATHER,
    store: str | None = None,
    with_alerts: bool = False,
) -> DataFrame:
    """Archive each city's current conditions at every tick, and report as :func:`poll_incidents` does.

    ``cities`` is a DataFrame or a source for :func:`read_cities`. ``ts`` and ``temp`` are read from the archive.
    """
    return run_rounds(
        iter_weather_poll_rounds(
            cities, ticks, transport, output, feed, store, with_alerts
        ),
        feed,
    )


def iter_incident_poll_rounds(
    regions: DataFrame,
    ticks: DataFrame,
    transport: Transport,
    output: str,
    feed: Feed,
    store: str | None,
    folder_per_region: bool = True,
) -> Iterator[FetchRound]:
    """Iterate over the rounds of :func:`poll_incidents`, leaving retry delays to the caller.

    A request's outcome may be ``retrying`` until the final round.
    """
    spark = ticks.sparkSession

    def write_responses(validated: DataFrame) -> None:
        write_incident_archive(build_incident_snapshots(validated), output)
        if store is not None:
            export_snapshots(
                build_incident_snapshots(validated),
                store,
                folder_per_region,
                ledger=output,
            )

    def build_report(requests: DataFrame) -> DataFrame:
        snapshot_keys = filter_accepted(requests).select(
            F.col("request_key").alias("region"), format_minute("time").alias("date")
        )
        partitions = manifest_table(spark, output).touched_by(snapshot_keys)
        row_counts = (
            record_table(spark, output).read(partitions).groupBy("response_id").count()
        )
        archived = (
            manifest_table(spark, output)
            .read(partitions)
            .join(row_counts, "response_id", "left")
            .selectExpr("response_id", "object_key", "coalesce(count, 0) AS n_rows")
        )
        return requests.join(archived, "response_id", "left").select(
            F.col("request_key").alias("region"),
            "tick_at",
            _request_outcome(),
            "response_id",
            "object_key",
            "n_rows",
        )

    fetch_rounds = fetch_in_rounds(
        build_region_targets(regions, feed), ticks, transport, f"{output}/landing", feed
    )
    return _process_rounds(
        fetch_rounds, validate_incident_responses, write_responses, build_report, output
    )


def iter_weather_poll_rounds(
    cities: DataFrame | str,
    ticks: DataFrame,
    transport: Transport,
    output: str,
    feed: Feed,
    store: str | None,
    with_alerts: bool,
) -> Iterator[FetchRound]:
    """Iterate over the rounds of :func:`poll_weather`, leaving retry delays to the caller."""
    spark = ticks.sparkSession
    record_types = RECORD_TYPES if with_alerts else [CURRENT]

    def write_responses(validated: DataFrame) -> None:
        write_weather_archives(validated, output, record_types)
        if store is not None:
            for record_type in record_types:
                export_forecasts(validated, store, record_type, ledger=output)

    def build_report(requests: DataFrame) -> DataFrame:
        observation_keys = filter_accepted(requests).selectExpr(
            "request_key AS city", "time AS ts"
        )
        archived = weather_archive(spark, output, CURRENT).read_with_origin(
            observation_keys
        )
        object_key = weather_archive_key("city", F.lit(CURRENT), "ts").alias(
            "object_key"
        )
        return requests.join(
            archived.select("response_id", object_key, "ts", "temp"),
            "response_id",
            "left",
        ).select(
            F.col("request_key").alias("city"),
            "url",
            "tick_at",
            _request_outcome(),
            "response_id",
            "object_key",
            "ts",
            "temp",
        )

    targets = build_city_targets(
        read_cities(spark, cities) if isinstance(cities, str) else cities, feed
    )
    fetch_rounds = fetch_in_rounds(targets, ticks, transport, f"{output}/landing", feed)
    return _process_rounds(
        fetch_rounds, validate_forecast_responses, write_responses, build_report, output
    )


def _process_rounds(
    fetch_rounds: Iterable[FetchRound],
    validate: Callable[[DataFrame], DataFrame],
    write_responses: Callable[[DataFrame], None],
    build_report: Callable[[DataFrame], DataFrame],
    output: str,
) -> Iterator[FetchRound]:
    """Validate and write each round's new responses, then yield a cumulative report on all requests."""
    validation_results, processed_attempts = [], 0
    for fetch_round in fetch_rounds:
        new_responses = fetch_round.rows.filter(
            f"outcome = 'ok' AND attempts > {processed_attempts}"
        )
        with screened_responses(validate(new_responses), output) as validated:
            write_responses(validated)
            validation_results.append(
                checkpoint(
                    validated.selectExpr(
                        *REQUEST_KEY, "response_id", "verdict", "data_time AS time"
                    )
                )
            )
        unsuccessful_requests = fetch_round.rows.filter("outcome != 'ok'").select(
            *REQUEST_KEY, "outcome"
        )
        processed_attempts = fetch_round.attempts
        yield fetch_round._replace(
            rows=build_report(
                union_all(validation_results).unionByName(
                    unsuccessful_requests, allowMissingColumns=True
                )
            )
        )


def _request_outcome() -> Column:
    return F.expr("""CASE WHEN outcome = 'retried' THEN 'retrying'
                WHEN outcome = 'failed' THEN 'fetch_failed'
                WHEN verdict != 'ok' THEN 'rejected'
                WHEN object_key IS NULL THEN 'replaced'
                ELSE 'stored' END AS outcome""")
