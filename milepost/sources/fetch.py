"""Send requests from the executors, retry them in rounds, and write the responses to a landing table.

Fetching is a side effect that Spark would repeat whenever it recomputed a stage. Each round's responses are therefore
written to a landing table first, and all downstream steps, including the next round, read from it. Python workers only
send requests: responses are validated in the JVM, and no task blocks waiting for a retry.
"""

import time
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost import schemas
from milepost.feeds import INCIDENTS, MAX_ATTEMPTS, WEATHER, Feed
from milepost.functions.text import redact_keys
from milepost.operators.requests import (
    REQUEST_KEY,
    Schedule,
    build_city_targets,
    fan_out,
    build_region_targets,
)
from milepost.operators.responses import attempt_succeeded
from milepost.session import checkpoint
from milepost.sinks.partitioned import PartitionedTable, partition_by_day
from milepost.sources.tables import repartition_documents
from milepost.sources.transports import TransportResponse, Request, Transport

_SENT_REQUEST_SCHEMA: schemas.Schema = {
    "url": "string",
    "tick_at": "timestamp",
    **schemas.RESPONSE,
}
LANDING_SCHEMA: schemas.Schema = {
    **_SENT_REQUEST_SCHEMA,
    "attempts": "int",
    "outcome": "string",
}

# Response bodies can be large, so limit how many rows a task fetches and emits per batch.
_ROW_BATCH_SIZE = 256


class FetchRound(NamedTuple):
    """The fetch status after ``attempts`` rounds, one row per request. Retries are pending unless ``is_last``."""

    rows: DataFrame
    attempts: int
    is_last: bool


def landing_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the landing table, with one row per attempt. It includes the response columns, so streams can read it too.

    ``outcome`` is ``ok`` or ``failed`` for a request's final attempt and ``retried`` for earlier ones.
    Responses are written by the tasks that fetch them: with a shuffle, losing an executor would resend requests.
    """
    return PartitionedTable(
        spark,
        path,
        LANDING_SCHEMA,
        partition_by_day("tick_at"),
        ("tick_at", "request_key"),
        gather=False,
    )


def fetch_incidents(
    regions_df: DataFrame,
    ticks_df: DataFrame,
    transport: Transport,
    landing_path: str,
    feed: Feed = INCIDENTS,
) -> DataFrame:
    """Fetch incidents for every region and tick into the landing table. See :func:`fetch_in_rounds`."""
    return run_rounds(
        fetch_in_rounds(
            build_region_targets(regions_df, feed),
            ticks_df,
            transport,
            landing_path,
            feed,
        ),
        feed,
    )


def fetch_forecasts(
    cities_df: DataFrame,
    ticks_df: DataFrame,
    transport: Transport,
    landing_path: str,
    feed: Feed = WEATHER,
) -> DataFrame:
    """Fetch forecasts for every city and tick into the landing table. See :func:`fetch_in_rounds`."""
    return run_rounds(
        fetch_in_rounds(
            build_city_targets(cities_df, feed), ticks_df, transport, landing_path, feed
        ),
        feed,
    )


def run_rounds(rounds: Iterable[FetchRound], feed: Feed) -> DataFrame:
    """Run all ``rounds`` with the feed's retry delay between them, and return the final round's rows."""
    for fetch_round in rounds:
        if not fetch_round.is_last:
            time.sleep(feed.retry_wait_seconds)
    return fetch_round.rows


def fetch_in_rounds(
    targets_df: DataFrame,
    ticks_df: DataFrame,
    transport: Transport,
    landing_path: str,
    feed: Feed,
) -> Iterator[FetchRound]:
    """Fetch each target at each tick, skipping recorded attempts. Yield before each retry delay and at the end.

    Each request's row contains its attempt count, its latest outcome and the last response received.
    """
    table = landing_table(ticks_df.sparkSession, landing_path)
    schedule = Schedule.of(ticks_df, feed)
    join_keys = list(REQUEST_KEY)
    pending_df, resumed_df = fan_out(targets_df, schedule.ticks), None

    def read_attempts() -> DataFrame:
        # Each run writes its own files, so this filter lets it skip the rest of the day's data.
        df = table.read(table.partitions(schedule.spans_day)).where(
            schedule.spans("tick_at")
        )
        return df if resumed_df is None else df.join(resumed_df, join_keys, "left_semi")

    # Joining landing rows to the requests is only needed if these ticks already have recorded attempts.
    if not read_attempts().isEmpty():
        pending_df = resumed_df = checkpoint(pending_df)
    with transport.distributor(schedule, feed) as distribute:
        for attempt in range(1, MAX_ATTEMPTS + 1):
            if resumed_df is not None:
                pending_df = pending_df.join(
                    read_attempts().where(F.col("attempts") == attempt),
                    join_keys,
                    "left_anti",
                )
            table.append(
                _send_requests(
                    distribute(pending_df, attempt), transport, feed, attempt
                )
            )
            attempts_df = read_attempts().where(F.col("attempts") <= attempt)
            pending_df = attempts_df.where(
                f"attempts = {attempt} AND outcome = 'retried'"
            ).select(*join_keys)
            if attempt == MAX_ATTEMPTS or pending_df.isEmpty():
                break
            if feed.retry_wait_seconds > 0:
                yield FetchRound(
                    _get_request_status(attempts_df, attempt), attempt, is_last=False
                )
    yield FetchRound(_get_request_status(attempts_df, attempt), attempt, is_last=True)


def _send_requests(
    requests_df: DataFrame, transport: Transport, feed: Feed, attempt: int
) -> DataFrame:
    """Return the landing rows for one attempt per request. Every evaluation of the result resends the requests."""
    send = transport.sender()
    concurrency = transport.requests_in_flight
    schema = StructType.fromDDL(schemas.to_ddl(_SENT_REQUEST_SCHEMA))
    arrow_schema = to_arrow_schema(schema)

    def send_request(request: Request) -> dict:
        try:
            response = send(request, attempt) or TransportResponse(
                None, request["tick_at"], error="no answer"
            )
        except Exception as error:
            # A failed request must not fail the task. Omit the message because it may contain the API key.
            response = TransportResponse(
                None, request["tick_at"], error=type(error).__name__
            )
        return request | response._asdict()

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(concurrency) as pool:
            map_fn = pool.map if concurrency > 1 else map
            for batch in batches:
                for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
                    responses = list(
                        map_fn(
                            send_request,
                            batch.slice(start, _ROW_BATCH_SIZE).to_pylist(),
                        )
                    )
                    yield pa.RecordBatch.from_pylist(responses, arrow_schema)

    outcome = F.when(attempt_succeeded(feed), "ok").otherwise(
        "failed" if attempt == MAX_ATTEMPTS else "retried"
    )
    responses_df = requests_df.mapInArrow(send_batches, schema)
    return responses_df.withColumns(
        {"attempts": F.lit(attempt), "outcome": outcome, "error": redact_keys("error")}
    )


def _get_request_status(attempts_df: DataFrame, attempt: int) -> DataFrame:
    """Return one row per request, including unsuccessful requests only if their latest attempt is ``attempt``."""
    last_response = F.max_by(
        F.struct(*TransportResponse._fields),
        F.struct(F.col("response_id").isNotNull(), "attempts"),
    )
    unsuccessful_df = (
        attempts_df.where("outcome != 'ok'")
        .groupBy(*REQUEST_KEY)
        .agg(
            F.max(F.struct("attempts", "outcome")).alias("latest"),
            last_response.alias("answer"),
        )
        .select(*REQUEST_KEY, "latest.*", "answer.*")
        .where(F.col("attempts") == attempt)
    )
    return repartition_documents(attempts_df.where("outcome = 'ok'")).unionByName(
        unsuccessful_df
    )
