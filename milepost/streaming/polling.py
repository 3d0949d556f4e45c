"""Scheduled polling of the live services: incidents every five minutes and weather every hour.

A poller triggers on startup and then at every multiple of its feed's interval, or only ``once``. Each trigger
runs the current tick according to ``clock``. Ticks missed during downtime are not backfilled, because the
services only return current data. Retries run between ticks: a retry that isn't due well before the next
tick is deferred until that tick's initial attempts are archived.
"""

import time
from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from milepost.feeds import INCIDENTS, WEATHER, Feed
from milepost.jobs.poll import iter_incident_poll_rounds, iter_weather_poll_rounds
from milepost.schemas import REGION, Schema
from milepost.sinks.partitioned import PartitionedTable, partition_by_hour
from milepost.sources.fetch import FetchRound
from milepost.sources.tables import read_parquet
from milepost.sources.transports import Transport
from milepost.streaming.runner import start

Clock = Callable[[], float]

# Fraction at the end of each interval during which no retry round is started.
_QUIET_FRACTION = 0.2

_POLL_LOG_SCHEMA: Schema = {
    "request_key": "string",
    "tick_at": "timestamp",
    "outcome": "string",
    "response_id": "bigint",
    "object_key": "string",
}


def poll_incidents_on_schedule(
    spark: SparkSession,
    regions: DataFrame | str,
    transport: Transport,
    output: str,
    feed: Feed = INCIDENTS,
    once: bool = False,
    clock: Clock = time.time,
    store: str | None = None,
    folder_per_region: bool = True,
) -> StreamingQuery:
    """Poll each region's incidents and write them to the archive under ``output`` and the optional legacy ``store``.

    If ``regions`` is a Parquet path, it is reloaded on every tick.
    """

    def poll_tick(tick: DataFrame) -> Iterator[FetchRound]:
        regions_df = (
            read_parquet(spark, regions, REGION)
            if isinstance(regions, str)
            else regions
        )
        return iter_incident_poll_rounds(
            regions_df, tick, transport, output, feed, store, folder_per_region
        )

    return Poller(spark, poll_tick, output, feed, clock).start(once)


def poll_weather_on_schedule(
    spark: SparkSession,
    cities: DataFrame | str,
    transport: Transport,
    output: str,
    feed: Feed = WEATHER,
    once: bool = False,
    clock: Clock = time.time,
    store: str | None = None,
) -> StreamingQuery:
    """Poll each city's conditions and alerts and write them to the archives and the optional legacy ``store``.

    If ``cities`` names a source, it is reloaded on every tick.
    """

    def poll_tick(tick: DataFrame) -> Iterator[FetchRound]:
        return iter_weather_poll_rounds(
            cities, tick, transport, output, feed, store, with_alerts=True
        )

    return Poller(spark, poll_tick, output, feed, clock).start(once)


def poll_log(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table of request outcomes for the poller that writes under ``output``."""
    return PartitionedTable(
        spark,
        f"{output}/polls",
        _POLL_LOG_SCHEMA,
        partition_by_hour("tick_at"),
        ("tick_at", "request_key"),
    )


class _PendingRun(NamedTuple):
    """A tick's remaining fetch ``rounds`` and the earliest start time of the next one."""

    tick: DataFrame
    rounds: Iterator[FetchRound]
    not_before: float


class Poller:
    """Runs each tick's fetch rounds sequentially to avoid concurrent writes to the output."""

    def __init__(
        self,
        spark: SparkSession,
        run: Callable[[DataFrame], Iterator[FetchRound]],
        output: str,
        feed: Feed,
        clock: Clock,
    ) -> None:
        self._spark = spark
        self._run = run
        self._output = output
        self._feed = feed
        self._clock = clock
        self._waiting: deque[_PendingRun] = deque()

    def start(self, once: bool) -> StreamingQuery:
        """Start polling at the feed's interval, or poll ``once`` including all retries."""
        trigger_stream = (
            self._spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return start(
            trigger_stream,
            lambda _batch_df, _batch_id: self.fire(is_last=once),
            self._output,
            self._feed,
            drain=once,
        )

    def fire(self, is_last: bool = False) -> None:
        """Run the current tick's initial attempts, then any retries due before the cutoff (all of them if ``is_last``)."""
        feed = self._feed
        tick_time = int(self._clock() // feed.interval_seconds * feed.interval_seconds)
        tick = self._spark.sql(
            "SELECT ? AS feed, timestamp_seconds(?) AS tick_at", [feed.name, tick_time]
        )
        self._take_round(_PendingRun(tick, self._run(tick), tick_time))
        retry_cutoff = tick_time + (1 - _QUIET_FRACTION) * feed.interval_seconds
        while self._waiting and (
            is_last or max(self._waiting[0].not_before, self._clock()) < retry_cutoff
        ):
            time.sleep(max(0, self._waiting[0].not_before - self._clock()))
            self._take_round(self._waiting.popleft())

    def _take_round(self, pending_run: _PendingRun) -> None:
        fetch_round = next(pending_run.rounds)
        poll_log(self._spark, self._output).replace(
            fetch_round.rows.withColumnsRenamed(
                {"region": "request_key", "city": "request_key"}
            ),
            scope=pending_run.tick.select("tick_at"),
        )
        if not fetch_round.is_last:
            self._waiting.append(
                pending_run._replace(
                    not_before=self._clock() + self._feed.retry_wait_seconds
                )
            )
