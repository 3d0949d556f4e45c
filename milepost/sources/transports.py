"""Transports that send requests to a live service or replay recorded responses."""

import hashlib
import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any, NamedTuple, Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.feeds import KEY_PLACEHOLDER, MAX_ATTEMPTS, Feed
from milepost.functions.times import MICROS_PER_SECOND
from milepost.operators.requests import REQUEST_KEY, Schedule, join_responses_to_ticks
from milepost.session import cached


class TransportResponse(NamedTuple):
    """The result of a single request attempt."""

    response_id: int | None
    fetched_at: datetime
    status: int | None = None
    http_date: str | None = None
    body: str | None = None
    error: str | None = None


Request = dict[str, Any]

# Takes a request row and the 1-based attempt number. Returns None if there was no response.
Sender = Callable[[Request, int], TransportResponse | None]

# Takes requests and the attempt number, partitions the requests across tasks, and adds any columns the sender needs.
Distributor = Callable[[DataFrame, int], DataFrame]


class Transport(Protocol):
    """Interface for distributing requests and sending them to a service."""

    requests_in_flight: int
    """Maximum number of concurrent requests per task."""

    def distributor(
        self, schedule: Schedule, feed: Feed
    ) -> AbstractContextManager[Distributor]:
        """Return a context manager that provides the distributor for all request attempts in ``schedule``."""

    def sender(self) -> Sender:
        """Return the function that makes one attempt. It runs on executors, so it must be picklable."""


@dataclass(frozen=True)
class HttpTransport:
    """HTTP transport for the live service. The API key is inserted into the URL only at send time."""

    api_key: str = field(repr=False)
    timeout_seconds: float = 30
    tasks: int | None = None
    requests_in_flight: int = 8

    def __post_init__(self) -> None:
        if not self.api_key:
            raise ValueError("The access key is empty.")

    def distributor(
        self, schedule: Schedule, feed: Feed
    ) -> AbstractContextManager[Distributor]:
        """Provide a distributor that limits concurrent requests to ``tasks`` times ``requests_in_flight``."""
        num_tasks = (
            self.tasks or schedule.ticks.sparkSession.sparkContext.defaultParallelism
        )
        return nullcontext(
            lambda requests_df, _attempt: requests_df.repartition(
                num_tasks, *REQUEST_KEY
            )
        )

    def sender(self) -> Sender:
        return self._send

    def _send(self, request: Request, attempt: int) -> TransportResponse:
        attempt_key = repr(
            (
                request["request_key"],
                request["url"],
                request["tick_at"].timestamp(),
                attempt,
            )
        )
        response_id = int.from_bytes(
            hashlib.blake2b(attempt_key.encode(), digest_size=8).digest(), signed=True
        )
        try:
            status, http_date, body = self._get(request["url"])
        except (OSError, ValueError, http.client.HTTPException) as error:
            return TransportResponse(
                response_id,
                datetime.now(UTC),
                error=self._hide_key(f"{type(error).__name__}: {error}"),
            )
        return TransportResponse(
            response_id, datetime.now(UTC), status, http_date, self._hide_key(body)
        )

    def _get(self, url: str) -> tuple[int, str | None, str]:
        authenticated_url = self._quoted_key.join(url.rsplit(KEY_PLACEHOLDER, 1))
        try:
            response = urllib.request.urlopen(
                authenticated_url, timeout=self.timeout_seconds
            )
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return (
                response.status,
                response.headers.get("Date"),
                response.read().decode("utf-8-sig", "replace"),
            )

    @property
    def _quoted_key(self) -> str:
        return urllib.parse.quote(self.api_key, safe="")

    def _hide_key(self, text: str) -> str:
        return text.replace(self._quoted_key, "***").replace(self.api_key, "***")


@dataclass(frozen=True)
class RecordedTransport:
    """Transport that replays recorded responses, for dry runs and offline reprocessing.

    Successive attempts receive, in order, the responses recorded for the request's key within one polling interval
    after its tick. Once those are exhausted, attempts time out. Only responses in the schedule's time range
    are read, and they are matched to requests with a join, so the recording can be any size.
    """

    responses: DataFrame
    requests_in_flight: int = 1
    max_broadcast_ticks: int = 250_000

    @contextmanager
    def distributor(self, schedule: Schedule, feed: Feed) -> Iterator[Distributor]:
        join_keys = ["request_key", "tick_at"]
        # Broadcast small schedules: Spark can't estimate the tick count and would shuffle every response body.
        ticks_df = (
            F.broadcast(schedule.ticks)
            if schedule.count <= self.max_broadcast_ticks
            else schedule.ticks
        )
        in_range_df = self.responses.filter(
            schedule.spans("fetched_at", feed.interval_seconds * MICROS_PER_SECOND)
        )
        ranked_df = (
            join_responses_to_ticks(in_range_df, ticks_df, feed)
            .withColumn(
                "attempt",
                F.row_number().over(
                    Window.partitionBy(*join_keys).orderBy("fetched_at", "response_id")
                ),
            )
            .filter(F.col("attempt") <= MAX_ATTEMPTS)
            .select(
                *join_keys,
                "attempt",
                F.struct(*TransportResponse._fields).alias("recorded"),
            )
        )
        with cached(ranked_df) as recorded_df:
            yield lambda requests_df, attempt: requests_df.join(
                recorded_df.filter(F.col("attempt") == attempt), join_keys, "left"
            )

    def sender(self) -> Sender:
        return _replay


def _replay(request: Request, _attempt: int) -> TransportResponse | None:
    return request["recorded"] and TransportResponse(**request["recorded"])
