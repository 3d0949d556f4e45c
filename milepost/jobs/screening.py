"""The first step of every job: validate the input once, log the result counts and quarantine rejected records."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.responses import require_all_accepted
from milepost.session import cached, checkpoint, meanwhile
from milepost.sinks.quarantine import quarantine_files, quarantine_responses

_log = logging.getLogger(__name__)


@contextmanager
def screened_responses(
    judged: DataFrame, output: str, strict: bool = False
) -> Iterator[DataFrame]:
    """Cache the validated responses so that bodies are parsed once, and quarantine rejected ones concurrently.

    With ``strict``, a rejected response fails the run before anything is written under ``output``.
    """
    with cached(
        judged.withColumn("body", F.when(F.col("verdict") != "ok", F.col("body")))
    ) as cached_responses:
        _log.info(
            "Responses for %s: %s",
            output,
            _count_by_column(cached_responses, "verdict"),
        )
        if strict:
            require_all_accepted(cached_responses)
        with meanwhile(
            cached_responses.sparkSession,
            partial(quarantine_responses, cached_responses, output),
        ):
            yield cached_responses


@contextmanager
def screened_files(judged: DataFrame, output: str) -> Iterator[DataFrame]:
    """Cache the validated CSV files so that each is parsed once, and quarantine invalid ones concurrently."""
    with cached(judged) as cached_files:
        _log.info("Files for %s: %s", output, _count_by_column(cached_files, "outcome"))
        with meanwhile(
            cached_files.sparkSession, partial(quarantine_files, cached_files, output)
        ):
            yield cached_files


def quarantine_rejected_responses(
    judged: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Quarantine the rejected responses under ``output``, and return every response's validation result."""
    with screened_responses(judged.drop("payload"), output, strict) as cached_responses:
        return checkpoint(
            cached_responses.select("response_id", "request_key", "verdict")
        )


def _count_by_column(df: DataFrame, column: str) -> dict[str, int]:
    """Count rows per value of ``column``. This also materializes the cache before two concurrent writes read it."""
    return dict(sorted(df.groupBy(column).count().collect()))
