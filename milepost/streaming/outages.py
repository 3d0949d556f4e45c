"""Streaming outage detection: runs of consecutive failed attempts for a region or city.

Attempts are logged without response bodies, partitioned by hour and key bucket. For each key in a micro-batch, runs
are recomputed from that key's earliest hour in the batch, which is usually the current hour. The only earlier state
needed is the failure run that extends into that hour, so runs that cross an hour boundary are stored in a separate
state table with their per-hour aggregates. Runs for other keys are unchanged.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost.feeds import INCIDENTS, MAX_ATTEMPTS
from milepost.functions.times import HOUR, format_hour, time_slot
from milepost.operators.responses import union_feeds, classify_request_failure
from milepost.operators.rows import RESPONSE_ORDER
from milepost.operators.sequences import RunMerger
from milepost.schemas import Schema
from milepost.session import checkpoint
from milepost.sinks.partitioned import (
    Layout,
    PartitionedTable,
    partition_by_day,
    partition_by_hour,
)
from milepost.streaming.runner import start

_KEY_SCHEMA: Schema = {"feed": "string", "request_key": "string"}
_ATTEMPT_SCHEMA: Schema = {
    **_KEY_SCHEMA,
    "fetched_at": "timestamp",
    "response_id": "bigint",
    "failed": "boolean",
}
_STEP_TYPE = "struct<fetched_at: timestamp, response_id: bigint, failed: boolean>"
_RUN_STATE_SCHEMA: Schema = {
    **_KEY_SCHEMA,
    "first": _STEP_TYPE,
    "recovered": "timestamp",
    "hours": f"array<struct<last: {_STEP_TYPE}, attempts: bigint>>",
}
_OUTAGE_SCHEMA: Schema = {
    "feed": "string",
    "first_response_id": "bigint",
    "request_key": "string",
    "started": "timestamp",
    "last_failed": "timestamp",
    "failures": "bigint",
    "recovered": "timestamp",
}

_RUN_MERGER = RunMerger(
    tuple(_KEY_SCHEMA),
    lambda previous, current: previous["failed"] == current["failed"],
    {"attempts": F.sum},
)
_HOURLY_RUN_MERGER = replace(
    _RUN_MERGER,
    measures={
        "attempts": F.sum,
        "hours": lambda hours: F.flatten(F.collect_list(hours)),
    },
)


def outage_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table maintained by :func:`stream_outages`. ``recovered`` is null for ongoing outages."""
    return PartitionedTable(
        spark,
        f"{output}/outages",
        _OUTAGE_SCHEMA,
        partition_by_day("started"),
        sort_by=tuple(_KEY_SCHEMA),
    )


def stream_outages(
    incident_responses: DataFrame,
    forecast_responses: DataFrame,
    output: str,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain the outage table. An outage is at least three consecutive failures (an initial attempt and both retries).

    Late-arriving attempts are ordered by event time and may split or extend a run.
    """
    responses = union_feeds(incident_responses, forecast_responses)
    attempts = responses.withColumn(
        "failed", classify_request_failure().isNotNull()
    ).select(*_ATTEMPT_SCHEMA)
    return start(
        attempts,
        lambda batch_df, _: _update(batch_df, output),
        output,
        INCIDENTS,
        drain,
    )


def _update(batch_df: DataFrame, output: str) -> None:
    spark = batch_df.sparkSession
    key_cols = list(_KEY_SCHEMA)
    hourly_layout = partition_by_hour("fetched_at").with_buckets("request_key")
    attempt_log = PartitionedTable(
        spark, f"{output}/attempts", _ATTEMPT_SCHEMA, hourly_layout, sort_by=key_cols
    )
    run_state = _run_state_table(spark, output)
    outages = outage_table(spark, output)

    attempt_log.append_missing(batch_df, list(_ATTEMPT_SCHEMA))
    lower_bounds = checkpoint(
        batch_df.groupBy(*key_cols).agg(F.min(hourly_layout.value).alias("since"))
    )
    first_hour_by_bucket = dict(
        lower_bounds.groupBy(hourly_layout.bucket).agg(F.min("since")).collect()
    )
    if not first_hour_by_bucket:
        return
    first_hour = min(first_hour_by_bucket.values())
    first_day = first_hour.partition("T")[0]
    needs_recompute = F.col("since").isNotNull() & ~(
        format_hour("recovered") < F.col("since")
    ).eqNullSafe(True)

    def should_scan(partition: str) -> bool:
        bucket = partition.rpartition("=")[2]
        return (
            bucket in first_hour_by_bucket and partition >= first_hour_by_bucket[bucket]
        )

    logged_attempts = attempt_log.read(
        list(filter(should_scan, attempt_log.partitions_from(first_hour)))
    )
    recent_segments = _build_hourly_segments(
        logged_attempts.join(lower_bounds, key_cols).filter(
            hourly_layout.value >= F.col("since")
        )
    )
    prior_segments = _restore_prior_segments(
        run_state.read(run_state.partitions_from(first_day))
        .join(lower_bounds, key_cols)
        .filter(needs_recompute)
    )
    runs = checkpoint(
        _find_failed_runs(
            recent_segments.unionByName(prior_segments, allowMissingColumns=True)
        )
    )

    def refresh_table(table: PartitionedTable, condition: Column) -> None:
        def read_with_bounds(partitions: list[str]) -> DataFrame:
            return table.read(partitions).join(lower_bounds, key_cols, "left")

        updates = runs.filter(condition).select(*table.schema)
        stale_runs = read_with_bounds(
            [*table.partitions_from(first_day), *table.touched_by(runs)]
        ).filter(needs_recompute)
        partitions = table.touched_by(stale_runs.drop("since").unionByName(updates))
        table.rewrite(
            partitions,
            read_with_bounds(partitions)
            .filter(~needs_recompute)
            .drop("since")
            .unionByName(updates),
        )

    refresh_table(outages, F.col("failures") >= MAX_ATTEMPTS)
    refresh_table(
        run_state, ~time_slot("recovered", HOUR).eqNullSafe(time_slot("started", HOUR))
    )


def _build_hourly_segments(attempts: DataFrame) -> DataFrame:
    """Group attempts into runs of consecutive failures or successes within each hour."""
    attempt_segments = _RUN_MERGER.pieces(
        attempts.withColumn("attempts", F.lit(1)), F.struct(*RESPONSE_ORDER, "failed")
    )
    hourly_segments = _RUN_MERGER.stitch(
        attempt_segments, time_slot("first.fetched_at", HOUR)
    )
    return hourly_segments.withColumn("hours", F.array(F.struct("last", "attempts")))


def _restore_prior_segments(stored_runs: DataFrame) -> DataFrame:
    """Restore each stored run to its state at the start of its ``since`` hour."""
    prior_hours = F.filter(
        "hours",
        lambda segment: format_hour(segment["last"]["fetched_at"]) < F.col("since"),
    )
    truncated_runs = stored_runs.withColumn("hours", prior_hours)
    return truncated_runs.filter(F.size("hours") > 0).select(
        *_KEY_SCHEMA,
        "first",
        F.array_max("hours")["last"].alias("last"),
        F.aggregate(
            "hours.attempts", F.lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("attempts"),
        "hours",
    )


def _find_failed_runs(segments: DataFrame) -> DataFrame:
    runs = _HOURLY_RUN_MERGER.stitch(segments).filter("first.failed")
    return runs.selectExpr(
        *_KEY_SCHEMA,
        "first",
        "hours",
        "first.response_id AS first_response_id",
        "first.fetched_at AS started",
        "last.fetched_at AS last_failed",
        "attempts AS failures",
        "after.fetched_at AS recovered",
    )


def _run_state_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the run state table, partitioned by recovery date. Ongoing runs use ``open``, which sorts after all dates."""
    layout = Layout(
        "until",
        "request_key",
        F.coalesce(partition_by_day("recovered").value, F.lit("open")),
    )
    return PartitionedTable(spark, f"{output}/carried", _RUN_STATE_SCHEMA, layout)
