"""Jobs that merge new responses into existing tables. Daily partitions without new data aren't rewritten."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.times import MINUTE, time_slot
from milepost.jobs.screening import screened_responses
from milepost.operators.forecasts import (
    get_latest_per_city_minute,
    project_current_weather,
    validate_forecast_responses,
)
from milepost.operators.incidents import (
    extract_clustered_incidents,
    to_history_rows,
    build_incident_snapshots,
    validate_incident_responses,
    get_latest_snapshots,
)
from milepost.operators.rows import skew_safe_join
from milepost.session import checkpoint
from milepost.sinks.partitioned import PartitionedTable

_CITY_MINUTE_KEY = ["city", "minute"]


def merge_snapshots(
    responses: DataFrame, history: PartitionedTable, quarantine_path: str
) -> DataFrame:
    """Upsert the snapshots in ``responses`` into the history and return their ``region, date`` keys.

    An empty snapshot only deletes existing rows, and a rejected response leaves the history unchanged.
    """
    with screened_responses(
        validate_incident_responses(responses), quarantine_path
    ) as validated:
        snapshots = build_incident_snapshots(validated)
        merged_keys = checkpoint(
            snapshots.selectExpr("region", "minute AS date").distinct()
        )
        history.replace(
            to_history_rows(
                extract_clustered_incidents(get_latest_snapshots(snapshots))
            ),
            scope=merged_keys,
        )
    return merged_keys


def read_merged_history(history: PartitionedTable, merged_keys: DataFrame) -> DataFrame:
    """Read the history with ``origin`` set to ``added`` for rows matching ``merged_keys`` and ``kept`` otherwise."""
    return read_with_origin(history, merged_keys.withColumn("origin", F.lit("added")))


def upsert_observations(
    responses: DataFrame, archive: PartitionedTable, quarantine_path: str
) -> DataFrame:
    """Upsert each new observation, replacing all existing rows for its city and minute.

    Returns ``city, ts, origin`` of the new rows, where ``origin`` is ``replaced`` or ``added``.
    """
    minute = time_slot("ts", MINUTE)
    with screened_responses(
        validate_forecast_responses(responses), quarantine_path
    ) as validated:
        latest = get_latest_per_city_minute(project_current_weather(validated))
        updates = checkpoint(
            latest.selectExpr(*archive.schema).withColumn("minute", minute)
        )
    existing = archive.read_for_update(updates).select(
        "city", "ts", minute.alias("minute")
    )
    matched = checkpoint(existing.join(updates, _CITY_MINUTE_KEY, "left_semi"))
    archive.replace(
        updates, scope=updates.select("city", "ts").union(matched.select("city", "ts"))
    )
    replaced_keys = matched.select(
        *_CITY_MINUTE_KEY, F.lit("replaced").alias("origin")
    ).distinct()
    return (
        updates.join(replaced_keys, _CITY_MINUTE_KEY, "left")
        .select("city", "ts", "origin")
        .fillna({"origin": "added"})
    )


def read_with_origin(table: PartitionedTable, changes: DataFrame) -> DataFrame:
    """Read the table with the ``origin`` column from ``changes``, defaulting to ``kept`` for unmatched rows.

    The other columns of ``changes`` are the join keys. Only the daily partitions with changes are joined.
    """
    changed_partitions = table.touched_by(changes)
    join_keys = changes.drop("origin").columns
    joined = skew_safe_join(table.read(changed_partitions), changes, join_keys, "left")
    unchanged = table.read(
        sorted(set(table.partitions()).difference(changed_partitions))
    )
    return unchanged.unionByName(joined, allowMissingColumns=True).fillna(
        {"origin": "kept"}
    )
