"""The incident registry: one row per incident ID, updated incrementally without rereading the history.

Merging entries for an ID is order-independent and idempotent, so a late-arriving older snapshot never
overwrites newer state, and applying the same responses twice changes nothing.

The registry is partitioned by the day on which an incident was last seen. Open incidents therefore share the
most recent partitions, and an update rewrites those without rewriting years of cleared incidents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost import schemas
from milepost.operators.incidents import (
    extract_clustered_incidents,
    parse_valid_snapshots,
    get_latest_snapshots,
)
from milepost.session import checkpoint
from milepost.sinks.partitioned import PartitionedTable, partition_by_day

_REGISTRY_SCHEMA: schemas.Schema = {
    "incedent_id": "string",
    "first_seen": "timestamp",
    "last_seen": "timestamp",
    "max_delay": "bigint",
    "category": "string",
    "magnitude": "string",
    "origin": "string",
}


def get_registry_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the registry table at ``path``."""
    return PartitionedTable(
        spark,
        path,
        _REGISTRY_SCHEMA,
        partition_by_day("last_seen"),
        sort_by=("incedent_id",),
    )


def build_registry(history: DataFrame, registry: PartitionedTable) -> None:
    """Rebuild the registry from the full history."""
    registry.overwrite_all(_build_entries(history, "date", "history"))


def update_registry(responses: DataFrame, registry: PartitionedTable) -> None:
    """Merge the latest snapshot per region and minute in ``responses`` into the registry."""
    incidents = extract_clustered_incidents(
        get_latest_snapshots(parse_valid_snapshots(responses))
    )
    updates = checkpoint(_build_entries(incidents, "minute", "new"))
    partitions = sorted(
        {*registry.touched_by(updates), *registry.holding(updates, ["incedent_id"])}
    )
    registry.rewrite(
        partitions, _merge_entries(updates.unionByName(registry.read(partitions)))
    )


def _build_entries(incidents: DataFrame, time_col: str, origin: str) -> DataFrame:
    entry_columns = {
        "first_seen": F.col(time_col),
        "last_seen": F.col(time_col),
        "max_delay": F.col("delay"),
        "origin": F.lit(origin),
    }
    return _merge_entries(
        incidents.filter(F.col("incedent_id").isNotNull()).withColumns(entry_columns)
    )


def _merge_entries(entries: DataFrame) -> DataFrame:
    def min_at_last_seen(column: str) -> Column:
        return F.min(F.struct(-F.unix_micros("last_seen"), column))[column].alias(
            column
        )

    return entries.groupBy("incedent_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("max_delay").alias("max_delay"),
        min_at_last_seen("category"),
        min_at_last_seen("magnitude"),
        F.when(F.min("origin") == F.max("origin"), F.min("origin"))
        .otherwise("both")
        .alias("origin"),
    )
