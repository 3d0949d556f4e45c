"""Quarantine tables for rejected responses, alerts, files and objects. Writes are idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost import schemas
from milepost.operators.responses import filter_rejected
from milepost.sinks.partitioned import PartitionedTable, partition_by_day

_REJECTED_ALERT_SCHEMA: schemas.Schema = {
    "response_id": "bigint",
    "position": "int",
    "city": "string",
    "fetched_at": "timestamp",
    "alert": "string",
    "verdict": "string",
}


def response_quarantine(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of raw rejected responses for the job that writes under ``root``."""
    schema = {**schemas.RESPONSE, "verdict": "string"}
    return PartitionedTable(
        spark, f"{root}/quarantine/responses", schema, partition_by_day("fetched_at")
    )


def alert_quarantine(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of malformed alerts from accepted forecasts, stored as JSON strings."""
    return PartitionedTable(
        spark,
        f"{root}/quarantine/alerts",
        _REJECTED_ALERT_SCHEMA,
        partition_by_day("fetched_at"),
    )


def file_quarantine(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of raw CSV uploads that don't match the warehouse schema."""
    schema = {**schemas.CSV_FILE, "outcome": "string"}
    return PartitionedTable(
        spark, f"{root}/quarantine/files", schema, partition_by_day("uploaded_at")
    )


def object_quarantine(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of object paths skipped by an import or migration, with the reason for each."""
    schema = {"path": "string", "modified_at": "timestamp", "reason": "string"}
    return PartitionedTable(
        spark, f"{root}/quarantine/objects", schema, partition_by_day("modified_at")
    )


def quarantine_responses(judged: DataFrame, root: str) -> None:
    """Write rejected responses to quarantine."""
    keys = ["request_key", "fetched_at", "response_id"]
    response_quarantine(judged.sparkSession, root).append_missing(
        filter_rejected(judged).drop("payload"), keys
    )


def quarantine_alerts(validated_df: DataFrame, root: str) -> None:
    """Write malformed alerts to quarantine."""
    rejected_df = (
        filter_rejected(validated_df)
        .withColumn("alert", F.to_json("sent"))
        .drop("sent")
    )
    alert_quarantine(rejected_df.sparkSession, root).append_missing(
        rejected_df, ["fetched_at", "response_id", "position"]
    )


def quarantine_files(judged: DataFrame, root: str) -> None:
    """Write malformed files to quarantine. Superseded files don't count as malformed."""
    rejected_df = judged.filter("outcome IN ('bad_csv', 'bad_value')")
    file_quarantine(rejected_df.sparkSession, root).append_missing(
        rejected_df, ["uploaded_at", "file_id"]
    )


def quarantine_objects(skipped_df: DataFrame, root: str) -> None:
    """Record skipped objects and their ``reason`` without moving the objects."""
    object_quarantine(skipped_df.sparkSession, root).append_missing(
        skipped_df, ["modified_at", "path"]
    )
