"""The incident archive: gzip CSV files with headers, partitioned by hour, plus a manifest of all snapshots.

Partitioning by region and minute would create millions of small files. Instead, each hour's regions are hashed into a
few buckets, with files sorted by region, minute and payload order. Each record starts with its provenance and region.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost import schemas
from milepost.functions.geo import parse_point_coordinates
from milepost.operators.incidents import (
    ROW_COLUMNS,
    extract_clustered_incidents,
    build_snapshot_manifest,
    get_latest_snapshots,
)
from milepost.operators.rows import RESPONSE_ORDER
from milepost.sinks.indexed import IndexedArchive
from milepost.sinks.partitioned import FileFormat, Layout, PartitionedTable

_RECORD_SCHEMA: schemas.Schema = {
    "response_id": "bigint",
    "poi_pos": "int",
    "child_pos": "int",
    **schemas.INCIDENT_HISTORY,
    "date": "string",
}
_MANIFEST_SCHEMA: schemas.Schema = {
    "region": "string",
    "date": "string",
    "object_key": "string",
    "response_id": "bigint",
    "fetched_at": "timestamp",
    "traffic_model_id": "string",
    "n_rows": "bigint",
}

# Nulls are written as empty fields and empty strings as "". Whitespace and line breaks within fields are preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
_GZIP_CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_OPTIONS,
        "compression": "gzip",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    # Spark reads "" as null unless nullValue is overridden, so use a sentinel that never occurs in the data.
    read_options={**_CSV_OPTIONS, "multiLine": True, "nullValue": uuid.uuid4().hex},
)


def record_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of CSV records for the archive under ``root``."""
    layout = _partition_by_date_hour().with_buckets("region")
    sort_columns = ("region", "date", "poi_pos", "child_pos")
    return PartitionedTable(
        spark, f"{root}/incidents", _RECORD_SCHEMA, layout, sort_columns, _GZIP_CSV
    )


def manifest_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the manifest table: one row per stored snapshot, including empty ones, with its source response."""
    return PartitionedTable(
        spark,
        f"{root}/manifest",
        _MANIFEST_SCHEMA,
        _partition_by_date_hour(),
        ("region", "date"),
    )


def write_incident_archive(snapshots: DataFrame, root: str) -> None:
    """Upsert whole snapshots by region and minute, unless the same or a newer response is already archived."""
    spark = snapshots.sparkSession
    key = F.struct("region", "date")
    version = F.struct(*RESPONSE_ORDER)
    archive = IndexedArchive(
        record_table(spark, root), manifest_table(spark, root), key, content=version
    )
    archive.store(
        build_snapshot_manifest(snapshots),
        extract_clustered_incidents(get_latest_snapshots(snapshots)),
    )


def read_incident_archive(
    spark: SparkSession, root: str, region: str | None = None, minute: str | None = None
) -> DataFrame:
    """Read archived rows exactly as written, optionally filtered by region, minute or both.

    ``minute`` (e.g. ``2024-11-07T14:07:00``) prunes the scan to that hour, or to one bucket if ``region`` is also set.
    """
    table = record_table(spark, root)
    partitions = None if minute is None else [minute.partition(":")[0]]
    if minute is not None and region is not None:
        partitions = table.partitions_of(
            spark.sql("SELECT ? AS region, ? AS date", [region, minute])
        )
    records = table.read(partitions)
    for name, filter_value in {"region": region, "date": minute}.items():
        if filter_value is not None:
            records = records.filter(F.col(name) == filter_value)
    with_point = records.withColumn("point", parse_point_coordinates("location"))
    return with_point.selectExpr("*", "point[0] AS lon", "point[1] AS lat").selectExpr(
        *ROW_COLUMNS
    )


def normalize_csv_values(records: DataFrame) -> DataFrame:
    """Normalize archive rows to match a standard CSV load: convert empty strings to null and CRLF to LF."""
    string_cols = [
        name for name, data_type in schemas.INCIDENT.items() if data_type == "string"
    ]
    return records.withColumns(
        {
            name: F.expr(rf"nullif(replace({name}, '\r\n', '\n'), '')")
            for name in string_cols
        }
    )


def _partition_by_date_hour() -> Layout:
    return Layout("hour", "date", F.substring_index("date", ":", 1))
