"""The ``current`` and ``alerts`` weather archives: gzipped JSON Lines, partitioned by day and bucketed by city.

Records include their city, are sorted by city and time, and retain null fields. Each archive's index tracks the
latest response and a digest of its records per city and minute. An alert that repeats every hour therefore only
updates its index entry, and no gzip file is rewritten until the alert changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost import schemas
from milepost.functions.geo import parse_point_coordinates
from milepost.functions.times import MINUTE, format_minute, parse_iso_time, time_slot
from milepost.operators.forecasts import ALERTS, CURRENT, get_latest_per_city_minute
from milepost.operators.rows import RESPONSE_ORDER
from milepost.session import checkpoint
from milepost.sinks.indexed import IndexedArchive
from milepost.sinks.partitioned import FileFormat, PartitionedTable, partition_by_day

_RECORD_SCHEMAS = {CURRENT: schemas.WEATHER_ARCHIVE, ALERTS: schemas.ALERT_ARCHIVE}
_INDEX_ENTRY_SCHEMA: schemas.Schema = {
    "city": "string",
    "ts": "bigint",
    "response_id": "bigint",
    "fetched_at": "timestamp",
    "digest": "bigint",
}

_GZIP_JSON = FileFormat(
    "json",
    write_options={
        "compression": "gzip",
        "ignoreNullFields": False,
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
)


def weather_archive(spark: SparkSession, root: str, record_type: str) -> IndexedArchive:
    """Return the archive of ``current`` or ``alerts`` records under ``root``."""
    path = f"{root}/{record_type}"
    daily_layout = partition_by_day("ts")
    sort_cols = ("city", "ts")
    return IndexedArchive(
        PartitionedTable(
            spark,
            path,
            _RECORD_SCHEMAS[record_type],
            daily_layout.with_buckets("city"),
            sort_cols,
            _GZIP_JSON,
        ),
        PartitionedTable(
            spark, f"{path}_index", _INDEX_ENTRY_SCHEMA, daily_layout, sort_cols
        ),
        key=F.struct("city", time_slot("ts", MINUTE).alias("minute")),
        content=F.col("digest"),
    )


def write_weather_archive(records: DataFrame, root: str, record_type: str) -> None:
    """Upsert records by city and minute, keeping the latest response. Other records for the day are preserved."""
    latest_df = checkpoint(get_latest_per_city_minute(records))
    json_records = F.collect_list(
        F.to_json(F.struct(*_RECORD_SCHEMAS[record_type]), {"timeZone": "UTC"})
    )
    index_df = latest_df.groupBy(
        "city", time_slot("ts", MINUTE).alias("minute"), *RESPONSE_ORDER
    ).agg(
        F.min("ts").alias("ts"), F.xxhash64(F.sort_array(json_records)).alias("digest")
    )
    weather_archive(records.sparkSession, root, record_type).store(index_df, latest_df)


def read_weather_archive(
    spark: SparkSession,
    root: str,
    record_type: str,
    city: str | None = None,
    minute: str | None = None,
) -> DataFrame:
    """Read archived records with numeric ``lat`` and ``lon`` columns, optionally filtered by city, minute or both.

    Passing ``minute`` (e.g. ``2024-11-07T14:07:00``) prunes the scan to that day, and adding ``city`` to one bucket.
    """
    table = weather_archive(spark, root, record_type).records
    partitions = None if minute is None else [minute.partition("T")[0]]
    if minute is not None and city is not None:
        lookup_df = spark.range(1).select(
            F.lit(city).alias("city"), parse_iso_time(F.lit(minute)).alias("ts")
        )
        partitions = table.partitions_of(lookup_df)
    records = table.read(partitions)
    if city is not None:
        records = records.filter(F.col("city") == city)
    if minute is not None:
        records = records.filter(format_minute("ts") == minute)
    with_point_df = records.withColumn("point", parse_point_coordinates("location"))
    return with_point_df.selectExpr(
        "* EXCEPT (point)", "point[0] AS lat", "point[1] AS lon"
    )
