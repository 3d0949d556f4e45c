"""The warehouse tables: incident history, weather observations, and the catalog table for uploaded files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost import schemas
from milepost.functions.times import utc_day
from milepost.sinks import locations
from milepost.sinks.partitioned import PartitionedTable, partition_by_day


def history_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the incident history table: one row per incident and snapshot, as Parquet partitioned by day."""
    return PartitionedTable(
        spark,
        path,
        schemas.INCIDENT_HISTORY,
        partition_by_day("date"),
        sort_by=("region", "date"),
    )


def observation_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the weather observation table: one row per city and timestamp, as Parquet partitioned by day."""
    return PartitionedTable(
        spark,
        path,
        schemas.WEATHER_ARCHIVE,
        partition_by_day("ts"),
        sort_by=("city", "ts"),
    )


def ensure_upload_table(
    spark: SparkSession, table: str, location: str | None = None
) -> None:
    """Create the day-partitioned catalog ``table`` for uploaded files if it doesn't exist.

    Existing partitions at ``location`` are recovered, so the table can outlive a session's catalog.
    """
    if spark.catalog.tableExists(table):
        spark.catalog.refreshTable(table)
        return
    columns = schemas.to_ddl({**schemas.LOADED_INCIDENT, "day": "date"})
    create_sql = f"CREATE TABLE IDENTIFIER(:table) ({columns}) USING parquet PARTITIONED BY (day)"
    if location is None:
        spark.sql(create_sql, {"table": table})
    else:
        spark.sql(
            f"{create_sql} LOCATION :folder",
            {"table": table, "folder": locations.ensure_dir(spark, location)},
        )
        spark.catalog.recoverPartitions(table)


def find_unloaded_rows(df: DataFrame, table: str) -> DataFrame:
    """Return the uploaded rows not yet loaded into the catalog ``table``, with a ``day`` column added.

    Load state is derived from the table itself: see :func:`append_file_rows`.
    """
    source_df = df.withColumn("day", utc_day("date"))
    target_df = df.sparkSession.table(table)
    days = [row.day for row in source_df.select("day").distinct().collect()]
    _register_day_partitions(df.sparkSession, table, days)
    loaded_keys_df = (
        target_df.filter(F.col("day").isin(days)).select("file_id", "day").distinct()
    )
    return source_df.join(loaded_keys_df, ["file_id", "day"], "left_anti").select(
        *target_df.columns
    )


def append_file_rows(df: DataFrame, table: str) -> None:
    """Append the output of :func:`find_unloaded_rows` to the catalog ``table``.

    An uploaded file's rows for each day go to a single data file, so the write is atomic per file and day.
    """
    repartitioned_df = df.repartitionByRange("day", "region", "file_id")
    # Only a SQL INSERT passes options through to the file writer.
    options = ", ".join(
        f"'{name}' = '{value}'"
        for name, value in locations.isolated_write_options().items()
    )
    insert_sql = (
        f"INSERT INTO IDENTIFIER(:table) WITH ({options}) SELECT * FROM {{grouped}}"
    )
    df.sparkSession.sql(insert_sql, {"table": table}, grouped=repartitioned_df)


def _register_day_partitions(
    spark: SparkSession, table: str, days: Sequence[date]
) -> None:
    """Register partitions up front. Spark only does so after writing, so a crash in between would hide written rows."""
    if days:
        partitions = " ".join(f"PARTITION (day = '{day.isoformat()}')" for day in days)
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:table) ADD IF NOT EXISTS {partitions}",
            {"table": table},
        )
