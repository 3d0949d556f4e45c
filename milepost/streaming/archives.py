"""Streaming wrappers that run the archive, export and warehouse jobs on each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost.feeds import INCIDENTS, WEATHER
from milepost.jobs.archive import archive_incidents, archive_weather
from milepost.jobs.export import export_incident_objects, export_weather_objects
from milepost.jobs.warehouse import load_files
from milepost.operators.csv_files import validate_csv_files
from milepost.operators.forecasts import RECORD_TYPES
from milepost.operators.rows import latest_per_key
from milepost.sinks.partitioned import Layout, PartitionedTable
from milepost.streaming.runner import start


def stream_incidents(
    responses: DataFrame, output: str, drain: bool = False
) -> StreamingQuery:
    """Update the incident archive under ``output`` every five minutes."""
    return start(
        responses,
        lambda batch_df, _: archive_incidents(batch_df, output),
        output,
        INCIDENTS,
        drain,
    )


def stream_weather(
    responses: DataFrame, output: str, drain: bool = False
) -> StreamingQuery:
    """Update the current-weather and alert archives under ``output`` every hour."""
    return start(
        responses,
        lambda batch_df, _: archive_weather(batch_df, output),
        output,
        WEATHER,
        drain,
    )


def stream_incident_objects(
    responses: DataFrame,
    store: str,
    output: str,
    drain: bool = False,
    folder_per_region: bool = True,
) -> StreamingQuery:
    """Export each incoming snapshot to the legacy ``store``, unless a newer response has already been exported for it."""

    def export_batch(batch_df: DataFrame, _: int) -> None:
        export_incident_objects(batch_df, store, folder_per_region, ledger=output)

    return start(responses, export_batch, output, INCIDENTS, drain)


def stream_weather_objects(
    responses: DataFrame, store: str, output: str, drain: bool = False
) -> StreamingQuery:
    """Export each incoming observation and its alerts to the legacy ``store``."""

    def export_batch(batch_df: DataFrame, _: int) -> None:
        for record_type in RECORD_TYPES:
            export_weather_objects(batch_df, store, record_type, ledger=output)

    return start(responses, export_batch, output, WEATHER, drain)


def load_log(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the audit table of row counts for each micro-batch of :func:`stream_warehouse_load`."""
    schema = {"batch_id": "bigint", "loaded_at": "timestamp", "rows_loaded": "bigint"}
    layout = Layout("thousand", "batch_id", F.expr("string(batch_id div 1000)"))
    return PartitionedTable(spark, f"{output}/loads", schema, layout)


def stream_warehouse_load(
    files: DataFrame,
    table: str,
    output: str,
    location: str | None = None,
    drain: bool = False,
) -> StreamingQuery:
    """Append each valid CSV file to the catalog ``table`` exactly once. A re-uploaded key counts as a new file.

    The row count is logged before the append, because a replayed batch would find its rows already loaded.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession

        def log_row_count(row_count: int) -> None:
            query = "SELECT bigint(?) AS batch_id, current_timestamp() AS loaded_at, bigint(?) AS rows_loaded"
            load_log(spark, output).append_missing(
                spark.sql(query, [batch_id, row_count]), ["batch_id"]
            )

        uploads = latest_per_key(batch_df, ["file_id"], ["uploaded_at"])
        load_files(
            validate_csv_files(uploads), table, output, location, announce=log_row_count
        )

    return start(files, load_batch, output, INCIDENTS, drain)
