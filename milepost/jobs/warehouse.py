"""Jobs that load uploaded CSV snapshots into the warehouse and reconcile the warehouse against them."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost import schemas
from milepost.functions.text import parse_incident_key_time
from milepost.functions.times import utc_day
from milepost.jobs.screening import screened_files
from milepost.operators.csv_files import (
    build_load_report,
    parse_loaded_rows,
    validate_uploads,
)
from milepost.operators.rows import skew_safe_join
from milepost.session import checkpoint
from milepost.sinks.partitioned import PartitionedTable
from milepost.sinks.warehouse import (
    append_file_rows,
    ensure_upload_table,
    find_unloaded_rows,
)
from milepost.sources.tables import read_parquet

_log = logging.getLogger(__name__)

_SNAPSHOT_KEY = ["region", "date"]


def load_incident_table(
    spark: SparkSession,
    source: str,
    table_name: str,
    quarantine_path: str,
    location: str | None = None,
) -> int:
    """Append each object's latest upload at ``source``, if valid, to a catalog table. Returns the loaded row count."""
    return load_files(
        validate_uploads(read_parquet(spark, source, schemas.CSV_FILE)),
        table_name,
        quarantine_path,
        location,
    )


def load_files(
    validated: DataFrame,
    table_name: str,
    quarantine_path: str,
    location: str | None = None,
    announce: Callable[[int], None] | None = None,
) -> int:
    """Quarantine invalid files, append valid ones that aren't in the table yet, and return the loaded row count.

    The optional ``announce`` callback receives that count before the rows are appended.
    """
    ensure_upload_table(validated.sparkSession, table_name, location)
    with screened_files(validated, quarantine_path) as files:
        new_rows = find_unloaded_rows(parse_loaded_rows(files), table_name)
        row_count = new_rows.count()
        if announce is not None:
            announce(row_count)
        append_file_rows(new_rows, table_name)
    _log.info("%s received %d rows", table_name, row_count)
    return row_count


def backfill(
    files: DataFrame, history: PartitionedTable, quarantine_path: str
) -> DataFrame:
    """Append the uploaded snapshots that have no rows in the history. Returns ``region, date, rows_added``."""
    with screened_files(validate_uploads(files), quarantine_path) as validated:
        candidates = parse_loaded_rows(validated)
        existing_keys = (
            history.read_for_update(candidates).select(*_SNAPSHOT_KEY).distinct()
        )
        missing_rows = checkpoint(
            skew_safe_join(candidates, existing_keys, _SNAPSHOT_KEY, "left_anti")
        )
    history.append_groups(missing_rows, _SNAPSHOT_KEY)
    return missing_rows.groupBy(*_SNAPSHOT_KEY).agg(F.count("*").alias("rows_added"))


def build_backfill_report(history: DataFrame, added_snapshots: DataFrame) -> DataFrame:
    """Report before, added and after counts per region and day for the already backfilled ``history``."""
    day = utc_day("date").alias("day")
    counts_after = history.groupBy("region", day).agg(F.count("*").alias("rows_after"))
    counts_added = added_snapshots.groupBy("region", day).agg(
        F.sum("rows_added").alias("rows_added"), F.count("*").alias("snapshots_added")
    )
    daily_counts = counts_after.join(counts_added, ["region", "day"], "left").fillna(0)
    return daily_counts.selectExpr(
        "region",
        "day",
        "rows_after - rows_added AS rows_before",
        "rows_added",
        "rows_after",
        "snapshots_added",
    )


def reconcile_row_counts(files: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each loadable file's row count with the history's for the snapshot identified by its object key."""
    file_counts = (
        build_load_report(validate_uploads(files))
        .filter("outcome = 'loaded'")
        .select(
            "file_id",
            "region",
            parse_incident_key_time("object_key").alias("date"),
            F.expr("rows_loaded AS file_rows"),
        )
    )
    table_counts = history.groupBy(*_SNAPSHOT_KEY).agg(F.count("*").alias("table_rows"))
    state_expr = """CASE WHEN date IS NULL THEN 'bad_key'
                    WHEN table_rows = file_rows THEN 'equal'
                    WHEN table_rows = 0 THEN 'missing'
                    WHEN table_rows < file_rows THEN 'short'
                    ELSE 'surplus' END AS state"""
    joined_counts = file_counts.join(table_counts, _SNAPSHOT_KEY, "left").fillna(
        0, "table_rows"
    )
    return joined_counts.selectExpr(
        "file_id", "region", "date", "file_rows", "table_rows", state_expr
    )
