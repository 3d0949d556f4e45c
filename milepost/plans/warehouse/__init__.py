"""Load, merge, reconciliation and maintenance plans for the warehouse tables.

Input tables are never modified: a plan that updates a table writes a working copy first.
"""

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs import maintenance, merge, register, warehouse
from milepost.operators.csv_files import (
    LOADED_COLUMNS,
    build_load_report,
    validate_uploads,
)
from milepost.session import new_run_dir, new_table_name
from milepost.sinks.partitioned import PartitionedTable
from milepost.sinks.warehouse import history_table, observation_table
from milepost.sources.tables import read_table, read_tables, table_path


def warehouse_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load outcome and row count of each uploaded CSV snapshot.

    ``outcome`` is ``superseded`` (its key was re-uploaded), ``bad_csv``, ``bad_value`` or ``loaded``. A single invalid
    record causes the whole file to be rejected.
    """
    return build_load_report(
        validate_uploads(read_table(spark, data_dir, "incident_csv_files"))
    )


def incident_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded CSV snapshots into a new catalog table and return the table.

    Only the latest upload of each object is loaded, using the declared schema. Each row records its source file, so a
    rerun can tell which files are already loaded. Invalid files are quarantined.
    """
    output_dir = new_run_dir(spark, "warehouse-load")
    table = new_table_name("incidents")
    warehouse.load_incident_table(
        spark,
        table_path(data_dir, "incident_csv_files"),
        table,
        output_dir,
        f"{output_dir}/table",
    )
    return spark.table(table).selectExpr(*LOADED_COLUMNS)


def warehouse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history from the uploaded files and report before and after row counts by region and day.

    Snapshots that already have any rows in the history are skipped, and existing rows are never modified.
    """
    output_dir = new_run_dir(spark, "backfill")
    history = _seed_table(
        history_table(spark, f"{output_dir}/history"), data_dir, "incident_history"
    )
    added = warehouse.backfill(
        read_table(spark, data_dir, "incident_csv_files"), history, output_dir
    )
    return warehouse.build_backfill_report(history.read(), added)


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile uploaded snapshots against the history to find missing, partial or duplicate loads.

    Returns one row per loadable file. Only row counts are compared: ``state`` is ``equal``, ``missing``, ``short``,
    ``surplus``, or ``bad_key`` if the snapshot minute cannot be parsed from the file name.
    """
    return warehouse.reconcile_row_counts(
        *read_tables(spark, data_dir, "incident_csv_files", "incident_history")
    )


def incident_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed snapshots into the history and return all its rows with their origin.

    A new snapshot replaces all rows for its region and minute, so an empty snapshot only deletes rows. ``origin`` is
    ``kept`` or ``added``.
    """
    output_dir = new_run_dir(spark, "history-merge")
    history = _seed_table(
        history_table(spark, f"{output_dir}/history"), data_dir, "incident_history"
    )
    applied_snapshots = merge.merge_snapshots(
        read_table(spark, data_dir, "incident_responses"), history, output_dir
    )
    return merge.read_merged_history(history, applied_snapshots)


def weather_archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed observations into the weather archive and return all its rows with their origin.

    A new observation replaces all rows for its city and minute. ``origin`` is ``kept``, ``replaced`` or
    ``added``.
    """
    output_dir = new_run_dir(spark, "weather-upsert")
    archive = _seed_table(
        observation_table(spark, f"{output_dir}/observations"),
        data_dir,
        "weather_archive",
    )
    changes = merge.upsert_observations(
        read_table(spark, data_dir, "forecast_responses"), archive, output_dir
    )
    return merge.read_with_origin(archive, changes)


def incident_register_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the registry (one row per incident) from the history, then upsert from the landed snapshots.

    Category and magnitude come from the latest sighting. ``origin`` is the source of the id: ``history``, ``new``
    or ``both``.
    """
    registry = register.get_registry_table(spark, new_run_dir(spark, "register"))
    register.build_registry(read_table(spark, data_dir, "incident_history"), registry)
    register.update_registry(
        read_table(spark, data_dir, "incident_responses"), registry
    )
    return registry.read()


def incident_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history by day, dropping exact duplicates, and report on the remaining rows.

    Returns one row per region and day. Duplicates come from retried loads; ``conflicts`` counts the incidents that
    still have differing rows within one snapshot.
    """
    history = read_table(spark, data_dir, "incident_history")
    return maintenance.compact_history(history, new_run_dir(spark, "compaction"))


def incident_location_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the history's locations, including legacy single-quoted ones, to GeoJSON.

    Returns one row per stored row. Invalid locations become null; coordinates are never swapped or inferred.
    """
    history = read_table(spark, data_dir, "incident_history")
    migrated = maintenance.migrate_incident_locations(
        history, new_run_dir(spark, "incident-locations")
    )
    is_legacy_expr = """contains(original_location, "'") AS old_form"""
    return migrated.selectExpr(
        "region",
        "incedent_id",
        "date",
        is_legacy_expr,
        "lon",
        "lat",
        "location AS geojson",
    )


def weather_location_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the weather archive's latitude-first locations to GeoJSON.

    Returns one row per observation. GeoJSON is longitude-first, so weather can be mapped alongside incidents.
    """
    archive = read_table(spark, data_dir, "weather_archive")
    migrated = maintenance.migrate_weather_locations(
        archive, new_run_dir(spark, "weather-locations")
    )
    return migrated.selectExpr("city", "ts", "lon", "lat", "location AS geojson")


def _seed_table(table: PartitionedTable, data_dir: str, name: str) -> PartitionedTable:
    """Overwrite ``table`` with a copy of the source table ``name`` and return it."""
    table.overwrite(read_table(table.spark, data_dir, name))
    return table
