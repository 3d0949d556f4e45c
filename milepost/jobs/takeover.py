"""Jobs that import historical data from a legacy store with one gzip object per snapshot or observation.

The store is never modified. Existing table rows take precedence over it, so an import can be rerun, or run
between runs of the jobs that replace the legacy writer. Objects that can't be imported, because they are
corrupt or have no region or city, are recorded in the quarantine.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.jobs.warehouse import backfill
from milepost.operators.forecasts import CURRENT
from milepost.session import checkpoint
from milepost.sinks.partitioned import PartitionedTable
from milepost.sinks.quarantine import quarantine_objects
from milepost.sinks.weather_archive import write_weather_archive
from milepost.sources.objects import (
    catalog_store,
    read_incident_objects,
    read_weather_objects,
)


def import_incident_objects(
    store: str,
    history: PartitionedTable,
    quarantine_path: str,
    root_region: str | None = None,
) -> DataFrame:
    """Import all snapshots in the store that are missing from the history. Returns ``region, date, rows_added``.

    Snapshots outside any region folder are assigned to ``root_region``.
    """
    catalog = catalog_store(history.spark, store, root_region)
    quarantine_objects(_find_unowned_objects(catalog), quarantine_path)
    return backfill(
        checkpoint(read_incident_objects(catalog, store)), history, quarantine_path
    )


def import_weather_objects(
    spark: SparkSession, store: str, output: str, record_type: str = CURRENT
) -> None:
    """Import all records of one type from the store into the weather archive under ``output``."""
    catalog = catalog_store(spark, store)
    records = checkpoint(read_weather_objects(catalog, store, record_type))
    corrupt_objects = records.filter("ts IS NULL").selectExpr(
        "path", "modified_at", "'damaged' AS reason"
    )
    quarantine_objects(
        _find_unowned_objects(catalog)
        .filter("reason = 'stray'")
        .unionByName(corrupt_objects),
        output,
    )
    null_lineage = {
        "response_id": F.lit(None).cast("bigint"),
        "fetched_at": F.lit(None).cast("timestamp"),
    }
    write_weather_archive(
        records.filter("ts IS NOT NULL").withColumns(null_lineage), output, record_type
    )


def _find_unowned_objects(catalog: DataFrame) -> DataFrame:
    reason_expr = "if(kind IS NULL, 'stray', 'no_region') AS reason"
    return catalog.filter("owner IS NULL").selectExpr(
        "path", "modified_at", reason_expr
    )
