"""Jobs that export one object per snapshot or observation, with the keys and formats that legacy consumers expect.

Objects don't record their source response. Incremental exports therefore specify a ``ledger``, a location that
tracks the latest response for each object, so that a late-arriving older response never overwrites a newer one.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.text import weather_archive_key
from milepost.functions.times import MINUTE, floor_time
from milepost.operators.forecasts import (
    ALERTS,
    CURRENT,
    RECORD_FIELDS,
    get_latest_per_city_minute,
    route_weather,
    validate_forecast_responses,
)
from milepost.operators.incidents import (
    render_snapshot_csv,
    parse_valid_snapshots,
    get_latest_snapshots,
)
from milepost.operators.rows import RESPONSE_ORDER, latest_per_key
from milepost.schemas import Schema
from milepost.session import cached
from milepost.sinks.objects import write_objects
from milepost.sinks.partitioned import PartitionedTable, partition_by_hour

_JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC"}
_LINEAGE_SCHEMA: Schema = {
    "minute": "timestamp",
    "fetched_at": "timestamp",
    "response_id": "bigint",
}


def export_incident_objects(
    responses: DataFrame,
    output: str,
    folder_per_region: bool = True,
    ledger: str | None = None,
) -> DataFrame:
    """Write each snapshot, including empty ones, as one gzip CSV in its region's folder, and list the objects.

    The region folder can be omitted when all responses belong to a single region.
    """
    return export_snapshots(
        parse_valid_snapshots(responses), output, folder_per_region, ledger
    )


def export_weather_objects(
    responses: DataFrame,
    output: str,
    record_type: str = CURRENT,
    ledger: str | None = None,
) -> DataFrame:
    """Write one gzip JSON object per city and minute, and list the objects.

    The city appears only in the object key. An ``alerts`` object has one line for each alert in the latest
    response whose timestamp falls in that minute.
    """
    return export_forecasts(
        validate_forecast_responses(responses), output, record_type, ledger
    )


def export_snapshots(
    snapshots: DataFrame, store: str, folder_per_region: bool, ledger: str | None
) -> DataFrame:
    """Export snapshots from already validated responses. See :func:`export_incident_objects`."""
    path = (
        F.concat_ws("/", "region", "object_key")
        if folder_per_region
        else F.col("object_key")
    )
    return _write_selected_objects(
        render_snapshot_csv(get_latest_snapshots(snapshots)).withColumn("path", path),
        store,
        ledger,
    )


def export_forecasts(
    validated: DataFrame, store: str, record_type: str, ledger: str | None
) -> DataFrame:
    """Export weather records from already validated responses. See :func:`export_weather_objects`."""
    objects = get_latest_per_city_minute(
        route_weather(validated, [record_type], legacy=True)[record_type]
    ).withColumns(
        {
            "path": weather_archive_key("city", F.lit(record_type), "ts"),
            "minute": floor_time("ts", MINUTE),
            "content": F.to_json(F.struct(*RECORD_FIELDS[record_type]), _JSON_OPTIONS),
        }
    )
    if record_type == ALERTS:
        json_lines_expr = r"array_join(array_sort(collect_list(struct(position, content))).content, '\n') AS content"
        objects = objects.groupBy("path", *_LINEAGE_SCHEMA).agg(F.expr(json_lines_expr))
    return _write_selected_objects(
        objects.select("path", *_LINEAGE_SCHEMA, "content"), store, ledger
    )


def _write_selected_objects(
    objects: DataFrame, store: str, ledger: str | None
) -> DataFrame:
    """Write the objects, skipping any that the optional ledger shows to be superseded.

    The ledger is updated first, and objects from responses that it already lists are written again, so a rerun
    completes an interrupted export.
    """
    if ledger is None:
        return write_objects(objects.drop(*_LINEAGE_SCHEMA), store)
    ledger_schema = {"path": "string", **_LINEAGE_SCHEMA}
    ledger_table = PartitionedTable(
        objects.sparkSession,
        f"{ledger}/exported",
        ledger_schema,
        partition_by_hour("minute"),
    )
    with cached(objects) as candidates:
        ledger_table.upsert(
            candidates, ["path"], partial(latest_per_key, keys=["path"])
        )
        latest_objects = candidates.join(
            ledger_table.read_for_update(candidates),
            ["path", *RESPONSE_ORDER],
            "left_semi",
        )
        return write_objects(latest_objects.drop(*_LINEAGE_SCHEMA), store)
