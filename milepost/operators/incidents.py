"""Transform incident responses into snapshots and flattened incident rows.

A response body is ``{"tm": {"@id": ..., "poi": [entry, ...]}}``. An entry with a ``cpoi`` array is a cluster whose
children are incidents; an entry without one is an unclustered incident. A snapshot holds one region's incidents
for the minute of the response's Date header.
"""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost import schemas
from milepost.functions.codes import decode_category, decode_magnitude
from milepost.functions.geo import incident_point
from milepost.functions.json_values import json_integer, json_number
from milepost.functions.text import format_csv_record, incident_archive_key
from milepost.functions.times import (
    MINUTE,
    floor_time,
    http_date_minute,
    parse_http_date,
)
from milepost.operators.responses import (
    filter_accepted,
    has_fields,
    parse_payloads,
    validate_required,
)
from milepost.operators.rows import RESPONSE_ORDER, latest_per_key

SNAPSHOT_KEY = ("region", "minute", "date")
ROW_KEY = ("response_id", "poi_pos", "child_pos")
ROW_COLUMNS = (*ROW_KEY, "region", *schemas.INCIDENT, "lon", "lat")

# Incident fields. The variant type distinguishes missing keys from JSON nulls, and numbers from numeric strings.
_REQUIRED_FIELDS_DDL = "id: variant, ic: variant, ty: variant"
_POINT_TYPE = "struct<x: variant, y: variant>"
_OPTIONAL_FIELDS_DDL = "d: string, ed: string, c: string, f: string, t: string, l: variant, dl: variant, r: string"

_CLUSTERS_ARE_COMPLETE = """
    forall(payload.tm.poi, entry -> entry IS NOT NULL AND (entry.cpoi IS NULL OR forall(entry.cpoi, child ->
        child.id IS NOT NULL AND child.ic IS NOT NULL AND child.ty IS NOT NULL
        AND child.p.x IS NOT NULL AND child.p.y IS NOT NULL)))
"""
_CHILD_COUNT = (
    "aggregate(poi, 0L, (total, entry) -> total + coalesce(array_size(entry.cpoi), 0))"
)


class DetailLevel(Enum):
    """Which fields of each ``poi`` entry to parse. Validation results are the same at every level."""

    OUTLINE = f"cpoi: array<struct<{_REQUIRED_FIELDS_DDL}, p: {_POINT_TYPE}>>"
    """Only the required fields of cluster children: enough to validate and count them."""

    CLUSTERS = f"cpoi: array<struct<{_REQUIRED_FIELDS_DDL}, p: {_POINT_TYPE}, {_OPTIONAL_FIELDS_DDL}>>"
    """All fields stored in the archive."""

    LONE = f"{OUTLINE}, {_REQUIRED_FIELDS_DDL}, p: variant, {_OPTIONAL_FIELDS_DDL}"
    """``OUTLINE`` plus each entry's top-level fields, all of which are optional."""


def validate_incident_responses(
    responses: DataFrame, detail: DetailLevel = DetailLevel.CLUSTERS
) -> DataFrame:
    """Validate each response. An incomplete cluster child or unparseable Date header rejects the whole response."""
    parsed = parse_payloads(
        responses, f"tm: struct<`@id`: variant, poi: array<struct<{detail.value}>>>"
    )
    is_complete = (
        has_fields("payload", ["tm.`@id`"])
        & F.expr(_CLUSTERS_ARE_COMPLETE)
        & ~_has_null_cluster()
    )
    return validate_required(
        parsed, is_complete, parse_http_date("http_date"), untimed="bad_date"
    )


def build_incident_snapshots(validated: DataFrame) -> DataFrame:
    """Return one row per accepted response. ``minute`` is the snapshot timestamp and ``date`` its string form."""
    return filter_accepted(validated).select(
        *RESPONSE_ORDER,
        F.col("request_key").alias("region"),
        floor_time("data_time", MINUTE).alias("minute"),
        http_date_minute("http_date").alias("date"),
        F.col("payload.tm.`@id`").try_cast("string").alias("traffic_model_id"),
        "payload.tm.poi",
    )


def parse_valid_snapshots(
    responses: DataFrame, detail: DetailLevel = DetailLevel.CLUSTERS
) -> DataFrame:
    """Parse raw responses into snapshots, dropping rejected responses."""
    return build_incident_snapshots(validate_incident_responses(responses, detail))


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per region and minute. It fully replaces earlier ones, even if it is empty."""
    return latest_per_key(snapshots, SNAPSHOT_KEY)


def build_snapshot_manifest(snapshots: DataFrame) -> DataFrame:
    """Return the latest response per region and minute, with its row count and how many responses it replaced."""
    entry = F.struct(*RESPONSE_ORDER, "traffic_model_id", "n_rows")
    return (
        snapshots.withColumn("n_rows", F.expr(_CHILD_COUNT))
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.max(entry).alias("winner"), F.expr("count(*) - 1 AS replaced"))
        .select(
            *SNAPSHOT_KEY,
            incident_archive_key("minute").alias("object_key"),
            "winner.*",
            "replaced",
        )
    )


def flatten_clusters(snapshots: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode clusters into one ``incident`` row per child, with its position in the payload. Duplicates are kept.

    With ``keep_empty``, a snapshot or entry without children yields a row with a null ``incident``, so no
    snapshot is dropped.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    clusters = snapshots.select("*", explode("poi.cpoi").alias("poi_pos", "children"))
    return clusters.select(
        "*", explode("children").alias("child_pos", "incident")
    ).drop("poi", "children")


def project_incidents(flattened: DataFrame, legacy: bool = False) -> DataFrame:
    """Replace the ``incident`` struct with the output columns, plus numeric ``lon`` and ``lat``."""
    return flattened.withColumns(
        _extract_incident_fields(F.col("incident"), legacy)
    ).drop("incident")


def extract_clustered_incidents(
    snapshots: DataFrame, legacy: bool = False
) -> DataFrame:
    """Return one row per clustered incident, with category and magnitude codes decoded to labels."""
    return project_incidents(flatten_clusters(snapshots), legacy)


def extract_unclustered_incidents(snapshots: DataFrame) -> DataFrame:
    """Return the unclustered incidents, which the archive excludes. Requires :attr:`DetailLevel.LONE`."""
    entries = snapshots.select(
        "*", F.posexplode("poi").alias("poi_pos", "incident")
    ).drop("poi")
    with_point = F.col("incident").withField(
        "p", F.col("incident.p").try_cast(_POINT_TYPE)
    )
    return project_incidents(
        entries.filter("incident.cpoi IS NULL").withColumn("incident", with_point)
    )


def to_history_rows(incidents: DataFrame) -> DataFrame:
    """Convert incidents to the warehouse schema: ``date`` becomes a timestamp and empty strings become null."""
    select_exprs = {
        name: f"nullif({name}, '') AS {name}" if data_type == "string" else name
        for name, data_type in schemas.INCIDENT.items()
    }
    return incidents.selectExpr(
        "region", *{**select_exprs, "date": "minute AS date"}.values()
    )


def render_snapshot_csv(snapshots: DataFrame) -> DataFrame:
    """Render each snapshot as the CSV that legacy readers expect: a header, then rows in payload order.

    The CSV is built directly from the response's nested array, so rows never need to be regrouped.
    """

    def format_incident(incident: Column) -> Column:
        fields = _extract_incident_fields(incident, legacy=True)
        fields.update(traffic_model_id=F.col("traffic_model_id"), date=F.col("date"))
        return format_csv_record(
            [fields[name].cast("string") for name in schemas.INCIDENT]
        )

    header = ",".join(schemas.INCIDENT) + "\r\n"
    records = F.transform(F.flatten(F.array_compact("poi.cpoi")), format_incident)
    return snapshots.withColumn("records", records).select(
        *RESPONSE_ORDER,
        "minute",
        "region",
        incident_archive_key("minute").alias("object_key"),
        F.size("records").cast("bigint").alias("n_rows"),
        F.concat(F.lit(header), F.array_join("records", "")).alias("content"),
    )


def _has_null_cluster() -> Column:
    """Check for an entry with ``"cpoi": null``, which the array schema can't distinguish from a missing key.

    A body is only reparsed if it has a null under a key ending in ``i``, either literal or Unicode-escaped.
    """
    needs_reparse = F.col("body").contains("null") & F.col("body").rlike(
        r'[i9]"\s*:\s*null'
    )
    entries = F.from_json("body", "tm struct<poi: array<struct<cpoi: variant>>>")["tm"][
        "poi"
    ]
    return needs_reparse & F.exists(
        entries, lambda entry: F.is_variant_null(entry["cpoi"])
    )


def _extract_incident_fields(incident: Column, legacy: bool) -> dict[str, Column]:
    lon = json_number(incident["p"]["x"])
    lat = json_number(incident["p"]["y"])
    return {
        "incedent_id": incident["id"].try_cast("string"),
        "location": incident_point(lon, lat, legacy),
        "category": decode_category(json_integer(incident["ic"])),
        "magnitude": decode_magnitude(json_integer(incident["ty"])),
        "description": incident["d"],
        "estimated_end": incident["ed"],
        "cause": incident["c"],
        "from_street": incident["f"],
        "to_street": incident["t"],
        "length": json_integer(incident["l"]),
        "delay": json_integer(incident["dl"]),
        "road": incident["r"],
        "lon": lon,
        "lat": lat,
    }
