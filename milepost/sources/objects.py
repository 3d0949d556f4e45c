"""Read an object store with one object per snapshot or observation, to import its historical data.

Objects are discovered by listing the store, and each object's region or city is parsed from its path. No region or
city list is needed, and those that are no longer polled are also found.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost import schemas
from milepost.functions.text import INCIDENT_KEY_TEMPLATE, WEATHER_KEY_TEMPLATE
from milepost.operators.forecasts import CURRENT, RECORD_FIELDS, RECORD_TYPES
from milepost.sinks.objects import ESCAPED_SEGMENTS, list_objects, read_objects

SNAPSHOT = "snapshot"

_INCIDENT_PATH = (
    r"\A(?:([^/]+)/)?(" + INCIDENT_KEY_TEMPLATE.replace(".", r"\.") % "[^/]+" + r")\z"
)
_WEATHER_PATH = (
    r"\A"
    + WEATHER_KEY_TEMPLATE.replace(".", r"\.")
    % ("(.+)", f"({'|'.join(RECORD_TYPES)})", "[^/]+")
    + r"\z"
)


def catalog_store(
    spark: SparkSession, root: str, root_region: str | None = None
) -> DataFrame:
    """List the ``path``, ``modified_at``, ``kind`` and ``owner`` of every object in the store.

    ``kind`` is ``snapshot``, ``current`` or ``alerts``, and ``owner`` is the region or city. Both are null for
    unrecognized objects, such as notes or backups. Snapshots outside a region directory belong to ``root_region``.
    """
    path = F.col("path")
    region, city = (
        F.regexp_extract(path, pattern, 1)
        for pattern in (_INCIDENT_PATH, _WEATHER_PATH)
    )
    is_snapshot = path.rlike(_INCIDENT_PATH)
    is_weather = path.rlike(_WEATHER_PATH)
    return list_objects(spark, root).withColumns(
        {
            "kind": F.when(is_snapshot, SNAPSHOT).when(
                is_weather, F.regexp_extract(path, _WEATHER_PATH, 2)
            ),
            "owner": F.when(
                is_snapshot & (region == ""), F.lit(root_region).cast("string")
            )
            .when(is_snapshot, _unescape_path_segment(region))
            .when(is_weather, _unescape_path_segment(city)),
        }
    )


def read_incident_objects(catalog_df: DataFrame, root: str) -> DataFrame:
    """Read the snapshots in ``catalog_df`` into the uploaded-file schema that the warehouse jobs expect."""
    snapshots_df = catalog_df.filter(f"kind = '{SNAPSHOT}' AND owner IS NOT NULL")
    return read_objects(snapshots_df, root).select(
        F.xxhash64("owner", "path", "modified_at").alias("file_id"),
        F.col("owner").alias("region"),
        F.regexp_extract("path", _INCIDENT_PATH, 2).alias("object_key"),
        F.col("modified_at").alias("uploaded_at"),
        "content",
    )


def read_weather_objects(
    catalog_df: DataFrame, root: str, record_type: str = CURRENT
) -> DataFrame:
    """Read the ``record_type`` records in ``catalog_df`` with their ``city``, object path and modification time."""
    objects_df = catalog_df.filter(F.col("kind") == record_type).selectExpr(
        "owner AS city", "path", "modified_at"
    )
    return weather_object_records(objects_df, root, record_type)


def weather_object_records(
    listing_df: DataFrame, root: str, record_type: str = CURRENT
) -> DataFrame:
    """Parse the object at each ``path`` into one row per record, with its ``position``. Corrupt records yield nulls."""
    lines = F.array_remove(F.split("content", "\n"), "")
    lines_df = read_objects(listing_df, root).select(
        *listing_df.columns, F.posexplode_outer(lines).alias("position", "line")
    )
    fields = F.from_json("line", schemas.to_ddl(RECORD_FIELDS[record_type]))
    return lines_df.select(*listing_df.columns, "position", F.inline(F.array(fields)))


def _unescape_path_segment(segment: Column) -> Column:
    unescape_map = F.create_map(
        *[
            F.lit(text)
            for name, escaped in ESCAPED_SEGMENTS.items()
            for text in (escaped, name)
        ]
    )
    return F.coalesce(F.try_element_at(unescape_map, segment), segment)
