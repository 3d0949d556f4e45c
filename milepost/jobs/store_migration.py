"""Migration of an entire object store to another, preserving object keys. The source is never modified.

Each object is written to the target atomically, with the same bytes on every run, so an interrupted migration
can simply be rerun.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators.rows import latest_per_key
from milepost.session import checkpoint
from milepost.sinks import locations
from milepost.sinks.objects import (
    GZIP_MAGIC,
    ObjectStore,
    list_objects,
    read_objects,
    try_gzip_decompress,
    gzip_compress,
)
from milepost.sinks.quarantine import quarantine_objects

_COPY_RESULT_TYPE = pa.struct(
    {"outcome": pa.string(), "n_bytes": pa.int64(), "sha256": pa.string()}
)
_REPORT_SCHEMA = "path string, object_id bigint, modified_at timestamp, outcome string, n_bytes bigint, sha256 string"


def migrate_store(
    spark: SparkSession, source: DataFrame | str, target: str, quarantine_path: str
) -> DataFrame:
    """Copy the store at the location ``source``, or the latest upload per path if ``source`` is a DataFrame.

    Returns ``path``, ``object_id`` (null if ``source`` is a location) and the first ``outcome`` that applies:

    * ``bad_path``: a path segment is empty, ``.`` or ``..``. The object is skipped.
    * ``other``: the path doesn't end in ``.gz``. The bytes are copied unchanged.
    * ``compressed``: the object was stored uncompressed and is compressed on write.
    * ``damaged``: the gzip data is truncated or corrupt. The object is skipped.
    * ``copied``: the bytes are copied unchanged.

    ``n_bytes`` and ``sha256`` describe the content read back from the target, decompressed unless the outcome is
    ``other``. Skipped objects are recorded under ``quarantine_path`` with the reason.
    """
    target_uri = locations.resolve_store_uri(spark, target)
    if isinstance(source, str):
        listing = list_objects(spark, source).withColumn(
            "object_id", F.lit(None).cast("bigint")
        )
        objects = read_objects(listing, source, as_stored=True)
    else:
        objects = latest_per_key(source, ["path"], ["modified_at", "object_id"])

    def copy_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = ObjectStore(target_uri, drafts_beside=True)
        for batch in batches:
            copy_results = store.for_each(
                partial(_copy_object, store),
                batch["path"].to_pylist(),
                batch["content"].to_pylist(),
            )
            metadata = batch.drop_columns("content")
            columns = [
                *metadata.columns,
                *pa.array(copy_results, _COPY_RESULT_TYPE).flatten(),
            ]
            yield pa.record_batch(
                columns,
                [*metadata.schema.names, *[field.name for field in _COPY_RESULT_TYPE]],
            )

    report = checkpoint(
        objects.select("path", "object_id", "modified_at", "content").mapInArrow(
            copy_batches, _REPORT_SCHEMA
        )
    )
    quarantine_objects(
        report.filter("n_bytes IS NULL").withColumnRenamed("outcome", "reason"),
        quarantine_path,
    )
    return report.drop("modified_at")


def _copy_object(
    target: ObjectStore, path: str, content: bytes
) -> tuple[str, int | None, str | None]:
    outcome = _classify_object(path, content)
    if outcome in ("bad_path", "damaged"):
        return outcome, None, None
    target.put_bytes(
        path, gzip_compress(content) if outcome == "compressed" else content
    )
    target_content = (
        target.get_bytes(path)
        if outcome == "other"
        else try_gzip_decompress(target.get_bytes(path))
    )
    return outcome, len(target_content), hashlib.sha256(target_content).hexdigest()


def _classify_object(path: str, content: bytes) -> str:
    if {"", ".", ".."}.intersection(path.split("/")):
        return "bad_path"
    if not path.endswith(".gz"):
        return "other"
    if not content.startswith(GZIP_MAGIC):
        return "compressed"
    return "damaged" if try_gzip_decompress(content) is None else "copied"
