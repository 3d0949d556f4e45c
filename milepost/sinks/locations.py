"""Path and staging helpers that use the session's Hadoop file systems, so any URI scheme Spark supports works."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from milepost.session import new_run_dir

_READY_MARKER = "_ready"
_PUBLISHED_MARKER = "_published"


def list_dir(spark: SparkSession, location: str) -> list[str]:
    """List the names directly under ``location``, or return an empty list if the directory does not exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a full URI. Bare paths resolve to the cluster's default file system, not local disk."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def resolve_store_uri(spark: SparkSession, location: str) -> str:
    """Resolve ``location`` to a URI that tasks can open with PyArrow's file systems."""
    return to_arrow_uri(
        location if "://" in location else qualify_path(spark, location)
    )


def to_arrow_uri(uri: str) -> str:
    """Replace Hadoop's ``s3a`` or ``s3n`` scheme in ``uri`` with PyArrow's ``s3``."""
    return re.sub(r"^s3[an]:", "s3:", uri)


def ensure_dir(spark: SparkSession, location: str) -> str:
    """Create the directory at ``location`` if it does not exist and return its fully qualified path."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.mkdirs(path)
    return fs.makeQualified(path).toString()


def isolated_write_options() -> dict[str, int]:
    """Return writer options that give a write its own job attempt directory.

    Otherwise all writes to a location share one, and an append would commit files left behind by a killed run.
    """
    return {"mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31}


@contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """Yield a temporary directory under the shared directory and delete it recursively on exit."""
    scratch_dir = ensure_dir(spark, new_run_dir(spark, job))
    try:
        yield scratch_dir
    finally:
        remove_owned_path(spark, scratch_dir)


@contextmanager
def marked_unfinished(spark: SparkSession, folder: str, note: str) -> Iterator[None]:
    """Create an empty marker file named ``<note>.<id>`` in ``folder`` and delete it only if the block succeeds."""
    marker_path = f"{folder}/{note}.{uuid.uuid4().hex}"
    _create_marker(spark, marker_path)
    yield
    remove_owned_path(spark, marker_path)


def remove_owned_path(spark: SparkSession, location: str) -> None:
    """Recursively delete a file or directory. Use only for paths created by the current run."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.delete(path, True)


@contextmanager
def staged(rows: DataFrame, staging: str) -> Iterator[DataFrame]:
    """Write ``rows`` to a new directory under ``staging`` and yield the staged copy for publishing.

    The directory is deleted once the block succeeds. If the run is interrupted before then, it remains for
    :func:`iter_unpublished` to recover.
    """
    spark = rows.sparkSession
    staged_dir = f"{staging}/{uuid.uuid4().hex}"
    rows.write.parquet(f"{staged_dir}/rows")
    _create_marker(spark, f"{staged_dir}/{_READY_MARKER}")
    yield spark.read.schema(rows.schema).parquet(f"{staged_dir}/rows")
    # Delete the marker first so that a partially deleted copy is never mistaken for a complete one.
    remove_owned_path(spark, f"{staged_dir}/{_READY_MARKER}")
    remove_owned_path(spark, staged_dir)


def iter_unpublished(spark: SparkSession, staging: str) -> Iterator[DataFrame]:
    """Yield each fully staged DataFrame left by interrupted runs, marking it as published when iteration resumes.

    The directories belong to other runs and are left in place.
    """
    for staged_dir in [f"{staging}/{name}" for name in list_dir(spark, staging)]:
        markers = list_dir(spark, staged_dir)
        if _READY_MARKER in markers and _PUBLISHED_MARKER not in markers:
            yield spark.read.parquet(f"{staged_dir}/rows")
            _create_marker(spark, f"{staged_dir}/{_PUBLISHED_MARKER}")


def _create_marker(spark: SparkSession, location: str) -> None:
    fs, path = _resolve_hadoop_path(spark, location)
    fs.createNewFile(path)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
