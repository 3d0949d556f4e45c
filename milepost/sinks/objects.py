"""Read and write gzip objects at exact keys, for consumers that look them up by key.

Spark's writers generate their own file names, so executors write these objects directly. The URI scheme
selects the storage backend: ``gs://``, ``s3://`` or ``s3a://``, ``hdfs://`` or ``file://``.
"""

import gzip
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import batched

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from milepost.operators.rows import union_all
from milepost.session import checkpoint
from milepost.sinks import locations

_COMPRESSION_LEVEL = 9
GZIP_MAGIC = b"\x1f\x8b"

# Remote request latency far exceeds the transfer time of a small object, so each task sends requests concurrently.
_MAX_CONCURRENT_REQUESTS = 16
_OBJECT_BATCH_SIZE = 256
_OBJECTS_PER_TASK = 10_000

# Object keys come from the data, so escape special segments to prevent path traversal outside the root.
ESCAPED_SEGMENTS = {"": "%", ".": "%2E", "..": "%2E%2E"}


def write_objects(objects: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` to its ``path`` under ``root`` and return the rows without ``content``.

    Existing objects are overwritten. The output bytes are deterministic, so task retries are idempotent.
    """
    uri = locations.resolve_store_uri(objects.sparkSession, root)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = ObjectStore(uri)
        for batch in batches:
            store.for_each(
                store.put, batch["path"].to_pylist(), batch["content"].to_pylist()
            )
            yield batch.drop_columns("content")

    return checkpoint(objects.mapInArrow(write_batches, objects.drop("content").schema))


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the ``path`` and ``modified_at`` of every object under ``root``.

    Tasks list directories breadth-first and emit paths in batches. The result is repartitioned so that a large
    directory is not read by a single downstream task.
    """
    uri = locations.resolve_store_uri(spark, root)
    parallelism = spark.sparkContext.defaultParallelism

    def list_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = ObjectStore(uri)
        entries = (
            entry
            for batch in batches
            for path in batch["path"].to_pylist()
            for entry in store.entries_in(path)
        )
        for chunk in batched(entries, _OBJECTS_PER_TASK):
            paths, mtimes = zip(*chunk, strict=True)
            yield pa.record_batch(
                {
                    "path": pa.array(paths),
                    "modified_at": pa.array(mtimes, pa.timestamp("us", "UTC")),
                }
            )

    pending_dirs = spark.sql("SELECT '' AS path")
    levels = []
    while not pending_dirs.isEmpty():
        repartitioned = pending_dirs.repartition(parallelism, "path")
        levels.append(
            checkpoint(
                repartitioned.mapInArrow(
                    list_batches, "path string, modified_at timestamp"
                )
            )
        )
        pending_dirs = levels[-1].filter("endswith(path, '/')")
    objects = union_all(levels).filter("NOT endswith(path, '/')")
    return objects.repartition(
        max(parallelism, objects.count() // _OBJECTS_PER_TASK), "path"
    )


def read_objects(listing: DataFrame, root: str, as_stored: bool = False) -> DataFrame:
    """Add a ``content`` column with the text of the object at each ``path`` under ``root``, or null if it is corrupt.

    If ``as_stored`` is true, ``content`` holds the object's raw bytes instead.
    """
    uri = locations.resolve_store_uri(listing.sparkSession, root)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = ObjectStore(uri)
        for batch in batches:
            for chunk in pa.Table.from_batches([batch]).to_batches(
                max_chunksize=_OBJECT_BATCH_SIZE
            ):
                contents = store.for_each(
                    store.get_bytes if as_stored else store.get,
                    chunk["path"].to_pylist(),
                )
                yield chunk.append_column(
                    "content",
                    pa.array(contents, pa.binary() if as_stored else pa.string()),
                )

    schema = StructType([*listing.schema]).add(
        "content", "binary" if as_stored else "string"
    )
    return listing.mapInArrow(read_batches, schema)


def gzip_compress(data: bytes) -> bytes:
    """Compress ``data`` with gzip, producing deterministic output."""
    return gzip.compress(data, _COMPRESSION_LEVEL, mtime=0)


def try_gzip_decompress(data: bytes) -> bytes | None:
    """Decompress all gzip members of ``data``. Return None if any is truncated, is corrupt or fails its checksum."""
    try:
        return gzip.decompress(data)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        return None


def _decode_object_text(data: bytes) -> str | None:
    """Decode gzip or plain bytes as UTF-8, or return None if they are corrupt.

    Some legacy uploads have a gzip file name but were never compressed, and some are truncated.
    """
    content = try_gzip_decompress(data) if data.startswith(GZIP_MAGIC) else data
    try:
        return None if content is None else content.decode()
    except UnicodeDecodeError:
        return None


class ObjectStore:
    """A per-task storage client.

    Unlike object stores, file systems expose partial writes, so there each object is written to a hidden temporary file
    in its directory and then renamed. With ``drafts_beside``, temporary files go in ``<root>.drafts`` instead, so even
    an interrupted run leaves none under the root.
    """

    def __init__(self, uri: str, drafts_beside: bool = False) -> None:
        self._files, self._root = pyarrow.fs.FileSystem.from_uri(uri)
        self._drafts = f"{self._root.rstrip('/')}.drafts" if drafts_beside else None
        self._last_folder: str | None = None

    def for_each(self, func: Callable, *sequences: Sequence) -> list:
        """Map ``func`` over ``sequences``, running the calls concurrently if the store is remote."""
        if self._files.type_name == "local":
            return list(map(func, *sequences))
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            return list(pool.map(func, *sequences))

    def put(self, path: str, text: str) -> None:
        """Write gzip-compressed ``text`` to ``path``, overwriting any existing object."""
        self.put_bytes(path, gzip_compress(text.encode()))

    def put_bytes(self, path: str, data: bytes) -> None:
        """Write raw ``data`` to ``path``, overwriting any existing object."""
        target_path = self._locate(path)
        if self._files.type_name not in ("local", "hdfs"):
            self._write(target_path, data)
            return
        target_dir = posixpath.dirname(target_path)
        temp_dir = self._drafts or target_dir
        if target_dir != self._last_folder:
            for directory in {target_dir, temp_dir}:
                self._files.create_dir(directory)
            self._last_folder = target_dir
        temp_path = f"{temp_dir}/.{uuid.uuid4().hex}.part"
        self._write(temp_path, data)
        self._files.move(temp_path, target_path)

    def get(self, path: str) -> str | None:
        """Return the text at ``path``, or None if the object is corrupt."""
        return _decode_object_text(self.get_bytes(path))

    def get_bytes(self, path: str) -> bytes:
        """Return the raw bytes at ``path``."""
        with self._files.open_input_file(self._locate(path)) as file:
            return file.read()

    def entries_in(self, directory: str) -> Iterator[tuple[str, datetime | None]]:
        """Yield the path and modification time of each entry directly under ``directory``.

        Directory paths end with a slash, except for the root, which is the empty string.
        """
        for entry in self._files.get_file_info(
            pyarrow.fs.FileSelector(posixpath.join(self._root, directory))
        ):
            yield directory + entry.base_name + (
                "" if entry.is_file else "/"
            ), entry.mtime

    def _write(self, target_path: str, data: bytes) -> None:
        with self._files.open_output_stream(target_path, compression=None) as file:
            file.write(data)

    def _locate(self, path: str) -> str:
        segments = path.replace("\0", "%00").split("/")
        return posixpath.join(
            self._root,
            *[ESCAPED_SEGMENTS.get(segment, segment) for segment in segments],
        )
