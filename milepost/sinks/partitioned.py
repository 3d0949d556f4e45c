"""Partitioned file-based tables and the repeatable write operations that jobs use on them.

An update rewrites only the partitions in which an existing row has to change and appends to the others, so its
cost scales with the incoming data rather than the table size. Existing data files are replaced only through
Spark's dynamic partition overwrite.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost import schemas
from milepost.functions import ColumnOrName
from milepost.functions.times import format_hour, utc_day
from milepost.operators.rows import skew_safe_join, null_safe_anti_join
from milepost.sinks import locations

_BUCKET_PATH_SEGMENT = "/bucket="


class TableLayoutError(RuntimeError):
    """Raised when a table directory has entries outside its partition layout, which an update would miss."""


@dataclass(frozen=True)
class Layout:
    """A partition layout of ``<name>=<value>`` directories, with ``value`` derived from the non-null column ``source``.

    If ``bucket`` is set, each directory has bucket subdirectories and partition names look like ``2024-11-07/bucket=3``.
    """

    name: str
    source: str
    value: Column
    bucket: Column | None = None

    def with_buckets(self, key: str, num_buckets: int = 8) -> "Layout":
        """Return this layout bucketed by a hash of ``key``, so that updating a key rewrites only its bucket."""
        return Layout(
            self.name,
            self.source,
            self.value,
            partition_by_hash(key, num_buckets).value,
        )

    @property
    def folders(self) -> dict[str, Column]:
        """The partition column names and expressions, one per directory level."""
        return {self.name: self.value} | (
            {} if self.bucket is None else {"bucket": self.bucket}
        )

    @property
    def partition(self) -> Column:
        """The expression for a row's partition name."""
        return F.concat_ws(_BUCKET_PATH_SEGMENT, *self.folders.values())


def partition_by_day(time_col: str) -> Layout:
    """Partition by the UTC day of a timestamp or epoch-seconds column."""
    return Layout("day", time_col, utc_day(time_col).cast("string"))


def partition_by_hour(time_col: str) -> Layout:
    """Partition by the UTC hour of a timestamp or epoch-seconds column, e.g. ``hour=2024-11-07T14``."""
    return Layout("hour", time_col, format_hour(time_col))


def partition_by_hash(key: str, num_buckets: int) -> Layout:
    """Partition into a fixed number of hash buckets, for rows that have a key but no stable timestamp."""
    return Layout("bucket", key, F.pmod(F.xxhash64(key), num_buckets).cast("string"))


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its write and read options."""

    name: str
    write_options: Mapping[str, str | bool] = field(default_factory=dict)
    read_options: Mapping[str, str | bool] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned table at ``path``, which need not exist yet. Columns not in ``schema`` are dropped on write.

    Writes first rebalance rows by partition to avoid small files. Disable ``gather`` to skip that shuffle when rows
    must be written by the tasks that produced them.
    """

    spark: SparkSession
    path: str
    schema: schemas.Schema
    layout: Layout
    sort_by: Sequence[str] = ()
    file_format: FileFormat = PARQUET
    gather: bool = True

    def partitions(
        self, predicate: Callable[[str], bool] = lambda _: True
    ) -> list[str]:
        """List existing partitions, descending only into top-level directories whose value matches ``predicate``."""
        parents = list(filter(predicate, self._subfolders(self.path, self.layout.name)))
        if self.layout.bucket is None:
            return parents
        return [
            parent + _BUCKET_PATH_SEGMENT + bucket
            for parent in parents
            for bucket in self._subfolders(self._folder(parent), "bucket")
        ]

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the files of any other partition."""
        if partitions is None:
            paths = [self.path] if self._subfolders(self.path, self.layout.name) else []
        else:
            paths = list(map(self._folder, self._stored(partitions)))
        if not paths:
            return self._no_rows()
        reader = self.spark.read.format(self.file_format.name).options(
            **self.file_format.read_options
        )
        df = reader.schema(schemas.to_ddl(self.schema)).load(
            paths, recursiveFileLookup=True
        )
        return df.filter(f"`{self.layout.source}` IS NOT NULL")

    def read_for_update(self, df: DataFrame) -> DataFrame:
        """Read the existing partitions that ``df`` maps to. Only the table's writer may call this."""
        return self.read(self.touched_by(df))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that ``df`` maps to, whether or not they exist."""
        return sorted(
            row[0] for row in df.select(self.layout.partition).distinct().collect()
        )

    def touched_by(self, df: DataFrame) -> list[str]:
        """Recover interrupted updates, then return the existing partitions that ``df`` maps to."""
        self.finish_stopped_updates()
        return (
            self._stored(self.partitions_of(df))
            if self._subfolders(self.path, self.layout.name)
            else []
        )

    def partitions_from(self, start: str) -> list[str]:
        """Recover interrupted updates, then return the existing partitions that sort at or after ``start``."""
        self.finish_stopped_updates()
        return self.partitions(lambda value: value >= start)

    def holding(
        self,
        df: DataFrame,
        keys: Sequence[ColumnOrName],
        among: Sequence[str] | None = None,
    ) -> list[str]:
        """Return the partitions with a row that matches ``df`` on ``keys``, optionally restricted to ``among``."""
        self.finish_stopped_updates()
        matches = self._look_for(
            df, keys, self.partitions() if among is None else self._stored(among)
        )
        return sorted(
            partition for partition, has_match in matches.items() if has_match
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self.finish_stopped_updates()
        self._save(self._balanced(self._placed(df)), "append")

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Deduplicate ``df`` on ``keys`` and append only new keys. The keys must determine the partition."""
        self.append(
            null_safe_anti_join(
                df.dropDuplicates(list(keys)), self.read_for_update(df), keys
            )
        )

    def append_groups(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append ``df`` with each key's rows in a single file, so that the write is atomic per key."""
        self.finish_stopped_updates()
        self._save(
            self._placed(df).repartitionByRange(*self.layout.folders, *keys), "append"
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions that ``df`` maps to, leaving the others unchanged."""
        self.finish_stopped_updates()
        self._publish(self._placed(df))

    def overwrite_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.finish_stopped_updates()
        self.rewrite(self.partitions(), df)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[ColumnOrName],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert ``df`` using ``merge_fn``, which may only merge rows with equal ``keys``.

        The keys must determine the partition. If ``merge_fn`` is order-independent and idempotent, like a maximum,
        so is the upsert.
        """
        conflicting = self._clashing(df, keys)
        if (append_df := self._outside(conflicting, df)) is not None:
            self.append(merge_fn(append_df))
        if conflicting:
            self.rewrite(
                conflicting,
                merge_fn(
                    self._inside(conflicting, df).unionByName(self.read(conflicting))
                ),
            )

    def replace(self, df: DataFrame, scope: DataFrame) -> None:
        """Delete the existing rows that match ``scope`` on all of its columns, and insert ``df``.

        ``scope`` must include the partition source column and cover every row of ``df``.
        """
        conflicting = self._clashing(scope, scope.columns)
        if (append_df := self._outside(conflicting, df, scope)) is not None:
            self.append(append_df)
        if conflicting:
            retained_df = skew_safe_join(
                self.read(conflicting), scope.distinct(), scope.columns, "left_anti"
            )
            self.rewrite(
                conflicting, self._inside(conflicting, df).unionByName(retained_df)
            )

    def rewrite(self, partitions: Sequence[str], df: DataFrame) -> None:
        """Replace the contents of ``partitions`` with ``df``, creating any new partitions that it maps to.

        Overwrites aren't atomic, and ``df`` may read from the files being replaced. The data is therefore
        staged first, so that the next run can complete an interrupted write from the staged copy.
        """
        if not partitions:
            self._publish(self._placed(df))
            return
        partitions_df = self.spark.range(1, numPartitions=1).select(
            F.explode(
                F.from_json(F.lit(json.dumps(list(partitions))), "array<string>")
            ).alias("name")
        )
        partition_exprs = [
            f"split(name, '{_BUCKET_PATH_SEGMENT}')[{depth}] AS {column}"
            for depth, column in enumerate(self.layout.folders)
        ]
        placeholders_df = partitions_df.selectExpr(*self._nulls(), *partition_exprs)
        with locations.staged(
            self._balanced(self._placed(df).unionByName(placeholders_df)), self._staging
        ) as staged_df:
            self._publish_staged(staged_df)

    def finish_stopped_updates(self) -> None:
        """Publish data staged by interrupted runs. Only the table's writer may call this."""
        for staged_df in locations.iter_unpublished(self.spark, self._staging):
            self._publish_staged(staged_df)

    def _subfolders(self, directory: str, partition_col: str) -> list[str]:
        prefix = f"{partition_col}="
        names = [
            name
            for name in locations.list_dir(self.spark, directory)
            if not name.startswith(("_", "."))
        ]
        if unexpected := [name for name in names if not name.startswith(prefix)]:
            raise TableLayoutError(
                f"{directory} should only hold {prefix}... folders, but it has {unexpected[0]!r}."
            )
        return sorted(name.removeprefix(prefix) for name in names)

    def _stored(self, partitions: Sequence[str]) -> list[str]:
        """Return the ``partitions`` that exist, expanding a top-level partition name to all of its buckets."""
        requested = set(partitions)
        parents = {name.partition(_BUCKET_PATH_SEGMENT)[0] for name in partitions}
        return [
            name
            for name in self.partitions(parents.__contains__)
            if {name, name.partition(_BUCKET_PATH_SEGMENT)[0]} & requested
        ]

    def _clashing(self, df: DataFrame, keys: Sequence[ColumnOrName]) -> list[str]:
        """Return the target partitions that need a rewrite because they share a key with ``df`` or are empty."""
        affected_partitions = self.touched_by(df)
        matches = self._look_for(df, keys, affected_partitions)
        return [
            partition
            for partition in affected_partitions
            if matches.get(partition, True)
        ]

    def _look_for(
        self, df: DataFrame, keys: Sequence[ColumnOrName], partitions: Sequence[str]
    ) -> dict[str, bool]:
        """Map each non-empty partition in ``partitions`` to whether it has a row matching ``df`` on ``keys``.

        Only key hashes are shuffled. A hash collision causes at worst an unnecessary rewrite.
        """
        if not partitions:
            return {}
        existing_df = self.read(partitions)
        key_hash = F.xxhash64(*keys).alias("_key")
        incoming_keys_df = df.select(key_hash, F.lit(True).alias("_wanted")).distinct()
        existing_keys_df = existing_df.select(
            self.layout.partition.alias("_partition"), key_hash
        ).distinct()
        joined_df = existing_keys_df.join(incoming_keys_df, "_key", "left")
        return dict(
            joined_df.groupBy("_partition").agg(F.count("_wanted") > 0).collect()
        )

    def _inside(self, partitions: Sequence[str], df: DataFrame) -> DataFrame:
        return df.selectExpr(*self._columns()).filter(
            self.layout.partition.isin(partitions)
        )

    def _outside(
        self, partitions: Sequence[str], df: DataFrame, scope: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the rows of ``df`` outside ``partitions``, or None if ``scope`` (default ``df``) has no such rows."""
        if not partitions:
            return df.selectExpr(*self._columns())
        is_outside = ~self.layout.partition.isin(partitions)
        if (df if scope is None else scope).filter(is_outside).isEmpty():
            return None
        return df.selectExpr(*self._columns()).filter(is_outside)

    def _publish_staged(self, staged_df: DataFrame) -> None:
        """Overwrite partitions from staged data, which is already rebalanced and needs no further shuffle.

        Spark only overwrites partitions that receive a row, so a partition being emptied gets a temporary placeholder.
        """
        partition_name = F.concat_ws(_BUCKET_PATH_SEGMENT, *self.layout.folders)
        is_data_row = F.col(self.layout.source).isNotNull()
        empty_partitions = [
            name
            for name, has_data in staged_df.groupBy(partition_name)
            .agg(F.bool_or(is_data_row))
            .collect()
            if not has_data
        ]
        self._save(
            staged_df.filter(is_data_row | partition_name.isin(empty_partitions)),
            "overwrite",
        )
        for directory in map(self._folder, empty_partitions):
            placeholder_files = locations.list_dir(self.spark, directory)
            self._no_rows().write.options(**self._write_options()).save(
                directory, self.file_format.name, "append"
            )
            for filename in placeholder_files:
                locations.remove_owned_path(self.spark, f"{directory}/{filename}")

    def _publish(self, df: DataFrame) -> None:
        self._save(self._balanced(df), "overwrite")

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files while letting Spark split large partitions across tasks."""
        return df.hint("rebalance", *self.layout.folders) if self.gather else df

    def _save(self, df: DataFrame, mode: str) -> None:
        writer = df.sortWithinPartitions(
            *self.layout.folders, *self.sort_by
        ).write.options(**self._write_options())
        writer.save(
            self.path,
            self.file_format.name,
            mode,
            partitionBy=list(self.layout.folders),
        )

    def _write_options(self) -> dict:
        return {
            "partitionOverwriteMode": "dynamic",
            **locations.isolated_write_options(),
            **self.file_format.write_options,
        }

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self._columns()).withColumns(self.layout.folders)

    def _no_rows(self) -> DataFrame:
        return self.spark.sql(f"SELECT {', '.join(self._nulls())} WHERE false")

    def _columns(self) -> list[str]:
        return [f"`{name}`" for name in self.schema]

    def _nulls(self) -> list[str]:
        return [
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in self.schema.items()
        ]

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.layout.name}={partition}"

    @property
    def _staging(self) -> str:
        return f"{self.path}/_staging"
