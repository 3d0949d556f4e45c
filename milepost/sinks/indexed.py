"""An archive of compressed records with a narrow Parquet index for detecting changes without decompressing them.

The index has one entry per key, identifying its latest response. An upsert appends records for new keys, skips those
already stored, and rewrites only the buckets in which the records of an existing key change.
"""

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.rows import RESPONSE_ORDER
from milepost.session import checkpoint
from milepost.sinks import locations
from milepost.sinks.partitioned import PartitionedTable


@dataclass(frozen=True)
class IndexedArchive:
    """A record table and its index, partitioned on the same time values. ``key`` must resolve against both tables.

    ``content`` is a fingerprint computed from an index entry, and is equal for entries with identical records.
    """

    records: PartitionedTable
    index: PartitionedTable
    key: Column
    content: Column

    def store(self, entries: DataFrame, rows: DataFrame) -> None:
        """Upsert ``entries`` (one per key) and their ``rows``, unless the same or a newer entry is already indexed.

        The index is written last. A run interrupted before then leaves a marker with the time range it was writing,
        and the index is treated as potentially stale for that range.
        """
        self.records.finish_stopped_updates()
        partitions = self.index.touched_by(entries)
        markers = locations.list_dir(self.index.spark, self._markers)
        if not partitions and not markers:
            with self._writing(entries):
                self.records.append(rows)
                self.index.append(entries)
            return
        updates = checkpoint(self._news(entries, self.index.read(partitions), markers))
        with self._writing(updates):
            self._update(self.records, rows, updates.filter("_changed"))
            self._update(self.index, updates, updates)

    def read_with_origin(self, rows: DataFrame) -> DataFrame:
        """Read the stored records in the partitions that ``rows`` map to, adding ``response_id`` from the index."""
        response_ids = self.index.read_for_update(rows).select(
            self.key.alias("_key"), "response_id"
        )
        return (
            self.records.read_for_update(rows)
            .withColumn("_key", self.key)
            .join(response_ids, "_key")
            .drop("_key")
        )

    def _news(
        self, entries: DataFrame, indexed: DataFrame, markers: list[str]
    ) -> DataFrame:
        """Return the entries to upsert, flagged ``_known`` (key may exist) and ``_changed`` (records may differ)."""
        maybe_stale = F.lit(False)
        for marker in markers:
            maybe_stale |= self.index.layout.value.between(
                *marker.rpartition(".")[0].split("~")
            )
        version = F.struct(*RESPONSE_ORDER)
        stored_version = F.col("_origin")
        existing = indexed.select(
            self.key.alias("_key"),
            version.alias("_origin"),
            self.content.alias("_content"),
        )
        return (
            entries.withColumn("_key", self.key)
            .join(existing, "_key", "left")
            .filter(
                stored_version.isNull()
                | (version > stored_version)
                | (maybe_stale & (version == stored_version))
            )
            .withColumn("_known", maybe_stale | stored_version.isNotNull())
            .withColumn(
                "_changed", maybe_stale | ~self.content.eqNullSafe(F.col("_content"))
            )
        )

    def _update(
        self, table: PartitionedTable, rows: DataFrame, updates: DataFrame
    ) -> None:
        conflict_by_partition = dict(
            updates.groupBy(table.layout.partition).agg(F.bool_or("_known")).collect()
        )
        to_rewrite = [
            partition
            for partition, has_conflict in conflict_by_partition.items()
            if has_conflict
        ]
        needs_rewrite = table.layout.partition.isin(to_rewrite)
        keys = updates.select("_key")
        incoming = (
            rows.withColumn("_key", self.key)
            .join(keys, "_key", "left_semi")
            .select(*table.schema)
        )
        if len(to_rewrite) < len(conflict_by_partition):
            table.append(incoming.filter(~needs_rewrite))
        if to_rewrite:
            unchanged = (
                table.read(to_rewrite)
                .withColumn("_key", self.key)
                .join(keys, "_key", "left_anti")
                .drop("_key")
            )
            table.rewrite(
                to_rewrite, incoming.filter(needs_rewrite).unionByName(unchanged)
            )

    def _writing(self, entries: DataFrame) -> AbstractContextManager:
        min_time, max_time = entries.agg(
            F.min(self.index.layout.value), F.max(self.index.layout.value)
        ).first()
        return locations.marked_unfinished(
            self.index.spark, self._markers, f"{min_time}~{max_time}"
        )

    @property
    def _markers(self) -> str:
        return f"{self.index.path}/_unfinished"
