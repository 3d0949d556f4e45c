"""Test partitioned table writes, including recovery from interrupted runs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from milepost.sinks.partitioned import (
    PartitionedTable,
    TableLayoutError,
    partition_by_day,
)
from tests.support.builders import at, list_data_files, make_df, rows
from tests.support.faults import (
    InjectedFailure,
    leave_uncommitted_copy,
    stopped_at_write,
)

SCHEMA = {"name": "string", "seen": "timestamp", "n": "bigint"}
KEY = ["name", "seen"]


@pytest.fixture
def entries(spark):
    return lambda *items: make_df(
        spark,
        SCHEMA,
        [{"name": name, "seen": at(days=day), "n": n} for name, day, n in items],
    )


@pytest.fixture
def table(spark, out, entries):
    table = PartitionedTable(spark, out, SCHEMA, partition_by_day("seen"))
    table.overwrite(entries(("a", 0, 1), ("b", 0, 1), ("c", 1, 1)))
    return table


def content(table):
    return rows(table.read(), "name", "n")


def greatest(both):
    return both.groupBy("name", "seen").agg(F.max("n").alias("n"))


def test_reading_unwritten_table_returns_empty_dataframe(spark, out):
    empty_df = PartitionedTable(spark, out, SCHEMA, partition_by_day("seen")).read()
    assert (dict(empty_df.dtypes), empty_df.count()) == (SCHEMA, 0)


def test_upsert_rejects_incompatible_partition_layout(spark, out, entries):
    entries(("a", 0, 1)).write.parquet(out)
    with pytest.raises(TableLayoutError, match="should only hold day="):
        PartitionedTable(spark, out, SCHEMA, partition_by_day("seen")).upsert(
            entries(("a", 0, 5)), KEY, greatest
        )
    assert rows(spark.read.parquet(out), "name", "n") == [("a", 1)]


def test_upsert_rewrites_only_affected_partitions(table, entries):
    files_before = list_data_files(table.path)
    table.upsert(entries(("a", 0, 5), ("d", 2, 1)), KEY, greatest)
    assert content(table) == [("a", 5), ("b", 1), ("c", 1), ("d", 1)]
    assert {
        file.parent.name for file in files_before & list_data_files(table.path)
    } == {"day=2024-11-08"}
    assert list(Path(table.path, "_staging").iterdir()) == []


@pytest.mark.parametrize("way", ["upsert", "replace"])
def test_appends_new_keys_and_rewrites_only_partitions_with_matching_keys(
    table, entries, way
):
    files_before = list_data_files(table.path)
    updates_df = entries(("d", 0, 2), ("c", 1, 3))
    update = {
        "upsert": lambda: table.upsert(updates_df, KEY, greatest),
        "replace": lambda: table.replace(updates_df, scope=updates_df.select(*KEY)),
    }[way]
    update()
    assert {
        file.parent.name for file in files_before & list_data_files(table.path)
    } == {"day=2024-11-07"}
    update()
    assert content(table) == [("a", 1), ("b", 1), ("c", 3), ("d", 2)]


def test_partition_can_be_emptied_and_repopulated(table, entries):
    table.replace(entries(), scope=entries(("c", 1, 0)).select("name", "seen"))
    assert rows(table.spark.read.parquet(table.path), "name", "n") == [
        ("a", 1),
        ("b", 1),
    ]
    assert table.spark.read.parquet(f"{table.path}/day=2024-11-08").collect() == []
    table.upsert(entries(("e", 1, 2)), KEY, greatest)
    assert rows(table.spark.read.parquet(table.path), "name") == [
        ("a",),
        ("b",),
        ("e",),
    ]


def test_append_missing_deduplicates_with_null_safe_equality(table, entries):
    for _ in range(2):
        table.append_missing(entries(("a", 0, 9), (None, 0, 2), (None, 0, 2)), KEY)
    assert content(table) == [(None, 2), ("a", 1), ("b", 1), ("c", 1)]


def test_overwrite_all_clears_stale_partitions_and_preserves_unrelated_files(
    table, entries
):
    notes_path = Path(table.path, "_notes.txt")
    notes_path.write_text("kept")
    table.overwrite_all(entries(("z", 0, 1)))
    assert content(table) == [("z", 1)]
    assert notes_path.read_text() == "kept"


def test_finds_partitions_by_name_and_by_key(table, entries):
    assert table.partitions_from("2024-11-08") == ["2024-11-08"]
    assert table.holding(entries(("b", 9, 0), ("z", 1, 0)), ["name"]) == ["2024-11-07"]


def test_append_does_not_commit_orphaned_files_from_killed_run(table, entries):
    leave_uncommitted_copy(table.path)
    table.append(entries(("d", 0, 1)))
    assert content(table) == [("a", 1), ("b", 1), ("c", 1), ("d", 1)]


def test_partition_lost_in_interrupted_overwrite_is_recovered_once(table, entries):
    with pytest.raises(InjectedFailure), stopped_at_write(1):
        table.upsert(entries(("a", 0, 5)), KEY, greatest)
    # Simulate the worst-case failure: the old files are deleted but the new ones are not yet committed.
    for file in list_data_files(table.path):
        if file.parent.name == "day=2024-11-07":
            file.unlink()
    table.upsert(entries(("b", 0, 7)), KEY, greatest)
    table.upsert(entries(("c", 1, 8)), KEY, greatest)
    assert content(table) == [("a", 5), ("b", 7), ("c", 8)]


def test_upsert_rewrites_only_affected_bucket(spark, out, entries):
    table = PartitionedTable(
        spark, out, SCHEMA, partition_by_day("seen").with_buckets("name", 4)
    )
    table.append(entries(*[(name, 0, 1) for name in "abcdefghijklmnop"]))
    files_before = list_data_files(out)
    table.upsert(entries(("a", 0, 5)), KEY, greatest)
    assert table.partitions() == [f"2024-11-07/bucket={bucket}" for bucket in range(4)]
    assert (
        len(files_before - list_data_files(out)) == 1
        and table.read(["2024-11-07"]).agg(F.sum("n")).first()[0] == 20
    )
