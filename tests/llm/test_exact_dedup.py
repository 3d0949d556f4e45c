"""Tests for exact deduplication in batch mode and in streaming mode across restarts."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from milepost.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    read_duplicates,
    stream_exact_duplicates,
)
from tests.llm import plain
from tests.llm.builders import (
    CONFLICTING_COLUMNS,
    to_multiset,
    documents,
    make_edge_case_rows,
    make_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_groups_edge_case_rows_by_lowercased_bytes(spark):
    rows = make_edge_case_rows()
    assert to_multiset(
        find_exact_duplicates(with_conflicting_columns(documents(spark, rows))),
        *RESULT_COLUMNS,
    ) == to_multiset(plain.exact_duplicate_groups(rows))


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = list(enumerate(["aa", "bb", "AA", "cc", "Bb", "c", None, ""]))
    groups_df = find_exact_duplicates(
        documents(spark, rows), digest=lambda text: F.unhex(F.hex(F.length(text) % 2))
    )
    assert to_multiset(groups_df, *RESULT_COLUMNS) == to_multiset(
        plain.exact_duplicate_groups(rows)
    )


def test_drop_exact_duplicates_keeps_one_row_per_text_and_all_columns(spark):
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (1, "b"),
        (None, "b"),
        (None, "c"),
        (3, None),
        (4, ""),
    ]
    deduplicated_df = drop_exact_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        (*row, *CONFLICTING_COLUMNS)
        for row in [(2, "A"), (1, "b"), (None, "c"), (4, "")]
    )


def test_state_survives_restarts_and_replays_and_stores_no_text(spark, tmp_path):
    landing_dir = str(tmp_path / "the landing")
    output_dir = tmp_path / "out"
    ingested_rows = []

    def run_stream():
        query = stream_exact_duplicates(
            spark, landing_dir, str(output_dir), files_per_batch=1
        )
        query.awaitTermination()
        return query

    for rows in [
        [(5, make_text("a")), (6, make_text("b"))],
        [(1, make_text("a").upper()), (9, make_text("a")), (2, make_text("c"))],
    ]:
        documents(spark, rows).coalesce(1).write.parquet(
            f"{landing_dir}/{9 - len(ingested_rows)}"
        )
        ingested_rows += rows
        run_stream()
    # Simulate a crash between writing the output and committing the batch to the checkpoint.
    for commit_file in (output_dir / "progress/commits").glob("*1*"):
        commit_file.unlink()
    (state_metrics,) = json.loads(run_stream().lastProgress.json)["stateOperators"]

    groups_df = read_duplicates(spark, str(output_dir))
    assert to_multiset(groups_df, *RESULT_COLUMNS) == to_multiset(
        plain.exact_duplicate_groups(ingested_rows)
    )
    assert to_multiset(groups_df, "doc_id", "first_id") == to_multiset(
        [(5, 5), (6, 6), (1, 5), (9, 5), (2, 2)]
    )
    assert (
        state_metrics["numRowsTotal"] == 3
        and "rocksdbPutCount" in state_metrics["customMetrics"]
    )
    assert not any(
        make_text("b")[:30].encode() in file.read_bytes()
        for file in output_dir.rglob("*")
        if file.is_file()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_digest_match_raises_when_original_text_is_missing(spark, tmp_path, out):
    landing_dir = str(tmp_path / "landing")
    documents(spark, [(1, "a")]).write.parquet(f"{landing_dir}/first")
    stream_exact_duplicates(spark, landing_dir, out).awaitTermination()
    for file in Path(landing_dir, "first").glob("part-*"):
        file.unlink()
    documents(spark, [(2, "a")]).write.parquet(f"{landing_dir}/second")
    with pytest.raises(Exception, match="changed or gone"):
        stream_exact_duplicates(spark, landing_dir, out).awaitTermination()
