"""Tests for partitioning documents into blocks and aggregating by bucket."""

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm.census import (
    BlockedCorpus,
    BlockRequest,
    BucketAggregator,
    has_lesser_equal,
    total_of_equals,
)


@pytest.mark.parametrize(
    ("doc_id", "text"),
    [("NULL", "lpad(id, 10)"), ("7", "lpad(id, 10)"), ("id", "'the same!!'")],
)
def test_duplicate_ids_or_texts_do_not_skew_blocks(spark, doc_id, text):
    def count_rows(block):
        key = np.zeros(1, np.uint64)
        return BlockRequest(key, key, np.array([block.num_rows]))

    def summarize_block(block, aggregates):
        return pa.table(
            {"own": [block.num_rows], "total": aggregates.values.astype(np.int64)}
        )

    docs = spark.range(4000).selectExpr(
        f"bigint({doc_id}) AS doc_id", f"{text} AS text"
    )
    corpus = BlockedCorpus(docs, block_bytes=2000)
    aggregator = BucketAggregator(total_of_equals, np.uint32, np.uint32, np.uint32)
    blocks = corpus.apply(
        corpus.ask(count_rows, aggregator), summarize_block, "own long, total long"
    ).collect()
    assert len(blocks) == 20 and all(
        block.own < 300 and block.total == 4000 for block in blocks
    )


def test_minimum_value_ranks_first_with_ties_broken_by_lowest_block_id():
    values = np.array([5, 3, 3, -1, 9])
    block_ids = np.array([0, 4, 2, 7, 1], np.int32)
    assert has_lesser_equal(values, block_ids, np.array([3, 2])).tolist() == [
        True,
        True,
        False,
        False,
        True,
    ]
