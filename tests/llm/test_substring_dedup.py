"""Tests for recompression and substring deduplication against a brute-force sliding-window reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm.arrays import hash_words
from milepost.llm.recompression import recompress
from milepost.llm.substring_dedup import remove_repeated_passages
from tests.llm import plain
from tests.llm.builders import (
    to_multiset,
    documents,
    make_edge_case_rows,
    make_text,
    with_conflicting_columns,
    words,
)


def make_texts_with_repeats(seed, window):
    """Generate texts from new words, runs, periodic patterns and copied spans with lengths around the window size."""
    rng = random.Random(seed)
    pool = words(seed, 300)
    rows = []
    for doc_id in rng.sample(range(1000), 250):
        tokens = []
        for _ in range(rng.randint(0, 6)):
            length = rng.choice(
                [window - 1, window, window + 1, rng.randint(1, 4 * window)]
            )
            start = rng.randrange(len(pool))
            pattern = rng.choices("abc", k=rng.randint(1, 5))
            new_words = words(rng.random(), length)
            low_cardinality_words = rng.choices("ab", [9, 1], k=length)
            tokens += rng.choice(
                [
                    new_words,
                    low_cardinality_words,
                    pool[start : start + length],
                    (pattern * length)[:length],
                ]
            )
        pool += tokens
        rows.append((doc_id, " ".join(tokens)))
    return rows


@pytest.mark.parametrize("window", [2, 5, 7, 20, 50])
def test_removes_exactly_the_words_in_repeated_windows(spark, window):
    rows = make_texts_with_repeats(window, window)
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), window, block_bytes=4000
    )
    assert to_multiset(deduplicated_df.drop("removed")) == to_multiset(
        plain.remove_duplicate_substrings(rows, window)
    )


def test_edge_case_rows_are_ordered_by_id_and_text(spark):
    rows = make_edge_case_rows()
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows))
    )
    assert to_multiset(deduplicated_df.drop("removed")) == to_multiset(
        plain.remove_duplicate_substrings(rows, 20)
    )


@pytest.mark.parametrize("block_bytes", [1500, 1_000_000])
def test_order_of_rows_with_duplicate_ids_is_independent_of_block_size(
    spark, block_bytes
):
    rows = [
        ([None, 500, doc_id][doc_id % 3], text)
        for doc_id, text in make_texts_with_repeats("shared ids", 20)
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), block_bytes=block_bytes
    )
    assert to_multiset(deduplicated_df.drop("removed")) == to_multiset(
        plain.remove_duplicate_substrings(rows, 20)
    )


def test_reports_removed_ranges_and_windows_do_not_span_documents(spark):
    rows = [(1, "a b"), (2, "c d e"), (3, "b c d e x c d e"), (4, "c d e")]
    deduplicated_df = remove_repeated_passages(documents(spark, rows), 3)
    removed_ranges = {
        row.doc_id: list(map(tuple, row.removed)) for row in deduplicated_df.collect()
    }
    assert removed_ranges == {1: [], 2: [], 3: [(1, 4), (5, 8)], 4: [(0, 3)]}


def test_keeps_one_copy_of_passage_shared_by_all_documents(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", f"concat(id, ' {make_text('hot', 60)} ', -id) AS text"
    )
    assert to_multiset(
        remove_repeated_passages(docs_df).groupBy("n_removed").count()
    ) == to_multiset([(0, 1), (60, 29_999)])


def test_identical_spans_have_identical_interior_symbols_at_every_level():
    shared = [*words("shared", 1500), *["run"] * 40, *words("rest", 1500)]
    texts = [
        [*words("before", 13), *shared],
        [*words("other", 50), *shared, *words("after", 7)],
    ]
    offsets = np.cumsum([0, *map(len, texts)])
    starts = (13, len(texts[0]) + 50)
    max_symbol_length = 0
    for level in recompress(hash_words(pa.array(texts[0] + texts[1])), offsets):
        symbols = list(
            zip(
                level.names,
                level.cuts[:-1].tolist(),
                level.cuts[1:].tolist(),
                strict=True,
            )
        )
        interior = range(level.reach, len(shared) - level.reach + 1)
        first_symbols, second_symbols = (
            {
                (name, a - start, b - start)
                for name, a, b in symbols
                if a - start in interior and b - start in interior
            }
            for start in starts
        )
        assert first_symbols == second_symbols
        max_symbol_length = max(
            [max_symbol_length, *(b - a for _, a, b in first_symbols)]
        )
    assert max_symbol_length >= 20 and list(level.cuts) == list(offsets)
