"""Tests for the shingle-based Jaccard join against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from milepost.llm.arrays import lengths_to_offsets
from milepost.llm.jaccard_join import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from milepost.llm.set_relations import SetSimilarityJoin
from tests.llm import plain
from tests.llm.builders import (
    CONFLICTING_COLUMNS,
    to_multiset,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    make_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def make_near_duplicates(seed):
    """Generate clusters of near-duplicates through repeated small edits. Some clusters share long boilerplate."""
    rng = random.Random(seed)
    boilerplate = make_text("boilerplate", 60)
    texts = [
        f"{make_text((seed, n), rng.randint(3, 120))} {boilerplate * (n % 3 == 0)}"
        for n in range(12)
    ]
    for _ in range(200):
        texts.append(
            apply_random_edits(rng.choice(texts), rng.random(), rng.randint(0, 2))
        )
    return list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))


def make_set_join(sets, percent):
    sizes = np.array([len(elements) for elements in sets])
    return SetSimilarityJoin(
        sizes,
        np.concatenate([sorted(elements) for elements in sets]),
        lengths_to_offsets(sizes),
        percent,
    )


@pytest.mark.parametrize(
    ("width", "percent", "sets_per_part"), [(5, 80, 1024), (5, 80, 6), (2, 55, 25)]
)
def test_groups_and_link_counts_are_exact_regardless_of_partitioning(
    spark, width, percent, sets_per_part
):
    rows = make_near_duplicates(sets_per_part)
    groups_df = group_near_duplicates(
        documents(spark, rows), width, percent, sets_per_part, block_bytes=8000
    )
    assert to_multiset(groups_df, *RESULT_COLUMNS) == to_multiset(
        plain.jaccard_groups(rows, width, percent)
    )


def test_handles_edge_case_rows_short_texts_and_threshold_boundary(spark):
    tokens = [f"w{i}" for i in range(24)]
    rows = [
        *make_edge_case_rows(),
        (20, "a b"),
        (21, "A\tb"),
        (22, "a b c"),
        (23, "x " * 9),
        (24, "x " * 5),
    ]
    rows += [
        (30, " ".join(tokens)),
        (31, " ".join(tokens[:20])),
        (32, " ".join(tokens[5:])),
    ]
    groups = to_multiset(
        group_near_duplicates(with_conflicting_columns(documents(spark, rows))),
        *RESULT_COLUMNS,
    )
    assert groups == to_multiset(plain.jaccard_groups(rows))
    assert {
        (31, 16, 30, 1),
        (32, 15, 32, 0),
        (21, 1, 20, 1),
        (24, 1, 23, 1),
        (2, 0, 2, 0),
    } <= set(groups)


def test_pairs_link_representatives_of_distinct_sets_once(spark):
    rows = make_near_duplicates("pairs")
    sets = {doc_id: plain.get_shingles(text, 5) for doc_id, text in rows}
    representatives = {
        doc_id: min(other_id for other_id in sets if sets[other_id] == shingles)
        for doc_id, shingles in sets.items()
    }
    similarities = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted({*representatives.values()}), 2)
    }
    pairs_df, membership_df = find_similar_pairs(
        documents(spark, rows), sets_per_part=10
    )
    assert to_multiset(pairs_df) == to_multiset(
        (*pair, similarity)
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    )
    assert to_multiset(membership_df) == to_multiset(representatives.items())


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    text = make_text("a", 200)
    rows = [
        (2, text),
        (2, text),
        (3, f"{text} more"),
        (3, make_text("b")),
        (None, text),
        (4, None),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        (*row, *CONFLICTING_COLUMNS)
        for row in [(2, text), (3, make_text("b")), (4, None), (5, None)]
    )


def test_counts_large_duplicate_groups_without_materializing_pairs(spark):
    suffix_expr = (
        "CASE WHEN id < 3000 THEN id DIV 2 WHEN id < 50000 THEN id ELSE -1 END"
    )
    docs_df = spark.range(70_000).selectExpr(
        "id AS doc_id", f"concat('{make_text('hot', 30)} ', {suffix_expr}) AS text"
    )
    assert to_multiset(
        group_near_duplicates(docs_df).groupBy("component_id", "n_links").count()
    ) == to_multiset([(0, 69_999, 70_000)])


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_candidate_pruning_misses_no_matches(percent):
    rng = random.Random(percent)
    sets = [set(range(start, start + 30)) for start in (0, 10, 50)]
    for _ in range(300):
        sets.append(rng.choice(sets) ^ set(rng.sample(range(90), rng.randint(0, 3))))
    sets.sort(key=len)
    join = make_set_join(sets, percent)
    for i, probe in enumerate(sets):
        overlaps = {j: len(probe & candidate) for j, candidate in enumerate(sets[:i])}
        expected = {
            j: overlap
            for j, overlap in overlaps.items()
            if 100 * overlap >= percent * len(probe | sets[j])
        }
        assert (
            dict(zip(*join.partners(i, np.ones(len(sets), bool)), strict=True))
            == expected
        )


def test_near_duplicates_reuse_results_instead_of_intersecting_all_pairs(monkeypatch):
    sets = [set(range(200)) - {missing} for missing in range(200)]
    original_intersect = SetSimilarityJoin._intersect
    intersected = []
    monkeypatch.setattr(
        SetSimilarityJoin,
        "_intersect",
        lambda *args: intersected.extend(args[2]) or original_intersect(*args),
    )
    join = make_set_join(sets, 80)
    assert [len(join.partners(i, np.ones(200, bool))[0]) for i in range(200)] == list(
        range(200)
    )
    assert len(intersected) <= 2 * len(sets)
