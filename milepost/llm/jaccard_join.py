"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Compute the document frequency of every shingle. Documents with too many unique shingles cannot match, which prunes
   most of them. For the rest, list the shared shingles, rarest first. Identical sets are collapsed, as are sets that
   differ only in a few unique shingles (such as pages from one template), because they have exactly the same matches.
2. Apply prefix filtering: similar sets must share a prefix shingle. The sets for each such shingle go to a bucket
   (the ``meeting`` column) keyed by their minimum set id hash, so a cluster of near-duplicates is compared in a few
   buckets rather than once per shingle.
3. Split large buckets into tiles of bounded size and join each tile with :mod:`set_relations`. A pair is counted only
   in the lowest bucket that contains both sets. When grouping, a tile returns one row per set instead of its pairs.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from milepost.llm.arrays import (
    as_lists,
    get_list_offsets,
    name_pairs,
    hash_words,
    lengths_to_offsets,
    expand_ranges,
    reduce_sliding_windows,
    split_words,
)
from milepost.llm.census import (
    BLOCK_BYTES,
    BlockResponse,
    BlockedCorpus,
    BlockRequest,
    BucketAggregator,
    total_of_equals,
)
from milepost.llm.frames import (
    Materializer,
    select_id_and_text,
    exclude_documents,
    working_tables,
)
from milepost.llm.set_relations import SetSimilarityJoin, compute_min_overlap
from milepost.operators.graph import connected_components
from milepost.operators.rows import skew_safe_join
from milepost.session import checkpoint

# A tile joins two partitions of a bucket. These are the approximate limits on sets and shingles per partition.
SETS_PER_PART = 1024
_SHINGLES_PER_PART = 1_000_000

# Collisions between short hash tags inflate frequencies, which affects shingle order but not the results.
_DOCUMENT_FREQUENCY_AGGREGATOR = BucketAggregator(
    total_of_equals, np.uint32, np.uint32, np.uint32
)
_SHINGLE_SET_SCHEMA = "doc_id bigint, text_hash bigint, n_shingles bigint, set_id binary, shingles array<bigint>"


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold_pct: int = 80,
    sets_per_part: int = SETS_PER_PART,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents by matching those whose shingle sets have Jaccard similarity of at least ``threshold_pct``.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``n_links`` (the number of other rows it matches directly).

    Full texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words is a
    single shingle. A null or blank text has no shingles and matches nothing. The threshold is inclusive. Each row is
    a separate document, so duplicate rows match each other. A row with a null id is matched like any other, and its
    ``component_id`` is null only if every id in its component is null. Other columns are ignored, and empty input
    gives an empty result.
    """

    def summarise_tile(rows: pa.Table) -> pa.Table:
        return _Tile(rows, threshold_pct).summary()

    with working_tables(docs.sparkSession, "near-duplicates") as materialize:
        members, sets = _build_shingle_sets(
            docs,
            shingle_words,
            threshold_pct,
            block_bytes,
            materialize,
            merge_from=threshold_pct,
        )
        tiles = _group_into_tiles(sets, threshold_pct, sets_per_part, materialize)
        edges = materialize(
            tiles.applyInArrow(
                summarise_tile, "a binary, b binary, near bigint, n_links bigint"
            )
        )
        components = connected_components(edges).withColumnRenamed("node", "set_id")
        match_counts = edges.groupBy(F.col("a").alias("set_id")).agg(
            F.sum("n_links").alias("n_links")
        )
        set_components = materialize(
            sets.join(components, "set_id", "left")
            .join(match_counts, "set_id", "left")
            .selectExpr(
                "set_id",
                "doc_id",
                "coalesce(component, set_id) AS component",
                "coalesce(n_links, 0) + copies - 1 AS n_links",
            )
        )
        component_ids = set_components.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        groups = skew_safe_join(set_components, component_ids, "component").select(
            "set_id", "component_id", "n_links"
        )
        return checkpoint(
            skew_safe_join(members, groups, "set_id", "left").selectExpr(
                "doc_id",
                "text_hash",
                "n_shingles",
                "coalesce(component_id, doc_id) AS component_id",
                "coalesce(n_links, 0) AS n_links",
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold_pct: int = 80,
    sets_per_part: int = SETS_PER_PART,
) -> tuple[DataFrame, DataFrame]:
    """Find matching pairs under the rules of :func:`group_near_duplicates`, without expanding duplicate sets.

    Returns two DataFrames: ``left_id, right_id, similarity`` for the representatives of distinct sets (smaller id on
    the left), and ``doc_id, representative_id`` for every input row. A set's representative is its smallest id.
    """

    def list_pairs(rows: pa.Table) -> pa.Table:
        return _Tile(rows, threshold_pct).pairs()

    with working_tables(docs.sparkSession, "similar-pairs") as materialize:
        members, sets = _build_shingle_sets(
            docs, shingle_words, threshold_pct, BLOCK_BYTES, materialize, merge_from=100
        )
        tiles = _group_into_tiles(sets, threshold_pct, sets_per_part, materialize)
        pairs = tiles.applyInArrow(list_pairs, "a bigint, b bigint, similarity double")
        membership = skew_safe_join(
            members, sets.selectExpr("set_id", "doc_id AS least"), "set_id", "left"
        )
        return (
            checkpoint(
                pairs.selectExpr(
                    "if(a < b, a, b) AS left_id",
                    "if(a < b, b, a) AS right_id",
                    "similarity",
                )
            ),
            checkpoint(
                membership.selectExpr(
                    "doc_id", "coalesce(least, doc_id) AS representative_id"
                )
            ),
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold_pct: int = 80
) -> DataFrame:
    """Drop near-duplicate documents, keeping a single row with the smallest id in each group."""
    groups = group_near_duplicates(docs, shingle_words, threshold_pct)
    return exclude_documents(
        docs, groups.filter("NOT doc_id <=> component_id"), once=True
    )


def _build_shingle_sets(
    docs: DataFrame,
    shingle_words: int,
    threshold_pct: int,
    block_bytes: int,
    materialize: Materializer,
    merge_from: int,
) -> tuple[DataFrame, DataFrame]:
    """Return every document with its ``set_id``, and the distinct sets with enough shared shingles to match."""
    if shingle_words < 1 or not 0 < threshold_pct <= 100:
        raise ValueError(
            "A shingle has at least one word, and the similarity lies between 1 and 100 percent."
        )

    def count_shingles(block: pa.RecordBatch) -> BlockRequest:
        hashes, counts = np.unique(
            _hash_shingles(block["text"], shingle_words)[0], return_counts=True
        )
        return BlockRequest(hashes, hashes, counts)

    def build_block_sets(block: pa.RecordBatch, response: BlockResponse) -> pa.Table:
        shingles, offsets = _hash_shingles(block["text"], shingle_words)
        _, inverse_indices, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        counts[response.places] = np.maximum(response.values, 2)
        shared = _sort_shared_shingles_by_frequency(
            shingles, offsets, counts[inverse_indices], threshold_pct
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "text_hash": block["text_hash"],
                "n_shingles": np.diff(offsets),
                "set_id": list(_compute_set_ids(shingles, offsets, shared, merge_from)),
                "shingles": shared,
            }
        )

    corpus = BlockedCorpus(
        select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text")),
        block_bytes,
    )
    doc_sets = materialize(
        corpus.apply(
            corpus.ask(count_shingles, _DOCUMENT_FREQUENCY_AGGREGATOR),
            build_block_sets,
            _SHINGLE_SET_SCHEMA,
        )
    )
    sets = (
        doc_sets.filter("size(shingles) > 0")
        .groupBy("set_id", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("shingles").alias("shingles"),
        )
    )
    return doc_sets.drop("shingles"), materialize(sets)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the per-text offsets into it."""
    word_lists = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(get_list_offsets(word_lists))
    # Zero-pad short texts to the length of one shingle.
    padded_offsets = lengths_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, shingle_words), 0)
    )
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[
        expand_ranges(padded_offsets[:-1], padded_offsets[:-1] + word_counts)
    ] = hash_words(word_lists.flatten())
    shingle_hashes = reduce_sliding_windows(name_pairs, word_hashes, shingle_words)
    is_distinct = np.zeros(len(word_hashes), bool)
    for start, stop in zip(
        padded_offsets[:-1][word_counts > 0],
        padded_offsets[1:][word_counts > 0] - shingle_words + 1,
        strict=True,
    ):
        doc_shingles = shingle_hashes[start:stop]
        doc_shingles.sort()
        is_distinct[start], is_distinct[start + 1 : stop] = (
            True,
            doc_shingles[1:] != doc_shingles[:-1],
        )
    distinct_indices = np.flatnonzero(is_distinct)
    return shingle_hashes[distinct_indices], np.searchsorted(
        distinct_indices, padded_offsets
    )


def _sort_shared_shingles_by_frequency(
    shingles: np.ndarray,
    offsets: np.ndarray,
    doc_frequencies: np.ndarray,
    threshold_pct: int,
) -> pa.ListArray:
    """Return each set's shingles that occur in other documents, rarest first, or an empty list if too few to match."""
    sizes = np.diff(offsets)
    is_shared = doc_frequencies > 1
    can_match = (
        100 * np.diff(lengths_to_offsets(is_shared)[offsets]) >= threshold_pct * sizes
    )
    shared_indices = np.flatnonzero(is_shared & np.repeat(can_match, sizes))
    order = np.lexsort(
        (
            doc_frequencies[shared_indices],
            np.searchsorted(offsets, shared_indices, "right"),
        )
    )
    return as_lists(
        shingles[shared_indices[order]].view(np.int64),
        np.searchsorted(shared_indices, offsets),
    )


def _compute_set_ids(
    shingles: np.ndarray, offsets: np.ndarray, shared: pa.ListArray, threshold_pct: int
) -> Iterator[bytes]:
    """Yield a digest per set. Same-size sets get one id if identical ``shared`` shingles alone meet the threshold."""
    flat_shared = shared.flatten().to_numpy()
    for (start, stop), (shared_start, shared_stop) in zip(
        pairwise(offsets.tolist()), pairwise(get_list_offsets(shared)), strict=True
    ):
        meets_threshold = shared_stop - shared_start >= compute_min_overlap(
            2 * (stop - start), threshold_pct
        )
        yield xxhash.xxh3_128_digest(
            (
                flat_shared[shared_start:shared_stop]
                if meets_threshold
                else shingles[start:stop]
            ),
            seed=stop - start,
        )


def _group_into_tiles(
    sets: DataFrame, threshold_pct: int, sets_per_part: int, materialize: Materializer
) -> GroupedData:
    """Group sets into tiles of bounded size so that every similar pair appears together in at least one tile."""
    prefix = f"slice(shingles, 1, size(shingles) - (n_shingles * {threshold_pct} + 99) DIV 100 + 1)"
    prefix_shingles = sets.selectExpr(
        "set_id",
        "n_shingles",
        "bigint(size(shingles)) AS listed",
        f"posexplode({prefix}) AS (place, shingle)",
    )
    # In the smaller set of a similar pair, the first common shingle must fall within the shorter indexing prefix.
    is_indexed = F.expr(
        f"(listed - place) * {100 + threshold_pct} >= {2 * threshold_pct} * n_shingles"
    )
    shingle_buckets = (
        prefix_shingles.groupBy("shingle")
        .agg(
            F.min(F.xxhash64("set_id")).alias("meeting"),
            ((F.count("*") > 1) & F.max(is_indexed)).alias("useful"),
        )
        .filter("useful")
    )
    bucket_assignments = materialize(
        skew_safe_join(prefix_shingles, shingle_buckets, "shingle")
        .groupBy("set_id", "listed")
        .agg(F.collect_set("meeting").alias("meetings"))
        .select("set_id", "listed", "meetings", F.explode("meetings").alias("meeting"))
    )
    load_factor = F.greatest(
        F.count("*") / sets_per_part, F.sum("listed") / _SHINGLES_PER_PART
    )
    partition_counts = bucket_assignments.groupBy("meeting").agg(
        F.ceil(load_factor).alias("parts")
    )
    tile_assignments = (
        skew_safe_join(bucket_assignments, partition_counts, "meeting")
        .join(sets, "set_id")
        .withColumn("part", F.pmod(F.hash("set_id"), F.col("parts")))
        .withColumn("opposite", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns(
            {"low": F.least("part", "opposite"), "high": F.greatest("part", "opposite")}
        )
    )
    return tile_assignments.drop("listed", "parts", "opposite").groupBy(
        "meeting", "low", "high"
    )


class _Tile:
    """A local similarity join over one or two partitions of a bucket, reporting only the pairs this tile owns."""

    def __init__(self, rows: pa.Table, threshold_pct: int) -> None:
        sorted_rows = rows.sort_by(
            [("n_shingles", "ascending"), ("set_id", "ascending")]
        )
        self._sets = sorted_rows.combine_chunks().to_batches()[0]
        self._sizes = self._sets["n_shingles"].to_numpy()
        shingles = self._sets["shingles"]
        self._join = SetSimilarityJoin(
            self._sizes,
            shingles.flatten().to_numpy(),
            get_list_offsets(shingles),
            threshold_pct,
        )

    def summary(self) -> pa.Table:
        """Return each matched set's component root and number of matching documents within this tile."""
        doc_counts = self._sets["copies"].to_numpy()
        set_ids = self._sets["set_id"]
        roots = np.arange(len(doc_counts))
        match_counts = np.zeros(len(doc_counts), np.int64)
        for set_index, match_indices, _ in self._links():
            match_counts[set_index] += doc_counts[match_indices].sum()
            match_counts[match_indices] += doc_counts[set_index]
            is_merged = np.zeros(len(doc_counts), bool)
            is_merged[roots[match_indices]] = True
            roots[is_merged[roots]] = set_index
        columns = {
            "a": set_ids,
            "b": set_ids.take(roots),
            "near": self._sets["meeting"],
            "n_links": match_counts,
        }
        return pa.table(columns).filter(match_counts > 0)

    def pairs(self) -> pa.Table:
        """Return every matching pair with its similarity, identifying each set by its smallest document id."""
        matches = [np.stack(np.broadcast_arrays(*match)) for match in self._links()]
        a, b, overlaps = np.concatenate([np.zeros((3, 0), np.int64), *matches], axis=1)
        doc_ids = self._sets["doc_id"]
        union_sizes = self._sizes[a] + self._sizes[b] - overlaps
        return pa.table(
            {
                "a": doc_ids.take(a),
                "b": doc_ids.take(b),
                "similarity": overlaps / union_sizes,
            }
        )

    def _links(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        current_bucket, low, high = (
            self._sets[name][0].as_py() for name in ("meeting", "low", "high")
        )
        partition_ids = self._sets["part"].to_numpy()
        # For each lower bucket, a bitmask of the sets seen so far that also belong to it.
        bucket_masks: dict[int, int] = {}
        for set_index, buckets in enumerate(self._sets["meetings"].to_pylist()):
            skip_mask = 0
            for bucket in buckets:
                if bucket < current_bucket:
                    skip_mask |= bucket_masks.setdefault(bucket, 0)
                    bucket_masks[bucket] |= 1 << set_index
            skip_bytes = np.frombuffer(
                skip_mask.to_bytes(set_index // 8 + 1, "little"), np.uint8
            )
            eligible = (
                np.unpackbits(skip_bytes, count=set_index, bitorder="little") == 0
            )
            if low != high:
                eligible &= partition_ids[:set_index] != partition_ids[set_index]
            if eligible.any():
                yield set_index, *self._join.partners(set_index, eligible)
