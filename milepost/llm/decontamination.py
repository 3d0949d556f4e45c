"""Benchmark contamination detection, using only built-in DataFrame functions.

1. Fingerprinting: slide a shingle-sized window over each document and benchmark item, one word at a time, and compute
   a 64-bit SimHash of each window. Any text similar to an item shares a shingle with it, and therefore a fingerprint.
2. Candidate generation: split each fingerprint into four blocks. Two fingerprints within Hamming distance ``radius``
   differ by at most ``radius // 4`` bits in some block, and the index holds all such variants of the items' blocks.
   An equi-join on the blocks therefore finds every fingerprint within the radius.
3. Verification: if a document's windows match enough of an item's weight, search its full text for the best span of
   any length, scored by the exact cosine similarity between the weighted shingles of the span and of the whole item.

Steps 1 and 2 share one scan, and step 3 takes another. Only windows that match an item are shuffled. Texts are
shuffled only if there are too many candidates to broadcast.

See Charikar, "Similarity estimation techniques from rounding algorithms" (2002), and Norouzi, Punjani and Fleet,
"Fast search in Hamming space with multi-index hashing" (2012).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions import let
from milepost.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    text_or_empty,
    exclude_documents,
)
from milepost.operators.rows import (
    skew_safe_join,
    union_all,
    with_column_evaluated_once,
)
from milepost.session import checkpoint

_MAX_SIMHASH_FEATURES = 63
_BLOCKS, _BLOCK_BITS = 4, 16

# Broadcast threshold for the items' weighted shingles. Above it, there are enough items to balance a shuffle join.
_MAX_BROADCAST_SHINGLES = 1_000_000
_MAX_BROADCAST_CANDIDATES = 1_000_000

# Tolerance for floating-point error when summing weights.
_EPSILON = 1e-6


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds and the maximum index size per document scan.

    A span matches an item if the cosine similarity of their sets of ``shingle_words``-word shingles is at least
    ``min_similarity``. Candidates come from windows within Hamming distance ``radius`` of an item's window; this
    lookup is exhaustive at any radius. An index larger than ``index_rows`` rows is processed in multiple scans.
    """

    radius: int = 7
    shingle_words: int = 5
    min_similarity: float = 0.8
    index_rows: int = 2_000_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the ``benchmark`` items (``item_id``, ``text``) that occur anywhere in each document.

    Returns ``doc_id``, ``text_hash``, ``item_id``, and the ``similarity``, ``start`` and ``n_words`` of the best
    span, with ties going to the earliest. Words are runs of letters and digits; case, punctuation and whitespace are
    ignored. Null or empty texts and empty inputs, on either side, produce no matches.
    Rows are identified by id and text: null ids are treated like any other, and duplicate rows are reported once.
    Other columns are ignored.
    """
    items = checkpoint(
        benchmark.select("item_id", _extract_words().alias("words"))
        .filter("size(words) > 0")
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "words"))
        .withColumn("size", F.least(F.size("words"), F.lit(config.shingle_words)))
    )
    n_items = items.count()
    item_shingles = checkpoint(_build_weighted_shingles(items, n_items))
    texts = select_id_and_text(docs).select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"), "text"
    )
    candidates = broadcast_if_small(
        checkpoint(_find_candidate_pairs(texts, item_shingles, config)),
        _MAX_BROADCAST_CANDIDATES,
    )
    candidate_texts = skew_safe_join(texts, candidates, "key").select(
        "key.*", "item", "text"
    )
    best_span = F.max(
        F.struct("similarity", (-F.col("start")).alias("earliness"), "n_words")
    )
    return (
        _score_spans(
            _trim_to_matching_span(
                _with_shingle_features(candidate_texts, item_shingles)
            ),
            n_items,
        )
        .filter(F.col("similarity") >= config.min_similarity)
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(best_span.alias("best"))
        .selectExpr(
            "doc_id",
            "text_hash",
            "item_id",
            "best.similarity",
            "-best.earliness AS start",
            "best.n_words",
        )
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` matched and the best ``similarity`` (or 0) per input row."""
    key = F.struct("doc_id", "text_hash").alias("key")
    match_stats = (
        find_contamination(docs, benchmark, config)
        .groupBy(key)
        .agg(F.count("*").alias("n_items"), F.max("similarity").alias("similarity"))
    )
    doc_keys = (
        select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text")).select(key)
    )
    return skew_safe_join(doc_keys, match_stats, "key", "left").selectExpr(
        "key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(similarity, 0) AS similarity",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain any ``benchmark`` item."""
    return exclude_documents(docs, find_contamination(docs, benchmark, config))


def with_simhash(
    df: DataFrame, hashes: Column, max_features: int = _MAX_SIMHASH_FEATURES
) -> DataFrame:
    """Add a SimHash ``fingerprint`` column: the bitwise majority of up to 63 ``hashes``, with ties giving 0.

    A carry-save adder tree counts all 64 bit positions at once, giving Spark straight-line code to compile.
    ``digits[k]`` holds the terms whose bits each represent ``2 ** k`` votes. ``max_features`` is an upper bound on
    the number of hashes per row; a lower bound on that number gives a smaller tree.
    """
    input_cols = df.columns
    n_votes = min(2 ** max_features.bit_length() - 1, _MAX_SIMHASH_FEATURES)
    df = df.withColumn("_hashes", hashes)
    # Pad missing hashes with alternating all-zero and all-one values so that their votes cancel out.
    votes = [f"coalesce(get(_hashes, {i}), {-(i % 2)}L)" for i in range(n_votes)]
    digits = [votes, *[[] for _ in range(n_votes.bit_length() - 1)]]
    while not digits[-1]:
        digits = _carry_save_add(_carry_save_add(digits))
        names = [
            [f"_digit_{weight}_{i}" for i in range(len(terms))]
            for weight, terms in enumerate(digits)
        ]
        aliased_terms = [
            f"{term} AS {name}"
            for term, name in zip(chain(*digits), chain(*names), strict=True)
        ]
        df, digits = df.selectExpr(*input_cols, *aliased_terms), names
    return df.selectExpr(*input_cols, f"{digits[-1][0]} AS fingerprint")


def _carry_save_add(digits: list[list[str]]) -> list[list[str]]:
    """Reduce each triple of equal-weight terms to a sum at that weight and a carry at the next."""
    reduced: list[list[str]] = [[] for _ in digits]
    for weight, terms in enumerate(digits):
        for triple in batched(terms, 3):
            if len(triple) < 3:
                reduced[weight].extend(triple)
            else:
                reduced[weight].append("({0} ^ {1} ^ {2})".format(*triple))
                reduced[weight + 1].append(
                    "(({0} & {1}) | (({0} | {1}) & {2}))".format(*triple)
                )
    return reduced


def join_within_hamming_radius(
    windows: DataFrame, reference: DataFrame, radius: int
) -> DataFrame:
    """Join ``windows`` to ``reference`` on equal ``size`` and a ``fingerprint`` within Hamming distance ``radius``.

    A pair appears once per matching block. ``reference`` is broadcast, so the caller must limit its size.
    """
    index = (
        reference.withColumn("block", F.explode(_blocks()))
        .withColumn("variation", F.explode(F.lit(_bit_flip_masks(radius))))
        .withColumn("block", F.expr("block ^ variation"))
        .withColumnRenamed("fingerprint", "known_fingerprint")
        .drop("variation", "size")
    )
    pairs = windows.withColumn("block", F.explode(_blocks())).join(
        F.broadcast(index), "block"
    )
    return pairs.filter(f"bit_count(fingerprint ^ known_fingerprint) <= {radius}").drop(
        "block"
    )


def _blocks() -> Column:
    """Split the fingerprint into integer join keys, each packing the window size, block index and block bits."""

    def block_key(block_index: int) -> Column:
        bits = F.shiftright("fingerprint", block_index * _BLOCK_BITS).bitwiseAND(
            2**_BLOCK_BITS - 1
        )
        return F.shiftleft(
            F.col("size") * _BLOCKS + block_index, _BLOCK_BITS
        ).bitwiseOR(bits)

    return F.array(*map(block_key, range(_BLOCKS)))


def _bit_flip_masks(radius: int) -> list[int]:
    return [
        mask for mask in range(2**_BLOCK_BITS) if mask.bit_count() <= radius // _BLOCKS
    ]


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles() -> Column:
    starts = "sequence(1, greatest(size(words) - size + 1, 1))"
    return F.expr(
        f"transform({starts}, place -> array_join(slice(words, place, size), ' '))"
    )


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _squared_idf(n_items: int, item_frequency: Column) -> Column:
    return F.pow(F.log1p(n_items / item_frequency), 2)


def _build_weighted_shingles(items: DataFrame, n_items: int) -> DataFrame:
    """Return each item's distinct shingles with a squared IDF ``weight``, which down-weights shared template text."""
    item_shingles = items.select(
        "item",
        "item_id",
        "size",
        F.explode(F.array_distinct(_build_shingles())).alias("shingle"),
    )
    weights = item_shingles.groupBy("shingle").agg(
        _squared_idf(n_items, F.count("*")).alias("weight")
    )
    return skew_safe_join(item_shingles, weights, "shingle")


def _find_candidate_pairs(
    texts: DataFrame, item_shingles: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the pairs of document ``key`` and ``item`` that may overlap enough to match.

    A match covers at least ``min_similarity ** 2`` of the item's weight. The lowest-weight shingles, up to half of that
    threshold, are not indexed, so template text yields few candidates. Indexed shingles must cover the other half.
    """
    half_threshold = config.min_similarity**2 / 2 - _EPSILON
    item_window = Window.partitionBy("item")
    indexed_shingles = (
        item_shingles.withColumn(
            "share", F.col("weight") / F.sum("weight").over(item_window)
        )
        .withColumn(
            "so_far", F.sum("share").over(item_window.orderBy("weight", "shingle"))
        )
        .filter(F.col("so_far") > half_threshold)
    )
    matches = union_all(
        checkpoint(_compute_matched_weight_shares(texts, partition, config))
        for partition in _partition_index(indexed_shingles, config)
    )
    return (
        matches.groupBy("key", "item")
        .agg(F.sum("share").alias("share"))
        .filter(F.col("share") >= half_threshold)
        .drop("share")
    )


def _partition_index(
    indexed_shingles: DataFrame, config: MatchConfig
) -> Iterator[DataFrame]:
    """Fingerprint the item shingles and partition them, checking row counts so each index fits ``index_rows``."""
    windows = with_simhash(
        indexed_shingles, _hash_words(F.split("shingle", " ")), config.shingle_words
    )
    windows = checkpoint(
        windows.selectExpr(
            "item", "xxhash64(item, shingle) AS draw", "share", "size", "fingerprint"
        )
    )
    max_rows = max(
        1, config.index_rows // (_BLOCKS * len(_bit_flip_masks(config.radius)))
    )
    n_partitions = max(1, math.ceil(windows.count() / max_rows))
    partition_hash = F.col("draw")
    while (
        n_partitions > 1
        and windows.groupBy(F.pmod(partition_hash, F.lit(n_partitions)))
        .count()
        .agg(F.max("count"))
        .first()[0]
        > max_rows
    ):
        n_partitions = math.ceil(1.25 * n_partitions)
    return (
        windows.filter(F.pmod(partition_hash, F.lit(n_partitions)) == partition_id)
        for partition_id in range(n_partitions)
    )


def _compute_matched_weight_shares(
    texts: DataFrame, item_windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Compute the ``share`` of each item's weight that each document's windows match within the Hamming radius."""
    sizes = sorted(item_windows.agg(F.collect_set("size")).first()[0]) or [
        config.shingle_words
    ]
    window_starts = (
        texts.select("key", _hash_words(_extract_words()).alias("hashes"))
        .withColumn("size", F.explode(F.lit(sizes)))
        .withColumn(
            "position", F.expr("explode(sequence(0, greatest(size(hashes) - size, 0)))")
        )
    )
    windows = with_simhash(
        window_starts, F.expr("slice(hashes, position + 1, size)"), config.shingle_words
    )
    matches = (
        join_within_hamming_radius(windows, item_windows, config.radius)
        .select("key", "item", "draw", "share")
        .distinct()
    )
    return matches.groupBy("key", "item").agg(F.sum("share").alias("share"))


def _with_shingle_features(
    candidate_texts: DataFrame, item_shingles: DataFrame
) -> DataFrame:
    """Add the text's ``shingles``, and the item's ``item_id``, shingle ``size``, ``weights`` and ``total_weight``."""
    item_features = item_shingles.groupBy("item", "item_id", "size").agg(
        F.map_from_entries(F.collect_list(F.struct("shingle", "weight"))).alias(
            "weights"
        ),
        F.sum("weight").alias("total_weight"),
    )
    can_broadcast = item_shingles.count() <= _MAX_BROADCAST_SHINGLES
    pairs = (
        candidate_texts.join(F.broadcast(item_features), "item")
        if can_broadcast
        else skew_safe_join(candidate_texts, item_features, "item")
    )
    return with_column_evaluated_once(
        with_column_evaluated_once(pairs, "words", _extract_words()),
        "shingles",
        _build_shingles(),
    )


def _trim_to_matching_span(pairs: DataFrame) -> DataFrame:
    """Trim ``shingles`` to run from the first match (at offset ``head``) to the last, dropping pairs with no match."""

    def count_leading_unmatched(shingles: Column) -> Column:
        first_shared = F.get(F.array_intersect(shingles, F.map_keys("weights")), 0)
        return F.array_position(shingles, first_shared).cast("int") - 1

    trim_counts = {
        "head": count_leading_unmatched(F.col("shingles")),
        "tail": count_leading_unmatched(F.reverse("shingles")),
    }
    trimmed = F.expr("slice(shingles, head + 1, size(shingles) - head - tail)")
    return (
        pairs.filter("arrays_overlap(shingles, map_keys(weights))")
        .withColumns(trim_counts)
        .withColumn("shingles", trimmed)
    )


def _score_spans(pairs: DataFrame, n_items: int) -> DataFrame:
    """Compute ``start``, ``n_words`` and ``similarity`` of the best span starting at each run of shared shingles.

    A shared shingle never lowers the cosine similarity, so other start positions can be skipped. Shingles missing
    from the item get the maximum IDF weight, and a shingle repeated within a span counts once.
    """

    def annotate_occurrences(sorted_occurrences: Column) -> Column:
        def annotate(current: Column, index: Column) -> Column:
            previous = F.get(sorted_occurrences, index - 1)
            last_seen = F.when(
                previous["shingle"] == current["shingle"], previous["place"]
            ).otherwise(-1)
            return _named_struct(
                place=current["place"],
                last_seen=last_seen,
                weight=F.try_element_at("weights", current["shingle"]),
            )

        return F.sort_array(F.transform(sorted_occurrences, annotate))

    def extend_span(acc: Column, occurrence: Column) -> Column:
        is_new = (occurrence["last_seen"] < F.col("first")).cast("int")
        shared_weight = acc["shared"] + is_new * F.coalesce(
            occurrence["weight"], F.lit(0.0)
        )
        span_weight = acc["whole"] + is_new * F.coalesce(
            occurrence["weight"], _squared_idf(n_items, F.lit(1))
        )
        current_span = _named_struct(
            cosine=shared_weight / F.sqrt(span_weight * F.col("total_weight")),
            last=occurrence["place"],
        )
        best_span = F.when(occurrence["weight"].isNull(), acc["best"]).otherwise(
            F.greatest(acc["best"], current_span)
        )
        return _named_struct(shared=shared_weight, whole=span_weight, best=best_span)

    occurrences = F.sort_array(
        F.transform(
            "shingles",
            lambda shingle, position: _named_struct(shingle=shingle, place=position),
        )
    )
    run_starts = "filter(steps, step -> step.weight IS NOT NULL AND get(steps, step.place - 1).weight IS NULL).place"
    runs = with_column_evaluated_once(
        pairs, "steps", let(occurrences, annotate_occurrences)
    ).withColumn("first", F.explode(F.expr(run_starts)))
    initial_acc = _named_struct(
        shared=F.lit(0.0),
        whole=F.lit(0.0),
        best=_named_struct(cosine=F.lit(0.0), last=F.col("first")),
    )
    best_span = F.aggregate(
        F.expr("slice(steps, first + 1, size(steps) - first)"), initial_acc, extend_span
    )["best"]
    span_cols = {
        "start": F.expr("head + first"),
        "n_words": F.expr("best.last - first + size"),
        "similarity": F.round("best.cosine", 9),
    }
    return with_column_evaluated_once(runs, "best", best_span).withColumns(span_cols)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])
