"""Naive reference implementations that compute expected operator results from ``(doc_id, text)`` pairs."""

import os
import re
import struct
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import combinations
from pathlib import Path

from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

Rows = Sequence[tuple[int | None, str | None]]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def row_hash(doc_id: int | None, text: str | None) -> int:
    """Hash a row as Spark does: start with seed 42, seed each column with the previous hash, and skip nulls."""
    seed = 42 if doc_id is None else xxh64_intdigest(struct.pack("<q", doc_id), 42)
    return xxh64_intdigest((text or "").encode(), seed) >> 32


def sort_by_id(rows: Rows) -> Rows:
    return sorted(
        rows,
        key=lambda row: (
            row[0] is None,
            row[0] or 0,
            row_hash(*row),
            (row[1] or "").encode(),
        ),
    )


def min_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def max_id(ids: Iterable[int | None]) -> int | None:
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def tokenizer(name: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def token_ids(
    texts: Iterable[str | None], name: str = "word_bpe_49k.json"
) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer(name).encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def packed(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def token_sequence(rows: Rows, end_id: int) -> list[tuple]:
    """Tokenize documents in id order, appending ``end_id`` to each. Return ``(doc_id, start, n_tokens, ids)`` rows."""
    rows, results, offset = sort_by_id(rows), [], 0
    for (doc_id, _), ids in zip(rows, token_ids(text for _, text in rows), strict=True):
        results.append((doc_id, offset, len(ids) + 1, [*ids, end_id]))
        offset += len(ids) + 1
    return results


def exact_duplicate_groups(rows: Rows) -> list[tuple]:
    """Group identical texts, ignoring ASCII case. Return ``(doc_id, keep_id, group_size, kept)`` rows."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lower_ascii(text)].append(doc_id)
    members = [(doc_id, groups[lower_ascii(text)]) for doc_id, text in rows]
    return [
        (doc_id, max_id(ids), len(ids), doc_id == max_id(ids))
        for doc_id, ids in members
    ]


def remove_duplicate_substrings(rows: Rows, window_size: int) -> list[tuple]:
    """Remove previously seen word n-grams. Return ``(doc_id, n_words, n_removed, text)`` rows."""
    seen, results = set(), []
    for doc_id, text in sort_by_id(rows):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            if tuple(words[start : start + window_size]) in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(tuple(words[start : start + window_size]))
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        results.append(
            (doc_id, len(words), len(removed_indices), " ".join(remaining_words))
        )
    return results


def get_shingles(text: str | None, shingle_size: int) -> frozenset:
    words = split_words(lower_ascii(text))
    return frozenset(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def jaccard_groups(
    rows: Rows, shingle_size: int = 5, threshold_percent: int = 80
) -> list[tuple]:
    """Cluster documents by all-pairs Jaccard similarity. Return ``(doc_id, n_shingles, component_id, n_links)`` rows."""
    shingle_sets = [get_shingles(text, shingle_size) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    degrees = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees.update((a, b))
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return [
        (
            doc_id,
            len(shingle_sets[index]),
            min_id(rows[member][0] for member in components[index]),
            degrees[index],
        )
        for index, (doc_id, _) in enumerate(rows)
    ]
