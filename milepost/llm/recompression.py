"""Recompression: repeatedly replace runs and pairs of symbols with new symbols until each text is a single symbol.

A new symbol is identified by a hash of its parts. In each round, that hash also determines whether the symbol can be
the left or right half of a pair. Symbol ids are therefore global without a shared dictionary: every task assigns the
same symbols to identical word sequences, except near their boundaries. Each round only merges symbols up to a length
limit that grows from round to round, which bounds how far these boundary effects extend.

See Jeż, "Recompression: a simple and powerful technique for word equations" (2016), and for the length limits
Kociumaka, Radoszewski, Rytter and Waleń, "Internal pattern matching queries in a text and applications" (2024).
"""

import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from milepost.llm.arrays import name_pairs


class Level(NamedTuple):
    """The symbols after one step. Symbol ``i`` has hash ``names[i]`` and spans words ``cuts[i]`` to ``cuts[i + 1]``.

    ``new`` holds the indices of the symbols created in this step. Whether a position is a cut (a symbol boundary)
    depends only on the ``reach`` words on either side of it.
    """

    names: np.ndarray
    cuts: np.ndarray
    new: np.ndarray
    reach: int


def recompress(word_hashes: np.ndarray, offsets: np.ndarray) -> Iterator[Level]:
    """Yield every level, from the word level up, of the texts that start at ``offsets`` in ``word_hashes``."""
    is_text_boundary = np.zeros(len(word_hashes) + 1, bool)
    is_text_boundary[offsets] = True
    n_boundaries = is_text_boundary.sum()
    level = Level(
        word_hashes, np.arange(len(word_hashes) + 1), np.zeros(0, np.int64), 0
    )
    max_length = 1
    yield level
    for round_number in count(1):
        if len(level.cuts) == n_boundaries:
            return
        for can_merge in (_equals_next, _pairs):
            is_short = np.diff(level.cuts) <= max_length
            merge_mask = (
                can_merge(level.names, round_number)
                & is_short[:-1]
                & is_short[1:]
                & ~is_text_boundary[level.cuts[1:-1]]
            )
            level = _merge_symbols(level, merge_mask, level.reach + max_length)
            yield level
        max_length = min(math.ceil(1.5 * max_length), 2**31)


def _equals_next(names: np.ndarray, _round_number: int) -> np.ndarray:
    return names[:-1] == names[1:]


def _pairs(names: np.ndarray, round_number: int) -> np.ndarray:
    seed = np.array([round_number], np.uint64)
    is_left = (names * (name_pairs(seed, seed) | np.uint64(1))).view(np.int64) < 0
    return is_left[:-1] & ~is_left[1:]


def _merge_symbols(level: Level, merge_mask: np.ndarray, reach: int) -> Level:
    """Merge each symbol with the next where ``merge_mask`` is set, hashing the first two parts and the part count."""
    kept_cuts = np.flatnonzero(np.concatenate([[True], ~merge_mask, [True]]))
    part_counts = np.diff(kept_cuts)
    merged = np.flatnonzero(part_counts > 1)
    hashes = level.names[kept_cuts[:-1]]
    hashes[merged] = name_pairs(
        name_pairs(hashes[merged], level.names[kept_cuts[merged] + 1]),
        part_counts[merged].astype(np.uint64),
    )
    return Level(hashes, level.cuts[kept_cuts], merged, reach)
