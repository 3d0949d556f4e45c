"""Exact set similarity join within one tile of sets, with two optimisations.

*Index-level skipping*: each token's posting list is split into blocks by set size, each sorted by token position. A
probe skips blocks that fail the size filter, and stops scanning a block at the first entry to fail the position filter.

*Answer-level skipping*: a set that is nearly identical to an earlier reference set reuses that set's overlap counts
and adjusts them for the few tokens that were added or removed.

See Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join" (2017).
"""

from functools import cached_property

import numpy as np

from milepost.llm.arrays import lengths_to_offsets, expand_ranges, find_run_starts

# A set reuses a reference set's overlaps if they differ in at most this fraction of its tokens.
_DERIVABLE_SHARE = 0.25


def compute_min_overlap(size_sums: np.ndarray, percent: int) -> np.ndarray:
    """Return the overlap two sets with a combined size of ``size_sums`` need for a Jaccard similarity of ``percent``."""
    return -(-percent * size_sums // (100 + percent))


class SetSimilarityJoin:
    """A self-join of sets sorted by ascending ``sizes``. Set ``i`` holds ``tokens[offsets[i] : offsets[i + 1]]``.

    All sets use the same global token order. Tokens unique to one set sort first and are omitted from ``tokens``.
    """

    def __init__(
        self, sizes: np.ndarray, tokens: np.ndarray, offsets: np.ndarray, percent: int
    ) -> None:
        self._sizes = sizes
        self._offsets = offsets
        self._percent = percent
        vocabulary, self._tokens = np.unique(tokens, return_inverse=True)
        self._marks = np.zeros(len(vocabulary), bool)
        self._lengths = np.diff(offsets)
        self._owners = np.repeat(np.arange(len(sizes)), self._lengths)
        self._remaining = offsets[1:][self._owners] - np.arange(len(tokens))
        self._is_model = np.zeros(len(sizes), bool)
        self._answers: dict[int, np.ndarray] = {}
        self._index_prefixes()

    def partners(
        self, set_id: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``eligible`` sets before ``set_id`` that meet the threshold, and their overlaps with it."""
        candidates = np.flatnonzero(self._probe(set_id)[:set_id] & eligible[:set_id])
        if not len(candidates):
            return candidates, candidates
        reference_id = self._model_for(set_id, candidates)
        if reference_id is None:
            self._is_model[set_id] = True
            self._answers[set_id] = np.full(len(self._sizes), -1, np.int32)
            overlaps = self._answers_of(set_id, candidates)
        else:
            overlaps = (
                self._answers_of(reference_id, candidates)
                + self._difference(set_id, reference_id)[candidates]
            )
        is_similar = overlaps >= compute_min_overlap(
            self._sizes[set_id] + self._sizes[candidates], self._percent
        )
        return candidates[is_similar], overlaps[is_similar].astype(np.int64)

    def _index_prefixes(self) -> None:
        sizes, self._span = self._sizes[self._owners], int(self._sizes[-1]) + 1
        entries = np.flatnonzero(
            self._remaining >= compute_min_overlap(2 * sizes, self._percent)
        )
        keys = self._tokens[entries] * self._span + sizes[entries]
        positions = (sizes - self._remaining)[entries]
        order = np.lexsort((positions, keys))
        self._block_starts = find_run_starts(keys[order])
        self._block_keys = keys[order][self._block_starts]
        self._entry_keys = (
            np.searchsorted(self._block_keys, keys[order]) * self._span
            + positions[order]
        )
        self._entry_owners = self._owners[entries][order]

    def _probe(self, set_id: int) -> np.ndarray:
        """Return a mask of the sets that pass the prefix, size and position filters for ``set_id``."""
        size = self._sizes[set_id]
        start = self._offsets[set_id]
        stop = self._offsets[set_id + 1]
        min_size = -(-self._percent * size // 100)
        prefix = slice(start, max(start, stop - min_size + 1))
        max_sizes = np.minimum(
            size,
            self._remaining[prefix] * (100 + self._percent) // self._percent - size,
        )
        token_keys = self._tokens[prefix] * self._span
        find_block = self._block_keys.searchsorted
        blocks = expand_ranges(
            find_block(token_keys + min_size), find_block(token_keys + max_sizes + 1)
        )
        sizes = self._block_keys[blocks] % self._span
        stop_keys = (
            blocks * self._span
            + sizes
            - compute_min_overlap(size + sizes, self._percent)
            + 1
        )
        is_candidate = np.zeros(len(self._sizes), bool)
        is_candidate[
            self._entry_owners[
                expand_ranges(
                    self._block_starts[blocks], self._entry_keys.searchsorted(stop_keys)
                )
            ]
        ] = True
        return is_candidate

    def _model_for(self, set_id: int, candidates: np.ndarray) -> int | None:
        """Return the reference set in ``candidates`` closest to ``set_id``, or None if none is close enough."""
        reference_ids = candidates[self._is_model[candidates]]
        if not len(reference_ids):
            return None
        distances = (
            self._lengths[set_id]
            + self._lengths[reference_ids]
            - 2 * self._intersect(set_id, reference_ids)
        )
        return (
            int(reference_ids[distances.argmin()])
            if distances.min() <= _DERIVABLE_SHARE * self._lengths[set_id]
            else None
        )

    def _answers_of(self, reference_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Return the overlaps of ``reference_id`` with ``other_ids``, caching them for reuse by derived sets."""
        cached_overlaps = self._answers[reference_id]
        missing_ids = other_ids[cached_overlaps[other_ids] < 0]
        if len(missing_ids):
            cached_overlaps[missing_ids] = self._intersect(reference_id, missing_ids)
        return cached_overlaps[other_ids]

    def _difference(self, set_id: int, reference_id: int) -> np.ndarray:
        """Return every set's overlap with ``set_id`` minus its overlap with ``reference_id``."""
        postings, offsets = self._holders

        def count_exclusive_overlaps(include_id: int, exclude_id: int) -> np.ndarray:
            tokens = self._tokens_of(include_id)
            tokens = tokens[~self._contains(exclude_id, tokens)]
            return np.bincount(
                postings[expand_ranges(offsets[tokens], offsets[tokens + 1])],
                minlength=len(self._sizes),
            )

        return count_exclusive_overlaps(
            set_id, reference_id
        ) - count_exclusive_overlaps(reference_id, set_id)

    @cached_property
    def _holders(self) -> tuple[np.ndarray, np.ndarray]:
        return self._owners[np.argsort(self._tokens)], lengths_to_offsets(
            np.bincount(self._tokens)
        )

    def _intersect(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        is_shared = self._contains(
            set_id,
            self._tokens[
                expand_ranges(self._offsets[other_ids], self._offsets[other_ids + 1])
            ],
        )
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self._lengths[other_ids])[:-1], dtype=np.int64
        )

    def _contains(self, set_id: int, tokens: np.ndarray) -> np.ndarray:
        self._marks[self._tokens_of(set_id)] = True
        is_member = self._marks[tokens]
        self._marks[self._tokens_of(set_id)] = False
        return is_member

    def _tokens_of(self, set_id: int) -> np.ndarray:
        return self._tokens[self._offsets[set_id] : self._offsets[set_id + 1]]
