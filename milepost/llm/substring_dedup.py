"""Substring deduplication: remove passages that occur earlier anywhere in the corpus.

Texts are recompressed, and two passes over the whole corpus then find the shared symbols:

1. A symbol that spans at least one window and also occurs earlier is entirely a duplicate. This resolves copies and
   long passages with only a few hashes. The same pass looks up one interior cut (symbol boundary) per window.
   Identical windows have the same interior cuts, so a window whose cut is unique can't be a duplicate.
2. The unresolved windows, mostly first occurrences and the edges of duplicate passages, are compared in full.

No step enumerates pairs of occurrences: each hash only needs the minimum id of the documents that contain it.
"""

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from milepost.llm.arrays import (
    as_lists,
    ranges_to_mask,
    get_list_offsets,
    name_pairs,
    hash_words,
    lengths_to_offsets,
    reduce_sliding_windows,
    split_words,
)
from milepost.llm.census import (
    BLOCK_BYTES,
    BlockResponse,
    BlockedCorpus,
    BlockRequest,
    BucketAggregator,
    has_lesser_equal,
)
from milepost.llm.frames import select_id_and_text
from milepost.llm.recompression import Level, recompress

_SEEN_EARLIER_AGGREGATOR = BucketAggregator(
    has_lesser_equal, np.uint64, np.int64, np.bool_
)
_NO_CUT = np.uint64(2**64 - 1)
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, text string, removed array<struct<start:long,stop:long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` consecutive words that also starts earlier in the input.

    Earlier means in a document with a smaller id, or at a smaller offset in the same one. Words are split on ASCII
    whitespace and compared without normalisation. Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_removed``, the remaining words joined by single spaces as ``text``, and the ``removed`` word position ranges.

    A null or empty text has no words, and nothing is removed from a text shorter than the window. Texts are never
    truncated. Rows that share an id are ordered by a hash of id and text, one copy of a duplicate row counts as the
    later, and null ids sort last. Other columns are ignored, and empty input gives empty output. Passages are compared
    by hash; the false positive probability is about 1e-13 per window at any corpus size.
    """
    if window < 2:
        raise ValueError("A window has at least two words.")

    def build_symbol_request(block: pa.RecordBatch) -> BlockRequest:
        return _ParsedBlock(_Texts.of(block), window).spans.question()

    def build_window_request(
        block: pa.RecordBatch, response: BlockResponse
    ) -> BlockRequest:
        texts = _Texts.of(block)
        is_duplicate, is_unresolved = _ParsedBlock(texts, window).judge_windows(
            response
        )
        memo = zlib.compress(np.packbits([is_duplicate, is_unresolved]).tobytes(), 1)
        return _Spans.of_windows(texts, is_unresolved, window).question(memo)

    def deduplicate_block(block: pa.RecordBatch, response: BlockResponse) -> pa.Table:
        texts = _Texts.of(block)
        mask_bits = np.unpackbits(
            np.frombuffer(zlib.decompress(response.memo), np.uint8),
            count=2 * len(texts.names),
        )
        is_duplicate, is_unresolved = mask_bits.view(bool).reshape(2, len(texts.names))
        windows = _Spans.of_windows(texts, is_unresolved, window)
        starts = np.concatenate(
            [
                np.flatnonzero(is_duplicate),
                windows.starts[windows.occur_earlier(response)],
            ]
        )
        return _remove_words(
            block["doc_id"],
            texts,
            ranges_to_mask(len(texts.names), starts, starts + window),
        )

    corpus = BlockedCorpus(select_id_and_text(docs), block_bytes)
    symbol_responses = corpus.ask(build_symbol_request, _SEEN_EARLIER_AGGREGATOR)
    return corpus.apply(
        corpus.follow_up(
            symbol_responses, build_window_request, _SEEN_EARLIER_AGGREGATOR
        ),
        deduplicate_block,
        _RESULT_SCHEMA,
    )


class _Texts(NamedTuple):
    """A block's words and their hashes, flattened in document order so that a smaller position is an earlier one."""

    ids: np.ndarray
    offsets: np.ndarray
    words: pa.Array
    names: np.ndarray

    @classmethod
    def of(cls, block: pa.RecordBatch) -> "_Texts":
        word_lists = split_words(block["text"])
        doc_ids = block["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        return cls(
            doc_ids,
            get_list_offsets(word_lists),
            word_lists.flatten(),
            hash_words(word_lists.flatten()),
        )

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of each word position."""
        return np.repeat(
            np.arange(len(self.ids), dtype=np.int32), np.diff(self.offsets)
        )[positions]


class _Spans:
    """Hashed spans of at least two words, to be checked for duplicates across the corpus."""

    def __init__(self, texts: _Texts, hashes: np.ndarray, starts: np.ndarray) -> None:
        self.starts, self._texts = starts, texts
        self._names, self._kinds, self._counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        self._first = np.full(len(self._names), len(texts.names))
        np.minimum.at(self._first, self._kinds, starts)
        self._first_ids = texts.ids[texts.row_at(self._first)]

    @classmethod
    def of_windows(cls, texts: _Texts, start_mask: np.ndarray, window: int) -> "_Spans":
        starts = np.flatnonzero(start_mask)
        covered = np.flatnonzero(
            ranges_to_mask(len(start_mask), starts, starts + window)
        )
        return cls(
            texts,
            reduce_sliding_windows(name_pairs, texts.names[covered], window)[
                np.searchsorted(covered, starts)
            ],
            starts,
        )

    def question(self, memo: bytes = b"") -> BlockRequest:
        """Build a request that checks whether each hash occurs in an earlier document.

        The tag also hashes the span's first two words, so that it carries information beyond the bucket.
        """
        prefix_hashes = name_pairs(
            self._texts.names[self._first], self._texts.names[self._first + 1]
        )
        return BlockRequest(
            self._names, name_pairs(self._names, prefix_hashes), self._first_ids, memo
        )

    def occur_twice(self, response: BlockResponse) -> np.ndarray:
        """Return a mask of the spans that occur more than once in the corpus."""
        is_shared = self._counts > 1
        is_shared[response.places] = True
        return is_shared[self._kinds]

    def occur_earlier(self, response: BlockResponse) -> np.ndarray:
        """Return a mask of the spans that have an earlier occurrence."""
        first_starts = self._first.copy()
        first_starts[response.places[response.values]] = -1
        return self.starts > first_starts[self._kinds]


class _ParsedBlock:
    """A block's long symbols and the representative cuts of its windows, combined in ``spans``.

    A cut is interior to a window if the window has at least a margin of words on both sides of it.
    """

    def __init__(self, texts: _Texts, window: int) -> None:
        self._size = len(texts.names)
        self._window = window
        self._margin = max(1, window * 3 // 10)
        self._interior_places = window - 2 * self._margin + 1
        has_full_window = np.diff(texts.offsets) >= window
        self._whole = ranges_to_mask(
            self._size,
            texts.offsets[:-1][has_full_window],
            texts.offsets[1:][has_full_window] - window + 1,
        )
        symbols = []
        for level in recompress(texts.names, texts.offsets):
            long_symbols = level.new[
                level.cuts[level.new + 1] - level.cuts[level.new] >= window
            ]
            symbols.append(
                (
                    level.names[long_symbols],
                    level.cuts[long_symbols],
                    level.cuts[long_symbols + 1],
                )
            )
            if level.reach <= self._margin:
                interior_level = level
        hashes, starts, self._symbol_stops = map(
            np.concatenate, zip(*symbols, strict=True)
        )
        cut_hashes, cut_starts, self._uncut = self._standing_cuts(texts, interior_level)
        self.spans = _Spans(
            texts,
            np.concatenate([hashes, cut_hashes]),
            np.concatenate([starts, cut_starts]),
        )

    def _standing_cuts(
        self, texts: _Texts, level: Level
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hashes and starts of the cuts with the minimum hash in some window, and the windows with no cut.

        A cut's hash covers the words that determine it, which are those within the margin.
        """
        if not self._whole.any():
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        is_cut = np.zeros(self._size + 1, bool)
        is_cut[level.cuts] = True
        context_hashes = reduce_sliding_windows(
            name_pairs, texts.names, 2 * self._margin
        )
        hashes = np.where(is_cut[self._margin : -self._margin], context_hashes, _NO_CUT)
        window_mins = reduce_sliding_windows(np.minimum, hashes, self._interior_places)
        window_mins = np.where(
            self._whole[: len(window_mins)], window_mins, np.uint64(0)
        )
        max_of_mins = reduce_sliding_windows(
            np.maximum,
            np.pad(window_mins, self._interior_places - 1),
            self._interior_places,
        )
        starts = np.flatnonzero((hashes == max_of_mins) & (hashes != _NO_CUT))
        return hashes[starts], starts, np.flatnonzero(window_mins == _NO_CUT)

    def judge_windows(self, response: BlockResponse) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks over window starts: windows inside a duplicate symbol, and the remaining candidates."""
        n_symbols = len(self._symbol_stops)
        duplicate_symbols = np.flatnonzero(
            self.spans.occur_earlier(response)[:n_symbols]
        )
        is_duplicate = ranges_to_mask(
            self._size,
            self.spans.starts[duplicate_symbols],
            self._symbol_stops[duplicate_symbols] - self._window + 1,
        )
        shared_cuts = self.spans.starts[n_symbols:][
            self.spans.occur_twice(response)[n_symbols:]
        ]
        is_candidate = ranges_to_mask(
            self._size,
            np.maximum(shared_cuts - self._interior_places + 1, 0),
            shared_cuts + 1,
        )
        is_candidate[self._uncut] = True
        return is_duplicate, is_candidate & self._whole & ~is_duplicate


def _remove_words(doc_ids: pa.Array, texts: _Texts, is_removed: np.ndarray) -> pa.Table:
    kept_offsets = lengths_to_offsets(~is_removed)[texts.offsets]
    run_bounds = np.union1d(
        np.flatnonzero(is_removed[1:] != is_removed[:-1]) + 1, texts.offsets
    )
    is_removed_run = is_removed[run_bounds[:-1]]
    starts = run_bounds[:-1][is_removed_run]
    stops = run_bounds[1:][is_removed_run]
    doc_starts = texts.offsets[texts.row_at(starts)]
    removed_ranges = pa.StructArray.from_arrays(
        [starts - doc_starts, stops - doc_starts], ["start", "stop"]
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": np.diff(texts.offsets),
            "n_removed": np.diff(texts.offsets - kept_offsets),
            "text": pc.binary_join(
                as_lists(texts.words.filter(~is_removed), kept_offsets), " "
            ),
            "removed": as_lists(removed_ranges, np.searchsorted(starts, texts.offsets)),
        }
    )
