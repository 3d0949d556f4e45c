"""NumPy and Arrow utilities for vectorised processing of text batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.typing import DTypeLike

# Odd multipliers with well-distributed bits, from the SplitMix64 generator.
_GOLDEN, _STIR_1, _STIR_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``values``."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def expand_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ``[start, stop)`` ranges. A reversed range is empty."""
    lengths = np.maximum(stops - starts, 0)
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def ranges_to_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def reduce_sliding_windows(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The two subwindows being combined may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def name_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of 64-bit hashes into one 64-bit hash, deterministically across tasks."""
    hashes = left * _GOLDEN
    hashes ^= hashes >> np.uint64(32)
    hashes += right
    hashes *= _STIR_1
    hashes ^= hashes >> np.uint64(29)
    hashes *= _STIR_2
    return hashes


def as_lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of ``lists`` relative to its flattened values."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive offsets."""
    return as_lists(lists.flatten(), get_list_offsets(lists)[offsets])


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack numeric lists into binary values, which Spark transfers much faster than arrays."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def unpack(packed: pa.Array, dtype: DTypeLike) -> tuple[np.ndarray, np.ndarray]:
    """Unpack non-null binary or string values into a flat ``dtype`` array and each value's offset into it."""
    offsets = lengths_to_offsets(pc.binary_length(packed).to_numpy())
    if offsets[-1] == 0:
        return np.zeros(0, dtype), offsets
    packed = packed.cast(pa.binary())
    start = int(np.frombuffer(packed.buffers()[1], np.int32)[packed.offset])
    return (
        np.frombuffer(packed.buffers()[2].slice(start, offsets[-1]), dtype),
        offsets // np.dtype(dtype).itemsize,
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``size`` bytes or list items of ``column``, and at least one row."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        slice_ids = (
            lengths_to_offsets(length_fn(batch[column]).fill_null(0).to_numpy())[:-1]
            // size
        )
        for start, stop in pairwise([*find_run_starts(slice_ids), batch.num_rows]):
            yield batch.slice(start, stop - start)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty strings. A null text yields an empty list."""
    words = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    is_nonempty = pc.binary_length(words.flatten()).to_numpy() > 0
    if is_nonempty.all():
        return words
    return as_lists(
        words.flatten().filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[get_list_offsets(words)],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word to 64 bits, deterministically across tasks. Words of up to 16 bytes are read as two integers."""
    data, offsets = unpack(words, np.uint8)
    starts, lengths = offsets[:-1], np.diff(offsets)
    uint64_view = np.ndarray(
        len(data) + 9,
        "<u8",
        np.concatenate([data, np.zeros(16, np.uint8)]),
        strides=(1,),
    )
    head = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    tail = uint64_view[starts + 8] & _LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 8)]
    hashes = name_pairs(tail, name_pairs(head, lengths.astype(np.uint64)))
    long_idx = np.flatnonzero(lengths > 16)
    hashes[long_idx] = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, words.take(long_idx).cast(pa.binary()).to_pylist()
        ),
        np.uint64,
    )
    return hashes
