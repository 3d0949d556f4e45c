"""Token shard file format, based on directly addressable codes (DACs).

Token ids are replaced by their frequency rank within the shard, and each rank is split into chunks, low bits first.
Level ``k`` stores the ``k``-th chunk of every token that has one, a continuation bitmap, and a rank directory with
the cumulative count of set bits before each 512-bit block. A token's index in the next level is the number of set
bits before its own, so random access takes a few small reads and does not decode neighbouring tokens.

File layout: the magic bytes ``MDAC``, a 32-bit header length, a JSON header, and the little-endian arrays it lists.

See Brisaboa, Ladra and Navarro, "DACs: bringing direct access to variable-length codes" (2013).
"""

import json

import numpy as np
import pyarrow as pa

from milepost.llm.arrays import lengths_to_offsets

_MAGIC = b"MDAC"
_CHUNK_BITS = (8, 4, 4, 8, 8)
_WORDS_PER_ENTRY = 8
_PAGE_BYTES = 4096


def write_shard(
    file: pa.NativeFile, doc_ids: pa.Array, offsets: np.ndarray, token_ids: np.ndarray
) -> None:
    """Write documents to a shard. ``offsets`` marks where each document starts in ``token_ids``."""
    encoded = pa.array(token_ids).dictionary_encode()
    by_frequency = np.argsort(-np.bincount(encoded.indices.to_numpy()), kind="stable")
    values = np.argsort(by_frequency).astype(np.uint32)[encoded.indices.to_numpy()]
    arrays = {
        "doc_ids": doc_ids.fill_null(0).to_numpy().astype("<i8"),
        "lacks_id": np.asarray(doc_ids.is_null()),
        "offsets": offsets.astype("<i8"),
        "ids": encoded.dictionary.to_numpy()[by_frequency].astype("<u4"),
    }
    widths = []
    for level, bits in enumerate(_CHUNK_BITS):
        widths.append(bits)
        arrays[f"chunks{level}"] = _pack_chunks(
            values.astype(np.uint8) & (2**bits - 1), bits
        )
        has_next = values >= 2**bits
        if not has_next.any():
            break
        bitmap = np.packbits(
            _pad_and_reshape(has_next, 64 * _WORDS_PER_ENTRY), axis=1, bitorder="little"
        ).view("<u8")
        arrays[f"bitmap{level}"] = bitmap.ravel()
        arrays[f"directory{level}"] = lengths_to_offsets(
            np.bitwise_count(bitmap).sum(axis=1, dtype=np.int64)
        ).astype("<u4")
        values = np.compress(has_next, values) >> bits

    layout, start = {}, 0
    for name, array in arrays.items():
        layout[name] = [array.dtype.str, len(array), start]
        start += array.nbytes
    header = json.dumps(
        {"n_tokens": len(token_ids), "widths": widths, "arrays": layout}
    ).encode()
    for part in (
        _MAGIC,
        len(header).to_bytes(4, "little"),
        header,
        *[array.tobytes() for array in arrays.values()],
    ):
        file.write(part)


class ShardReader:
    """Lazy reader for a token shard. Only the header is read on construction."""

    def __init__(self, file: pa.NativeFile) -> None:
        preamble = file.read_at(8, 0)
        if preamble[:4] != _MAGIC:
            raise ValueError("This is no token shard.")
        header_bytes = int.from_bytes(preamble[4:], "little")
        header = json.loads(file.read_at(header_bytes, 8))
        self.n_tokens = header["n_tokens"]
        self._widths = header["widths"]
        self._arrays = header["arrays"]
        self._file, self._origin = file, 8 + header_bytes

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets."""
        return pa.array(self._read("doc_ids"), mask=self._read("lacks_id")), self._read(
            "offsets"
        )

    def all_ids(self) -> np.ndarray:
        """Decode all token ids, level by level."""

        def decode_level(level: int, count: int) -> np.ndarray:
            bits = self._widths[level]
            chunks = self._read(f"chunks{level}")
            unpacked = np.stack(
                [chunks >> shift for shift in range(0, 8, bits)], axis=1
            )
            values = (unpacked.ravel()[:count] & (2**bits - 1)).astype(np.uint32)
            if level + 1 < len(self._widths):
                bitmap = np.unpackbits(
                    self._read(f"bitmap{level}").view(np.uint8), bitorder="little"
                )
                continued_indices = np.flatnonzero(bitmap.view(bool))
                values[continued_indices] |= (
                    decode_level(level + 1, len(continued_indices)) << bits
                )
            return values

        return self._read("ids")[decode_level(0, self.n_tokens)]

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at ``positions``, reading only the required pages."""
        values = np.zeros(len(positions), np.int64)
        pending = np.arange(len(positions))
        shift = 0
        for level, bits in enumerate(self._widths):
            byte, bit = np.divmod(positions * bits, 8)
            values[pending] |= (
                self._pick(f"chunks{level}", byte) >> bit & (2**bits - 1)
            ) << shift
            if level + 1 < len(self._widths):
                has_next, ranks = self._bit_and_rank(level, positions)
                positions = ranks[has_next]
                pending = pending[has_next]
                shift = shift + bits
        return self._pick("ids", values)

    def _bit_and_rank(
        self, level: int, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the continuation bit at each position and its rank (the number of set bits before it)."""
        entries, word_indices = np.divmod(positions // 64, _WORDS_PER_ENTRY)
        words = self._pick(
            f"bitmap{level}",
            entries[:, None] * _WORDS_PER_ENTRY + np.arange(_WORDS_PER_ENTRY),
        )
        target_words = words[np.arange(len(words)), word_indices]
        bit_masks = np.uint64(1) << (positions % 64).astype(np.uint64)
        preceding_counts = np.bitwise_count(words) * (
            np.arange(_WORDS_PER_ENTRY) < word_indices[:, None]
        )
        ranks = self._pick(f"directory{level}", entries) + preceding_counts.sum(
            axis=1, dtype=np.int64
        )
        return target_words & bit_masks != 0, ranks + np.bitwise_count(
            target_words & (bit_masks - np.uint64(1))
        )

    def _read(self, name: str) -> np.ndarray:
        dtype, count, start = self._arrays[name]
        return np.frombuffer(
            self._file.read_at(count * np.dtype(dtype).itemsize, self._origin + start),
            dtype,
            count,
        )

    def _pick(self, name: str, indices: np.ndarray) -> np.ndarray:
        dtype, _, start = self._arrays[name]
        items_per_page = _PAGE_BYTES // np.dtype(dtype).itemsize
        pages, page_indices = np.unique(indices // items_per_page, return_inverse=True)
        reads = [
            self._file.read_at(_PAGE_BYTES, self._origin + start + page * _PAGE_BYTES)
            for page in pages.tolist()
        ]
        data = np.frombuffer(b"".join(read.ljust(_PAGE_BYTES) for read in reads), dtype)
        return data[
            page_indices.reshape(indices.shape) * items_per_page
            + indices % items_per_page
        ]


def _pad_and_reshape(values: np.ndarray, width: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % width)).reshape(-1, width)


def _pack_chunks(chunks: np.ndarray, bits: int) -> np.ndarray:
    columns = _pad_and_reshape(chunks, 8 // bits).T
    return np.bitwise_or.reduce(
        [column << (index * bits) for index, column in enumerate(columns)]
    )
