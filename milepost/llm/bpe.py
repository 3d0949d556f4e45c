"""Byte-pair encoding (BPE) and decoding of whole texts, matching the output of the ``tokenizers`` library.

A merge can never join two bytes that are not adjacent in any vocabulary token, so there is always a token boundary
between them. The fragments between these forced boundaries are merged independently, thousands per vectorised
operation, and their token ids are concatenated.
"""

import heapq
import json
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from milepost.llm.arrays import (
    as_lists,
    split_batches_by_size,
    concat_lists,
    get_list_offsets,
    lengths_to_offsets,
    pack,
    expand_ranges,
    unpack,
)
from milepost.llm.frames import select_id_and_text
from milepost.llm.tokenizer_files import (
    PRE_TOKENIZER_PATTERN,
    Encoder,
    CachingEncoder,
    supports_per_word_encoding,
    to_token_id_array,
    broadcast_tokenizer,
    make_per_word_encoder,
)

_BYTES_PER_BATCH = 4 << 20
_NO_MERGE = np.iinfo(np.int32).max

# Vectorised merging costs one array operation per merge, so longer fragments are merged individually with a heap.
_SHORT_FRAGMENT_LENGTH = 48
_FRAGMENTS_PER_BATCH = 8192

# Below this code point, all Unicode versions agree on letters and case, and there are no combining characters.
_LATIN_END = chr(0x250)

# Byte-level vocabularies map these bytes to themselves, and all others to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=256)
)


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` for each input row, under a byte-level BPE tokenizer file.

    ``ids`` is an array, or if ``packed`` a binary of little-endian 32-bit integers. Nothing is added, truncated or
    padded, and a special token that a text spells out gets its id. A null or empty text has no ids. Of equal merges
    the leftmost goes first. Rows are encoded one by one, so null and repeated ids pass through and no rows give none.
    Other columns are ignored. With ``decode``, the same Python worker also does :func:`decode_ids`, in less memory.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = build_text_encoder(tokenizer_bc.value)
        for batch in split_batches_by_size(batches, "text", _BYTES_PER_BATCH):
            ids = encode(batch["text"])
            offsets = get_list_offsets(ids)
            column = pack(ids.flatten().to_numpy(), offsets) if packed else ids
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets), "ids": column}
            )

    schema = (
        f"doc_id bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    )
    if not decode:
        return select_id_and_text(docs).mapInArrow(encode_batches, schema)
    return select_id_and_text(docs).mapInArrow(
        lambda batches: _decode_batches(encode_batches(batches), tokenizer_bc.value),
        f"{schema}, decoded string",
    )


def decode_ids(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add or replace the ``decoded`` column with the text of each row's ``ids``, packed or not, keeping special tokens.

    Null or empty ids decode to an empty string, and out-of-vocabulary ids are skipped. If the tokenizer file defines
    no decoder, tokens are joined with spaces.
    """
    tokenizer_bc = broadcast_tokenizer(encoded.sparkSession, tokenizer_path)
    encoded = encoded.drop("decoded")
    schema = StructType([*encoded.schema]).add("decoded", "string")
    return encoded.mapInArrow(
        lambda batches: _decode_batches(batches, tokenizer_bc.value), schema
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str
) -> Iterator[pa.RecordBatch]:
    decode = build_text_decoder(tokenizer_json)
    for batch in split_batches_by_size(batches, "ids", _BYTES_PER_BATCH // 4):
        ids = batch["ids"]
        id_lists = (
            ids
            if pa.types.is_list(ids.type)
            else as_lists(*unpack(ids.fill_null(b""), np.int32))
        )
        yield batch.append_column("decoded", decode(id_lists))


def build_text_encoder(tokenizer_json: str) -> Encoder:
    """Build a per-task encoder that pre-tokenizes text as configured, then applies :class:`MergeRules`."""
    config = json.loads(tokenizer_json)
    special_tokens = _get_special_tokens(config)
    special_texts = pa.array(list(special_tokens), pa.string())
    special_ids = to_token_id_array(
        [[token_id] for token_id in special_tokens.values()]
    )
    split = _build_pre_tokenizer(config)
    encode_pieces = CachingEncoder(MergeRules(config["model"]).encode)

    def encode_plain(texts: pa.Array) -> pa.ListArray:
        pieces = pa.array(
            map(split, texts.to_numpy(zero_copy_only=False)),
            pa.list_(pa.string()),
            size=len(texts),
        )
        return concat_lists(encode_pieces(pieces.flatten()), get_list_offsets(pieces))

    def encode(texts: pa.Array) -> pa.ListArray:
        if not any(
            pc.any(pc.match_substring(texts, token)).as_py() for token in special_tokens
        ):
            return encode_plain(texts)
        parts = pa.array(
            list(
                map(
                    regex.compile(r"(\L<tokens>)", tokens=list(special_tokens)).split,
                    texts.to_pylist(),
                )
            )
        )
        ids = pc.coalesce(
            special_ids.take(pc.index_in(parts.flatten(), special_texts)),
            encode_plain(parts.flatten()),
        )
        return concat_lists(ids, get_list_offsets(parts))

    return (
        make_per_word_encoder(encode) if supports_per_word_encoding(config) else encode
    )


def build_text_decoder(tokenizer_json: str) -> Callable[[pa.ListArray], pa.Array]:
    """Build a per-task decoder that converts lists of token ids to text."""
    config = json.loads(tokenizer_json)
    decoder_type = (config["decoder"] or {}).get("type")
    if decoder_type not in (None, "ByteLevel"):
        raise ValueError(f"The decoder {decoder_type} isn't supported.")
    vocabulary = config["model"]["vocab"] | _get_special_tokens(config)
    id_to_bytes = {
        token_id: _token_to_bytes(token) if decoder_type else token.encode()
        for token, token_id in vocabulary.items()
    }
    lookup = pa.array(
        [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
        pa.binary(),
    )

    def decode(id_lists: pa.ListArray) -> pa.Array:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        tokens = lookup.take(
            np.minimum(
                id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint64),
                len(lookup) - 1,
            )
        )
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets],
            )
        joined = pc.binary_join(
            as_lists(tokens, offsets), pa.scalar(b"" if decoder_type else b" ")
        )
        if decoder_type:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
        return joined.view(pa.string())

    return decode


class MergeRules:
    """The merge rules of a byte-level BPE ``model``, and the boundaries that its vocabulary forces."""

    def __init__(self, model: dict) -> None:
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("Only plain byte-level BPE models are supported.")
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        characters = sorted(
            map(chr, [*_PRINTABLE_BYTES, *_NON_PRINTABLE_BYTES]), key=_token_to_bytes
        )
        self._inner_ids = np.array([vocabulary[character] for character in characters])
        self._final_ids = np.array(
            [vocabulary[character + suffix] for character in characters]
        )

        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self._rank_of = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(rules)
        }
        self._pairs = pd.Index(np.fromiter(self._rank_of, np.int64))
        self._ranks = np.array([*self._rank_of.values(), _NO_MERGE])
        self._results = np.array([vocabulary[left + right] for left, right in rules])

        tokens = [(left + right).removesuffix(suffix) for left, right in rules]
        data = np.frombuffer(_token_to_bytes("".join(tokens)), np.uint8)
        offsets = lengths_to_offsets(np.array(list(map(len, tokens))))
        pair_starts = expand_ranges(offsets[:-1], offsets[1:] - 1)
        self._inside_a_token = np.zeros((256, 256), bool)
        self._inside_a_token[data[pair_starts], data[pair_starts + 1]] = True

    def forced_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed token boundaries for each position in ``data``, including the end position."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inside_a_token[data[:-1], data[1:]]
        return is_boundary

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece. All ``pieces`` must be non-empty."""
        data, offsets = unpack(pieces, np.uint8)
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        is_boundary = self.forced_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        lengths = np.diff(boundaries)
        for long_idx in np.flatnonzero(lengths > _SHORT_FRAGMENT_LENGTH):
            fragment = slice(boundaries[long_idx], boundaries[long_idx + 1])
            symbols[fragment] = self._merge_one(symbols[fragment].tolist())
        is_short = np.repeat(lengths <= _SHORT_FRAGMENT_LENGTH, lengths)
        for start, stop in pairwise([*boundaries[:-1:_FRAGMENTS_PER_BATCH], len(data)]):
            self._merge_many(
                symbols, start + np.flatnonzero(is_short[start:stop]), is_boundary
            )
        token_positions = np.flatnonzero(symbols >= 0)
        return as_lists(
            symbols[token_positions].astype(np.int32),
            np.searchsorted(token_positions, offsets),
        )

    def _merge_many(
        self, symbols: np.ndarray, positions: np.ndarray, is_boundary: np.ndarray
    ) -> None:
        """Apply every fragment's lowest-rank merge at once, until none remain. Consumed symbols are set to -1."""
        while len(positions):
            current = symbols[positions]
            starts = np.flatnonzero(is_boundary[positions])
            ranks = np.append(
                self._ranks[self._pairs.get_indexer(current[:-1] << 32 | current[1:])],
                _NO_MERGE,
            )
            ranks[starts - 1] = _NO_MERGE
            best_ranks, best_idx = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), starts), 2**32
            )
            has_merge = best_ranks != _NO_MERGE
            left = best_idx[has_merge]
            symbols[positions[left]], symbols[positions[left + 1]] = (
                self._results[best_ranks[has_merge]],
                -1,
            )
            is_active = np.repeat(has_merge, np.diff(starts, append=len(positions)))
            is_active[left + 1] = False
            positions = positions[is_active]

    def _merge_one(self, symbols: list[int]) -> list[int]:
        size = len(symbols)
        prev_idx = list(range(-1, size))
        next_idx = list(range(1, size + 1))

        def get_pair_rank(left: int) -> int:
            has_pair = left >= 0 and symbols[left] >= 0 and next_idx[left] < size
            return (
                self._rank_of.get(
                    symbols[left] << 32 | symbols[next_idx[left]], _NO_MERGE
                )
                if has_pair
                else _NO_MERGE
            )

        heap = sorted((get_pair_rank(left), left) for left in range(size))
        while heap[0][0] != _NO_MERGE:
            rank, left = heapq.heappop(heap)
            if rank == get_pair_rank(left):
                right = next_idx[left]
                symbols[left], symbols[right] = int(self._results[rank]), -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                heapq.heappush(heap, (get_pair_rank(prev_idx[left]), prev_idx[left]))
                heapq.heappush(heap, (get_pair_rank(left), left))
        return symbols


def _token_to_bytes(token: str) -> bytes:
    """Convert a byte-level token to its raw bytes. Tokens with other characters fall back to UTF-8."""
    try:
        return token.translate(_NON_PRINTABLE_BYTES).encode("latin-1")
    except UnicodeEncodeError:
        return token.encode()


def _get_special_tokens(config: dict) -> dict[str, int]:
    tokens = config["added_tokens"]
    if any(
        token[option]
        for token in tokens
        for option in ("normalized", "single_word", "lstrip", "rstrip")
    ):
        raise ValueError("Only added tokens that are matched literally are supported.")
    return {token["content"]: token["id"] for token in tokens}


def _build_pre_tokenizer(config: dict) -> Callable[[str], list[str]]:
    """Build a function to normalise and split text, using ``tokenizers`` wherever its Unicode tables could matter."""
    empty_model = {
        "added_tokens": [],
        "model": {"type": "BPE", "vocab": {}, "merges": []},
    }
    tokenizer = Tokenizer.from_str(json.dumps(config | empty_model))
    find_pieces = regex.compile(PRE_TOKENIZER_PATTERN).findall

    def split_with_library(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            _token_to_bytes(piece).decode()
            for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def split_word(word: str) -> list[str]:
        if not word.isascii() and max(word) >= _LATIN_END:
            return split_with_library(word)
        lower = word.lower()
        return [lower] if lower.isalpha() else find_pieces(lower)

    return split_word if supports_per_word_encoding(config) else split_with_library
