"""Tokenizer file loading and the per-task token ID cache shared by both encoders."""

import json
import os
from collections.abc import Callable, Sequence
from itertools import batched, chain, repeat
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from milepost.llm.arrays import (
    as_lists,
    concat_lists,
    get_list_offsets,
    lengths_to_offsets,
    split_words,
)

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

# Normalizer and pre-tokenizer config for tokenizers that lowercase text and drop whitespace.
PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# A control character that rarely appears in text.
_SEPARATOR = "\x7f"

# For an ASCII word with optional trailing punctuation, the config above only lowercases it and splits off the latter.
_PUNCTUATION = ".,;:!?"
_STEM_CACHE_SIZE = 340_000

Encoder = Callable[[pa.Array], pa.ListArray]


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast the contents of the tokenizer file at ``path``, or of the default file in ``$TOKENIZER_DIR``."""
    tokenizer_path = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    return spark.sparkContext.broadcast(tokenizer_path.read_text(encoding="utf-8"))


def supports_per_word_encoding(config: dict) -> bool:
    """Return whether encoding each whitespace-separated word is guaranteed to match encoding the whole text."""
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )


def to_token_id_array(id_lists: Sequence[Sequence[int]]) -> pa.ListArray:
    """Convert Python lists of token IDs to the Arrow list array that encoders return."""
    return pa.array(id_lists, pa.list_(pa.int32()))


class CachingEncoder:
    """An encoder that deduplicates its input and caches the results of ``encode``.

    The first ``capacity`` distinct values are cached, which covers the common ones. Others are encoded once per batch.
    """

    def __init__(self, encode: Encoder, capacity: int = 170_000) -> None:
        self._encode, self._capacity = encode, capacity
        self._places: dict[str, int] = {}
        self._ids = to_token_id_array([])

    def __call__(self, values: pa.Array) -> pa.ListArray:
        dict_array = values.dictionary_encode()
        cache_size = len(self._ids)
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._places.get, distinct, repeat(-1)), np.int64, len(distinct)
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = cache_size + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._ids, self._encode(dict_array.dictionary.take(misses))]
        )
        self._places.update(
            zip(distinct[misses], range(cache_size, self._capacity), strict=False)
        )
        self._ids = ids[: self._capacity]
        return ids.take(cache_indices).take(dict_array.indices)


def make_per_word_encoder(encode_words: Encoder) -> Encoder:
    """Build a text encoder from a word encoder, caching the token IDs of each word."""
    caching_encoder = CachingEncoder(encode_words)

    def encode(texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        return concat_lists(caching_encoder(words.flatten()), get_list_offsets(words))

    return encode


def make_huggingface_encoder(tokenizer_json: str) -> Encoder:
    """Build an encoder backed by the ``tokenizers`` library, without special tokens, truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def tokenize(texts: list[str]) -> list[list[int]]:
        results = (
            tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batched(texts, 64)
        )
        return [encoding.ids for encoding in chain.from_iterable(results)]

    def encode_individually(texts: pa.Array) -> pa.ListArray:
        return to_token_id_array(tokenize(texts.to_pylist()))

    def encode_concatenated(words: pa.Array) -> pa.ListArray:
        """Concatenate words to amortize per-call overhead, then split the token IDs at the separator."""
        strings = [
            "".join([f"{word} {_SEPARATOR} " for word in batch])
            for batch in batched(words.to_pylist(), 64)
        ]
        ids = to_token_id_array(tokenize(strings)).flatten().to_numpy()
        is_separator = np.isin(ids, tokenize([_SEPARATOR])[0])
        word_ends = np.flatnonzero(is_separator)
        if len(word_ends) != len(words):
            return encode_individually(words)
        return as_lists(
            ids[~is_separator], lengths_to_offsets(np.diff(word_ends, prepend=-1) - 1)
        )

    config = json.loads(tokenizer_json)
    if not supports_per_word_encoding(config):
        return encode_individually
    no_wordlike_added_tokens = all(
        token["content"].strip(ascii_letters + _PUNCTUATION)
        for token in config["added_tokens"]
    )
    if no_wordlike_added_tokens and config["model"].get("end_of_word_suffix"):
        return _make_punctuation_splitting_encoder(
            _make_ascii_fast_path_encoder(tokenizer, encode_concatenated)
        )
    return make_per_word_encoder(encode_concatenated)


def _make_punctuation_splitting_encoder(encode_words: Encoder) -> Encoder:
    """Like :func:`make_per_word_encoder`, but cache trailing punctuation separately from the lowercased word.

    ``Word``, ``word,`` and ``word.`` all share the cache entry for ``word``.
    """
    caching_encoder = CachingEncoder(encode_words, _STEM_CACHE_SIZE)

    def encode(texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        dict_array = words.flatten().dictionary_encode()
        stems = pc.ascii_rtrim(dict_array.dictionary, _PUNCTUATION)
        punctuation = pc.ascii_ltrim(dict_array.dictionary, ascii_letters)
        normalized = pc.binary_join_element_wise(
            pc.ascii_lower(stems), punctuation, " "
        )
        parts = split_words(
            pc.if_else(pc.ascii_is_alpha(stems), normalized, dict_array.dictionary)
        )
        ids = concat_lists(caching_encoder(parts.flatten()), get_list_offsets(parts))
        return concat_lists(ids.take(dict_array.indices), get_list_offsets(words))

    return encode


def _make_ascii_fast_path_encoder(
    tokenizer: Tokenizer, fallback_encoder: Encoder
) -> Encoder:
    """Build an encoder that passes lowercase ASCII words directly to the tokenizer's model.

    Normalization and pre-tokenization are expensive and would be no-ops for these words.
    """
    raw_tokenizer = Tokenizer(tokenizer.model)
    raw_tokenizer.pre_tokenizer = WhitespaceSplit()
    suffix = tokenizer.model.end_of_word_suffix
    word_end_ids = np.array(
        [
            token_id
            for token, token_id in raw_tokenizer.get_vocab().items()
            if token.endswith(suffix)
        ],
        np.int32,
    )

    def encode(words: pa.Array) -> pa.ListArray:
        needs_fallback = ~np.asarray(
            pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words))
        )
        ascii_words = words.filter(~needs_fallback).to_numpy(zero_copy_only=False)
        results = (
            raw_tokenizer.encode_batch_fast([" ".join(batch)], add_special_tokens=False)
            for batch in batched(ascii_words, 256)
        )
        ids = to_token_id_array(
            [encoding.ids for encoding in chain.from_iterable(results)]
        ).flatten()
        word_ends = np.flatnonzero(np.isin(ids.to_numpy(), word_end_ids))
        if len(word_ends) != len(ascii_words):
            return fallback_encoder(words)
        combined = pa.concat_arrays(
            [
                as_lists(ids, np.append(0, word_ends + 1)),
                fallback_encoder(words.filter(needs_fallback)),
            ]
        )
        return combined.take(
            np.where(
                needs_fallback,
                len(ascii_words) + np.cumsum(needs_fallback),
                np.cumsum(~needs_fallback),
            )
            - 1
        )

    return encode
