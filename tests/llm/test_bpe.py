"""Tests that BPE encoding and decoding match the Hugging Face ``tokenizers`` library."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from milepost.llm.bpe import (
    MergeRules,
    decode_ids,
    encode_texts,
    build_text_decoder,
    build_text_encoder,
)
from milepost.llm.tokenizer_files import (
    CachingEncoder,
    to_token_id_array,
    make_huggingface_encoder,
)
from tests.llm import plain
from tests.llm.builders import (
    to_multiset,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_STRINGS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "'s",
    "'LL",
    *" \n\u0301\u0338Σ\x7f",
]


@cache
def content(name):
    return Path(plain.tokenizer_path(name)).read_text(encoding="utf-8")


@cache
def encoders(name):
    return build_text_encoder(content(name)), make_huggingface_encoder(content(name))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_STRINGS) | st.text() | st.text("aehnrst!.")
        ).map("".join),
        min_size=150,
    )
)
def test_encoding_matches_huggingface(name, texts):
    for encode in encoders(name):
        assert encode(pa.array(texts)).to_pylist() == plain.token_ids(texts, name)


def test_unicode_splitting_and_lowercasing_match_huggingface():
    characters = [
        chr(code)
        for code in [*range(0x3100), *range(0x3100, 0x1FB00, 11)]
        if not 0xD800 <= code < 0xE000
    ]
    texts = [
        f"A{character}b {character} !{character}1 {character * 2}'s"
        for character in characters
    ]
    for encode in encoders(TOKENIZER_FILES[0]):
        assert encode(pa.array(texts)).to_pylist() == plain.token_ids(texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_equal_rank_merges_apply_left_to_right_in_short_and_long_fragments(name):
    texts = [
        unit * count
        for unit in ("a", "ha", "!", ".", "the")
        for count in (*range(1, 60), 1001)
    ]
    assert encoders(name)[0](pa.array(texts)).to_pylist() == plain.token_ids(
        texts, name
    )


def test_forced_boundaries_fall_between_tokens_and_inside_words():
    merge_rules = MergeRules(json.loads(content(TOKENIZER_FILES[0]))["model"])
    word = "straßeöqжxéq"
    boundaries = np.flatnonzero(
        merge_rules.forced_boundaries(np.frombuffer(word.encode(), np.uint8))
    )
    tokens = plain.tokenizer().encode(word, add_special_tokens=False).tokens
    assert len(boundaries) > 2 and set(boundaries) <= {
        0,
        *np.cumsum([len(token.removesuffix("</w>")) for token in tokens]),
    }


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_decoding_matches_huggingface(name):
    id_lists = [
        [],
        [49406, 50256, 99_999],
        *np.random.default_rng(1).integers(0, 50_300, (200, 12)).tolist(),
    ]
    expected = plain.tokenizer(name).decode_batch(id_lists, skip_special_tokens=False)
    assert build_text_decoder(content(name))(
        to_token_id_array([None, *id_lists])
    ).to_pylist() == ["", *expected]


def test_full_cache_reencodes_uncached_values_correctly():
    cache_misses = []

    def encode_as_lengths(values):
        cache_misses.extend(values.to_pylist())
        return to_token_id_array([[len(value)] for value in values.to_pylist()])

    encode = CachingEncoder(encode_as_lengths, capacity=2)
    for _ in range(2):
        assert encode(pa.array(["a", "bb", "a", "ccc", "ccc"])).to_pylist() == [
            [1],
            [2],
            [1],
            [3],
            [3],
        ]
    assert cache_misses == ["a", "bb", "ccc", "ccc"]


def test_rejects_non_bpe_models():
    with pytest.raises(ValueError, match="byte-level BPE"):
        MergeRules({"type": "WordPiece"})


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_are_encoded_and_decoded_independently(spark, packed):
    rows = make_edge_case_rows()
    encoded = encode_texts(
        with_conflicting_columns(documents(spark, rows)), packed=packed
    )
    expected = [
        (
            doc_id,
            len(ids),
            plain.packed(ids) if packed else ids,
            plain.tokenizer().decode(ids, False),
        )
        for (doc_id, _), ids in zip(
            rows, plain.token_ids(text for _, text in rows), strict=True
        )
    ]
    assert to_multiset(
        decode_ids(encoded.selectExpr("*", "0 AS decoded"))
    ) == to_multiset(expected)


def test_byte_level_tokenizer_round_trips_text(spark):
    path = plain.tokenizer_path(TOKENIZER_FILES[1])
    rows = [(1, "Two  spaces,\ttabs\r\nand 😀<|endoftext|>"), (2, "")]
    assert to_multiset(
        decode_ids(encode_texts(documents(spark, rows), path), path),
        "doc_id",
        "decoded",
    ) == to_multiset(rows)
