"""Tests for the token store and its shards of directly addressable codes (DACs)."""

import random
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm.addressable_codes import ShardReader, write_shard
from milepost.llm.token_store import (
    read_manifest,
    read_token_store,
    lookup_tokens,
    write_token_store,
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
    make_text,
    with_conflicting_columns,
)


def shard_bytes(ids):
    sink = pa.BufferOutputStream()
    write_shard(sink, pa.array([7]), np.array([0, len(ids)]), ids)
    return sink.getvalue()


@pytest.mark.parametrize("kinds", [1, 256, 257, 4097, 70_000])
def test_random_access_and_bulk_reads_return_all_tokens_for_any_level_count(kinds):
    rng = np.random.default_rng(kinds)
    vocabulary = np.linspace(2**32 - 1, 0, kinds).astype(np.uint32)
    ids = rng.permutation(
        np.concatenate([vocabulary, vocabulary[rng.zipf(1.3, 3000) % kinds]])
    )
    shard = ShardReader(pa.BufferReader(shard_bytes(ids)))
    positions = rng.permutation(len(ids))
    assert np.array_equal(shard.all_ids(), ids) and np.array_equal(
        shard.ids_at(positions), ids[positions]
    )
    assert [
        shard.ids_at(np.array([position]))[0] for position in positions[:50]
    ] == list(ids[positions[:50]])


def test_point_lookup_reads_few_pages_and_frequent_tokens_compress():
    class ByteCountingReader:
        def __init__(self, data):
            self.file = pa.BufferReader(data)
            self.bytes_read = 0

        def read_at(self, num_bytes, offset):
            self.bytes_read += num_bytes
            return self.file.read_at(num_bytes, offset)

    ids = (np.random.default_rng(1).zipf(1.2, 1_000_000) * 7919 % 50_000).astype(
        np.int32
    )
    reader = ByteCountingReader(shard_bytes(ids))
    assert ShardReader(reader).ids_at(np.array([876_543])) == ids[876_543]
    assert (
        reader.bytes_read < 40_000
        and reader.file.size() < 0.85 * ids.astype(np.uint16).nbytes
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_fast_paths_match_huggingface_full_text_encoding(name):
    rng = random.Random(1)
    encode = make_huggingface_encoder(
        Path(plain.tokenizer_path(name)).read_text(encoding="utf-8")
    )
    fragments = [
        *"aBz.,;:!?'7é\u0301ΣİK\x7f\u00a0\n    ",
        "The",
        "word",
        "'s",
        "</w>",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    random_batches = [
        ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
        for _ in range(2)
    ]
    for texts in (
        [""],
        ["only letters"],
        ["12 ?!"],
        *random_batches,
        random_batches[0],
    ):
        assert encode(pa.array(texts)).to_pylist() == plain.token_ids(texts, name)


def test_values_beyond_cache_capacity_are_encoded_once_per_batch():
    calls = []

    def encode_lengths(values):
        calls.append(values.to_pylist())
        return to_token_id_array([[len(value)] for value in calls[-1]])

    encoder = CachingEncoder(encode_lengths, capacity=2)
    values = pa.array(["a", "bb", "a", "ccc", "ccc"])
    assert (
        encoder(values).to_pylist()
        == encoder(values).to_pylist()
        == [[1], [2], [1], [3], [3]]
    )
    assert calls == [["a", "bb", "ccc"], ["ccc"]]


def test_edge_case_rows_form_one_sequence_in_id_order(spark, out):
    rows = [
        *make_edge_case_rows(),
        *[(1000 - seed, make_text(seed, seed)) for seed in range(150)],
    ]
    write_token_store(
        with_conflicting_columns(documents(spark, rows)),
        out,
        end_id=1,
        tokens_per_shard=1000,
    )
    # Simulate a lost executor by adding an orphaned shard that is not in the manifest.
    shard_path = next(Path(out, "shards").iterdir())
    shutil.copy(shard_path, shard_path.with_suffix(".lost.dac"))

    expected = plain.token_sequence(rows, end_id=1)
    assert read_manifest(spark, out).count() > 10
    assert to_multiset(read_token_store(spark, out)) == to_multiset(expected)
    sequence = dict(enumerate(token for *_, ids in expected for token in ids))
    positions = [
        None,
        -1,
        0,
        0,
        len(sequence) - 1,
        len(sequence),
        *range(5, len(sequence), 97),
    ]
    tokens_df = lookup_tokens(
        spark.createDataFrame(pa.table({"position": positions})), out
    )
    assert to_multiset(tokens_df) == to_multiset(
        (position, sequence.get(position)) for position in positions
    )


def test_rows_with_null_ids_are_distributed_across_all_tasks(spark, out):
    rows = [(None, make_text(seed, 5)) for seed in range(2000)]
    write_token_store(documents(spark, rows), out, end_id=1)
    assert read_manifest(spark, out).count() == spark.sparkContext.defaultParallelism
    assert to_multiset(read_token_store(spark, out)) == to_multiset(
        plain.token_sequence(rows, end_id=1)
    )


def test_existing_store_is_not_overwritten(spark, out):
    write_token_store(documents(spark, [(1, "")]), out, end_id=5)
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, [(2, "")]), out, end_id=6)
    assert to_multiset(read_token_store(spark, out, packed=True)) == to_multiset(
        [(1, 0, 1, plain.packed([5]))]
    )
