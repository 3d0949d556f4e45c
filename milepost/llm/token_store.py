"""Sharded storage for a corpus as one sequence of token ids, with random access to any token.

Tasks write the shards (see :mod:`addressable_codes`) under names unique to each task attempt. The manifest, a Parquet
table that Spark commits last, lists the shards from successful attempts and their start offsets in the sequence.
Readers only open shards listed in the manifest, so orphaned files from a lost executor are never read.
"""

import math
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.llm.addressable_codes import ShardReader, write_shard
from milepost.llm.arrays import as_lists, split_batches_by_size, get_list_offsets, pack
from milepost.llm.frames import (
    document_hash,
    select_id_and_text,
    settings,
    count_text_bytes,
)
from milepost.llm.tokenizer_files import make_huggingface_encoder, broadcast_tokenizer
from milepost.sinks import locations

TOKENS_PER_SHARD = 2 << 20

# Each task caches the words it has encoded, so larger tasks do less encoding overall.
_BYTES_PER_TASK = 192 << 20
_BYTES_PER_BATCH = 3 << 20


def write_token_store(
    docs: DataFrame,
    root: str,
    end_id: int,
    tokenizer_path: str | None = None,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> None:
    """Encode each text in full, append ``end_id``, and write the token ids under ``root`` in ``doc_id`` order.

    A null or empty text is stored as just the end id, and a document is never split across shards. Every row is stored:
    rows that share an id are ordered by a hash of id and text, and null ids sort last. Other columns are ignored, and
    empty input gives an empty store. Raises ``FileExistsError`` if ``root`` already contains a store.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    if "manifest" in locations.list_dir(spark, root):
        raise FileExistsError(f"{root} already holds a token store.")
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)
    uri = locations.resolve_store_uri(spark, root)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_huggingface_encoder(tokenizer_broadcast.value)
        for batch in split_batches_by_size(batches, "text", _BYTES_PER_BATCH):
            token_ids = encode(batch["text"])
            offsets = get_list_offsets(token_ids)
            terminated_ids = np.insert(
                token_ids.flatten().to_numpy(), offsets[1:], end_id
            )
            shifts = np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": as_lists(terminated_ids, offsets + shifts),
                }
            )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, store_dir = pyarrow.fs.FileSystem.from_uri(uri)
        for shard_index, shard in enumerate(
            _coalesce_batches(encode_batches(batches), tokens_per_shard)
        ):
            shard_name = f"{TaskContext.get().partitionId():09d}-{shard_index:06d}-{uuid.uuid4().hex}.dac"
            offsets = get_list_offsets(shard["ids"])
            with fs.open_output_stream(f"{store_dir}/shards/{shard_name}") as output:
                write_shard(
                    output, shard["doc_id"], offsets, shard["ids"].flatten().to_numpy()
                )
            yield pa.record_batch(
                {
                    "shard": [shard_name],
                    "n_documents": [shard.num_rows],
                    "n_tokens": [offsets[-1]],
                }
            )

    locations.ensure_dir(spark, f"{root}/shards")
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(count_text_bytes(docs) / _BYTES_PER_TASK),
    )
    hashed_docs = docs.withColumn("draw", document_hash())
    sort_keys = (F.asc_nulls_last("doc_id"), "draw")
    sorted_docs = hashed_docs.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys, "text")
    shards = sorted_docs.mapInArrow(
        write_shards, "shard string, n_documents bigint, n_tokens bigint"
    )
    # Shard names sort in sequence order. This unpartitioned window only processes one small row per shard.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    with settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BYTES_PER_BATCH)}
    ):
        shards.withColumn("start", start_offset).write.parquet(f"{root}/manifest")


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Return ``shard``, ``n_documents``, ``n_tokens`` and ``start`` for each shard of the store."""
    return spark.read.parquet(f"{root}/manifest")


def read_token_store(spark: SparkSession, root: str, packed: bool = False) -> DataFrame:
    """Return ``doc_id``, the ``start`` offset in the sequence, ``n_tokens`` and ``ids`` for every stored document.

    ``ids`` is an array, or a binary value of little-endian 32-bit integers if ``packed`` is true.
    """
    uri = locations.resolve_store_uri(spark, root)
    manifest = read_manifest(spark, root)
    build_ids_column = pack if packed else as_lists

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, store_dir = pyarrow.fs.FileSystem.from_uri(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{store_dir}/shards/{entry['shard']}") as file:
                reader = ShardReader(file)
                (doc_ids, offsets), token_ids = (
                    reader.documents(),
                    reader.all_ids().view(np.int32),
                )
            columns = [
                doc_ids,
                entry["start"] + offsets[:-1],
                np.diff(offsets),
                build_ids_column(token_ids, offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    n_partitions = max(spark.sparkContext.defaultParallelism, manifest.count() // 8)
    return manifest.repartition(n_partitions).mapInArrow(read_shards, schema)


def lookup_tokens(positions: DataFrame, root: str) -> DataFrame:
    """Return ``position`` and ``token_id`` for each row of ``positions``. Out-of-range positions get a null id."""
    spark = positions.sparkSession
    uri = locations.resolve_store_uri(spark, root)

    def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, store_dir = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            unmatched = batch["position"].filter(batch["shard"].is_null())
            yield pa.record_batch(
                {
                    "position": unmatched,
                    "token_id": pa.nulls(len(unmatched), pa.int64()),
                }
            )
            for shard_name in batch["shard"].drop_null().unique().to_pylist():
                shard_rows = batch.filter(pc.equal(batch["shard"], shard_name))
                with fs.open_input_file(f"{store_dir}/shards/{shard_name}") as file:
                    token_ids = ShardReader(file).ids_at(
                        shard_rows["position"].to_numpy()
                        - shard_rows["start"].to_numpy()
                    )
                yield pa.record_batch(
                    {
                        "position": shard_rows["position"],
                        "token_id": token_ids.astype(np.int64),
                    }
                )

    range_bins = f"explode(sequence(start DIV {TOKENS_PER_SHARD}, (start + n_tokens - 1) DIV {TOKENS_PER_SHARD}))"
    shards = read_manifest(spark, root).selectExpr(
        "shard", "start", "n_tokens", f"{range_bins} AS stretch"
    )
    join_condition = F.expr(
        f"position DIV {TOKENS_PER_SHARD} = stretch AND position BETWEEN start AND start + n_tokens - 1"
    )
    joined = positions.select(F.col("position").cast("bigint")).join(
        shards, join_condition, "left"
    )
    sorted_positions = joined.select("position", "shard", "start").sortWithinPartitions(
        "position"
    )
    return sorted_positions.mapInArrow(read_tokens, "position bigint, token_id bigint")


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that every batch except the last has at least ``min_tokens`` tokens."""
    buffer, n_tokens = [], 0
    for batch in split_batches_by_size(batches, "ids", max(1, min_tokens // 8)):
        buffer.append(batch)
        n_tokens += get_list_offsets(batch["ids"])[-1]
        if n_tokens >= min_tokens:
            yield pa.concat_batches(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
