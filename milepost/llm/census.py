"""Corpus-wide aggregation over billions of hashed keys, shuffling only a few bytes per key.

Documents are partitioned into blocks of bounded size. Each block deduplicates its keys before sending a request, so
even a hot key that occurs in a third of all documents is sent only once per block. Keys are shuffled to buckets in
packed arrays, each bucket aggregates the values by key, and results are returned only for keys requested more than
once.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import pack, find_run_starts, unpack
from milepost.llm.frames import document_hash, count_text_bytes

BLOCK_BYTES = 6 << 20

_REQUEST_SCHEMA = (
    "block int, bucket int, first int, tags binary, values binary, memo binary"
)
_RESPONSE_SCHEMA = "block int, places binary, values binary, memo binary"


class BucketAggregator(NamedTuple):
    """A bucket's aggregation function, and the dtypes used to shuffle tags, values and results.

    ``answer`` receives the values grouped contiguously by key, the source block of each value, and the group sizes.
    """

    answer: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    tag_type: DTypeLike
    value_type: DTypeLike
    answer_type: DTypeLike


def total_of_equals(
    values: np.ndarray, _blocks: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return, for each entry, the sum of all values with the same key."""
    return _reduce_and_repeat(np.add, values, sizes)


def has_lesser_equal(
    values: np.ndarray, blocks: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Flag entries whose key also occurs with a smaller value, or with the same value in an earlier block."""
    candidates = np.where(
        values == _reduce_and_repeat(np.minimum, values, sizes),
        blocks,
        np.iinfo(blocks.dtype).max,
    )
    return candidates != _reduce_and_repeat(np.minimum, candidates, sizes)


class BlockRequest(NamedTuple):
    """A block's distinct hashed keys (``names``) in ascending order, each with a tag and a value.

    A key's high bits select its bucket, and its tag is shuffled in place of the full key. ``memo`` is an opaque
    payload that is returned unchanged.
    """

    names: np.ndarray
    tags: np.ndarray
    values: np.ndarray
    memo: bytes = b""


class BlockResponse(NamedTuple):
    """The request indices (``places``) of the keys that other blocks also sent, with their aggregated results."""

    places: np.ndarray
    values: np.ndarray
    memo: bytes


class LookupResults(NamedTuple):
    """The response rows for each block, and the aggregator that produced them."""

    rows: DataFrame
    tally: BucketAggregator


class BlockedCorpus:
    """Documents partitioned into blocks of about ``block_bytes`` of text, shuffled once for all steps of a query.

    Blocks are ranges of :func:`document_hash`, so neither duplicate texts nor duplicate ids cause skew. Rows within a
    block are sorted by id, hash and text, with null ids last. A retried task therefore produces an identical request,
    and rows with the same id have the same order regardless of the number of blocks.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        shuffle_partitions = int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._count = max(
            shuffle_partitions, math.ceil(count_text_bytes(docs) / block_bytes)
        )
        block_id = F.shiftright(F.col("draw") * self._count, 32).cast("int")
        self._blocks = docs.withColumn("draw", document_hash()).withColumn(
            "block", block_id
        )

    def ask(
        self,
        request_fn: Callable[[pa.RecordBatch], BlockRequest],
        aggregator: BucketAggregator,
    ) -> LookupResults:
        """Build a request for each block and aggregate the requests across the corpus."""
        n_buckets = self._count

        def build_request_rows(docs: pa.Table) -> pa.Table:
            return _partition_request(
                docs["block"][0].as_py(),
                request_fn(_sort_documents(docs)),
                aggregator,
                n_buckets,
            )

        return _aggregate_requests(
            self._blocks.groupBy("block").applyInArrow(
                build_request_rows, _REQUEST_SCHEMA
            ),
            aggregator,
        )

    def follow_up(
        self,
        results: LookupResults,
        request_fn: Callable[[pa.RecordBatch, BlockResponse], BlockRequest],
        aggregator: BucketAggregator,
    ) -> LookupResults:
        """Run another lookup whose requests depend on the previous ``results``."""
        n_buckets = self._count

        def build_request_rows(
            block: pa.RecordBatch, response: BlockResponse
        ) -> pa.Table:
            return _partition_request(
                block["block"][0].as_py(),
                request_fn(block, response),
                aggregator,
                n_buckets,
            )

        return _aggregate_requests(
            self.apply(results, build_request_rows, _REQUEST_SCHEMA), aggregator
        )

    def apply(
        self,
        results: LookupResults,
        func: Callable[[pa.RecordBatch, BlockResponse], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its response, and return the resulting rows."""
        result_dtype = results.tally.answer_type

        def process_block(docs: pa.Table, responses: pa.Table) -> pa.Table:
            indices, _ = unpack(responses["places"].combine_chunks(), np.int32)
            values, _ = unpack(responses["values"].combine_chunks(), result_dtype)
            return func(
                _sort_documents(docs),
                BlockResponse(
                    indices, values, responses["memo"].drop_null()[0].as_py()
                ),
            )

        return (
            self._blocks.groupBy("block")
            .cogroup(results.rows.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def _sort_documents(docs: pa.Table) -> pa.RecordBatch:
    return (
        docs.sort_by([(name, "ascending") for name in ("doc_id", "draw", "text")])
        .combine_chunks()
        .to_batches()[0]
    )


def _partition_request(
    block_id: int, request: BlockRequest, aggregator: BucketAggregator, n_buckets: int
) -> pa.Table:
    """Split a request into one row per non-empty bucket, plus a final row for the memo."""
    bucket_ids = (request.names >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(
        32
    )
    starts = find_run_starts(bucket_ids)
    offsets = np.append(starts, [len(bucket_ids)] * 2)
    return pa.table(
        {
            "block": np.full(len(starts) + 1, block_id, np.int32),
            "bucket": np.append(
                bucket_ids[starts].astype(np.int32), np.int32(block_id)
            ),
            "first": offsets[:-1].astype(np.int32),
            "tags": pack(request.tags.astype(aggregator.tag_type), offsets),
            "values": pack(request.values.astype(aggregator.value_type), offsets),
            "memo": pa.concat_arrays(
                [pa.nulls(len(starts), pa.binary()), pa.array([request.memo])]
            ),
        }
    )


def _aggregate_requests(
    requests_df: DataFrame, aggregator: BucketAggregator
) -> LookupResults:
    def aggregate_bucket(requests: pa.Table) -> pa.Table:
        tags, offsets = unpack(requests["tags"].combine_chunks(), aggregator.tag_type)
        values, _ = unpack(requests["values"].combine_chunks(), aggregator.value_type)
        blocks = np.repeat(requests["block"].to_numpy(), np.diff(offsets))
        duplicate_indices, results = _aggregate_duplicate_tags(
            tags, values, blocks, aggregator
        )
        result_offsets = np.searchsorted(duplicate_indices, offsets)
        indices = duplicate_indices + np.repeat(
            requests["first"].to_numpy() - offsets[:-1], np.diff(result_offsets)
        )
        columns = [
            requests["block"],
            pack(indices.astype(np.int32), result_offsets),
            pack(results, result_offsets),
            requests["memo"],
        ]
        has_payload = (np.diff(result_offsets) > 0) | requests[
            "memo"
        ].is_valid().to_numpy()
        return pa.table(columns, ["block", "places", "values", "memo"]).filter(
            has_payload
        )

    return LookupResults(
        requests_df.groupBy("bucket").applyInArrow(aggregate_bucket, _RESPONSE_SCHEMA),
        aggregator,
    )


def _aggregate_duplicate_tags(
    tags: np.ndarray,
    values: np.ndarray,
    blocks: np.ndarray,
    aggregator: BucketAggregator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of the tags that occur more than once, and the aggregated result for each."""
    order = np.argsort(tags)
    sizes = np.diff(find_run_starts(tags[order]), append=len(tags))
    duplicates = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    results = aggregator.answer(values[duplicates], blocks[duplicates], sizes).astype(
        aggregator.answer_type
    )
    input_order = np.argsort(duplicates)
    return duplicates[input_order], results[input_order]


def _reduce_and_repeat(
    ufunc: np.ufunc, values: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    return np.repeat(
        ufunc.reduceat(values, np.cumsum(sizes) - sizes, dtype=values.dtype), sizes
    )
