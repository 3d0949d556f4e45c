"""Exact deduplication as a stateful streaming query over a landing directory of Parquet documents.

The RocksDB state store holds one entry per digest, with no TTL: the id and locator (file path and row index) of the
first document with that digest. It stores no text. When a document matches an entry, both texts are fetched by
locator and compared byte for byte, so a hash collision never merges different texts. State is maintained by a
streaming aggregation, whose partial aggregation shrinks large duplicate groups in each task before the shuffle.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost.llm.frames import (
    Materializer,
    broadcast_if_small,
    select_id_and_text,
    settings,
    text_or_empty,
    exclude_documents,
    working_tables,
)
from milepost.operators.rows import skew_safe_join
from milepost.session import checkpoint
from milepost.sinks import locations

_DOCUMENT_SCHEMA = "doc_id long, text string"
_LEDGER_SCHEMA = "doc_id long, text_hash long, locator struct<file:string,row:long>, digest binary, first_id long, variant string"

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise each partition's database preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Broadcast threshold for the locator hashes to look up (eight bytes each). Above it, the scanned texts are shuffled.
_MAX_BROADCAST_LOCATORS = 2_000_000


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 digest of ``text``, the default state key."""
    return F.unhex(F.sha2(text, 256))


def stream_exact_duplicates(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    *,
    available_now: bool = True,
    files_per_batch: int | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> StreamingQuery:
    """Record every incoming document in the ledger under ``output_path``, to be read by :func:`read_duplicates`.

    With ``available_now``, the query stops after processing the existing files and resumes from its checkpoint on
    restart. Input files must not be changed or removed, because the state references their rows. Each micro-batch
    rereads the earlier files that its hash matches refer to, so a backlog is cheapest in one batch (the default).
    """
    reader = spark.readStream.schema(_DOCUMENT_SCHEMA).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    doc_ref = F.struct(
        "doc_id",
        F.xxhash64(text_or_empty()).alias("text_hash"),
        _row_locator().alias("locator"),
    )
    # Both branches below reuse this shuffle of narrow rows, so each text is read and hashed only once.
    incoming = (
        reader.parquet(landing_path)
        .select(digest(_normalised_text()).alias("digest"), doc_ref.alias("arrival"))
        .repartition("arrival")
    )
    # A replayed batch keeps its original timestamp, so a state entry never changes once created.
    timestamped = incoming.withColumn("batch_time", F.current_timestamp())
    first_seen = timestamped.groupBy("digest").agg(
        F.min(F.struct("batch_time", "arrival"))["arrival"].alias("first")
    )

    def append_to_ledger(batch: DataFrame, _batch_id: int) -> None:
        with working_tables(spark, "exact-duplicates") as materialize:
            batch_df = materialize(batch)
            state_entries = batch_df.filter("first IS NOT NULL").drop("arrival")
            matches = materialize(
                batch_df.filter("first IS NULL")
                .drop("first")
                .join(state_entries, "digest")
            )
            source_docs = spark.read.schema(_DOCUMENT_SCHEMA).parquet(
                landing_path, recursiveFileLookup=True
            )
            verified = _verify_hash_matches(matches, source_docs, materialize)
            verified.write.options(**locations.isolated_write_options()).mode(
                "append"
            ).parquet(f"{output_path}/ledger")

    combined = incoming.unionByName(first_seen, allowMissingColumns=True)
    writer = combined.writeStream.outputMode("update").foreachBatch(append_to_ledger)
    trigger_options = (
        {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    )
    with settings(spark, _ROCKSDB_STATE_CONF):
        return (
            writer.option("checkpointLocation", f"{output_path}/progress")
            .trigger(**trigger_options)
            .start()
        )


def read_duplicates(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the ledger under ``output_path``: one row per document, with the schema of :func:`find_exact_duplicates`."""
    # Deduplicate, because a batch replayed after a restart appends the same rows again.
    ledger = (
        spark.read.schema(_LEDGER_SCHEMA)
        .parquet(locations.ensure_dir(spark, f"{output_path}/ledger"))
        .distinct()
    )
    ledger = ledger.withColumn("group", F.struct("digest", "variant"))
    groups = ledger.groupBy("group").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return skew_safe_join(ledger, groups, "group").selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "digest",
        "first_id",
        "text_hash",
    )


def find_exact_duplicates(
    docs: DataFrame, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Group documents whose full texts are identical after ASCII lowercasing.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``, ``kept``, the
    ``digest`` of the lowercased text, ``first_id`` (the id stored in state for that digest) and ``text_hash``.

    Null texts are treated as empty, and all empty texts form one group. Duplicate rows each count toward the group
    size, and each is ``kept`` if it has the largest id. A row with a null id is kept only if every id in its group is
    null. Other columns are ignored, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    with locations.scratch_folder(spark, "exact-duplicates") as temp_dir:
        select_id_and_text(docs).write.parquet(f"{temp_dir}/landing")
        stream_exact_duplicates(
            spark, f"{temp_dir}/landing", temp_dir, digest=digest
        ).awaitTermination()
        return checkpoint(read_duplicates(spark, temp_dir))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, keeping a single row with the largest id in each group."""
    return exclude_documents(
        docs, find_exact_duplicates(docs).filter("NOT kept"), once=True
    )


def _normalised_text() -> Column:
    """Lowercase only the ASCII letters of the text. For pure ASCII text, ``lower`` is equivalent and much faster."""
    text = text_or_empty()
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def _row_locator() -> Column:
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def _verify_hash_matches(
    matches: DataFrame, source_docs: DataFrame, materialize: Materializer
) -> DataFrame:
    """Compare each incoming document's text with that of its state entry and return the ledger rows.

    On a hash collision, the document's normalised text is stored as ``variant``, which puts it in a separate group.
    """
    is_candidate = F.col("arrival.locator") != F.col("first.locator")
    locators = matches.filter(is_candidate).selectExpr(
        "explode(array(arrival.locator, first.locator)) AS locator"
    )
    files = [row.file for row in locators.select("locator.file").distinct().collect()]
    locator_hashes = broadcast_if_small(
        locators.select(F.xxhash64("locator").alias("mark")), _MAX_BROADCAST_LOCATORS
    )
    texts = materialize(
        source_docs.filter(F.col("_metadata.file_path").isin(files))
        .select(_row_locator().alias("locator"), "text")
        .join(locator_hashes, F.xxhash64("locator") == F.col("mark"), "left_semi")
        .select("locator", _normalised_text().alias("text"))
    )
    text_pairs = (
        matches.filter(is_candidate)
        .join(texts.toDF("own", "own_text"), F.expr("arrival.locator = own"), "left")
        .join(
            texts.toDF("known", "known_text"), F.expr("first.locator = known"), "left"
        )
    )
    is_missing = F.col("own_text").isNull() | F.col("known_text").isNull()
    error_message = F.concat(
        F.lit("A landed file has changed or gone: "), F.col("first.locator.file")
    )
    variant = F.when(is_missing, F.raise_error(error_message)).otherwise(
        F.nullif("own_text", "known_text")
    )
    columns = ["arrival.*", "digest", F.col("first.doc_id").alias("first_id")]
    first_seen = matches.filter(~is_candidate).select(*columns)
    return text_pairs.select(*columns, variant.alias("variant")).unionByName(
        first_seen, allowMissingColumns=True
    )
