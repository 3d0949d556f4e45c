"""Queries that run each corpus operator on a full table in a data directory, reducing texts and token ids to digests."""

from pyspark.sql import DataFrame, SparkSession

from milepost.llm.bpe import encode_texts
from milepost.llm.decontamination import flag_contamination
from milepost.llm.exact_dedup import read_duplicates, stream_exact_duplicates
from milepost.llm.jaccard_join import group_near_duplicates
from milepost.llm.language_id import identify_languages, train_language_model
from milepost.llm.quality import score_quality, train_quality_model
from milepost.llm.substring_dedup import remove_repeated_passages
from milepost.llm.tables import held_out, read_corpus_table, repartition_if_few_splits
from milepost.llm.token_store import read_token_store, write_token_store
from milepost.llm.url_filter import count_page_words, classify_urls
from milepost.llm.warc import read_pages, write_warc
from milepost.session import new_run_dir

URL_RULES = """
    VALUES ('allow', 'org', '/'),
           ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'),
           ('block', 'com', '/de/') AS rules (verdict, host, path)
"""

END_OF_DOCUMENT = 1


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded = encode_texts(
        repartition_if_few_splits(read_corpus_table(spark, data_dir, "documents")),
        packed=True,
        decode=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id retained for it. The table is streamed in place."""
    output_dir = new_run_dir(spark, "exact-duplicates")
    # The glob matches either a single file or a directory.
    stream_exact_duplicates(
        spark, f"{data_dir}/{{documents.parquet}}", output_dir
    ).awaitTermination()
    return read_duplicates(spark, output_dir).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the words in its host and path."""
    pages = read_corpus_table(spark, data_dir, "pages")
    classified = classify_urls(
        pages, spark.sql(URL_RULES), count_page_words(repartition_if_few_splits(pages))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word passages and return each document's word counts and remaining-text digest."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives and read them back. Duplicate payloads become revisit records."""
    root = new_run_dir(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), root)
    return read_pages(spark, root).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store and read back each document's offset, token count and checksum."""
    root = new_run_dir(spark, "token-store")
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"), root, END_OF_DOCUMENT
    )
    stored = read_token_store(spark, root, packed=True)
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained without the held-out documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        repartition_if_few_splits(docs), train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained without the held-out labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = score_quality(
        repartition_if_few_splits(docs),
        train_quality_model(docs, labels.filter(~held_out())),
    )
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(repartition_if_few_splits(docs), benchmark)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count at a Jaccard threshold of 0.8 on five-word shingles."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")
