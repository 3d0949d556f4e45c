"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, decontamination and tokenization.

Run with ``python corpus_pipeline.py DATA OUTPUT``. This is the entry point for the ``milepost.llm`` package.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from milepost.llm.bpe import encode_texts
from milepost.llm.decontamination import drop_contaminated
from milepost.llm.exact_dedup import drop_exact_duplicates
from milepost.llm.jaccard_join import drop_near_duplicates
from milepost.llm.quality import drop_low_quality, train_quality_model
from milepost.llm.tables import held_out, read_corpus_table, repartition_if_few_splits
from milepost.session import build_session, new_run_dir
from milepost.sinks import locations


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labels in ``sf_dir`` and drop the documents it rejects."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(~held_out())
    return drop_low_quality(
        repartition_if_few_splits(docs), train_quality_model(docs, train_labels)
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest id in each group."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(
        repartition_if_few_splits(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as little-endian 32-bit token ids, with SHA-256 hashes of the ids and the decoded text."""
    return encode_texts(
        repartition_if_few_splits(docs), packed=True, decode=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


STAGES = [
    ("quality_filter", quality_filter),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the output of the final stage.

    Each stage writes Parquet under ``output`` (by default a new run directory in the shared directory), which the
    next stage reads back. Rerunning with the same ``output`` reuses the results of completed stages.

    Every stage treats null text as empty, processes text without truncation, and returns no rows for empty input.
    Filter stages pass all columns through unchanged, regardless of name. They identify rows by id and text, so a
    null or duplicate id does not affect other rows, and deduplication keeps one copy of a repeated row.
    """
    output = output or new_run_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        attempt_dirs = [
            f"{output}/{name}/{attempt}"
            for attempt in locations.list_dir(spark, f"{output}/{name}")
        ]
        stage_path = next(
            (
                attempt
                for attempt in attempt_dirs
                if "_SUCCESS" in locations.list_dir(spark, attempt)
            ),
            None,
        )
        if stage_path is None:
            stage_path = f"{output}/{name}/attempt-{len(attempt_dirs) + 1}"
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the final document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="the folder that receives each stage's rows")
    args = parser.parse_args()
    encoded = run(build_session(), args.data, args.output)
    encoded.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
