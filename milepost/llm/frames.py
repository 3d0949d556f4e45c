"""Shared DataFrame helpers for corpus operators: temporary tables, size-checked broadcasts, sampling and filtering."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.sinks.locations import scratch_folder

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_hash() -> Column:
    """Return a 32-bit hash of id and text, used to distribute and order rows with duplicate or null ids."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 32)


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def working_tables(spark: SparkSession, job: str) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame to shared storage and reads it back. Tables are deleted on exit.

    A materialized table survives executor loss, so its upstream shuffle files are cleaned up immediately.
    """
    with scratch_folder(spark, job) as temp_dir:

        def materialize(df: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{uuid.uuid4().hex}"
            with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
                df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield materialize


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows; larger inputs are shuffled. Assumes narrow rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def sample_stratified(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, with an equal quota for each value of the ``stratum`` column.

    Rows are selected by the hash column ``draw``, so the sample is independent of partitioning.
    Each stratum is prefiltered to about twice its quota before the rows are shuffled.
    """
    stratum_counts = (
        df.groupBy("stratum").count().orderBy("stratum").limit(max_rows + 1).collect()
    )
    if len(stratum_counts) > max_rows:
        raise ValueError(
            f"A sample of {max_rows} rows can't hold one row of each class."
        )
    if not stratum_counts:
        return df.limit(0)
    quota = max_rows // len(stratum_counts)
    stratum_size = F.create_map(
        *[F.lit(value) for pair in stratum_counts for value in pair]
    )[F.col("stratum")]
    prefiltered = df.filter(F.pmod("draw", stratum_size) < 2 * quota).distinct()
    row_num = F.row_number().over(
        Window.partitionBy("stratum").orderBy("draw", *df.columns)
    )
    return (
        prefiltered.withColumn("place", row_num)
        .filter(F.col("place") <= quota)
        .drop("place")
    )


def exclude_documents(
    docs: DataFrame, exclusions: DataFrame, once: bool = False
) -> DataFrame:
    """Anti-join ``docs`` against ``exclusions`` on ``doc_id`` and ``text_hash``.

    ``text_hash`` is the ``xxhash64`` of the text and distinguishes rows with duplicate or null ids. With ``once``,
    the result is also deduplicated on that key.
    """
    key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    remaining = keyed.join(
        exclusions.select(F.struct("doc_id", "text_hash").alias("key")),
        "key",
        "left_anti",
    )
    if once:
        row_num = F.row_number().over(Window.partitionBy("key").orderBy("key"))
        remaining = remaining.withColumn("place", row_num).filter("place = 1")
    return remaining.select("row.*")
