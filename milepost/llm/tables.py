"""Helpers for reading corpus tables from a data directory, and a deterministic train/holdout split of documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input splits would leave most of them idle. Large tables aren't shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) >= parallelism
        or 2 * df.select(F.spark_partition_id()).distinct().count() > parallelism
    ):
        return df
    return df.repartition(parallelism)


def held_out() -> Column:
    """Return a predicate for the third of documents held out from training. It is false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
