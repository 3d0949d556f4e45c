"""Batch and streaming readers for Parquet tables with declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from milepost import schemas

# Maps each column that holds whole documents to its table's unique ID column.
_TEXT_COLUMNS = {"body": "response_id", "content": "file_id", "payload": "document_id"}


def read_parquet(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read the columns in ``schema`` from the Parquet file or directory at ``path``."""
    return repartition_documents(
        spark.read.schema(schemas.to_ddl(schema)).parquet(path).selectExpr(*schema)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, table_path(data_dir, name), schemas.TABLES[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: schemas.Schema,
    max_files_per_batch: int = 1000,
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, splitting any backlog across micro-batches."""
    return (
        spark.readStream.schema(schemas.to_ddl(schema))
        .options(recursiveFileLookup=True, maxFilesPerTrigger=max_files_per_batch)
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        .option("maxFileAge", "36500d")
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream table ``name`` in place. The glob pattern matches either a single file or a directory."""
    return read_landing_stream(
        spark, f"{data_dir}/{{{name}.parquet}}", schemas.TABLES[name]
    )


def repartition_documents(df: DataFrame) -> DataFrame:
    """Repartition documents across all cores if there are too few input splits to keep them busy.

    Documents compress so well that a single split can be expensive to parse. Large tables already have
    enough splits and are not shuffled.
    """
    id_cols = [
        id_col
        for text_col, id_col in _TEXT_COLUMNS.items()
        if {text_col, id_col} <= set(df.columns)
    ]
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *id_cols) if id_cols and has_few_splits(df) else df
    )


def has_few_splits(df: DataFrame) -> bool:
    """Return whether scanning ``df`` would use at most half of the session's cores."""
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )
