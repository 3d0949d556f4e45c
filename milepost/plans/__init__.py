"""Named queries: functions of ``(spark, data_dir)`` that run a job or report over a directory of tables.

The directory holds each table in :data:`milepost.schemas.TABLES` as ``<name>.parquet``. Queries write any output
to a new directory under ``spark.checkpoint.dir``; to choose the output path, call the job directly.

Most queries have an adjacent ``.sql`` file with the equivalent DuckDB statement. See :mod:`.statements`.
"""
