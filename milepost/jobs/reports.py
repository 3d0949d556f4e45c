"""Reports stored as tables partitioned by day. A rerun overwrites the partitions that it covers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.analytics.conditions import build_hourly_conditions
from milepost.analytics.sketches import build_id_sketches
from milepost.sinks.partitioned import Layout, PartitionedTable, partition_by_day


def publish_hourly_conditions(
    observations: DataFrame,
    alerts: DataFrame,
    history: DataFrame,
    cities: DataFrame,
    output: str,
) -> DataFrame:
    """Write weather, alerts and new incidents per city and hour, and return the table."""
    hourly_conditions = build_hourly_conditions(observations, alerts, history, cities)
    return _publish(hourly_conditions, output, partition_by_day("hour"), "city", "hour")


def publish_id_sketches(history: DataFrame, output: str) -> DataFrame:
    """Write a bounded-size sketch of the incident IDs per region and day, and return the table."""
    layout = Layout("day", "summary_day", F.col("summary_day").cast("string"))
    return _publish(build_id_sketches(history), output, layout, "region")


def _publish(df: DataFrame, output: str, layout: Layout, *sort_by: str) -> DataFrame:
    table = PartitionedTable(df.sparkSession, output, dict(df.dtypes), layout, sort_by)
    table.overwrite(df)
    return table.read()
