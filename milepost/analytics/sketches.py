"""Approximate aggregations using mergeable sketches, for queries that would otherwise shuffle the full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.analytics.lifecycle import drop_null_incident_ids
from milepost.functions.times import utc_day

# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14

# A KLL sketch of this size retains about 12,000 values, with a rank error below 0.1%.
_KLL_SIZE = 4096

# The error in a road's count is at most about 3.5 * total rows / _MAX_ROADS_TRACKED.
_MAX_ROADS_TRACKED = 10_000
_ROAD_SKETCH_BUCKETS = 256


def build_id_sketches(history: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of IDs per region and day. IDs are hashed first because HLL ignores empty strings."""
    return (
        drop_null_incident_ids(history)
        .groupBy("region", utc_day("date").alias("summary_day"))
        .agg(F.hll_sketch_agg(F.xxhash64("incedent_id"), _HLL_BITS).alias("ids"))
    )


def estimate_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate distinct incidents per region and day, per region, per day and overall, using only the sketches."""
    return (
        sketches.cube("region", "summary_day")
        .agg(
            F.expr(
                "elt(int(grouping_id()) + 1, 'region_day', 'region', 'day', 'total') AS level"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(ids)) AS incidents"),
        )
        .selectExpr("level", "region", "summary_day AS day", "incidents")
    )


def estimate_delay_quantiles(history: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 delay per day and category. Quantiles are reported values, never interpolated."""
    return (
        history.filter("delay IS NOT NULL")
        .groupBy(utc_day("date").alias("day"), "category")
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_bigint("delay", _KLL_SIZE).alias("delays"),
        )
        .withColumn(
            "q", F.kll_sketch_get_quantile_bigint("delays", F.lit([0.5, 0.9, 0.99]))
        )
        .selectExpr("day", "category", "n", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def find_frequent_roads(history: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return estimated counts for roads that make up roughly ``min_share`` or more of the rows with a non-null road.

    The default threshold includes every road at or above 0.5% and none below 0.4%. Sketches are merged in two
    stages so that no single task receives a sketch from every input partition.
    """
    bucket_sketches = (
        history.filter("road IS NOT NULL")
        .select("road", (F.spark_partition_id() % _ROAD_SKETCH_BUCKETS).alias("lane"))
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(road, {_MAX_ROADS_TRACKED}) AS roads"),
            F.count("*").alias("n"),
        )
    )
    # Group by a constant so that empty input yields no rows. A global aggregation fails with no sketches to merge.
    merged_sketch = bucket_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(roads, {_MAX_ROADS_TRACKED}) AS roads"),
        F.sum("n").alias("total"),
    )
    return (
        merged_sketch.selectExpr(
            "total",
            f"inline(approx_top_k_estimate(roads, {_MAX_ROADS_TRACKED})) AS (road, sightings)",
        )
        .filter(F.col("sightings") >= min_share * F.col("total"))
        .select("road", "sightings", "total")
    )
