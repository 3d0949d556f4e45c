"""Reports on the weather and alert archives."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    slot_start,
    time_slot,
    utc_day,
)
from milepost.operators.rows import latest_per_key, skew_safe_join
from milepost.operators.sequences import RunMerger, with_running_total
from milepost.session import checkpoint

# Inclusive bounds for each measure, in degrees Fahrenheit, mph, miles, fractions, and inches per hour.
VALID_RANGES = {
    "temp": (-130, 140),
    "apparent_temp": (-130, 140),
    "wind_speed": (0, 260),
    "wind_gust": (0, 260),
    "visibility": (0, 10),
    "cloud_cover": (0, 1),
    "precip_prob": (0, 1),
    "precip_intensity": (0, 20),
}
DRIVING_READINGS = ("temp", "wind_speed", "visibility", "precip_intensity")

# An observation older than this is considered stale.
MAX_OBSERVATION_AGE_SECONDS = 2 * HOUR
MAX_FORWARD_FILL_HOURS = 3

_HOURS_PER_CHUNK = 4096

# IANA zone names missing from Java's available zone IDs, mapped to their canonical zones.
_ZONE_ALIASES = {
    "EST": "America/Panama",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def null_if_out_of_range(measure: str) -> Column:
    """Return the ``measure`` column with physically impossible values replaced by null."""
    return F.when(F.col(measure).between(*VALID_RANGES[measure]), F.col(measure))


def audit_readings(observations: DataFrame) -> DataFrame:
    """Count missing, out-of-range and valid readings per city and measure."""

    def build_quality_stats(measure: str) -> Column:
        valid_value = null_if_out_of_range(measure)
        return F.struct(
            F.lit(measure).alias("measure"),
            (F.count("*") - F.count(measure)).alias("missing"),
            (F.count(measure) - F.count(valid_value)).alias("impossible"),
            F.count(valid_value).alias("valid"),
            F.min(valid_value).alias("min_valid"),
            F.max(valid_value).alias("max_valid"),
        )

    per_city = observations.groupBy("city").agg(
        F.array(*map(build_quality_stats, VALID_RANGES)).alias("tallies")
    )
    return per_city.select("city", F.inline("tallies"))


def aggregate_by_local_day(observations: DataFrame) -> DataFrame:
    """Aggregate weather per city and calendar day in each observation's time zone. Unknown zones default to UTC."""
    local_time = F.from_utc_timestamp(
        F.timestamp_seconds("ts"), _timezone_or_utc(observations.sparkSession)
    )
    return (
        observations.withColumns(
            {
                "temp": null_if_out_of_range("temp"),
                "wind_gust": null_if_out_of_range("wind_gust"),
            }
        )
        .groupBy("city", utc_day(local_time).alias("local_day"), "summary")
        .agg(
            F.count("*").alias("n"),
            F.min("temp").alias("low"),
            F.max("temp").alias("high"),
            F.sum("temp").alias("temp_sum"),
            F.count("temp").alias("temps"),
            F.max("wind_gust").alias("gust"),
            F.expr("count_if(nanvl(precip_intensity, 0D) > 0) AS wet"),
        )
        .groupBy("city", "local_day")
        .agg(
            F.sum("n").alias("observations"),
            F.min("low").alias("min_temp"),
            F.max("high").alias("max_temp"),
            F.expr("try_divide(sum(temp_sum), sum(temps)) AS mean_temp"),
            F.max("gust").alias("max_gust"),
            F.sum("wet").alias("wet_observations"),
            F.expr(
                "min(struct(summary IS NULL, -n, summary)).summary AS usual_summary"
            ),
        )
    )


def get_latest_hourly_readings(observations: DataFrame) -> DataFrame:
    """Return the latest driving-related readings per city and ``slot`` (hours since the epoch)."""
    readings = observations.select(
        "city", time_slot("ts", HOUR).alias("slot"), "ts", *DRIVING_READINGS
    )
    return latest_per_key(readings, ["city", "slot"], ["ts"])


def resample_hourly(observations: DataFrame) -> DataFrame:
    """Resample each city's readings hourly. Gaps are forward-filled for ``MAX_FORWARD_FILL_HOURS``, then null."""
    next_slot = F.lead("slot").over(Window.partitionBy("city").orderBy("slot"))
    age = F.col("age")
    chunk_start = F.col("first_age")
    state = (
        F.when(age == 0, "observed")
        .when(age <= MAX_FORWARD_FILL_HOURS, "carried")
        .otherwise("missing")
    )
    filled_cols = [
        F.when(age <= MAX_FORWARD_FILL_HOURS, F.col(name)).alias(name)
        for name in ("source_ts", *DRIVING_READINGS)
    ]
    return (
        get_latest_hourly_readings(observations)
        .withColumnRenamed("ts", "source_ts")
        .withColumn("gap", F.coalesce(next_slot - F.col("slot") - 1, F.lit(0)))
        # Explode gaps in two stages to keep the array size bounded, even for a gap of centuries.
        .withColumn(
            "first_age", F.explode(F.sequence(F.lit(0), "gap", F.lit(_HOURS_PER_CHUNK)))
        )
        .withColumn(
            "age",
            F.explode(
                F.sequence(
                    chunk_start, F.least("gap", chunk_start + _HOURS_PER_CHUNK - 1)
                )
            ),
        )
        .select(
            "city",
            slot_start(F.col("slot") + age, HOUR).alias("hour"),
            state.alias("state"),
            *filled_cols,
        )
    )


def find_precipitation_periods(observations: DataFrame) -> DataFrame:
    """Find periods of continuous precipitation per city. A dry reading or a long gap in the data ends a period."""

    def is_same_run(previous: Column, current: Column) -> Column:
        return (previous["wet"] == current["wet"]) & (
            current["ts"] - previous["ts"] <= MAX_OBSERVATION_AGE_SECONDS
        )

    merger = RunMerger(
        ["city"],
        is_same_run,
        measures={"observations": F.sum, "peak": F.max, "frozen": F.max},
    )
    readings = observations.dropna(subset="precip_intensity").selectExpr(
        "city",
        "ts",
        "precip_intensity > 0 AS wet",
        "1L AS observations",
        "struct(precip_intensity AS intensity, -ts AS earliness) AS peak",
        "(precip_type IN ('snow', 'sleet')) IS TRUE AS frozen",
    )
    daily_runs = merger.stitch(
        merger.pieces(readings, F.struct("ts", "wet")), time_slot("first.ts", DAY)
    )
    return (
        merger.stitch(daily_runs)
        .filter("first.wet")
        .selectExpr(
            "city",
            "first.ts AS start_ts",
            "last.ts AS end_ts",
            "observations",
            "peak.intensity AS peak_intensity",
            "-peak.earliness AS peak_ts",
            "frozen",
        )
    )


def get_valid_alert_intervals(alerts: DataFrame) -> DataFrame:
    """Return alerts that expire after they start, adding ``start`` and ``stop`` in epoch microseconds."""
    bounds = {
        "start": F.try_multiply("ts", F.lit(MICROS_PER_SECOND)),
        "stop": F.unix_micros("expires"),
    }
    return alerts.withColumns(bounds).filter("stop > start")


def merge_alert_intervals(alerts: DataFrame) -> DataFrame:
    """Merge each city's overlapping or adjacent alert intervals into periods.

    Uses a sweep line with +1 at each alert's start and -1 at its stop. A period ends when the running total
    returns to zero after all events at that timestamp have been applied.
    """
    distinct_alerts = checkpoint(
        get_valid_alert_intervals(alerts)
        .select("city", "start", "stop", "title", "uri")
        .distinct()
    )
    deltas = (
        distinct_alerts.selectExpr(
            "city", "stack(2, start, 1, stop, -1) AS (at, change)"
        )
        .groupBy("city", "at")
        .agg(F.sum("change").alias("change"))
    )
    hour_bucket = time_slot(F.timestamp_micros("at"), HOUR)
    active_counts = checkpoint(
        with_running_total(
            deltas, ["city"], "at", hour_bucket, F.col("change"), "in_force"
        )
    )
    period_ids = with_running_total(
        active_counts,
        ["city"],
        "at",
        hour_bucket,
        F.expr("int(in_force = 0)"),
        "period",
    )
    return (
        skew_safe_join(
            distinct_alerts,
            period_ids.withColumnRenamed("at", "start"),
            ["city", "start"],
        )
        .groupBy("city", "period")
        .agg(
            F.expr("timestamp_micros(min(start)) AS started"),
            F.expr("timestamp_micros(max(stop)) AS ended"),
            F.count("*").alias("alerts"),
            F.count_distinct("title").alias("titles"),
            F.max("in_force").alias("max_concurrent"),
        )
        .drop("period")
    )


def _timezone_or_utc(spark: SparkSession) -> Column:
    """Return ``timezone`` if it is an IANA name, otherwise UTC.

    Spark itself also accepts offsets and abbreviations, and raises on any other value.
    """
    zone_ids = spark._jvm.java.lang.String.join(
        ",", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    zone_literals = ", ".join(
        f"'{name}'" for name in zone_ids if not name.startswith("SystemV/")
    )
    alias_clauses = " ".join(
        f"WHEN timezone = '{name}' THEN '{zone}'"
        for name, zone in _ZONE_ALIASES.items()
    )
    return F.expr(
        f"CASE WHEN timezone IN ({zone_literals}) THEN timezone {alias_clauses} ELSE 'UTC' END"
    )
