"""Traffic reports that aggregate the incident history by day, hour, region and road."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from milepost.analytics.lifecycle import (
    REGION_INCIDENT_KEY,
    at_onset,
    drop_null_incident_ids,
    is_within_max_gap,
)
from milepost.functions import total
from milepost.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    floor_time,
    hour_of_day,
    time_slot,
    utc_day,
)
from milepost.operators.temporal import with_trailing_window

CATEGORY_GROUPS = {
    "accidents": ("Accident",),
    "jams": ("Jam",),
    "closures": ("Lane Closed", "Road Closed"),
    "weather": ("Fog", "Rain", "Ice", "Wind", "Flooding"),
}


def build_daily_rollup(history: DataFrame) -> DataFrame:
    """Roll up sightings, incidents and delay from day, region and category (level 3) to a grand total (level 0)."""
    group_cols = ("day", "region", "category")
    per_incident = (
        drop_null_incident_ids(history)
        .groupBy(*REGION_INCIDENT_KEY, "date")
        .agg(F.min("category").alias("category"), F.max("delay").alias("delay"))
        .withColumn("day", utc_day("date"))
        .groupBy(*group_cols, "incedent_id")
        .agg(
            F.count("*").alias("sightings"),
            F.sum(F.col("delay").cast("double")).alias("delay_sum"),
            F.count("delay").alias("delays"),
            F.max("delay").alias("max_delay"),
        )
    )
    totals = per_incident.rollup(*group_cols).agg(
        (len(group_cols) - F.bit_count(F.grouping_id())).alias("level"),
        F.sum("sightings").alias("sightings"),
        F.count_distinct("incedent_id").alias("incidents"),
        F.try_divide(F.sum("delay_sum"), F.sum("delays")).alias("mean_delay"),
        F.max("max_delay").alias("max_delay"),
    )
    return totals.select(
        "level", *group_cols, "sightings", "incidents", "mean_delay", "max_delay"
    )


def rank_roads_by_delay(history: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` roads per day, ranked by the sum of each incident's peak delay on that day."""
    road_totals = (
        drop_null_incident_ids(history)
        .filter("road IS NOT NULL AND delay > 0")
        .groupBy(utc_day("date").alias("day"), "road", "incedent_id")
        .agg(F.max("delay").alias("peak"))
        .groupBy("day", "road")
        .agg(F.sum("peak").alias("total_delay"), F.count("*").alias("incidents"))
    )
    daily_totals = road_totals.groupBy("day").agg(
        F.sum(F.col("total_delay").cast("double")).alias("day_delay")
    )
    rank_window = Window.partitionBy("day").orderBy(F.desc("total_delay"), "road")
    return (
        road_totals.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(daily_totals, "day")
        .selectExpr(
            "day",
            "place",
            "road",
            "total_delay",
            "incidents",
            "total_delay / day_delay AS day_share",
        )
    )


def compute_delay_trend(history: DataFrame) -> DataFrame:
    """Compute open incidents and total delay per region and snapshot, with the delay's rolling 1h mean and delta."""
    snapshot_totals = (
        drop_null_incident_ids(history)
        .groupBy(*REGION_INCIDENT_KEY, "date")
        .agg(F.max("delay").alias("delay"), F.max("length").alias("length"))
        .groupBy("region", "date")
        .agg(
            F.count("*").alias("incidents"),
            F.coalesce(F.sum("delay"), F.lit(0)).alias("total_delay"),
            F.coalesce(F.sum("length"), F.lit(0)).alias("total_length"),
        )
    )

    def build_trend_columns(window: WindowSpec) -> dict[str, Column]:
        hour_window = window.rangeBetween(
            1 - HOUR * MICROS_PER_SECOND, Window.currentRow
        )
        delay_change = F.col("total_delay") - F.lag("total_delay").over(window)
        return {
            "hour_snapshots": F.count("*").over(hour_window),
            "hour_mean_delay": F.avg("total_delay").over(hour_window),
            "delay_change": F.when(
                is_within_max_gap(F.lag("date").over(window), "date"), delay_change
            ),
        }

    return with_trailing_window(
        snapshot_totals, ["region"], "date", HOUR, build_trend_columns
    )


def build_weekly_profile(history: DataFrame) -> DataFrame:
    """Count incident starts per region, weekday (Monday is 1) and hour, broken down by category group."""
    category_counts = [
        F.count_if(F.col("category").isin(*labels)).alias(group)
        for group, labels in CATEGORY_GROUPS.items()
    ]
    return (
        drop_null_incident_ids(history)
        .groupBy(*REGION_INCIDENT_KEY)
        .agg(F.min("date").alias("began"), at_onset("category"))
        .groupBy(
            "region",
            (F.weekday(utc_day("began")) + 1).alias("weekday"),
            hour_of_day("began").alias("hour"),
        )
        .agg(F.count("*").alias("incidents"), *category_counts)
        .withColumn("others", F.col("incidents") - total(map(F.col, CATEGORY_GROUPS)))
        .withColumn(
            "region_share",
            F.col("incidents") / F.sum("incidents").over(Window.partitionBy("region")),
        )
    )


def find_bottlenecks(history: DataFrame, min_days: int = 3) -> DataFrame:
    """Find road segments, by direction, that have jams on at least ``min_days`` days."""
    segment_cols = ["road", "from_street", "to_street"]
    jams = (
        history.filter("category = 'Jam'")
        .dropna(subset=["incedent_id", *segment_cols])
        .groupBy(
            *segment_cols,
            "incedent_id",
            time_slot("date", DAY).alias("day"),
            hour_of_day("date").alias("hour")
        )
        .agg(F.max("delay").alias("delay"))
    )
    # Each segment gets one row per day, one row per hour of the day, and one total row.
    segment_stats = jams.groupingSets(
        [[*segment_cols, "day"], [*segment_cols, "hour"], segment_cols],
        *segment_cols,
        "day",
        "hour"
    ).agg(F.count_distinct("incedent_id").alias("ids"), F.max("delay").alias("delay"))
    # Gaps and islands: day minus row number is constant across consecutive days.
    streak_id = F.col("day") - F.row_number().over(
        Window.partitionBy(*segment_cols).orderBy("day")
    )
    return (
        segment_stats.withColumn("streak", streak_id)
        .withColumn(
            "streak_days",
            F.count("day").over(Window.partitionBy(*segment_cols, "streak")),
        )
        .groupBy(*segment_cols)
        .agg(
            F.count("day").alias("days"),
            F.max("streak_days").alias("longest_streak"),
            F.max("ids").alias("incidents"),
            F.expr(
                "min_by(hour, struct(-ids, hour)) FILTER (WHERE hour IS NOT NULL) AS peak_hour"
            ),
            F.max("delay").alias("max_delay"),
        )
        .filter(F.col("days") >= min_days)
    )


def find_anomalous_hours(
    history: DataFrame, min_incidents: int = 5, factor: int = 3
) -> DataFrame:
    """Find hours when a region's incident count exceeds ``factor`` times its same-hour median over the prior week.

    Hours without incidents have no row and count as 0, so the seven-day median is the fourth-largest count.
    """
    hourly_counts = (
        drop_null_incident_ids(history)
        .groupBy("region", floor_time("date", HOUR).alias("hour"))
        .agg(F.count_distinct("incedent_id").alias("incidents"))
        .withColumn("day", time_slot("hour", DAY))
    )
    prior_week_window = (
        Window.partitionBy("region", hour_of_day("hour"))
        .orderBy("day")
        .rangeBetween(-7, -1)
    )
    first_day = history.agg(time_slot(F.min("date"), DAY)).scalar()
    week_max, week_median = (
        F.coalesce(F.get("week", index), F.lit(0)) for index in (0, 3)
    )
    return (
        hourly_counts.withColumn(
            "week",
            F.sort_array(
                F.collect_list("incidents").over(prior_week_window), asc=False
            ),
        )
        .filter(F.col("day") >= first_day + 7)
        .select(
            "region",
            "hour",
            "incidents",
            week_median.alias("baseline"),
            week_max.alias("week_max"),
        )
        .filter(
            (F.col("incidents") >= min_incidents)
            & (F.col("incidents") > factor * F.col("baseline"))
        )
    )
