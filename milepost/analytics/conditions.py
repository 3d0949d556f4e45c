"""Cross-feed reports that join incidents to the weather observations and alerts of their nearest city."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.analytics.geography import assign_incidents_to_cities
from milepost.analytics.weather import (
    DRIVING_READINGS,
    MAX_OBSERVATION_AGE_SECONDS,
    get_valid_alert_intervals,
    get_latest_hourly_readings,
    null_if_out_of_range,
)
from milepost.functions.times import DAY, HOUR, MICROS_PER_SECOND, slot_start, time_slot
from milepost.operators.temporal import (
    MIN_TIME_MICROS,
    as_of_join,
    join_intervals_to_tiles,
)
from milepost.session import checkpoint

# Driving weather categories in priority order. The first match applies; hours with no match are "fair".
WEATHER_CATEGORIES = {
    "freezing": "precip_intensity > 0 AND temp <= 32",
    "heavy_rain": "precip_intensity >= 0.1D",
    "light_rain": "precip_intensity > 0",
    "fog": "visibility < 2",
    "wind": "wind_speed >= 20",
}

_INCIDENT_TOTALS = ("incidents", "accidents", "total_delay")


def classify_weather() -> Column:
    """Return the weather category for a row's driving readings, or ``unknown`` if any is missing or invalid."""
    category = F.when(null_if_out_of_range("temp").isNull(), "unknown")
    for reading in map(F.col, ("wind_speed", "visibility", "precip_intensity")):
        category = category.when(
            reading.isNull() | F.isnan(reading) | (reading < 0), "unknown"
        )
    for name, condition in WEATHER_CATEGORIES.items():
        category = category.when(F.expr(condition), name)
    return category.otherwise("fair")


def join_onset_weather(
    history: DataFrame, cities: DataFrame, observations: DataFrame
) -> DataFrame:
    """As-of join each incident to its nearest city's latest weather observation in the two hours before onset."""
    incidents = checkpoint(
        assign_incidents_to_cities(history, cities, "first_seen", "category").drop(
            "distance_km"
        )
    )
    readings = observations.selectExpr(
        "city",
        "ts AS weather_ts",
        "summary",
        "temp",
        "wind_speed",
        "visibility",
        "precip_type",
        "precip_intensity",
    )
    return as_of_join(
        incidents,
        readings,
        "city",
        "first_seen",
        "weather_ts",
        MAX_OBSERVATION_AGE_SECONDS,
    )


def aggregate_city_hours(
    observations: DataFrame, history: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return one row per city and observed hour (``slot``) with the latest readings and totals for new incidents."""
    incident_totals = (
        assign_incidents_to_cities(
            history, cities, "first_seen", "category", "max_delay"
        )
        .groupBy("city", time_slot("first_seen", HOUR).alias("slot"))
        .agg(
            F.count("*").alias("incidents"),
            F.count_if(F.col("category") == "Accident").alias("accidents"),
            F.sum("max_delay").alias("total_delay"),
        )
    )
    city_hours = (
        get_latest_hourly_readings(observations)
        .drop("ts")
        .join(incident_totals, ["city", "slot"], "left")
    )
    return city_hours.fillna(0, _INCIDENT_TOTALS)


def build_hourly_conditions(
    observations: DataFrame, alerts: DataFrame, history: DataFrame, cities: DataFrame
) -> DataFrame:
    """Extend :func:`aggregate_city_hours` with ``under_alert``: whether an alert was active at the start of the hour.

    Alerts are aggregated to the latest expiry per starting hour, then carried forward with a running maximum per
    city. Long or overlapping alerts therefore cause no row fan-out, and a window partition has at most two rows
    per hour.
    """
    first_hour = F.ceil(F.col("ts") / HOUR).alias("slot")
    alert_expiries = alerts.groupBy("city", first_hour).agg(
        F.max("expires").alias("expires")
    )
    latest_expiry = F.max("expires").over(Window.partitionBy("city").orderBy("slot"))
    return (
        aggregate_city_hours(observations, history, cities)
        .unionByName(alert_expiries, allowMissingColumns=True)
        .withColumn("expires", latest_expiry)
        .filter("incidents IS NOT NULL")
        .withColumn("hour", slot_start("slot", HOUR))
        .withColumn("under_alert", (F.col("expires") > F.col("hour")).eqNullSafe(True))
        .select("city", "hour", *DRIVING_READINGS, *_INCIDENT_TOTALS, "under_alert")
    )


def compute_incident_rate_by_weather(
    observations: DataFrame, history: DataFrame, cities: DataFrame
) -> DataFrame:
    """Compute new incidents per city-hour for each weather category, and the ratio to the fair-weather rate."""
    return (
        aggregate_city_hours(observations, history, cities)
        .groupBy(classify_weather().alias("weather"))
        .agg(
            F.count("*").alias("city_hours"),
            F.sum("incidents").alias("incidents"),
            F.sum("accidents").alias("accidents"),
            F.expr("sum(incidents) / count(*) AS rate"),
        )
        # There are at most seven categories, so collecting them into one row is safe.
        .selectExpr(
            "collect_list(struct(*)) AS kinds",
            "max(if(weather = 'fair', rate, NULL)) AS fair_rate",
        )
        .selectExpr("inline(kinds)", "fair_rate")
        .selectExpr("* EXCEPT (fair_rate)", "try_divide(rate, fair_rate) AS rate_ratio")
    )


def count_incidents_by_alert_window(
    alerts: DataFrame, history: DataFrame, cities: DataFrame
) -> DataFrame:
    """Count incidents that started in each alert window, started in that window a day earlier, or were already open.

    The already-open count is the number that started before the window minus the number last seen before it.
    """
    alert_key = ("city", "ts", "expires")
    day_micros = DAY * MICROS_PER_SECOND
    intervals = get_valid_alert_intervals(
        alerts.select(*alert_key).distinct()
    ).selectExpr(
        *alert_key,
        f"""stack(3, 'during', start, stop,
                     'day_before', start - {day_micros}, stop - {day_micros},
                     'until', {MIN_TIME_MICROS}, start) AS (span, start, stop)""",
    )
    events = assign_incidents_to_cities(
        history, cities, "first_seen", "last_seen", "max_delay"
    ).selectExpr(
        "city",
        """stack(2, unix_micros(first_seen), 1, 0, max_delay,
                    unix_micros(last_seen), 0, 1, NULL) AS (at, begun, ended, delay)""",
    )
    return (
        join_intervals_to_tiles(
            intervals, events, "city", {"begun": F.sum, "ended": F.sum, "delay": F.max}
        )
        .fillna(0, ["begun", "ended"])
        .groupBy(*alert_key)
        .agg(
            F.expr("sum(begun) FILTER (WHERE span = 'during') AS began"),
            F.expr("sum(begun) FILTER (WHERE span = 'day_before') AS began_day_before"),
            F.expr("sum(begun - ended) FILTER (WHERE span = 'until') AS already_open"),
            F.expr("max(delay) FILTER (WHERE span = 'during') AS max_delay"),
        )
    )
