"""Reports on the weather and alert archives."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import weather
from milepost.sources.tables import read_table


def weather_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and out-of-range readings per city and measure.

    Readings are validated against :data:`milepost.analytics.weather.VALID_RANGES`.
    """
    return weather.audit_readings(read_table(spark, data_dir, "weather_archive"))


def weather_daily_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each city's weather by local calendar day.

    Days use each observation's time zone, falling back to UTC if it is unknown. Out-of-range readings are excluded.
    """
    return weather.aggregate_by_local_day(
        read_table(spark, data_dir, "weather_archive")
    )


def weather_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's readings to a continuous hourly series, forward-filling short gaps.

    ``state`` is ``observed``, ``carried`` (forward-filled from up to three hours earlier) or ``missing``.
    """
    return weather.resample_hourly(read_table(spark, data_dir, "weather_archive"))


def precipitation_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's continuous periods of rain, sleet or snow.

    Returns one row per period with its peak. A dry reading or a gap of more than two hours ends a period.
    """
    return weather.find_precipitation_periods(
        read_table(spark, data_dir, "weather_archive")
    )


def alert_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each city had an active alert.

    Overlapping or adjacent alerts are merged into one period, regardless of title. ``max_concurrent`` is the maximum
    number of alerts active at once.
    """
    return weather.merge_alert_intervals(read_table(spark, data_dir, "alert_archive"))
