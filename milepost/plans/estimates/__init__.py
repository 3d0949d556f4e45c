"""Approximate aggregations and machine learning queries."""

from pyspark.sql import DataFrame, SparkSession

from milepost.analytics import sketches
from milepost.analytics.conditions import build_hourly_conditions
from milepost.jobs.reports import publish_id_sketches
from milepost.models.duration import backtest_durations
from milepost.models.magnitude import backtest_and_fill_magnitudes
from milepost.models.regimes import fit_and_assign_regimes
from milepost.models.risk import backtest_risk
from milepost.session import new_run_dir
from milepost.sources.tables import read_table, read_tables


def distinct_incidents_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct incident counts by region and day, with rollups, from stored sketches.

    ``level`` is ``region_day``, ``region``, ``day`` or ``total``. The standard error is under 1%.
    """
    history = read_table(spark, data_dir, "incident_history")
    return sketches.estimate_distinct_ids(
        publish_id_sketches(history, new_run_dir(spark, "id-summaries"))
    )


def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of delay per day and category.

    Each of ``p50``, ``p90`` and ``p99`` is a reported delay with a rank error within about 0.1%.
    """
    return sketches.estimate_delay_quantiles(
        read_table(spark, data_dir, "incident_history")
    )


def frequent_roads_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent roads (heavy hitters) in the incident history, with estimated counts.

    Among rows that have a road, every road with a share of at least 0.5% is listed, and none below 0.4%.
    """
    return sketches.find_frequent_roads(read_table(spark, data_dir, "incident_history"))


def incident_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an incident duration model and score recent incidents from their first observation.

    The last four days are held out of training. One row per incident that began in the first three of them.
    """
    return backtest_durations(
        read_table(spark, data_dir, "incident_history"),
        new_run_dir(spark, "duration-model"),
    )


def magnitude_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a magnitude model, score recent incidents, and impute magnitudes reported as Unknown.

    The last four days are held out of training. ``role`` is ``test`` for labelled holdout incidents and ``fill``
    for Unknown incidents of any date.
    """
    history = read_table(spark, data_dir, "incident_history")
    return backtest_and_fill_magnitudes(history, new_run_dir(spark, "magnitude-model"))


def incident_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the probability that an incident begins near a city in the next hour, and score recent hours.

    The last four days are held out of training. One row per city and hour of the first three, with the actual outcome.
    """
    tables = read_tables(
        spark,
        data_dir,
        "weather_archive",
        "alert_archive",
        "incident_history",
        "cities",
    )
    return backtest_risk(
        build_hourly_conditions(*tables), new_run_dir(spark, "risk-model")
    )


def weather_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster driving weather into six regimes, and assign every valid observation to one.

    The features are temperature, wind, visibility, cloud cover and precipitation. Regimes are numbered from 0.
    """
    return fit_and_assign_regimes(
        read_table(spark, data_dir, "weather_archive"), new_run_dir(spark, "regimes")
    )
