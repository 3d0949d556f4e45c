"""Predict the probability that an incident begins near a city in the next hour, using logistic regression.

The features are the city's incident history, the current hour's weather and alerts, and calendar fields. None of
them uses data from after the end of the hour.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.analytics.conditions import WEATHER_CATEGORIES, classify_weather
from milepost.functions.times import HOUR, hour_of_day, utc_day
from milepost.models.features import (
    HOLDOUT_DAYS,
    SETTLING_DAYS,
    days_before,
    one_hot,
    build_training_examples,
    assemble_vector,
)
from milepost.session import checkpoint


def build_risk_examples(conditions: DataFrame) -> DataFrame:
    """Return features per city-hour and the ``actual`` label: whether the next hour had an incident, if known."""
    city_window = Window.partitionBy("city").orderBy("hour")
    next_is_adjacent = (
        F.unix_seconds(F.lead("hour").over(city_window)) - F.unix_seconds("hour")
        == HOUR
    )
    return conditions.select(
        "city",
        "hour",
        "incidents",
        "under_alert",
        F.when(next_is_adjacent, F.lead("incidents").over(city_window) > 0).alias(
            "actual"
        ),
        F.count("*").over(city_window).alias("hours"),
        F.count_if(F.col("incidents") > 0).over(city_window).alias("busy_hours"),
        classify_weather().alias("weather"),
        hour_of_day("hour").alias("hour_of_day"),
        (F.weekday(utc_day("hour")) >= 5).alias("weekend"),
    )


def train_risk_model(examples: DataFrame, model_path: str) -> None:
    """Fit on labeled examples and save the model to ``model_path``, which must not exist."""
    training = build_training_examples(
        examples, _features(), F.col("actual"), prior=[0.0, 1.0]
    )
    LogisticRegression(family="binomial", regParam=1e-3, maxIter=30, tol=1e-4).fit(
        training
    ).save(model_path)


def predict_risk(examples: DataFrame, model_path: str) -> DataFrame:
    """Add ``risk``, the predicted probability of an incident in the next hour."""
    scored = LogisticRegressionModel.load(model_path).transform(
        examples.select("*", assemble_vector(_features()))
    )
    return scored.select(
        *examples.columns, vector_to_array(F.col("probability"))[1].alias("risk")
    )


def backtest_risk(conditions: DataFrame, model_path: str) -> DataFrame:
    """Train on pre-holdout city-hours and score the holdout set. If the training set is empty, the risk is 0.5."""
    city_hours = checkpoint(build_risk_examples(conditions))
    days_ago = days_before(city_hours.agg(F.max("hour")).scalar(), "hour")
    examples = city_hours.filter(F.col("actual").isNotNull()).withColumn(
        "days_ago", days_ago
    )
    training = examples.filter(F.col("days_ago") > HOLDOUT_DAYS)
    holdout = examples.filter(F.col("days_ago") <= HOLDOUT_DAYS).filter(
        F.col("days_ago") > SETTLING_DAYS
    )
    train_risk_model(training, model_path)
    return predict_risk(holdout, model_path).select("city", "hour", "actual", "risk")


def _features() -> list[Column]:
    """Return the feature columns, including the city's hourly incident log-odds, smoothed for short histories."""
    incident_log_odds = F.log(
        (F.col("busy_hours") + 0.5) / (F.col("hours") - F.col("busy_hours") + 2)
    )
    categorical = [
        *one_hot("weather", [*WEATHER_CATEGORIES, "unknown"]),
        *one_hot("hour_of_day", range(24)),
    ]
    return [
        incident_log_odds,
        F.log1p("incidents"),
        F.col("under_alert"),
        F.col("weekend"),
        *categorical,
    ]
