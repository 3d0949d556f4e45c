"""Predict an incident's duration from its first observation.

Durations span orders of magnitude, so the model is a ridge regression on log duration. It is
fitted with the normal equation solver, which takes one pass over the incidents.
"""

import math

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.feeds import INCIDENTS
from milepost.functions.codes import CATEGORIES, MAGNITUDES
from milepost.functions.times import (
    MICROS_PER_MINUTE,
    MINUTE,
    micros_between,
    parse_zoned_time,
)
from milepost.models.features import (
    HOLDOUT_DAYS,
    SETTLING_DAYS,
    incident_onsets,
    log_size_features,
    one_hot,
    build_training_examples,
    assemble_vector,
)
from milepost.session import checkpoint

_MIN_DURATION_MINUTES = INCIDENTS.interval_seconds / MINUTE
_MAX_DURATION_MINUTES = 10 * 365 * 24 * 60


def train_duration_model(incidents: DataFrame, model_path: str) -> None:
    """Fit on incident onsets with known ``minutes`` and save the model to ``model_path``, which must not exist."""
    examples = build_training_examples(
        incidents,
        _features(),
        F.log("minutes"),
        prior=[math.log(_MIN_DURATION_MINUTES)],
    )
    LinearRegression(solver="normal", regParam=1e-3).fit(examples).save(model_path)


def predict_durations(incidents: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_minutes`` to incident onsets, clamped between one polling interval and a finite maximum."""
    scored = LinearRegressionModel.load(model_path).transform(
        incidents.select("*", assemble_vector(_features()))
    )
    clamped = F.least(
        F.greatest(F.exp("prediction"), F.lit(_MIN_DURATION_MINUTES)),
        F.lit(_MAX_DURATION_MINUTES),
    )
    return scored.select(*incidents.columns, clamped.alias("predicted_minutes"))


def backtest_durations(history: DataFrame, model_path: str) -> DataFrame:
    """Train on incidents that ended before the holdout period and score those that began during it.

    If the training set is empty, every prediction is one polling interval.
    """
    incidents = checkpoint(incident_onsets(history))
    training = incidents.filter(F.col("ended_days_ago") >= HOLDOUT_DAYS)
    holdout = incidents.filter(F.col("began_days_ago") < HOLDOUT_DAYS).filter(
        F.col("began_days_ago") >= SETTLING_DAYS
    )
    train_duration_model(training, model_path)
    predictions = predict_durations(holdout, model_path)
    return predictions.selectExpr(
        "incedent_id", "minutes AS actual_minutes", "predicted_minutes"
    )


def _features() -> list[Column]:
    estimated_minutes = (
        micros_between("first_seen", parse_zoned_time("estimated_end"))
        / MICROS_PER_MINUTE
    )
    categorical = [*one_hot("category", CATEGORIES), *one_hot("magnitude", MAGNITUDES)]
    return [
        *categorical,
        *log_size_features("delay"),
        *log_size_features("length"),
        *log_size_features(estimated_minutes),
    ]
