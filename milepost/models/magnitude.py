"""Impute magnitudes that the feed reports as Unknown, using logistic regression on delay, length and category."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.codes import CATEGORIES, SEVERITIES, severity
from milepost.models.features import (
    HOLDOUT_DAYS,
    incident_onsets,
    log_size_features,
    one_hot,
    build_training_examples,
    assemble_vector,
)
from milepost.session import checkpoint


def train_magnitude_model(incidents: DataFrame, model_path: str) -> None:
    """Fit on Minor, Moderate and Major onsets and save the model to ``model_path``, which must not exist."""
    examples = build_training_examples(
        incidents, _features(), severity("magnitude") - 1, prior=[0.0, 1.0, 1.0, 2.0]
    )
    LogisticRegression(family="multinomial", regParam=1e-4, maxIter=30, tol=1e-4).fit(
        examples
    ).save(model_path)


def predict_magnitudes(incidents: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted`` to incident onsets. The reported magnitude is not used as a feature."""
    scored = LogisticRegressionModel.load(model_path).transform(
        incidents.select("*", assemble_vector(_features()))
    )
    label = F.get(F.lit(list(SEVERITIES)), F.col("prediction").cast("int"))
    return scored.select(*incidents.columns, label.alias("predicted"))


def backtest_and_fill_magnitudes(history: DataFrame, model_path: str) -> DataFrame:
    """Train on pre-holdout incidents, then score the holdout set (``test``) and all Unknown incidents (``fill``).

    If the training set is empty, every prediction is the middle severity level.
    """
    role = (
        F.when(F.col("magnitude") == "Unknown", "fill")
        .when(severity("magnitude") == 0, None)
        .when(F.col("began_days_ago") >= HOLDOUT_DAYS, "train")
        .otherwise("test")
    )
    incidents = checkpoint(incident_onsets(history).withColumn("role", role))
    training = incidents.filter("role = 'train'")
    to_score = incidents.filter("role != 'train'")
    train_magnitude_model(training, model_path)
    return predict_magnitudes(to_score, model_path).select(
        "incedent_id", "role", "magnitude", "predicted"
    )


def _features() -> list[Column]:
    """Return the feature columns. Length is more informative when delay is missing, so it gets an interaction term."""
    length_if_no_delay = F.when(F.col("delay") >= 0, None).otherwise(F.col("length"))
    return [
        *one_hot("category", CATEGORIES),
        *log_size_features("delay"),
        *log_size_features("length"),
        *log_size_features(length_if_no_delay),
    ]
