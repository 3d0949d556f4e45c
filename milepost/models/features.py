"""Build feature vectors with column expressions, so that only the model needs to be saved.

Categorical values are one-hot encoded against fixed lists, so an unseen category encodes as all zeros.
"""

import logging
from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.analytics.lifecycle import (
    at_onset,
    get_latest_snapshot_time,
    summarize_incidents,
)
from milepost.functions import ColumnOrName, as_column
from milepost.functions.times import DAY, MICROS_PER_SECOND, micros_between

# The last HOLDOUT_DAYS of data are excluded from training. Outcomes in the last
# SETTLING_DAYS are too incomplete to use for evaluation.
HOLDOUT_DAYS = 4
SETTLING_DAYS = 1

_log = logging.getLogger(__name__)


def one_hot(column_name: str, values: Iterable[str | int]) -> list[Column]:
    """One-hot encode ``column_name`` as one boolean feature per value."""
    column = F.col(column_name)
    return [column.eqNullSafe(value) for value in values]


def log_size_features(size: ColumnOrName) -> list[Column]:
    """Return a validity indicator and a log1p feature for a size that may be null or negative."""
    return [
        (as_column(size) >= 0).eqNullSafe(True),
        F.log1p(F.greatest(size, F.lit(0))),
    ]


def assemble_vector(features: Iterable[ColumnOrName]) -> Column:
    """Assemble ``features`` into the vector column that Spark ML estimators expect."""
    return array_to_vector(
        F.array(*[as_column(feature).cast("double") for feature in features])
    ).alias("features")


def build_training_examples(
    df: DataFrame, features: Sequence[ColumnOrName], label: Column, prior: list[float]
) -> DataFrame:
    """Return the ``features`` and ``label`` columns that Spark ML estimators expect.

    If ``df`` is empty, fall back to all-zero feature vectors with the labels in ``prior``. The resulting model
    predicts a constant and can be saved and applied like any other.
    """
    if not df.isEmpty():
        return df.select(assemble_vector(features), label.cast("double").alias("label"))
    _log.warning(
        "There is nothing to learn from. The model will give the same answer for every row."
    )
    return df.sparkSession.range(1).select(
        assemble_vector([F.lit(0)] * len(features)),
        F.explode(F.lit(prior)).alias("label"),
    )


def days_before(end: ColumnOrName, time: ColumnOrName) -> Column:
    """Return the fractional number of days from ``time`` to ``end``."""
    return micros_between(time, end) / (DAY * MICROS_PER_SECOND)


def incident_onsets(history: DataFrame) -> DataFrame:
    """Return each incident's initial attributes, duration in ``minutes``, and days since it was first and last seen."""
    onset_columns = ("delay", "length", "estimated_end")
    summaries = summarize_incidents(history, *map(at_onset, onset_columns)).withColumn(
        "now", get_latest_snapshot_time(history)
    )
    return summaries.select(
        "incedent_id",
        "first_seen",
        "category",
        "magnitude",
        *onset_columns,
        "minutes",
        days_before("now", "first_seen").alias("began_days_ago"),
        days_before("now", "last_seen").alias("ended_days_ago"),
    )
