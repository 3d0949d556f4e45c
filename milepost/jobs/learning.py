"""Jobs that train a model on all examples with a known outcome, and score data with a saved model.

The named queries hold out the most recent days for evaluation. These jobs are for production use.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.analytics.conditions import build_hourly_conditions
from milepost.functions.codes import SEVERITIES
from milepost.models.duration import predict_durations, train_duration_model
from milepost.models.features import SETTLING_DAYS, incident_onsets
from milepost.models.magnitude import predict_magnitudes, train_magnitude_model
from milepost.models.regimes import assign_regimes, train_regimes
from milepost.models.risk import predict_risk, build_risk_examples, train_risk_model
from milepost.session import checkpoint
from milepost.sources.tables import read_tables


@dataclass(frozen=True)
class ModelSpec:
    """A model's inputs and its training and scoring functions.

    ``examples`` builds the examples from the input ``tables``, and ``settled`` filters them to those whose
    outcome is final enough to train on.
    """

    tables: tuple[str, ...]
    fit: Callable[[DataFrame, str], None]
    predict: Callable[[DataFrame, str], DataFrame]
    examples: Callable[..., DataFrame] = lambda df: df
    settled: Callable[[DataFrame], DataFrame] = lambda df: df

    def train(self, spark: SparkSession, data_dir: str, model_path: str) -> None:
        """Train on the tables in ``data_dir`` and save the model to ``model_path``, which must not exist yet."""
        self.fit(
            checkpoint(
                self.settled(self.examples(*read_tables(spark, data_dir, *self.tables)))
            ),
            model_path,
        )

    def score(self, spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
        """Return every example from the tables in ``data_dir`` with the saved model's prediction."""
        return self.predict(
            self.examples(*read_tables(spark, data_dir, *self.tables)), model_path
        )


MODEL_SPECS = {
    "duration": ModelSpec(
        ("incident_history",),
        train_duration_model,
        predict_durations,
        examples=incident_onsets,
        settled=lambda incidents: incidents.filter(
            F.col("ended_days_ago") >= SETTLING_DAYS
        ),
    ),
    "magnitude": ModelSpec(
        ("incident_history",),
        train_magnitude_model,
        predict_magnitudes,
        examples=incident_onsets,
        settled=lambda incidents: incidents.filter(
            F.col("magnitude").isin(*SEVERITIES)
        ),
    ),
    "risk": ModelSpec(
        ("weather_archive", "alert_archive", "incident_history", "cities"),
        train_risk_model,
        predict_risk,
        examples=lambda *tables: build_risk_examples(build_hourly_conditions(*tables)),
        settled=lambda hourly_examples: hourly_examples.filter(
            F.col("actual").isNotNull()
        ),
    ),
    "regimes": ModelSpec(("weather_archive",), train_regimes, assign_regimes),
}
