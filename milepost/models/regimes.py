"""Cluster driving weather into regimes with k-means on five standardized features.

The model is saved as a single-row Parquet table of feature means, standard deviations and cluster centroids.
"""

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.analytics.weather import null_if_out_of_range
from milepost.models.features import assemble_vector
from milepost.operators.spatial import squared_length

FEATURE_COLUMNS = (
    "temp",
    "wind_speed",
    "visibility",
    "cloud_cover",
    "precip_intensity",
)

_MODEL_SCHEMA = (
    "means array<double>, spreads array<double>, centres array<array<double>>"
)

_log = logging.getLogger(__name__)


def train_regimes(
    observations: DataFrame, model_path: str, regimes: int = 6, seed: int = 7
) -> None:
    """Fit the scaling parameters and centroids and save them to ``model_path``, which must not exist.

    If there are at most ``regimes`` distinct observations, each becomes its own centroid.
    """
    valid_observations = _filter_valid_observations(observations)
    means, stddevs, approx_distinct = valid_observations.agg(
        F.array(*[F.coalesce(F.avg(name), F.lit(0.0)) for name in FEATURE_COLUMNS]),
        F.array(
            *[
                F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(0.0)
                for name in FEATURE_COLUMNS
            ]
        ),
        F.approx_count_distinct(F.xxhash64(*FEATURE_COLUMNS)),
    ).first()
    z_scores = valid_observations.select(*_standardize_features(means, stddevs))
    distinct_rows = (
        z_scores.distinct().take(regimes + 1)
        if approx_distinct <= 2 * regimes
        else None
    )
    if distinct_rows is not None and len(distinct_rows) <= regimes:
        _log.warning(
            "Only %d distinct observations for %d regimes. Each becomes a centre.",
            len(distinct_rows),
            regimes,
        )
        centroids = sorted(map(list, distinct_rows))
    else:
        model = KMeans(k=regimes, seed=seed, maxIter=50, tol=0.01).fit(
            z_scores.select(assemble_vector(FEATURE_COLUMNS))
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    model_table = pa.table(
        {"means": [means], "spreads": [stddevs], "centres": [centroids]}
    )
    valid_observations.sparkSession.createDataFrame(
        model_table, _MODEL_SCHEMA
    ).write.parquet(model_path)


def assign_regimes(observations: DataFrame, model_path: str) -> DataFrame:
    """Assign each observation with all five features in range to its nearest centroid. Returns ``city, ts, regime``."""
    means, stddevs, centroids = (
        observations.sparkSession.read.schema(_MODEL_SCHEMA).parquet(model_path).first()
    )
    distances = [
        squared_length(
            F.col(name) - value
            for name, value in zip(FEATURE_COLUMNS, centroid, strict=True)
        )
        for centroid in centroids
    ]
    nearest_index = F.array_position("distances", F.array_min("distances")) - 1
    return (
        _filter_valid_observations(observations)
        .select("city", "ts", *_standardize_features(means, stddevs))
        .withColumn("distances", F.array(*distances).cast("array<double>"))
        .select("city", "ts", nearest_index.cast("int").alias("regime"))
    )


def fit_and_assign_regimes(observations: DataFrame, model_path: str) -> DataFrame:
    """Fit the model on ``observations`` and assign each valid observation to a regime."""
    train_regimes(observations, model_path)
    return assign_regimes(observations, model_path)


def _filter_valid_observations(observations: DataFrame) -> DataFrame:
    return observations.select(
        "city",
        "ts",
        *[null_if_out_of_range(name).alias(name) for name in FEATURE_COLUMNS]
    ).dropna(subset=FEATURE_COLUMNS)


def _standardize_features(
    means: Sequence[float], stddevs: Sequence[float]
) -> list[Column]:
    """Return the features as z-scores. Zero-variance features are set to 0."""
    feature_stats = zip(FEATURE_COLUMNS, means, stddevs, strict=True)
    return [
        ((F.col(name) - mean) / stddev if stddev else F.lit(0.0)).alias(name)
        for name, mean, stddev in feature_stats
    ]
