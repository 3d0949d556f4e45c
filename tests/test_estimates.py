"""Test sketches against exact results and evaluate models on holdout data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from milepost import schemas
from milepost.analytics import sketches
from milepost.analytics.weather import VALID_RANGES
from milepost.jobs.learning import MODEL_SPECS
from milepost.models import duration, magnitude, regimes, risk
from milepost.plans import estimates
from milepost.sources.tables import read_table
from tests.support.builders import at, make_df, rows, sighting, write_tables
from tests.support.compare import run_statement


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_history_rows(data_dir):
    return pq.read_table(data_dir / "incident_history.parquet").to_pylist()


def lifetimes_and_cutoff(data_dir):
    end = max(row["date"] for row in read_history_rows(data_dir))
    return run_statement("incident_lifetimes", data_dir).to_pandas().set_index(
        "incedent_id"
    ), end - timedelta(days=4)


def test_approx_distinct_incidents_are_within_tolerance_at_every_grouping_level(
    spark, data_dir
):
    ids_by_group = defaultdict(set)
    for row in read_history_rows(data_dir):
        region, day = row["region"], row["date"].date()
        if row["incedent_id"] is not None:
            for group in [
                ("region_day", region, day),
                ("region", region, None),
                ("day", None, day),
                ("total", None, None),
            ]:
                ids_by_group[group].add(row["incedent_id"])
    result = {
        row[:3]: row[3]
        for row in rows(estimates.distinct_incidents_approx(spark, str(data_dir)))
    }
    assert result == {
        group: pytest.approx(len(ids), rel=0.05, abs=2)
        for group, ids in ids_by_group.items()
    }


def test_id_sketch_size_is_bounded_at_high_cardinality(spark):
    history = spark.range(500_000).selectExpr(
        "'north' AS region", "string(id) AS incedent_id", "timestamp(0) AS date"
    )
    id_sketches = sketches.build_id_sketches(history)
    assert len(id_sketches.first().ids) < 20_000
    assert sketches.estimate_distinct_ids(
        id_sketches
    ).first().incidents == pytest.approx(500_000, rel=0.03)


def test_delay_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    delays_by_group = defaultdict(list)
    for row in read_history_rows(data_dir):
        if row["delay"] is not None:
            delays_by_group[row["date"].date(), row["category"]].append(row["delay"])
    result = rows(estimates.delay_quantiles_approx(spark, str(data_dir)))
    assert {row[:2]: row[2] for row in result} == {
        group: len(delays) for group, delays in delays_by_group.items()
    }
    for day, category, n, *quantiles in result:
        delays = sorted(delays_by_group[day, category])
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(delays)
        for q, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                bisect_left(delays, value) <= (q + 0.005) * n + 1
                and bisect_right(delays, value) >= (q - 0.005) * n - 1
            )


def test_delay_quantiles_preserve_bigint_precision_on_large_input(spark):
    size, min_delay = 300_000, 2**60 + 1
    delays = spark.range(0, size, numPartitions=5).selectExpr(
        f"{min_delay} + 2 * (id * 7919 % {size}) AS delay"
    )
    result = sketches.estimate_delay_quantiles(
        delays.selectExpr("*", "'Jam' AS category", "timestamp(0) AS date")
    ).first()
    for q, value in [(0.5, result.p50), (0.9, result.p90), (0.99, result.p99)]:
        assert value % 2 == 1 and (value - min_delay) / 2 == pytest.approx(
            q * size, abs=0.005 * size
        )


def assert_frequent_roads(result, counts):
    actual = {road: (n, total) for road, n, total in rows(result)}
    total = counts.total()
    assert {road for road, n in counts.items() if n >= 0.005 * total} <= set(actual)
    for road, stats in actual.items():
        assert counts[road] >= 0.004 * total and stats == (
            pytest.approx(counts[road], abs=0.001 * total),
            total,
        )


def test_approx_frequent_roads_are_within_tolerance(spark, data_dir):
    counts = Counter(
        row["road"] for row in read_history_rows(data_dir) if row["road"] is not None
    )
    assert_frequent_roads(estimates.frequent_roads_approx(spark, str(data_dir)), counts)


def test_finds_frequent_roads_when_cardinality_exceeds_sketch_capacity(spark):
    road_expr = """CASE WHEN id % 1000 < 333 THEN 'ñ' WHEN id % 1000 < 338 THEN '' WHEN id % 1000 < 341 THEN 'rare'
                   ELSE string(id) END"""
    history = spark.range(0, 600_000, numPartitions=5).selectExpr(
        f"{road_expr} AS road"
    )
    assert_frequent_roads(
        sketches.find_frequent_roads(history),
        Counter(history.toArrow()["road"].to_pylist()),
    )


def test_duration_model_scores_holdout_and_beats_baseline(spark, data_dir, sample_dir):
    incidents, cutoff = lifetimes_and_cutoff(data_dir)
    holdout = incidents[
        (incidents.first_seen > cutoff)
        & (incidents.first_seen <= cutoff + timedelta(days=3))
    ]
    result = (
        estimates.incident_duration_model(spark, str(data_dir))
        .toArrow()
        .to_pandas()
        .set_index("incedent_id")
    )
    assert result.actual_minutes.to_dict() == holdout.minutes.to_dict()
    assert result.predicted_minutes.between(0, math.inf, inclusive="neither").all()
    if data_dir == sample_dir:
        median = incidents[incidents.last_seen <= cutoff].minutes.median()
        model_error, baseline_error = (
            np.log(prediction / result.actual_minutes).abs().mean()
            for prediction in (result.predicted_minutes, median)
        )
        assert model_error <= 0.75 * baseline_error


def test_magnitude_model_scores_holdout_and_imputes_unknown_magnitudes(
    spark, data_dir, sample_dir
):
    incidents, cutoff = lifetimes_and_cutoff(data_dir)
    labelled = incidents[incidents.magnitude.isin(["Minor", "Moderate", "Major"])]
    expected_roles = dict.fromkeys(labelled[labelled.first_seen > cutoff].index, "test")
    expected_roles |= dict.fromkeys(
        incidents[incidents.magnitude == "Unknown"].index, "fill"
    )
    result = (
        estimates.magnitude_model(spark, str(data_dir))
        .toArrow()
        .to_pandas()
        .set_index("incedent_id")
    )
    assert result.role.to_dict() == expected_roles
    assert set(result.predicted) <= {"Minor", "Moderate", "Major"}
    if data_dir == sample_dir:
        test = result[result.role == "test"]
        majority_class = labelled[labelled.first_seen <= cutoff].magnitude.mode()[0]
        assert (test.predicted == test.magnitude).mean() >= (
            test.magnitude == majority_class
        ).mean() + 0.2


def test_predictions_do_not_leak_data_from_after_first_observation(
    spark, sample_dir, out
):
    history, (incidents, cutoff) = read_table(
        spark, str(sample_dir), "incident_history"
    ), lifetimes_and_cutoff(sample_dir)
    holdout_ids = spark.createDataFrame(
        incidents[incidents.first_seen > cutoff].reset_index()[["incedent_id"]]
    )
    start_times = (
        history.join(holdout_ids, "incedent_id")
        .groupBy("incedent_id")
        .agg(F.min("date").alias("began"))
    )
    overrides = {
        name: F.expr(f"if(date > began, {value}, {name})")
        for name, value in {"delay": 1, "category": "'Ice'"}.items()
    }
    altered = history.join(start_times, "incedent_id", "left").withColumns(overrides)
    for backtest in (
        duration.backtest_durations,
        magnitude.backtest_and_fill_magnitudes,
    ):
        before, after = (
            rows(backtest(df, f"{out}/{backtest.__name__}{i}"))
            for i, df in enumerate([history, altered])
        )
        assert [row[-1] for row in after] == pytest.approx([row[-1] for row in before])


@pytest.mark.parametrize("examples", [0, 1])
def test_models_handle_zero_or_one_training_example(spark, out, examples):
    sightings = [
        sighting("new", at(days=-2), category="Unheard Of", delay=-1),
        sighting(None),
    ]
    history = make_df(
        spark,
        schemas.INCIDENT_HISTORY,
        sightings + [sighting("old", at(days=-9))] * examples,
    )
    assert rows(duration.backtest_durations(history, f"{out}/duration")) == [
        ("new", 5, pytest.approx(5))
    ]
    predicted = rows(
        magnitude.backtest_and_fill_magnitudes(history, f"{out}/magnitude"), "predicted"
    )
    assert predicted == [("Minor" if examples else "Moderate",)]


def test_next_hour_risk_meets_auc_and_calibration_thresholds(
    spark, data_dir, sample_dir
):
    hourly_counts = {
        (row["city"], row["hour"]): row["incidents"]
        for row in run_statement("city_hour_conditions", data_dir).to_pylist()
    }
    end = max(hour for _, hour in hourly_counts)
    step = timedelta(hours=1)
    expected = [
        (city, hour, hourly_counts[city, hour + step] > 0)
        for city, hour in sorted(hourly_counts)
        if (city, hour + step) in hourly_counts
        and end - timedelta(days=4) <= hour < end - timedelta(days=1)
    ]
    result = rows(estimates.incident_risk_model(spark, str(data_dir)))
    assert [row[:3] for row in result] == expected
    labels, probabilities = (
        np.array([row[column] for row in result]) for column in (2, 3)
    )
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    if data_dir == sample_dir:
        roc_auc = (
            np.sign(probabilities[labels, None] - probabilities[~labels]).mean() + 1
        ) / 2
        assert roc_auc >= 0.65 and abs(probabilities.mean() - labels.mean()) <= 0.05


def test_risk_features_do_not_leak_future_data(spark, sample_dir):
    hourly_df = spark.createDataFrame(run_statement("city_hour_conditions", sample_dir))
    is_early = F.col("hour") < at(days=-7)
    from_all = risk.build_risk_examples(hourly_df).where(is_early)
    from_early = risk.build_risk_examples(hourly_df.where(is_early))
    assert rows(from_all.drop("actual")) == rows(from_early.drop("actual"))


def test_regimes_are_compact_clusters_of_valid_observations(
    spark, data_dir, sample_dir
):
    observations = (
        pq.read_table(data_dir / "weather_archive.parquet")
        .to_pandas()
        .set_index(["city", "ts"])
    )
    valid = (
        observations[list(regimes.FEATURE_COLUMNS)]
        .apply(lambda c: c.where(c.between(*VALID_RANGES[c.name])))
        .dropna()
    )
    result = {
        row[:2]: row[2] for row in rows(estimates.weather_regimes(spark, str(data_dir)))
    }
    assert set(result) == set(valid.index)
    if data_dir == sample_dir:
        labels = np.array([result[key] for key in valid.index])
        scaled = (valid - valid.mean()) / valid.std(ddof=0)
        squared_distances = (
            (scaled.to_numpy()[:, None] - scaled.groupby(labels).mean().to_numpy()) ** 2
        ).sum(axis=2)
        assert set(labels) == set(range(6))
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
        assert (
            squared_distances[np.arange(len(labels)), labels].sum()
            <= 0.5 * (scaled.to_numpy() ** 2).sum()
        )


def test_saved_regime_model_scores_new_observations(spark, out):
    def make_observations(*temps):
        defaults = dict.fromkeys(regimes.FEATURE_COLUMNS, 0.1)
        return make_df(
            spark,
            schemas.WEATHER_ARCHIVE,
            [defaults | {"ts": i, "temp": t} for i, t in enumerate(temps)],
        )

    (cold,), _, (warm,), _ = [
        row[2:]
        for row in rows(
            regimes.fit_and_assign_regimes(make_observations(0, 0, 90, 90), out)
        )
    ]
    assert rows(
        regimes.assign_regimes(make_observations(85, 88, 5, -999), out), "ts", "regime"
    ) == [(0, warm), (1, warm), (2, cold)]


@pytest.mark.parametrize(
    ("name", "column", "answer"),
    [
        ("duration", "predicted_minutes", 5),
        ("magnitude", "predicted", "Moderate"),
        ("risk", "risk", 0.5),
    ],
)
def test_empty_training_set_is_logged_and_saves_fallback_model(
    spark, tmp_path, awkward_dir, out, caplog, name, column, answer
):
    MODEL_SPECS[name].train(spark, str(write_tables(tmp_path)), out)
    assert "nothing to learn from" in caplog.text
    predictions = (
        MODEL_SPECS[name].score(spark, str(awkward_dir), out).select(column).distinct()
    )
    assert rows(predictions) == [(pytest.approx(answer),)]
