"""Feed monitoring: failures, retries, coverage gaps and staleness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.feeds import INCIDENTS, MAX_ATTEMPTS, WEATHER, Feed
from milepost.functions.text import redact_keys
from milepost.functions.times import HOUR, MICROS_PER_SECOND, floor_time
from milepost.operators.cities import get_city_sites
from milepost.operators.forecasts import validate_forecast_responses
from milepost.operators.incidents import (
    DetailLevel,
    parse_valid_snapshots,
    validate_incident_responses,
    get_latest_snapshots,
)
from milepost.operators.requests import (
    get_feed_ticks,
    build_region_targets,
    join_responses_to_ticks,
)
from milepost.operators.responses import (
    filter_accepted,
    attempt_succeeded,
    union_feeds,
    classify_request_failure,
)
from milepost.operators.rows import RESPONSE_ORDER
from milepost.operators.sequences import number_runs

MIN_STALE_SNAPSHOTS = 3


def get_redacted_errors(
    incident_responses: DataFrame, forecast_responses: DataFrame
) -> DataFrame:
    """Return all error messages with API keys redacted so that they can be shared."""
    return (
        union_feeds(incident_responses, forecast_responses)
        .filter("error IS NOT NULL")
        .withColumn("safe_error", redact_keys("error"))
        .selectExpr(
            "feed",
            "response_id",
            "request_key",
            "safe_error",
            "safe_error != error AS changed",
        )
    )


def compute_hourly_health(
    incident_responses: DataFrame, forecast_responses: DataFrame
) -> DataFrame:
    """Count valid responses, failed requests, invalid payloads and request keys without data, per feed and hour."""
    key_stats = (
        _validate_both_feeds(incident_responses, forecast_responses)
        .groupBy("feed", floor_time("fetched_at", HOUR).alias("hour"), "request_key")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(F.col("verdict") == "ok").alias("usable"),
            F.count(classify_request_failure()).alias("failed"),
        )
    )
    return key_stats.groupBy("feed", "hour").agg(
        F.sum("responses").alias("responses"),
        F.sum("usable").alias("ok"),
        F.sum("failed").alias("failed_requests"),
        F.expr("sum(responses - usable - failed) AS bad_payloads"),
        F.expr("sum(usable) / sum(responses) AS ok_share"),
        F.count("*").alias("keys_polled"),
        F.expr("count_if(usable = 0) AS keys_without_data"),
    )


def compute_freshness(
    incident_responses: DataFrame, forecast_responses: DataFrame
) -> DataFrame:
    """Compute the age of the latest valid data and the response lag for each region and city.

    Age is relative to the feed's latest fetch time. A response is late if its data was already more than one
    polling interval old when it was fetched.
    """
    poll_interval = F.when(
        F.col("feed") == INCIDENTS.name, INCIDENTS.interval_seconds
    ).otherwise(WEATHER.interval_seconds)
    latest_fetches = (
        union_feeds(incident_responses, forecast_responses)
        .groupBy("feed")
        .agg(F.max("fetched_at").alias("now"))
    )
    key_stats = (
        _validate_both_feeds(incident_responses, forecast_responses)
        .withColumn("data_time", F.when(F.col("verdict") == "ok", F.col("data_time")))
        .withColumn("lag", F.unix_seconds("fetched_at") - F.unix_seconds("data_time"))
        .groupBy("feed", "request_key")
        .agg(
            F.max("data_time").alias("newest"),
            F.max("lag").alias("max_lag_seconds"),
            F.count_if(F.col("lag") > poll_interval).alias("late_responses"),
        )
    )
    with_age = key_stats.join(latest_fetches, "feed").withColumn(
        "age_seconds", F.unix_seconds("now") - F.unix_seconds("newest")
    )
    return with_age.select(
        "feed",
        "request_key",
        "newest",
        "age_seconds",
        "max_lag_seconds",
        "late_responses",
    )


def find_coverage_gaps(
    regions: DataFrame,
    cities: DataFrame,
    ticks: DataFrame,
    incident_responses: DataFrame,
    forecast_responses: DataFrame,
) -> DataFrame:
    """Find ranges of consecutive scheduled runs in which a configured region or city has no valid response.

    Gaps are derived from the successful runs on either side, so the missing runs are never materialized. Each key's
    window partition has at most one row per scheduled run, plus an end sentinel.
    """
    key_cols = ["feed", "request_key"]
    ticks = ticks.distinct()
    schedule = ticks.withColumn(
        "turn", F.row_number().over(Window.partitionBy("feed").orderBy("tick_at"))
    )
    validated_by_feed = {
        INCIDENTS: validate_incident_responses(incident_responses, DetailLevel.OUTLINE),
        WEATHER: validate_forecast_responses(forecast_responses),
    }
    incident_runs, weather_runs = (
        join_responses_to_ticks(
            filter_accepted(responses),
            schedule.filter(F.col("feed") == feed.name),
            feed,
        ).select(*key_cols, "turn")
        for feed, responses in validated_by_feed.items()
    )
    expected_keys = union_feeds(
        build_region_targets(regions).select("request_key"),
        get_city_sites(cities).selectExpr("city AS request_key"),
    )
    end_sentinels = expected_keys.join(
        ticks.groupBy("feed").agg(F.expr("int(count(*) + 1) AS turn")), "feed"
    )
    boundaries = (
        incident_runs.union(weather_runs)
        .unionByName(end_sentinels)
        .distinct()
        .join(expected_keys, key_cols, "left_semi")
    )
    return (
        boundaries.withColumn(
            "previous",
            F.lag("turn", default=0).over(
                Window.partitionBy(*key_cols).orderBy("turn")
            ),
        )
        .filter("turn - previous > 1")
        .selectExpr(*key_cols, "previous + 1 AS first_turn", "turn - 1 AS last_turn")
        .join(
            schedule.selectExpr("feed", "turn AS first_turn", "tick_at AS first_tick"),
            ["feed", "first_turn"],
        )
        .join(
            schedule.selectExpr("feed", "turn AS last_turn", "tick_at AS last_tick"),
            ["feed", "last_turn"],
        )
        .selectExpr(
            *key_cols,
            "first_tick",
            "last_tick",
            "bigint(last_turn - first_turn + 1) AS missed"
        )
    )


def summarize_attempt_outcomes(
    ticks: DataFrame, incident_responses: DataFrame, forecast_responses: DataFrame
) -> DataFrame:
    """Compute the attempt count, success rate and mean wait until success per feed and attempt number.

    Success uses the same rule as the fetch retry logic, and attempts after the first success are excluded.
    The wait is measured from the run's scheduled tick.
    """

    def get_attempts(feed: Feed, responses: DataFrame) -> DataFrame:
        outcomes = responses.select(
            "request_key", *RESPONSE_ORDER, attempt_succeeded(feed).alias("worked")
        )
        return join_responses_to_ticks(outcomes, get_feed_ticks(ticks, feed), feed)

    attempts = union_feeds(
        get_attempts(INCIDENTS, incident_responses),
        get_attempts(WEATHER, forecast_responses),
    )
    attempt_window = Window.partitionBy("feed", "request_key", "tick_at").orderBy(
        *RESPONSE_ORDER
    )
    already_succeeded = F.bool_or("worked").over(
        attempt_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    wait_seconds = (
        F.unix_micros("fetched_at") - F.unix_micros("tick_at")
    ) / MICROS_PER_SECOND
    return (
        attempts.withColumn("attempt", F.row_number().over(attempt_window))
        .filter(F.col("attempt") <= MAX_ATTEMPTS)
        .withColumn("needless", already_succeeded)
        .filter("needless IS NOT TRUE")
        .groupBy("feed", "attempt")
        .agg(
            F.count("*").alias("tried"),
            F.count_if("worked").alias("succeeded"),
            F.avg(F.col("worked").cast("int")).alias("success_share"),
            F.avg(F.when(F.col("worked"), wait_seconds)).alias("mean_wait_seconds"),
        )
    )


def find_stale_periods(incident_responses: DataFrame) -> DataFrame:
    """Find runs of consecutive snapshots per region with the same traffic model id, which indicate a stale feed."""
    model_col = "traffic_model_id"
    latest_snapshots = get_latest_snapshots(
        parse_valid_snapshots(incident_responses, DetailLevel.OUTLINE)
    ).select("region", "minute", model_col)
    return (
        number_runs(
            latest_snapshots,
            ["region"],
            "minute",
            lambda prev: prev(model_col) == F.col(model_col),
            "run",
        )
        .groupBy("region", "run", model_col)
        .agg(
            F.min("minute").alias("first_date"),
            F.max("minute").alias("last_date"),
            F.count("*").alias("snapshots"),
        )
        .filter(F.col("snapshots") >= MIN_STALE_SNAPSHOTS)
        .select("region", "first_date", "last_date", model_col, "snapshots")
    )


def _validate_both_feeds(
    incident_responses: DataFrame, forecast_responses: DataFrame
) -> DataFrame:
    incidents = validate_incident_responses(
        incident_responses, DetailLevel.OUTLINE
    ).drop("payload")
    return union_feeds(
        incidents, validate_forecast_responses(forecast_responses).drop("payload")
    )
