"""Incident lifecycle reports: onset, state changes and clearance.

The history repeats an open incident in every snapshot, sometimes with duplicates. Before any window function, rows
are aggregated to one *sighting* per region, id and snapshot, or to a coarser grain. The size of a window partition
is therefore bounded by the number of snapshots, regardless of how many duplicates a key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.feeds import INCIDENTS
from milepost.functions import ColumnOrName
from milepost.functions.codes import severity
from milepost.functions.geo import read_incident_point
from milepost.functions.times import (
    MICROS_PER_MINUTE,
    MINUTE,
    micros_between,
    parse_zoned_time,
    time_slot,
)
from milepost.operators.incidents import (
    flatten_clusters,
    project_incidents,
    get_latest_snapshots,
)
from milepost.operators.rows import with_column_evaluated_once
from milepost.operators.sequences import number_runs
from milepost.operators.temporal import with_trailing_window
from milepost.session import checkpoint

# An incident that is absent for longer than this is considered to have ended.
MAX_GAP_MINUTES = 15

# Composite key that identifies an incident within a reporting region.
REGION_INCIDENT_KEY = ("region", "incedent_id")

_ONSET_COLUMNS = ("region", "category", "magnitude", "road", "location")


def drop_null_incident_ids(history: DataFrame) -> DataFrame:
    """Drop rows with a null incident id, since they can't be tracked across snapshots."""
    return history.filter(F.col("incedent_id").isNotNull())


def is_within_max_gap(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Check whether two timestamps are close enough to treat an incident as continuously open between them."""
    return micros_between(earlier, later) <= MAX_GAP_MINUTES * MICROS_PER_MINUTE


def get_latest_snapshot_time(history: DataFrame) -> Column:
    """Return the latest snapshot time in the entire history as a scalar subquery."""
    return history.agg(F.max("date")).scalar()


def at_onset(column: str) -> Column:
    """Aggregate ``column`` to its minimum non-null value among the group's earliest rows, or null if there is none."""
    return F.min(_onset_sort_key(column))[column].alias(column)


def summarize_incidents(history: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate the history to one row per incident across all regions, including any ``extra_aggregates``.

    This is a single aggregation with a map-side combine, and Spark prunes the aggregates that the
    caller doesn't select. ``minutes`` includes one polling interval for the last sighting.
    """
    return (
        drop_null_incident_ids(history)
        .groupBy("incedent_id")
        .agg(
            F.min("date").alias("first_seen"),
            F.max("date").alias("last_seen"),
            _duration_minutes(F.min("date"), F.max("date")),
            F.max("delay").alias("max_delay"),
            F.max("length").alias("max_length"),
            *map(at_onset, _ONSET_COLUMNS),
            *extra_aggregates,
        )
    )


def with_coordinates(df: DataFrame) -> DataFrame:
    """Replace ``location`` with ``lon`` and ``lat``. Both are null unless the location is a valid coordinate pair."""
    parsed = with_column_evaluated_once(df, "point", read_incident_point("location"))
    return parsed.select("*", "point.lon", "point.lat").drop("location", "point")


def get_geolocated_incidents(history: DataFrame) -> DataFrame:
    """Return summaries of the incidents that have valid onset coordinates."""
    return with_coordinates(summarize_incidents(history)).filter(
        F.col("lon").isNotNull()
    )


def compute_lifetimes(history: DataFrame) -> DataFrame:
    """Return one row per incident with its onset location and attributes, duration and maximum delay.

    The history is scanned once and pre-aggregated by incident and hour. All columns are derived from that result.
    """
    hourly = _count_distinct_dates(
        drop_null_incident_ids(history),
        ["incedent_id"],
        60,
        F.min("date").alias("earliest"),
        F.max("date").alias("latest"),
        F.collect_set("region").alias("seen_in"),
        *[F.max(name).alias(name) for name in ("delay", "length")],
        *[F.min(_onset_sort_key(name)).alias(name) for name in _ONSET_COLUMNS],
    )
    incidents = hourly.groupBy("incedent_id").agg(
        F.min("earliest").alias("first_seen"),
        F.max("latest").alias("last_seen"),
        _duration_minutes(F.min("earliest"), F.max("latest")),
        F.sum("sightings").alias("sightings"),
        F.size(F.array_distinct(F.flatten(F.collect_set("seen_in"))))
        .cast("bigint")
        .alias("regions"),
        *[F.max(name).alias(f"max_{name}") for name in ("delay", "length")],
        *[F.min(name)[name].alias(name) for name in _ONSET_COLUMNS],
    )
    return with_coordinates(incidents)


def sessionize_incidents(history: DataFrame) -> DataFrame:
    """Sessionize sightings into episodes per region and incident, splitting on gaps over ``MAX_GAP_MINUTES``.

    Sightings in the same ``MAX_GAP_MINUTES`` time bucket always belong to one episode, so they are pre-aggregated.
    """
    aggregates = (
        F.min("date").alias("started"),
        F.max("date").alias("ended"),
        F.max("delay").alias("max_delay"),
    )
    partial_episodes = _count_distinct_dates(
        drop_null_incident_ids(history),
        REGION_INCIDENT_KEY,
        MAX_GAP_MINUTES,
        *aggregates,
    )
    return merge_partial_episodes(
        partial_episodes,
        F.sum("sightings").alias("sightings"),
        F.max("max_delay").alias("max_delay"),
    )


def merge_partial_episodes(
    partial_episodes: DataFrame, *aggregates: Column
) -> DataFrame:
    """Merge partial episodes (``started`` to ``ended``) into numbered episodes per region and incident."""
    with_max_end = partial_episodes.withColumn(
        "reached",
        F.max("ended").over(
            Window.partitionBy(*REGION_INCIDENT_KEY).orderBy("started")
        ),
    )
    return (
        number_runs(
            with_max_end,
            REGION_INCIDENT_KEY,
            "started",
            lambda prev: is_within_max_gap(prev("reached"), "started"),
            "episode",
        )
        .groupBy(*REGION_INCIDENT_KEY, "episode")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            *aggregates,
        )
    )


def build_incident_versions(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from consecutive sightings with equal category, magnitude, estimated end and delay."""
    tracked_cols = ("category", "magnitude", "estimated_end", "delay")
    state = F.struct(*[F.max(name).alias(name) for name in tracked_cols])
    sightings = (
        drop_null_incident_ids(history)
        .groupBy(*REGION_INCIDENT_KEY, "date")
        .agg(state.alias("state"))
    )
    with_next_date = sightings.withColumn(
        "next_date",
        F.lead("date").over(Window.partitionBy(*REGION_INCIDENT_KEY).orderBy("date")),
    )
    return (
        number_runs(
            with_next_date,
            REGION_INCIDENT_KEY,
            "date",
            lambda prev: prev("state") == F.col("state"),
            "version",
        )
        .select("*", "state.*")
        .groupBy(*REGION_INCIDENT_KEY, "version", *tracked_cols)
        .agg(
            F.min("date").alias("valid_from"),
            F.max_by("next_date", "date").alias("valid_to"),
            F.max("date").alias("last_seen"),
            F.count("*").alias("sightings"),
        )
        .select(
            *REGION_INCIDENT_KEY,
            "version",
            "valid_from",
            "valid_to",
            "last_seen",
            "sightings",
            *tracked_cols,
        )
    )


def count_magnitude_transitions(history: DataFrame) -> DataFrame:
    """Count the transitions between each pair of magnitudes across consecutive sightings of an incident."""
    most_severe = F.min(F.struct(-severity("magnitude"), "magnitude"))[
        "magnitude"
    ].alias("to_magnitude")
    transitions = with_trailing_window(
        drop_null_incident_ids(history)
        .groupBy(*REGION_INCIDENT_KEY, "date")
        .agg(most_severe),
        REGION_INCIDENT_KEY,
        "date",
        MAX_GAP_MINUTES * MINUTE,
        lambda window: {
            "since": F.lag("date").over(window),
            "from_magnitude": F.lag("to_magnitude").over(window),
        },
    )
    from_severity = severity("from_magnitude")
    to_severity = severity("to_magnitude")
    direction = (
        F.when(F.least(from_severity, to_severity) == 0, "unranked")
        .when(to_severity > from_severity, "up")
        .when(to_severity < from_severity, "down")
        .otherwise("same")
    )
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_magnitude")
    )
    return (
        transitions.filter(is_within_max_gap("since", "date"))
        .groupBy("from_magnitude", "to_magnitude")
        .agg(F.count("*").alias("transitions"))
        .withColumns({"share": share, "direction": direction})
    )


def compute_clearance_times(history: DataFrame) -> DataFrame:
    """Compute clearance time statistics by onset category and magnitude. Open incidents are only counted.

    Exact percentiles are computed from a histogram with one row per duration, which avoids sorting incidents.
    """
    group_cols = ("category", "magnitude")
    minutes = F.col("minutes")
    cleared = F.col("cleared")
    histogram = (
        summarize_incidents(history)
        .withColumn(
            "is_open", is_within_max_gap("last_seen", get_latest_snapshot_time(history))
        )
        .groupBy(*group_cols, "minutes")
        .agg(
            F.count_if(~F.col("is_open")).alias("cleared"),
            F.count_if("is_open").alias("still_open"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_counts = histogram.withColumns(
        {
            "up_to_here": F.sum(cleared).over(group_window.orderBy("minutes")),
            "in_all": F.sum(cleared).over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = (cleared > 0) & (
            100 * F.col("up_to_here") >= percent * F.col("in_all")
        )
        return F.min(F.when(reaches_percentile, minutes)).alias(f"p{percent}_minutes")

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(F.sum(value * cleared), F.sum(cleared))

    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("cleared").alias("cleared"),
        F.sum("still_open").alias("still_open"),
        weighted_mean(minutes).alias("mean_minutes"),
        percentile(50),
        percentile(90),
        weighted_mean((minutes <= 60).cast("int")).alias("within_hour_share"),
    )


def compute_end_estimate_errors(history: DataFrame) -> DataFrame:
    """Summarize end time estimation errors for cleared incidents by onset category.

    The error is the last-seen time minus the first parseable estimate, in minutes.
    """
    first_estimate = F.min(F.struct(F.isnull("estimate"), "date", "estimate"))[
        "estimate"
    ].alias("estimate")
    return (
        summarize_incidents(
            history.withColumn("estimate", parse_zoned_time("estimated_end")),
            first_estimate,
        )
        .filter(~is_within_max_gap("last_seen", get_latest_snapshot_time(history)))
        .withColumn(
            "error", micros_between("estimate", "last_seen") / MICROS_PER_MINUTE
        )
        .groupBy("category")
        .agg(
            F.count("*").alias("incidents"),
            F.count("error").alias("estimated"),
            F.avg("error").alias("mean_error"),
            F.avg(F.abs("error")).alias("mean_abs_error"),
            F.avg((F.col("error") > 0).cast("int")).alias("overrun_share"),
        )
    )


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the incidents that opened, changed or cleared between each region's consecutive snapshots.

    Each record is emitted as ``new`` for its own snapshot and as ``old`` for the next, and a single aggregation
    by id pairs them. If an id is duplicated within a snapshot, the first record in payload order is used.
    """
    tracked_cols = ("category", "magnitude", "delay")
    record = F.struct("poi_pos", "child_pos", F.struct(*tracked_cols).alias("state"))
    incidents = project_incidents(
        flatten_clusters(get_latest_snapshots(snapshots), keep_empty=True)
    )
    records = checkpoint(
        incidents.select(*REGION_INCIDENT_KEY, "minute", record.alias("listing"))
    )
    next_minute = F.lead("minute").over(Window.partitionBy("region").orderBy("minute"))
    snapshot_pairs = (
        records.select("region", "minute")
        .distinct()
        .withColumn("next_minute", next_minute)
    )

    new, old = F.col("new"), F.col("old")
    change_type = (
        F.when(old.isNull(), "opened")
        .when(new.isNull(), "cleared")
        .otherwise("changed")
    )
    old_values = [old[name].alias(f"old_{name}") for name in tracked_cols]
    return (
        drop_null_incident_ids(records)
        .join(snapshot_pairs, ["region", "minute"])
        .selectExpr(
            *REGION_INCIDENT_KEY,
            "stack(2, minute, listing, NULL, next_minute, NULL, listing) AS (date, new, old)",
        )
        .filter(F.col("date").isNotNull())
        .groupBy("region", "date", "incedent_id")
        .agg(F.min(new)["state"].alias("new"), F.min(old)["state"].alias("old"))
        .filter(~new.eqNullSafe(old))
        .select(
            "region",
            "date",
            "incedent_id",
            change_type.alias("change"),
            "new.*",
            *old_values,
        )
    )


def _onset_sort_key(column: str) -> Column:
    return F.struct("date", F.isnull(column), column)


def _duration_minutes(first_seen: Column, last_seen: Column) -> Column:
    elapsed = F.floor(micros_between(first_seen, last_seen) / MICROS_PER_MINUTE)
    return (elapsed + INCIDENTS.interval_seconds // MINUTE).alias("minutes")


def _count_distinct_dates(
    df: DataFrame, keys: Sequence[str], bucket_minutes: int, *extra_aggregates: Column
) -> DataFrame:
    """Count distinct ``date`` values per key, as ``sightings``, within time buckets of at most 64 minutes.

    A regular distinct count would shuffle nearly every row, so this uses a bitmap with one bit per minute.
    Timestamps with different sub-minute offsets are grouped into separate rows, which keeps the counts additive.
    """
    bucket = time_slot("date", bucket_minutes * MINUTE).alias("block")
    offset_micros = F.pmod(F.unix_micros("date"), MICROS_PER_MINUTE).alias(
        "within_minute"
    )
    return (
        df.withColumn(
            "bit", F.pmod(time_slot("date", MINUTE), bucket_minutes).cast("int")
        )
        .groupBy(*keys, bucket, offset_micros)
        .agg(
            F.bit_count(F.bit_or(F.expr("shiftleft(1L, bit)"))).alias("sightings"),
            *extra_aggregates,
        )
    )
