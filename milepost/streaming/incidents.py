"""Streaming views of the incident feed: open incidents, sliding-window counts and episodes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost.analytics.lifecycle import (
    MAX_GAP_MINUTES,
    REGION_INCIDENT_KEY,
    drop_null_incident_ids,
    merge_partial_episodes,
)
from milepost.feeds import INCIDENTS
from milepost.functions.times import HOUR, MINUTE, time_slot
from milepost.operators.incidents import (
    extract_clustered_incidents,
    flatten_clusters,
    project_incidents,
    parse_valid_snapshots,
)
from milepost.operators.rows import RESPONSE_ORDER, latest_per_key
from milepost.schemas import Schema
from milepost.session import checkpoint
from milepost.sinks.partitioned import (
    Layout,
    PartitionedTable,
    partition_by_hash,
    partition_by_hour,
)
from milepost.streaming.runner import start

_OPEN_INCIDENT_SCHEMA: Schema = {
    "region": "string",
    "incedent_id": "string",
    "date": "timestamp",
    "response_id": "bigint",
    "category": "string",
    "magnitude": "string",
    "delay": "bigint",
    "road": "string",
    "lon": "double",
    "lat": "double",
}
_WINDOW_KEY_SCHEMA: Schema = {
    "region": "string",
    "category": "string",
    "window_start": "timestamp",
}
_WINDOW_MEMBER_SCHEMA: Schema = {
    **_WINDOW_KEY_SCHEMA,
    "incedent_id": "string",
    "major": "boolean",
    "delay": "bigint",
}
_WINDOW_COUNT_SCHEMA: Schema = {
    **_WINDOW_KEY_SCHEMA,
    "incidents": "bigint",
    "major_incidents": "bigint",
    "max_delay": "bigint",
}
_EPISODE_SCHEMA: Schema = {
    "region": "string",
    "incedent_id": "string",
    "started": "timestamp",
    "ended": "timestamp",
    "sightings": "bigint",
    "max_delay": "bigint",
    "first_major": "timestamp",
    "batch_id": "bigint",
}
_COUNTED_MINUTE_SCHEMA: Schema = {
    "region": "string",
    "incedent_id": "string",
    "minute": "timestamp",
}

# Duration buckets in seconds, from one hour to effectively unbounded. An episode uses the smallest that exceeds its duration.
_EPISODE_SPANS = [HOUR * 8**power for power in range(10)]


def stream_open_incidents(
    responses: DataFrame, output: str, drain: bool = False
) -> StreamingQuery:
    """Maintain a table of the incidents in each region's latest snapshot. Late-arriving older snapshots are ignored."""
    order_by = ("date", *RESPONSE_ORDER)

    def get_latest_incidents(df: DataFrame) -> DataFrame:
        return latest_per_key(
            latest_per_key(df, ["region"], order_by, keep_ties=True),
            REGION_INCIDENT_KEY,
            ["earliness"],
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        latest_snapshots = latest_per_key(
            parse_valid_snapshots(batch_df).withColumn("date", F.col("minute")),
            ["region"],
            order_by,
        )
        incidents = project_incidents(
            flatten_clusters(latest_snapshots, keep_empty=True)
        )
        updates = incidents.selectExpr(
            *_OPEN_INCIDENT_SCHEMA,
            "fetched_at",
            "array(-poi_pos, -child_pos) AS earliness",
        )
        _open_incident_table(batch_df.sparkSession, output).upsert(
            checkpoint(updates), ["region"], get_latest_incidents
        )

    return start(responses, process_batch, output, INCIDENTS, drain)


def read_open_incidents(spark: SparkSession, output: str) -> DataFrame:
    """Read the open incidents, excluding the null-id placeholder rows that mark empty snapshots."""
    return drop_null_incident_ids(
        _open_incident_table(spark, output).read()
    ).selectExpr(*_OPEN_INCIDENT_SCHEMA)


def stream_window_counts(
    responses: DataFrame, output: str, drain: bool = False
) -> StreamingQuery:
    """Count distinct incidents per region and category in 30-minute windows that slide every 15 minutes.

    Each window's incident ids are also stored, so the counts stay exact with late or duplicate rows.
    """

    def aggregate_members(df: DataFrame) -> DataFrame:
        return df.groupBy(*_WINDOW_KEY_SCHEMA, "incedent_id").agg(
            F.max("major").alias("major"), F.max("delay").alias("delay")
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        member_table = PartitionedTable(
            spark,
            f"{output}/members",
            _WINDOW_MEMBER_SCHEMA,
            partition_by_hour("window_start"),
        )
        sightings = _extract_sightings(batch_df).withColumn(
            "window", F.window("minute", "30 minutes", "15 minutes")
        )
        updates = checkpoint(
            aggregate_members(
                sightings.withColumn("window_start", F.col("window.start"))
            )
        )
        member_table.upsert(
            updates, [*_WINDOW_KEY_SCHEMA, "incedent_id"], aggregate_members
        )
        counts = (
            member_table.read_for_update(updates)
            .groupBy(*_WINDOW_KEY_SCHEMA)
            .agg(
                F.count("*").alias("incidents"),
                F.count_if("major").alias("major_incidents"),
                F.max("delay").alias("max_delay"),
            )
        )
        _window_count_table(spark, output).overwrite(counts)

    return start(responses, process_batch, output, INCIDENTS, drain)


def read_window_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the counts for all windows, including those still open."""
    return _window_count_table(spark, output).read()


def stream_episodes(
    responses: DataFrame, output: str, drain: bool = False
) -> StreamingQuery:
    """Incrementally sessionize incident sightings into episodes. A late sighting may extend an episode or merge two.

    Counted minutes are stored in an hourly partitioned state table to deduplicate sightings. Each episode records
    the id of the last batch that updated it, which makes replays idempotent. Episodes are partitioned by duration
    and end time, so a batch reads only the few partitions that can contain an affected episode.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        key_cols = list(_COUNTED_MINUTE_SCHEMA)
        table = _episode_table(spark, output)
        minute_table = PartitionedTable(
            spark,
            f"{output}/minutes",
            _COUNTED_MINUTE_SCHEMA,
            partition_by_hour("minute"),
            sort_by=REGION_INCIDENT_KEY,
        )
        max_aggs = [F.max(name).alias(name) for name in ("delay", "major")]
        sightings = checkpoint(
            _extract_sightings(batch_df).groupBy(*key_cols).agg(*max_aggs)
        )
        minutes = sightings.join(
            minute_table.read_for_update(sightings).withColumn(
                "is_counted", F.lit(True)
            ),
            key_cols,
            "left",
        )
        updates = checkpoint(_build_partial_episodes(minutes))
        matched_partitions = table.holding(
            updates, REGION_INCIDENT_KEY, among=_find_candidate_partitions(updates)
        )
        total_sightings = F.coalesce(
            F.max(F.when(F.col("batch_id") == batch_id, F.col("sightings"))),
            F.sum("sightings"),
        )
        episodes = checkpoint(
            merge_partial_episodes(
                updates.unionByName(
                    table.read(matched_partitions).join(
                        updates, list(REGION_INCIDENT_KEY), "left_semi"
                    ),
                    allowMissingColumns=True,
                ),
                total_sightings.alias("sightings"),
                F.max("max_delay").alias("max_delay"),
                F.min("first_major").alias("first_major"),
            )
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .select(*_EPISODE_SCHEMA)
        )
        extra_partitions = sorted(
            set(table.touched_by(episodes)).difference(matched_partitions)
        )
        unchanged = (
            table.read(matched_partitions)
            .join(updates, list(REGION_INCIDENT_KEY), "left_anti")
            .unionByName(table.read(extra_partitions))
        )
        table.rewrite(
            [*matched_partitions, *extra_partitions], episodes.unionByName(unchanged)
        )
        minute_table.append(minutes.filter("is_counted IS NULL"))

    return start(responses, process_batch, output, INCIDENTS, drain)


def read_episodes(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per episode, including ongoing episodes."""
    return _episode_table(spark, output).read().drop("batch_id")


def _extract_sightings(responses: DataFrame) -> DataFrame:
    incidents = drop_null_incident_ids(
        extract_clustered_incidents(parse_valid_snapshots(responses))
    )
    return incidents.selectExpr(
        *REGION_INCIDENT_KEY,
        "minute",
        "category",
        "delay",
        "magnitude = 'Major' AS major",
    )


def _build_partial_episodes(minutes: DataFrame) -> DataFrame:
    """Aggregate minutes into time buckets too short to contain a session gap. Only new minutes add to ``sightings``."""
    return (
        minutes.groupBy(
            *REGION_INCIDENT_KEY,
            time_slot("minute", MAX_GAP_MINUTES * MINUTE).alias("block"),
        )
        .agg(
            F.min("minute").alias("started"),
            F.max("minute").alias("ended"),
            F.count_if(F.isnull("is_counted")).alias("sightings"),
            F.max("delay").alias("max_delay"),
            F.min(F.when(F.col("major"), F.col("minute"))).alias("first_major"),
        )
        .drop("block")
    )


def _open_incident_table(spark: SparkSession, output: str) -> PartitionedTable:
    schema = {
        **_OPEN_INCIDENT_SCHEMA,
        "fetched_at": "timestamp",
        "earliness": "array<int>",
    }
    return PartitionedTable(
        spark,
        f"{output}/open",
        schema,
        partition_by_hash("region", 4),
        sort_by=REGION_INCIDENT_KEY,
    )


def _window_count_table(spark: SparkSession, output: str) -> PartitionedTable:
    return PartitionedTable(
        spark,
        f"{output}/counts",
        _WINDOW_COUNT_SCHEMA,
        partition_by_hour("window_start"),
        tuple(_WINDOW_KEY_SCHEMA),
    )


def _episode_table(spark: SparkSession, output: str) -> PartitionedTable:
    duration = F.unix_seconds("ended") - F.unix_seconds("started")
    span = F.least(*[F.when(duration < span, span) for span in _EPISODE_SPANS])
    layout = Layout(
        "shelf",
        "ended",
        _episode_partition(span, F.floor(F.unix_seconds("ended") / span)),
    )
    return PartitionedTable(
        spark,
        f"{output}/episodes",
        _EPISODE_SCHEMA,
        layout,
        sort_by=REGION_INCIDENT_KEY,
    )


def _episode_partition(span: Column, slot: Column) -> Column:
    """Build the partition value for episodes in duration bucket ``span`` that end in the ``span``-wide time ``slot``."""
    return F.format_string("%dh-%d", F.floor(span / HOUR), slot)


def _find_candidate_partitions(partial_episodes: DataFrame) -> list[str]:
    """List the partitions whose episodes could merge with a partial episode: a few per span, however late it arrives."""
    span = F.col("span")
    max_gap = MAX_GAP_MINUTES * MINUTE
    earliest_end = F.unix_seconds("started") - max_gap
    latest_end = F.unix_seconds("ended") + max_gap + span
    spans = (
        partial_episodes.select("started", "ended")
        .distinct()
        .withColumn("span", F.explode(F.lit(_EPISODE_SPANS)))
    )
    slots = spans.withColumn(
        "slot",
        F.explode(F.sequence(F.floor(earliest_end / span), F.floor(latest_end / span))),
    )
    return [
        row[0]
        for row in slots.select(_episode_partition(span, F.col("slot")))
        .distinct()
        .collect()
    ]
