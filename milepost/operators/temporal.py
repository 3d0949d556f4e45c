"""Temporal windows and joins, partitioned by time block as well as by key to limit skew from hot keys."""

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from milepost.functions.times import DAY, HOUR, MICROS_PER_SECOND, time_slot

# Sentinel for an unbounded interval start, in epoch microseconds.
MIN_TIME_MICROS = -(2**60)

# Tile widths in microseconds: one microsecond, an hour, 32 hours, about six weeks, and effectively unbounded.
_TILE_WIDTHS = (
    1,
    *[hours * HOUR * MICROS_PER_SECOND for hours in (1, 32, 1024)],
    2**61,
)


def with_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback_seconds: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add the window columns from ``build_columns``, which must look back at most ``lookback_seconds``.

    The window is partitioned by key and day and ordered by ``time_col`` in microseconds. Rows near the end of a day
    are replicated to the next partition, so the result matches that of a single window per key.
    """
    replicated_df = _replicate_to_later_blocks(
        df, time_col, DAY, lookback_seconds
    ).withColumn("_micros", F.unix_micros(time_col))
    windowed_df = replicated_df.withColumns(
        build_columns(Window.partitionBy(*keys, "_block").orderBy("_micros"))
    )
    return windowed_df.filter(F.col("_block") == time_slot(time_col, DAY)).drop(
        "_block", "_micros"
    )


def as_of_join(
    df: DataFrame,
    readings: DataFrame,
    key: str,
    time_col: str,
    reading_time_col: str,
    tolerance_seconds: int,
) -> DataFrame:
    """Join each row to its key's latest reading at or before ``time_col``, or nulls if none is within tolerance.

    Readings must be unique on ``key`` and ``reading_time_col``, which is in epoch seconds. The distinct lookup times
    are unioned with the readings, forward-filled per key and day, and joined back. This avoids a many-to-many
    join, however many rows and readings a key has. ``df`` is scanned twice.
    """
    value_cols = [name for name in readings.columns if name != key]
    blocked_readings = _replicate_to_later_blocks(
        readings, reading_time_col, DAY, tolerance_seconds
    ).select(
        key,
        "_block",
        F.col(reading_time_col).alias("_second"),
        F.struct(*value_cols).alias("_reading"),
    )
    lookups = df.select(key, time_col).dropna().distinct()
    blocked_lookups = lookups.withColumns(
        {"_block": time_slot(time_col, DAY), "_second": F.unix_seconds(time_col)}
    )
    latest_reading = F.last("_reading", ignorenulls=True).over(
        Window.partitionBy(key, "_block").orderBy("_second")
    )
    matches = (
        blocked_readings.unionByName(blocked_lookups, allowMissingColumns=True)
        .select(key, time_col, latest_reading.alias("_reading"))
        .filter(
            F.col(time_col).cast("double") - F.col("_reading")[reading_time_col]
            <= tolerance_seconds
        )
    )
    return df.join(matches, [key, time_col], "left").select(*df.columns, "_reading.*")


def join_intervals_to_tiles(
    intervals: DataFrame,
    events: DataFrame,
    key: str,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Join each interval to a few time tiles that together cover exactly its key's events in that interval.

    Intervals are half-open, ``[start, stop)``, and ``at`` is the event time, all in epoch microseconds. The
    ``measures`` are pre-aggregated per tile, and the caller applies the same aggregations across an interval's
    tiles. The cost per interval is thus roughly independent of its event count. Intervals without events get nulls.
    """
    start = F.col("start")
    stop = F.col("stop")
    event_time = F.col("at")
    tiles = (
        _explode_tile_levels(events)
        .groupBy(
            key,
            "_width",
            _tile_start(event_time, "_parent_width").alias("_parent"),
            _tile_start(event_time, "_width").alias("_tile"),
        )
        .agg(*[agg_func(name).alias(name) for name, agg_func in measures.items()])
    )
    # A tile matches if the interval contains it but not its parent. Such a parent contains one of the endpoints.
    endpoint_parents = F.array_distinct(
        F.array(
            _tile_start(start, "_parent_width"), _tile_start(stop - 1, "_parent_width")
        )
    )
    probes = (
        _explode_tile_levels(intervals)
        .withColumn("_parent", F.explode(endpoint_parents))
        .filter("_parent < start OR _parent + _parent_width > stop")
    )
    conditions = [
        F.col(f"probe.{name}") == F.col(f"tile.{name}")
        for name in (key, "_width", "_parent")
    ]
    conditions.append(F.expr("_tile >= start AND _tile + tile._width <= stop"))
    joined_df = probes.alias("probe").join(tiles.alias("tile"), conditions, "left")
    return joined_df.select(*[f"probe.{name}" for name in intervals.columns], *measures)


def _explode_tile_levels(df: DataFrame) -> DataFrame:
    """Replicate each row for every tile ``_width``, with the next larger width as ``_parent_width``."""
    levels = F.array(
        *[
            F.struct(F.lit(width), F.lit(parent_width))
            for width, parent_width in pairwise(_TILE_WIDTHS)
        ]
    )
    return df.select(
        "*",
        F.inline(levels.cast("array<struct<_width: bigint, _parent_width: bigint>>")),
    )


def _tile_start(micros: Column, width_col: str) -> Column:
    """Return the start of the tile containing ``micros``, using the tile width in ``width_col``."""
    return micros - F.pmod(micros, F.col(width_col))


def _replicate_to_later_blocks(
    df: DataFrame, time_col: str, block_seconds: int, overlap_seconds: int
) -> DataFrame:
    """Replicate each row to every ``_block`` from its own to the one ``overlap_seconds`` later."""
    last_block = time_slot(
        F.col(time_col).cast("bigint") + overlap_seconds, block_seconds
    )
    return df.withColumn(
        "_block", F.explode(F.sequence(time_slot(time_col, block_seconds), last_block))
    )
