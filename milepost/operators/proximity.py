"""Cluster events into chains by spatiotemporal proximity, without materializing all linked pairs.

A dense group of n events has O(n^2) links. To avoid enumerating them, events are first bucketed into *cliques*:
space-time cells small enough that all events in a cell are linked. Each event is then checked against nearby
cliques for *any* member within the link threshold, using a semi-join that stops at the first match.

Events have a unique string id ``event``, a position (``x``, ``y``, ``z``) and a time ``t`` in epoch microseconds.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.geo import EARTH_RADIUS_KM
from milepost.functions.times import MICROS_PER_SECOND, time_slot
from milepost.operators.graph import connected_components, node_id
from milepost.operators.rows import skew_safe_join
from milepost.operators.spatial import (
    AXES,
    grid_cell,
    explode_to_nearby_cells,
    squared_length,
)
from milepost.session import cached, checkpoint

_DIMENSIONS = (*AXES, "t")

# Approximate number of events per time block when searching a chain.
EVENTS_PER_TASK = 250_000
_COMPARISON_BATCH_SIZE = 1_000_000
_UNREACHED = np.iinfo(np.int32).max

# Linked events are at most one unit apart on the sweep axis. The extra margin allows for rounding error.
_SWEEP_RADIUS = 1.001


@dataclass(frozen=True)
class LinkThreshold:
    """Maximum great-circle distance (``km``) and time difference (``seconds``) between linked events, inclusive."""

    km: float
    seconds: int

    @property
    def chord_km(self) -> float:
        """The distance threshold as a chord length through the Earth."""
        return 2 * EARTH_RADIUS_KM * math.sin(self.km / (2 * EARTH_RADIUS_KM))

    @property
    def micros(self) -> int:
        """The time threshold in microseconds."""
        return self.seconds * MICROS_PER_SECOND

    @property
    def cell_km(self) -> float:
        """The side length of the grid cells used to find nearby cliques."""
        return 4 * self.km

    def bridges(self, axis_distance: Callable[[str], Column]) -> Column:
        """Check whether the distances along ``x``, ``y``, ``z`` and ``t`` are within the link threshold."""
        return (squared_length(map(axis_distance, AXES)) <= self.chord_km**2) & (
            axis_distance("t") <= self.micros
        )


def assign_chain_ids(
    events: DataFrame, keys: Sequence[str], reach: LinkThreshold
) -> DataFrame:
    """Add ``chain``, a connected component id shared by transitively linked events with equal ``keys``."""
    members = checkpoint(_with_cliques(events, keys, reach))
    linked_cliques = _find_linked_cliques(members, keys, reach).filter(
        "clique != other"
    )
    locality_key = F.xxhash64(*keys, F.shiftright("slot", 6)).alias("near")
    edges = linked_cliques.select(
        F.col("clique").alias("a"), F.col("other").alias("b"), locality_key
    ).distinct()
    components = connected_components(edges).withColumnRenamed("node", "clique")
    with_components = skew_safe_join(members, components, "clique", "left")
    return with_components.selectExpr(
        *events.columns, "coalesce(component, clique) AS chain"
    )


def compute_hops_from_roots(
    events: DataFrame, reach: LinkThreshold, events_per_task: int = EVENTS_PER_TASK
) -> DataFrame:
    """Return ``event, hops``, the shortest path length to each event from the ``root`` of its ``chain``.

    Chains are split into time blocks, and a task runs a full BFS of each block from the events with known hop counts.
    Adjacent blocks share their boundary events, whose hop counts are propagated until they converge. The number of
    iterations therefore scales with the number of blocks in the longest chain, not with its hop count.

    ``events`` is read several times.
    """
    block_events = checkpoint(_assign_time_blocks(events, reach, events_per_task))
    known_hops = (
        block_events.filter("is_root").selectExpr("event", "0 AS hops").distinct()
    )
    # Sort by block before caching so each iteration can prune the cached batches of inactive blocks.
    with cached(
        block_events.filter("is_split").sortWithinPartitions("block")
    ) as split_chains:
        changed = split_chains.filter("is_root")
        while active_blocks := [
            row.block
            for row in changed.select(F.explode("blocks").alias("block"))
            .distinct()
            .collect()
        ]:
            reached = _search(
                split_chains.filter(F.col("block").isin(active_blocks)),
                known_hops,
                reach,
                events_per_task,
            )
            candidates = reached.filter("size(blocks) > 1").unionByName(
                known_hops, allowMissingColumns=True
            )
            # Known hop counts have null blocks, so they sort first on ties.
            min_hops = checkpoint(
                candidates.groupBy("event").agg(
                    F.expr("min(struct(hops, blocks)) AS best")
                )
            )
            known_hops, changed = min_hops.select(
                "event", "best.hops"
            ), min_hops.select("best.blocks")
    return (
        _search(block_events, known_hops, reach, events_per_task)
        .filter("block = blocks[0]")
        .select("event", "hops")
    )


def _with_cliques(
    events: DataFrame, keys: Sequence[str], reach: LinkThreshold
) -> DataFrame:
    """Assign each event a clique: one time ``slot`` in a cube whose diagonal is just under the distance threshold."""
    cube = grid_cell(0.999 * reach.chord_km / math.sqrt(3))
    slot = time_slot(F.timestamp_micros("t"), reach.seconds)
    bucketed = events.withColumns({"slot": slot, "cell": grid_cell(reach.cell_km)})
    return bucketed.withColumn("clique", node_id(*keys, "slot", cube))


def _find_linked_cliques(
    members: DataFrame, keys: Sequence[str], reach: LinkThreshold
) -> DataFrame:
    """Pair each event with every clique (``other``) in the same or next slot that has a member linked to it.

    Cliques are prefiltered by bounding box before individual members are compared.
    """
    bounding_boxes = members.groupBy(
        *keys, "slot", "cell", F.col("clique").alias("other")
    ).agg(
        F.struct(*[F.min(name).alias(name) for name in _DIMENSIONS]).alias("low"),
        F.struct(*[F.max(name).alias(name) for name in _DIMENSIONS]).alias("high"),
    )

    def distance_to_box(name: str) -> Column:
        return F.greatest(
            F.col("low")[name] - F.col(name),
            F.col(name) - F.col("high")[name],
            F.lit(0),
        )

    candidates = (
        explode_to_nearby_cells(members.drop("cell"), reach.km, reach.cell_km)
        .withColumn("slot", F.expr("explode(array(slot, slot + 1))"))
        .join(bounding_boxes, [*keys, "slot", "cell"])
        .filter(reach.bridges(distance_to_box))
    )
    neighbors = members.select(
        F.col("clique").alias("partner_clique"), F.struct(*_DIMENSIONS).alias("partner")
    )
    is_linked = reach.bridges(lambda name: F.abs(F.col(name) - F.col("partner")[name]))
    return candidates.join(
        neighbors, (F.col("other") == F.col("partner_clique")) & is_linked, "left_semi"
    )


def _assign_time_blocks(
    events: DataFrame, reach: LinkThreshold, events_per_task: int
) -> DataFrame:
    """Return one row per event and ``block`` in its ``blocks``. Each block overlaps the next by one time slot.

    A link spans at most two slots, so every link is fully contained in some block.
    """
    bucketed = events.withColumn(
        "slot", time_slot(F.timestamp_micros("t"), reach.seconds)
    )
    window = Window.partitionBy("chain").orderBy("slot")
    slot_blocks = (
        bucketed.groupBy("chain", "slot")
        .count()
        .withColumn(
            "block",
            F.floor((F.sum("count").over(window) - F.col("count")) / events_per_task),
        )
        .select(
            "chain",
            "slot",
            F.array_distinct(
                F.array_compact(F.array("block", F.lag("block").over(window)))
            ).alias("blocks"),
            (F.max("block").over(Window.partitionBy("chain")) > 0).alias("is_split"),
        )
    )
    return bucketed.join(slot_blocks, ["chain", "slot"]).selectExpr(
        "chain",
        "event",
        *_DIMENSIONS,
        "event = root AS is_root",
        "is_split",
        "blocks",
        "explode(blocks) AS block",
    )


def _search(
    seats: DataFrame, known: DataFrame, reach: LinkThreshold, events_per_task: int
) -> DataFrame:
    """Return the events reachable from a ``known`` event within their block, with their minimum ``hops``."""

    def search_bucket(bucket: pa.Table) -> pa.Table:
        return _run_local_bfs(bucket, reach)

    # Most blocks are tiny, so hash them into buckets of roughly one task's capacity.
    num_buckets = (
        seats.count() // events_per_task
        + seats.sparkSession.sparkContext.defaultParallelism
    )
    bucketed = seats.join(known, "event", "left").withColumn(
        "lot", F.pmod(F.xxhash64("chain", "block"), num_buckets)
    )
    return bucketed.groupBy("lot").applyInArrow(
        search_bucket, bucketed.select("event", "block", "blocks", "hops").schema
    )


def _run_local_bfs(bucket: pa.Table, reach: LinkThreshold) -> pa.Table:
    """Run a breadth-first search over many blocks at once, comparing only events that are close on the sweep axis.

    Depths are relative to each block's minimum known hop count. A known event enters the frontier at its own depth.
    """
    events, block_starts, block_idx = _sort_along_sweep_axis(bucket, reach)
    x, y, z, t, line = (events[name].to_numpy() for name in (*_DIMENSIONS, "line"))
    known_hops = events["hops"].fill_null(_UNREACHED).to_numpy()
    min_hops = np.minimum.reduceat(known_hops, block_starts)[block_idx]
    depths = np.where(known_hops == _UNREACHED, _UNREACHED, known_hops - min_hops)
    pending = np.flatnonzero(depths != _UNREACHED)
    while pending.size:
        depth = depths[pending].min()
        frontier = np.unique(pending[depths[pending] == depth])
        deferred = pending[depths[pending] > depth]
        low, high = np.searchsorted(
            line,
            [line[frontier[0]] - _SWEEP_RADIUS, line[frontier[-1]] + _SWEEP_RADIUS],
        )
        candidates = unvisited = low + np.flatnonzero(depths[low:high] > depth + 1)
        while frontier.size and unvisited.size:
            src, dst, frontier = _next_comparison_batch(line, frontier, unvisited)
            in_radius = (x[src] - x[dst]) ** 2 + (y[src] - y[dst]) ** 2 + (
                z[src] - z[dst]
            ) ** 2 <= reach.chord_km**2
            depths[dst[in_radius & (np.abs(t[src] - t[dst]) <= reach.micros)]] = (
                depth + 1
            )
            unvisited = unvisited[depths[unvisited] > depth + 1]
        pending = np.concatenate(
            [candidates[depths[candidates] == depth + 1], deferred]
        )
    reached = depths != _UNREACHED
    hops = pa.array(depths[reached] + min_hops[reached], pa.int32())
    return (
        events.select(["event", "block", "blocks"])
        .filter(reached)
        .append_column("hops", hops)
    )


def _sort_along_sweep_axis(
    bucket: pa.Table, reach: LinkThreshold
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Sort events by ``line``, a sweep axis that maps each block's longest dimension to its own disjoint range.

    Return the sorted events, each block's start offset and each event's block index.
    """
    events = bucket.sort_by([("chain", "ascending"), ("block", "ascending")])
    chain_idx = events["chain"].combine_chunks().dictionary_encode().indices.to_numpy()
    is_block_start = (np.diff(chain_idx, prepend=-1) != 0) | (
        np.diff(events["block"].to_numpy(), prepend=-1) != 0
    )
    block_starts = np.flatnonzero(is_block_start)
    block_idx = np.cumsum(is_block_start) - 1
    scales = {**dict.fromkeys(AXES, reach.chord_km), "t": reach.micros}
    coords = np.column_stack(
        [events[name].to_numpy() / scale for name, scale in scales.items()]
    )
    coords -= np.minimum.reduceat(coords, block_starts)[block_idx]
    extents = np.maximum.reduceat(coords, block_starts)
    lengths = extents.max(axis=1) + 2 * _SWEEP_RADIUS
    line = (np.cumsum(lengths) - lengths)[block_idx] + coords[
        np.arange(len(block_idx)), extents.argmax(axis=1)[block_idx]
    ]
    return (
        events.append_column("line", pa.array(line)).sort_by("line"),
        block_starts,
        block_idx,
    )


def _next_comparison_batch(
    line: np.ndarray, frontier: np.ndarray, unvisited: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a bounded batch of pairs to compare, as frontier and unvisited indices, plus the remaining frontier."""
    start, stop = np.searchsorted(
        line[unvisited],
        [line[frontier] - _SWEEP_RADIUS, line[frontier] + _SWEEP_RADIUS],
    )
    end_offsets = np.cumsum(stop - start)
    num_sources = max(1, np.searchsorted(end_offsets, _COMPARISON_BATCH_SIZE))
    src_idx = np.repeat(np.arange(num_sources), (stop - start)[:num_sources])
    dst_idx = stop[src_idx] - end_offsets[src_idx] + np.arange(len(src_idx))
    return frontier[src_idx], unvisited[dst_idx], frontier[num_sources:]
