"""Tests for spatial joins and graph traversals of arbitrary depth.

Results are compared with brute-force implementations. Dense inputs must not trigger an all-pairs join.
"""

import math
import random

import pytest
from pyspark.sql import functions as F

from milepost import schemas
from milepost.analytics import clusters, geography
from milepost.operators import proximity
from milepost.operators.graph import connected_components, node_id
from milepost.operators.spatial import join_nearest_site, join_points_to_boxes
from tests.support.builders import at, make_df, rows, sighting

POINT_SCHEMA = {"id": "int", "lon": "double", "lat": "double"}
SITE_SCHEMA = {"city": "string", "lon": "double", "lat": "double"}
BOX_SCHEMA = {
    "box": "int",
    **dict.fromkeys(("south", "west", "north", "east"), "double"),
}


def km(a, b):
    lon1, lat1, lon2, lat2 = map(math.radians, (a["lon"], a["lat"], b["lon"], b["lat"]))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))


def random_points(rng, count, stddev):
    """Generate random points around a mid-latitude location, the antimeridian and the North Pole."""
    centres = [rng.choice([(-74, 40), (180, -16), (0, 89.9)]) for _ in range(count)]
    return [
        {
            "lon": (lon + rng.gauss(0, stddev if lat < 89 else 100) + 180) % 360 - 180,
            "lat": min(90, rng.gauss(lat, stddev)),
        }
        for lon, lat in centres
    ]


@pytest.mark.parametrize("crowded", [10_000, 12])
def test_nearest_site_matches_brute_force_with_and_without_cell_splitting(
    spark, crowded
):
    rng = random.Random(1)
    sites = [
        {"city": f"c{i}", **coords}
        for i, coords in enumerate(
            random_points(rng, 150, 0.1) + random_points(rng, 150, 0.002)
        )
    ]
    sites.append(sites[0] | {"city": "a twin"})
    points = [
        {"id": i, **coords}
        for i, coords in enumerate(
            random_points(rng, 300, 0.3) + random_points(rng, 200, 0.004)
        )
    ]
    invalid_points = [
        {"id": 500, "lon": None, "lat": 40.0},
        {"id": 501, "lon": 286.0, "lat": 40.0},
    ]

    actual = rows(
        join_nearest_site(
            make_df(spark, POINT_SCHEMA, points + invalid_points),
            make_df(spark, SITE_SCHEMA, sites),
            25,
            crowded,
        )
    )
    nearest = [
        min((km(point, site), site["city"]) for site in sites) for point in points
    ]
    expected = [
        (city, pytest.approx(dist, abs=1e-9)) if dist <= 25 else (None, None)
        for dist, city in nearest
    ]
    assert [row[3:] for row in actual] == [*expected, (None, None), (None, None)]


def test_joins_points_to_bounding_boxes_of_any_size(spark):
    rng = random.Random(2)
    points = [
        {"id": i, "lon": rng.randint(-40, 40) / 4, "lat": rng.randint(-40, 40) / 4}
        for i in range(300)
    ]
    boxes = []
    for i in range(60):
        south = rng.randint(-48, 30) / 4
        west = rng.randint(-48, 30) / 4
        height, width = rng.choices([0, 0.25, 1, 4, 7.5, 1e6], k=2)
        boxes.append(
            {
                "box": i,
                "south": south,
                "west": west,
                "north": south + height,
                "east": west + width,
            }
        )
    expected = [
        (point["id"], box["box"])
        for point in points
        for box in boxes
        if box["south"] <= point["lat"] <= box["north"]
        and box["west"] <= point["lon"] <= box["east"]
    ]
    assert (
        rows(
            join_points_to_boxes(
                make_df(spark, POINT_SCHEMA, points), make_df(spark, BOX_SCHEMA, boxes)
            ),
            "id",
            "box",
        )
        == expected
    )


def shortest_path_lengths(start, get_neighbours):
    """Return the minimum hop count from ``start`` to each reachable node, using breadth-first search."""
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in get_neighbours(node):
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return hops


@pytest.mark.parametrize("edges_at_a_time", [100_000, 40])
def test_connected_components_of_path_star_and_random_graphs(spark, edges_at_a_time):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(1500)] + [(2000, n) for n in range(2000, 2600)]
    edges += [
        (rng.randrange(3000, 3800), rng.randrange(3000, 3800)) for _ in range(450)
    ]
    edges_df = make_df(
        spark, {"a": "int", "b": "int"}, [{"a": a, "b": b} for a, b in edges]
    )
    hashed_edges_df = edges_df.select(
        node_id("a").alias("a"),
        node_id("b").alias("b"),
        F.xxhash64("a", "b").alias("near"),
    )
    components_df = connected_components(hashed_edges_df, edges_at_a_time).join(
        spark.range(4000).withColumn("node", node_id("id")), "node"
    )
    actual = {
        frozenset(row[1])
        for row in components_df.groupBy("component")
        .agg(F.collect_list("id"))
        .collect()
    }

    neighbours, expected = {}, set()
    for a, b in edges:
        neighbours.setdefault(a, []).append(b)
        neighbours.setdefault(b, []).append(a)
    for node in neighbours:
        if not any(node in component for component in expected):
            expected.add(frozenset(shortest_path_lengths(node, neighbours.get)))
    assert actual == expected


@pytest.mark.parametrize("events_per_task", [100_000, 5])
def test_cascades_match_brute_force_with_one_or_many_time_blocks(
    spark, events_per_task
):
    rng = random.Random(4)
    points = [point for point in random_points(rng, 150, 0.012) if point["lat"] < 89]
    onsets = {
        f"i{i}": {"road": rng.choice("AB"), "minute": rng.randrange(0, 100, 10), **p}
        for i, p in enumerate(points)
    }
    onsets |= {f"copy of {name}": onsets[name] for name in ("i0", "i1", "i2")}

    def get_neighbours(name):
        a = onsets[name]
        return [
            n
            for n, b in onsets.items()
            if a["road"] == b["road"]
            and abs(a["minute"] - b["minute"]) <= 30
            and km(a, b) <= 2
        ]

    expected = {}
    for root in sorted(onsets, key=lambda name: (onsets[name]["minute"], name)):
        if root not in expected:
            hops = shortest_path_lengths(root, get_neighbours)
            expected |= {
                name: (name, root, len(hops), count)
                for name, count in hops.items()
                if len(hops) > 1
            }

    history = [
        sighting(name, at(o["minute"]), o["lon"], o["lat"], road=o["road"])
        for name, o in onsets.items()
    ]
    cascades_df = clusters.find_incident_cascades(
        make_df(spark, schemas.INCIDENT_HISTORY, history),
        events_per_task=events_per_task,
    )
    assert rows(
        cascades_df, "incedent_id", "root_id", "cascade_size", "hops"
    ) == sorted(expected.values())


@pytest.mark.parametrize("length", [12, 1200])
def test_long_cascade_takes_one_iteration_per_time_block_not_per_hop(
    spark, monkeypatch, length
):
    original_search = proximity._search
    search_calls = []
    monkeypatch.setattr(
        proximity,
        "_search",
        lambda *args: search_calls.append(1) or original_search(*args),
    )
    chain = [
        sighting(
            f"{i:04}", at(30 * i), 170 + 0.015 * i - 360 * (i > 666), 0.0, road="A"
        )
        for i in range(length)
    ]
    cascades_df = clusters.find_incident_cascades(
        make_df(spark, schemas.INCIDENT_HISTORY, chain), events_per_task=length // 6
    )
    assert rows(cascades_df, "hops", "root_id", "cascade_size") == [
        (i, "0000", length) for i in range(length)
    ]
    assert len(search_calls) == 6 + 1


def test_shortest_paths_cross_time_blocks_in_both_directions(spark):
    path = [
        *[(30 * step, 0) for step in range(4)],
        (90, 1),
        *[(90 - 30 * step, 2) for step in range(4)],
    ]
    chain = [
        sighting(str(i), at(minute), 0.015 * lon_step, 0.0, road="A")
        for i, (minute, lon_step) in enumerate(path)
    ]
    cascades_df = clusters.find_incident_cascades(
        make_df(spark, schemas.INCIDENT_HISTORY, chain), events_per_task=2
    )
    assert [hops for _, hops in rows(cascades_df, "incedent_id", "hops")] == [
        0,
        1,
        2,
        3,
        3,
        4,
        4,
        5,
        6,
    ]


def test_hotspots_merge_diagonal_cells_but_not_across_gaps(spark):
    cells = [(x, x % 2) for x in range(-300, 300)] + [(301, 0)]
    history = [
        sighting(f"{x} {n}", lon=(x + 0.5) / 128, lat=(y + 0.5) / 128)
        for x, y in cells
        for n in range(3)
    ]
    hotspots_df = clusters.find_hotspots(
        make_df(spark, schemas.INCIDENT_HISTORY, history)
    )
    assert rows(hotspots_df, "cell_x", "cell_y", "cells", "incidents") == [
        (-300, 0, 600, 1800),
        (301, 0, 1, 3),
    ]


def test_dense_simultaneous_incidents_avoid_all_pairs_join(spark):
    """An all-pairs join would produce 3.6 billion rows, so the test would not finish."""
    rng, num_incidents = random.Random(5), 60_000
    dense_incidents = [
        sighting(
            f"{i:05}",
            lon=rng.uniform(0, 0.01),
            lat=rng.uniform(0, 0.01),
            road="A",
            category="Accident",
        )
        for i in range(num_incidents)
    ]
    history_df = make_df(spark, schemas.INCIDENT_HISTORY, dense_incidents)
    assert geography.find_secondary_incidents(history_df).count() == 0
    assert rows(
        clusters.find_incident_cascades(history_df).groupBy("root_id", "hops").count()
    ) == [("00000", 0, 1), ("00000", 1, num_incidents - 1)]
