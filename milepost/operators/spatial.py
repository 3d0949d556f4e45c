"""Spatial joins, implemented as equi-joins on grid cells followed by an exact filter.

Distance joins use a cubic grid over Earth-centred Cartesian coordinates in kilometres. That grid has no
discontinuity at the antimeridian, and its cells don't narrow towards the poles.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions import total
from milepost.functions.geo import EARTH_RADIUS_KM, haversine_km, is_valid_lon_lat
from milepost.operators.rows import skew_safe_join, union_all
from milepost.session import checkpoint

AXES = ("x", "y", "z")

# A cell is subdivided while both its candidate site count and its point count exceed this threshold.
DENSE_CELL_THRESHOLD = 64
_SUBDIVISIONS_PER_AXIS = 8
_MIN_CELL_KM = 1e-6
_ROUNDING_MARGIN = 1e-9

# Bounding box grids have cells of 2^level degrees: from about 100 m to more than the whole globe.
_FINEST_LEVEL, _COARSEST_LEVEL = -10, 9
_BOX_CELL_KEY = ["_width", "_height", "_column", "_row"]


def with_cartesian_position(df: DataFrame) -> DataFrame:
    """Add Cartesian ``x``, ``y`` and ``z`` from ``lon`` and ``lat``, or nulls if the coordinates are invalid."""
    radius = F.when(is_valid_lon_lat("lon", "lat"), EARTH_RADIUS_KM)
    lon, lat = F.radians("lon"), F.radians("lat")
    xy_radius = radius * F.cos(lat)
    return df.withColumns(
        {
            "x": xy_radius * F.cos(lon),
            "y": xy_radius * F.sin(lon),
            "z": radius * F.sin(lat),
        }
    )


def squared_length(offsets: Iterable[Column]) -> Column:
    """Return the squared Euclidean length of the vector with the given per-axis ``offsets``."""
    return total(offset * offset for offset in offsets)


def grid_cell(cell_size_km: float) -> Column:
    """Return the grid cell containing a row's position, or null if the position is null."""
    indexes = [F.floor(F.col(axis) / cell_size_km).alias(axis) for axis in AXES]
    return F.when(F.col("x").isNotNull(), F.struct(*indexes))


def explode_to_nearby_cells(
    df: DataFrame, radius_km: float, cell_size_km: float
) -> DataFrame:
    """Replicate each row to every ``cell`` that may contain a position within ``radius_km`` of it."""
    exploded_df = df
    for axis in AXES:
        first, last = (
            F.floor((F.col(axis) + offset) / cell_size_km)
            for offset in (-radius_km, radius_km)
        )
        exploded_df = exploded_df.withColumn(
            f"_{axis}", F.explode(F.sequence(first, last))
        )
    return exploded_df.select(
        *df.columns,
        F.struct(*[F.col(f"_{axis}").alias(axis) for axis in AXES]).alias("cell"),
    )


def join_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    radius_km: float,
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Add the ``city`` and ``distance_km`` of the nearest site within ``radius_km``, or nulls if there is none.

    Ties go to the city that sorts first. Both inputs need ``lon`` and ``lat``, and the rows of ``points`` must be
    distinct. Cells dense in both sites and points are repeatedly subdivided, and each subcell keeps only the sites
    that can be nearest to some position in it. This keeps the search exact without a cross join in dense areas.
    """
    cell_size_km = 2 * radius_km
    unique_sites = with_cartesian_position(
        sites.groupBy("lon", "lat").agg(F.min("city").alias("city"))
    )
    candidates = explode_to_nearby_cells(unique_sites, radius_km, cell_size_km).select(
        "cell", F.struct(*unique_sites.columns).alias("site")
    )
    pending = with_cartesian_position(points).withColumn(
        "cell", grid_cell(cell_size_km)
    )

    results = []
    while (
        cell_size_km > _MIN_CELL_KM
        and not _find_dense_cells(candidates, dense_threshold).isEmpty()
    ):
        if not results:
            pending = checkpoint(pending)
        dense_cells = _find_dense_cells(candidates, dense_threshold).join(
            _find_dense_cells(pending, dense_threshold), "cell"
        )
        flagged_df = checkpoint(
            skew_safe_join(
                pending, dense_cells.withColumn("_busy", F.lit(True)), "cell", "left"
            )
        )
        results.append(
            _select_nearest_candidate(
                flagged_df.filter("_busy IS NULL"),
                candidates,
                points.columns,
                radius_km,
            )
        )
        cell_size_km /= _SUBDIVISIONS_PER_AXIS
        pending = flagged_df.filter("_busy").drop("_busy")
        candidates = checkpoint(_split_cells(pending, candidates, cell_size_km))
        pending = pending.withColumn("cell", grid_cell(cell_size_km))
    return union_all(
        [
            *results,
            _select_nearest_candidate(pending, candidates, points.columns, radius_km),
        ]
    )


def join_points_to_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each point (``lon, lat``) to every box (``south, west, north, east``) containing it, bounds inclusive.

    Each box is indexed on the grid whose cells are just larger than it, so it overlaps at most four cells. Each point
    probes its cell in every grid in use, so small boxes stay cheap even when another box spans the globe.
    """
    sized_boxes = boxes.withColumns(
        {
            "_width": _cell_degrees("west", "east"),
            "_height": _cell_degrees("south", "north"),
        }
    )
    boxes_by_column = sized_boxes.withColumn(
        "_column", F.explode(_cells_between("west", "east", "_width"))
    )
    boxes_by_cell = boxes_by_column.withColumn(
        "_row", F.explode(_cells_between("south", "north", "_height"))
    )

    # There are twenty levels per axis, so at most 400 grids are collected.
    grids = sized_boxes.select("_width", "_height").distinct().collect() or [(1.0, 1.0)]
    cell_sizes = [
        F.struct(F.lit(width).alias("_width"), F.lit(height).alias("_height"))
        for width, height in grids
    ]
    return (
        points.select("*", F.inline(F.array(*cell_sizes)))
        .withColumn("_column", F.floor(F.col("lon") / F.col("_width")))
        .withColumn("_row", F.floor(F.col("lat") / F.col("_height")))
        .join(boxes_by_cell, _BOX_CELL_KEY)
        .filter("lon BETWEEN west AND east AND lat BETWEEN south AND north")
        .drop(*_BOX_CELL_KEY)
    )


def _cell_degrees(min_col: str, max_col: str) -> Column:
    span = F.greatest(F.col(max_col) - F.col(min_col), F.lit(2.0**_FINEST_LEVEL))
    return F.pow(2.0, F.least(F.ceil(F.log2(span)), F.lit(_COARSEST_LEVEL)))


def _cells_between(min_col: str, max_col: str, cell_size_col: str) -> Column:
    clamped_bounds = [
        F.least(F.greatest(bound, F.lit(-180)), F.lit(180))
        for bound in (min_col, max_col)
    ]
    return F.sequence(
        *[F.floor(bound / F.col(cell_size_col)) for bound in clamped_bounds]
    )


def _find_dense_cells(df: DataFrame, threshold: int) -> DataFrame:
    return df.groupBy("cell").count().filter(F.col("count") > threshold).select("cell")


def _select_nearest_candidate(
    points: DataFrame, candidates: DataFrame, columns: list[str], radius_km: float
) -> DataFrame:
    """Select each point's nearest candidate site within ``radius_km``.

    Prefilters on chord distance, which is cheap to compute and never exceeds the great-circle distance.
    """
    chord_squared = squared_length(F.col(axis) - F.col("site")[axis] for axis in AXES)
    join_condition = (F.col("cell") == F.col("site_cell")) & (
        chord_squared <= radius_km**2
    )
    match_in_radius = F.when(
        F.col("distance_km") <= radius_km, F.struct("distance_km", "site.city")
    )
    return (
        skew_safe_join(
            points,
            candidates.withColumnRenamed("cell", "site_cell"),
            join_condition,
            "left",
        )
        .withColumn("distance_km", haversine_km("lon", "lat", "site.lon", "site.lat"))
        .groupBy(*columns)
        .agg(F.min(match_in_radius).alias("best"))
        .select(*columns, "best.city", "best.distance_km")
    )


def _split_cells(
    points: DataFrame, candidates: DataFrame, cell_size_km: float
) -> DataFrame:
    """Return the candidate sites for each occupied cell of the next finer grid.

    A site is pruned if the site nearest to the cell's centre is closer even at the corner most favourable to the
    former. This is the filtering test of Kanungo et al., "An efficient k-means clustering algorithm" (2002).
    """
    site = F.col("site")
    central_site = F.col("central.site")
    centre_distance_squared = squared_length(
        site[axis] - (F.col("part")[axis] + 0.5) * cell_size_km for axis in AXES
    )
    subcell_candidates = (
        points.select("cell", grid_cell(cell_size_km).alias("part"))
        .distinct()
        .join(candidates, "cell")
        .select(
            F.col("part").alias("cell"),
            site,
            centre_distance_squared.alias("to_centre"),
        )
    )
    central_sites = subcell_candidates.groupBy("cell").agg(
        F.min(F.struct("to_centre", "site")).alias("central")
    )
    pruning_bound = cell_size_km * total(
        F.abs(site[axis] - central_site[axis]) for axis in AXES
    )
    can_be_nearest = (
        F.col("to_centre") - F.col("central.to_centre")
        <= pruning_bound + _ROUNDING_MARGIN
    )
    return (
        subcell_candidates.join(central_sites, "cell")
        .filter(can_be_nearest)
        .select("cell", "site")
    )
