"""Data quality audits of raw API payloads: codes, fields, JSON types and forecast location mismatches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.codes import decode_category, decode_magnitude
from milepost.functions.geo import is_valid_lon_lat
from milepost.functions.json_values import json_integer, json_type, parse_json_value
from milepost.functions.text import city_slug
from milepost.operators.forecasts import (
    extract_forecast_coordinates,
    validate_forecast_responses,
)
from milepost.operators.incidents import (
    DetailLevel,
    flatten_clusters,
    parse_valid_snapshots,
)
from milepost.operators.responses import filter_accepted, split_http_errors
from milepost.operators.rows import skew_safe_join, with_column_evaluated_once
from milepost.session import checkpoint

# A forecast matches a site if both of its coordinates differ from the site's by less than this tolerance.
LOCATION_TOLERANCE_DEGREES = 0.1
_CELLS_PER_DEGREE = 4

_JSON_OBJECT_TYPE = "map<string, variant>"


def audit_codes(incident_responses: DataFrame) -> DataFrame:
    """Return the raw category (``ic``) and magnitude (``ty``) codes with their labels and occurrence counts."""
    codes = [
        F.struct(
            F.lit(field).alias("field"),
            json_integer(F.col(f"incident.{field}")).alias("code"),
        )
        for field in ("ic", "ty")
    ]
    label = F.when(F.col("field") == "ic", decode_category("code")).otherwise(
        decode_magnitude("code")
    )
    return (
        flatten_clusters(parse_valid_snapshots(incident_responses, DetailLevel.OUTLINE))
        .select("response_id", F.inline(F.array(*codes)))
        .groupBy("field", "code")
        .agg(
            F.count("*").alias("children"),
            F.count_distinct("response_id").alias("responses"),
        )
        .select("field", "code", label.alias("label"), "children", "responses")
    )


def profile_fields(
    incident_responses: DataFrame, forecast_responses: DataFrame
) -> DataFrame:
    """Profile the keys and JSON types of incident, forecast and ``currently`` objects, including invalid payloads."""
    http_ok_incidents, _ = split_http_errors(incident_responses)
    http_ok_forecasts, _ = split_http_errors(forecast_responses)
    clusters = parse_json_value(
        "body", "$.tm.poi", f"array<struct<cpoi: array<{_JSON_OBJECT_TYPE}>>>"
    )["cpoi"]
    children = F.explode(F.flatten(F.array_compact(clusters)))
    incidents = http_ok_incidents.select(
        F.lit("incident").alias("scope"), children.alias("part")
    )
    forecasts = with_column_evaluated_once(
        http_ok_forecasts, "root", parse_json_value("body", kind=_JSON_OBJECT_TYPE)
    ).selectExpr(
        f"stack(2, 'forecast', root, 'currently', try_cast(root['currently'] AS {_JSON_OBJECT_TYPE})) AS (scope, part)"
    )
    # Append a null sentinel entry to each object so that the same aggregation also counts the objects.
    entries = F.array_append(F.map_entries("part"), None)
    counts = checkpoint(
        incidents.union(forecasts)
        .select("scope", F.explode(entries).alias("entry"))
        .groupBy(
            "scope",
            F.col("entry.key").alias("field"),
            json_type(F.col("entry.value")).alias("json_type"),
        )
        .agg(F.count("*").alias("occurrences"))
    )
    object_counts = counts.filter("field IS NULL").selectExpr(
        "scope", "occurrences AS objects"
    )
    return (
        counts.filter("field IS NOT NULL")
        .join(object_counts, "scope")
        .selectExpr(
            "scope",
            "field",
            "json_type",
            "occurrences",
            "occurrences / objects AS share",
        )
    )


def find_location_mismatches(
    forecast_responses: DataFrame, cities: DataFrame
) -> DataFrame:
    """Find forecasts whose coordinates match none of the requested city's sites, and classify each mismatch."""
    lat, lon = extract_forecast_coordinates("payload")
    forecasts = filter_accepted(validate_forecast_responses(forecast_responses)).select(
        "response_id",
        F.col("request_key").alias("city"),
        lat.alias("lat"),
        lon.alias("lon"),
    )
    sites = cities.filter(is_valid_lon_lat("lon", "lat")).select(
        city_slug("city_name").alias("site"),
        F.col("lat").alias("site_lat"),
        F.col("lon").alias("site_lon"),
    )
    # Add grid cells to the join key to avoid comparing every forecast with all the sites that share its slug.
    site_cells = sites.distinct()
    margin = 1.1 * LOCATION_TOLERANCE_DEGREES
    for axis in ("lat", "lon"):
        site_coord = F.col(f"site_{axis}")
        site_cells = site_cells.withColumn(
            f"cell_{axis}",
            F.explode(
                F.sequence(
                    _cell_index(site_coord - margin), _cell_index(site_coord + margin)
                )
            ),
        )

    def is_within_tolerance(axis: str, coord_col: str) -> Column:
        same_cell = F.col(f"cell_{axis}") == _cell_index(F.col(coord_col))
        return same_cell & (
            F.abs(F.col(f"site_{axis}") - F.col(coord_col)) < LOCATION_TOLERANCE_DEGREES
        )

    def matches_site(lat_col: str, lon_col: str) -> Column:
        return (
            (F.col("site") == F.col("city"))
            & is_within_tolerance("lat", lat_col)
            & is_within_tolerance("lon", lon_col)
        )

    mismatches = checkpoint(
        forecasts.join(site_cells, matches_site("lat", "lon"), "left_anti")
    )
    swapped = mismatches.join(
        site_cells, matches_site("lon", "lat"), "left_semi"
    ).selectExpr("response_id", "true AS swapped")
    known_cities = sites.selectExpr("site AS city", "true AS known").distinct()
    mismatch_reason = """CASE WHEN known IS NULL THEN 'unknown_city'
                      WHEN lat IS NULL OR lon IS NULL THEN 'no_point'
                      WHEN swapped THEN 'swapped'
                      ELSE 'elsewhere' END AS problem"""
    flagged = skew_safe_join(
        mismatches.join(swapped, "response_id", "left"), known_cities, "city", "left"
    )
    return flagged.selectExpr("response_id", "city", "lat", "lon", mismatch_reason)


def _cell_index(degrees: Column) -> Column:
    return F.floor(degrees * _CELLS_PER_DEGREE)
