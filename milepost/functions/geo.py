"""Serialization, parsing and distance functions for geographic points."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions import ColumnOrName, as_column, let
from milepost.functions.json_values import json_number, parse_json_value
from milepost.functions.text import format_decimal

EARTH_RADIUS_KM = 6371.0

# Serialized Point formats: the current one, and the two that legacy incident and weather readers expect.
_POINT_TEMPLATE = '{"type":"Point","coordinates":[%s,%s]}'
_LEGACY_INCIDENT_POINT_TEMPLATE = "{'type': 'Point', 'coordinates': [%s, %s]}"
_LEGACY_WEATHER_POINT_TEMPLATE = '{"coordinates": [%s, %s], "type": "Point"}'

_DECIMAL_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?"


def geojson_point(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Format coordinates as a GeoJSON Point. A missing coordinate is written as null."""
    return F.format_string(_POINT_TEMPLATE, lon, lat)


def incident_point(
    lon: ColumnOrName, lat: ColumnOrName, legacy: bool = False
) -> Column:
    """Format an incident location, longitude first. The legacy format is single-quoted, so it isn't valid JSON."""
    if not legacy:
        return geojson_point(lon, lat)
    coords = [F.coalesce(format_decimal(coord), F.lit("None")) for coord in (lon, lat)]
    return F.format_string(_LEGACY_INCIDENT_POINT_TEMPLATE, *coords)


def weather_point(lat: ColumnOrName, lon: ColumnOrName, legacy: bool = False) -> Column:
    """Format a weather location. Unlike GeoJSON, the weather archives put the latitude first."""
    if not legacy:
        return F.format_string(_POINT_TEMPLATE, lat, lon)
    return F.format_string(
        _LEGACY_WEATHER_POINT_TEMPLATE, format_decimal(lat), format_decimal(lon)
    )


def parse_point_coordinates(location: ColumnOrName) -> Column:
    """Extract the coordinates of a well-formed Point in stored order, with null for a missing coordinate."""
    coords_text = F.substring_index(F.substring_index(location, "[", -1), "]", 1)
    return F.split(coords_text, ",").try_cast("array<double>")


def read_incident_point(location: ColumnOrName) -> Column:
    """Parse a single- or double-quoted incident location into ``(lon, lat)``, or null if malformed or out of range."""
    as_json = F.replace(
        F.replace(location, F.lit("'"), F.lit('"')), F.lit("None"), F.lit("null")
    )
    coords = _parse_coordinates(
        location, [_POINT_TEMPLATE, _LEGACY_INCIDENT_POINT_TEMPLATE], as_json
    )
    return _validate_point(coords, lon_index=0, lat_index=1)


def read_weather_point(location: ColumnOrName) -> Column:
    """Parse a latitude-first weather location into ``(lon, lat)``, or null if malformed or out of range."""
    coords = _parse_coordinates(
        location, [_LEGACY_WEATHER_POINT_TEMPLATE, _POINT_TEMPLATE], as_json=location
    )
    return _validate_point(coords, lon_index=1, lat_index=0)


def is_valid_lon_lat(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Check that both coordinates are in range. Filtering on this predicate also drops null and NaN values."""
    return (F.abs(lon) <= 180) & (F.abs(lat) <= 90)


def haversine_km(lon: str, lat: str, other_lon: str, other_lat: str) -> Column:
    """Compute the great-circle distance in kilometers between two points, given their coordinate column names."""

    def haversine(start: str, end: str) -> Column:
        return F.pow(F.sin(F.radians(F.col(end) - F.col(start)) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat)) * F.cos(F.radians(other_lat))
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(
            F.sqrt(
                haversine(lat, other_lat) + cos_lat_product * haversine(lon, other_lon)
            )
        )
    )


def _parse_coordinates(
    location: ColumnOrName, templates: Sequence[str], as_json: ColumnOrName
) -> Column:
    """Extract coordinates, falling back to the JSON parser only for the rare locations that match no template."""
    pattern = "|".join(
        re.escape(template) % (_DECIMAL_PATTERN, _DECIMAL_PATTERN)
        for template in templates
    )
    json_coords = F.transform(
        parse_json_value(as_json, "$.coordinates", "array<variant>"), json_number
    )
    return F.when(
        as_column(location).rlike(rf"\A(?:{pattern})\z"),
        parse_point_coordinates(location),
    ).otherwise(json_coords)


def _validate_point(coords: Column, lon_index: int, lat_index: int) -> Column:
    def to_valid_point(pair: Column) -> Column:
        lon = F.get(pair, lon_index)
        lat = F.get(pair, lat_index)
        return F.when(
            (F.size(pair) == 2) & is_valid_lon_lat(lon, lat),
            F.struct(lon.alias("lon"), lat.alias("lat")),
        )

    return let(coords, to_valid_point)
