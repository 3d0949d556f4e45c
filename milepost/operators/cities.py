"""Validate the city list, which is manually maintained and has no data quality guarantees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.geo import is_valid_lon_lat
from milepost.functions.text import city_slug
from milepost.operators.rows import skew_safe_join


def get_city_sites(cities: DataFrame) -> DataFrame:
    """Return ``city, lon, lat`` for rows with a name and valid coordinates. A slug may have several sites."""
    valid_cities = cities.filter("city_name != ''").filter(
        is_valid_lon_lat("lon", "lat")
    )
    return valid_cities.select(city_slug("city_name").alias("city"), "lon", "lat")


def catalog_cities(cities: DataFrame) -> DataFrame:
    """Return each distinct entry with its slug, row count and a status indicating whether it is safe to poll.

    ``shared_slug`` marks valid entries whose stored objects would collide.
    """
    validation_error = F.when(F.expr("coalesce(city_name, '') = ''"), "no_name").when(
        ~is_valid_lon_lat("lon", "lat").eqNullSafe(True), "bad_point"
    )
    entries = (
        cities.groupBy("city_name", "lon", "lat")
        .agg(F.count("*").alias("copies"))
        .withColumns({"city": city_slug("city_name"), "fault": validation_error})
    )
    duplicate_slugs = (
        entries.filter("fault IS NULL").groupBy("city").count().filter("count > 1")
    )
    return skew_safe_join(entries, duplicate_slugs, "city", "left").selectExpr(
        "city_name",
        "lon",
        "lat",
        "city",
        "copies",
        "coalesce(fault, if(count > 1, 'shared_slug', 'ok')) AS state",
    )
