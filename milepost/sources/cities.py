"""Read the list of cities to poll for weather."""

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from milepost import schemas

_CATALOG_PREFIX = "table:"


class CitySourceError(RuntimeError):
    """Raised when the city list can't be read."""


def read_cities(
    spark: SparkSession,
    source: str,
    table: str = "cities",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``city_name, lon, lat`` from a database, a catalog table or a Parquet location.

    ``source`` is a JDBC URL for the database containing ``table``, ``table:<name>`` for a catalog table, or a
    path. ``options`` are passed to the Spark reader, e.g. for credentials or partitioned reads. Only these three
    columns are fetched.
    """
    reader = spark.read.options(**(options or {}))
    is_jdbc = source.startswith("jdbc:")
    try:
        if is_jdbc:
            cities_df = reader.jdbc(source, table)
        elif source.startswith(_CATALOG_PREFIX):
            cities_df = reader.table(source.removeprefix(_CATALOG_PREFIX))
        else:
            cities_df = reader.parquet(source)
        return cities_df.selectExpr(
            *[
                f"try_cast({name} AS {data_type}) AS {name}"
                for name, data_type in schemas.CITY.items()
            ]
        )
    except (PySparkException, Py4JJavaError) as error:
        # A JDBC URL may contain a password, so report only the database type.
        source_label = (
            f"table {table} of the {source.split(':')[1]} database"
            if is_jdbc
            else source
        )
        raise CitySourceError(
            f"Cannot read city_name, lon and lat from {source_label}."
        ) from error
