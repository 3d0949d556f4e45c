"""Jobs that build the incident and weather archives from landed responses."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost import schemas
from milepost.functions.text import weather_archive_key
from milepost.functions.times import MINUTE, format_minute, floor_time
from milepost.jobs.screening import screened_responses
from milepost.operators.forecasts import (
    ALERTS,
    RECORD_TYPES,
    route_weather,
    validate_alerts,
    validate_forecast_responses,
)
from milepost.operators.incidents import (
    build_incident_snapshots,
    validate_incident_responses,
)
from milepost.operators.rows import union_all
from milepost.session import checkpoint, meanwhile
from milepost.sinks.incident_archive import write_incident_archive
from milepost.sinks.quarantine import quarantine_alerts
from milepost.sinks.weather_archive import weather_archive, write_weather_archive
from milepost.sources.tables import read_parquet


def incident_pipeline(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> None:
    """Archive the incident responses stored at ``source``."""
    archive_incidents(read_parquet(spark, source, schemas.RESPONSE), output, strict)


def weather_pipeline(
    spark: SparkSession,
    source: str,
    output: str,
    record_types: Sequence[str] = RECORD_TYPES,
    strict: bool = False,
) -> None:
    """Archive the forecast responses stored at ``source``."""
    archive_weather(
        read_parquet(spark, source, schemas.RESPONSE), output, record_types, strict
    )


def archive_incidents(responses: DataFrame, output: str, strict: bool = False) -> None:
    """Validate the responses and write one snapshot per region and minute under ``output``."""
    with screened_responses(
        validate_incident_responses(responses), output, strict
    ) as validated:
        write_incident_archive(build_incident_snapshots(validated), output)


def archive_weather(
    responses: DataFrame,
    output: str,
    record_types: Sequence[str] = RECORD_TYPES,
    strict: bool = False,
) -> None:
    """Validate the responses and write their current conditions, alerts or both under ``output``."""
    with screened_responses(
        validate_forecast_responses(responses), output, strict
    ) as validated:
        write_weather_archives(validated, output, record_types)


def write_weather_archives(
    validated: DataFrame, output: str, record_types: Sequence[str] = RECORD_TYPES
) -> dict[str, DataFrame]:
    """Route validated forecasts to their archives and return the candidate records by record type."""
    routed = route_weather(validated, record_types)
    write_tasks = [
        partial(write_weather_archive, records, output, record_type)
        for record_type, records in routed.items()
    ]
    with meanwhile(validated.sparkSession, *write_tasks):
        if ALERTS in record_types:
            quarantine_alerts(validate_alerts(validated), output)
    return routed


def archive_and_list_weather(responses: DataFrame, output: str) -> DataFrame:
    """Write both weather archives and summarize their contents for each city, type and minute in the responses."""
    spark = responses.sparkSession
    join_keys = ["city", "type", "at"]

    def union_record_keys(records_by_type: dict[str, DataFrame]) -> DataFrame:
        return union_all(
            df.select(
                "city",
                F.lit(record_type).alias("type"),
                floor_time("ts", MINUTE).alias("at"),
                "response_id",
            )
            for record_type, df in records_by_type.items()
        )

    with screened_responses(
        validate_forecast_responses(responses), output
    ) as validated:
        routed = write_weather_archives(validated, output)
        archived = {
            record_type: weather_archive(spark, output, record_type).read_with_origin(
                df
            )
            for record_type, df in routed.items()
        }
        replaced_counts = checkpoint(
            union_record_keys(routed)
            .groupBy(*join_keys)
            .agg(F.expr("count(DISTINCT response_id) - 1 AS replaced"))
        )
    record_counts = (
        union_record_keys(archived)
        .groupBy(*join_keys, "response_id")
        .agg(F.count("*").alias("records"))
    )
    return record_counts.join(replaced_counts, join_keys).select(
        "city",
        "type",
        format_minute("at").alias("minute"),
        weather_archive_key("city", F.col("type"), "at").alias("object_key"),
        "response_id",
        "records",
        "replaced",
    )
