"""Helpers for building test inputs and collecting results. All names, places and payloads are synthetic."""

import csv
import io
import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from email.utils import format_datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from milepost import schemas

START = datetime(2024, 11, 7, 14, 0, tzinfo=UTC)

# Sentinel that omits a key from a payload, unlike None, which is serialized as null.
ABSENT = object()

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(minutes: float = 0, seconds: float = 0, days: int = 0) -> datetime:
    return START + timedelta(days=days, minutes=minutes, seconds=seconds)


def epoch(minutes: float = 0, seconds: float = 0, days: int = 0) -> int:
    return int(at(minutes, seconds, days).timestamp())


def drop_absent_fields(members: dict) -> dict:
    return {key: value for key, value in members.items() if value is not ABSENT}


def incident(name: object = "a", **members: object) -> dict:
    return drop_absent_fields(
        {"id": name, "p": {"x": -74.25, "y": 40.5}, "ic": 6, "ty": 3, **members}
    )


def incident_body(*children: dict, model: object = "m1") -> dict:
    return {"tm": {"@id": model, "poi": [{"cpoi": list(children)}] if children else []}}


def forecast_body(
    time: object = epoch(),
    alerts: object = ABSENT,
    root: dict | None = None,
    **readings: object,
) -> dict:
    currently = {
        "time": time,
        "summary": "Clear",
        "nearestStormDistance": 0,
        "visibility": 6.5,
        "temperature": 52.25,
        "apparentTemperature": 50.5,
        "windSpeed": 7.5,
        "windGust": 12.0,
        "uvIndex": 1,
        "cloudCover": 0.75,
        "precipProbability": 0.5,
        "precipIntensity": 0.25,
    }
    body = {
        "latitude": 40.5,
        "longitude": -74.0,
        "timezone": "America/New_York",
        "alerts": alerts,
    }
    return drop_absent_fields(
        {
            **body,
            "currently": drop_absent_fields({**currently, **readings}),
            **(root or {}),
        }
    )


def alert(**members: object) -> dict:
    defaults = {
        "time": epoch(),
        "expires": epoch(90),
        "title": "Flood",
        "description": "Low roads",
        "uri": "u1",
    }
    return drop_absent_fields({**defaults, **members})


def response(
    response_id: int,
    body: object,
    when: datetime = START,
    key: str = "north",
    **columns: object,
) -> dict:
    """Build a successful response record. The body is serialized as JSON unless it is a string or None."""
    return {
        "response_id": response_id,
        "request_key": key,
        "fetched_at": when,
        "status": 200,
        "http_date": format_datetime(when, usegmt=True),
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        "error": None,
        **columns,
    }


def sighting(
    name: str | None,
    when: datetime = START,
    lon: float = -74.25,
    lat: float = 40.5,
    **columns: object,
) -> dict:
    location = json.dumps({"type": "Point", "coordinates": [lon, lat]})
    defaults = {
        "region": "north",
        "location": location,
        "category": "Jam",
        "magnitude": "Minor",
    }
    return {**defaults, "incedent_id": name, "date": when, **columns}


def csv_text(*records: dict, line_end: str = "\r\n") -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(schemas.INCIDENT), lineterminator=line_end)
    writer.writeheader()
    writer.writerows(
        {"date": "2024-11-07T14:00:00", "category": "Jam", **record}
        for record in records
    )
    return buffer.getvalue()


def csv_file(file_id: int, content: str, minute: int = 0, **columns: object) -> dict:
    key = f"traffic/incident_details/{at(minute):%Y-%m-%dT%H:%M:%S}.csv.gz"
    defaults = {
        "region": "north",
        "object_key": key,
        "uploaded_at": at(minute, file_id),
    }
    return {"file_id": file_id, "content": content, **defaults, **columns}


def arrow_table(schema: schemas.Schema, records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(records),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(
    spark: SparkSession, schema: schemas.Schema, records: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from ``records``, filling missing columns with null."""
    return spark.createDataFrame(arrow_table(schema, records))


def responses(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, schemas.RESPONSE, records)


def write_tables(folder: Path, **tables: Iterable[dict]) -> Path:
    """Write every input table to ``folder`` as Parquet. Tables that aren't provided are written empty."""
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row.values())
        for row in selected_df.orderBy(*selected_df.columns).toArrow().to_pylist()
    ]


def evaluate_expression(
    spark: SparkSession, dtype: str, values: Iterable, expression: Column
) -> list:
    """Evaluate ``expression`` with ``values`` in column ``v`` and return the results in input order."""
    df = make_df(
        spark,
        {"place": "int", "v": dtype},
        [{"place": i, "v": value} for i, value in enumerate(values)],
    )
    return [
        result for _, result in rows(df.select("place", expression.alias("result")))
    ]


def list_data_files(folder: str | Path) -> set[Path]:
    """Return a table's data files, excluding staged files."""
    return {*Path(folder).glob("*=*/part-*"), *Path(folder).glob("*=*/bucket=*/part-*")}
