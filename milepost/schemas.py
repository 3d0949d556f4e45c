"""Explicit table schemas, as mappings of column name to Spark type. Readers never use schema inference."""

from collections.abc import Mapping

Schema = Mapping[str, str]

CITY: Schema = {"city_name": "string", "lon": "double", "lat": "double"}

REGION: Schema = {"region": "string", "bounding_box": "string"}

TICK: Schema = {"feed": "string", "tick_at": "timestamp"}

RESPONSE: Schema = {
    "response_id": "bigint",
    "request_key": "string",
    "fetched_at": "timestamp",
    "status": "int",
    "http_date": "string",
    "body": "string",
    "error": "string",
}

CSV_FILE: Schema = {
    "file_id": "bigint",
    "region": "string",
    "object_key": "string",
    "uploaded_at": "timestamp",
    "content": "string",
}

# The 14 fields of an incident record in stored order. Downstream readers depend on the misspelled `incedent_id`.
INCIDENT: Schema = {
    "traffic_model_id": "string",
    "incedent_id": "string",
    "date": "timestamp",
    "location": "string",
    "category": "string",
    "magnitude": "string",
    "description": "string",
    "estimated_end": "string",
    "cause": "string",
    "from_street": "string",
    "to_street": "string",
    "length": "bigint",
    "delay": "bigint",
    "road": "string",
}

# The 16 fields of a current-weather record in stored order.
OBSERVATION: Schema = {
    "ts": "bigint",
    "timezone": "string",
    "location": "string",
    "summary": "string",
    "nearest_storm_distance": "double",
    "visibility": "double",
    "temp": "double",
    "apparent_temp": "double",
    "wind_speed": "double",
    "wind_gust": "double",
    "uv_index": "double",
    "cloud_cover": "double",
    "precip_type": "string",
    "precip_prob": "double",
    "precip_intensity": "double",
    "precip_intensity_error": "double",
}

# The six fields of an alert record in stored order.
ALERT: Schema = {
    "location": "string",
    "ts": "bigint",
    "expires": "timestamp",
    "title": "string",
    "description": "string",
    "uri": "string",
}

INCIDENT_HISTORY: Schema = {"region": "string", **INCIDENT}
LOADED_INCIDENT: Schema = {"file_id": "bigint", **INCIDENT_HISTORY}
WEATHER_ARCHIVE: Schema = {"city": "string", **OBSERVATION}
ALERT_ARCHIVE: Schema = {"city": "string", **ALERT}

TABLES: Mapping[str, Schema] = {
    "cities": CITY,
    "poll_regions": REGION,
    "poll_ticks": TICK,
    "incident_responses": RESPONSE,
    "forecast_responses": RESPONSE,
    "incident_csv_files": CSV_FILE,
    "incident_history": INCIDENT_HISTORY,
    "weather_archive": WEATHER_ARCHIVE,
    "alert_archive": ALERT_ARCHIVE,
    "location_documents": {"document_id": "bigint", "payload": "string"},
    "stored_objects": {
        "object_id": "bigint",
        "path": "string",
        "modified_at": "timestamp",
        "content": "binary",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert ``schema`` to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
