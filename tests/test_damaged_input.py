"""Fuzz tests comparing Spark validation with a plain Python reference on thousands of corrupted bodies and files.

All inputs are synthetic.
"""

import csv
import io
import json
import random
import re
from datetime import datetime
from decimal import Decimal

import pytest

from milepost import schemas
from milepost.operators import forecasts, incidents
from milepost.operators.csv_files import build_load_report, validate_csv_files
from tests.support.builders import (
    alert,
    csv_file,
    csv_text,
    forecast_body,
    make_df,
    incident,
    response,
    responses,
    rows,
)

NOT_JSON = object()
FUZZ_VALUES = [
    None,
    True,
    "",
    "6",
    "NaN",
    6,
    6.0,
    -0.5,
    1e22,
    2**63,
    2**53 + 1,
    [],
    [None],
    [{}],
    [[]],
    {},
    {"x": 1},
]
FUZZ_STRINGS = [*"{}[]\",:\\ \n\0/'-.e0", "null", "NaN", "\\u00", "\ufeff", ""]


def mutate_value(rng, value):
    """Return a copy of ``value`` with one random element, at any depth, replaced or removed."""
    if not value or not isinstance(value, dict | list) or rng.random() < 0.1:
        return rng.choice(FUZZ_VALUES)
    mutated = value.copy()
    key = rng.choice(list(value) if isinstance(value, dict) else range(len(value)))
    if rng.random() < 0.1:
        del mutated[key]
    else:
        mutated[key] = mutate_value(rng, value[key])
    return mutated


def generate_corrupt_bodies(valid_body, count=4000):
    rng = random.Random(1)
    for _ in range(count):
        text = json.dumps(mutate_value(rng, valid_body), indent=rng.choice([None, 0]))
        if rng.random() < 0.4:
            offset = rng.choice([0, len(text), *rng.choices(range(len(text)), k=6)])
            text = (
                text[:offset]
                + rng.choice(FUZZ_STRINGS)
                + text[offset + rng.randrange(2) :]
            )
        yield text


def parsed(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant, parse_float=Decimal)
    except ValueError:
        return NOT_JSON


def has_keys(value, *keys):
    return isinstance(value, dict) and all(key in value for key in keys)


def is_list_of(value, predicate):
    return isinstance(value, list) and all(map(predicate, value))


def as_float(value):
    return float(Decimal(value)) if type(value) in (int, Decimal) else None


def as_integer(value):
    fits_bigint = as_float(value) is not None and -(2**63) <= value < 2**63
    return int(value) if fits_bigint and value == int(value) else None


def expected_incident_verdict(body):
    def is_valid_child(child):
        return has_keys(child, "id", "ic", "ty", "p") and has_keys(child["p"], "x", "y")

    def is_valid_entry(entry):
        return has_keys(entry) and is_list_of(entry.get("cpoi", []), is_valid_child)

    if body is NOT_JSON:
        return "bad_json"
    is_valid = (
        has_keys(body, "tm")
        and has_keys(body["tm"], "@id", "poi")
        and is_list_of(body["tm"]["poi"], is_valid_entry)
    )
    return "ok" if is_valid else "bad_shape"


def expected_forecast_verdict(body):
    if body is NOT_JSON:
        return "bad_json"
    if not has_keys(body, *forecast_body()) or not has_keys(
        body["currently"], *forecast_body()["currently"]
    ):
        return "bad_shape"
    epoch_seconds = as_integer(body["currently"]["time"])
    return (
        "ok"
        if epoch_seconds is not None and 0 <= epoch_seconds <= 253402300799
        else "bad_time"
    )


@pytest.fixture(scope="module")
def incident_texts():
    child = incident(d="slow", l=100, dl=60)
    return list(
        generate_corrupt_bodies(
            {
                "tm": {
                    "@id": "m",
                    "poi": [{"cpoi": [child, child]}, child, {"cpoi": [child]}],
                }
            }
        )
    )


@pytest.mark.parametrize("detail", incidents.DetailLevel)
def test_incident_validation_matches_reference(spark, incident_texts, detail):
    responses_df = responses(
        spark, *[response(i, text) for i, text in enumerate(incident_texts)]
    )
    expected = [expected_incident_verdict(parsed(text)) for text in incident_texts]
    assert set(expected) == {"ok", "bad_json", "bad_shape"}
    validated_df = incidents.validate_incident_responses(responses_df, detail)
    assert rows(validated_df, "response_id", "verdict") == list(enumerate(expected))


def test_incident_numeric_fields_match_reference(spark, incident_texts):
    responses_df = responses(
        spark, *[response(i, text) for i, text in enumerate(incident_texts)]
    )
    expected = [
        (
            i,
            poi_pos,
            child_pos,
            as_float(child["p"]["x"]),
            as_integer(child.get("l")),
            as_integer(child.get("dl")),
        )
        for i, body in enumerate(map(parsed, incident_texts))
        if expected_incident_verdict(body) == "ok"
        for poi_pos, entry in enumerate(body["tm"]["poi"])
        for child_pos, child in enumerate(entry.get("cpoi", []))
    ]
    incidents_df = incidents.extract_clustered_incidents(
        incidents.parse_valid_snapshots(responses_df)
    )
    assert rows(incidents_df, *incidents.ROW_KEY, "lon", "length", "delay") == expected


def test_forecast_validation_matches_reference(spark):
    texts = list(generate_corrupt_bodies(forecast_body(alerts=[alert()])))
    expected = [expected_forecast_verdict(parsed(text)) for text in texts]
    assert set(expected) == {"ok", "bad_json", "bad_shape", "bad_time"}
    validated_df = forecasts.validate_forecast_responses(
        responses(spark, *[response(*pair) for pair in enumerate(texts)])
    )
    assert rows(validated_df, "response_id", "verdict") == list(enumerate(expected))


def expected_file_outcome(content):
    def is_valid_timestamp(text):
        try:
            return (
                datetime.fromisoformat(text).strftime("%Y-%m-%dT%H:%M:%S").zfill(19)
                == text
            )
        except ValueError:
            return False

    def is_nullable_bigint(text):
        return not text or (
            re.fullmatch("[+-]?[0-9]+", text) and as_integer(int(text)) is not None
        )

    records = [
        record for record in csv.reader(io.StringIO(content, newline="")) if record
    ][1:]
    if any(len(record) != len(schemas.INCIDENT) for record in records):
        return "bad_csv", 0
    if not all(
        is_valid_timestamp(record[2])
        and is_nullable_bigint(record[11])
        and is_nullable_bigint(record[12])
        for record in records
    ):
        return "bad_value", 0
    return "loaded", len(records)


def test_csv_load_outcomes_match_reference(spark):
    rng, contents = random.Random(2), []
    valid_csv = csv_text(
        {"description": 'a,\r\n"b"', "delay": 2**63 - 1}, {"length": -5, "road": "x\ny"}
    )
    quote_safe_offsets = [
        i
        for i in range(1, len(valid_csv))
        if not set('"\r') & set(valid_csv[i - 1 : i + 2])
    ]
    for offset in rng.choices(quote_safe_offsets, k=3000):
        inserted = rng.choice([*",\n\\ #+-09T:.", "\r\n", ""])
        contents.append(
            valid_csv[:offset] + inserted + valid_csv[offset + rng.randrange(2) :]
        )
    expected = [
        (i, *expected_file_outcome(content)) for i, content in enumerate(contents)
    ]
    assert {outcome for _, outcome, _ in expected} == {"loaded", "bad_csv", "bad_value"}
    files_df = make_df(
        spark, schemas.CSV_FILE, [csv_file(*pair) for pair in enumerate(contents)]
    )
    assert (
        rows(
            build_load_report(validate_csv_files(files_df)),
            "file_id",
            "outcome",
            "rows_loaded",
        )
        == expected
    )
