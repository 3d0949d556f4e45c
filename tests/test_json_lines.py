"""Test conversion of keyed JSON objects to JSON Lines against a pure Python reference implementation."""

import json
import re

import pyarrow.parquet as pq

from milepost import schemas
from milepost.operators.json_lines import to_keyed_json_lines
from milepost.plans import ingestion
from tests.support.builders import make_df, rows

# The malformed payloads are synthetic test data.
EDGE_CASE_PAYLOADS = [
    '{"10": {"z": 1, "a": [2, {"y": null, "B": "x\\ny"}]}, "2": null, "-3": "text"}',
    '{"7": 1, "007": 2, "+7": 3, "6": 4.50, "999999999999999999": 12345678901234567890}',
    '{"0": {"😀": 1, "～": {"\\ud83d\\ude00a\\"": 1, "\\uff5e": 2}}, "1": "\u2028"}',
    '{"0": {"😀": "\uffff0", "\uffff": "😀0", "\uffff😀": 3, "\uffff\uffff": 4, "\uffff0": 5, "😀0": 6}}',
    " \n{} ",
    '{"1000000000000000000": 1}',
    '{"1\\n": 1}',
    '{"١": 1}',
    '{"": 1}',
    '{"0": 1} x',
    '{"0": 1',
    '[{"0": 1}]',
    "null",
    None,
]


def parse_ordered_json(line):
    return json.loads(line, object_pairs_hook=lambda pairs: {"members": pairs})


def reference_result(payload):
    try:
        document = json.loads(payload or "")
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return "bad_json", None, None, None
    if not all(re.fullmatch(r"[+-]?[0-9]{1,18}", key) for key in document):
        return "bad_key", None, None, None
    keys = sorted(document, key=int)
    return (
        "ok",
        len(keys),
        ",".join(keys),
        [parse_ordered_json(json.dumps(document[key], sort_keys=True)) for key in keys],
    )


def assert_matches_reference(result, documents):
    actual = {
        document_id: (
            *summary,
            (
                None
                if lines is None
                else [parse_ordered_json(line) for line in lines.split("\n") if lines]
            ),
        )
        for document_id, *summary, lines in rows(result)
    }
    assert actual == {
        document["document_id"]: reference_result(document["payload"])
        for document in documents
    }


def test_edge_case_documents_match_reference(spark):
    documents = [
        {"document_id": i, "payload": payload}
        for i, payload in enumerate(EDGE_CASE_PAYLOADS)
    ]
    assert_matches_reference(
        to_keyed_json_lines(
            make_df(spark, schemas.TABLES["location_documents"], documents)
        ),
        documents,
    )


def test_sample_documents_match_reference(spark, sample_dir):
    documents = pq.read_table(sample_dir / "location_documents.parquet").to_pylist()
    assert_matches_reference(
        ingestion.keyed_json_lines(spark, str(sample_dir)), documents
    )
