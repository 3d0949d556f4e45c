"""Convert JSON objects with integer keys to JSON Lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions import let
from milepost.functions.json_values import is_json_value
from milepost.operators.rows import with_column_evaluated_once

_INTEGER_KEY = r"\A[+-]?\d{1,18}\z"

# Characters encoded as UTF-16 surrogate pairs, and the highest character that fits in one code unit.
_NON_BMP_PATTERN = r"[\x{10000}-\x{10FFFF}]"
_MAX_BMP_CHAR = "\uffff"


def to_keyed_json_lines(documents: DataFrame, column: str = "payload") -> DataFrame:
    """Replace ``column`` with ``verdict``, ``line_count``, ``member_keys`` and ``json_lines``.

    Each object member becomes one line, with nested keys sorted recursively. Lines are sorted numerically by
    key, so 2 precedes 10, and ties keep payload order. The output columns are null if the document isn't a
    single JSON object (``bad_json``) or has a non-integer key (``bad_key``).
    """
    is_object = F.col(column).rlike(r"\A\s*\{") & is_json_value(column)
    members = F.when(
        is_object, F.map_entries(F.from_json(column, "map<string, variant>"))
    )
    verdict = (
        F.when(F.isnull("members"), "bad_json")
        .when(
            F.forall("members", lambda member: member["key"].rlike(_INTEGER_KEY)), "ok"
        )
        .otherwise("bad_key")
    )
    validated = with_column_evaluated_once(documents, "members", members).withColumn(
        "verdict", verdict
    )
    sorted_lines = F.sort_array(F.transform("members", _build_sortable_line))
    ordered = validated.withColumn(
        "members", F.when(F.col("verdict") == "ok", sorted_lines)
    )
    serialized = ordered.withColumns(
        {
            "line_count": F.array_size("members"),
            "member_keys": F.array_join("members.key", ","),
            "json_lines": F.array_join("members.line", "\n"),
        }
    )
    return serialized.drop(column, "members")


def _build_sortable_line(member: Column, place: Column) -> Column:
    key = member["key"]
    return F.struct(
        key.try_cast("bigint"),
        place,
        key.alias("key"),
        _to_sorted_json(member["value"]).alias("line"),
    )


def _to_sorted_json(value: Column) -> Column:
    """Serialize a variant to JSON with keys sorted by code point.

    Spark sorts keys by UTF-16 code unit, which puts non-BMP characters too early. JSON that contains any is
    re-sorted with each one temporarily prefixed by U+FFFF. A literal U+FFFF is escaped by appending ``0``.
    """

    def sort_by_code_point(text: Column) -> Column:
        escaped = F.replace(text, F.lit(_MAX_BMP_CHAR), F.lit(f"{_MAX_BMP_CHAR}0"))
        sorted_json = F.to_json(
            F.parse_json(
                F.regexp_replace(escaped, _NON_BMP_PATTERN, f"{_MAX_BMP_CHAR}$0")
            )
        )
        unescaped = F.regexp_replace(
            sorted_json, f"({_MAX_BMP_CHAR})0|{_MAX_BMP_CHAR}", "$1"
        )
        return F.when(text.rlike(_NON_BMP_PATTERN), unescaped).otherwise(text)

    return let(F.to_json(value), sort_by_code_point)
