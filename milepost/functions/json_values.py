"""Strict JSON parsing.

The feeds rely on distinctions that ordinary column types lose: a missing key versus an explicit null, and the
number ``6`` versus the string ``"6"``. Fields where this matters are declared as variants, so a missing key is
SQL null, a JSON null is a value, and the JSON type is still available when the value is converted.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is wrapped in an
array before parsing, with a checksum of the input in the second element. The checksum only ends up in that
position if the input has no trailing content.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions import ColumnOrName, let

# 9999-12-31T23:59:59Z, the latest timestamp that an object name can represent.
MAX_EPOCH_SECONDS = 253_402_300_799

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps Spark type name prefixes to JSON types. Every other type is a number.
_JSON_TYPES = {
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "array",
    "OBJ": "object",
}


def parse_json_object(text: ColumnOrName, fields_ddl: str) -> Column:
    """Parse ``text`` into a struct, or return null unless it is exactly one JSON object matching ``fields_ddl``.

    Undeclared fields are skipped without being decoded.
    """
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"_pair":['),
        text,
        F.lit(',{"_seal":'),
        checksum.cast("string"),
        F.lit("}]}"),
    )
    schema = f"_pair array<struct<{fields_ddl}, _seal: variant>>, _misfit string"
    parsed = F.from_json(
        wrapped,
        schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_misfit"},
    )

    def is_valid(envelope: Column) -> Column:
        return envelope["_misfit"].isNull() & (
            F.get(envelope["_pair"], 1)["_seal"].try_cast("bigint") == checksum
        )

    valid_envelope = F.get(F.filter(F.array(parsed), is_valid), 0)
    return valid_envelope["_pair"][0]


def parse_json_value(
    text: ColumnOrName, path: str = "$", kind: str = "variant"
) -> Column:
    """Extract the value at ``path`` as type ``kind``, or return null unless ``text`` is exactly one JSON value."""

    def extract_value(pair: Column) -> Column:
        return F.when(
            _has_valid_checksum(pair, text),
            F.try_variant_get(pair, path.replace("$", "$[0]", 1), kind),
        )

    return let(_parse_with_checksum(text), extract_value)


def is_json_value(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly one JSON value. True for the string ``null`` and false for SQL null."""
    return _has_valid_checksum(_parse_with_checksum(text), text)


def json_number(value: ColumnOrName) -> Column:
    """Convert a JSON number to a double. Return null for anything else, including numeric strings."""
    return F.to_json(value).try_cast("double")


def json_integer(value: Column) -> Column:
    """Convert a whole JSON number (including ``6.0`` and ``6e0``) to a bigint if it fits, otherwise return null."""
    # A number without an exponent is stored as an exact decimal, which serializes as an integer only if it is whole.
    is_whole_double = (json_number(value) % 1 == 0) & (
        F.schema_of_variant(value) == "DOUBLE"
    )
    return F.coalesce(
        F.to_json(value).try_cast("bigint"),
        F.when(is_whole_double, value.try_cast("bigint")),
    )


def json_epoch(value: Column) -> Column:
    """Return a whole JSON number as epoch seconds if it falls within the years 1970 to 9999, otherwise null."""
    seconds = json_integer(value)
    return F.when(seconds.between(0, MAX_EPOCH_SECONDS), seconds)


def json_text(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    type_map = F.create_map(
        *[F.lit(text) for entry in _JSON_TYPES.items() for text in entry]
    )
    type_name = F.try_element_at(
        type_map, F.substring(F.schema_of_variant(value), 1, 3)
    )
    return F.when(value.isNotNull(), F.coalesce(type_name, F.lit("number")))


def _parse_with_checksum(text: ColumnOrName) -> Column:
    return F.try_parse_json(
        F.concat(
            F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
        )
    )


def _has_valid_checksum(pair: Column, text: ColumnOrName) -> Column:
    return F.try_variant_get(pair, "$[1]", "bigint").eqNullSafe(F.xxhash64(text))
