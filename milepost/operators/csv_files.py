"""Validate and parse uploaded CSV snapshots, given as one row of text per file.

Loading is all-or-nothing per file. Each file is parsed and validated within its own row, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost import schemas
from milepost.functions.times import parse_iso_time
from milepost.operators.rows import latest_per_key, with_column_evaluated_once

LOADED_COLUMNS = tuple(schemas.LOADED_INCIDENT)

# A record ends at the next unquoted line break. Blank lines are skipped.
_RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+")++'

# Read fields as strings and cast them later, to distinguish invalid values from malformed records.
_RAW_CSV_SCHEMA = schemas.to_ddl(
    dict.fromkeys([*schemas.INCIDENT, "malformed"], "string")
)
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed",
}


def validate_csv_files(files: DataFrame) -> DataFrame:
    """Add ``records`` (excluding the header) and ``outcome``: ``bad_csv``, ``bad_value`` or ``loaded``.

    ``content`` is retained only for invalid files. ``n_records`` lets reports prune the ``records`` column.
    """
    lines = F.regexp_extract_all(
        F.replace("content", F.lit("\r\n"), F.lit("\n")), F.lit(_RECORD_PATTERN), 0
    )
    data_lines = F.filter(lines, lambda _, index: index > 0)
    records = F.transform(
        data_lines, lambda line: F.from_csv(line, _RAW_CSV_SCHEMA, _CSV_OPTIONS)
    )
    has_unclosed_quote = F.expr(
        """(octet_length(content) - octet_length(replace(content, '"'))) % 2 = 1"""
    )
    has_malformed_record = F.expr(
        "exists(records, record -> record.malformed IS NOT NULL)"
    )
    outcome = (
        F.when(
            F.isnull("content") | has_unclosed_quote | has_malformed_record, "bad_csv"
        )
        .when(~F.forall("records", _has_castable_values), "bad_value")
        .otherwise("loaded")
    )
    validated = with_column_evaluated_once(
        with_column_evaluated_once(files, "records", records), "outcome", outcome
    )
    rejected_content = F.when(F.col("outcome") != "loaded", F.col("content"))
    return validated.withColumns(
        {"n_records": F.size("records"), "content": rejected_content}
    )


def mark_superseded(validated: DataFrame, files: DataFrame) -> DataFrame:
    """Set ``outcome`` to ``superseded`` unless the file is the latest upload for its region and object key.

    There is no fallback to an earlier upload, even if the latest one is invalid.
    """
    uploads = files.select("region", "object_key", "uploaded_at", "file_id")
    latest = latest_per_key(
        uploads, ["region", "object_key"], ["uploaded_at", "file_id"]
    )
    flagged = validated.join(
        latest.selectExpr("file_id", "true AS _latest"), "file_id", "left"
    )
    return flagged.withColumn(
        "outcome", F.expr("if(_latest, outcome, 'superseded')")
    ).drop("_latest")


def validate_uploads(files: DataFrame) -> DataFrame:
    """Validate the files and mark all but the latest upload per object as superseded."""
    return mark_superseded(validate_csv_files(files), files)


def build_load_report(validated: DataFrame) -> DataFrame:
    """Return one row per file with its outcome and loaded row count."""
    rows_loaded = "CAST(if(outcome = 'loaded', n_records, 0) AS bigint) AS rows_loaded"
    return validated.selectExpr(
        "file_id", "region", "object_key", "outcome", rows_loaded
    )


def parse_loaded_rows(validated: DataFrame) -> DataFrame:
    """Return typed rows from the ``loaded`` files. Empty fields become null, and CRLF within a field becomes LF."""
    raw_rows = validated.filter("outcome = 'loaded'").select(
        "file_id", "region", F.inline("records")
    )
    numeric_columns = {
        name: F.col(name).try_cast("bigint") for name in ("length", "delay")
    }
    return raw_rows.withColumns(
        {"date": parse_iso_time("date"), **numeric_columns}
    ).select(*LOADED_COLUMNS)


def _has_castable_values(record: Column) -> Column:
    def is_null_or_integer(text: Column) -> Column:
        return (
            text.isNull()
            | F.regexp_extract(text, r"\A[+-]?\d+\z", 0).try_cast("bigint").isNotNull()
        )

    has_valid_date = parse_iso_time(record["date"]).isNotNull()
    return (
        has_valid_date
        & is_null_or_integer(record["length"])
        & is_null_or_integer(record["delay"])
    )
