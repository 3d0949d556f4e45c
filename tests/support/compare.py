"""Comparing a query's result with that of its DuckDB statement."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from milepost import schemas
from milepost.plans.statements import load_statement


def run_statement(name: str, data_dir: str | Path) -> pa.Table:
    """The result of the statement ``name`` over the tables in ``data_dir``."""
    return run_sql(load_statement(name), data_dir)


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """The result of any ``statement`` over the tables in ``data_dir``."""
    with duckdb.connect() as database:
        database.execute("SET TimeZone = 'UTC'")
        for table in schemas.TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                database.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return database.sql(statement).to_arrow_table()


def differences(actual: pa.Table, expected: pa.Table) -> str:
    """How two tables differ, ignoring row order and the last digits of doubles. Empty if they don't."""
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names} instead of {expected.column_names}"
    got = _sorted_rows(actual)
    wanted = _sorted_rows(expected)
    if len(got) == len(wanted) and all(
        all(map(_same, a, b)) for a, b in zip(got, wanted, strict=True)
    ):
        return ""
    got_keys = set(map(_sort_key, got))
    wanted_keys = set(map(_sort_key, wanted))
    extra = sorted(got_keys - wanted_keys)
    missing = sorted(wanted_keys - got_keys)
    return f"{len(got)} rows for {len(wanted)}; unexpected {extra[:3]}; missing {missing[:3]}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return sorted(
        zip(*[column.to_pylist() for column in columns], strict=True), key=_sort_key
    )


def _sort_key(row: tuple) -> str:
    exact = [value for value in row if not isinstance(value, float)]
    return repr(
        exact + [f"{value + 0.0:.9g}" for value in row if isinstance(value, float)]
    )


def _same(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b
