"""Load the DuckDB reference statements that the tests compare the queries against.

Statements read each table through a view of the same name. A statement declares its dependencies on the first
line, for example ``-- uses: incident_rows, incident_snapshot_manifest``.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements, including shared dependencies."""
    return sorted(_files())


def load_statement(name: str) -> str:
    """Return the SQL for ``name``, with its transitive dependencies as common table expressions."""
    files, ctes = _files(), {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        first_line = sql.partition("\n")[0]
        if first_line.startswith(_USES_DIRECTIVE):
            for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, f"{cte_name} AS MATERIALIZED (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.rglob("*.sql")}
