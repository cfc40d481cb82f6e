"""DuckDB reference queries for the jobs, written purely for readability. Tests compare job output against them.

Each ``<job>.sql`` is stored next to its job. A first line ``-- uses: a, b`` makes other queries available as CTEs.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the job has a reference SQL query."""
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Return a self-contained query over views named after the source tables, with dependencies inlined as CTEs."""
    statements: dict[str, str] = {}
    _add_with_dependencies(name, statements)
    query = statements.pop(name)
    if not statements:
        return query
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _add_with_dependencies(name: str, statements: dict[str, str]) -> None:
    """Add the named statement to ``statements`` after recursively adding its dependencies."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    if sql.startswith(_USES_DIRECTIVE):
        dependencies, _, sql = sql.removeprefix(_USES_DIRECTIVE).partition("\n")
        for dependency in dependencies.split(","):
            _add_with_dependencies(dependency.strip(), statements)
    statements.setdefault(name, sql)
