"""Reference implementations of the queries in DuckDB SQL.

The statements live in the ``sql`` directories next to the queries. They favour simplicity over
scalability, which makes them an independent check on the Spark code. A file that starts with
``-- uses: a, b`` can reference the results of ``a.sql`` and ``b.sql`` as tables.
"""

from __future__ import annotations

from importlib.resources import files
from importlib.resources.abc import Traversable

_USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return _find_sql_file(name) is not None


def load_statement(name: str) -> str:
    """Return a self-contained query over the input tables, with dependencies inlined as CTEs."""
    sql_by_name: dict[str, str] = {}
    _collect_dependencies(name, sql_by_name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, sql_by_name: dict[str, str]) -> None:
    sql_file = _find_sql_file(name)
    if sql_file is None:
        raise KeyError(f"there is no SQL statement named {name!r}")
    sql = sql_file.read_text(encoding="utf-8")
    if sql.startswith(_USES_DIRECTIVE):
        for dependency in sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(","):
            if dependency.strip() not in sql_by_name:
                _collect_dependencies(dependency.strip(), sql_by_name)
    sql_by_name[name] = sql


def _find_sql_file(name: str) -> Traversable | None:
    candidates = (
        files("tickwright") / package / "sql" / f"{name}.sql"
        for package in ("plans", "streaming")
    )
    return next((path for path in candidates if path.is_file()), None)
