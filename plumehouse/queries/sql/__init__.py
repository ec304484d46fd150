"""Reference implementations of the queries in plain DuckDB SQL, used by tests to verify the Spark results.

The statements are deliberately naive: they use cross joins and windows over entire series, independently of the
techniques in the Spark plans. They require a view named after each landed table and the UTC time zone. A
``-- uses: a, b`` line declares dependencies on other statements in this folder.
"""

from __future__ import annotations

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def statement(name: str) -> str:
    """Return self-contained SQL for ``name``, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_read_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    return (files(__name__) / f"{name}.sql").is_file()


def _read_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    lines = [
        line.removeprefix(_USES_PREFIX)
        for line in _read_sql(name).splitlines()
        if line.startswith(_USES_PREFIX)
    ]
    dependencies = [
        cte_name
        for line in lines
        for dependency in line.split(",")
        for cte_name in _resolve_dependencies(dependency.strip())
    ]
    return list(dict.fromkeys([*dependencies, name]))
