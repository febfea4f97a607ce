"""Reference implementations of the queries in DuckDB SQL, used to validate the Spark jobs.

Each file in ``sql/`` contains one SELECT. A ``-- uses: a, b`` line declares the other files it reads
as tables. ``a with x as y`` defines the table ``a_of_x``: file ``a`` evaluated with ``x`` substituted for ``y``.
"""

from __future__ import annotations

import re
from importlib import resources


def _collect_ctes(name: str, ctes: dict[str, str]) -> dict[str, str]:
    """Add the SQL for ``name`` and its dependencies to ``ctes``, in dependency order."""
    if substitution := re.fullmatch(r"(\w+) with (\w+) as (\w+)", name):
        query_name, replacement, original = substitution.groups()
        _collect_ctes(replacement, ctes)
        ctes[f"{query_name}_of_{replacement}"] = _build_statement(
            query_name, {original: f"SELECT * FROM {replacement}"}
        )
    elif name not in ctes:
        sql = (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
            encoding="utf-8"
        )
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                _collect_ctes(dependency, ctes)
        ctes[name] = sql
    return ctes


def _build_statement(name: str, overrides: dict[str, str]) -> str:
    ctes = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql}\n)"
        for alias, sql in _collect_ctes(name, overrides).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def plain_sql(name: str) -> str:
    """Return the full SQL statement for query ``name``. It expects views named after the data directory's tables."""
    return _build_statement(name, {})
