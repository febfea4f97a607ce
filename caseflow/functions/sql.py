"""Helpers for safely composing Spark SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name="SQL"`` keyword arguments."""
    return [expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]


def evaluated_once(**expressions: str) -> str:
    """Build a select item that evaluates each expensive named expression only once per row.

    Catalyst inlines a regular column's expression into every filter that references it. It does not
    inline generator output, so the expressions are wrapped in a single-row generator.
    """
    return f"inline(array(struct({', '.join(f'{sql} AS {name}' for name, sql in expressions.items())})))"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating it once even if ``body`` uses it in a loop."""
    return f"transform(array({value}), {name} -> {body})[0]"


def literal(value: str | int | float | None) -> str:
    """Convert a Python value to a SQL literal. Strings are fully escaped, so they may come from input data."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # An unescaped '$' could trigger variable substitution, which the parser applies even inside strings.
        return (
            "'"
            + re.sub(r"[\\'$\x00-\x1f]", lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    return f"double('{float(value)!r}')" if isinstance(value, float) else str(value)


def is_in(value: str, choices: Iterable[str | int]) -> str:
    """Check whether ``value`` is one of the literal ``choices``, which may be empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def flag(condition: str) -> str:
    """Return 1 if ``condition`` is true, and 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def array_of(strings: Iterable[str]) -> str:
    """Build a SQL array of string literals."""
    return f"array({', '.join(map(literal, strings))})"
