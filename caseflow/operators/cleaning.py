"""Converts the raw text log to typed rows. All transformations are row-level, so they also support streaming."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from caseflow.functions.sql import literal
from caseflow.functions.text import MISSING_MARKERS, is_present, null_if_missing
from caseflow.functions.times import parse_log_time
from caseflow.schema import (
    CORRUPT_STATE,
    LINK_COLUMNS,
    LINK_FLAGS,
    LOG_COLUMNS,
    TIME_COLUMNS,
    require_columns,
)

# Null-safe check for the corrupt state in a raw row. A row with a null state is not corrupt.
IS_CORRUPT = f"(incident_state <=> {literal(CORRUPT_STATE)})"


def require_log_columns(raw_log: DataFrame) -> None:
    """Raise an error listing any required incident log columns that are missing from ``raw_log``."""
    require_columns(raw_log, ("line_no", *LOG_COLUMNS), "the incident log")


def clean_log(
    raw_log: DataFrame,
    keep: Sequence[str] = (),
    *,
    markers: Sequence[str] = MISSING_MARKERS,
    is_corrupt: str = IS_CORRUPT,
    parse_time: Callable[[str], str] = parse_log_time,
) -> DataFrame:
    """Drop corrupt rows, replace missing-value markers with nulls, parse timestamps and add link flags.

    Duplicate updates and rows without a ticket number are retained. Columns named in ``keep`` pass through.
    For other log formats, pass custom ``markers``, a non-nullable SQL predicate ``is_corrupt``, and a
    ``parse_time`` function that maps a column name to a SQL expression of type ``timestamp_ntz``.
    """
    require_log_columns(raw_log)
    column_exprs = {
        name: (
            parse_time(name) if name in TIME_COLUMNS else null_if_missing(name, markers)
        )
        for name in LOG_COLUMNS
    }
    flag_exprs = {
        name: f"int({is_present(link, markers)})"
        for link, name in zip(LINK_COLUMNS, LINK_FLAGS)
    }
    select_exprs = [
        f"{sql} AS {name}" for name, sql in (column_exprs | flag_exprs).items()
    ]
    return raw_log.filter(f"NOT ({is_corrupt})").selectExpr(
        *keep, "line_no", *select_exprs
    )
