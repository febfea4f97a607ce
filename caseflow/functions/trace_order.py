"""Trace order: a ticket's updates sorted by timestamp, nulls last, with line number as the tiebreaker.

``first_non_null`` and ``last_non_null`` support partial aggregation, so each task reduces its rows for a
ticket to one before the shuffle, regardless of trace length. They prefix each value with its row's
sort key and take the min or max, which costs one binary comparison per value.
"""

from __future__ import annotations

TRACE_ORDER = ("sys_updated_at", "line_no")

# Log timestamps never exceed the year 2261, so this sentinel for nulls sorts last.
TRACE_TIME = "coalesce(sys_updated_at, TIMESTAMP_NTZ '9999-01-01')"

# Trace order as a binary sort key: five bytes for the seconds since year 1 and eight for the line
# number, whose sign bit is flipped so that negative numbers sort first.
TRACE_SORT_KEY = f"""unhex(concat(
    lpad(hex(bigint({TRACE_TIME} - TIMESTAMP_NTZ '0001-01-01')), 10, '0'),
    lpad(hex(line_no ^ shiftleft(1L, 63)), 16, '0')))"""
_SORT_KEY_BYTES = 13


def first_non_null(text: str) -> str:
    """Return a group's first non-null ``text``. Requires a ``place`` column containing ``TRACE_SORT_KEY``."""
    return f"string(substr(min(concat(place, binary({text}))), {_SORT_KEY_BYTES + 1}))"


def first_non_null_sort_key(text: str) -> str:
    """Return the sort key of the ``first_non_null`` row. Both share one aggregate, so this adds no state."""
    return f"substr(min(concat(place, binary({text}))), 1, {_SORT_KEY_BYTES})"


def last_non_null(text: str) -> str:
    """Return a group's last non-null ``text``. Requires a ``place`` column containing ``TRACE_SORT_KEY``."""
    return f"string(substr(max(concat(place, binary({text}))), {_SORT_KEY_BYTES + 1}))"


def first_non_null_time(timestamp: str) -> str:
    """Return a group's first non-null ``timestamp``. See ``first_non_null``."""
    return f"min_by({timestamp}, if({timestamp} IS NULL, NULL, place))"


def last_non_null_time(timestamp: str) -> str:
    """Return a group's last non-null ``timestamp``. See ``last_non_null``."""
    return f"max_by({timestamp}, if({timestamp} IS NULL, NULL, place))"
