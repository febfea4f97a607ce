"""Strict parsing of a single CSV record.

``from_csv`` silently repairs malformed quotes and cannot detect an extra empty field, so it cannot
identify which lines to reject. These expressions detect both cases.
"""

from __future__ import annotations

# A field is either fully double-quoted, with inner quotes doubled, or contains no commas or quotes.
_QUOTED = '"(?:[^"]++|"")*+"'
_FIELD = f'(?:{_QUOTED}|[^,"]*+)'


def strip_bom_and_cr(line: str) -> str:
    """Strip one leading byte-order mark and one trailing carriage return from ``line``."""
    return rf"""if(
        startswith({line}, '\uFEFF') OR endswith({line}, '\r'),
        regexp_replace({line}, r'\A\uFEFF|\r\z', ''),
        {line})"""


def is_valid_record(text: str) -> str:
    """Check that ``text`` consists of valid CSV fields, with line breaks only inside quotes."""
    return rf"""(concat({text}, ',') RLIKE r'\A(?:(?:{_QUOTED}|[^,"\r\n]*+),)++\z')"""


def split_record(line: str) -> str:
    """Split a CSV record into unquoted fields, or return null if it is malformed."""
    fields = f"regexp_extract_all(concat({line}, ','), r'({_FIELD}),', 1)"
    unquoted = """if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return rf"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN concat({line}, ',') RLIKE r'\A(?:{_FIELD},)++\z' THEN transform({fields}, field -> {unquoted})
    END"""
