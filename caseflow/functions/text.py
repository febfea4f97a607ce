"""String helpers: missing-value markers, boolean parsing, templates and natural sorting."""

from __future__ import annotations

import re
from collections.abc import Sequence

from caseflow.functions.sql import literal, is_in
from caseflow.schema import UNKNOWN

# Raw values treated as missing: the service desk's '?' and common spreadsheet null markers.
MISSING_MARKERS = (
    "",
    "?",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def is_present(value: str, markers: Sequence[str] = MISSING_MARKERS) -> str:
    """Check that a raw value is neither null nor a missing-value marker. Never returns null."""
    return f"({value} IS NOT NULL AND NOT {is_in(value, markers)})"


def null_if_missing(value: str, markers: Sequence[str] = MISSING_MARKERS) -> str:
    """Replace a raw value with null if it exactly matches a missing-value marker."""
    return f"if({is_in(value, markers)}, NULL, {value})"


def or_unknown(text: str) -> str:
    """Return ``text``, or 'Unknown' if it is null."""
    return f"coalesce({text}, {literal(UNKNOWN)})"


def is_true_text(text: str) -> str:
    """Check whether ``text`` is 'true', ignoring case and surrounding whitespace. Never returns null."""
    whitespace = r"(?U:[\s\x1c-\x1f]*+)"
    return rf"coalesce({text} RLIKE r'\A{whitespace}(?i:true){whitespace}\z', false)"


def fill_template(template: str, **values: str) -> str:
    """Replace each ``<name>`` placeholder in ``template`` with the matching SQL expression."""
    parts = re.split(r"<(\w+)>", template)
    return f"concat({', '.join(values[part] if index % 2 else literal(part) for index, part in enumerate(parts))})"


def natural_sort_key(text: str) -> str:
    """Build a case-insensitive natural sort key, so that 'Telex 2' precedes 'telex 10'.

    The key is a string of alternating non-digit and digit runs. Digit runs drop leading zeros and compare by
    length, then lexicographically, which orders integers of any size. Two NULs terminate each non-digit run.
    """
    pattern = "'([^0-9]*)([0-9]*)'"
    trimmed_digits = "trim(LEADING '0' FROM digits)"
    return rf"""array_join(zip_with(
        regexp_extract_all({text}, {pattern}, 1),
        regexp_extract_all({text}, {pattern}, 2),
        (letters, digits) -> concat(
            replace(lower(letters), '\u0000', '\u0000\u0001'),
            '\u0000\u0000',
            lpad(hex(if(digits = '', 0, length({trimmed_digits}) + 1)), 8, '0'),
            {trimmed_digits})), '')"""
