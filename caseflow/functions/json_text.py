"""Strict parsing of untrusted JSON with ``from_json``.

``from_json`` alone is too permissive for validation: it ignores anything after the first value and
coerces the number 2 to the string "2". Every JSON string is therefore prefixed with a type tag before parsing.
Numbers become strings with a different tag, which preserves their precision. In this module, a *value* is a
tagged string for a JSON string or number, null for a JSON null, and otherwise raw JSON with tagged contents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from caseflow.functions.sql import array_of, let, literal

_TAG, _NUMBER_TAG = "~", "#"
# Also matches an unterminated string, without closing it, to keep the scan linear.
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
# Matches from the end of the previous number through the next one, unless that number is used as an object key.
_UP_TO_NUMBER = r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"?|[^"\d-]++)*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)'
_STANDARD_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"

_SPACE = r"[ \t\r\n]*+"
_PLAIN_TEXT = r'"[^"\\\x00-\x1f]{0,10000}+"'
_PLAIN_INT = r"(?:0|-?[1-9]\d{0,8}+)"


def parse_simple_object(text: str, texts: Sequence[str], ints: Sequence[str]) -> str:
    """Parse ``text`` into a struct of the fields in ``texts`` and ``ints``, or return null if it needs tagged parsing.

    The input must be exactly one object with no extra members, no escapes in its strings and only small
    integers as numbers. Missing members are null. Field names must be simple identifiers.
    """
    field_patterns = (texts, _PLAIN_TEXT), (ints, _PLAIN_INT)
    members = "|".join(
        f'"(?:{"|".join(names)})"{_SPACE}:{_SPACE}{value}'
        for names, value in field_patterns
    )
    pattern = rf'\A{_SPACE}\{{{_SPACE}(?:(?:{members}){_SPACE}(?:,{_SPACE}(?=")|(?=\}})))*+\}}{_SPACE}\z'
    schema = ", ".join(
        [*(f"{name} string" for name in texts), *(f"{name} int" for name in ints)]
    )
    return f"if({text} RLIKE r'{pattern}', from_json({text}, '{schema}'), NULL)"


def parse_document(text: str) -> str:
    """Tag and parse ``text`` for use with ``document_members``."""
    tagged = f"""regexp_replace({text}, r'{_JSON_STRING}', '"{_TAG}$1')"""
    tagged = f"""regexp_replace({tagged}, r'{_UP_TO_NUMBER}', '$1"{_NUMBER_TAG}$2"')"""
    # The trailing sentinel object has an untagged key, so the input cannot spoof it.
    wrapped = f"""concat('[', {tagged}, ',{{"end":1}}]')"""
    return f"from_json({wrapped}, 'array<map<string,string>>', {_STANDARD_JSON})"


def document_members(parsed: str) -> str:
    """Return the members of a parsed document, or null unless it was exactly one JSON object."""
    return f"if(array_size({parsed}) = 2 AND map_contains_key(get({parsed}, 1), 'end'), get({parsed}, 0), NULL)"


def constant(value: object) -> str:
    """Encode a string, an integer, or an empty list or dict as a SQL literal in the tagged value format."""
    tags = {str: _TAG, int: _NUMBER_TAG}
    return literal(f"{tags.get(type(value), '')}{value}")


def with_defaults(members: str, defaults: Mapping[str, object]) -> str:
    """Build a lookup struct for ``member``: the members in reverse order, then the defaults encoded by ``constant``."""
    default_names = array_of(_TAG + name for name in defaults)
    default_values = f"array({', '.join(map(constant, defaults.values()))})"
    return f"""named_struct(
        'names', concat(reverse(map_keys({members})), {default_names}),
        'values', concat(reverse(map_values({members})), {default_values}))"""


def member(lookup: str, name: str) -> str:
    """Return the value of the last member whose key is exactly ``name``, falling back to its default."""
    return f"get({lookup}.values, int(array_position({lookup}.names, {literal(_TAG + name)})) - 1)"


def deduplicate_entries(members: str) -> str:
    """Deduplicate an object's (key, value) entries, keeping the last occurrence of each key."""
    indexed = f"transform(map_entries({members}), (it, place) -> struct(it.key AS key, place, it.value AS value))"
    return let(
        "sorted",
        f"sort_array({indexed})",
        "filter(sorted, (it, i) -> NOT it.key <=> get(sorted, i + 1).key)",
    )


def as_text(value: str) -> str:
    """Return the untagged content of a JSON string or object key, or null for any other value."""
    return f"if(startswith({value}, '{_TAG}'), substr({value}, 2), NULL)"


def as_list(value: str) -> str:
    """Return the elements of a JSON array, or null for any other value."""
    return f"if(startswith({value}, '['), from_json({value}, 'array<string>'), NULL)"


def as_members(value: str) -> str:
    """Return the members of a nested JSON object, or null for any other value."""
    return (
        f"if(startswith({value}, '{{'), from_json({value}, 'map<string,string>'), NULL)"
    )


def _is_integer(number: str) -> str:
    """Check whether a JSON number of arbitrary precision represents an integer."""
    int_part, frac_part, exponent = (
        rf"regexp_extract({number}, r'(\d+)\.?(\d*)[eE]?(.*)', {i})" for i in (1, 2, 3)
    )
    num_digits = f"length(trim(TRAILING '0' FROM {int_part} || {frac_part}))"
    return f"{num_digits} <= greatest(length({int_part}) + coalesce(try_cast({exponent} AS double), 0), 0)"


def as_int(value: str) -> str:
    """Cast an integral number, a boolean or a digit string to a 32-bit integer; return null otherwise."""
    content = f"substr({value}, 2)"
    return rf"""CASE
        WHEN {value} RLIKE r'\A[{_TAG}{_NUMBER_TAG}][+-]?\d++\z' THEN try_cast({content} AS int)
        WHEN {value} = 'true' THEN 1
        WHEN {value} = 'false' THEN 0
        WHEN startswith({value}, '{_NUMBER_TAG}') AND {_is_integer(value)}
            THEN try_cast(try_cast({content} AS double) AS int)
    END"""
