"""Pure Python reference implementations for results that are hard to express in SQL."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_EVEN, Decimal

from caseflow.operators.intake import REQUEST_DEFAULTS
from caseflow.schema import INTAKE_FIELDS, INTAKE_TEXT


def parse_json_object(body: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(body, parse_float=Decimal, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _parse_integer(value) -> int | None:
    is_integer_string = isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", value)
    if (
        is_integer_string
        or isinstance(value, int)
        or (isinstance(value, Decimal) and value == int(value))
    ):
        return int(value) if -(2**31) <= int(value) < 2**31 else None
    return None


def validate_request(body: str | None) -> tuple:
    """Return a request's validation status, invalid field names and fourteen field values."""
    null_values = (None,) * len(INTAKE_FIELDS)
    if (payload := parse_json_object(body)) is None:
        return "malformed", None, *null_values
    raw_values = {
        field: payload.get(field, REQUEST_DEFAULTS[field]) for field in INTAKE_FIELDS
    }
    parsed_values = {
        field: (
            (value if isinstance(value, str) else None)
            if field in INTAKE_TEXT
            else _parse_integer(value)
        )
        for field, value in raw_values.items()
    }
    invalid_fields = sorted(
        field for field, value in parsed_values.items() if value is None
    )
    return (
        ("invalid", ",".join(invalid_fields), *null_values)
        if invalid_fields
        else ("ok", None, *parsed_values.values())
    )


def natural_order(texts: list[str]) -> list[str]:
    def natural_sort_key(text: str) -> list[tuple]:
        return [
            (prefix.lower(), int(digits or -1))
            for prefix, digits in re.findall("([^0-9]*)([0-9]*)", text)
        ]

    return sorted(texts, key=natural_sort_key)


def parse_pick_lists(body: str | None) -> dict[tuple[str, str], list[str]] | None:
    """Return a catalog's pick lists keyed by list name and parent category, or None if it is malformed."""
    if (catalog := parse_json_object(body)) is None:
        return None
    fields = {name: value for name, value in catalog.items() if value is not None}
    if not isinstance(
        subcategories_by_category := fields.get("cat_subcat_map", {}), dict
    ):
        return None
    pick_lists = {
        (name, ""): fields.get(name, []) for name in ("categories", "locations")
    }
    pick_lists |= {
        ("subcategories", parent): entries
        for parent, entries in subcategories_by_category.items()
    }
    if not all(
        isinstance(entries, list) and all(isinstance(entry, str) for entry in entries)
        for entries in pick_lists.values()
    ):
        return None
    return {
        key: entries if key[0] == "locations" else natural_order(entries)
        for key, entries in pick_lists.items()
    }


def percent(fraction: float, decimals: int) -> Decimal:
    return (Decimal(repr(fraction)) * 100).quantize(
        Decimal(10) ** -decimals, ROUND_HALF_EVEN
    )


def severity(risk: float) -> int:
    """Return the risk tier index: 0 for high, 1 for medium and 2 for low."""
    return (risk < 0.7) + (risk < 0.4)


def find_matching_rule(rules: list, category: str):
    return min((rule for rule in rules if category in rule.antecedent), default=None)


def expected_queue_texts(entry, rules: list) -> tuple[str, str, str, str]:
    """Return the expected risk, tier, action and reason display strings for a queue entry."""
    tier_index = severity(entry.predicted_breach_risk)
    group = entry.recommended_group
    rule = find_matching_rule(rules, entry.category)
    tier, action = [
        ("HIGH RISK", f"URGENT: Bypass L1 -> Dispatch direct to {group}"),
        ("MEDIUM", f"MONITOR: Route to {group} with 24h milestone alert"),
        ("LOW RISK", f"STANDARD: Route to {group} (Fast-track)"),
    ][tier_index]
    reasons = [
        rule
        and f"Matches Rule: {{{rule.antecedent}}} (Historical Confidence: {percent(rule.confidence, 0)}%)",
        rules
        and tier_index == 0
        and f"High risk pattern: {entry.category} with {entry.priority} priority.",
        "Standard ticket characteristics.",
    ]
    return (
        f"{percent(entry.predicted_breach_risk, 1)}%",
        tier,
        action,
        next(filter(None, reasons)),
    )


def roc_auc(scored_rows: list) -> float:
    scores_by_label = [
        [row.predicted_breach_risk for row in scored_rows if row.is_breached == label]
        for label in (0, 1)
    ]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for neg in scores_by_label[0]
        for pos in scores_by_label[1]
    )
    return u_statistic / (len(scores_by_label[0]) * len(scores_by_label[1]))
