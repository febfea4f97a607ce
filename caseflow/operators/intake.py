"""Prepare incoming tickets for scoring, from JSON requests or typed bulk submissions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from caseflow.functions import json_text
from caseflow.functions.sql import evaluated_once, named_columns
from caseflow.schema import (
    INTAKE_FIELDS,
    INTAKE_NUMBERS,
    INTAKE_TEXT,
    LINK_FLAGS,
    require_columns,
)

# Defaults for fields missing from a JSON request.
REQUEST_DEFAULTS = {
    "category": "Category 19",
    "subcategory": "Subcategory 215",
    "contact_type": "Phone",
    "location": "Location 143",
    "impact": "1 - High",
    "urgency": "1 - High",
    "priority": "1 - Critical",
    "has_cmdb_ci": 1,
    "has_problem_id": 1,
    "has_rfc": 0,
    "has_vendor": 0,
    "has_caused_by": 0,
    "open_hour": 14,
    "open_dayofweek": 2,
}

# Defaults for null fields in a typed ticket: empty strings, no links, opened on Tuesday at 09:00.
TICKET_DEFAULTS = {
    **dict.fromkeys(INTAKE_TEXT, ""),
    **dict.fromkeys(LINK_FLAGS, 0),
    "open_hour": 9,
    "open_dayofweek": 1,
}

Defaults = Mapping[str, str | int]

IS_ACCEPTED = "status = 'ok'"


def validate_requests(
    requests: DataFrame, defaults: Defaults = REQUEST_DEFAULTS
) -> DataFrame:
    """Deduplicate requests, validate each body against the intake schema and apply defaults for missing fields.

    ``status`` is 'ok', 'invalid' (``bad_fields`` lists the invalid fields) or 'malformed' (the body is not
    a single JSON object). Accepted requests have the parsed fields; rejected requests keep their ``body``.
    """
    require_columns(requests, ["request_id", "body"], "the intake requests")

    def extract_fields(fields: Sequence[str]) -> str:
        return (
            f"array({', '.join(json_text.member('posted', field) for field in fields)})"
        )

    def cast_fields(
        fields: Sequence[str], raw_column: str, convert: Callable[[str], str]
    ) -> str:
        fast_path_exprs = [
            f"coalesce(plain.{field}, {convert(json_text.constant(defaults.get(field)))})"
            for field in fields
        ]
        return f"if(plain IS NULL, transform({raw_column}, value -> {convert('value')}), array({', '.join(fast_path_exprs)}))"

    # Invalid values become null. Casting each field separately would generate too much code for the JIT compiler.
    typed_arrays = evaluated_once(
        texts=cast_fields(INTAKE_TEXT, "posted_texts", json_text.as_text),
        numbers=cast_fields(INTAKE_NUMBERS, "posted_numbers", json_text.as_int),
    )
    invalid_fields = ", ".join(
        f"if({field} IS NULL, '{field}', NULL)" for field in sorted(INTAKE_FIELDS)
    )
    status = "CASE WHEN NOT is_object THEN 'malformed' WHEN bad_fields IS NULL THEN 'ok' ELSE 'invalid' END"
    return (
        requests.select("request_id", "body")
        .distinct()
        .selectExpr(
            "*",
            evaluated_once(
                plain=json_text.parse_simple_object("body", INTAKE_TEXT, INTAKE_NUMBERS)
            ),
        )
        .selectExpr(
            "*",
            evaluated_once(
                parsed=json_text.parse_document("if(plain IS NULL, body, NULL)")
            ),
        )
        .selectExpr("*", f"{json_text.document_members('parsed')} AS members")
        .selectExpr("*", f"{json_text.with_defaults('members', defaults)} AS posted")
        .selectExpr(
            "request_id",
            "body",
            "plain",
            "plain IS NOT NULL OR members IS NOT NULL AS is_object",
            f"{extract_fields(INTAKE_TEXT)} AS posted_texts",
            f"{extract_fields(INTAKE_NUMBERS)} AS posted_numbers",
        )
        .selectExpr("*", typed_arrays)
        .selectExpr(
            "*",
            *[f"texts[{index}] AS {field}" for index, field in enumerate(INTAKE_TEXT)],
            *[
                f"numbers[{index}] AS {field}"
                for index, field in enumerate(INTAKE_NUMBERS)
            ],
        )
        .selectExpr(
            "*",
            f"if(is_object, nullif(concat_ws(',', {invalid_fields}), ''), NULL) AS bad_fields",
        )
        .selectExpr(
            "request_id",
            f"{status} AS status",
            "bad_fields",
            *[
                f"if({IS_ACCEPTED}, {field}, NULL) AS {field}"
                for field in INTAKE_FIELDS
            ],
            f"if({IS_ACCEPTED}, NULL, body) AS body",
        )
    )


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the requests rejected by ``validate_requests``, with their body and rejection reason."""
    return validated.filter(f"NOT {IS_ACCEPTED}").select(
        "request_id", "status", "bad_fields", "body"
    )


def with_ticket_defaults(
    tickets: DataFrame, defaults: Defaults = TICKET_DEFAULTS
) -> DataFrame:
    """Add any missing flag, hour and weekday columns, then fill null intake fields with defaults."""
    require_columns(tickets, INTAKE_TEXT, "the tickets to score")
    missing_columns = {
        field: "int(NULL)" for field in INTAKE_NUMBERS if field not in tickets.columns
    }
    return tickets.select("*", *named_columns(**missing_columns)).fillna(dict(defaults))
