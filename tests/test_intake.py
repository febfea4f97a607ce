"""Tests for intake request validation, using Python's JSON parser as the reference."""

from __future__ import annotations

import json

import pytest

from caseflow.errors import MissingColumnsError
from caseflow.functions import json_text
from caseflow.operators.intake import validate_requests, with_ticket_defaults
from caseflow.plans.scoring import check_requests
from caseflow.queries import data, serving
from caseflow.schema import INTAKE_TEXT
from tests import brute_force
from tests.compare import assert_same_rows
from tests.made_up import make_df

# Synthetic inputs, most of them deliberately invalid.
HOURS = [
    *("14", "14.0", "1.4e1", "-0", "-0.0", "14.5", "1e400", "1" + "0" * 30),
    *(
        "1e-400",
        "0e-400",
        "14.00000000000000000001",
        "1400e-2",
        "1401E-2",
        "0.014e+3",
        "9" * 1_200,
        "7." + "0" * 1_200,
    ),
    *("2147483647", "2147483648", "2147483648.0", "-2147483648", "-2147483649"),
    *(
        "true",
        "false",
        "null",
        "[]",
        "[1]",
        "{}",
        "NaN",
        "-Infinity",
        "014",
        "+1",
        "1.",
        ".5",
        "True",
    ),
    *(
        '"15"',
        '"+007"',
        '"-3"',
        '" 15"',
        r'"15\n"',
        '"1.0"',
        '"true"',
        '""',
        '"~1"',
        '"2147483648"',
    ),
    *('"\N{ARABIC-INDIC DIGIT THREE}"', r'"\u0031"', '"' + "0" * 40 + '7"'),
]
TEXTS = [
    *(
        '""',
        '"~"',
        '"null"',
        r'"a\"b\\"',
        r'"\ud83d\ude00 \/"',
        r'"{\"x\": 1}"',
        '"$1"',
    ),
    *("2", "null", '["a"]', r'"\q"', '"a\nb"', "'a'"),
]
BODIES = [
    *(f'{{"open_hour": {value}}}' for value in HOURS),
    *(f'{{"category": {value}}}' for value in TEXTS),
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "[{}]",
        "{}",
        " \n{ }\t",
        "\N{BYTE ORDER MARK}{}",
    ),
    *(
        "{}{}",
        "{},{}",
        "{} x",
        "{}]",
        "{},",
        "{",
        '{"a": 1,}',
        '{},{"end":1}]',
        "{a: 1}",
        '{"a": 1} // note',
    ),
    *('{"a": "cut', '{"a": "cut\\', '{"x": {"category": 1}}'),
    *(
        "{1: 2}",
        '{"a": 1 2}',
        '{"a": -}',
        '{"a": 1e}',
        '{"a": [-1.5e3, "7"]}',
        '{"ignored": ' + "9" * 1_200 + "}",
    ),
    r'{"Category": 5, "\u0063ategory": "escaped name"}',
    '{"has_rfc": "bad", "has_rfc": 1, "impact": "good", "impact": 1}',
    '{"urgency": 1, "has_rfc": null, "category": {}}',
    r'{"ignored": [1, {"deep": "\x"}]}',
    json.dumps({"subcategory": 'long "text" ' * 30_000}),
]


def test_edge_case_validation_matches_strict_json_parser(spark):
    requests = make_df(
        spark, "request_id bigint, body string", list(enumerate(BODIES)) * 2
    )
    actual = {
        row.request_id: tuple(row)[1:]
        for row in validate_requests(requests).drop("body").collect()
    }
    mismatches = {
        body: actual[n][:2]
        for n, body in enumerate(BODIES)
        if actual[n] != brute_force.validate_request(body)
    }
    assert not mismatches


def test_sample_data_validation_matches_strict_json_parser(spark, data_dir):
    bodies_by_id = {
        row.request_id: row.body
        for row in data.table(spark, data_dir, "intake_requests").collect()
    }
    expected = [
        (request_id, *brute_force.validate_request(body))
        for request_id, body in bodies_by_id.items()
    ]
    assert_same_rows(serving.validate_intake_requests(spark, data_dir), expected)


def test_only_simple_bodies_bypass_type_tagging_parser(spark, monkeypatch):
    # Synthetic inputs. Each fallback body narrowly fails to qualify for the fast path.
    simple_bodies = [
        "{ }",
        '{"has_rfc": 0, "has_rfc": -999999999}',
        '{"impact":"a",\r\n"impact":"", "location": "é, }"} ',
    ]
    fallback_bodies = [
        '{"has_rfc": 1,}',
        '{"has_rfc": 1 "open_hour": 2}',
        '{"impact": 1}',
        '{"has_rfc": "1"}',
        "{}\f",
        "{,}",
    ]
    requests = make_df(
        spark,
        "request_id bigint, body string",
        list(enumerate(simple_bodies + fallback_bodies)),
    )
    expected = [
        (n, *brute_force.validate_request(body))
        for n, body in enumerate(simple_bodies + fallback_bodies)
    ]
    assert_same_rows(validate_requests(requests).drop("body"), expected)

    monkeypatch.setattr(
        json_text, "parse_document", lambda _: "cast(NULL AS array<map<string,string>>)"
    )
    assert_same_rows(
        validate_requests(requests).filter("status <> 'malformed'").drop("body"),
        expected[: len(simple_bodies)],
    )


def test_empty_object_uses_all_defaults(spark):
    request = validate_requests(
        make_df(spark, "request_id bigint, body string", [(1, "{}")])
    ).first()
    text_defaults = (
        "Category 19",
        "Subcategory 215",
        "Phone",
        "Location 143",
        "1 - High",
        "1 - High",
        "1 - Critical",
    )
    assert tuple(request) == (1, "ok", None, *text_defaults, 1, 1, 0, 0, 0, 14, 2, None)


def test_rejected_requests_are_quarantined_once_with_body_and_reason(spark, workspace):
    requests = make_df(
        spark,
        "request_id bigint, body string",
        [(1, "{}"), (2, "{"), (3, '{"open_hour": "noon"}')],
    )
    check_requests(requests, workspace)
    check_requests(requests, workspace)
    assert_same_rows(
        workspace.rejected_requests.read(),
        [
            (2, "malformed", None, "{"),
            (3, "invalid", "open_hour", '{"open_hour": "noon"}'),
        ],
    )


def test_ticket_defaults_fill_nulls_and_missing_optional_columns(spark):
    tickets = make_df(
        spark,
        ", ".join(f"{field} string" for field in INTAKE_TEXT) + ", has_rfc int",
        [("?", *[None] * 6, 1)],
    )
    filled = with_ticket_defaults(tickets).first()
    assert (
        filled.category,
        filled.priority,
        filled.has_rfc,
        filled.has_vendor,
        filled.open_hour,
        filled.open_dayofweek,
    ) == ("?", "", 1, 0, 9, 1)
    with pytest.raises(MissingColumnsError, match="category"):
        with_ticket_defaults(tickets.drop("category"))
