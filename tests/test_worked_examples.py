"""Check queries against hand-calculated results on small synthetic service desk datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from caseflow.queries import (
    dispatching,
    mining,
    prediction,
    preparation,
    profiling,
    root_causes,
)
from caseflow.schema import LOG_COLUMNS
from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import at, format_log_time, update

WAITING_STATE = "Awaiting Vendor"


def ticket(
    number: str,
    opened_hours: float | None,
    steps: list[tuple],
    *field_values: str | None,
) -> list[dict]:
    """Build one update per (hours, state, group) step, sharing a category, priority, SLA flag and resolution time."""
    shared_fields = dict(
        zip(("category", "priority", "made_sla", "resolved_at"), field_values)
    )
    return [
        update(number, *step, opened_at=format_log_time(opened_hours), **shared_fields)
        for step in steps
    ]


def five_tickets() -> dict[str, list[dict]]:
    """Build tickets A-E (A-D are for training). A ping-pongs between X and Y, B and E breach, D has one sparse update."""
    ping_pong_steps = [
        (0, "New", "X"),
        (1, "Active", "Y"),
        (3, "Active", "X"),
        (7, "Closed", "Y"),
    ]
    direct_steps = [
        (2, "New", "Y"),
        (3, None, "Y"),
        (4, "Active", "Y"),
        (9, "Closed", "Y"),
    ]
    a = ticket("A", 0, ping_pong_steps, "Site 9", "P1", "True", format_log_time(7))
    b = ticket(
        "B",
        1,
        [(1, "New", None), (2, WAITING_STATE, "X"), (12, "Closed", "X")],
        "Site 10",
        "P1",
        "False",
        format_log_time(12),
    )
    c = ticket("C", 2, direct_steps, "Site 9", "P1", "True", "soon")
    d = ticket("D", 600, [(None, None, None)], None, None, "True")
    e = ticket(
        "E",
        None,
        [(700, "New", "X"), (701, WAITING_STATE, None), (704, "Closed", "X")],
        "Fax",
        "P1",
        "False",
    )
    b[0]["category"], c[-1]["category"] = "?", "Moved"
    invalid_updates = [
        update("F", state="-100"),
        update("?", state="New"),
        update("?", state="New"),
        update(None, state="New"),
    ]
    default_fields = dict.fromkeys(
        ["subcategory", "contact_type", "location", "impact", "urgency"], "Unknown"
    )
    submissions = [
        ("Site 9", "P1"),
        ("Fax", None),
        ("Fax", "P1"),
        ("site 9", "Unknown"),
    ]
    csv_lines = [
        ",".join(LOG_COLUMNS),
        "T,New,X",
        "T,-100,Z",
        'T,"Active",Y',
        'T,"broken',
        "T,?",
        "?,New",
        "U,-100",
    ]
    return {
        "incident_log": made_up.numbered(a + b + c + d + e + invalid_updates),
        "new_tickets": [
            dict(
                default_fields,
                submission_id=n,
                received_at=at(n),
                category=category,
                priority=priority,
            )
            for n, (category, priority) in enumerate(submissions)
        ],
        "export_lines": [
            dict(line_id=n, file_name=f"{n % 2}.csv", line_text=line)
            for n, line in enumerate(csv_lines)
        ],
    }


def many_tickets() -> dict[str, list[dict]]:
    """Build 200 older and 50 newer tickets. 'Net 42' tickets ping-pong once (two handoffs) and mostly breach the SLA."""
    ticket_specs = (
        [("Net 42", False)] * 45
        + [("Net 42", True)] * 15
        + [("Net 4", False)] * 5
        + [("Net 4", True)] * 135
    )
    ticket_specs += (
        [("Net 42", False)] * 6
        + [("Net 42", True)] * 4
        + [("Mail", False)] * 4
        + [("Mail", True)] * 36
    )
    updates = []
    for n, (category, made_sla) in enumerate(ticket_specs):
        steps = [
            (n, "Active", group) for group in ("XYX" if category == "Net 42" else "X")
        ]
        updates += ticket(
            f"T{n:03d}",
            n,
            steps,
            category,
            None,
            str(made_sla),
            format_log_time(n + 2) if made_sla else None,
        )
    views = [
        ("high risk", None, 2, 1),
        ("ALL", "NET 42", 2, None),
        (None, None, 0, None),
        ("", "t24", 5, 9),
        ("LOW RISK", None, 5, 40),
        ("SEVERE", None, None, None),
    ]
    return {
        "incident_log": made_up.numbered(updates),
        "queue_views": [
            dict(zip(made_up.SCHEMAS["queue_views"].names, (n, *view)))
            for n, view in enumerate(views)
        ],
    }


# Each example is (dataset builder, query, columns to select, row filter, expected rows).
EXAMPLES = [
    (five_tickets, preparation.log_profile, "*", "true", [(19, 6, 1, 18, 5, 3, 1)]),
    (
        five_tickets,
        preparation.column_quality,
        "*",
        "column_name IN ('number', 'resolved_at', 'rfc')",
        [
            ("number", 3, 0, 15, 3 / 18, False),
            ("resolved_at", 7, 4, 7, 7 / 18, False),
            ("rfc", 18, 0, 0, 1.0, True),
        ],
    ),
    (
        five_tickets,
        preparation.prepare_cases_from_csv,
        "number final_resolving_group is_breached trace_rows",
        "true",
        [("T", "Y", 1, 3)],
    ),
    (
        five_tickets,
        mining.process_summary,
        "*",
        "true",
        [(5, 13, 5, 2, 0.4, 13 / 5, 11 / 5)],
    ),
    (
        five_tickets,
        mining.trace_variants,
        "*",
        "true",
        [
            ("New > Active > Closed", 1, 2, 0.4, 0.0, 7.0),
            (f"New > {WAITING_STATE} > Closed", 2, 2, 0.4, 1.0, 11.0),
            ("", 3, 1, 0.2, 0.0, None),
        ],
    ),
    (
        five_tickets,
        mining.group_handoff_graph,
        "*",
        "true",
        [
            ("X", "Y", 2, 1, 0, 2.5),
            ("Y", "X", 1, 1, 0, 2.0),
            ("Unknown", "X", 2, 2, 2, 2.0),
        ],
    ),
    (
        five_tickets,
        mining.ping_pong_pairs,
        "*",
        "true",
        [
            ("X", "Y", 1, 1, 0, 2.0),
            ("Y", "X", 1, 1, 0, 4.0),
            ("X", "Unknown", 1, 1, 1, 3.0),
        ],
    ),
    (
        five_tickets,
        mining.group_dwell,
        "*",
        "true",
        [
            ("X", "Active", 1, 1, 4.0, 4.0, 4.0),
            ("Y", "Active", 2, 2, 7.0, 3.5, 5.0),
            ("X", WAITING_STATE, 1, 1, 10.0, 10.0, 10.0),
            ("Unknown", WAITING_STATE, 1, 1, 3.0, 3.0, 3.0),
        ],
    ),
    (
        five_tickets,
        mining.bypass_savings,
        "*",
        "true",
        [("X", 2, 1, 1, 1.0, 1.0, 1.0), ("Y", 2, 1, 1, 1.0, 0.0, 0.0)],
    ),
    (
        five_tickets,
        profiling.monthly_sla_trend,
        "*",
        "true",
        [
            ("2024-03", "P1", 3, 1 / 3, 1 / 3, 4 / 3, 10 / 3, 9.0),
            ("2024-04", "Unknown", 1, 0.0, 0.0, 0.0, 0.0, None),
            ("Unknown", "P1", 1, 1.0, 1.0, 1.0, 3.0, None),
        ],
    ),
    (
        five_tickets,
        prediction.split_ranges,
        "*",
        "true",
        [
            ("train", 4, 0, date(2024, 3, 9), date(2024, 4, 3), 0.25),
            ("test", 1, 1, None, None, 1.0),
        ],
    ),
    (
        five_tickets,
        prediction.intake_leakage_audit,
        "*",
        "field_name = 'category'",
        [
            ("train", "category", 2, 1, 1, 1, 0.25),
            ("test", "category", 1, 0, 0, 0, 0.0),
        ],
    ),
    (
        five_tickets,
        prediction.intake_dictionary,
        "field_value code tickets",
        "field_name = 'category'",
        [("Site 10", 0, 1), ("Site 9", 1, 2), ("Unknown", 2, 1)],
    ),
    (
        five_tickets,
        prediction.encoded_intake,
        "number open_hour open_dayofweek category_code priority_code routing_label",
        "true",
        [
            ("A", 0, 5, 1, 0, 2),
            ("B", 1, 5, 0, 0, 1),
            ("C", 2, 5, 1, 0, 2),
            ("D", 0, 2, 2, 1, 0),
            ("E", None, None, -1, 0, 1),
        ],
    ),
    (
        five_tickets,
        prediction.decoded_intake,
        "number category priority",
        "number IN ('B', 'E')",
        [("B", "Site 10", "P1"), ("E", None, "P1")],
    ),
    (
        five_tickets,
        prediction.unseen_intake_values,
        "*",
        "true",
        [
            ("category", "Fax", 2, 0.5, at(1), at(2)),
            ("category", "site 9", 1, 0.25, at(3), at(3)),
            ("priority", "", 1, 0.25, at(1), at(1)),
        ],
    ),
    (
        five_tickets,
        prediction.history_scores,
        "*",
        "true",
        [("E", "Fax", "P1", 1, "X", 0.25, 0, "Y")],
    ),
    (
        many_tickets,
        prediction.history_scores,
        "*",
        "number = 'T209'",
        [("T209", "Net 42", "Unknown", 0, "X", 0.75, 1, "X")],
    ),
    (
        many_tickets,
        root_causes.antecedent_stats,
        "*",
        "first_item = 'Cat: Net 42' AND item_columns IN ('category', 'category+handoffs')",
        [
            (
                "category",
                "Cat: Net 42",
                "",
                70,
                51,
                70 / 250,
                51 / 250,
                51 / 70,
                51 / 70 / 0.24,
            ),
            (
                "category+handoffs",
                "Cat: Net 42",
                "Handoffs: 2-3",
                70,
                51,
                70 / 250,
                51 / 250,
                51 / 70,
                51 / 70 / 0.24,
            ),
        ],
    ),
    (
        many_tickets,
        root_causes.ping_pong_rules,
        "*",
        "rule_order NOT BETWEEN 3 AND 6",
        [
            (order, antecedent, "PingPong: Yes", 0.28, 1.0, 3.57, 70)
            for order, antecedent in [
                (1, "Cat: Net 42"),
                (2, "Handoffs: 2-3"),
                (7, "Handoffs: 2-3 AND Wait: Low (<2h)"),
            ]
        ],
    ),
    (
        many_tickets,
        root_causes.rule_holdout_check,
        "*",
        "rule_order = 1",
        [(1, "Cat: Net 42", 0.75, 3.0, 10, 6, 0.6, 3.0)],
    ),
    (
        many_tickets,
        root_causes.category_rule_match,
        "*",
        "true",
        [
            ("Net 42", 70, 1, "Cat: Net 42", 0.7286, 3.04, 1),
            ("Net 4", 140, 1, "Cat: Net 42", 0.7286, 3.04, None),
            ("Mail", 40, None, None, None, None, None),
        ],
    ),
    (
        many_tickets,
        dispatching.tier_outcomes,
        "*",
        "true",
        [
            ("HIGH RISK", 10, 6, 0.6, 0.75, 0.6, 2.0, 0.0, 2.0),
            ("LOW RISK", 40, 4, 0.1, 0.25, 0.4, 0.0, 0.0, 2.0),
        ],
    ),
    (
        many_tickets,
        dispatching.queue_pages,
        "view_id match_position total_matches has_more ticket_id",
        "true",
        [
            *[(0, 2, 10, True, "T201"), (0, 3, 10, True, "T202")],
            *[(1, 1, 10, True, "T209"), (1, 2, 10, True, "T208")],
            (2, 0, 50, True, None),
            (3, 10, 10, False, "T240"),
            (4, 0, 40, False, None),
            (5, 0, 0, False, None),
        ],
    ),
]


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    """Run the example queries in a thread pool and yield a list of futures for their result rows."""
    data_dirs = {
        make_dataset: made_up.write_data_folder(
            tmp_path_factory.mktemp("desk"), **make_dataset()
        )
        for make_dataset in (five_tickets, many_tickets)
    }

    def run_example(
        make_dataset, query, columns: str, condition: str, _
    ) -> list[tuple]:
        return list(
            map(
                tuple,
                query(spark, data_dirs[make_dataset])
                .filter(condition)
                .select(*columns.split())
                .collect(),
            )
        )

    with ThreadPoolExecutor(6) as pool:
        yield [pool.submit(run_example, *example) for example in EXAMPLES]


@pytest.mark.parametrize(
    "number", range(len(EXAMPLES)), ids=[example[1].__name__ for example in EXAMPLES]
)
def test_query_returns_expected_rows(answers, number):
    assert_same_rows(answers[number].result(), EXAMPLES[number][-1])
