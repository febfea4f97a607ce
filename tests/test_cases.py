"""Tests for log cleaning and the case matrix, using handwritten tickets."""

from __future__ import annotations

import logging

import pytest

from caseflow.errors import MissingColumnsError
from caseflow.operators.cases import case_matrix, open_cases, slowest_tickets
from caseflow.operators.cleaning import clean_log
from caseflow.operators.split import temporal_split
from caseflow.queries import preparation
from tests.made_up import (
    at,
    make_df,
    log,
    format_log_time,
    numbered,
    make_raw_log,
    update,
    write_data_folder,
)


def collect_by_number(df) -> dict:
    return {row.number: row for row in df.collect()}


def test_clean_log_drops_only_exact_corrupt_state_and_logs_count(
    spark, tmp_path, caplog
):
    rows = numbered(
        [update("A", state=state) for state in ("-100", "-100 ", None, "?", "-100")]
    )
    with caplog.at_level(logging.INFO, "caseflow"):
        cleaned = preparation.clean_log(
            spark, write_data_folder(tmp_path, incident_log=rows)
        )
    assert [row.incident_state for row in cleaned.orderBy("line_no").collect()] == [
        "-100 ",
        None,
        None,
    ]
    assert "2 corrupt rows" in caplog.text


def test_clean_log_accepts_custom_cleaning_rules(spark):
    raw = make_raw_log(
        spark,
        update("A", state="void"),
        update("?", group="-", sys_updated_at="2024-03-09T01:00:00"),
    )
    cleaned = clean_log(
        raw,
        markers=["-"],
        is_corrupt="incident_state <=> 'void'",
        parse_time="try_cast({} AS timestamp_ntz)".format,
    )
    assert [
        (row.number, row.assignment_group, row.sys_updated_at)
        for row in cleaned.collect()
    ] == [("?", None, at(1))]


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="opened_at, made_sla"):
        clean_log(make_raw_log(spark).drop("opened_at", "made_sla"))


def test_attributes_use_first_non_null_value_and_flags_use_first_update(spark):
    ticket = case_matrix(
        log(
            spark,
            update("A", None, category="undated", group="last"),
            update("A", 2, category="second", rfc="CHG1", group="early"),
            update("A", 2, category="tied but later"),
            update("A", 1, category="?", vendor="Acme"),
        )
    ).first()
    assert (ticket.category, ticket.priority, ticket.final_resolving_group) == (
        "second",
        "Unknown",
        "last",
    )
    assert (ticket.has_rfc, ticket.has_vendor) == (0, 1)


def test_outcomes_use_last_non_null_value(spark):
    opened = {"opened_at": format_log_time(10)}
    updates = log(
        spark,
        update(
            "met",
            1,
            made_sla="False",
            resolved_at=format_log_time(11),
            closed_at=format_log_time(90),
            **opened,
        ),
        update("met", 2, made_sla=" True ", resolved_at=format_log_time(12.5)),
        update("met", 3, made_sla="?", resolved_at="31/2/2024 10:00"),
        update(
            "closed only", made_sla="False", closed_at=format_log_time(14), **opened
        ),
        update("backwards", resolved_at=format_log_time(9), **opened),
        update("open", **opened),
        update("undated", resolved_at=format_log_time(9)),
    )
    tickets = collect_by_number(case_matrix(updates))
    hours = {number: ticket.resolution_time_hrs for number, ticket in tickets.items()}
    assert hours == {
        "met": 2.5,
        "closed only": 4.0,
        "backwards": 0.0,
        "open": None,
        "undated": None,
    }
    assert [
        number
        for number, ticket in tickets.items()
        if ticket.made_sla and not ticket.is_breached
    ] == ["met"]
    assert (
        tickets["met"].open_hour,
        tickets["met"].open_dayofweek,
        tickets["undated"].open_hour,
    ) == (10, 5, None)
    assert list(collect_by_number(open_cases(updates))) == ["open"]


@pytest.mark.parametrize(
    ("hours", "newest"),
    [
        ([5] * 10, {"T8", "T9"}),
        ([None, 9, 8, 7, 6, 5, 4, 3, 2, 1], {"T0", "T1"}),
        ([1, None, None, None], {"T3"}),
        ([1], {"T0"}),
    ],
)
def test_temporal_split_sizes_are_exact_with_ties_and_null_timestamps(
    strained_spark, hours, newest
):
    cases = make_df(
        strained_spark,
        "number string, opened_at timestamp_ntz",
        [(f"T{n}", h and at(h)) for n, h in enumerate(hours)],
    )
    assert (
        set(collect_by_number(temporal_split(cases).filter("split = 'test'"))) == newest
    )


def test_slowest_tickets_excludes_ties_at_threshold(spark):
    hours = [*[1.0] * 90, *[7.0] * 9, 8.0, None]
    cases = make_df(
        spark,
        "number string, resolution_time_hrs double",
        [(str(n), value) for n, value in enumerate(hours)],
    )
    assert [tuple(row) for row in slowest_tickets(cases).collect()] == [
        ("99", 8.0, 7.0)
    ]
