"""Tests for process mining on handwritten traces."""

from __future__ import annotations

from datetime import date

import pytest

from caseflow.errors import MissingColumnsError
from caseflow.operators import process, waiting
from caseflow.operators.traces import event_traces
from tests.compare import assert_same_rows
from tests.made_up import at, make_df, log, update

WAITING_STATE = "Awaiting Vendor"


def test_steps_are_ordered_by_timestamp_nulls_last_then_line_number(spark):
    traces_df = event_traces(
        log(
            spark,
            update("A", None),
            update("A", 2),
            update(None, 0),
            update("A", 1),
            update("A", 1),
        )
    )
    assert [row.step for row in traces_df.orderBy("line_no").collect()] == [
        4,
        3,
        None,
        1,
        2,
    ]


def test_handoff_and_ping_pong_counts_with_missing_groups(spark):
    expected = {
        "-A-A": (2, 1),
        "A-A": (1, 1),
        "ABA": (2, 1),
        "ABBA": (2, 0),
        "AAA": (0, 0),
        "ABAB": (3, 2),
        "A--": (0, 0),
        "-A-": (1, 0),
    }
    updates = [
        update(trace, hour, group=group.strip("-"))
        for trace in expected
        for hour, group in enumerate(trace)
    ]
    features = process.process_features(log(spark, *updates)).collect()
    assert {
        row.number: (row.total_handoffs, row.ping_pong_count) for row in features
    } == expected


def test_wait_time_sums_whole_minutes_and_is_zero_for_single_update(spark):
    wait_updates = [update("long", tenths / 10, WAITING_STATE) for tenths in range(21)]
    features_df = process.process_features(
        log(
            spark,
            *wait_updates,
            update("lone", 0, WAITING_STATE),
            update("stateless", 0, None),
        )
    )
    assert_same_rows(
        features_df.select("number", "total_events", "total_wait_hours"),
        [("long", 21, 2.0), ("lone", 1, 0.0), ("stateless", 0, 0.0)],
    )
    assert features_df.filter("total_wait_hours = 2").count() == 1


def test_transitions_exclude_null_states_but_include_null_timestamps(spark):
    log_df = log(
        spark,
        *(update("A", 0, "New"), update("A", 1, None), update("A", 2, "Active")),
        *(
            update("B", 0, "New"),
            update("B", 3, "New"),
            update("B", None, "New"),
            update("B", None, "Closed"),
        ),
    )
    assert_same_rows(
        process.process_bottlenecks(log_df),
        [("New", "New", 2, 3.0), ("New", "Closed", 1, None)],
    )


def test_directly_follows_accepts_custom_column_names(spark):
    rows = [
        (1, at(0), "pack"),
        (1, at(0), "pack"),
        (1, at(1.5), "ship"),
        (2, at(0), "ship"),
        (None, at(0), "pack"),
    ]
    orders_df = make_df(
        spark, "`order id` int, `when` timestamp_ntz, `step.name` string", rows
    )
    graph_df = process.directly_follows(
        orders_df, case="order id", time="when", tie_breaks=[], activity="step.name"
    )
    assert_same_rows(graph_df, [("pack", "pack", 1, 0.0), ("pack", "ship", 1, 1.5)])
    with pytest.raises(MissingColumnsError, match="parcel"):
        process.directly_follows(
            orders_df, case="parcel", time="when", tie_breaks=[], activity="step.name"
        )


def test_stall_is_measured_from_start_of_latest_waiting_period(spark):
    log_df = log(
        spark,
        update("A", 0, WAITING_STATE),
        update("A", 5),
        update("A", 10, "Awaiting Problem"),
        update("A", 20, None),
        update("A", 95, WAITING_STATE),
        update("exactly a day", 76, WAITING_STATE),
        update("closed", 0, WAITING_STATE, closed_at="1/1/2024 0:00"),
        update(None, 100),
    )
    assert_same_rows(
        waiting.stalled_tickets(log_df),
        [("A", WAITING_STATE, "Unknown", "Unknown", "Unknown", at(10), 90.0)],
    )


def test_backlog_includes_midnight_updates_and_days_without_updates(spark):
    log_df = log(
        spark,
        update("A", 0, WAITING_STATE),
        update("A", 72),
        update("B", 30, WAITING_STATE),
        update("B", 40),
        update("C", 96, WAITING_STATE),
    )
    expected = [
        (date(2024, 3, day), WAITING_STATE, 1, idle)
        for day, idle in [(9, 0), (10, 0), (11, 1), (13, 0)]
    ]
    assert_same_rows(waiting.waiting_backlog(log_df), expected)
