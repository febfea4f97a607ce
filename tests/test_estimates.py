"""Tests that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

import math

import pytest

from caseflow.queries import mining, preparation, profiling
from tests import made_up
from tests.compare import collect_rows, run_plain_sql


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def values_near_quantile(values, q: float, rank_error: float) -> list[float]:
    count = len(values)
    return sorted(values)[
        max(math.floor((q - rank_error) * count), 1)
        - 1 : math.ceil((q + rank_error) * count)
    ]


def test_distinct_counts_are_within_five_percent(spark, folder):
    log = run_plain_sql("clean_log", folder).df()
    log_by_month = {
        "ALL": log,
        **dict(
            list(log.groupby(log.sys_updated_at.dt.strftime("%Y-%m").fillna("Unknown")))
        ),
    }
    estimates = preparation.approx_log_activity(spark, folder).collect()
    update_counts = [(month, len(rows)) for month, rows in log_by_month.items()]
    assert sorted((row.update_month, row.updates) for row in estimates) == sorted(
        update_counts
    )
    for row in estimates:
        exact_counts = (
            log_by_month[row.update_month][["number", "caller_id", "assigned_to"]]
            .nunique()
            .tolist()
        )
        assert [row.tickets, row.callers, row.assignees] == pytest.approx(
            exact_counts, rel=0.05
        )


def test_duration_percentiles_are_within_rank_error_bound(spark, folder):
    steps = run_plain_sql("trace_steps", folder).df()
    durations = dict(
        list(steps.groupby(["incident_state", "next_state"]).step_duration_hrs)
    )
    estimates = mining.approx_transition_percentiles(spark, folder).collect()
    assert len(estimates) == len(durations)
    for row in estimates:
        non_null_durations = (
            durations[row.incident_state, row.next_state].dropna().tolist()
        )
        assert row.timed_transitions == len(non_null_durations)
        for q, estimate in [
            (0.5, row.p50_hrs),
            (0.9, row.p90_hrs),
            (0.99, row.p99_hrs),
        ]:
            assert estimate in (
                values_near_quantile(non_null_durations, q, 0.005) or [None]
            )


def test_outlier_thresholds_are_within_rank_error_bound(spark, folder):
    features = run_plain_sql("feature_store", folder).df()
    thresholds = profiling.approx_outlier_cuts(spark, folder).collect()
    assert len(thresholds) == 5
    for row in thresholds:
        values = features[row.measure_name].fillna(0)
        assert row.cutoff in values_near_quantile(values, 0.97, 0.001)
        assert (row.tickets, row.max_value) == (len(values), values.max())
        assert row.tickets_above == (values > row.cutoff).sum()


def test_empty_log_returns_zero_counts(spark, tmp_path):
    empty_dir = made_up.write_data_folder(tmp_path)
    assert collect_rows(preparation.approx_log_activity(spark, empty_dir)) == [
        ("ALL", 0, 0, 0, 0)
    ]
    assert [
        row[1:] for row in collect_rows(profiling.approx_outlier_cuts(spark, empty_dir))
    ] == [(0, None, 0, None)] * 5
