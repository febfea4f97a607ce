"""Tests for evaluation metrics, using cases small enough to verify by hand."""

from __future__ import annotations

import pytest

from caseflow.operators.evaluation import (
    breach_class_report,
    breach_roc_auc,
    routing_accuracy,
    with_breach_flag,
)
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import make_df


def scored(spark, breached_risks: list[float], met_risks: list[float]):
    rows = [(1, risk) for risk in breached_risks] + [(0, risk) for risk in met_risks]
    return make_df(spark, "is_breached int, predicted_breach_risk double", rows)


@pytest.mark.parametrize(
    ("breached", "met", "auc"),
    [
        ([0.35, 0.8], [0.1, 0.4], 0.75),
        ([0.5, 0.5], [0.5], 0.5),
        ([0.5 + 1e-16], [0.5], 1.0),
        ([0.9], [], None),
    ],
)
def test_roc_auc_counts_ties_as_half_and_does_not_bin_scores(spark, breached, met, auc):
    assert collect_rows(breach_roc_auc(scored(spark, breached, met))) == [
        (len(breached), len(met), auc)
    ]


def test_class_with_no_predictions_scores_zero(spark):
    report = breach_class_report(
        with_breach_flag(scored(spark, [0.5], [0.6, 0.7, 0.8]))
    )
    expected = [
        ("Met SLA", 0.0, 0.0, 0.0, 3, 0.25),
        ("Breached SLA", 0.25, 1.0, 0.4, 1, 0.25),
        ("macro avg", 0.125, 0.5, 0.2, 4, 0.25),
        ("weighted avg", 0.0625, 0.25, 0.1, 4, 0.25),
    ]
    assert_same_rows(report, expected)


def test_routing_accuracy_excludes_tickets_outside_candidate_groups(spark):
    predictions = make_df(
        spark,
        "final_resolving_group string, recommended_group string",
        [("A", "A"), ("B", "A"), ("C", "A")],
    )
    assert collect_rows(routing_accuracy(predictions, ["A", "B"])) == [
        (2, 3, 2, 1, 0.5)
    ]
