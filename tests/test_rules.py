"""Boundary tests for association rule items, rule thresholds and the decision policy."""

from __future__ import annotations

from dataclasses import replace

import pytest

from caseflow.errors import InvalidSettingError
from caseflow.operators import rules
from caseflow.operators.decisions import DecisionPolicy, RuleIndex, queue_entries
from caseflow.operators.queue import dispatcher_queue
from caseflow.plans import phases
from caseflow.queries import data
from caseflow.settings import Settings
from tests.compare import assert_same_rows, collect_rows, run_plain_sql
from tests.made_up import make_df

FEATURE_STORE_SCHEMA = (
    "number string, category string, priority string, "
    "total_handoffs bigint, total_wait_hours double, is_ping_pong int, is_breached int"
)
SCORED_SCHEMA = "number string, category string, priority string, predicted_breach_risk double, recommended_group string"


def make_feature_store(spark, **outcome_counts: tuple[int, int]):
    """Build tickets that differ only in category and SLA outcome from (breached, met) counts per category."""
    rows = [
        ("T", category, "P", 0, 0.0, 0, int(i < num_breached))
        for category, (num_breached, num_met) in outcome_counts.items()
        for i in range(num_breached + num_met)
    ]
    return make_df(spark, FEATURE_STORE_SCHEMA, rows)


def make_rule_book(spark, *antecedents: str) -> RuleIndex:
    rows = [
        (order, antecedent, rules.SLA_BREACHED, 0.1, 0.825, 2.0, 99)
        for order, antecedent in enumerate(antecedents, 1)
    ]
    return RuleIndex(make_df(spark, rules.RULES_SCHEMA, rows[::-1]))


def test_bin_upper_bounds_are_inclusive(spark):
    feature_rows = zip(
        [0, 1, 2, 3, 4, 100, 101], [0.0, 2.0, 2.01, 24.0, 24.01, 10000.0, 10001.0]
    )
    items_df = rules.case_items(
        make_df(
            spark,
            FEATURE_STORE_SCHEMA,
            [("T", "C", "P", handoffs, wait, 0, 0) for handoffs, wait in feature_rows],
        )
    )
    assert collect_rows(items_df.select("handoffs_item", "wait_item")) == [
        *[("Handoffs: 0-1", "Wait: Low (<2h)")] * 2,
        *[("Handoffs: 2-3", "Wait: Med (2-24h)")] * 2,
        *[("Handoffs: 4+", "Wait: High (>24h)")] * 2,
        ("nan", "nan"),
    ]


@pytest.mark.parametrize(
    ("candidate", "others", "is_rule"),
    [
        pytest.param(
            (30, 20),
            (0, 2950),
            True,
            id="exactly at the ticket, confidence and support thresholds",
        ),
        pytest.param((30, 20), (0, 2951), False, id="too little support"),
        pytest.param((49, 0), (0, 100), False, id="too few tickets"),
        pytest.param((59, 41), (0, 100), False, id="too little confidence"),
        pytest.param((60, 40), (36, 64), False, id="a lift of exactly 1.25"),
        pytest.param((60, 40), (35, 65), True, id="a lift just above 1.25"),
        pytest.param((0, 60), (0, 60), False, id="no breach at all"),
    ],
)
def test_thresholds_apply_to_exact_ratios(spark, candidate, others, is_rule):
    rules_df = rules.mine_rules(
        rules.case_items(make_feature_store(spark, A=candidate, B=others))
    )
    assert ("Cat: A" in {rule.antecedent for rule in rules_df.collect()}) == is_rule


def test_rule_ties_are_broken_by_length_columns_and_text(spark):
    rules_df = rules.mine_rules(
        rules.case_items(make_feature_store(spark, b=(50, 0), B=(50, 0), C=(0, 100)))
    ).orderBy("rule_order")
    assert [rule.antecedent for rule in rules_df.take(5)] == [
        "Cat: B",
        "Cat: b",
        "Cat: B AND Priority: P",
        "Cat: b AND Priority: P",
        "Cat: B AND Handoffs: 0-1",
    ]


def test_rules_can_be_limited_to_single_items(spark):
    single_item_config = replace(rules.BREACH, allow_pairs=False)
    rules_df = rules.mine_rules(
        rules.case_items(make_feature_store(spark, A=(50, 0), B=(0, 50))),
        single_item_config,
    )
    assert [rule.antecedent for rule in rules_df.collect()] == ["Cat: A"]


def test_rules_can_be_mined_from_training_tickets_only(spark, odd_dir, workspace):
    features_df = data.features(spark, odd_dir, "opened_at", *rules.ITEM_SOURCE_COLUMNS)
    stored_df = phases.store_rules(
        features_df, workspace, Settings(rules_from_training_only=True)
    )
    expected = [
        row[:4] for row in run_plain_sql("rule_holdout_check", odd_dir).fetchall()
    ]
    assert_same_rows(
        stored_df.select("rule_order", "antecedent", "confidence", "lift"), expected
    )


def test_zero_support_threshold_is_rejected():
    with pytest.raises(InvalidSettingError):
        rules.Thresholds(support=0)


def test_tier_thresholds_are_inclusive_and_queue_sorts_by_tier_name(spark):
    risks = {"T1": 0.4, "T2": 0.0625, "T10": 0.39999, "T3": 7 / 10, "T4": 0.69999}
    queue_df = dispatcher_queue(
        make_df(
            spark,
            SCORED_SCHEMA,
            [(ticket_id, "C", "P", risk, "G") for ticket_id, risk in risks.items()],
        ),
        make_rule_book(spark),
    )
    assert collect_rows(
        queue_df.orderBy("queue_position").select(
            "ticket_id", "risk_tier", "breach_risk"
        )
    ) == [
        ("T3", "HIGH RISK", "70.0%"),
        ("T10", "LOW RISK", "40.0%"),
        ("T2", "LOW RISK", "6.2%"),
        ("T1", "MEDIUM", "40.0%"),
        ("T4", "MEDIUM", "70.0%"),
    ]


def test_reasons_match_categories_as_literal_substrings(spark):
    tickets_df = make_df(
        spark,
        SCORED_SCHEMA,
        [
            ("T", category, "P1", risk, "G")
            for category, risk in [
                ("Net 4", 0.1),
                ("Net .", 0.9),
                ("net 4", 0.5),
                ("", 0.9),
            ]
        ],
    )
    reasons = [
        entry.explainable_reason
        for entry in queue_entries(
            tickets_df,
            make_rule_book(spark, "PingPong: Yes", "Cat: Net 42", "Cat: Net 4"),
        ).collect()
    ]
    assert reasons == [
        "Matches Rule: {Cat: Net 42} (Historical Confidence: 82%)",
        "High risk pattern: Net . with P1 priority.",
        "Standard ticket characteristics.",
        "Matches Rule: {PingPong: Yes} (Historical Confidence: 82%)",
    ]
    assert {
        entry.explainable_reason
        for entry in queue_entries(tickets_df, make_rule_book(spark)).collect()
    } == {"Standard ticket characteristics."}


def test_policy_supports_custom_thresholds_severity_order_and_exact_category_match(
    spark,
):
    policy = DecisionPolicy(
        high_risk_from=0.9,
        medium_risk_from=0.2,
        match_whole_category=True,
        order_by_severity=True,
    )
    tickets_df = make_df(
        spark,
        SCORED_SCHEMA,
        [("T1", "Net", "P", 0.1, "G"), ("T2", "Net 4", "P", 0.8, "G")],
    )
    queue_df = dispatcher_queue(
        tickets_df, make_rule_book(spark, "Cat: Net 42", "Cat: Net 4 AND nan"), policy
    )
    assert collect_rows(
        queue_df.orderBy("queue_position").select("risk_tier", "explainable_reason")
    ) == [
        ("MEDIUM", "Matches Rule: {Cat: Net 4 AND nan} (Historical Confidence: 82%)"),
        ("LOW RISK", "Standard ticket characteristics."),
    ]
