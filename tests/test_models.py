"""Tests for the trained models: holdout metrics, persistence and scoring decisions."""

from __future__ import annotations

import pytest

from caseflow.errors import MissingModelsError
from caseflow.operators.encoding import routing_groups
from caseflow.operators.intake import with_ticket_defaults
from caseflow.operators.models import PREDICTIONS, IntakeModels
from caseflow.operators.split import temporal_split
from caseflow.plans import phases, scoring
from caseflow.queries import data, prediction, serving
from tests import brute_force, made_up
from tests.compare import assert_same_rows, run_plain_sql

STANDARD_REASON = "Standard low-complexity ticket characteristics."


@pytest.fixture(scope="module")
def scorer(finished_run):
    return scoring.Scorer(finished_run)


@pytest.fixture(scope="module")
def rules(finished_run):
    return finished_run.rules.read().collect()


def test_models_outperform_historical_baseline_on_holdout(finished_run, data_dir):
    scored_rows = finished_run.scored_tickets.read().collect()
    groups = set(
        run_plain_sql("top_resolving_groups", data_dir).df().final_resolving_group
    )
    routing_matches = [
        row.recommended_group == row.final_resolving_group
        for row in scored_rows
        if row.final_resolving_group in groups
    ]
    metrics = finished_run.evaluation.read().first()

    assert sorted(row.number for row in scored_rows) == sorted(
        run_plain_sql("history_scores", data_dir).df().number
    )
    assert all(
        0 <= row.predicted_breach_risk <= 1 and row.recommended_group in groups
        for row in scored_rows
    )
    assert all(
        row.predicted_breach_flag == (row.predicted_breach_risk >= 0.5)
        for row in scored_rows
    )
    assert metrics.roc_auc == pytest.approx(brute_force.roc_auc(scored_rows))
    assert metrics.routing_accuracy == pytest.approx(
        sum(routing_matches) / len(routing_matches)
    )
    assert (metrics.test_tickets, metrics.top_groups, metrics.train_share) == (
        len(scored_rows),
        12,
        0.8,
    )
    assert metrics.roc_auc > run_plain_sql("breach_roc_auc", data_dir).df().roc_auc[0]
    assert (
        metrics.routing_accuracy
        > run_plain_sql("routing_accuracy", data_dir).df().accuracy[0]
    )


def test_queries_and_full_run_train_same_models(finished_run, modelled):
    assert_same_rows(
        modelled["model_evaluation"], finished_run.evaluation.read().drop("train_share")
    )
    assert_same_rows(modelled["dispatcher_queue"], finished_run.queue.read())


def test_reloaded_models_reproduce_stored_predictions(finished_run, scorer):
    stored_df = finished_run.scored_tickets.read().select("number", *PREDICTIONS)
    rescored_df = scorer.models.score(
        finished_run.cases.read().join(stored_df, "number", "semi")
    )
    assert_same_rows(rescored_df.select(*stored_df.columns), stored_df)


def test_training_is_independent_of_holdout_labels_and_row_order(finished_run):
    tickets_df = temporal_split(finished_run.cases.read())
    altered_df = tickets_df.repartition(3).selectExpr(
        "* EXCEPT (is_breached, final_resolving_group)",
        "if(split = 'test', 1 - is_breached, is_breached) AS is_breached",
        "if(split = 'test', 'Team 1', final_resolving_group) AS final_resolving_group",
    )
    scored_df = IntakeModels.train(altered_df, routing_groups(altered_df)).score(
        altered_df.filter("split = 'test'")
    )
    assert_same_rows(
        scored_df.select("number", *PREDICTIONS),
        finished_run.scored_tickets.read().select("number", *PREDICTIONS),
    )


def test_training_handles_single_class_single_group_and_missing_features(
    spark, tmp_path, workspace
):
    input_dir = made_up.write_data_folder(
        tmp_path,
        incident_log=made_up.numbered(
            [made_up.update(ticket_id) for ticket_id in "ABC"]
        ),
    )
    phases.prepare(data.table(spark, input_dir, "incident_log"), workspace)
    phases.train(workspace)
    assert_same_rows(
        workspace.scored_tickets.read().select("number", *PREDICTIONS[1:]),
        [("C", 1, "Unknown")],
    )
    assert scoring.Scorer(workspace).models.groups == ["Unknown"]


def test_empty_training_set_yields_no_scores(spark, tmp_path, finished_run):
    input_dir = made_up.write_data_folder(
        tmp_path, incident_log=made_up.numbered([made_up.update("A")])
    )
    scored_df = prediction.train_and_score(spark, input_dir)
    assert scored_df.isEmpty()
    assert (
        scored_df.dtypes
        == finished_run.scored_tickets.read().drop("category", "priority").dtypes
    )


def test_queue_follows_decision_policy(finished_run, rules):
    queue = finished_run.queue.read().orderBy("risk_tier", "ticket_id").collect()
    assert [entry.queue_position for entry in queue] == list(
        range(1, finished_run.scored_tickets.read().count() + 1)
    )
    assert [tuple(entry)[5:9] for entry in queue] == [
        brute_force.expected_queue_texts(entry, rules) for entry in queue
    ]


def test_valid_intake_requests_get_expected_responses(
    spark, data_dir, scorer, rules, modelled
):
    valid_df = serving.validate_intake_requests(spark, data_dir).filter("status = 'ok'")

    def build_response(request) -> tuple:
        risk = request.predicted_breach_risk
        rule = brute_force.find_matching_rule(rules, request.category)
        group = {"Unknown": "Level 1 Central Service Desk"}.get(
            request.recommended_group, request.recommended_group
        )
        *tier, action = [
            (
                "HIGH RISK",
                "CRITICAL ALERT",
                "red",
                f"URGENT: Bypass Level 1 Triage -> Dispatch Directly to {group}",
            ),
            (
                "MEDIUM",
                "ELEVATED RISK",
                "amber",
                f"MONITOR: Route to {group} with proactive 24h milestone reminder",
            ),
            (
                "LOW RISK",
                "NORMAL WORKLOAD",
                "emerald",
                f"STANDARD: Route to {group} (Eligible for automated fast-track)",
            ),
        ][brute_force.severity(risk)]
        pattern = f"{request.category} combined with {request.priority} priority"
        warning = f"High-risk pattern: {pattern} triggers historical delays."
        explanation = (warning if risk >= 0.7 else STANDARD_REASON, False, None, None)
        if rule:
            rule_metrics = (
                f"{brute_force.percent(rule.confidence, 1)}%",
                f"{rule.lift:.2f}x",
            )
            explanation = (
                f"Matches Historical Rule: IF {{{rule.antecedent}}} => SLA Breach",
                True,
                *rule_metrics,
            )
        inputs = request.request_id, request.category, request.subcategory
        return (
            *inputs,
            float(brute_force.percent(risk, 1)),
            risk,
            *tier,
            request.recommended_group,
            action,
            *explanation,
        )

    assert_same_rows(
        modelled["score_intake_requests"],
        map(build_response, scorer.models.score(valid_df).collect()),
    )


def test_new_tickets_get_expected_decisions(spark, data_dir, scorer, rules, modelled):
    tickets_df = with_ticket_defaults(data.table(spark, data_dir, "new_tickets"))

    def build_decision(ticket) -> tuple:
        risk = ticket.predicted_breach_risk
        group = ticket.recommended_group
        rule = brute_force.find_matching_rule(rules, ticket.category)
        *tier, action = [
            (
                "HIGH RISK",
                "[CRITICAL ALERT]",
                f"URGENT: Bypass Level 1 Triage -> Dispatch Directly to {group}",
            ),
            (
                "MEDIUM",
                "[ELEVATED RISK]",
                f"MONITOR: Route to {group} with proactive 24h milestone reminder",
            ),
            (
                "LOW RISK",
                "[NORMAL WORKLOAD]",
                f"STANDARD: Route to {group} (Eligible for automated self-heal / Fast-Track)",
            ),
        ][brute_force.severity(risk)]
        warning = f"Historical risk pattern: {ticket.category} with {ticket.priority} priority triggers delays."
        explanation = (None, warning if risk >= 0.7 else STANDARD_REASON)
        if rule:
            rule_metrics = f"{brute_force.percent(rule.confidence, 0)}% confidence, {rule.lift}x lift"
            explanation = (
                rule.rule_order,
                f"Matches Rule: IF {{{rule.antecedent}}} => SLA Breach ({rule_metrics})",
            )
        return ticket.submission_id, risk, *tier, group, action, *explanation

    assert_same_rows(
        modelled["score_new_tickets"],
        map(build_decision, scorer.models.score(tickets_df).collect()),
    )


def test_scoring_requires_models_but_not_rules(spark, odd_dir, workspace, scorer):
    tickets_df = data.table(spark, odd_dir, "new_tickets")
    with pytest.raises(MissingModelsError, match="train phase"):
        scoring.score_tickets(tickets_df, workspace)
    workspace.models.save(lambda model_dir: scorer.models.save(spark, model_dir))
    decisions = scoring.score_tickets(
        tickets_df.drop("open_hour", "has_rfc"), workspace
    ).collect()
    assert [(row.rule_order, row.explainable_reason) for row in decisions] == [
        (None, STANDARD_REASON)
    ] * tickets_df.count()
