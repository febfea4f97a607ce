"""Dispatcher queue and dashboard queries, based on the trained models or the historical baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import baseline, queue
from caseflow.operators.encoding import routing_groups
from caseflow.operators.process import process_bottlenecks
from caseflow.operators.split import temporal_split
from caseflow.plans import dashboard, handouts, phases
from caseflow.plans.run import run, run_summary
from caseflow.queries import data
from caseflow.schema import INTAKE_FIELDS
from caseflow.storage.scratch import keeps_only_result, scratch_scope
from caseflow.storage.workspace import Workspace
from caseflow.threads import run_concurrently


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six phases from the raw log to the dispatcher queue, and summarize their outputs."""
    return run_summary(
        run(spark, data.path(data_dir, "incident_log"), Workspace.temporary(spark).path)
    )


@scratch_scope()
def dispatcher_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the queue of test tickets with risk tiers and explanations from the trained models and mined rules."""
    workspace = Workspace.temporary(spark)
    data.train_and_mine_rules(
        data_dir, workspace, INTAKE_FIELDS, phases.train_and_score
    )
    return phases.dispatch(workspace)


def _score_from_history(tickets: DataFrame, workspace: Workspace) -> DataFrame:
    return workspace.scored_tickets.replace(
        baseline.history_scores(tickets, routing_groups(tickets))
    )


def _build_baseline_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a temporary workspace with rules, scores and the queue, using the baseline instead of the models."""
    workspace = Workspace.temporary(spark)
    data.train_and_mine_rules(data_dir, workspace, [], _score_from_history)
    phases.dispatch(workspace)
    return workspace


@scratch_scope()
def history_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dispatcher queue using the historical baseline, which requires no training."""
    return _build_baseline_workspace(spark, data_dir).queue.read()


@scratch_scope()
def queue_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten baseline queue entries across the three risk tiers."""
    return dashboard.queue_sample(_build_baseline_workspace(spark, data_dir))


@scratch_scope()
def next_urgent_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next high-risk ticket to dispatch from the baseline queue."""
    return dashboard.next_urgent_ticket(_build_baseline_workspace(spark, data_dir))


@keeps_only_result
def queue_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each saved view's tier filter, search, sort order and pagination to the baseline queue."""
    views = data.table(spark, data_dir, "queue_views")
    return dashboard.queue_pages(_build_baseline_workspace(spark, data_dir), views)


@scratch_scope()
def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline dashboard KPIs: queue size by tier, evaluation metrics, rules and worst bottleneck."""
    workspace = Workspace.temporary(spark)

    def score_and_evaluate(tickets: DataFrame, target_workspace: Workspace) -> None:
        phases.store_evaluation(
            _score_from_history(tickets, target_workspace), tickets, target_workspace
        )

    run_concurrently(
        spark,
        lambda: data.train_and_mine_rules(data_dir, workspace, [], score_and_evaluate),
        lambda: workspace.transitions.replace(
            process_bottlenecks(data.log(spark, data_dir))
        ),
    )
    phases.dispatch(workspace)
    return dashboard.kpis(workspace)


@keeps_only_result
def export_handouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the baseline queue, rules and transitions as sorted CSV reports, and read their records back."""
    workspace = _build_baseline_workspace(spark, data_dir)
    workspace.transitions.replace(process_bottlenecks(data.log(spark, data_dir)))
    handouts.write_csv_reports(workspace)
    return handouts.read_csv_reports(workspace)


@keeps_only_result
def tier_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline risk tiers with actual ticket outcomes."""
    outcome_columns = (
        "is_breached",
        "total_handoffs",
        "total_wait_hours",
        "resolution_time_hrs",
    )
    features = data.features(
        spark, data_dir, "opened_at", "category", "priority", *outcome_columns
    )
    return queue.tier_outcomes(
        baseline.predict_baseline_risks(temporal_split(features))
    )
