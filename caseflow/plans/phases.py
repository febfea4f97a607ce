"""The six pipeline phases, from the raw log to the dispatcher queue.

Each phase after the first reads only persisted upstream outputs, so it can run independently.
Rerunning a phase overwrites its outputs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from caseflow.errors import MissingInputError
from caseflow.functions.sql import literal
from caseflow.operators import cases, process
from caseflow.operators.anomaly import with_anomaly_flags
from caseflow.operators.baseline import HISTORY_COLUMNS
from caseflow.operators.cleaning import clean_log
from caseflow.operators.clusters import WorkloadClusters
from caseflow.operators.decisions import RuleIndex
from caseflow.operators.encoding import routing_groups
from caseflow.operators.evaluation import evaluation_report
from caseflow.operators.models import (
    NULL_CANDIDATES,
    NULL_PREDICTIONS,
    PREDICTIONS,
    IntakeModels,
)
from caseflow.operators.quality import cleaning_report
from caseflow.operators.queue import dispatcher_queue
from caseflow.operators.rules import (
    BREACH,
    RULE_COLUMNS,
    RULES_SCHEMA,
    case_items,
    mine_rules,
)
from caseflow.operators.split import IS_TEST, IS_TRAIN, temporal_split
from caseflow.operators.traces import annotated_traces
from caseflow.settings import Settings
from caseflow.storage.workspace import Workspace
from caseflow.threads import run_concurrently

logger = logging.getLogger(__name__)


def prepare(raw: DataFrame, workspace: Workspace) -> None:
    """Clean the raw log and write the case matrix, cleaning report and annotated event traces.

    This is the only step in a run that sorts ticket updates.
    """
    log = clean_log(raw)

    def write_report_and_traces() -> None:
        report = workspace.cleaning_report.replace(cleaning_report(raw)).first()
        logger.info(
            "%d rows, %d tickets, %d corrupt rows",
            report.raw_rows,
            report.raw_tickets,
            report.corrupt_rows,
        )
        workspace.traces.replace(annotated_traces(log, report.clean_rows))

    run_concurrently(
        workspace.spark,
        lambda: workspace.cases.replace(cases.case_matrix(log)),
        write_report_and_traces,
    )


def discover(workspace: Workspace) -> None:
    """Aggregate the stored traces into state transitions and per-ticket process features."""
    traces = workspace.traces.read()
    run_concurrently(
        workspace.spark,
        lambda: workspace.transitions.replace(
            process.average_durations(process.transition_totals(traces))
        ),
        lambda: workspace.process_features.replace(
            process.compute_ticket_metrics(traces)
        ),
    )


def profile(workspace: Workspace, settings: Settings = Settings()) -> None:
    """Join the stored cases and process features into the feature store, then run ``profile_store`` on it."""
    features = cases.feature_store(
        workspace.cases.read(), workspace.process_features.read()
    )
    profile_store(workspace.feature_store.replace(features), workspace, settings)


def profile_store(
    features: DataFrame, workspace: Workspace, settings: Settings = Settings()
) -> DataFrame:
    """Write every ticket with its outlier flag and workload cluster, plus an audit table of the outliers."""
    flagged, cluster_model = run_concurrently(
        workspace.spark,
        lambda: with_anomaly_flags(
            features, settings.outlier_share, settings.seed
        ).drop("anomaly_score"),
        lambda: WorkloadClusters.fit(features, settings.clusters, settings.seed),
    )
    clustered = cluster_model.assign(flagged).selectExpr(
        *flagged.columns, "workload_cluster"
    )
    profiles, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.case_profiles.replace(clustered),
        lambda: workspace.outlier_audit.replace(flagged.filter("is_pathological = 1")),
    )
    return profiles


def explain(workspace: Workspace, settings: Settings = Settings()) -> None:
    """Mine the feature store for association rules that predict a breach."""
    store_rules(workspace.feature_store.read(), workspace, settings)


def store_rules(
    features: DataFrame, workspace: Workspace, settings: Settings = Settings()
) -> DataFrame:
    """Mine breach rules and write the rule store, preserving its schema even if no rule qualifies."""
    if settings.rules_from_training_only:
        features = temporal_split(features, settings.train_share).filter(IS_TRAIN)
    return workspace.rules.replace(
        mine_rules(case_items(features), BREACH, settings.thresholds).select(
            *RULE_COLUMNS
        )
    )


def load_rules(workspace: Workspace) -> DataFrame:
    """Read the rule store, or return an empty DataFrame if it does not exist."""
    return workspace.rules.read_or_empty(RULES_SCHEMA)


def train(workspace: Workspace, settings: Settings = Settings()) -> None:
    """Train both models on the older stored cases, then score and evaluate on the newer ones."""
    tickets = temporal_split(workspace.cases.read(), settings.train_share)
    store_evaluation(
        train_and_score(tickets, workspace, settings), tickets, workspace, settings
    )


def store_models(
    tickets: DataFrame, workspace: Workspace, settings: Settings = Settings()
) -> IntakeModels:
    """Train both models on the training split of ``tickets`` and save them."""
    groups = routing_groups(tickets, settings.routing_groups)
    if not groups:
        raise MissingInputError("there are no training tickets to learn from")
    models = IntakeModels.train(tickets, groups, settings.trees, settings.seed)
    workspace.models.save(lambda model_dir: models.save(workspace.spark, model_dir))
    return models


def train_and_score(
    tickets: DataFrame, workspace: Workspace, settings: Settings = Settings()
) -> DataFrame:
    """Run ``store_models`` and write test split predictions. The output is empty without training data."""
    if tickets.filter(IS_TRAIN).isEmpty():
        scored = tickets.limit(0).selectExpr("*", *NULL_PREDICTIONS)
    else:
        scored = store_models(tickets, workspace, settings).score(
            tickets.filter(IS_TEST)
        )
    return workspace.scored_tickets.replace(
        scored.select("number", *HISTORY_COLUMNS, *PREDICTIONS)
    )


def train_and_rank(
    tickets: DataFrame, workspace: Workspace, settings: Settings = Settings()
) -> DataFrame:
    """Run ``store_models`` and rank candidate groups per test ticket. The output is empty without training data."""
    if tickets.filter(IS_TRAIN).isEmpty():
        return tickets.limit(0).selectExpr("*", *NULL_CANDIDATES)
    return store_models(tickets, workspace, settings).candidates(
        tickets.filter(IS_TEST)
    )


def store_evaluation(
    predictions: DataFrame,
    tickets: DataFrame,
    workspace: Workspace,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write the evaluation report for ``predictions`` on the test split of ``tickets``."""
    report = evaluation_report(
        predictions, tickets, routing_groups(tickets, settings.routing_groups)
    )
    return workspace.evaluation.replace(
        report.selectExpr("*", f"{literal(settings.train_share)} AS train_share")
    )


def dispatch(workspace: Workspace, settings: Settings = Settings()) -> DataFrame:
    """Build and write the dispatcher queue from the stored scores and rules."""
    scored = workspace.scored_tickets.read()
    rules = RuleIndex(load_rules(workspace))
    return workspace.queue.replace(dispatcher_queue(scored, rules, settings.playbook))
