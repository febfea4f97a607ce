"""Run the pipeline end to end on a log, with support for resuming an interrupted run."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from caseflow.errors import InvalidSettingError
from caseflow.functions.numbers import total
from caseflow.operators.queue import TIER_COUNTS
from caseflow.operators.scalars import with_global_aggregates
from caseflow.plans import phases
from caseflow.plans.handouts import write_csv_reports
from caseflow.plans.ingest import load_log
from caseflow.settings import Settings
from caseflow.sources.inputs import fingerprint
from caseflow.storage.scratch import scratch_scope
from caseflow.storage.workspace import Workspace
from caseflow.threads import run_concurrently

logger = logging.getLogger(__name__)

# Phases in execution order, mapped to the workspace artifacts they read or write.
PHASES = {
    "prepare": ("traces", "cases", "cleaning_report"),
    "discover": ("traces", "transitions", "process_features"),
    "profile": (
        "cases",
        "process_features",
        "feature_store",
        "case_profiles",
        "outlier_audit",
    ),
    "explain": ("feature_store", "rules"),
    "train": ("cases", "models", "scored_tickets", "evaluation"),
    "dispatch": ("scored_tickets", "rules", "queue"),
}


def _run_phase(
    workspace: Workspace,
    name: str,
    job: Callable[[], object],
    inputs: object,
    resume: bool,
) -> None:
    """Run a phase and checkpoint its ``inputs`` and artifact versions. On resume, skip it if they are unchanged."""

    def get_state() -> dict:
        return {
            "given": repr(inputs),
            "versions": {
                artifact: getattr(workspace, artifact).version
                for artifact in PHASES[name]
            },
        }

    checkpoint = workspace.progress(name)
    if resume and checkpoint.notes == get_state():
        logger.info("%s is up to date", name)
        return
    start_time = time.monotonic()
    with scratch_scope():
        job()
    checkpoint.save(**get_state())
    logger.info("%s took %.1f s", name, time.monotonic() - start_time)


def run(
    spark: SparkSession,
    source: str | None,
    output: str,
    settings: Settings = Settings(),
    only: Collection[str] = tuple(PHASES),
    resume: bool = False,
    log_format: str | None = None,
) -> Workspace:
    """Run the phases named in ``only`` on the log at ``source``, writing their outputs under ``output``.

    With ``resume``, a completed phase is skipped if its inputs, outputs and settings are unchanged.
    Training depends only on the cases, so it runs concurrently with the process mining phases.
    See ``load_log`` for ``log_format``.
    """
    if unknown_phases := set(only) - set(PHASES):
        raise InvalidSettingError(
            f"unknown phases: {', '.join(sorted(unknown_phases))}"
        )
    if source is None and "prepare" in only:
        raise InvalidSettingError("the prepare phase needs an input log")
    workspace = Workspace(spark, output)

    def run_if_selected(name: str, job: Callable[..., object], *args: object) -> None:
        if name in only:
            _run_phase(workspace, name, lambda: job(workspace, *args), args, resume)

    def run_process_mining() -> None:
        run_if_selected("discover", phases.discover)
        run_if_selected("profile", phases.profile, settings)
        run_if_selected("explain", phases.explain, settings)

    def prepare() -> None:
        phases.prepare(load_log(source, workspace, log_format), workspace)

    if "prepare" in only:
        _run_phase(workspace, "prepare", prepare, fingerprint(spark, source), resume)
    run_concurrently(
        spark,
        run_process_mining,
        lambda: run_if_selected("train", phases.train, settings),
    )
    run_if_selected("dispatch", phases.dispatch, settings)
    return workspace


def run_from_csv(
    spark: SparkSession, source: str, output: str, settings: Settings = Settings()
) -> Workspace:
    """Run the full pipeline on a CSV file or directory, then write the three CSV reports."""
    workspace = run(spark, source, output, settings, log_format="csv")
    write_csv_reports(workspace)
    return workspace


def run_summary(workspace: Workspace) -> DataFrame:
    """Return a single-row summary of a complete run's stored outputs."""
    evaluation = workspace.evaluation.read()
    queue = workspace.queue.read()
    summary = workspace.cleaning_report.read().selectExpr("clean_rows AS trace_rows")
    summary = with_global_aggregates(
        summary, workspace.transitions.read(), transitions="count(*)"
    )
    summary = with_global_aggregates(
        summary, workspace.case_profiles.read(), tickets="count(*)"
    )
    summary = with_global_aggregates(
        summary, workspace.outlier_audit.read(), outliers="count(*)"
    )
    summary = with_global_aggregates(
        summary, workspace.rules.read(), rules_count="count(*)"
    )
    summary = with_global_aggregates(
        summary,
        evaluation,
        train_tickets="max(train_tickets)",
        test_tickets="max(test_tickets)",
    )
    summary = with_global_aggregates(
        summary, queue, queue_rows="count(*)", **TIER_COUNTS
    )
    return with_global_aggregates(
        summary,
        evaluation,
        roc_auc="max(roc_auc)",
        routing_accuracy="max(routing_accuracy)",
    )


def csv_run_summary(workspace: Workspace) -> DataFrame:
    """Extend ``run_summary`` with counts of rejected files and records, imported rows, breaches and handoffs."""
    summary = run_summary(workspace)
    columns = ["rejected_files", "rejected_records", "raw_rows", *summary.columns]
    columns[columns.index("outliers") : columns.index("outliers")] = [
        "breached_tickets",
        "total_handoffs",
    ]
    summary = with_global_aggregates(
        summary, workspace.rejected_files.read(), rejected_files="count(*)"
    )
    summary = with_global_aggregates(
        summary, workspace.rejected_records.read(), rejected_records="count(*)"
    )
    summary = with_global_aggregates(
        summary, workspace.cleaning_report.read(), raw_rows="max(raw_rows)"
    )
    totals = {
        "breached_tickets": total("is_breached"),
        "total_handoffs": total("total_handoffs"),
    }
    return with_global_aggregates(
        summary, workspace.feature_store.read(), **totals
    ).select(*columns)
