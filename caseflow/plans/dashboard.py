"""Dashboard queries over a workspace. Outputs that do not exist yet are treated as empty."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseflow.functions.sql import literal, named_columns
from caseflow.operators import process, queue
from caseflow.operators.decisions import TIERS
from caseflow.plans.phases import load_rules
from caseflow.storage.workspace import Workspace


def _read_queue(workspace: Workspace) -> DataFrame:
    return workspace.queue.read_or_empty(queue.QUEUE_SCHEMA)


def _read_transitions(workspace: Workspace) -> DataFrame:
    return workspace.transitions.read_or_empty(process.TRANSITIONS_SCHEMA)


def kpis(workspace: Workspace) -> DataFrame:
    """Return the dashboard KPIs: queue size by tier, model quality, rule count and top bottleneck."""
    evaluation = workspace.evaluation.read_or_empty(
        "roc_auc double, routing_accuracy double"
    )
    return queue.dashboard_kpis(
        _read_queue(workspace),
        load_rules(workspace),
        _read_transitions(workspace),
        evaluation,
    )


def top_transitions(workspace: Workspace, count: int = 25) -> DataFrame:
    """Return the most frequent state transitions."""
    return process.top_transitions(_read_transitions(workspace), count)


def top_rules(workspace: Workspace, count: int = 5) -> DataFrame:
    """Return the highest-ranked breach rules."""
    return load_rules(workspace).orderBy("rule_order").limit(count)


def queue_pages(workspace: Workspace, views: DataFrame) -> DataFrame:
    """Return the requested queue page for each saved view in ``views``."""
    return queue.queue_pages(_read_queue(workspace), views)


def queue_page(
    workspace: Workspace,
    tier: str | None = None,
    search: str | None = None,
    limit: int | None = None,
    offset: int = 0,
) -> DataFrame:
    """Return a single sorted page of the queue."""
    view_columns = named_columns(
        view_id="0L",
        tier=f"string({literal(tier)})",
        search_text=f"string({literal(search)})",
        page_limit=f"int({literal(limit)})",
        page_offset=literal(offset),
    )
    return (
        queue_pages(workspace, workspace.spark.range(1).select(*view_columns))
        .drop("view_id")
        .orderBy("match_position")
    )


def queue_sample(workspace: Workspace) -> DataFrame:
    """Return a queue preview of up to ten entries across the three tiers."""
    return queue.queue_sample(_read_queue(workspace))


def next_urgent_ticket(workspace: Workspace) -> DataFrame:
    """Return the first high-risk ticket in the queue, if any."""
    return queue.top_tickets_in_tier(_read_queue(workspace), TIERS[0], 1)
