"""Per-ticket tables maintained from a stream of raw log lines that may arrive out of order.

Status is a running aggregate with one small state row per ticket. Features and alerts depend on
adjacent updates, and a late update can fall anywhere in a ticket's unbounded history, which no
single state value could hold. Those jobs store the updates in a history table instead, and compute
each batch's changes incrementally from the adjacent updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from caseflow.functions.sql import literal
from caseflow.operators.cases import ticket_status
from caseflow.operators.cleaning import clean_log
from caseflow.operators.increments import (
    History,
    update_features,
    alert_changes,
    dated_updates,
    outline,
)
from caseflow.operators.key_ranges import KeySetFilter
from caseflow.operators.process import process_features
from caseflow.operators.scalars import collect_global_aggregates
from caseflow.operators.waiting import inactivity_alerts
from caseflow.storage.tables import Table
from caseflow.storage.workspace import Workspace
from caseflow.streaming.runner import start


def _is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the batch is already committed to ``table``, as can happen on a replay after a failure."""
    return table.notes.get("batch_id") == batch_id


def _add_batch_to_history(
    history_table: Table, outline_table: Table, batch_df: DataFrame, batch_id: int
) -> tuple[History | None, DataFrame]:
    """Append a batch to the history and outline tables. Return the prior history, if any, and the stored batch."""
    if not _is_batch_committed(history_table, batch_id):
        history_table.append(batch_df, batch_id=batch_id)
    prior_version = history_table.version - 1
    new_updates_df = (
        history_table.written_since(prior_version)
        if prior_version
        else history_table.read()
    )
    if not _is_batch_committed(outline_table, batch_id):
        outline_table.append(outline(new_updates_df), batch_id=batch_id)
    return (
        History(history_table.read(prior_version), outline_table.read(prior_version))
        if prior_version
        else None
    ), new_updates_df


def _timestamp_literal(timestamp: str | None) -> str:
    return f"cast({literal(timestamp)} AS timestamp_ntz)"


def track_status(
    log: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Upsert each ticket's latest state, group, assignee and SLA status into ``ticket_status``."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        workspace.ticket_status.upsert(batch_df, ["number"])

    return start(
        ticket_status(clean_log(log)), workspace, "track_status", process_batch, every
    )


def track_features(
    log: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``live_features`` to match the process features of all updates received so far."""
    table = workspace.live_features

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if _is_batch_committed(table, batch_id):
            return
        prior_history, new_updates_df = _add_batch_to_history(
            workspace.live_features_history,
            workspace.live_features_outline,
            batch_df,
            batch_id,
        )
        if prior_history is None:
            updated_features_df = process_features(new_updates_df)
        else:
            ticket_filter = KeySetFilter(new_updates_df, "number")
            prior_features_df = table.read(only=ticket_filter.matching)
            updated_features_df = update_features(
                prior_features_df,
                prior_history.of_tickets(ticket_filter),
                new_updates_df,
            )
        table.upsert(updated_features_df, ["number"], batch_id=batch_id)

    return start(
        dated_updates(clean_log(log)), workspace, "track_features", process_batch, every
    )


def raise_alerts(
    log: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamingQuery:
    """Raise and clear inactivity ``alerts`` as event time advances, and retract those invalidated by late data."""
    table = workspace.alerts

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if _is_batch_committed(table, batch_id):
            return
        prior_history, new_updates_df = _add_batch_to_history(
            workspace.alerts_history, workspace.alerts_outline, batch_df, batch_id
        )
        prior_time_expr = _timestamp_literal(table.notes.get("now"))
        max_event_time = collect_global_aggregates(
            new_updates_df,
            now=f"string(greatest(max(sys_updated_at), {prior_time_expr}))",
        )["now"]
        if prior_history is None:
            stale_alerts_df = None
            raised_alerts_df = inactivity_alerts(
                new_updates_df, _timestamp_literal(max_event_time)
            )
        else:
            stale_alerts_df, raised_alerts_df = alert_changes(
                prior_history,
                new_updates_df,
                prior_time_expr,
                _timestamp_literal(max_event_time),
            )
        table.upsert(
            raised_alerts_df,
            ["line_no"],
            delete=stale_alerts_df,
            batch_id=batch_id,
            now=max_event_time,
        )

    return start(
        dated_updates(clean_log(log)), workspace, "raise_alerts", process_batch, every
    )
