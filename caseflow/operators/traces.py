"""Event traces: each ticket's updates in chronological order, and the transitions between them.

The functions take the cleaned log. ``OrderedGroups`` splits long traces
across multiple tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseflow.functions.sql import flag, named_columns, is_in
from caseflow.functions.times import seconds_between
from caseflow.functions.trace_order import TRACE_SORT_KEY, TRACE_ORDER
from caseflow.operators.ordering import OrderedGroups
from caseflow.schema import WAITING_STATES
from caseflow.task_sizes import limit_partition_rows, size_tasks_for_sorting

_STEP_COLUMNS = ("sys_updated_at", "incident_state", "assignment_group")
UPDATE_COLUMNS = ("line_no", "number", *_STEP_COLUMNS)
TRACE_COLUMNS = ("line_no", "number", "step", *_STEP_COLUMNS, "assigned_to")
_DERIVED_STEP_COLUMNS = (
    "next_state",
    "step_seconds",
    "is_handoff",
    "is_ping_pong_step",
)

IS_WAITING = is_in("incident_state", WAITING_STATES)


def with_update_order(log: DataFrame) -> DataFrame:
    """Drop rows without a ticket number and add the ``place`` sort key for ``first_non_null`` and ``last_non_null``.

    Aggregating strings makes each task sort all of its input rows, so partitions are sized accordingly.
    """
    return (
        limit_partition_rows(log)
        .filter("number IS NOT NULL")
        .selectExpr("*", f"{TRACE_SORT_KEY} AS place")
    )


def group_ordered_traces(log: DataFrame) -> OrderedGroups:
    """Group updates by ticket and order them for window functions, dropping rows without a ticket number."""
    size_tasks_for_sorting(log)
    updates = log.filter("number IS NOT NULL").selectExpr(*UPDATE_COLUMNS)
    return OrderedGroups(updates, ["number"], TRACE_ORDER)


def annotated_traces(log: DataFrame, row_count: int | None = None) -> DataFrame:
    """Return ``event_traces`` plus derived step columns from a single window, so mining needs no further sort."""
    size_tasks_for_sorting(log)
    traces = OrderedGroups(
        log.selectExpr(*UPDATE_COLUMNS, "assigned_to"),
        ["number"],
        TRACE_ORDER,
        row_count=row_count,
    )
    masked_exprs = {
        name: f"if(number IS NULL, NULL, {name})"
        for name in ("step", *_DERIVED_STEP_COLUMNS)
    }
    annotated = traces.with_running_totals(annotate_updates(traces), step="1")
    return annotated.select(
        *named_columns(
            **{
                name: masked_exprs.get(name, name)
                for name in (*TRACE_COLUMNS, *_DERIVED_STEP_COLUMNS)
            }
        )
    )


def event_traces(log: DataFrame) -> DataFrame:
    """Return every update with its ``step`` number in the trace. Rows without a ticket number get a null step."""
    return annotated_traces(log).select(*TRACE_COLUMNS)


def annotate_updates(traces: OrderedGroups) -> DataFrame:
    """Add lead, lag and derived columns to the updates from ``group_ordered_traces``. Catalyst prunes unused ones.

    The added columns are ``next_time``, ``next_state``, ``next_group``, ``previous_group`` and:

    * ``step_seconds``: the time until the next update.
    * ``is_handoff``: the next update has a different group. A change from null counts; a change to null does not.
    * ``is_ping_pong_step``: the ticket has returned to a group after exactly one update elsewhere.
    """
    return traces.with_neighbours(
        traces.rows,
        next_time=("sys_updated_at", 1),
        next_state=("incident_state", 1),
        next_group=("assignment_group", 1),
        previous_group=("assignment_group", -1),
        earlier_group=("assignment_group", -2),
    ).select(
        "*",
        *named_columns(
            step_seconds=seconds_between("sys_updated_at", "next_time"),
            is_handoff=flag(
                "next_group IS NOT NULL AND NOT assignment_group <=> next_group"
            ),
            is_ping_pong_step=flag(
                "assignment_group = earlier_group AND NOT assignment_group <=> previous_group"
            ),
        ),
    )


def steps(log: DataFrame) -> DataFrame:
    """Apply ``annotate_updates`` to every ticket update. Costs a count, a sample, then one scan and shuffle."""
    return annotate_updates(group_ordered_traces(log))


def trace_steps(log: DataFrame) -> DataFrame:
    """Return every ticket update with its step number, next state and group, duration and step type flags."""
    traces = group_ordered_traces(log)
    return traces.with_running_totals(annotate_updates(traces), step="1").selectExpr(
        "line_no",
        "number",
        "step",
        *_STEP_COLUMNS,
        "next_state",
        "next_group",
        "step_seconds / 3600 AS step_duration_hrs",
        f"{flag(IS_WAITING)} AS is_waiting",
        "is_handoff",
        "is_ping_pong_step",
    )
