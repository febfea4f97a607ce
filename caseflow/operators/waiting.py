"""Stalled tickets, daily waiting backlog and inactivity alerts.

"Now" is always the latest update time in the log, so results do not depend on when a job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseflow.functions.sql import named_columns, is_in
from caseflow.functions.times import seconds_between
from caseflow.functions.trace_order import last_non_null
from caseflow.operators.cases import IS_OPEN, case_matrix
from caseflow.operators.joins import LookupTable
from caseflow.operators.scalars import with_global_aggregates
from caseflow.operators.traces import IS_WAITING, with_update_order, steps
from caseflow.schema import FINISHED_STATES

# Tickets idle for longer than this need attention.
MILESTONE_HOURS = 24


def stalled_tickets(
    log: DataFrame, threshold_hours: int = MILESTONE_HOURS
) -> DataFrame:
    """Return open tickets whose current run of waiting states began more than ``threshold_hours`` ago.

    Waiting tickets and their start times are found by aggregation, which avoids sorting traces.
    """
    tickets = case_matrix(
        log,
        is_open=IS_OPEN,
        incident_state=last_non_null(
            "if(sys_updated_at IS NULL, NULL, incident_state)"
        ),
        last_moving=f"max(if(sys_updated_at IS NOT NULL AND NOT {IS_WAITING}, place, NULL))",
    ).withColumnRenamed("final_resolving_group", "assignment_group")
    ticket_columns = [
        "number",
        "incident_state",
        "assignment_group",
        "category",
        "priority",
    ]
    waiting_tickets = LookupTable(
        tickets.filter(f"is_open AND {IS_WAITING}").select(
            *ticket_columns, "last_moving"
        ),
        ["number"],
    )
    waiting_updates = with_update_order(log.filter(IS_WAITING)).select(
        "number", "line_no", "sys_updated_at", "place"
    )
    current_waits = (
        waiting_tickets.attach(waiting_updates, "inner")
        .filter("last_moving IS NULL OR place > last_moving")
        .groupBy(*ticket_columns)
        .agg(*named_columns(waiting_since="min(sys_updated_at)"))
    )
    return (
        with_global_aggregates(current_waits, log, now="max(sys_updated_at)")
        .selectExpr(
            *ticket_columns,
            "waiting_since",
            f"{seconds_between('waiting_since', 'now')} / 3600 AS waiting_hours",
        )
        .filter(f"waiting_hours > {threshold_hours}")
    )


def waiting_backlog(
    log: DataFrame, threshold_hours: int = MILESTONE_HOURS
) -> DataFrame:
    """Count tickets in each waiting state at every midnight, and those idle for over ``threshold_hours``.

    Each wait interval emits +1 at its first midnight and -1 after its last. Cumulative sums of these
    deltas give the counts, so the cost does not depend on interval length. The window covers
    at most one row per state and calendar day.
    """

    def ceil_to_day(timestamp: str) -> str:
        return f"date({timestamp} - INTERVAL 1 MICROSECOND) + 1"

    wait_intervals = (
        steps(log.filter("incident_state IS NOT NULL"))
        .filter(f"{IS_WAITING} AND sys_updated_at IS NOT NULL")
        .select(
            "incident_state",
            *named_columns(
                entered=ceil_to_day("sys_updated_at"),
                gone=ceil_to_day("next_time"),
                idled=f"least(date(sys_updated_at + INTERVAL {threshold_hours} HOURS) + 1, gone)",
            ),
        )
    )
    state_window = "OVER (PARTITION BY incident_state ORDER BY day)"
    deltas_expr = "stack(3, entered, 1, 0, idled, 0, 1, gone, -1, -1) AS (day, change, idle_change)"
    backlog_counts = (
        wait_intervals.selectExpr("incident_state", deltas_expr)
        .filter("day IS NOT NULL")
        .groupBy("incident_state", "day")
        .agg(*named_columns(change="sum(change)", idle_change="sum(idle_change)"))
        .selectExpr(
            "*",
            f"sum(change) {state_window} AS tickets",
            f"sum(idle_change) {state_window} AS idle_tickets",
            f"lead(day) {state_window} AS until",
        )
        .filter("tickets > 0")
    )
    date_range = "if(day <= today, sequence(day, least(until - 1, today)), NULL)"
    return with_global_aggregates(
        backlog_counts, log, today="date(max(sys_updated_at))"
    ).selectExpr(
        f"explode({date_range}) AS backlog_day",
        "incident_state",
        "tickets",
        "idle_tickets",
    )


def inactivity_alerts(
    log: DataFrame, now: str, threshold_hours: int = MILESTONE_HOURS
) -> DataFrame:
    """Return one alert per update in an unfinished state with no follow-up within ``threshold_hours``.

    ``now`` is a SQL timestamp expression that ends the inactivity period after a ticket's last update.
    """
    return (
        steps(log)
        .filter(f"{is_in('incident_state', FINISHED_STATES)} IS NOT true")
        .selectExpr(
            "line_no",
            "number",
            "incident_state",
            "assignment_group",
            f"sys_updated_at + INTERVAL {threshold_hours} HOURS AS alert_at",
            "next_time AS cleared_at",
        )
        .filter(f"alert_at < coalesce(cleared_at, {now})")
    )
