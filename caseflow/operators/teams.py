"""Support group metrics: handoffs, ping-pong reassignments and dwell times.

Steps are pre-aggregated to one row per ticket and group (or group pair) before joining the case
matrix, so a ticket with many updates does not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseflow.functions.numbers import total
from caseflow.functions.sql import named_columns, is_in
from caseflow.functions.text import or_unknown
from caseflow.operators.traces import annotate_updates, group_ordered_traces, steps
from caseflow.schema import ACTIVE_STATE, WAITING_STATES

_CURRENT_GROUP_EXPR = or_unknown("assignment_group")


def _pair_totals(handoffs: DataFrame, cases: DataFrame, **pair_keys: str) -> DataFrame:
    """Aggregate handoff counts, durations in seconds, tickets and breached tickets per group pair."""
    return (
        handoffs.groupBy("number", *named_columns(**pair_keys))
        .agg(
            *named_columns(
                moves="count(*)",
                timed="count(step_seconds)",
                seconds="sum(step_seconds)",
            )
        )
        .join(cases.select("number", "is_breached"), "number")
        .groupBy(*pair_keys)
        .agg(
            *named_columns(
                moves="sum(moves)",
                timed="sum(timed)",
                seconds=total("seconds"),
                tickets="count(*)",
                breached_tickets="sum(is_breached)",
            )
        )
    )


def group_handoff_graph(log: DataFrame, cases: DataFrame) -> DataFrame:
    """Return handoff edges between groups, with frequency, average time before handoff and ticket outcomes."""
    handoffs = steps(log).filter("is_handoff = 1")
    return _pair_totals(
        handoffs, cases, from_group=_CURRENT_GROUP_EXPR, to_group="next_group"
    ).selectExpr(
        "from_group",
        "to_group",
        "moves AS handoffs",
        "tickets",
        "breached_tickets",
        "try_divide(seconds, timed * 3600) AS avg_step_hrs",
    )


def ping_pong_pairs(log: DataFrame, cases: DataFrame) -> DataFrame:
    """Count immediate A -> B -> A reassignments per group pair, with the hours spent in group B."""
    return_handoffs = steps(log).filter(
        "is_handoff = 1 AND next_group = previous_group"
    )
    return _pair_totals(
        return_handoffs, cases, home_group="next_group", via_group=_CURRENT_GROUP_EXPR
    ).selectExpr(
        "home_group",
        "via_group",
        "moves AS bounces",
        "tickets",
        "breached_tickets",
        "seconds / 3600 AS hours_away",
    )


def group_dwell_times(log: DataFrame) -> DataFrame:
    """Compute dwell times per group for each waiting state and the active state."""
    return (
        steps(log)
        .filter(is_in("incident_state", [*WAITING_STATES, ACTIVE_STATE]))
        .groupBy(*named_columns(assignment_group=_CURRENT_GROUP_EXPR), "incident_state")
        .agg(
            *named_columns(
                updates="count(*)",
                tickets="count(DISTINCT number)",
                total_hours=f"{total('step_seconds')} / 3600",
                avg_hours="try_divide(sum(step_seconds), count(step_seconds) * 3600)",
                max_hours="max(step_seconds) / 3600",
            )
        )
    )


def bypass_savings(log: DataFrame, cases: DataFrame) -> DataFrame:
    """Sum, per resolving group, the handoffs and hours accumulated before its tickets first reached it."""
    traces = group_ordered_traces(log)
    duration_expr = "coalesce(step_seconds, 0)"
    running_totals = traces.with_running_totals(
        annotate_updates(traces), step="1", hops="is_handoff", seconds=duration_expr
    )
    # Running totals are non-decreasing, so their minimum per group is the value at the ticket's first assignment to it.
    first_assignments = running_totals.groupBy(
        "number", *named_columns(final_resolving_group="assignment_group")
    ).agg(
        *named_columns(
            is_direct="min(step) = 1",
            hops="min(hops - is_handoff)",
            seconds=f"min(seconds - {duration_expr})",
        )
    )
    return (
        first_assignments.join(cases, ["number", "final_resolving_group"])
        .groupBy("final_resolving_group")
        .agg(
            *named_columns(
                tickets="count(*)",
                direct_tickets="count_if(is_direct)",
                avoidable_hops="sum(hops)",
                avoidable_hours="sum(seconds) / 3600",
                direct_breach_rate="avg(if(is_direct, is_breached, NULL))",
                indirect_breach_rate="avg(if(is_direct, NULL, is_breached))",
            )
        )
    )
