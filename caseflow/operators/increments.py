"""Update features and alerts incrementally, without re-sorting each ticket's full history.

Durations, handoffs, ping-pongs and alerts each depend on at most three consecutive updates. Each
result is therefore computed twice over a window around the new updates, without and with them.
If the window omits part of a ticket's history, both results have the same error, so their
delta is exact. An index of the history (``outline``) determines which days to read.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from caseflow.functions.sql import flag, named_columns
from caseflow.functions.trace_order import TRACE_TIME
from caseflow.operators.joins import LookupTable
from caseflow.operators.key_ranges import KeySetFilter, covering_ranges
from caseflow.operators.ordering import MAX_WINDOW_OFFSET
from caseflow.operators.process import process_features
from caseflow.operators.traces import UPDATE_COLUMNS
from caseflow.operators.waiting import MILESTONE_HOURS, inactivity_alerts
from caseflow.storage.scratch import materialize

# Process features that are additive over a ticket's updates.
_COUNTS = ("total_events", "total_handoffs", "ping_pong_count")
_HOURS = ("total_wait_hours", "total_active_hours")


class History(NamedTuple):
    """Previously processed ``dated_updates`` and their ``outline``. Both are stored sorted by ticket."""

    updates: DataFrame
    outline: DataFrame

    def of_tickets(self, ticket_filter: KeySetFilter) -> History:
        """Filter the history to the given tickets."""
        return History(*map(ticket_filter.matching, self))


def _epoch_day(timestamp: str) -> str:
    return f"unix_date(date({timestamp}))"


def dated_updates(log: DataFrame) -> DataFrame:
    """Project a cleaned log to the history schema: the trace columns and each update's epoch ``day``."""
    return log.selectExpr(*UPDATE_COLUMNS, f"{_epoch_day(TRACE_TIME)} AS day")


def outline(updates: DataFrame) -> DataFrame:
    """Return each ticket's distinct (day, group) pairs. This stays small even for tickets with many updates."""
    return updates.select("number", "day", "assignment_group").distinct()


def surroundings(history: History, changed_updates: DataFrame) -> DataFrame:
    """Return each ticket's historical updates from the days in ``changed_updates`` and its nearest active days.

    ``MAX_WINDOW_OFFSET`` active days on each side contain at least that many updates. The window runs over
    one row per ticket and calendar day.
    """
    window_spec = f"PARTITION BY number ORDER BY day ROWS BETWEEN {MAX_WINDOW_OFFSET} PRECEDING AND {MAX_WINDOW_OFFSET} FOLLOWING"
    day_lookup = LookupTable(
        history.outline.selectExpr("number", "day", "false AS is_changed")
        .union(changed_updates.selectExpr("number", "day", "true"))
        .groupBy("number", "day")
        .agg(
            *named_columns(
                is_near=f"max(max(is_changed)) OVER ({window_spec})",
                is_new="min(is_changed)",
            )
        )
        .filter("is_near AND NOT is_new"),
        ["number", "day"],
    )
    pruned_updates = history.updates.filter(covering_ranges(day_lookup.table, "day"))
    return materialize(day_lookup.matching(pruned_updates), "surroundings")


def _union_with_sign(before: DataFrame, after: DataFrame) -> DataFrame:
    return before.selectExpr("*", "-1 AS sign").unionByName(
        after.selectExpr("*", "1 AS sign")
    )


def update_features(
    features: DataFrame, history: History, new_updates: DataFrame
) -> DataFrame:
    """Update process features for the tickets in ``new_updates``, given their ``history`` and current ``features``."""
    neighbours = surroundings(history, new_updates)
    count_exprs = {name: f"sum(sign * {name})" for name in _COUNTS}
    # Sum hours as whole seconds so rounding errors do not accumulate across batches.
    hour_exprs = {
        name: f"sum(sign * bigint(rint({name} * 3600))) / 3600" for name in _HOURS
    }
    totals = (
        _union_with_sign(
            process_features(neighbours),
            process_features(neighbours.unionByName(new_updates)).unionByName(features),
        )
        .groupBy("number")
        .agg(
            *named_columns(
                **count_exprs,
                **hour_exprs,
                is_ping_pong=flag(f"{count_exprs['ping_pong_count']} > 0"),
            )
        )
    )
    combined_outline = history.outline.unionByName(
        new_updates.select(*history.outline.columns)
    )
    group_counts = combined_outline.groupBy("number").agg(
        *named_columns(unique_groups="count(DISTINCT assignment_group)")
    )
    return totals.join(group_counts, "number").select(*features.columns)


def alert_changes(
    history: History, new_updates: DataFrame, previous_time: str, current_time: str
) -> tuple[DataFrame, DataFrame]:
    """Return the retracted and new alerts after event time advances from ``previous_time`` to ``current_time``.

    Both times are SQL timestamp expressions. Elapsed time can also trigger alerts for tickets not in ``new_updates``.
    """
    lower_bound, upper_bound = (
        f"{timestamp} - INTERVAL {MILESTONE_HOURS} HOURS"
        for timestamp in (previous_time, current_time)
    )
    candidates = history.updates.filter(
        f"day >= {_epoch_day(lower_bound)} AND day <= {_epoch_day(upper_bound)}"
    )
    changed_updates = new_updates.unionByName(
        candidates.filter(
            f"sys_updated_at >= {lower_bound} AND sys_updated_at < {upper_bound}"
        )
    )
    neighbours = surroundings(
        history.of_tickets(KeySetFilter(changed_updates, "number")), changed_updates
    )
    before = inactivity_alerts(neighbours, previous_time)
    after = inactivity_alerts(neighbours.unionByName(new_updates), current_time)
    deltas = (
        _union_with_sign(before, after)
        .groupBy(*after.columns)
        .agg(*named_columns(sign="sum(sign)"))
    )
    changes = materialize(deltas.filter("sign <> 0"), "alert-changes")
    return changes.filter("sign < 0").drop("sign"), changes.filter("sign > 0").drop(
        "sign"
    )
