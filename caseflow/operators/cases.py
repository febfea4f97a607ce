"""Ticket-level aggregations: the intake matrix, the feature store, and SLA outcome reports."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from caseflow.functions.numbers import as_fraction
from caseflow.functions.sql import literal, named_columns
from caseflow.functions.text import or_unknown, is_true_text
from caseflow.functions.times import seconds_between, month_label
from caseflow.functions.trace_order import (
    first_non_null,
    first_non_null_time,
    last_non_null,
    last_non_null_time,
)
from caseflow.operators.process import process_features
from caseflow.operators.quantiles import exact_quantile, exact_quantiles
from caseflow.operators.traces import with_update_order
from caseflow.schema import INTAKE_TEXT, LINK_FLAGS, OUTCOME_NAMES

_ATTRIBUTES = (*INTAKE_TEXT, "caller_id")

# Aggregates over a ticket's updates. A ticket with no made_sla value is treated as breached.
MADE_SLA = is_true_text(last_non_null("made_sla"))
IS_OPEN = "count(coalesce(resolved_at, closed_at)) = 0"

OUTCOME_NAME = (
    f"if(is_breached = 0, {literal(OUTCOME_NAMES[0])}, {literal(OUTCOME_NAMES[1])})"
)


def case_matrix(log: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Build one row per ticket with its intake attributes, SLA outcome, resolution time and resolving group.

    Attributes use each column's first non-null value and outcomes use the last, so they may come from
    different updates. ``extra_aggregates`` are computed in the same pass.
    """
    # Link flags are never null, so they all come from the first update and can be packed into one bitmask.
    link_bits = " + ".join(f"{name} * {2**bit}" for bit, name in enumerate(LINK_FLAGS))
    aggregates = named_columns(
        opened_at=first_non_null_time("opened_at"),
        **{name: or_unknown(first_non_null(name)) for name in _ATTRIBUTES},
        links="min_by(link_bits, place)",
        made_sla=MADE_SLA,
        ended_at=f"coalesce({last_non_null_time('resolved_at')}, {last_non_null_time('closed_at')})",
        final_resolving_group=or_unknown(last_non_null("assignment_group")),
        **extra_aggregates,
    )
    tickets = (
        with_update_order(log)
        .selectExpr("*", f"{link_bits} AS link_bits")
        .groupBy("number")
        .agg(*aggregates)
    )
    return tickets.selectExpr(
        "number",
        "opened_at",
        "hour(opened_at) AS open_hour",
        "weekday(opened_at) AS open_dayofweek",
        *_ATTRIBUTES,
        *[
            f"int(getbit(links, {bit})) AS {name}"
            for bit, name in enumerate(LINK_FLAGS)
        ],
        "made_sla",
        "int(NOT made_sla) AS is_breached",
        f"if(ended_at < opened_at, 0, {seconds_between('opened_at', 'ended_at')}) / 3600 AS resolution_time_hrs",
        "final_resolving_group",
        *extra_aggregates,
    )


def open_cases(log: DataFrame) -> DataFrame:
    """Return the ``case_matrix`` rows for tickets with no resolved or closed timestamp in any update."""
    return case_matrix(log, is_open=IS_OPEN).filter("is_open").drop("is_open")


def open_ticket_numbers(log: DataFrame) -> DataFrame:
    """Return the ``number`` of each open ticket. Unlike ``open_cases``, this reads few columns and needs no sort."""
    tickets = (
        log.filter("number IS NOT NULL")
        .groupBy("number")
        .agg(*named_columns(is_open=IS_OPEN))
    )
    return tickets.filter("is_open").select("number")


def ticket_status(log: DataFrame) -> DataFrame:
    """Return each ticket's latest state, group, assignee and SLA status.

    Uses a single aggregation that is independent of arrival order, so it also supports streaming.
    """
    aggregates = named_columns(
        **{
            name: last_non_null(name)
            for name in ("incident_state", "assignment_group", "assigned_to")
        },
        last_updated_at="max(sys_updated_at)",
        updates="count(*)",
        is_breached=f"int(NOT {MADE_SLA})",
    )
    return with_update_order(log).groupBy("number").agg(*aggregates)


def feature_store(cases: DataFrame, features: DataFrame) -> DataFrame:
    """Join the case matrix with the process features. Both have one row per ticket."""
    return cases.join(features, "number")


def build_feature_store(log: DataFrame) -> DataFrame:
    """Build the feature store from a cleaned log. Only the five trace columns are shuffled without pre-aggregation."""
    return feature_store(case_matrix(log), process_features(log))


def sla_distribution(cases: DataFrame) -> DataFrame:
    """Return the count and share of tickets that met or breached their SLA."""
    outcomes = cases.groupBy("is_breached").agg(*named_columns(tickets="count(*)"))
    return outcomes.selectExpr(
        "is_breached",
        f"{OUTCOME_NAME} AS outcome",
        "tickets",
        "tickets / sum(tickets) OVER () AS share",
    )


def slowest_tickets(cases: DataFrame, fraction: float = 0.03) -> DataFrame:
    """Return tickets whose resolution time is strictly above the exact ``1 - fraction`` quantile.

    ``cases`` is scanned multiple times.
    """
    cutoff = exact_quantile(
        cases, "resolution_time_hrs", "number", 1 - as_fraction(fraction)
    )
    return cases.selectExpr("*", f"double({literal(cutoff)}) AS cutoff_hrs").filter(
        "resolution_time_hrs > cutoff_hrs"
    )


def monthly_sla_trend(features: DataFrame) -> DataFrame:
    """Aggregate breaches, rework, wait time and exact median resolution time by opening month and priority.

    ``features`` is the feature store and is scanned multiple times.
    """
    keys = ["open_month", "priority"]
    tickets = features.selectExpr("*", f"{month_label('opened_at')} AS open_month")
    medians = exact_quantiles(
        tickets, keys, "resolution_time_hrs", "number", Fraction(1, 2)
    )
    means = tickets.groupBy(*keys).agg(
        *named_columns(
            tickets="count(*)",
            breach_rate="avg(is_breached)",
            ping_pong_share="avg(is_ping_pong)",
            avg_handoffs="avg(total_handoffs)",
            avg_wait_hours="avg(total_wait_hours)",
        )
    )
    return means.join(
        medians.withColumnRenamed("quantile", "median_resolution_hrs"), keys, "left"
    )
