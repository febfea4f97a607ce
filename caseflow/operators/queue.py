"""The dispatcher queue and its dashboard views and metrics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from caseflow.functions.numbers import format_fixed
from caseflow.functions.sql import array_of, evaluated_once, literal, named_columns
from caseflow.functions.text import fill_template
from caseflow.operators.decisions import TIERS, DecisionPolicy, RuleIndex, queue_entries
from caseflow.operators.joins import LookupTable
from caseflow.operators.ordering import SEGMENT, OrderedGroups, top_k_rows
from caseflow.operators.scalars import with_global_aggregates
from caseflow.storage.scratch import materialize

QUEUE_SCHEMA = (
    "ticket_id string, category string, priority string, predicted_breach_risk double, recommended_group string, "
    "breach_risk string, risk_tier string, recommended_action string, explainable_reason string, queue_position bigint"
)

# Aggregate expressions that count queued tickets per risk tier.
TIER_COUNTS = {
    f"{name}_risk_count": f"count_if(risk_tier = {literal(tier)})"
    for name, tier in zip(("high", "med", "low"), TIERS)
}

# Queue sample for managers: tickets per tier, and maximum lengths of the action and reason text.
SAMPLE_SIZES = (4, 3, 3)
ACTION_WIDTH, REASON_WIDTH = 36, 50

DEFAULT_PAGE_SIZE = 50
_DISPLAY_COLUMNS = (
    "ticket_id",
    "category",
    "priority",
    "breach_risk",
    "risk_tier",
    "recommended_action",
    "explainable_reason",
)
_SEARCH_COLUMNS = ("ticket_id", "category", "recommended_action")

_SEVERITY = f"array_position({array_of(TIERS)}, risk_tier)"


def dispatcher_queue(
    scored: DataFrame, rules: RuleIndex, policy: DecisionPolicy = DecisionPolicy()
) -> DataFrame:
    """Build the queue from scored tickets, assigning positions by tier and then by ticket id."""
    sort_keys = [_SEVERITY if policy.order_by_severity else "risk_tier", "ticket_id"]
    return OrderedGroups.computed_once(
        queue_entries(scored, rules, policy), [], sort_keys
    ).numbered("queue_position")


def queue_sample(queue: DataFrame) -> DataFrame:
    """Return the first few tickets of each tier, most severe first, with text truncated to fit one line."""
    tier_samples = [
        top_tickets_in_tier(queue, tier, size)
        for tier, size in zip(TIERS, SAMPLE_SIZES)
    ]
    sort_keys = [_SEVERITY, "queue_position"]
    return top_k_rows(
        reduce(DataFrame.union, tier_samples),
        sort_keys,
        sum(SAMPLE_SIZES),
        "sample_position",
    ).selectExpr(
        "sample_position",
        "ticket_id",
        "breach_risk",
        "risk_tier",
        f"left(recommended_action, {ACTION_WIDTH}) AS action_text",
        f"left(explainable_reason, {REASON_WIDTH}) AS reason_text",
    )


def top_tickets_in_tier(queue: DataFrame, tier: str, count: int) -> DataFrame:
    """Return the first ``count`` tickets of a tier, in queue order."""
    return (
        queue.filter(f"risk_tier = {literal(tier)}")
        .orderBy("queue_position")
        .limit(count)
    )


def _match_tickets_to_views(
    tickets: DataFrame, views: DataFrame, *join_keys: str
) -> DataFrame:
    """Join tickets to views on risk tier and any extra ``join_keys``, then apply each view's search filter."""
    views_by_tier = LookupTable(
        views.selectExpr("* EXCEPT (tiers)", "explode(tiers) AS risk_tier"),
        ["risk_tier", *join_keys],
    )
    lowercase_expr = evaluated_once(
        **{f"_{name}": f"lower({name})" for name in _SEARCH_COLUMNS}
    )
    matches_search = " OR ".join(
        f"contains(_{name}, search)" for name in _SEARCH_COLUMNS
    )
    return views_by_tier.attach(
        tickets.selectExpr("*", lowercase_expr), "inner"
    ).filter(matches_search)


def _match_counts(tickets: DataFrame, views: DataFrame) -> DataFrame:
    """Count each view's matches per queue segment (``held``), in preceding segments (``skipped``) and in total."""
    view_window = (
        f"OVER (PARTITION BY view_id ORDER BY if(all_tiers, -{SEGMENT}, {SEGMENT}))"
    )
    return (
        _match_tickets_to_views(
            tickets, views.selectExpr("tiers", "tiers AS shown", "search").distinct()
        )
        .groupBy(*named_columns(tiers="shown"), "search", SEGMENT)
        .agg(*named_columns(held="count(*)"))
        .join(views, ["tiers", "search"], "right")
        .selectExpr(
            "*",
            f"sum(held) {view_window} - held AS skipped",
            "coalesce(sum(held) OVER (PARTITION BY view_id), 0) AS total_matches",
        )
    )


def queue_pages(queue: DataFrame, views: DataFrame) -> DataFrame:
    """Return the requested queue page and total match count for each view.

    Single-tier views use queue order; all-tier views sort by ticket id descending. An empty page
    yields one row with ``match_position`` 0. Matches are first counted per ticket id range, and only
    the ranges that overlap a page are sorted, so a deep page costs no more than the first.
    """
    views = views.select(
        "view_id",
        *named_columns(
            all_tiers="coalesce(upper(tier), '') IN ('', 'ALL')",
            tiers=f"if(all_tiers, {array_of(TIERS)}, array(upper(tier)))",
            search="coalesce(lower(search_text), '')",
            page_start="bigint(coalesce(page_offset, 0))",
            page_end=f"page_start + coalesce(page_limit, {DEFAULT_PAGE_SIZE})",
        ),
    )
    tickets = OrderedGroups(queue.select(*_DISPLAY_COLUMNS), [], ["ticket_id"]).rows
    match_counts = materialize(_match_counts(tickets, views), "match-counts")

    row_number = (
        f"row_number() OVER (PARTITION BY view_id, {SEGMENT} ORDER BY ticket_id)"
    )
    page_metadata = ["total_matches", "page_end < total_matches AS has_more"]
    non_empty_pages = (
        _match_tickets_to_views(
            tickets,
            match_counts.filter("skipped < page_end AND skipped + held > page_start"),
            SEGMENT,
        )
        .selectExpr(
            "*",
            f"skipped + if(all_tiers, held + 1 - {row_number}, {row_number}) AS match_position",
        )
        .filter("match_position > page_start AND match_position <= page_end")
        .selectExpr("view_id", "match_position", *page_metadata, *_DISPLAY_COLUMNS)
    )
    empty_pages = (
        match_counts.filter("greatest(page_start, 0) >= least(page_end, total_matches)")
        .selectExpr("view_id", "0L AS match_position", *page_metadata)
        .distinct()
    )
    return non_empty_pages.unionByName(empty_pages, allowMissingColumns=True)


def tier_outcomes(
    scored: DataFrame, policy: DecisionPolicy = DecisionPolicy()
) -> DataFrame:
    """Summarize actual outcomes per risk tier. ``scored`` holds feature store rows with a predicted risk."""
    return scored.groupBy(*named_columns(risk_tier=policy.text_by_tier(TIERS))).agg(
        *named_columns(
            tickets="count(*)",
            breached="sum(is_breached)",
            breach_rate="avg(is_breached)",
            avg_predicted_risk="avg(predicted_breach_risk)",
            share_of_breaches="try_divide(sum(is_breached), sum(sum(is_breached)) OVER ())",
            avg_handoffs="avg(total_handoffs)",
            avg_wait_hours="avg(total_wait_hours)",
            avg_resolution_hrs="avg(resolution_time_hrs)",
        )
    )


def dashboard_kpis(
    queue: DataFrame, rules: DataFrame, transitions: DataFrame, evaluation: DataFrame
) -> DataFrame:
    """Return a single row of dashboard KPIs. Metrics from an empty input are 0 or null."""
    hours = format_fixed("avg_duration_hrs", 1)
    label = fill_template(
        "<state> -> <next> (<hours> hrs)",
        state="incident_state",
        next="next_state",
        hours=hours,
    )
    slowest_transition = (
        f"min_by({label}, struct(-avg_duration_hrs, incident_state, next_state))"
    )
    kpis = queue.agg(*named_columns(total_queued="count(*)", **TIER_COUNTS))
    kpis = with_global_aggregates(
        kpis,
        evaluation,
        model_auc="max(roc_auc)",
        routing_accuracy="max(routing_accuracy)",
    )
    kpis = with_global_aggregates(kpis, rules, rules_count="count(*)")
    return with_global_aggregates(
        kpis,
        transitions.filter("avg_duration_hrs IS NOT NULL"),
        top_bottleneck=slowest_transition,
    )
