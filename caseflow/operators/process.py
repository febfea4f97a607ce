"""Process mining: directly-follows graphs, per-ticket metrics and trace variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caseflow.functions.numbers import total
from caseflow.functions.sql import flag, identifier, literal, named_columns, is_in
from caseflow.functions.times import hours_between
from caseflow.functions.trace_order import TRACE_TIME
from caseflow.operators.ordering import SEGMENT, OrderedGroups, top_k_rows
from caseflow.operators.scalars import with_global_aggregates
from caseflow.operators.traces import steps
from caseflow.schema import ACTIVE_STATE, WAITING_STATES, require_columns

TRANSITION_KEY = ("incident_state", "next_state")
TRANSITION_ORDER = ("-frequency", *TRANSITION_KEY)
TRANSITIONS_SCHEMA = "incident_state string, next_state string, frequency bigint, avg_duration_hrs double"

VARIANT_SEPARATOR = " > "

# Approximate duration percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000


def _transitions(steps_df: DataFrame) -> DataFrame:
    """Return pairs of consecutive updates that both have a state. Transitions never skip over a null state."""
    return steps_df.filter("incident_state IS NOT NULL AND next_state IS NOT NULL")


def transition_totals(steps_df: DataFrame) -> DataFrame:
    """Aggregate annotated updates into integer totals per transition, which are exactly additive across tickets."""
    return (
        _transitions(steps_df)
        .groupBy(*TRANSITION_KEY)
        .agg(
            *named_columns(
                frequency="count(*)",
                timed="count(step_seconds)",
                seconds=total("step_seconds"),
            )
        )
    )


def adjust_totals(
    totals_df: DataFrame, removed_df: DataFrame, added_df: DataFrame
) -> DataFrame:
    """Apply removals and additions to ``transition_totals``, dropping transitions that no longer occur."""
    metric_columns = [
        column for column in totals_df.columns if column not in TRANSITION_KEY
    ]
    negated_df = removed_df.select(
        *TRANSITION_KEY,
        *named_columns(**{column: f"-{column}" for column in metric_columns}),
    )
    return (
        totals_df.unionByName(negated_df)
        .unionByName(added_df)
        .groupBy(*TRANSITION_KEY)
        .agg(*named_columns(**{column: f"sum({column})" for column in metric_columns}))
        .filter("frequency > 0")
    )


def average_durations(totals_df: DataFrame) -> DataFrame:
    """Convert ``transition_totals`` into a directly-follows graph with average durations."""
    return totals_df.selectExpr(
        *TRANSITION_KEY,
        "frequency",
        "try_divide(seconds, timed * 3600) AS avg_duration_hrs",
    )


def process_bottlenecks(log_df: DataFrame) -> DataFrame:
    """Build the directly-follows graph, with each transition's frequency and average duration in hours."""
    return average_durations(transition_totals(steps(log_df)))


def top_transitions(transitions_df: DataFrame, limit: int = 25) -> DataFrame:
    """Return the most frequent transitions of a directly-follows graph, ranked."""
    return top_k_rows(transitions_df, TRANSITION_ORDER, limit, "transition_rank")


def compare_transitions(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Full outer join two directly-follows graphs. A transition missing from one side has frequency 0 there."""
    previous_df = before_df.selectExpr(
        *TRANSITION_KEY, "frequency AS earlier", "avg_duration_hrs AS previous_avg_hrs"
    )
    return previous_df.join(after_df, list(TRANSITION_KEY), "full").selectExpr(
        *TRANSITION_KEY,
        "coalesce(earlier, 0) AS previous_frequency",
        "previous_avg_hrs",
        "coalesce(frequency, 0) AS frequency",
        "avg_duration_hrs",
    )


def approx_transition_percentiles(log_df: DataFrame) -> DataFrame:
    """Estimate each transition's p50, p90 and p99 durations using mergeable sketches of bounded size."""
    percentiles_expr = (
        f"percentile_approx(step_seconds, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY})"
    )
    return (
        _transitions(steps(log_df))
        .groupBy(*TRANSITION_KEY)
        .agg(
            *named_columns(
                timed_transitions="count(step_seconds)", seconds=percentiles_expr
            )
        )
        .select(
            *TRANSITION_KEY,
            "timed_transitions",
            *named_columns(
                p50_hrs="seconds[0] / 3600",
                p90_hrs="seconds[1] / 3600",
                p99_hrs="seconds[2] / 3600",
            ),
        )
    )


def directly_follows(
    events_df: DataFrame, case: str, time: str, tie_breaks: Sequence[str], activity: str
) -> DataFrame:
    """Build the directly-follows graph of any event table, given its column names.

    Each case is ordered by time, then tie-breaks, then activity, each with nulls last. Duplicates on
    those columns are counted rather than sorted: n identical rows produce n - 1 self-transitions.
    """
    require_columns(events_df, [case, time, *tie_breaks, activity], "the event table")
    tie_aliases = [f"tie{index}" for index in range(len(tie_breaks))]
    column_mapping = dict(
        zip(
            ["case_id", "at", *tie_aliases, "activity"],
            map(identifier, [case, time, *tie_breaks, activity]),
        )
    )
    normalized_df = events_df.select(*named_columns(**column_mapping)).filter(
        "case_id IS NOT NULL"
    )
    ordered_cases = OrderedGroups(
        normalized_df, ["case_id"], ["at", *tie_aliases, "activity"]
    )
    deduplicated_df = ordered_cases.rows.groupBy(*column_mapping, SEGMENT).agg(
        *named_columns(copies="count(*)")
    )
    return (
        ordered_cases.with_neighbours(
            deduplicated_df, next_at=("at", 1), following=("activity", 1)
        )
        .selectExpr(
            "activity",
            f"""stack(2, following, 1L, {hours_between("at", "next_at")},
                         activity, copies - 1, if(at IS NULL, NULL, 0D)) AS (next_activity, times, hours)""",
        )
        .filter("times > 0 AND activity IS NOT NULL AND next_activity IS NOT NULL")
        .groupBy("activity", "next_activity")
        .agg(
            *named_columns(
                frequency="sum(times)",
                avg_duration_hrs="sum(hours) / sum(if(hours IS NULL, NULL, times))",
            )
        )
    )


def process_features(log_df: DataFrame, **states: Sequence[str]) -> DataFrame:
    """Run ``compute_ticket_metrics`` on the steps of a cleaned event log."""
    return compute_ticket_metrics(steps(log_df), **states)


def compute_ticket_metrics(
    steps_df: DataFrame,
    waiting_states: Sequence[str] = WAITING_STATES,
    active_states: Sequence[str] = (ACTIVE_STATE,),
) -> DataFrame:
    """Aggregate annotated updates per ticket: event, group, handoff and ping-pong counts, and wait and active hours."""

    def sum_hours_in(states: Sequence[str]) -> str:
        return (
            total(f"if({is_in('incident_state', states)}, step_seconds, 0)") + " / 3600"
        )

    metrics = named_columns(
        total_events="count(incident_state)",
        unique_groups="count(DISTINCT assignment_group)",
        total_handoffs="sum(is_handoff)",
        ping_pong_count="sum(is_ping_pong_step)",
        total_wait_hours=sum_hours_in(waiting_states),
        total_active_hours=sum_hours_in(active_states),
        is_ping_pong=flag("sum(is_ping_pong_step) > 0"),
    )
    return steps_df.filter("number IS NOT NULL").groupBy("number").agg(*metrics)


def process_summary(features_df: DataFrame) -> DataFrame:
    """Aggregate ``process_features`` into a single row of rework and wait time metrics across all tickets."""
    return features_df.agg(
        *named_columns(
            tickets="count(*)",
            total_events=total("total_events"),
            total_handoffs=total("total_handoffs"),
            ping_pong_tickets=total("is_ping_pong"),
            ping_pong_share="avg(is_ping_pong)",
            avg_wait_hours="avg(total_wait_hours)",
            avg_active_hours="avg(total_active_hours)",
        )
    )


def ticket_variants(log_df: DataFrame) -> DataFrame:
    """Return the ``variant`` of each ticket that has a state: its state sequence without consecutive duplicates.

    States are deduplicated and concatenated within each segment. For a large ticket, only the
    per-segment strings are shuffled to a single task for the final concatenation.
    """
    separator = literal(VARIANT_SEPARATOR)
    sorted_steps_expr = (
        f"sort_array(collect_list(struct({TRACE_TIME}, line_no, incident_state)))"
    )
    return (
        steps(log_df.filter("incident_state IS NOT NULL"))
        .filter("NOT incident_state <=> next_state")
        .groupBy("number", SEGMENT)
        .agg(
            *named_columns(
                piece=f"array_join({sorted_steps_expr}.incident_state, {separator})"
            )
        )
        .groupBy("number")
        .agg(
            *named_columns(
                variant=f"array_join(sort_array(collect_list(struct({SEGMENT}, piece))).piece, {separator})"
            )
        )
    )


def trace_variants(log_df: DataFrame, cases_df: DataFrame) -> DataFrame:
    """Return each distinct trace variant with its outcome metrics, ranked by ticket count."""
    outcome_exprs = {
        "breach_rate": "avg(is_breached)",
        "avg_resolution_hrs": "avg(resolution_time_hrs)",
    }
    variants_df = (
        cases_df.join(ticket_variants(log_df), "number", "left")
        .fillna("", "variant")
        .groupBy(*named_columns(digest="unhex(sha2(variant, 256))"))
        .agg(
            *named_columns(
                variant="any_value(variant)", tickets="count(*)", **outcome_exprs
            )
        )
    )
    ranking = OrderedGroups.computed_once(variants_df, [], ["-tickets", "variant"])
    return with_global_aggregates(
        ranking.numbered("variant_rank"), ranking.rows, all_tickets="sum(tickets)"
    ).selectExpr(
        "variant",
        "variant_rank",
        "tickets",
        "tickets / all_tickets AS share",
        "breach_rate",
        "avg_resolution_hrs",
    )
