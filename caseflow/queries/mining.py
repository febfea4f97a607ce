"""Process mining queries for state transitions, group handoffs and wait times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import process, teams, traces, waiting
from caseflow.operators.cases import case_matrix
from caseflow.plans import dashboard
from caseflow.queries import data
from caseflow.storage.scratch import keeps_only_result
from caseflow.storage.workspace import Workspace


def trace_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each update with its successor, duration, and wait, handoff and ping-pong flags."""
    return traces.trace_steps(data.log(spark, data_dir))


def process_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the directly-follows graph of states, with each transition's frequency and mean duration in hours."""
    return Workspace.temporary(spark).transitions.replace(
        process.process_bottlenecks(data.log(spark, data_dir))
    )


def top_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most frequent stored transitions for the dashboard's bottleneck view."""
    workspace = Workspace.temporary(spark)
    workspace.transitions.replace(
        process.process_bottlenecks(data.log(spark, data_dir))
    )
    return dashboard.top_transitions(workspace)


def approx_transition_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail duration percentiles per transition, which the mean does not capture."""
    return process.approx_transition_percentiles(data.log(spark, data_dir))


def event_table_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directly-follows graph of the ``events`` table, using ``user_id`` as the case ID."""
    events = data.table(spark, data_dir, "events")
    return process.directly_follows(
        events,
        case="user_id",
        time="ts",
        tie_breaks=["event_id"],
        activity="event_type",
    )


def process_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute handoffs, ping-pong rework, wait hours and active hours per ticket."""
    return process.process_features(data.log(spark, data_dir))


def process_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of rework and wait time across all tickets."""
    return process.process_summary(process_features(spark, data_dir))


@keeps_only_result
def trace_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trace variant (distinct state sequence) with its frequency and outcome."""
    log = data.log(spark, data_dir)
    return process.trace_variants(log, case_matrix(log))


def group_handoff_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph of handoffs between support groups, with frequencies and ticket outcomes."""
    log = data.log(spark, data_dir)
    return teams.group_handoff_graph(log, case_matrix(log))


def ping_pong_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of groups that reassign tickets back and forth, with the hours lost."""
    log = data.log(spark, data_dir)
    return teams.ping_pong_pairs(log, case_matrix(log))


def group_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time per group in each holding state and in active work."""
    return teams.group_dwell_times(data.log(spark, data_dir))


def bypass_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triage hops and hours that direct dispatch would have saved, per resolving group."""
    log = data.log(spark, data_dir)
    return teams.bypass_savings(log, case_matrix(log))


@keeps_only_result
def stalled_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unresolved tickets that have been in a holding state for more than 24 hours."""
    return waiting.stalled_tickets(data.log(spark, data_dir))


def waiting_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickets in each holding state as of midnight each day."""
    return waiting.waiting_backlog(data.log(spark, data_dir))
