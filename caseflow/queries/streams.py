"""Queries that run each streaming job until all available input files have been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators.cases import case_matrix
from caseflow.queries import data
from caseflow.schema import FEED_SCHEMA, LOG_SCHEMA, NEW_TICKETS_SCHEMA, REQUESTS_SCHEMA
from caseflow.sources.inputs import stream_parquet
from caseflow.storage.scratch import scratch_scope
from caseflow.storage.workspace import Workspace
from caseflow.streaming import intake, tickets


def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(spark, data.path(data_dir, "incident_log"), LOG_SCHEMA)


@scratch_scope()
def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of intake requests, appending exactly one decision card per valid request."""
    requests_df = stream_parquet(
        spark, data.path(data_dir, "intake_requests"), REQUESTS_SCHEMA
    )
    workspace = data.scoring_workspace(spark, data_dir)
    intake.score_requests(requests_df, workspace).awaitTermination()
    return workspace.request_cards.read()


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the live feed and ingest it into a typed table with exactly-once semantics."""
    workspace = Workspace.temporary(spark)
    intake.ingest_feed(
        stream_parquet(spark, data.path(data_dir, "incident_feed"), FEED_SCHEMA),
        workspace,
    ).awaitTermination()
    return workspace.clean_feed.read()


@scratch_scope()
def stream_intake_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming tickets per hour and category, with expected breaches based on historical rates."""
    new_tickets_df = stream_parquet(
        spark, data.path(data_dir, "new_tickets"), NEW_TICKETS_SCHEMA
    )
    workspace = Workspace.temporary(spark)
    workspace.cases.replace(
        case_matrix(data.log(spark, data_dir)).select("category", "is_breached")
    )
    intake.count_intake(new_tickets_df, workspace).awaitTermination()
    return workspace.intake_volume.read()


def stream_ticket_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each ticket's current state, group, assignee and SLA status from the update stream."""
    workspace = Workspace.temporary(spark)
    tickets.track_status(_log_stream(spark, data_dir), workspace).awaitTermination()
    return workspace.ticket_status.read()


def stream_process_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticket's handoff, ping-pong and dwell measures from a stream of possibly out-of-order updates."""
    workspace = Workspace.temporary(spark)
    tickets.track_features(_log_stream(spark, data_dir), workspace).awaitTermination()
    return workspace.live_features.read()


def stream_inactivity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time an open ticket goes more than 24 hours without an update."""
    workspace = Workspace.temporary(spark)
    tickets.raise_alerts(_log_stream(spark, data_dir), workspace).awaitTermination()
    return workspace.alerts.read()
