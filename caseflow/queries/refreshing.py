"""Refresh queries: an initial load from the log, followed by incremental updates from the feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators.process import compare_transitions
from caseflow.plans import refresh
from caseflow.queries import data
from caseflow.storage.scratch import scratch_scope
from caseflow.storage.workspace import Workspace


def _run_initial_and_incremental(
    refresh_job: Callable[[Workspace], None], data_dir: str, workspace: Workspace
) -> None:
    """Run a refresh job to build version 1 of its table from the log, then merge the feed and rerun the job."""
    refresh.register_external_log(data.path(data_dir, "incident_log"), workspace)
    refresh_job(workspace)
    refresh.merge_delivery(
        data.table(workspace.spark, data_dir, "incident_feed"), workspace
    )
    refresh_job(workspace)


@scratch_scope()
def merge_log_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log and upsert the feed's new, late-arriving and corrected records in two batches."""
    workspace = Workspace.temporary(spark)
    refresh.store_log(data.table(spark, data_dir, "incident_log"), workspace)
    for batch_df in refresh.split_feed_batches(
        data.table(spark, data_dir, "incident_feed"), count=2
    ):
        refresh.merge_delivery(batch_df, workspace)
    return refresh.read_merged_log(workspace)


@scratch_scope()
def refresh_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the feature store from the feed, recomputing only affected tickets; ``is_new`` flags inserts."""
    workspace = Workspace.temporary(spark)
    _run_initial_and_incremental(refresh.refresh_feature_store, data_dir, workspace)
    features_df = workspace.feature_store.read()
    initial_keys_df = workspace.feature_store.read(1).selectExpr(
        "number", "true AS known"
    )
    # Force a sort-merge join: ticket numbers compress so well that Spark would otherwise broadcast millions of them.
    return features_df.join(initial_keys_df.hint("merge"), "number", "left").selectExpr(
        *features_df.columns, "known IS NULL AS is_new"
    )


@scratch_scope()
def refresh_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored transitions from the feed and compare each one before and after."""
    workspace = Workspace.temporary(spark)
    _run_initial_and_incremental(refresh.refresh_transitions, data_dir, workspace)
    return compare_transitions(
        workspace.transitions.read(1), workspace.transitions.read()
    )


@scratch_scope()
def refresh_open_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the queue of unresolved tickets from the feed, using saved models and rules."""
    workspace = data.scoring_workspace(spark, data_dir)
    _run_initial_and_incremental(refresh.refresh_open_queue, data_dir, workspace)
    return workspace.open_queue.read()
