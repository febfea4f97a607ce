"""Feature store and profiling queries: SLA outcomes, outliers and workload clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import anomaly, cases, clusters, scaling
from caseflow.operators.scaling import MEASURES
from caseflow.plans import phases
from caseflow.queries import data
from caseflow.storage.scratch import keeps_only_result, scratch_scope
from caseflow.storage.workspace import Workspace


@scratch_scope()
def feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each ticket's intake attributes, outcome and process measures to the feature store."""
    return Workspace.temporary(spark).feature_store.replace(
        cases.build_feature_store(data.log(spark, data_dir))
    )


@scratch_scope()
def profile_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run phase 3 and return the full feature store with each ticket's outlier flag and workload cluster."""
    return phases.profile_store(
        feature_store(spark, data_dir), Workspace.temporary(spark)
    )


def sla_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of met and breached SLAs, which is the base rate for rules and models."""
    return cases.sla_distribution(cases.case_matrix(data.log(spark, data_dir)))


@keeps_only_result
def monthly_sla_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate breaches, rework, wait time and median resolution time by opening month and priority."""
    measures = (
        "is_breached",
        "is_ping_pong",
        "total_handoffs",
        "total_wait_hours",
        "resolution_time_hrs",
    )
    return cases.monthly_sla_trend(
        data.features(spark, data_dir, "opened_at", "priority", *measures)
    )


@keeps_only_result
def slowest_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3% of tickets by resolution time, using an exact quantile threshold."""
    columns = (
        "category",
        "priority",
        "final_resolving_group",
        "is_breached",
        "resolution_time_hrs",
    )
    return cases.slowest_tickets(data.cases(spark, data_dir, *columns))


@keeps_only_result
def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-scores of each ticket's five process measures."""
    features_df = data.features(spark, data_dir, *MEASURES)
    return features_df.select("number", *scaling.z_score_columns(features_df))


@keeps_only_result
def approx_outlier_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each process measure's outlier threshold for the most extreme 3% of tickets."""
    return scaling.approx_outlier_thresholds(data.features(spark, data_dir, *MEASURES))


@keeps_only_result
def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticket's anomaly score and flag the most anomalous 3%."""
    flagged_df = anomaly.with_anomaly_flags(data.features(spark, data_dir, *MEASURES))
    return flagged_df.select("number", "anomaly_score", "is_pathological")


@keeps_only_result
def outlier_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare breach rate and resolution time between outliers and normal tickets."""
    return anomaly.outlier_contrast(
        anomaly.with_anomaly_flags(
            data.features(spark, data_dir, "is_breached", *MEASURES)
        )
    )


@keeps_only_result
def outlier_postmortem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each outlier ticket's largest bottleneck as a starting point for a post-mortem."""
    flagged_df = anomaly.with_anomaly_flags(
        data.features(spark, data_dir, "is_breached", *MEASURES)
    )
    return anomaly.outlier_postmortem(flagged_df, data.log(spark, data_dir))


def _assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = data.features(spark, data_dir, *clusters.CLUSTER_MEASURES)
    return clusters.WorkloadClusters.fit(features_df).assign(features_df)


@keeps_only_result
def workload_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ticket to one of three workload clusters by resolution time, handoffs and wait time."""
    return _assign_clusters(spark, data_dir).select(
        "number", *clusters.SCALED_COLUMNS, "workload_cluster", "squared_distance"
    )


@keeps_only_result
def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workload cluster's size and its average resolution time, handoffs and wait time."""
    return clusters.cluster_profile(_assign_clusters(spark, data_dir))
