"""Tests for isolation forest and k-means: invariants and quality against brute-force references."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from caseflow.operators import kernels
from caseflow.operators.anomaly import with_anomaly_flags
from caseflow.operators.clusters import SCALED_COLUMNS, WorkloadClusters
from caseflow.operators.scaling import MEASURES
from caseflow.queries import profiling
from tests.compare import assert_same_rows, run_plain_sql
from tests.made_up import make_df


def make_feature_store(spark, feature_rows: list[tuple]):
    """Build a feature store from one (resolution hours, handoffs, waiting hours) tuple per ticket."""
    schema = "number string, resolution_time_hrs double, total_handoffs bigint, total_wait_hours double"
    tickets_df = make_df(
        spark, schema, [(f"T{i}", *row) for i, row in enumerate(feature_rows)]
    )
    return tickets_df.selectExpr("*", "3L AS total_events", "0L AS ping_pong_count")


def assign_clusters(tickets_df) -> pd.DataFrame:
    return WorkloadClusters.fit(tickets_df).assign(tickets_df).toPandas()


def cost(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


@pytest.fixture(scope="module")
def scores(profiled):
    return profiled["anomaly_scores"].toPandas().set_index("number")


@pytest.fixture(scope="module")
def clusters(profiled):
    return profiled["workload_clusters"].toPandas().set_index("number")


@pytest.fixture(scope="module")
def features(data_dir):
    return run_plain_sql("feature_store", data_dir).df().set_index("number")


def test_vectorized_path_lengths_match_recursive_traversal():
    rng = np.random.default_rng(1)
    sample = rng.poisson(1.5, (200, 3)).astype(float)
    points = rng.normal(2, 3, (300, 3))
    columns, thresholds, lengths = kernels.grow_tree(sample, rng)

    def traverse(point, node_sample, node=1, depth=0):
        if depth == 8 or len(np.unique(node_sample, axis=0)) == 1:
            return depth + kernels.expected_depth(len(node_sample))
        values = node_sample[:, columns[node]]
        is_right = point[columns[node]] > thresholds[node]
        assert values.min() <= thresholds[node] < values.max()
        return traverse(
            point,
            node_sample[(values > thresholds[node]) == is_right],
            2 * node + is_right,
            depth + 1,
        )

    expected = [traverse(point, sample) for point in points]
    assert (
        kernels.path_lengths(points, columns, thresholds, lengths).tolist() == expected
    )


def test_anomaly_flags_cover_top_three_percent_and_most_extreme_tickets(
    scores, data_dir
):
    assert scores.anomaly_score.between(0, 1, "right").all()
    assert (
        scores.is_pathological
        == (scores.anomaly_score > scores.anomaly_score.quantile(0.97))
    ).all()
    assert (
        0.025 * len(scores)
        <= scores.is_pathological.sum()
        <= math.ceil(0.03 * len(scores))
    )
    squared_norms = (
        run_plain_sql("standardized_features", data_dir).df().set_index("number") ** 2
    ).sum(axis=1)
    assert sorted(squared_norms.index) == sorted(scores.index)
    assert (
        scores.is_pathological[
            squared_norms.nlargest(len(squared_norms) // 100).index
        ].mean()
        >= 0.8
    )


def test_identical_features_get_identical_scores(scores, features):
    assert (
        features[list(MEASURES)]
        .fillna(0)
        .join(scores)
        .groupby(list(MEASURES))
        .anomaly_score.nunique()
        .max()
        == 1
    )


def test_scores_depend_on_seed_but_not_partitioning(spark):
    tickets_df = make_feature_store(
        spark,
        [(i % 37 * 1.5, i % 4, i % 11 * 1.0) for i in range(900)]
        + [(9_000.0, 150, None)],
    )
    scored_df = with_anomaly_flags(tickets_df)
    assert_same_rows(scored_df, with_anomaly_flags(tickets_df.repartition(5)))
    assert scored_df.orderBy("anomaly_score").tail(1)[0].number == "T900"
    assert not scored_df.exceptAll(with_anomaly_flags(tickets_df, seed=1)).isEmpty()


@pytest.mark.parametrize("count", [0, 1, 2, 300])
def test_identical_tickets_are_never_flagged(spark, count):
    scored_df = with_anomaly_flags(make_feature_store(spark, [(1.0, 1, 1.0)] * count))
    assert_same_rows(
        scored_df.select("anomaly_score", "is_pathological"), [(0.5, 0)] * count
    )


def test_outlier_contrast_compares_outliers_with_inliers(scores, features, profiled):
    expected = [
        (
            flag,
            len(group),
            group.is_breached.sum(),
            group.resolution_time_hrs.count(),
            group.is_breached.mean(),
            group.resolution_time_hrs.mean(),
        )
        for flag, group in features.groupby(scores.is_pathological)
    ]
    assert_same_rows(profiled["outlier_contrast"], expected)
    assert expected[1][4] > expected[0][4] and expected[1][5] > expected[0][5]


def test_postmortem_reports_earliest_longest_step_per_outlier(strained_spark, odd_dir):
    report_df = profiling.outlier_postmortem(strained_spark, odd_dir)
    flagged_df = profiling.anomaly_scores(strained_spark, odd_dir).where(
        "is_pathological = 1"
    )
    assert_same_rows(
        report_df.select("number", "anomaly_score"),
        flagged_df.select("number", "anomaly_score"),
    )
    steps_by_duration = (
        run_plain_sql("trace_steps", odd_dir)
        .filter("step_duration_hrs IS NOT NULL")
        .order("step_duration_hrs, step DESC")
        .select(
            "number, step_duration_hrs, sys_updated_at, incident_state, assignment_group"
        )
    )
    longest_steps = {step[0]: step[1:] for step in steps_by_duration.fetchall()}
    outliers = report_df.collect()
    assert outliers
    assert [row[-4:] for row in outliers] == [
        longest_steps.get(row.number, (None,) * 4) for row in outliers
    ]


def test_kmeans_converges_with_cost_near_best_random_restart(clusters, data_dir):
    points = clusters[list(SCALED_COLUMNS)].to_numpy()
    labels = clusters.workload_cluster.to_numpy()
    standardized_pdf = (
        run_plain_sql("standardized_features", data_dir).df().set_index("number")
    )
    assert np.allclose(
        points, standardized_pdf.loc[clusters.index, list(SCALED_COLUMNS)]
    )

    def centroid_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert set(labels) == {0, 1, 2}
    assert np.allclose(
        clusters.squared_distance,
        centroid_distances(labels)[np.arange(len(labels)), labels],
        rtol=1e-9,
        atol=1e-12,
    )
    assert (centroid_distances(labels).argmin(axis=1) == labels).mean() >= 0.999

    rng = np.random.default_rng(0)
    weights = (points**2).sum(axis=1)
    costs = []
    for _ in range(40):
        seeds = np.vstack(
            [
                np.zeros(3),
                points[
                    rng.choice(len(points), 2, replace=False, p=weights / weights.sum())
                ],
            ]
        )
        reference_labels = ((points[:, None] - seeds) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(40):
            reference_labels = centroid_distances(reference_labels).argmin(axis=1)
        costs.append(cost(points, reference_labels))
    assert clusters.squared_distance.sum() <= 1.05 * min(costs)


def test_clustering_is_optimal_on_small_input(spark):
    fast_tickets = [(1.0, 0, 0.0), (None, 1, 2.0), (5.0, 0, 0.5)]
    slow_tickets = [(90.0, 2, 70.0), (99.0, 3, 60.0)]
    clustered_pdf = assign_clusters(
        make_feature_store(spark, fast_tickets + slow_tickets + [(4.0, 40, 0.0)] * 2)
    )
    points = clustered_pdf[list(SCALED_COLUMNS)].to_numpy()
    min_cost = min(
        cost(points, np.array(labels))
        for labels in itertools.product(range(3), repeat=len(points))
    )
    assert clustered_pdf.squared_distance.sum() == pytest.approx(min_cost)


@pytest.mark.parametrize(
    ("hours", "count"),
    [
        ([], 0),
        ([0.1] * 7, 1),
        ([0.1, 0.1, 0.1, 0.7], 2),
        ([1.0, 1.0, 1.001, 90_000.0], 3),
    ],
)
def test_cluster_count_is_three_unless_fewer_distinct_points(spark, hours, count):
    clustered_pdf = assign_clusters(
        make_feature_store(spark, [(value, 0, 0.0) for value in hours])
    )
    assert set(clustered_pdf.workload_cluster) == set(range(count))
    assert clustered_pdf.squared_distance.sum() == pytest.approx(0)


def test_cluster_profile_uses_unscaled_features(clusters, features, profiled):
    expected = [
        (
            cluster,
            len(group),
            group.resolution_time_hrs.count(),
            group.resolution_time_hrs.mean(),
            group.total_handoffs.mean(),
            group.total_wait_hours.mean(),
        )
        for cluster, group in features.groupby(clusters.workload_cluster)
    ]
    assert_same_rows(profiled["cluster_profile"], expected)


def test_profiles_contain_all_tickets_and_audit_contains_only_outliers(
    data_dir, scores, clusters, finished_run, profiled
):
    flags = scores.is_pathological.to_dict()
    labels = clusters.workload_cluster.to_dict()
    expected = [
        (*row, flags[row[0]], labels[row[0]])
        for row in run_plain_sql("feature_store", data_dir).fetchall()
    ]
    assert_same_rows(profiled["profile_cases"], expected)
    assert_same_rows(finished_run.case_profiles.read(), expected)
    assert_same_rows(
        finished_run.outlier_audit.read(), [row[:-1] for row in expected if row[-2]]
    )
