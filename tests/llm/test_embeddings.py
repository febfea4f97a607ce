"""Tests for near-duplicate vector detection against a brute-force all-pairs reference."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from caseflow.llm.embeddings import ForestConfig, near_duplicate_vectors
from caseflow.threads import run_concurrently
from tests.compare import assert_same_rows
from tests.llm.corpus import reference_components, with_conflicting_columns
from tests.made_up import make_df

SMALL_LEAVES = ForestConfig(leaf_rows=32)


def table(spark, rows: list[tuple], element_type: str = "float"):
    return with_conflicting_columns(
        make_df(spark, f"vec_id long, embedding array<{element_type}>", rows)
    )


def make_vectors_at_cosine(vectors: np.ndarray, cosine: float) -> np.ndarray:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = np.random.default_rng(1).normal(size=vectors.shape)
    orthogonal -= normalized * (orthogonal * normalized).sum(axis=1, keepdims=True)
    return cosine * normalized + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def test_finds_nearly_all_pairs_just_above_threshold_and_none_below(spark):
    base_vectors = np.random.default_rng(0).normal(size=(1_500, 48))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(base_vectors[:1_000], 0.9001),
            make_vectors_at_cosine(base_vectors[1_000:], 0.8999),
        ]
    )
    result = near_duplicate_vectors(
        table(spark, list(enumerate(vectors.tolist()))), SMALL_LEAVES
    ).toPandas()
    linked = result[result.n_links > 0]
    assert len(result) == 3_000 and len(linked) >= 0.98 * 2_000
    assert (linked.n_links == 1).all() and (
        linked.component_id == linked.vec_id % 1_500
    ).all()
    assert linked.component_id.max() < 1_000


def test_counts_links_once_with_skewed_cluster(spark, strained_spark):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=32) + 0.05 * rng.normal(size=(150, 32))
    angles = np.linspace(0, 2, 12)[:, None]
    arc = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = rng.permutation(
        np.vstack(
            [cluster, cluster[:1].repeat(40, axis=0), arc, rng.normal(size=(300, 32))]
        )
    )
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= 0.9
    component_ids = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(degree) - 1, component_ids[n], n == component_ids[n])
        for n, degree in enumerate(adjacency.sum(axis=1))
    ]

    rows = list(enumerate(vectors.tolist()))
    high_recall_config = replace(SMALL_LEAVES, recall=0.9999)
    for result_df in run_concurrently(
        spark,
        lambda: near_duplicate_vectors(table(spark, rows), high_recall_config),
        lambda: near_duplicate_vectors(
            table(strained_spark, rows), replace(high_recall_config, tile_rows=25)
        ),
    ):
        assert_same_rows(result_df, expected)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    assert_same_rows(
        near_duplicate_vectors(
            table(spark, [*enumerate(invalid_vectors), *rows], "double")
        ),
        [
            *[(n, 0, n, True) for n in [*range(12), 22, None]],
            (20, 2, 20, True),
            *[(21, 2, 20, False)] * 2,
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(table(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("vectors", "most_trees"), [(10, 1), (10**6, 16), (10**10, 80)]
)
def test_tree_count_grows_slowly_with_input_size(vectors, most_trees):
    assert 1 <= ForestConfig().shape(vectors)[1] <= most_trees
