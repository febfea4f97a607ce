"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from caseflow.llm import components, queries
from caseflow.llm.count_tree import CountTree, count_vectors
from caseflow.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from caseflow.llm.plain_sql import NEAR_DUPLICATE_GROUPS
from caseflow.llm.shingle_index import shingle_sets
from caseflow.threads import run_concurrently
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    apply_random_edits,
    reference_components,
    prose,
    shingles,
    with_conflicting_columns,
)
from tests.made_up import make_df


def _make_edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    passage = prose("passage", 90)
    chain_words = prose("chain", 400).split()
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE\x0b",
        "one two",
        "É a",
        "é a",
        "a b",
        "a b",
        "la " * 9,
        "la " * 5,
    ]
    # The pair with 12 and 16 shingles is exactly at the threshold; the pair with 12 and 17 is just below it.
    texts += [
        prose(seed, num_words)
        for seed, num_words in [("tie", 16), ("tie", 20), ("miss", 16), ("miss", 21)]
    ]
    texts += [prose("long", 60_000), apply_random_edits(prose("long", 60_000), 900, 0)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        apply_random_edits(prose(cluster_seed, 120), rng.randint(0, 7), n)
        for cluster_seed in "ab"
        for n in range(70)
    ]
    texts += [f"{passage} {prose(n, rng.randint(3, 60))}" for n in range(60)]
    texts += [prose("copied", 50)] * 130
    rng.shuffle(texts)
    return texts


TEXTS = _make_edge_case_texts()
SHINGLE_SETS = list(map(shingles, TEXTS))


def expected_similar_pairs(threshold: float) -> list[tuple[int, int, float]]:
    overlaps = (
        (a, b, len(SHINGLE_SETS[a] & SHINGLE_SETS[b]))
        for a, b in combinations(range(len(SHINGLE_SETS)), 2)
    )
    similarities = (
        (a, b, overlap / (len(SHINGLE_SETS[a]) + len(SHINGLE_SETS[b]) - overlap))
        for a, b, overlap in overlaps
        if overlap
    )
    return [pair for pair in similarities if pair[2] >= threshold]


@pytest.fixture(scope="module")
def joined(spark, strained_spark, data_dir):
    """Run the joins concurrently, since each consists of many small Spark jobs."""
    duplicate_rows = [
        (7, "a b"),
        (7, "a b"),
        (9, "A  b"),
        (9, "A  b"),
        (-(2**63), "c"),
        (2**63 - 1, "c"),
        (None, "c"),
        (1, None),
        (2, None),
    ]
    jobs = {
        "plain": lambda: near_duplicate_groups(documents(spark, TEXTS)),
        "tiny tiles": lambda: near_duplicate_groups(
            documents(strained_spark, TEXTS), SimilarityConfig(tile_shingles=1_500)
        ),
        "pairs": lambda: similar_pairs(
            documents(spark, TEXTS),
            SimilarityConfig(threshold=0.6, tile_shingles=5_000),
        ),
        "empty": lambda: near_duplicate_groups(documents(spark, [])),
        "repeated": lambda: drop_near_duplicates(
            with_conflicting_columns(
                make_df(spark, "doc_id long, text string", duplicate_rows)
            )
        ),
        "supplied": lambda: queries.near_duplicate_documents(spark, data_dir),
    }
    return dict(zip(jobs, run_concurrently(spark, *jobs.values())))


@pytest.mark.parametrize("run", ["plain", "tiny tiles"])
def test_groups_match_brute_force(joined, run):
    component_ids = reference_components(
        range(len(SHINGLE_SETS)), [pair[:2] for pair in expected_similar_pairs(0.75)]
    )
    assert_same_rows(
        joined[run],
        [
            (n, len(shingle_set), component_ids[n])
            for n, shingle_set in enumerate(SHINGLE_SETS)
        ],
    )


def test_returns_all_similar_pairs_of_distinct_sets(joined):
    pairs_df, members_df = joined["pairs"]
    canonical_ids = [
        SHINGLE_SETS.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(SHINGLE_SETS)
    ]
    assert_same_rows(members_df, enumerate(canonical_ids))
    assert_same_rows(
        pairs_df,
        [
            (a, b, similarity)
            for a, b, similarity in expected_similar_pairs(0.6)
            if (a, b) == (canonical_ids[a], canonical_ids[b])
        ],
    )


def test_sample_data_matches_reference_sql(joined, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    assert_same_rows(
        joined["supplied"], connection.sql(NEAR_DUPLICATE_GROUPS).fetchall()
    )


def test_empty_input_returns_no_rows(joined):
    assert (
        joined["empty"].isEmpty() and joined["empty"].dtypes == joined["plain"].dtypes
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(joined):
    expected = [(7, "a b"), (-(2**63), "c"), (None, "c"), (1, None), (2, None)]
    assert_same_rows(
        joined["repeated"],
        [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in expected],
    )


def test_count_tree_prunes_most_candidates_without_false_negatives():
    texts = [
        apply_random_edits(prose(n % 30, 80 + n % 30), n % 5, n) for n in range(300)
    ]
    hashes, sizes = shingle_sets(pa.array(texts), 5)
    tree = CountTree(count_vectors(hashes, sizes), sizes, np.arange(300))
    sets = list(map(shingles, texts))
    for probe_id, probe_set in enumerate(sets):
        candidates = set(tree.search(probe_id, Fraction(3, 4), np.ones(300, bool)))
        assert {
            n
            for n, other in enumerate(sets)
            if 4 * len(probe_set & other) >= 3 * len(probe_set | other)
        } <= candidates
        assert len(candidates) <= 10


def test_connected_components_handles_long_paths_across_partitions(spark):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], node) for node in nodes[200:]),
    ]
    result_df = components.connected_components(
        make_df(spark, "a long, b long", edges).repartition(8)
    )
    assert_same_rows(
        result_df,
        [
            item
            for item in reference_components(nodes, edges).items()
            if item[0] != item[1]
        ],
    )
