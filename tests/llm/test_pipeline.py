"""Tests for the corpus pipeline, per stage and end to end."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from caseflow.storage.scratch import materialize
from caseflow.threads import run_concurrently
from tests.compare import assert_same_rows
from tests.llm.corpus import apply_random_edits, prose, with_conflicting_columns
from tests.made_up import make_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

CLEAN_DOCS = [
    (n, prose(n, 150, letters), lang, "abb"[n % 3], None)
    for n, (lang, letters) in enumerate([("x", "abcde"), ("y", "vwxyz")] * 30)
]
CLEAN_DOCS += [(60, prose("long", 30_000, "abcde"), None, None, None)]
REJECTED_DOCS = [
    (100, None, "x", "a", 0),
    (101, "", "x", "a", 0),
    (102, "1 2 3", None, "a", 5),
    CLEAN_DOCS[0],
]
DUPLICATE_DOCS = [
    (200, *CLEAN_DOCS[1][1:]),
    (201, apply_random_edits(CLEAN_DOCS[2][1], 2, 0), "x", None, None),
]


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Return the input with each stage's output, the end-to-end result, and the result for empty input."""
    input_dir, empty_input_dir = (
        str(tmp_path_factory.mktemp("corpus")) for _ in range(2)
    )
    documents_df = with_conflicting_columns(
        make_df(spark, SCHEMA, CLEAN_DOCS + REJECTED_DOCS + DUPLICATE_DOCS)
    )
    documents_df.write.parquet(f"{input_dir}/documents.parquet")
    documents_df.limit(0).write.parquet(f"{empty_input_dir}/documents.parquet")

    def run_stages() -> list:
        stage_dfs = [documents_df]
        for name, stage in corpus_pipeline.STAGES:
            stage_dfs.append(materialize(stage(spark, stage_dfs[-1], input_dir), name))
        return stage_dfs

    return run_concurrently(
        spark,
        run_stages,
        lambda: corpus_pipeline.run(spark, input_dir),
        lambda: corpus_pipeline.run(spark, empty_input_dir),
    )


def test_each_stage_transforms_input_and_preserves_clean_documents(outcomes):
    input_df, *intermediate_dfs, packed_df = outcomes[0]
    filtered, deduplicated, mixed = (
        Counter(row[:5] for row in df.collect()) for df in intermediate_dfs
    )
    assert all(df.dtypes == input_df.dtypes for df in intermediate_dfs)
    assert filtered == Counter(CLEAN_DOCS + REJECTED_DOCS[-1:] + DUPLICATE_DOCS)
    assert deduplicated == Counter(CLEAN_DOCS)
    assert (
        all(mixed[row] == 3 for row in CLEAN_DOCS[:60]) and mixed[CLEAN_DOCS[60]] <= 1
    )
    assert Counter(row.doc_id for row in packed_df.filter("start = 0").collect()) == {
        row[0]: n for row, n in mixed.items()
    }


def test_run_applies_stages_in_order(outcomes):
    stage_dfs, result_df, empty_result_df = outcomes
    assert_same_rows(result_df, stage_dfs[-1])
    assert empty_result_df.isEmpty() and empty_result_df.dtypes == result_df.dtypes
