"""Tests for threshold-scaled fingerprint sketches against exact shingle sets."""

from __future__ import annotations

import re

import pytest

from caseflow.functions.sql import named_columns
from caseflow.llm import fingerprints
from caseflow.llm.fingerprints import (
    format_fingerprint,
    containment,
    fingerprint,
    resemblance,
    with_fingerprints,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, apply_random_edits, prose, shingles
from tests.made_up import make_df

LONG_TEXT = prose("book", 150_000)


def compare_pairs(spark, pairs: list[tuple], **options) -> list:
    fingerprints_df = make_df(spark, "a string, b string", pairs).select(
        *named_columns(a=fingerprint("a", **options), b=fingerprint("b", **options))
    )
    metrics = named_columns(
        contained=containment("a", "b"),
        like=resemblance("a", "b"),
        same=f"{format_fingerprint('a')} = {format_fingerprint('b')}",
    )
    return [tuple(row) for row in fingerprints_df.select(*metrics).collect()]


@pytest.mark.parametrize(("fraction", "error"), [(1.0, 1e-12), (1 / 8, 0.1)])
def test_estimates_are_accurate_for_very_different_text_lengths(spark, fraction, error):
    pairs = [
        (LONG_TEXT[9_000:19_000], LONG_TEXT),
        (LONG_TEXT[-5_000:] + prose(1, 800), LONG_TEXT),
        (prose(2, 900), LONG_TEXT),
        (prose(3, 2_000), apply_random_edits(prose(3, 2_000), 60, 0)),
    ]
    for (a, b), (estimated_containment, estimated_jaccard, _) in zip(
        (map(shingles, pair) for pair in pairs),
        compare_pairs(spark, pairs, fraction=fraction),
    ):
        assert estimated_containment == pytest.approx(len(a & b) / len(a), abs=error)
        assert estimated_jaccard == pytest.approx(
            len(a & b) / len(a | b), rel=3 * error
        )


def test_short_and_null_texts_match_only_when_equal_after_normalization(spark):
    pairs = [
        (None, ""),
        ("Hello  World", "hello\nworld"),
        ("hello", "world"),
        (None, prose(0, 99)),
    ]
    assert (
        compare_pairs(spark, pairs) == [(1.0, 1.0, True)] * 2 + [(0.0, 0.0, False)] * 2
    )


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = LONG_TEXT.split()[:9_000]
    chunks_df = with_fingerprints(
        documents(
            spark,
            [
                " ".join(words[start : start + 1_004])
                for start in range(0, 9_000, 1_000)
            ],
        )
    )
    full_text_df = with_fingerprints(
        documents(spark, [" ".join(words), prose(1, 500), None])
    )
    merged_df = fingerprints.merge_sketches(chunks_df)
    assert_same_rows(
        merged_df, fingerprints.merge_sketches(full_text_df.where("doc_id = 0"))
    )
    assert merged_df.count() == pytest.approx(9_000 / 8, rel=0.1)
    assert_same_rows(
        fingerprints.estimate_containment(full_text_df, merged_df),
        [(0, 1.0), (1, 0.0), (2, 0.0)],
    )


def test_preserves_columns_and_avoids_python_udfs_and_shuffles(spark, capsys):
    df = documents(spark, ["a", "a"]).selectExpr(
        "*", "1 AS fingerprint", "2 AS words", "3 AS hash"
    )
    result_df = with_fingerprints(df)
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)
    assert_same_rows(result_df.drop("fingerprint"), df.drop("fingerprint"))
    assert with_fingerprints(df.limit(0)).isEmpty()
