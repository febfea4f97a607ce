"""Tests for source mixing: target sizes and sampling accuracy."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from caseflow.errors import InvalidSettingError
from caseflow.llm.mixing import mix_sources, plan_mix
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from tests.made_up import make_df

SCHEMA = "doc_id long, source string, text string"


def test_targets_follow_weights_and_excess_over_cap_is_redistributed(spark):
    # In code-point order the weights are 5, 2, 1, 5, 2. 'é' has no words. 'B' hits its cap first, then 'a'.
    sizes = {"B": 10, "a": 100, "b": 690, "é": 0, None: 200}
    plan_df = plan_mix(
        make_df(
            spark,
            SCHEMA,
            [
                (n, name, "word\t" * size or None)
                for n, (name, size) in enumerate(sizes.items())
            ],
        ),
        (5, 2, 1),
    )
    assert_same_rows(
        plan_df.select("source", "source_size", "target"),
        [
            ("B", 10, 30.0),
            ("a", 100, 300.0),
            ("b", 690, 670 / 3),
            ("é", 0, 0.0),
            (None, 200, 1_340 / 3),
        ],
    )
    assert_same_rows(
        plan_df.where("source IN ('B', 'a', 'é')").select("source", "copies"),
        [("B", 3), ("a", 3), ("é", 0)],
    )


def test_each_source_is_within_one_document_of_target_regardless_of_partitioning(
    spark, strained_spark
):
    rng = random.Random(0)
    rows = [
        (
            n,
            rng.choice(["hot", "hot", "x", "y", "z", None]),
            "w " * rng.choice([7, 7, 0, int(1.5 ** rng.uniform(0, 15))]),
        )
        for n in range(3_000)
    ]
    plan_df = plan_mix(make_df(spark, SCHEMA, rows), (5, 2, 1))
    assert_same_rows(
        plan_mix(make_df(strained_spark, SCHEMA, rows[::-1]).repartition(5), (5, 2, 1)),
        plan_df,
    )
    for _, source in plan_df.toPandas().groupby("source", dropna=False):
        sampling_rate = source.target.iloc[0] / source.source_size.iloc[0]
        assert (source.copies - sampling_rate).abs().max() < 1
        assert abs(source.copies.sum() - sampling_rate * len(source)) < 1
        assert (
            abs((source.copies * source["size"]).sum() - source.target.iloc[0])
            < source["size"].max()
        )


def test_upsampling_duplicates_entire_rows(spark):
    rows = [
        (1, "rare", "a"),
        (1, "rare", "a"),
        (None, "rare", "b"),
        (2, "unlisted", "c " * 200_000),
    ]
    documents_df = with_conflicting_columns(make_df(spark, SCHEMA, rows))
    mixed_df = mix_sources(documents_df, {"rare": 1.0})
    assert mixed_df.columns == documents_df.columns
    assert Counter(row[:3] for row in mixed_df.collect()) == {rows[0]: 6, rows[2]: 3}
    assert "Broadcast" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_rows_with_duplicate_or_null_ids_are_sampled_individually(spark):
    rows = [([None, 7, n][n % 3], "web", f"text {n % 250}") for n in range(900)]
    documents_df = make_df(spark, SCHEMA, rows)
    plan_rows = plan_mix(documents_df, (1,), total_share=0.5).collect()
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (row[0], 2) for row in rows
    )

    mixed_rows = mix_sources(
        documents_df.repartition(3), (1,), total_share=0.5
    ).collect()
    sampled_counts = Counter(row.doc_id for row in mixed_rows)
    assert sampled_counts == Counter(row.doc_id for row in plan_rows if row.copies)
    assert (sampled_counts.total(), sampled_counts[None], sampled_counts[7]) == (
        450,
        150,
        150,
    )
    assert Counter(map(tuple, mixed_rows)) <= Counter(rows)


def test_empty_input_returns_no_rows_and_invalid_weights_raise(spark):
    assert mix_sources(make_df(spark, SCHEMA, []), (1,)).isEmpty()
    with pytest.raises(InvalidSettingError):
        plan_mix(make_df(spark, SCHEMA, []), (1, -1))
