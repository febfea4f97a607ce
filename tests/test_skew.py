"""Skewed groups are split across tasks, and results do not depend on the segment boundaries."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from caseflow.operators.joins import BROADCAST_BYTES_KEY, LookupTable
from caseflow.operators.ordering import (
    MAX_BOUNDARY_CHARS,
    MIN_SEGMENT_ROWS_KEY,
    SEGMENT,
    OrderedGroups,
)
from caseflow.operators.quantiles import exact_quantiles
from caseflow.storage.scratch import materialize
from tests.compare import assert_same_rows
from tests.made_up import make_df


def make_skewed_df(spark, row_count: int):
    rng = random.Random(row_count)
    keys = ["hot", "hot", "warm", None]
    rows = [
        (
            rng.choice([*keys, f"cold{n // 20}"]),
            rng.choice([None, 5, rng.randrange(99)]),
            n,
            rng.choice(["a", "b", None]),
        )
        for n in range(row_count)
    ]
    return make_df(spark, "key string, time int, id int, value string", rows)


@pytest.mark.parametrize(
    ("count", "segment_rows"), [(50, 1), (120, 3), (3_000, 40), (200, 10_000)]
)
def test_segmented_windows_match_native_windows(spark, count, segment_rows):
    session = spark.newSession()
    session.conf.set(MIN_SEGMENT_ROWS_KEY, segment_rows)
    df = make_skewed_df(session, count)
    groups = OrderedGroups(df, ["key"], ["time", "id"])
    actual_df = groups.with_neighbours(
        groups.rows, next_id=("id", 1), back=("value", -1), two_back=("id", -2)
    )
    actual_df = groups.with_running_totals(actual_df, place="1", id_sum="id").drop(
        SEGMENT
    )

    window_exprs = ["lead(id)", "lag(value)", "lag(id, 2)", "count(*)", "sum(id)"]
    assert_same_rows(
        actual_df,
        df.selectExpr(
            "*",
            *[
                f"{sql} OVER (PARTITION BY key ORDER BY time NULLS LAST, id)"
                for sql in window_exprs
            ],
        ),
    )


def test_hot_key_with_tied_timestamps_is_split_into_small_segments(spark):
    df = spark.range(1_500_000).selectExpr(
        "if(id % 3 = 0, -1, id div 6) AS key", "0 AS time", "id"
    )
    groups = OrderedGroups(df, ["key"], ["time", "id"])
    max_segment_rows = (
        groups.rows.groupBy("key", SEGMENT).count().agg({"count": "max"}).first()[0]
    )
    assert max_segment_rows < 0.05 * groups.row_count


def test_long_strings_sort_correctly_with_truncated_boundaries_in_plan(strained_spark):
    lengths = [
        0,
        MAX_BOUNDARY_CHARS - 2,
        MAX_BOUNDARY_CHARS - 1,
        MAX_BOUNDARY_CHARS,
        50 * MAX_BOUNDARY_CHARS,
    ]
    texts = [
        None,
        *(
            f"{prefix}{'é' * length}{suffix}"
            for prefix in "ab"
            for length in lengths
            for suffix in ("", "a", "z")
        ),
    ]
    df = materialize(
        make_df(
            strained_spark,
            "text string, id int",
            [(texts[n * 7 % 31], n) for n in range(310)],
        ),
        "texts",
    )
    groups = OrderedGroups(df, [], ["text", "id"])
    actual_df = groups.with_running_totals(
        groups.with_neighbours(groups.rows, after=("id", 1), back=("id", -2)), place="1"
    )
    window_exprs = [
        f"{sql} OVER (ORDER BY text NULLS LAST, id)"
        for sql in ("lead(id)", "lag(id, 2)", "count(*)")
    ]
    assert_same_rows(actual_df.drop(SEGMENT), df.selectExpr("*", *window_exprs))
    assert "é" * (MAX_BOUNDARY_CHARS - 1) in (
        plan := actual_df._jdf.queryExecution().analyzed().toString()
    )
    assert "é" * MAX_BOUNDARY_CHARS not in plan


@pytest.mark.parametrize(
    "q", [Fraction(0), Fraction(1, 2), Fraction(97, 100), Fraction(1)]
)
def test_quantiles_are_exact(strained_spark, q):
    df = make_skewed_df(strained_spark, 500)
    times_by_key = (
        df.toPandas()
        .fillna({"key": "none"})
        .dropna(subset="time")
        .groupby("key")["time"]
    )
    expected = [
        (None if key == "none" else key, float(np.quantile(values, float(q))))
        for key, values in times_by_key
    ]
    assert_same_rows(exact_quantiles(df, ["key"], "time", "id", q), expected)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_non_broadcast_lookup_matches_native_join(strained_spark, how):
    df = make_skewed_df(strained_spark, 300)
    lookup_df = make_df(
        strained_spark,
        "key string, label int",
        [("hot", 1), ("cold3", 2), ("unused", 3)],
    )
    lookup = LookupTable(lookup_df, ["key"])
    assert not lookup.is_small
    assert_same_rows(lookup.attach(df, how), df.join(lookup_df, "key", how))


def test_large_lookup_uses_skew_join_and_evaluates_input_once(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_KEY, -1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    row_counter = session.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    df = (
        session.range(300_000)
        .selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
        .mapInArrow(count_rows, "id long, key long")
    )
    lookup = LookupTable(
        session.range(1_000).selectExpr("id AS key", "-id AS label"), ["key"]
    )
    result_df = lookup.attach(df).selectExpr("count(label)", "max(id)")
    assert result_df.collect()[0][0] == 100_666
    assert row_counter.value == 300_000
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()
