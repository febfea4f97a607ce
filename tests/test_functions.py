"""Edge case tests for the shared SQL expressions."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

import pytest

from caseflow.functions import numbers, text, times
from caseflow.functions.sql import literal
from tests import brute_force
from tests.made_up import make_df


def evaluate(spark, expression: str, values: list, data_type: str = "string") -> list:
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_parse_log_time_is_day_first_and_time_zone_independent(strained_spark):
    expected = {
        "29/2/2016 01:23": datetime(2016, 2, 29, 1, 23),
        "01/02/2016 1:3": datetime(2016, 2, 1, 1, 3),
        "10/3/2024 02:30": datetime(2024, 3, 10, 2, 30),
        "1/1/1678 0:0": datetime(1678, 1, 1),
        "31/12/2261 23:59": datetime(2261, 12, 31, 23, 59),
    }
    assert evaluate(strained_spark, times.parse_log_time("x"), list(expected)) == list(
        expected.values()
    )


def test_parse_log_time_returns_null_for_invalid_formats_and_values(spark):
    invalid_timestamps = [
        *(
            "29/2/2023 10:00",
            "0/1/2024 10:00",
            "1/13/2024 10:00",
            "1/1/2024 24:00",
            "1/1/2024 10:60",
        ),
        *(
            "31/12/1677 23:59",
            "1/1/2262 0:00",
            "1/1/24 10:00",
            "001/1/2024 10:00",
            "1/1/2024",
            "1/1/2024 10:00:00",
        ),
        *(
            " 1/1/2024 10:00",
            "1/1/2024 10:00\n",
            "1/1/2024  10:00",
            "١/1/2024 10:00",
            "2024-01-01 10:00",
            "",
            None,
        ),
    ]
    assert set(evaluate(spark, times.parse_log_time("x"), invalid_timestamps)) == {None}


def test_null_if_missing_requires_exact_marker_match(spark):
    non_markers = [" ?", "??", "na", "NONE", "Null", " "]
    assert evaluate(spark, text.null_if_missing("x"), non_markers) == non_markers
    assert set(
        evaluate(spark, text.null_if_missing("x"), [*text.MISSING_MARKERS, None])
    ) == {None}


def test_is_true_text_ignores_case_and_surrounding_whitespace(spark):
    assert all(
        evaluate(
            spark,
            text.is_true_text("x"),
            ["true", " True ", "\tTRUE\r\n", "\N{NO-BREAK SPACE}true"],
        )
    )
    assert (
        evaluate(
            spark, text.is_true_text("x"), ["False", "tr ue", "true.", "1", "", None]
        )
        == [False] * 6
    )


def test_literal_round_trips_special_characters(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "\\u0041",
        "two\nlines\0",
        "😀 %_",
        "''",
        "",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


@pytest.mark.parametrize("decimals", [2, 4])
def test_round_ratio_uses_exact_half_even_rounding(spark, decimals):
    pairs = [(a, b) for b in (8, 16, 32, 160, 800, 997) for a in range(0, b + 1, 3)]
    pairs += [(2**62 + 1, 2**62), (5 * 10**13 + 1, 10**18)]
    rounded = make_df(spark, "a bigint, b bigint", pairs).selectExpr(
        numbers.round_ratio("a", "b", decimals)
    )
    assert [row[0] for row in rounded.collect()] == [
        float(round(Fraction(*pair), decimals)) for pair in pairs
    ]


def test_format_percent_rounds_half_to_even(spark):
    ratios = [Fraction(n, 10_000) for n in range(10_001)]
    for decimals in (0, 1):
        formatted = evaluate(
            spark,
            numbers.format_percent("x", decimals),
            [float(ratio) for ratio in ratios],
            "double",
        )
        assert formatted == [
            f"{float(round(ratio * 100, decimals)):.{decimals}f}%" for ratio in ratios
        ]


def test_natural_sort_key_handles_numbers_of_any_length(spark):
    expected = [
        "",
        "3rd",
        "a",
        "a0",
        "a1",
        "A1 b",
        "a2",
        "a10",
        f"a{10**30}",
        f"a{10**30 + 1}",
        "a 1",
        "Telex 2",
        "telex 10",
    ]
    df = make_df(
        spark, "x string", [(entry,) for entry in sorted(expected)]
    ).selectExpr("x", f"{text.natural_sort_key('x')} AS key")
    assert (
        [row.x for row in df.orderBy("key").collect()]
        == expected
        == brute_force.natural_order(expected[::-1])
    )
