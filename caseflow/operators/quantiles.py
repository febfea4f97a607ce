"""Distributed exact quantiles. Unlike Spark's ``percentile``, these do not buffer a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from caseflow.functions.numbers import to_wide_decimal
from caseflow.functions.sql import named_columns
from caseflow.operators.ordering import OrderedGroups


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str, q: Fraction
) -> DataFrame:
    """Compute the ``quantile`` of each group's non-null values, using linear interpolation.

    ``id_col`` breaks ties between equal values, so that a very frequent value does not cause skew.
    ``df`` is scanned several times.
    """
    scaled_index = f"({to_wide_decimal('group_rows - 1')} * {q.numerator})"
    lower_rank = f"({scaled_index} div {q.denominator} + 1)"
    weight = f"double({scaled_index} % {q.denominator}) / {q.denominator}"
    non_null_df = df.filter(f"{value_col} IS NOT NULL").selectExpr(
        *keys, value_col, id_col
    )
    return (
        OrderedGroups(non_null_df, keys, [value_col, id_col])
        .rows_between(lower_rank, f"{lower_rank} + 1")
        .groupBy(*keys)
        .agg(
            *named_columns(
                quantile=f"min({value_col}) + (max({value_col}) - min({value_col})) * max({weight})"
            )
        )
    )


def exact_quantile(
    df: DataFrame, value_col: str, id_col: str, q: Fraction
) -> float | None:
    """Return the quantile of a whole column, or None if it has no non-null values."""
    return exact_quantiles(df, [], value_col, id_col, q).collect()[0]["quantile"]
