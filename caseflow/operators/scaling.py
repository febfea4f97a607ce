"""Standardization and outlier thresholds for the five ticket handling measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from caseflow.functions.numbers import as_fraction
from caseflow.functions.sql import literal, named_columns
from caseflow.operators.scalars import collect_global_aggregates

MEASURES = (
    "resolution_time_hrs",
    "total_events",
    "total_handoffs",
    "total_wait_hours",
    "ping_pong_count",
)

# Fraction of tickets treated as outliers.
OUTLIER_SHARE = 0.03

# The relative rank error of approximate percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def zero_if_null(measure: str) -> str:
    """Return SQL that casts a measure to double, replacing nulls with 0."""
    return f"double(coalesce({measure}, 0))"


def z_score_columns(
    feature_store: DataFrame, measures: Sequence[str] = MEASURES
) -> list[Column]:
    """Build ``z_<measure>`` columns from the mean and population standard deviation over ``feature_store``.

    A constant measure scores 0. The statistics are collected once and inlined as literals, so
    every later pass sees exactly the same scores.
    """
    measure_exprs = {measure: zero_if_null(measure) for measure in measures}
    stats = collect_global_aggregates(
        feature_store,
        **{
            name: f"struct(avg({x}), stddev_pop({x}), min({x}) < max({x}))"
            for name, x in measure_exprs.items()
        },
    )
    z_scores = {
        f"z_{name}": (
            f"({x} - {literal(mean)}) / {literal(stddev)}" if has_variance else "0D"
        )
        for (name, x), (mean, stddev, has_variance) in zip(measure_exprs.items(), stats)
    }
    return named_columns(**z_scores)


def approx_outlier_thresholds(
    feature_store: DataFrame, outlier_share: float = OUTLIER_SHARE
) -> DataFrame:
    """Estimate, for each measure, the threshold exceeded by ``outlier_share`` of the tickets.

    ``feature_store`` is scanned twice: to estimate the thresholds, then for exact counts of tickets above them.
    """
    quantile = float(1 - as_fraction(outlier_share))
    thresholds = collect_global_aggregates(
        feature_store,
        **{
            name: f"percentile_approx({zero_if_null(name)}, {quantile}, {_PERCENTILE_ACCURACY})"
            for name in MEASURES
        },
    )
    measure_structs = [
        f"""struct(
            '{name}' AS measure_name,
            count(*) AS tickets,
            double({literal(threshold)}) AS cutoff,
            count_if({zero_if_null(name)} > {literal(threshold)}) AS tickets_above,
            max({zero_if_null(name)}) AS max_value)"""
        for name, threshold in zip(MEASURES, thresholds)
    ]
    return feature_store.selectExpr(
        f"array({', '.join(measure_structs)}) AS measures"
    ).selectExpr("inline(measures)")
