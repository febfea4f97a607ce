"""Baseline predictions from historical rates, used as a benchmark for the trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseflow.functions.sql import literal, named_columns, is_in
from caseflow.functions.text import or_unknown
from caseflow.functions.times import start_of_hour
from caseflow.operators.evaluation import with_breach_flag
from caseflow.operators.joins import LookupTable
from caseflow.operators.scalars import collect_global_aggregates
from caseflow.operators.split import IS_TEST, IS_TRAIN
from caseflow.threads import run_concurrently

# The case matrix columns that the baseline needs.
HISTORY_COLUMNS = ("category", "priority", "is_breached", "final_resolving_group")

CRITICAL_PRIORITY = "1 - Critical"


class BreachRates:
    """Historical breach rates grouped by ``keys``, falling back to the overall rate for unseen keys."""

    def __init__(self, cases: DataFrame, keys: list[str]):
        counts = cases.groupBy(*keys).agg(
            *named_columns(_tickets="count(*)", _breached="sum(is_breached)")
        )
        self._known = LookupTable(counts, keys)
        self._overall = collect_global_aggregates(
            self._known.table, rate="sum(_breached) / sum(_tickets)"
        )["rate"]

    def attach(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's breach rate as ``output_col``. It is null only if there are no historical tickets."""
        rate = f"coalesce(_breached / _tickets, {literal(self._overall)})"
        return self._known.attach(df).selectExpr(*df.columns, f"{rate} AS {output_col}")


def predict_baseline_risks(tickets: DataFrame) -> DataFrame:
    """Score each ticket in the test split with the training breach rate for its category and priority."""
    rates = BreachRates(tickets.filter(IS_TRAIN), ["category", "priority"])
    scored = rates.attach(tickets.filter(IS_TEST), "predicted_breach_risk")
    return with_breach_flag(scored.filter("predicted_breach_risk IS NOT NULL"))


def history_scores(tickets: DataFrame, groups: list[str]) -> DataFrame:
    """Return the predictions of ``predict_baseline_risks`` with a recommended group.

    Recommends whichever of ``groups`` resolved the most training tickets in the category, defaulting to the first.
    """
    top_groups = (
        tickets.filter(f"{IS_TRAIN} AND {is_in('final_resolving_group', groups)}")
        .groupBy("category", "final_resolving_group")
        .agg(*named_columns(resolved="count(*)"))
        .groupBy("category")
        .agg(
            *named_columns(
                usual_group="min(struct(-resolved, final_resolving_group)).final_resolving_group"
            )
        )
    )
    risks, group_lookup = run_concurrently(
        tickets.sparkSession,
        lambda: predict_baseline_risks(tickets),
        lambda: LookupTable(top_groups, ["category"]),
    )
    return group_lookup.attach(risks).selectExpr(
        "number",
        *HISTORY_COLUMNS,
        "predicted_breach_risk",
        "predicted_breach_flag",
        f"coalesce(usual_group, {literal(next(iter(groups), None))}) AS recommended_group",
    )


def intake_volume(new_tickets: DataFrame) -> DataFrame:
    """Count submissions by clock hour and category. Uses a single aggregation, so it also supports streaming."""
    return new_tickets.groupBy(
        *named_columns(
            hour_start=start_of_hour("received_at"), category=or_unknown("category")
        )
    ).agg(
        *named_columns(
            submissions="count(*)",
            critical_submissions=f"count_if(priority = {literal(CRITICAL_PRIORITY)})",
        )
    )


def with_expected_breaches(volume: DataFrame, rates: BreachRates) -> DataFrame:
    """Add ``expected_breaches`` to the output of ``intake_volume``, using each category's historical breach rate."""
    volume_with_rates = rates.attach(volume, "rate")
    return volume_with_rates.selectExpr(
        *volume.columns, "submissions * rate AS expected_breaches"
    )
