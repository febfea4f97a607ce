"""Exact model evaluation metrics for any DataFrame of scored tickets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from caseflow.functions.numbers import ratio_or_zero, total, to_wide_decimal
from caseflow.functions.sql import flag, literal, named_columns, is_in
from caseflow.operators.ordering import OrderedGroups
from caseflow.operators.scalars import with_global_aggregates
from caseflow.operators.split import IS_TEST, IS_TRAIN
from caseflow.schema import OUTCOME_NAMES

# Tickets with a risk at or above this threshold are predicted to breach.
BREACH_THRESHOLD = 0.5


def with_breach_flag(
    scored: DataFrame, threshold: float = BREACH_THRESHOLD
) -> DataFrame:
    """Add ``predicted_breach_flag``, or overwrite it to evaluate a different threshold."""
    return scored.withColumn(
        "predicted_breach_flag",
        expr(flag(f"predicted_breach_risk >= {literal(threshold)}")),
    )


def breach_roc_auc(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability that a breached ticket outranks a non-breached one, with ties counting half.

    No binning or pairwise join is needed: a cumulative count of non-breached tickets over the distinct
    risk scores gives the number that each breached ticket outranks.
    """
    counts_by_risk = scored.groupBy("predicted_breach_risk").agg(
        *named_columns(
            breached="count_if(is_breached = 1)", met="count_if(is_breached = 0)"
        )
    )
    ordered_risks = OrderedGroups.computed_once(
        counts_by_risk, [], ["predicted_breach_risk"]
    )
    twice_u_statistic = (
        f"double(sum({to_wide_decimal('breached')} * (2 * met_so_far - met)))"
    )
    return ordered_risks.with_running_totals(ordered_risks.rows, met_so_far="met").agg(
        *named_columns(
            breached=total("breached"),
            met=total("met"),
            roc_auc=f"try_divide({twice_u_statistic}, 2D * sum(breached) * sum(met))",
        )
    )


def breach_class_report(scored: DataFrame) -> DataFrame:
    """Compute per-class precision, recall and F1, their macro and weighted averages, and accuracy."""

    def build_class_metrics(label: int) -> str:
        actual = f"count_if(is_breached = {label})"
        predicted = f"count_if(predicted_breach_flag = {label})"
        true_positives = (
            f"count_if(is_breached = {label} AND predicted_breach_flag = {label})"
        )
        return f"""struct(
            {ratio_or_zero(true_positives, predicted)} AS precision_score,
            {ratio_or_zero(true_positives, actual)} AS recall_score,
            {ratio_or_zero(f"2 * {true_positives}", f"{predicted} + {actual}")} AS f1_score,
            {actual} AS support)"""

    # Every row of the report is a weighted average of the two classes.
    weights = f"""stack(4,
        {literal(OUTCOME_NAMES[0])}, 1L, 0L, met.support,
        {literal(OUTCOME_NAMES[1])}, 0L, 1L, breached.support,
        'macro avg', 1L, 1L, met.support + breached.support,
        'weighted avg', met.support, breached.support, met.support + breached.support
    ) AS (report_row, met_weight, breached_weight, support)"""
    weighted_averages = {
        metric: ratio_or_zero(
            f"met.{metric} * met_weight + breached.{metric} * breached_weight",
            "met_weight + breached_weight",
        )
        for metric in ("precision_score", "recall_score", "f1_score")
    }
    accuracy = ratio_or_zero(
        "count_if(is_breached = predicted_breach_flag)", "count(*)"
    )
    return (
        scored.agg(
            *named_columns(
                met=build_class_metrics(0),
                breached=build_class_metrics(1),
                accuracy=accuracy,
            )
        )
        .selectExpr("*", weights)
        .select(
            "report_row", *named_columns(**weighted_averages), "support", "accuracy"
        )
    )


def routing_accuracy(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute routing accuracy over the tickets resolved by one of ``groups``."""
    is_evaluated = is_in("final_resolving_group", groups)
    return scored.agg(
        *named_columns(
            top_groups=str(len(groups)),
            scored_tickets="count(*)",
            evaluated_tickets=f"count_if({is_evaluated})",
            correct_tickets=f"count_if({is_evaluated} AND recommended_group = final_resolving_group)",
        )
    ).selectExpr("*", "try_divide(correct_tickets, evaluated_tickets) AS accuracy")


def evaluation_report(
    scored: DataFrame, tickets: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Return ``breach_class_report`` with the train and test counts from ``tickets``, ROC AUC and routing accuracy."""
    report = breach_class_report(scored)
    report = with_global_aggregates(
        report,
        tickets,
        train_tickets=f"count_if({IS_TRAIN})",
        test_tickets=f"count_if({IS_TEST})",
    )
    report = with_global_aggregates(
        report,
        breach_roc_auc(scored),
        top_groups=str(len(groups)),
        roc_auc="max(roc_auc)",
    )
    return with_global_aggregates(
        report, routing_accuracy(scored, groups), routing_accuracy="max(accuracy)"
    )
