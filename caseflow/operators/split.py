"""Temporal train/test split: models are trained on older tickets and tested on newer ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseflow.functions.numbers import as_fraction
from caseflow.functions.sql import named_columns
from caseflow.functions.trace_order import (
    first_non_null,
    first_non_null_sort_key,
    last_non_null,
)
from caseflow.operators.cases import case_matrix
from caseflow.operators.ordering import OrderedGroups, sort_key
from caseflow.operators.scalars import fetch_constant
from caseflow.schema import INTAKE_TEXT
from caseflow.storage.scratch import materialize

TRAIN_SHARE = 0.8

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def temporal_split(cases: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Add ``split``: 'train' for exactly the oldest ``train_share`` of tickets, rounded down, else 'test'.

    Tickets are ordered by opening time (nulls last), then by number. Only the last training
    ticket is looked up, and every row is compared with that boundary, which avoids a global
    ranking or full shuffle. ``cases`` is scanned several times.
    """
    sort_columns = ["opened_at", "number"]
    ordered_tickets = OrderedGroups(cases.select(*sort_columns), [], sort_columns)
    train_count = int(ordered_tickets.row_count * as_fraction(train_share))
    is_train = "false"
    if train_count:
        boundary = fetch_constant(
            ordered_tickets.rows_between(str(train_count), str(train_count)),
            sort_key(sort_columns),
        )
        is_train = f"{sort_key(sort_columns)} <= {boundary.sql}"
    return cases.selectExpr("*", f"if({is_train}, 'train', 'test') AS split")


def summarize_splits(tickets: DataFrame) -> DataFrame:
    """Return the size, date range and breach rate of each split from ``temporal_split``."""
    return tickets.groupBy("split").agg(
        *named_columns(
            tickets="count(*)",
            undated_tickets="count_if(opened_at IS NULL)",
            first_day="date(min(opened_at))",
            last_day="date(max(opened_at))",
            breach_rate="avg(is_breached)",
        )
    )


def audit_intake_leakage(log: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Measure leakage per split and intake field: how often a model input was only populated after intake."""
    history_exprs = {
        f"{field}_history": f"""struct(
            '{field}' AS field_name,
            {first_non_null_sort_key(field)} = min(place) AS at_intake,
            {first_non_null(field)} <> {last_non_null(field)} AS changed)"""
        for field in INTAKE_TEXT
    }
    cases = materialize(
        case_matrix(log, **history_exprs).select("number", "opened_at", *history_exprs),
        "cases",
    )
    return (
        temporal_split(cases, train_share)
        .selectExpr("split", f"inline(array({', '.join(history_exprs)}))")
        .groupBy("split", "field_name")
        .agg(
            *named_columns(
                known_at_intake="count_if(at_intake)",
                filled_later="count_if(NOT at_intake)",
                never_known="count_if(at_intake IS NULL)",
                changed_later="count_if(changed)",
                leak_share="count_if(NOT at_intake) / count(*)",
            )
        )
    )
