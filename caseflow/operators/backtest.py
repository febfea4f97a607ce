"""Walk-forward backtest of the breach model, with retraining every half-year.

The chronological split still has data leakage: attributes may have been filled in after intake, and training
labels may have become known only after the first test ticket was opened. The backtest scores each ticket on its
first update only, using a model trained only on updates from before that half-year.
"""

from __future__ import annotations

from datetime import date
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame

from caseflow.functions.sql import named_columns, is_in
from caseflow.functions.text import is_true_text
from caseflow.functions.trace_order import last_non_null
from caseflow.operators.evaluation import breach_roc_auc
from caseflow.operators.models import IntakeModels, TreeSettings
from caseflow.operators.scalars import with_global_aggregates
from caseflow.operators.traces import with_update_order
from caseflow.schema import (
    FINISHED_STATES,
    INTAKE_FIELDS,
    INTAKE_TEXT,
    LINK_FLAGS,
    SEED,
)
from caseflow.storage.scratch import materialize
from caseflow.storage.tables import empty_dataframe
from caseflow.threads import run_concurrently

_SCHEMA = (
    "number string, period_start date, train_tickets bigint, is_breached int, "
    "predicted_breach_risk double, period_auc double"
)

_MAX_CONCURRENT_PERIODS = 6


def _build_period_snapshots(log: DataFrame) -> DataFrame:
    """Build an end-of-period snapshot of each ticket for every ``period`` in which it was updated."""
    intake_fields = ", ".join(
        [
            *INTAKE_TEXT,
            *LINK_FLAGS,
            "hour(opened_at) AS open_hour",
            "weekday(opened_at) AS open_dayofweek",
        ]
    )
    running_window = "PARTITION BY number ORDER BY period NULLS LAST"
    full_window = (
        f"{running_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return (
        with_update_order(log)
        .groupBy(
            "number",
            *named_columns(
                period="make_date(year(sys_updated_at), if(month(sys_updated_at) < 7, 1, 7), 1)"
            ),
        )
        .agg(
            *named_columns(
                intake=f"min_by(struct({intake_fields}), place)",
                state=last_non_null("incident_state"),
                sla=last_non_null("made_sla"),
            )
        )
        .select(
            "number",
            "period",
            *named_columns(
                intake=f"first(intake) OVER ({running_window})",
                is_new=f"row_number() OVER ({running_window}) = 1",
                next_period=f"lead(period) OVER ({running_window})",
                is_finished=is_in(
                    f"last(state, true) OVER ({running_window})", FINISHED_STATES
                ),
                had_breached=f"int(NOT {is_true_text(f'last(sla, true) OVER ({running_window})')})",
                is_breached=f"int(NOT {is_true_text(f'last(sla, true) OVER ({full_window})')})",
            ),
        )
        .filter("period IS NOT NULL")
        .selectExpr("* EXCEPT (intake)", "intake.*")
    )


def _backtest_period(
    standings: DataFrame, start: date, trees: TreeSettings, seed: int
) -> DataFrame:
    start_sql = f"DATE '{start}'"
    finished = standings.filter(
        f"period < {start_sql} AND coalesce(next_period >= {start_sql}, true) AND is_finished"
    )
    if not (train_count := finished.count()):
        return empty_dataframe(standings.sparkSession, _SCHEMA)
    training = finished.selectExpr(
        "number", *INTAKE_FIELDS, "had_breached AS is_breached", "'train' AS split"
    )
    scored = IntakeModels.train(training, [], trees, seed).risks(
        standings.filter(f"is_new AND period = {start_sql}")
    )
    columns = [
        "period AS period_start",
        f"{train_count}L AS train_tickets",
        "is_breached",
        "predicted_breach_risk",
    ]
    scored = materialize(scored.selectExpr("number", *columns), "replayed")
    return with_global_aggregates(
        scored, breach_roc_auc(scored), period_auc="max(roc_auc)"
    )


def rolling_backtest(
    log: DataFrame, trees: TreeSettings = TreeSettings(), seed: int = SEED
) -> DataFrame:
    """Return each ticket's predicted risk at intake and its outcome, with its half-year's training size and ROC AUC.

    Each half-year's model is trained on the tickets that were resolved or closed as of the start of that period.
    Tickets without a timestamped update and periods without training data are excluded.
    """
    spark = log.sparkSession
    snapshots = materialize(_build_period_snapshots(log), "standings")
    period_starts = sorted(
        row.period
        for row in snapshots.filter("is_new").select("period").distinct().collect()
    )
    jobs = [
        partial(_backtest_period, snapshots, start, trees, seed)
        for start in period_starts
    ]
    results = [
        result
        for batch in batched(jobs, _MAX_CONCURRENT_PERIODS)
        for result in run_concurrently(spark, *batch)
    ]
    return reduce(DataFrame.union, results, empty_dataframe(spark, _SCHEMA))
