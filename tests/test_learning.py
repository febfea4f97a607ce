"""Tests that the models learn synthetic signals, rank groups accurately, and backtest without data leakage."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest

from caseflow.operators import kernels
from caseflow.operators.backtest import rolling_backtest
from caseflow.operators.encoding import routing_groups
from caseflow.operators.evaluation import breach_roc_auc, routing_accuracy
from caseflow.operators.models import IntakeModels, TreeSettings
from caseflow.operators.split import IS_TEST
from caseflow.queries import prediction
from caseflow.schema import INTAKE_NUMBERS, INTAKE_TEXT
from caseflow.storage.scratch import materialize
from tests import brute_force, made_up
from tests.compare import assert_same_rows, run_plain_sql
from tests.job_log import logged_jobs


def make_separable_tickets(spark, num_tickets: int, num_categories: int):
    """Generate tickets whose category fully determines the breach label and resolving group."""
    return spark.range(num_tickets).selectExpr(
        "string(id) AS number",
        f"if(id < {num_tickets} * 0.8, 'train', 'test') AS split",
        f"'Category ' || id % {num_categories} AS category",
        *[f"'same' AS {field}" for field in INTAKE_TEXT[1:]],
        *[f"0 AS {field}" for field in INTAKE_NUMBERS],
        f"int(id % {num_categories} % 3 = 0) AS is_breached",
        f"'Team ' || id % {num_categories} % 4 AS final_resolving_group",
    )


@pytest.mark.parametrize(
    ("categories", "shard_tickets"), [(8, 250_000), (1_000, 250_000), (1_000, 5_000)]
)
def test_models_learn_signal_across_cardinalities_and_shard_sizes(
    spark, categories, shard_tickets
):
    tickets = make_separable_tickets(spark, 60_000, categories)
    groups = routing_groups(tickets)
    models = IntakeModels.train(
        tickets, groups, TreeSettings(shard_tickets=shard_tickets)
    )
    scored = materialize(models.score(tickets.where(IS_TEST)), "scored")
    assert breach_roc_auc(scored).first().roc_auc >= 0.95
    assert routing_accuracy(scored, groups).first().accuracy >= 0.95

    # The first tree weights all training tickets equally, so its total weight implies the training row count.
    base_rate = 1 / (1 + np.exp(-models.boosters[0].start))
    assert models.boosters[0].weights[0].sum() / (
        base_rate * (1 - base_rate)
    ) == pytest.approx(48_000, rel=0.1)
    assert [len(booster.values) for booster in models.boosters] == [
        150,
        100,
        100,
        100,
        100,
    ]


def test_unknown_is_distinct_category_and_unseen_values_score_equally(strained_spark):
    tickets = make_separable_tickets(strained_spark, 3_000, 6).replace(
        "Category 0", "Unknown"
    )
    models = IntakeModels.train(tickets, [])
    inputs = (
        tickets.limit(1)
        .drop("category")
        .selectExpr("*", "explode(array('Unknown', NULL, 'new', '')) AS category")
    )
    risks = {
        row.category: row.predicted_breach_risk
        for row in models.risks(inputs).collect()
    }
    assert risks["Unknown"] == risks[None] > 0.9
    assert risks["Unknown"] >= risks["new"] == risks[""]


def test_trees_respect_minimum_leaf_size():
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 30, (400, 3)).astype(np.int8)
    trees = kernels.grow_boosted_trees(
        bins, bins[:, 0] == 29, 0.0, rounds=20, depth=3, rate=0.08, leaf_rows=25
    )
    leaf_sizes = np.concatenate(
        [
            np.bincount(kernels.find_leaf_indices(bins, *splits))
            for splits in zip(trees.columns, trees.thresholds)
        ]
    )
    assert 25 <= leaf_sizes[leaf_sizes > 0].min() < 40


@pytest.mark.parametrize("depth", [1, 3, 6, 9])
def test_columnar_leaf_lookup_matches_row_wise_traversal(depth):
    rng = np.random.default_rng(depth)
    bins = rng.integers(0, kernels.BINS, (500, 15)).astype(np.int8)
    splits = rng.integers(0, 15, 2**depth), rng.integers(
        0, kernels.BINS, 2**depth
    ).astype(np.int8)
    assert (
        kernels.find_leaf_indices_columnar(bins.T.copy(), *splits).tolist()
        == kernels.find_leaf_indices(bins, *splits).tolist()
    )


def test_each_shard_is_refitted_in_separate_task(spark, tmp_path):
    with logged_jobs(spark, tmp_path) as jobs:
        IntakeModels.train(
            make_separable_tickets(spark, 1_000, 6), [], TreeSettings(shard_tickets=200)
        )
    (plan,) = [plan for plan in jobs.plans if "FlatMapGroupsInArrow" in plan]
    assert re.search(r"shufflepartitionidpassthrough\(.*shard#\d+.*, 4\)", plan)


def test_routing_ranks_groups_by_probability_and_beats_baseline(
    modelled, finished_run, data_dir
):
    ranked = modelled["boosted_routing"].toPandas()
    groups = set(
        run_plain_sql("top_resolving_groups", data_dir).df().final_resolving_group
    )
    ordered = ranked.sort_values(
        ["number", "group_probability", "candidate_group"],
        ascending=[True, False, True],
    )
    assert (ordered.candidate_rank.to_numpy().reshape(-1, 12) == np.arange(1, 13)).all()
    assert set(ranked.candidate_group) == groups
    assert np.allclose(ranked.groupby("number").group_probability.sum(), 1)

    true_group_rows = ranked[ranked.candidate_group == ranked.final_resolving_group]
    assert (true_group_rows.candidate_rank == 1).mean() >= run_plain_sql(
        "routing_accuracy", data_dir
    ).df().accuracy[0] + 0.2
    assert -np.log(true_group_rows.group_probability).mean() <= 0.95
    top_candidates = ranked[ranked.candidate_rank == 1][
        ["number", "candidate_group"]
    ].itertuples(index=False, name=None)
    assert_same_rows(
        finished_run.scored_tickets.read().select("number", "recommended_group"),
        top_candidates,
    )


def test_backtest_periods_meet_minimum_auc(modelled):
    periods = modelled["rolling_backtest"].toPandas().groupby("period_start")
    assert len(periods) >= 3 and periods.train_tickets.first().is_monotonic_increasing
    for _, period in periods:
        if len(period) >= 1_000:
            assert set(period.period_auc.round(9)) == {
                round(brute_force.roc_auc(list(period.itertuples())), 9)
            }
            assert period.period_auc.iloc[0] >= 0.66


@pytest.mark.parametrize(
    "query", [prediction.boosted_routing, prediction.rolling_backtest]
)
def test_query_returns_empty_result_without_training_data(
    spark, tmp_path, modelled, query
):
    actual = query(
        spark,
        made_up.write_data_folder(
            tmp_path, incident_log=made_up.numbered([made_up.update("A")])
        ),
    )
    assert actual.isEmpty() and actual.dtypes == modelled[query.__name__].dtypes


def test_backtest_is_point_in_time_correct(spark):
    def make_update(
        iso_time: str | None, number: str, state: str | None, **fields
    ) -> dict:
        updated_at = iso_time and datetime.fromisoformat(iso_time).strftime(
            "%d/%m/%Y %H:%M"
        )
        return made_up.update(number, state=state, sys_updated_at=updated_at, **fields)

    training_updates = [
        make_update(
            "2024-03-01",
            f"{category}{n}",
            "Closed",
            category=category,
            made_sla=str(category == "good"),
        )
        for category in ("good", "bad")
        for n in range(40)
    ]
    log = made_up.log(
        spark,
        *training_updates,
        *(
            make_update("2024-06-01", "reopened", "Resolved"),
            make_update("2024-06-02", "reopened", None),
            make_update("2024-08-01", "reopened", "Active"),
        ),
        *(
            make_update("2024-06-30 23:59", "at midnight", "New"),
            make_update("2024-07-01", "at midnight", "Closed"),
        ),
        *(
            make_update("2024-07-01", "good", "New", category="good", made_sla="True"),
            make_update(None, "good", "Closed", made_sla="False"),
        ),
        *(
            make_update("2024-07-02", "recategorized", "New", category="good"),
            make_update("2024-07-03", "recategorized", "Closed", category="bad"),
        ),
        make_update("2024-12-31", "bad", "closed", category="bad", made_sla="True"),
        make_update("2026-01-01", "much later", "New"),
        make_update(None, "undated", "Closed"),
    )
    predictions = rolling_backtest(
        log, TreeSettings(breach=replace(TreeSettings().breach, rounds=20))
    ).collect()
    assert_same_rows(
        [(*row[:4], row.period_auc) for row in predictions],
        [
            ("good", date(2024, 7, 1), 81, 1, 0.0),
            ("recategorized", date(2024, 7, 1), 81, 1, 0.0),
            ("bad", date(2024, 7, 1), 81, 0, 0.0),
            ("much later", date(2026, 1, 1), 82, 1, None),
        ],
    )
    risks = {row.number: row.predicted_breach_risk for row in predictions}
    assert risks["good"] == risks["recategorized"] < 0.5 < risks["bad"]
