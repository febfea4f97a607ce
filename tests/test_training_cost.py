"""Regression tests for the per-ticket cost of training."""

from __future__ import annotations

import re

from caseflow.operators import models
from caseflow.operators.boosting import BoostingConfig, fit_boosters
from caseflow.operators.encoding import ROUTING_GROUPS
from caseflow.operators.split import temporal_split
from caseflow.storage.scratch import materialize
from tests.job_log import logged_jobs
from tests.test_learning import make_separable_tickets


def test_encoding_codegen_stays_under_jit_limit_with_all_routing_groups(
    spark, monkeypatch, capsys
):
    # The JVM does not JIT-compile methods over 8,000 bytes, which makes them several times slower.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(
        models, "fit_boosters", lambda examples, **_: examples.explain("codegen")
    )
    tickets_df = make_separable_tickets(session, 100, 6).selectExpr(
        "* EXCEPT (split)", "TIMESTAMP_NTZ '2024-01-01' AS opened_at"
    )
    groups = [f"Team {n}" for n in range(ROUTING_GROUPS)]
    models.IntakeModels.train(
        temporal_split(materialize(tickets_df, "tickets")), groups
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_full_scan_for_min_shard_runs_only_if_shard_0_is_empty(spark, tmp_path):
    def count_min_shard_scans(draw_expr: str) -> int:
        examples_df = spark.range(40).selectExpr(
            f"{draw_expr} AS draw",
            "array(tinyint(id % 2)) AS labels",
            "X'01' AS inputs",
        )
        with logged_jobs(spark, tmp_path) as jobs:
            (trees,) = fit_boosters(
                examples_df,
                [BoostingConfig(rounds=2, depth=1, rate=0.1, leaf_rows=1)],
                [0.0],
                shards=3,
            )
        assert len(trees.values) == 2
        return sum("min(shard" in plan for plan in jobs.plans)

    assert (
        count_min_shard_scans("id"),
        count_min_shard_scans("3 * id + 1 + id % 2"),
    ) == (0, 1)
