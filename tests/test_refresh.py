"""Tests that incremental refresh matches a full rebuild, however batches are split, replayed or interrupted."""

from __future__ import annotations

import pytest

from caseflow.plans import refresh
from caseflow.plans.scoring import Scorer
from caseflow.queries import data
from caseflow.storage import files
from caseflow.storage.tables import VersionedOutput, Table
from caseflow.storage.workspace import Workspace
from tests import brute_force, made_up
from tests.compare import (
    assert_matches_plain_sql,
    assert_same_rows,
    collect_rows,
    run_plain_sql,
)
from tests.job_log import logged_jobs
from tests.made_up import update


def refresh_all(workspace) -> None:
    refresh.refresh_feature_store(workspace)
    refresh.refresh_transitions(workspace)


def delivery(spark, *messages: tuple[int, int, dict]):
    return made_up.make_table_df(
        spark,
        "incident_feed",
        [
            {"feed_id": feed_id, "line_no": line_no, **row}
            for feed_id, line_no, row in messages
        ],
    )


def test_refresh_handles_out_of_order_duplicate_and_interrupted_batches(
    spark, odd_dir, workspace, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    refresh.store_log(data.table(spark, odd_dir, "incident_log"), workspace)
    refresh_all(workspace)
    first_batch, second_batch, third_batch = refresh.split_feed_batches(
        data.table(spark, odd_dir, "incident_feed"), 3
    )
    refresh.merge_delivery(third_batch, workspace)
    with monkeypatch.context() as patch:
        patch.setattr(files, "publish_text", fail_commit)
        for step in (
            lambda: refresh.merge_delivery(first_batch, workspace),
            lambda: refresh_all(workspace),
        ):
            with pytest.raises(InterruptedError):
                step()
    refresh_all(workspace)
    for batch in (first_batch, third_batch, second_batch):
        refresh.merge_delivery(batch, workspace)
    refresh_all(workspace)

    version_before_replay = workspace.merged_log.version
    refresh.merge_delivery(data.table(spark, odd_dir, "incident_feed"), workspace)
    refresh_all(workspace)
    assert workspace.merged_log.version == version_before_replay
    assert_matches_plain_sql(
        refresh.read_merged_log(workspace), "merge_log_feed", odd_dir
    )
    assert_same_rows(
        workspace.feature_store.read(),
        [
            row[:-1]
            for row in run_plain_sql("refresh_feature_store", odd_dir).fetchall()
        ],
    )
    expected = run_plain_sql("refresh_bottlenecks", odd_dir).filter("frequency > 0")
    assert_same_rows(
        workspace.transitions.read(),
        expected.select(
            "incident_state, next_state, frequency, avg_duration_hrs"
        ).fetchall(),
    )


def test_refresh_rewrites_only_affected_tickets(spark, workspace):
    updates = [
        update("quiet"),
        update("voided", 0, "New"),
        update("voided", 1),
        update("giver"),
        update("giver", 1, "Closed"),
    ]
    refresh.store_log(made_up.make_raw_log(spark, *updates), workspace)
    refresh_all(workspace)
    tombstone = update("voided", state="-100")
    refresh.merge_delivery(
        delivery(spark, (1, 2, tombstone), (2, 3, tombstone), (3, 5, update("taker"))),
        workspace,
    )
    refresh_all(workspace)
    assert_same_rows(
        workspace.feature_store.read().select("number", "total_events"),
        [("quiet", 1), ("giver", 1), ("taker", 1)],
    )
    assert {
        row.number for row in workspace.feature_store.written_since(1).collect()
    } == {"voided", "giver", "taker"}
    assert workspace.transitions.read().isEmpty()

    refresh.store_log(made_up.make_raw_log(spark, update("fresh start")), workspace)
    refresh_all(workspace)
    assert collect_rows(workspace.feature_store.read().select("number")) == [
        ("fresh start",)
    ]


def test_open_queue_contains_open_tickets_from_merged_log(
    spark, data_dir, finished_run, modelled
):
    queue = modelled["refresh_open_queue"].collect()
    open_cases_df = spark.createDataFrame(
        run_plain_sql("open_cases_after_feed", data_dir).to_arrow_table()
    )
    scored_df = (
        Scorer(finished_run)
        .models.score(open_cases_df)
        .select(
            "number",
            "category",
            "priority",
            "predicted_breach_risk",
            "recommended_group",
        )
    )
    rules = finished_run.rules.read().collect()
    assert_same_rows(
        map(tuple, queue),
        [
            (*row, *brute_force.expected_queue_texts(row, rules))
            for row in scored_df.collect()
        ],
    )


@pytest.mark.parametrize(
    ("session", "is_narrowed"), [("spark", True), ("strained_spark", False)]
)
def test_open_queue_aggregates_log_once(
    request, finished_run, tmp_path, session, is_narrowed
):
    spark = request.getfixturevalue(session)
    workspace = Workspace(spark, str(tmp_path / "workspace"))
    workspace.models, workspace.rules = VersionedOutput(
        spark, finished_run.models.path
    ), Table(spark, finished_run.rules.path)
    closed_updates = [
        update("done"),
        update("done", 1, closed_at=made_up.format_log_time(1)),
    ]
    refresh.store_log(
        made_up.make_raw_log(
            spark, update("open", resolved_at="soon"), update("?"), *closed_updates
        ),
        workspace,
    )
    with logged_jobs(spark, tmp_path) as jobs:
        refresh.refresh_open_queue(workspace)
    (plan,) = [plan for plan in jobs.plans if "partial_min(concat(place" in plan]
    assert ("LeftSemi" in plan) == is_narrowed
    assert collect_rows(workspace.open_queue.read().select("ticket_id")) == [("open",)]
