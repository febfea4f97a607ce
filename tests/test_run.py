"""End-to-end pipeline tests: stored outputs, resuming runs and the CLI."""

from __future__ import annotations

import math

import pytest

from caseflow.cli import main
from caseflow.errors import InvalidSettingError, MissingInputError
from caseflow.operators.traces import TRACE_COLUMNS
from caseflow.plans import dashboard, phases
from caseflow.plans.run import run, run_summary
from caseflow.queries import data, dispatching
from caseflow.settings import Settings
from tests import made_up
from tests.compare import (
    assert_matches_plain_sql,
    assert_same_rows,
    collect_rows,
    run_plain_sql,
)
from tests.made_up import FAST_SETTINGS


@pytest.mark.parametrize(
    ("table", "query"),
    [
        ("traces", "event_traces"),
        ("cases", "case_matrix"),
        ("transitions", "process_bottlenecks"),
        ("process_features", "process_features"),
        ("feature_store", "feature_store"),
        ("rules", "root_cause_rules"),
    ],
)
def test_stored_outputs_match_reference_sql(finished_run, data_dir, table, query):
    stored_df = finished_run.tables[table].read()
    assert_matches_plain_sql(
        stored_df.select(*TRACE_COLUMNS) if table == "traces" else stored_df,
        query,
        data_dir,
    )


def test_run_summary_counts_are_consistent(finished_run, data_dir):
    summary = run_summary(finished_run).first()
    expected_counts = [
        len(run_plain_sql(name, data_dir))
        for name in (
            "event_traces",
            "process_bottlenecks",
            "case_matrix",
            "root_cause_rules",
        )
    ]
    assert [
        summary.trace_rows,
        summary.transitions,
        summary.tickets,
        summary.rules_count,
    ] == expected_counts
    assert (
        summary.train_tickets
        == summary.tickets * 4 // 5
        == summary.tickets - summary.test_tickets
    )
    assert summary.test_tickets == summary.queue_rows
    assert (
        summary.queue_rows
        == summary.high_risk_count + summary.med_risk_count + summary.low_risk_count
    )
    assert 0 < summary.outliers <= math.ceil(0.03 * summary.tickets)


def test_full_run_succeeds_on_empty_log(spark, tmp_path):
    assert collect_rows(
        dispatching.full_run(spark, made_up.write_data_folder(tmp_path))
    ) == [(*[0] * 11, None, None)]


def test_resumed_run_matches_uninterrupted_run(spark, odd_dir, workspace, monkeypatch):
    def get_table_versions() -> dict[str, int]:
        return {
            name: table.version
            for name, table in workspace.tables.items()
            if table.version
        }

    def crash(*_):
        raise InterruptedError

    log_path = data.path(odd_dir, "incident_log")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(phases, "profile_store", crash)
        run(spark, log_path, workspace.path, FAST_SETTINGS)
    assert "queue" not in get_table_versions()

    run(spark, log_path, workspace.path, FAST_SETTINGS, resume=True)
    resumed_versions = get_table_versions()
    assert {name for name, version in resumed_versions.items() if version > 1} == {
        "feature_store"
    }
    run(spark, log_path, workspace.path, FAST_SETTINGS, resume=True)
    assert get_table_versions() == resumed_versions

    run(spark, log_path, workspace.path, FAST_SETTINGS)
    for name, version in resumed_versions.items():
        assert get_table_versions()[name] == version + 1
        assert_same_rows(
            workspace.tables[name].read(), workspace.tables[name].read(version)
        )
    summary = run_summary(workspace).first()
    assert summary.train_tickets == summary.tickets * 7 // 10
    assert summary.outliers == pytest.approx(summary.tickets / 10, abs=2)


def test_resume_detects_changed_log(spark, tmp_path, workspace):
    for ticket_ids in (["A"], ["A", "B"]):
        input_dir = made_up.write_data_folder(
            tmp_path,
            incident_log=made_up.numbered(
                [made_up.update(ticket_id) for ticket_id in ticket_ids]
            ),
        )
        run(
            spark,
            data.path(input_dir, "incident_log"),
            workspace.path,
            only=["prepare", "discover"],
            resume=True,
        )
        assert workspace.process_features.read().count() == len(ticket_ids)


def test_run_fails_fast_on_missing_input_or_invalid_settings(
    spark, tmp_path, workspace
):
    with pytest.raises(MissingInputError, match="absent"):
        run(spark, str(tmp_path / "absent"), workspace.path)
    with pytest.raises(MissingInputError, match="traces"):
        run(spark, None, workspace.path, only=["discover"])
    with pytest.raises(InvalidSettingError, match="polish"):
        run(spark, None, workspace.path, only=["polish"])
    with pytest.raises(InvalidSettingError, match="train_share"):
        Settings(train_share=80)


def test_dashboard_handles_empty_workspace(workspace):
    assert collect_rows(dashboard.kpis(workspace)) == [
        (0, 0, 0, 0, None, None, 0, None)
    ]
    assert collect_rows(dashboard.queue_page(workspace)) == [(0, 0, False, *[None] * 7)]
    for view in (
        dashboard.top_transitions,
        dashboard.top_rules,
        dashboard.queue_sample,
        dashboard.next_urgent_ticket,
    ):
        assert view(workspace).isEmpty()


def test_cli_inspects_finished_run(finished_run, capsys):
    def run_cli(command: str, *args: str) -> str:
        assert main([command, finished_run.path, *args]) == 0
        return capsys.readouterr().out

    second_entry = finished_run.queue.read().where("queue_position = 2").first()
    assert second_entry.ticket_id in run_cli(
        "queue", "--tier", "high risk", "--limit", "1", "--offset", "1"
    )
    assert str(finished_run.evaluation.read().first().roc_auc) in run_cli(
        "show", "kpis"
    )
    assert "recommended_action" in run_cli("decide", '{"category": "it\'s new"}')
    assert main(["decide", finished_run.path, '{"open_hour": "noon"}']) == 1
    assert "invalid: open_hour" in capsys.readouterr().err


def test_cli_ingests_csv_log_and_exports_csv_results(
    spark, odd_dir, tmp_path, workspace
):
    raw_pdf = (
        data.table(spark, odd_dir, "incident_log")
        .orderBy("line_no")
        .drop("line_no")
        .toPandas()
    )
    raw_pdf.to_csv(tmp_path / "log.csv", index=False)
    assert (
        main(
            [
                "run",
                workspace.path,
                "--log",
                str(tmp_path / "log.csv"),
                "--phases",
                "prepare",
            ]
        )
        == 0
    )
    assert main(["run", workspace.path, "--phases", "discover"]) == 0
    assert main(["export", workspace.path, "transitions", str(tmp_path / "out")]) == 0
    exported_df = spark.read.csv(
        str(tmp_path / "out"), workspace.transitions.read().schema, header=True
    )
    assert_matches_plain_sql(exported_df, "process_bottlenecks", odd_dir)
