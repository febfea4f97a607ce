"""Tests for the physical plans that most affect performance on a large log."""

from __future__ import annotations

import re

import pytest

from caseflow.operators import cases, exports, intake, process
from caseflow.plans.scoring import Scorer
from caseflow.queries import data, mining, preparation


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def large_spark(spark):
    """Return a session that splits the longest trace into segments, as it would on a large log."""
    session = spark.newSession()
    session.conf.set("spark.caseflow.minSegmentRows", "500")
    return session


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_transitions_use_one_pruned_scan_one_sort_and_one_shuffle_of_updates(
    large_spark, data_dir, plan_of
):
    plan = plan_of(process.process_bottlenecks(data.log(large_spark, data_dir)))
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<line_no:bigint,number:string,incident_state:string,sys_updated_at:string>"
    ]
    assert (
        count_plan_nodes(plan, "Sort"),
        count_plan_nodes(plan, "Window"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, 1, 2)
    assert re.search(r"hashpartitioning\(number#\d+, _segment", plan)


def test_case_matrix_partially_aggregates_before_single_shuffle(
    large_spark, data_dir, plan_of
):
    plan = plan_of(cases.case_matrix(data.log(large_spark, data_dir)))
    assert (count_plan_nodes(plan, "Exchange"), count_plan_nodes(plan, "Window")) == (
        1,
        0,
    )
    assert plan.index("partial_min") < plan.index("hashpartitioning")


def test_unused_case_columns_are_pruned(large_spark, data_dir, plan_of):
    plan = plan_of(
        cases.sla_distribution(cases.case_matrix(data.log(large_spark, data_dir)))
    )
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<line_no:bigint,number:string,incident_state:string,sys_updated_at:string,made_sla:string>"
    ]


@pytest.mark.parametrize(
    "query",
    [
        preparation.clean_log,
        preparation.log_profile,
        mining.trace_steps,
        mining.process_features,
        mining.waiting_backlog,
    ],
)
def test_log_queries_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    large_spark, data_dir, plan_of, query
):
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop",
        plan_of(query(large_spark, data_dir)),
    )


def test_wide_projection_codegen_stays_under_jit_method_size_limit(
    spark, data_dir, finished_run, capsys
):
    # The JVM does not JIT-compile methods over 8,000 bytes, so they run several times slower.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    dfs = [
        data.log(session, data_dir),
        preparation.case_matrix(session, data_dir),
        exports.parse_valid_lines(data.table(session, data_dir, "export_lines")),
        intake.validate_requests(data.table(session, data_dir, "intake_requests")),
        Scorer(finished_run).submission_cards(
            data.table(session, data_dir, "new_tickets")
        ),
    ]
    for df in dfs:
        df.explain("codegen")
        assert (
            max(
                map(
                    int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
                )
            )
            < 8_000
        )
