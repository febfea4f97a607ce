"""Tests for CSV ingestion and CSV reports. All files are synthetic, and several are deliberately malformed."""

from __future__ import annotations

import csv
import gzip
import re
from pathlib import Path

import pytest

from caseflow.errors import MissingColumnsError, MissingInputError
from caseflow.operators.process import TRANSITIONS_SCHEMA
from caseflow.operators.queue import QUEUE_SCHEMA
from caseflow.operators.rules import RULES_SCHEMA
from caseflow.plans.handouts import read_csv_reports, write_csv_reports
from caseflow.plans.ingest import load_log
from caseflow.plans.run import csv_run_summary, run_from_csv, run_summary
from caseflow.queries import data, dispatching
from caseflow.schema import LOG_COLUMNS
from caseflow.sources.csv_files import read_csv
from caseflow.storage.workspace import Workspace
from tests import made_up
from tests.compare import assert_same_rows, collect_rows, run_plain_sql
from tests.made_up import make_df


def parsed(folder: str) -> list[list[list[str]]]:
    """Parse each part file of a report with Python's CSV reader."""
    parts = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file)))
    return parts


def test_read_csv_parses_strictly_with_per_file_headers(strained_spark, tmp_path):
    file_contents = {
        "1 first+.csv": '\ufeffa,b\r\n\r\n"two\r\n\nlines, ""quoted""", \\ \r\nshort\r\n1,2,\r\n"",""""\r\n',
        "2.csv": '\n"b","note\nmore",a\n"x\n","a,b\nINC1,pasted","\ny"\nlast,,no line end',
        "3-header-only.csv": "a,b",
        "4-empty.csv": "",
        "5-blank.csv": "\r\n\n",
        "6-cut-off.csv": 'a,b\n1,2\n3,"cut\noff',
        "7-stray-quotes.csv": 'a,b\n5" disk,1\n3" disk,2\n',
        "8-lone-return.csv": "a,b\n1,2\r",
        "9-lacking.csv": "a,B\n1,2\n",
        "9-repeating.csv": "a,b,a\n1,2,3\n",
    }
    for name, content in file_contents.items():
        (tmp_path / name).write_bytes(content.encode())
    result = read_csv(strained_spark, str(tmp_path), ["a", "b"])
    assert collect_rows(result.records.orderBy("line_no")) == [
        (3, "1 first+.csv", 'two\r\n\nlines, "quoted"', " \\ "),
        (6, "1 first+.csv", "short", None),
        (8, "1 first+.csv", None, '"'),
        (12, "2.csv", "\ny", "x\n"),
        (16, "2.csv", "no line end", "last"),
    ]
    assert collect_rows(result.rejected_records) == [
        (7, "1 first+.csv", "1,2,", "too_many_fields")
    ]
    assert_same_rows(
        result.rejected_files,
        [
            ("4-empty.csv", "empty", None),
            ("5-blank.csv", "empty", None),
            ("6-cut-off.csv", "bad_quotes", None),
            ("7-stray-quotes.csv", "bad_quotes", None),
            ("8-lone-return.csv", "bad_quotes", None),
            ("9-lacking.csv", "bad_header", ["b"]),
            ("9-repeating.csv", "bad_header", ["a"]),
        ],
    )


def test_line_numbers_follow_input_order_across_files_and_splits(spark, tmp_path):
    rows = [
        [row.get(name) or None for name in LOG_COLUMNS]
        for row in made_up.make_edge_case_tables()["incident_log"]
    ]
    (folder := tmp_path / "log").mkdir()
    parts = [
        (open, "a.csv", rows[:5]),
        (open, "b.csv", rows[5:1500]),
        (gzip.open, "c.csv.gz", rows[1500:]),
    ]
    for opener, name, part in parts:
        with opener(folder / name, "wt", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows(
                [["surplus", *LOG_COLUMNS], *[["x\n" * 40, *row] for row in part]]
            )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    log = load_log(str(folder), Workspace(session, str(tmp_path / "out")))
    assert collect_rows(log.orderBy("line_no").select(*LOG_COLUMNS)) == list(
        map(tuple, rows)
    )
    assert log.select("line_no").distinct().count() == len(rows)


def test_column_projection_codegen_stays_under_jit_method_size_limit(
    spark, tmp_path, capsys
):
    (tmp_path / "log.csv").write_text(",".join(LOG_COLUMNS) + "\nA,New\n")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    read_csv(session, str(tmp_path), LOG_COLUMNS).records.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_missing_inputs_and_columns_raise_descriptive_errors(tmp_path, workspace):
    for name in ("absent.csv", "absent.parquet"):
        with pytest.raises(MissingInputError, match=name):
            load_log(str(tmp_path / name), workspace)
    (tmp_path / "short.csv").write_text("number,incident_state\nA,New\n")
    with pytest.raises(MissingColumnsError, match="assignment_group"):
        load_log(str(tmp_path / "short.csv"), workspace)


def test_csv_run_matches_parquet_run(spark, data_dir, tmp_path, finished_run):
    raw = (
        data.table(spark, data_dir, "incident_log")
        .orderBy("line_no")
        .drop("line_no")
        .toPandas()
    )
    (folder := tmp_path / "log").mkdir()
    raw[:20_000].assign(work_note='called twice,\n"no answer"').to_csv(
        folder / "a.csv", index=False, lineterminator="\r\n"
    )
    raw[20_000:].iloc[:, ::-1].to_csv(
        folder / "b.csv", index=False, lineterminator="\r\n"
    )
    workspace = run_from_csv(spark, str(folder), str(tmp_path / "out"))

    summary = csv_run_summary(workspace).first().asDict()
    features = run_plain_sql("feature_store", data_dir).df()
    assert summary == run_summary(finished_run).first().asDict() | {
        "rejected_files": 0,
        "rejected_records": 0,
        "raw_rows": len(raw),
        "breached_tickets": features.is_breached.sum(),
        "total_handoffs": features.total_handoffs.sum(),
    }
    exported_ids = [
        row[0]
        for part in parsed(f"{workspace.handouts.folder}/live_dispatcher_queue.csv")
        for row in part[1:]
    ]
    assert exported_ids == [
        row.ticket_id
        for row in finished_run.queue.read().orderBy("queue_position").collect()
    ]


def test_csv_reports_round_trip_in_order(spark, data_dir):
    actual = dispatching.export_handouts(spark, data_dir)
    fields = actual.columns[2:]
    for name, query, order_by, columns in [
        ("live_dispatcher_queue.csv", "history_queue", "queue_position", fields[:7]),
        ("root_cause_rules.csv", "root_cause_rules", "rule_order", fields[7:13]),
        (
            "process_bottlenecks.csv",
            "process_bottlenecks",
            "-frequency, incident_state, next_state",
            fields[12:],
        ),
    ]:
        projection = ", ".join(
            field if field in columns else "NULL" for field in fields
        )
        expected = (
            run_plain_sql(query, data_dir).order(order_by).select(projection).fetchall()
        )
        assert_same_rows(
            actual.where(actual.file_name == name),
            [(name, n, *row) for n, row in enumerate(expected, 1)],
        )


def test_csv_reports_preserve_special_characters_write_header_when_empty_and_overwrite(
    spark, workspace
):
    states = [
        " padded ",
        'a "b", c',
        "back\\slash\\",
        "lone\rreturn",
        "two\r\nlines\n",
        "#1",
        "Réseau 😀",
    ]
    rows = [
        (state, "Closed", 9 - n, None if n == 1 else 0.1 + 0.2)
        for n, state in enumerate(states)
    ]
    workspace.queue.replace(make_df(spark, QUEUE_SCHEMA, []))
    workspace.rules.replace(make_df(spark, RULES_SCHEMA, []))
    for version in (rows[:1], rows[::-1]):
        workspace.transitions.replace(make_df(spark, TRANSITIONS_SCHEMA, version))
        folder = write_csv_reports(workspace)
    assert parsed(f"{folder}/root_cause_rules.csv") == [
        [["Antecedent", "Consequent", "Support", "Confidence", "Lift", "Frequency"]]
    ]
    assert [
        row[0]
        for part in parsed(f"{folder}/process_bottlenecks.csv")
        for row in part[1:]
    ] == states
    assert (
        collect_rows(
            read_csv_reports(workspace)
            .orderBy("record_no")
            .select(*workspace.transitions.read().columns)
        )
        == rows
    )
