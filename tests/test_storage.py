"""Tests for versioned tables, scratch storage, and file readers and writers."""

from __future__ import annotations

import csv
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from caseflow.errors import CaseflowError, MissingInputError
from caseflow.plans.ingest import import_exports
from caseflow.queries import prediction
from caseflow.schema import LOG_COLUMNS
from caseflow.sources import inputs
from caseflow.sources.sinks import export
from caseflow.storage import files, tables
from caseflow.storage.scratch import CHECKPOINT_DIR_KEY, materialize, scratch_scope
from caseflow.threads import run_concurrently
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import make_df

KEY_VALUE_SCHEMA = "id bigint, value string"


@pytest.fixture
def table(spark, tmp_path):
    return tables.Table(spark, str(tmp_path / "table"))


def test_missing_table_raises_or_reads_as_empty(table):
    with pytest.raises(MissingInputError):
        table.read()
    assert table.read_or_empty(KEY_VALUE_SCHEMA).dtypes == [
        ("id", "bigint"),
        ("value", "string"),
    ]
    assert table.read_or_empty(KEY_VALUE_SCHEMA).isEmpty()


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]))
    failing_df = spark.range(4).selectExpr(
        "id", "if(id = 3, raise_error('lost'), 'new') AS value"
    )
    for write in (table.replace, table.append, lambda df: table.upsert(df, ["id"])):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert collect_rows(table.read()) == [(1, "old")]
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(2, "new")]))
    assert collect_rows(tables.Table(spark, table.path).read()) == [(2, "new")]
    assert collect_rows(table.read(1)) == [(1, "old")]


@pytest.mark.parametrize(
    "pending_share",
    [pytest.param(0, id="rewriting"), pytest.param(1_000, id="merging changes")],
)
def test_upserts_and_deletes_match_dict_semantics_across_compactions(
    spark, table, monkeypatch, pending_share
):
    monkeypatch.setattr(tables, "MAX_PENDING_SHARE", pending_share)
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    rng, expected = random.Random(0), {}
    for batch_id in range(7):
        deleted_ids, upserts = rng.sample(range(8), 3), dict.fromkeys(
            rng.sample(range(8), 3), f"turn {batch_id}"
        )
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, list(upserts.items())),
            ["id"],
            delete=make_df(spark, "id bigint", [(n,) for n in deleted_ids]),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_ids
        } | upserts
        assert_same_rows(table.read(), expected.items())
    filtered_df = table.read(only=lambda df: df.filter("value < 'turn 5'"))
    assert_same_rows(
        filtered_df,
        [(key, value) for key, value in expected.items() if value < "turn 5"],
    )
    obsolete = table.obsolete_folders(table.version)
    assert obsolete and not any(
        folder in file for folder in obsolete for file in table.read().inputFiles()
    )


def test_adopted_files_are_never_copied_or_marked_obsolete(spark, table, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "given"))
    table.adopt(str(tmp_path / "given"), make_df(spark, KEY_VALUE_SCHEMA, []).schema)
    assert not list(Path(table.path).glob("data-*"))
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(1, "changed")]), ["id"])
    assert_same_rows(table.read(), [(0, None), (1, "changed")])
    upsert_folder = table.folder
    table.replace(table.read())
    assert table.obsolete_folders(table.version) == [upsert_folder]


def test_append_new_skips_existing_ids_across_compactions(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_APPENDS", 2)
    for batch_id in range(6):
        table.append_new(
            make_df(
                spark, KEY_VALUE_SCHEMA, [(batch_id + 1, "first"), (batch_id, "again")]
            ),
            "id",
        )
    assert_same_rows(table.read(), [(0, "again"), *[(n, "first") for n in range(1, 7)]])
    assert_same_rows(table.written_since(3), [(n, "first") for n in range(4, 7)])


def test_published_file_is_never_overwritten(spark, tmp_path):
    files.publish_text(spark, str(tmp_path / "record"), "first é")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, str(tmp_path / "record"), "second")
    assert files.read_text(spark, str(tmp_path / "record")) == "first é"


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    stored_df = materialize(session.range(3), "numbers")
    with scratch_scope():
        run_concurrently(
            session,
            lambda: materialize(stored_df, "copy"),
            lambda: materialize(stored_df, "copy"),
        )
        assert len(list(tmp_path.iterdir())) == 3
    assert len(list(tmp_path.iterdir())) == 1
    assert stored_df.count() == 3


def test_query_leaves_only_its_result_in_scratch_storage(spark, odd_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    result_df = prediction.breach_roc_auc(session, odd_dir)
    (folder,) = tmp_path.iterdir()
    assert (
        all(folder.name in file for file in result_df.inputFiles())
        and result_df.count() == 1
    )


def test_import_exports_rejects_malformed_lines_and_is_idempotent(
    spark, tmp_path, workspace
):
    # Synthetic data; the last three lines are intentionally malformed.
    lines = [
        ",".join(LOG_COLUMNS),
        'A,"say ""hi"", twice",\\, ? ,""',
        "",
        '"' + 'x""' * 50_000 + '"',
        'B,"open',
        'C,a"b',
        "," * 22,
    ]
    (tmp_path / "desk.csv").write_text(
        "\N{BYTE ORDER MARK}" + "\r\n".join(lines), encoding="utf-8"
    )
    for _ in range(2):
        log_df = import_exports(
            inputs.read_export_lines(spark, str(tmp_path / "desk.csv")), workspace
        )
    assert_same_rows(
        log_df,
        [
            (2, "desk.csv", "A", 'say "hi", twice', "\\", " ? ", *[None] * 18),
            (4, "desk.csv", 'x"' * 50_000, *[None] * 21),
        ],
    )
    assert_same_rows(
        workspace.rejected_lines.read(),
        [
            (5, "desk.csv", 'B,"open\r', "bad_quotes"),
            (6, "desk.csv", 'C,a"b\r', "bad_quotes"),
            (7, "desk.csv", "," * 22, "too_many_fields"),
        ],
    )


def test_csv_export_round_trips_and_rejects_existing_directory(spark, tmp_path):
    df = make_df(spark, KEY_VALUE_SCHEMA, [(1, ' a "quoted", text ')]).coalesce(1)
    output_dir = tmp_path / "out"
    export(df, str(output_dir), "csv")
    assert list(csv.reader(next(Path(output_dir).glob("*.csv")).open())) == [
        ["id", "value"],
        ["1", ' a "quoted", text '],
    ]
    with pytest.raises(CaseflowError, match="exists"):
        export(df, str(output_dir), "csv")
