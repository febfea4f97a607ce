"""The number of rows sorted per task stays bounded, even with few cores relative to the log size."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caseflow.queries import prediction, preparation, profiling, refreshing
from caseflow.schema import INTAKE_TEXT, LOG_SCHEMA
from caseflow.task_sizes import (
    INITIAL_PARTITIONS_KEY,
    MIN_SPLITS_KEY,
    SORT_ROWS_KEY,
    SPLIT_BYTES_KEY,
)
from tests import made_up
from tests.job_log import logged_jobs

UPDATE_COUNT = 1_000


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory):
    """Return a data directory whose synthetic log is padded to 50 MB with an extra column of random bytes."""
    data_dir = made_up.write_data_folder(tmp_path_factory.mktemp("bulky"))
    rng = random.Random(0)
    updates = made_up.numbered(
        [made_up.update(f"INC{n // 5}", n) for n in range(UPDATE_COUNT)]
    )
    padding = pa.array([rng.randbytes(50_000) for _ in updates])
    log_table = made_up.make_arrow_table(updates, LOG_SCHEMA).append_column(
        "noise", padding
    )
    pq.write_table(log_table, f"{data_dir}/incident_log.parquet", row_group_size=20)
    return data_dir


@pytest.mark.parametrize(
    "query",
    [
        prediction.unseen_intake_values,
        prediction.intake_dictionary,
        prediction.intake_leakage_audit,
        preparation.case_matrix,
        profiling.feature_store,
        profiling.profile_cases,
        refreshing.refresh_feature_store,
    ],
)
def test_sorted_rows_per_task_are_bounded(spark, bulky_dir, tmp_path, query):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    with logged_jobs(session, tmp_path) as jobs:
        query(session, bulky_dir).collect()
    assert 0 < jobs.most_sorted_records < UPDATE_COUNT / 2


def test_configured_max_partition_bytes_is_preserved(spark, bulky_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64m")
    assert preparation.case_matrix(session, bulky_dir).count() == UPDATE_COUNT / 5
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "64m"


@pytest.mark.parametrize(
    "query",
    [
        prediction.unseen_intake_values,
        prediction.intake_dictionary,
        prediction.intake_leakage_audit,
        preparation.case_matrix,
        profiling.feature_store,
        profiling.profile_cases,
        refreshing.refresh_feature_store,
    ],
)
def test_merged_rows_per_task_are_bounded_with_one_configured_shuffle_partition(
    spark, bulky_dir, tmp_path, query
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    # The padding column is never shuffled, so partitions are tiny and AQE would otherwise coalesce them all.
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1b")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    with logged_jobs(session, tmp_path) as jobs:
        query(session, bulky_dir).collect()
    assert 0 < jobs.most_merged_records < UPDATE_COUNT / 5 / 2


@pytest.mark.parametrize(
    ("key", "initial"),
    [("spark.sql.shuffle.partitions", None), (INITIAL_PARTITIONS_KEY, "50")],
)
def test_shuffle_partition_count_is_never_lowered(spark, bulky_dir, key, initial):
    session = spark.newSession()
    session.conf.set(key, "50")
    preparation.case_matrix(session, bulky_dir)
    assert session.conf.get(INITIAL_PARTITIONS_KEY, None) == initial


def test_log_sizing_handles_special_characters_in_path(spark, tmp_path):
    (folder := tmp_path / "100% of a+b").mkdir()
    data_dir = made_up.write_data_folder(
        folder, incident_log=made_up.numbered([made_up.update("A")])
    )
    assert preparation.case_matrix(spark, data_dir).count() == 1


@pytest.mark.parametrize(
    "query",
    [
        prediction.intake_dictionary,
        prediction.intake_leakage_audit,
        preparation.case_matrix,
        profiling.feature_store,
        profiling.profile_cases,
        refreshing.refresh_feature_store,
    ],
)
def test_sorted_rows_per_task_are_bounded_with_large_max_split_size(
    spark, bulky_dir, tmp_path, query
):
    session = spark.newSession()
    session.conf.set(MIN_SPLITS_KEY, "1")
    session.conf.set(SPLIT_BYTES_KEY, "128m")
    with logged_jobs(session, tmp_path) as jobs:
        query(session, bulky_dir).collect()
    assert 0 < jobs.most_sorted_records < UPDATE_COUNT / 2


def test_min_split_count_is_never_lowered(spark, bulky_dir):
    session = spark.newSession()
    session.conf.set(MIN_SPLITS_KEY, "50")
    session.conf.set(SPLIT_BYTES_KEY, "128m")
    preparation.case_matrix(session, bulky_dir)
    assert session.conf.get(MIN_SPLITS_KEY) == "50"


def test_leakage_audit_uses_two_aggregates_per_field(spark, odd_dir, tmp_path):
    with logged_jobs(spark, tmp_path) as jobs:
        prediction.intake_leakage_audit(spark, odd_dir)
    aggregate_count = max(
        map(int, re.findall(r"Functions \[(\d+)\]", "".join(jobs.plans)))
    )
    # The two extra aggregates are the opening time and the position of the first update.
    assert aggregate_count == 2 * len(INTAKE_TEXT) + 2


def test_flagging_new_tickets_does_not_broadcast_existing_tickets(
    spark, odd_dir, capsys
):
    refreshing.refresh_feature_store(spark, odd_dir).explain()
    assert re.findall(r"(\w+Join) .*LeftOuter", capsys.readouterr().out) == [
        "SortMergeJoin"
    ]


@pytest.mark.parametrize("split_bytes", [None, "16m", "128m"])
def test_input_splits_are_sized_by_row_count(spark, bulky_dir, tmp_path, split_bytes):
    session = spark.newSession()
    session.conf.set(MIN_SPLITS_KEY, "1")
    session.conf.set(SORT_ROWS_KEY, 100)
    if split_bytes:
        session.conf.set(SPLIT_BYTES_KEY, split_bytes)
    with logged_jobs(session, tmp_path) as jobs:
        dictionary_rows = prediction.intake_dictionary(session, bulky_dir).collect()
    assert 0 < jobs.most_sorted_records <= 200
    assert [row.tickets for row in dictionary_rows] == [UPDATE_COUNT / 5 * 0.8] * len(
        INTAKE_TEXT
    )
    assert session.conf.get(SPLIT_BYTES_KEY) == (split_bytes or "5m")
