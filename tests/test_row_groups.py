"""Tests that each task sorts a bounded number of rows, even when the log file is not splittable."""

from __future__ import annotations

from fractions import Fraction

import pytest

from caseflow.operators.ordering import MIN_SEGMENT_ROWS_KEY
from caseflow.operators.quantiles import exact_quantile
from caseflow.operators.traces import steps
from caseflow.queries import data, preparation, profiling
from caseflow.task_sizes import SORT_ROWS_KEY
from tests import made_up
from tests.compare import assert_same_rows, collect_rows
from tests.job_log import logged_jobs

UPDATES, SORT_ROWS = 3_000, 100


@pytest.fixture(scope="module")
def unsplittable_dir(tmp_path_factory):
    """Write a skewed synthetic log as a single row group. One ticket has a third of all updates."""
    updates = [
        made_up.update(
            f"INC{i // 9}" if i % 3 else "standing",
            i % 500,
            group=f"Team {i % 7}",
            category=f"Net {i}",
        )
        for i in range(UPDATES)
    ]
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("unsplittable"), incident_log=made_up.numbered(updates)
    )


@pytest.fixture
def tight_spark(spark):
    session = spark.newSession()
    session.conf.set(SORT_ROWS_KEY, SORT_ROWS)
    return session


def test_large_row_group_is_repartitioned_before_sort(
    spark, tight_spark, unsplittable_dir, tmp_path
):
    # The partial aggregates are so small that AQE would coalesce them into a single task.
    tight_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with logged_jobs(tight_spark, tmp_path) as jobs:
        actual = collect_rows(preparation.case_matrix(tight_spark, unsplittable_dir))
    assert 0 < max(jobs.most_sorted_records, jobs.most_merged_records) <= 2 * SORT_ROWS
    assert_same_rows(preparation.case_matrix(spark, unsplittable_dir), actual)


def test_trace_window_rows_per_task_are_bounded(
    spark, tight_spark, unsplittable_dir, tmp_path
):
    tight_spark.conf.set(MIN_SEGMENT_ROWS_KEY, 10)
    with logged_jobs(tight_spark, tmp_path) as jobs:
        actual = collect_rows(profiling.feature_store(tight_spark, unsplittable_dir))
    assert 0 < jobs.most_windowed_records <= 3 * SORT_ROWS
    assert_same_rows(profiling.feature_store(spark, unsplittable_dir), actual)


@pytest.mark.parametrize("segment_rows", [10, UPDATES])
def test_bounding_trace_task_size_adds_no_extra_shuffle(
    tight_spark, unsplittable_dir, capsys, segment_rows
):
    tight_spark.conf.set(MIN_SEGMENT_ROWS_KEY, segment_rows)
    steps(data.log(tight_spark, unsplittable_dir)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.parametrize("tickets", [30_001, 90_001])
def test_exact_quantile_sort_size_stays_bounded_as_input_grows(
    tight_spark, tmp_path, tickets
):
    tight_spark.conf.set("spark.sql.shuffle.partitions", 1)
    tight_spark.conf.set(MIN_SEGMENT_ROWS_KEY, 10)
    tight_spark.conf.set(SORT_ROWS_KEY, 1_000)
    scores_df = tight_spark.range(tickets, numPartitions=2).selectExpr(
        "id", "double(id) AS score"
    )
    with logged_jobs(tight_spark, tmp_path) as jobs:
        assert (
            exact_quantile(scores_df, "score", "id", Fraction(97, 100))
            == (tickets - 1) * 97 // 100
        )
    assert 0 < jobs.most_windowed_records <= 1_000
