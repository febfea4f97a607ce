"""Shared fixtures for Spark sessions and test data."""

from __future__ import annotations

import os
import time
from functools import partial

import pytest
from pyspark.sql import SparkSession

from caseflow.operators.joins import BROADCAST_BYTES_KEY
from caseflow.operators.ordering import MIN_SEGMENT_ROWS_KEY
from caseflow.plans.run import run
from caseflow.queries import (
    dispatching,
    prediction,
    profiling,
    refreshing,
    serving,
    streams,
)
from caseflow.storage.scratch import CHECKPOINT_DIR_KEY
from caseflow.storage.workspace import Workspace
from caseflow.threads import run_concurrently
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Tests run thousands of tiny jobs, and these three settings reduce the per-job overhead.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """A session that forces small inputs through the large-scale code paths, in a time zone with daylight saving."""
    session = spark.newSession()
    session.conf.set(MIN_SEGMENT_ROWS_KEY, "2")
    session.conf.set(BROADCAST_BYTES_KEY, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def finished_run(spark, data_dir, tmp_path_factory):
    """The workspace of a completed pipeline run. Tests must not overwrite its outputs."""
    return run(
        spark, f"{data_dir}/incident_log.parquet", str(tmp_path_factory.mktemp("run"))
    )


def _run_queries_concurrently(spark, data_dir, *queries) -> dict:
    results = run_concurrently(
        spark, *[partial(query, spark, data_dir) for query in queries]
    )
    return {query.__name__: result for query, result in zip(queries, results)}


@pytest.fixture(scope="session")
def modelled(spark, data_dir):
    """Results of the model training queries, keyed by query name. They are slow, so they run concurrently."""
    return _run_queries_concurrently(
        spark,
        data_dir,
        prediction.model_evaluation,
        prediction.boosted_routing,
        prediction.rolling_backtest,
        dispatching.dispatcher_queue,
        serving.score_intake_requests,
        serving.score_new_tickets,
        refreshing.refresh_open_queue,
        streams.stream_score_requests,
    )


@pytest.fixture(scope="session")
def profiled(spark, data_dir):
    """Results of the outlier detection and clustering queries, keyed by query name. These also run concurrently."""
    return _run_queries_concurrently(
        spark,
        data_dir,
        profiling.anomaly_scores,
        profiling.outlier_contrast,
        profiling.workload_clusters,
        profiling.cluster_profile,
        profiling.profile_cases,
    )
