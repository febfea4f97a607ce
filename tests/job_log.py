"""Task metrics and query plans captured from Spark's event log for all jobs run by a block of code."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class JobLog:
    """Input record counts per stage, and the physical plan of each query.

    Also tracks the maximum input and shuffle-read records per task in sort-aggregate stages,
    and the maximum shuffle-read records per task in window stages.
    """

    records_by_stage: Counter = field(default_factory=Counter)
    most_sorted_records: int = 0
    most_merged_records: int = 0
    most_windowed_records: int = 0
    plans: list[str] = field(default_factory=list)


@contextmanager
def logged_jobs(spark: SparkSession, folder: Path) -> Iterator[JobLog]:
    """Write an event log to ``folder`` while the block runs. The yielded ``JobLog`` is populated on exit."""
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    log_name = uuid.uuid4().hex
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    spark_context.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield (log := JobLog())
    finally:
        spark_context.listenerBus().waitUntilEmpty(60_000)
        spark_context.removeSparkListener(listener)
        listener.stop()
    sort_aggregate_stages = set()
    window_stages = set()
    for event in map(json.loads, (folder / log_name).read_bytes().splitlines()):
        if "Task Metrics" in event:
            input_records = event["Task Metrics"]["Input Metrics"]["Records Read"]
            log.records_by_stage[event["Stage ID"]] += input_records
            if event["Stage ID"] in sort_aggregate_stages:
                log.most_sorted_records = max(log.most_sorted_records, input_records)
                aggregate_shuffle_records = event["Task Metrics"][
                    "Shuffle Read Metrics"
                ]["Total Records Read"]
                log.most_merged_records = max(
                    log.most_merged_records, aggregate_shuffle_records
                )
            if event["Stage ID"] in window_stages:
                window_shuffle_records = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                log.most_windowed_records = max(
                    log.most_windowed_records, window_shuffle_records
                )
        elif event["Event"].endswith("StageSubmitted"):
            if any(
                "Window" in rdd_info.get("Scope", "")
                for rdd_info in event["Stage Info"]["RDD Info"]
            ):
                window_stages.add(event["Stage Info"]["Stage ID"])
            if any(
                "SortAggregate" in rdd_info.get("Scope", "")
                for rdd_info in event["Stage Info"]["RDD Info"]
            ):
                sort_aggregate_stages.add(event["Stage Info"]["Stage ID"])
        elif event["Event"].endswith("SQLExecutionStart"):
            log.plans.append(event["physicalPlanDescription"])
