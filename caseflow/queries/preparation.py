"""Data preparation queries: ingestion, cleaning, event traces, the case matrix and data quality reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from caseflow.functions.sql import named_columns
from caseflow.operators import cases, cleaning, quality, traces
from caseflow.plans import ingest, phases
from caseflow.queries import data
from caseflow.schema import LOG_COLUMNS
from caseflow.storage.scratch import keeps_only_result, scratch_scope
from caseflow.storage.workspace import Workspace

logger = logging.getLogger(__name__)


def ingest_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports and return every record with its status and, if parseable, its fields."""
    workspace = Workspace.temporary(spark)
    log_df = ingest.import_exports(
        data.table(spark, data_dir, "export_lines"), workspace
    )
    valid_df = log_df.selectExpr(
        "line_no AS line_id", "file_name", "'ok' AS status", *LOG_COLUMNS
    )
    return valid_df.unionByName(
        workspace.rejected_lines.read().drop("line_text"), allowMissingColumns=True
    )


@scratch_scope()
def prepare_cases_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run phase 1 on the CSV exports and return each ticket's intake row with its stored trace row count."""
    workspace = Workspace.temporary(spark)
    phases.prepare(
        ingest.import_exports(data.table(spark, data_dir, "export_lines"), workspace),
        workspace,
    )
    trace_counts_df = (
        workspace.traces.read()
        .groupBy("number")
        .agg(*named_columns(trace_rows="count(*)"))
    )
    return workspace.cases.read().join(trace_counts_df, "number")


def clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the log: normalize nulls, drop corrupt states, parse timestamps and flag linked records."""
    raw_df = data.table(spark, data_dir, "incident_log")
    cleaned_df = cleaning.clean_log(raw_df)
    logger.info(
        "cleaning drops %d corrupt rows", raw_df.filter(cleaning.IS_CORRUPT).count()
    )
    return cleaned_df


def event_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event traces for process mining, with updates numbered chronologically per ticket."""
    return Workspace.temporary(spark).traces.replace(
        traces.event_traces(data.log(spark, data_dir))
    )


def case_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ticket with its intake attributes, SLA outcome, resolution time and resolving group."""
    return cases.case_matrix(data.log(spark, data_dir))


@keeps_only_result
def log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw and cleaned logs by counting rows, tickets, corrupt rows and duplicates."""
    return quality.profile_log(data.table(spark, data_dir, "incident_log"))


def column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unparseable values for each log column, and flag sparse columns."""
    return quality.column_quality(data.table(spark, data_dir, "incident_log"))


def approx_log_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of tickets, callers and assignees, per month and overall."""
    return quality.approx_log_activity(data.log(spark, data_dir))
