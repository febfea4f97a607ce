"""Shared data loading and setup helpers for queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators.baseline import HISTORY_COLUMNS
from caseflow.operators.cases import build_feature_store, case_matrix
from caseflow.operators.cleaning import clean_log
from caseflow.operators.rules import ITEM_SOURCE_COLUMNS
from caseflow.operators.split import temporal_split
from caseflow.plans import phases
from caseflow.schema import INTAKE_FIELDS
from caseflow.sources.inputs import read_parquet
from caseflow.storage.scratch import materialize
from caseflow.storage.workspace import Workspace
from caseflow.threads import run_concurrently


def path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    return read_parquet(spark, path(data_dir, name))


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the incident log."""
    return clean_log(table(spark, data_dir, "incident_log"))


def _materialize_columns(tickets: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Materialize only ``number`` and ``columns``, so that unused log columns are pruned from the scan."""
    return materialize(tickets.selectExpr("number", *dict.fromkeys(columns)), "tickets")


def cases(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return ``number`` and the given case matrix columns, materialized for reuse."""
    return _materialize_columns(case_matrix(log(spark, data_dir)), columns)


def features(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return ``number`` and the given feature store columns, materialized for reuse."""
    return _materialize_columns(build_feature_store(log(spark, data_dir)), columns)


def split_cases(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return ``cases`` with each ticket's ``opened_at`` and temporal train/test split label."""
    return temporal_split(cases(spark, data_dir, "opened_at", *columns))


def train_and_mine_rules(
    data_dir: str,
    workspace: Workspace,
    columns: Iterable[str],
    train_fn: Callable[[DataFrame, Workspace], object],
) -> None:
    """Concurrently write the breach rules and call ``train_fn`` on split tickets with outcomes and ``columns``."""
    ticket_features = features(
        workspace.spark,
        data_dir,
        "opened_at",
        *HISTORY_COLUMNS,
        *ITEM_SOURCE_COLUMNS,
        *columns,
    )
    run_concurrently(
        workspace.spark,
        lambda: train_fn(temporal_split(ticket_features), workspace),
        lambda: phases.store_rules(ticket_features, workspace),
    )


def scoring_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a temporary workspace with saved models and rules built only from the incident log."""
    workspace = Workspace.temporary(spark)
    train_and_mine_rules(data_dir, workspace, INTAKE_FIELDS, phases.store_models)
    return workspace
