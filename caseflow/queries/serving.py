"""Serving queries for the intake form: pick-list catalogs, request validation and ticket scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import catalog
from caseflow.operators.cases import case_matrix
from caseflow.plans import ingest, scoring
from caseflow.queries import data
from caseflow.storage.scratch import keeps_only_result
from caseflow.storage.workspace import Workspace


def validate_intake_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate JSON requests against the intake fields, apply defaults and quarantine invalid requests."""
    return scoring.check_requests(
        data.table(spark, data_dir, "intake_requests"), Workspace.temporary(spark)
    )


@keeps_only_result
def score_intake_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid intake request with saved models and rules, and return its decision card."""
    requests_df = data.table(spark, data_dir, "intake_requests")
    return scoring.score_requests(requests_df, data.scoring_workspace(spark, data_dir))


@keeps_only_result
def score_new_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-score typed new tickets with saved models and rules, filling in missing fields."""
    tickets_df = data.table(spark, data_dir, "new_tickets")
    return scoring.score_tickets(tickets_df, data.scoring_workspace(spark, data_dir))


@keeps_only_result
def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pick-list catalog from the log and store it as a single JSON document."""
    return ingest.publish_catalog(
        case_matrix(data.log(spark, data_dir)), Workspace.temporary(spark)
    )


def serve_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of every parseable JSON catalog, with categories and subcategories in natural sort order."""
    return ingest.load_catalogs(
        data.table(spark, data_dir, "catalog_docs"), Workspace.temporary(spark)
    )


@keeps_only_result
def catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each new ticket's category, subcategory and location against the current catalog."""
    catalogs = catalog.read_catalogs(data.table(spark, data_dir, "catalog_docs"))
    return catalog.check_against_catalog(
        data.table(spark, data_dir, "new_tickets"), catalogs
    )
