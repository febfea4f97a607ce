"""Import CSV exports, and publish and load pick list catalogs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from caseflow.errors import CaseflowError, InvalidSettingError, MissingColumnsError
from caseflow.operators import catalog, exports
from caseflow.schema import LOG_COLUMNS
from caseflow.sources.csv_files import read_csv
from caseflow.sources.inputs import has_csv_files, read_parquet
from caseflow.storage import files
from caseflow.storage.scratch import materialize, scratch_scope
from caseflow.storage.workspace import Workspace
from caseflow.threads import run_concurrently

logger = logging.getLogger(__name__)

LOG_FORMATS = ("csv", "parquet")


@scratch_scope()
def import_csv_files(path: str, workspace: Workspace) -> DataFrame:
    """Import CSV files with headers as a raw log, quarantining malformed files and records.

    Returns the imported log. Raises if ``path`` is a single file that is rejected, since no input remains.
    """
    parsed = read_csv(workspace.spark, path, LOG_COLUMNS)
    log, rejected_record_count, rejected_file_count = run_concurrently(
        workspace.spark,
        lambda: workspace.imported_log.replace(parsed.records),
        lambda: workspace.rejected_records.replace(parsed.rejected_records).count(),
        lambda: workspace.rejected_files.replace(parsed.rejected_files).count(),
    )
    if rejected_file_count and files.is_file(workspace.spark, path):
        _, reason, columns = workspace.rejected_files.read().first()
        if columns:
            raise MissingColumnsError(
                f"{path} lacks or repeats required columns: {', '.join(columns)}"
            )
        raise CaseflowError(f"{path} is not a readable CSV file: {reason}")
    if rejected_file_count or rejected_record_count:
        logger.warning(
            "%d files and %d records are broken; see rejected_files and rejected_records",
            rejected_file_count,
            rejected_record_count,
        )
    return log


def load_log(
    path: str, workspace: Workspace, log_format: str | None = None
) -> DataFrame:
    """Load the raw log at ``path`` in one of ``LOG_FORMATS``, inferred from the file names by default."""
    if log_format not in (None, *LOG_FORMATS):
        raise InvalidSettingError(
            f"the format of a log is one of: {', '.join(LOG_FORMATS)}"
        )
    is_csv = log_format == "csv" if log_format else has_csv_files(workspace.spark, path)
    return (
        import_csv_files(path, workspace)
        if is_csv
        else read_parquet(workspace.spark, path)
    )


def import_exports(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Write valid CSV export lines as a raw log, quarantine malformed lines, and return the log."""
    log, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.imported_log.replace(exports.parse_valid_lines(lines)),
        lambda: workspace.rejected_lines.replace(exports.find_malformed_lines(lines)),
    )
    return log


def load_catalogs(documents: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the ordered entries of valid catalog documents. Quarantine malformed documents and log a warning."""
    catalogs = catalog.read_catalogs(documents)
    rejected = workspace.rejected_catalogs.replace(
        catalogs.filter("NOT readable").drop("lists", "readable")
    )
    if rejected_count := rejected.count():
        logger.warning(
            "%d catalog documents are unreadable; see %s",
            rejected_count,
            workspace.rejected_catalogs.path,
        )
    return catalog.catalog_entries(catalogs)


def publish_catalog(cases: DataFrame, workspace: Workspace) -> DataFrame:
    """Build pick lists from historical tickets, write them as one JSON document, and return their entries.

    To reconstruct the document, concatenate the output directory's part files in file name order.
    """
    entries = materialize(catalog.build_catalog(cases), "catalog")
    workspace.catalog.save(catalog.catalog_document(entries).write.text)
    return entries
