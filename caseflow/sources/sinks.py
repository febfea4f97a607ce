"""File exports for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseflow.errors import CaseflowError
from caseflow.storage import files

# Writer options by format. CSV output is spreadsheet-compatible and preserves whitespace.
EXPORT_FORMATS = {
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    },
    "json": {"ignoreNullFields": False},
    "parquet": {},
}


def export(df: DataFrame, output_dir: str, file_format: str) -> None:
    """Write ``df`` to ``output_dir``, which must not already exist."""
    if files.exists(df.sparkSession, output_dir):
        raise CaseflowError(f"{output_dir} exists already; name a new folder")
    df.write.format(file_format).options(**EXPORT_FORMATS[file_format]).save(output_dir)
