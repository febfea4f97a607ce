"""Parse CSV exports line by line, so a malformed line does not affect other records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseflow.functions.csv_text import split_record, strip_bom_and_cr
from caseflow.functions.sql import evaluated_once, is_in
from caseflow.schema import EXPORT_LINES_SCHEMA, LOG_COLUMNS, require_columns

_HEADER = ",".join(LOG_COLUMNS)


def _parse_records(lines: DataFrame) -> DataFrame:
    """Drop blank and header lines and split the rest into ``fields``, which is null if parsing fails."""
    require_columns(lines, EXPORT_LINES_SCHEMA.names, "the export")
    return (
        lines.selectExpr(
            *EXPORT_LINES_SCHEMA.names, f"{strip_bom_and_cr('line_text')} AS record"
        )
        .filter(f"NOT {is_in('record', ['', _HEADER])}")
        .selectExpr("*", evaluated_once(fields=split_record("record")))
    )


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse valid lines into raw log rows, with the line ID as ``line_no``. Missing trailing fields are null."""
    field_exprs = [
        f"nullif(get(fields, {index}), '') AS {name}"
        for index, name in enumerate(LOG_COLUMNS)
    ]
    valid_records = _parse_records(lines).filter(
        f"array_size(fields) <= {len(LOG_COLUMNS)}"
    )
    return valid_records.selectExpr("line_id AS line_no", "file_name", *field_exprs)


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines unchanged, with a ``status`` of 'bad_quotes' or 'too_many_fields'."""
    # Pre-filter: most lines have no quotes or extra commas and can be ruled out without splitting them.
    may_be_malformed = f"""contains(record, '"') OR substring_index(record, ',', {len(LOG_COLUMNS)}) <> record"""
    return (
        _parse_records(lines)
        .filter(may_be_malformed)
        .filter(f"fields IS NULL OR array_size(fields) > {len(LOG_COLUMNS)}")
        .selectExpr(
            *EXPORT_LINES_SCHEMA.names,
            "if(fields IS NULL, 'bad_quotes', 'too_many_fields') AS status",
        )
    )
