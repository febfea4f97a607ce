"""Strict reader for CSV files with headers and multiline quoted fields.

Spark's multiline CSV reader processes each file in a single task, assumes one header for all files and silently
repairs malformed quotes. This reader scans line by line, so large files can be split across tasks. A running count
of lines with an odd number of quotes identifies the line breaks that fall inside a quoted field.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from caseflow.functions.csv_text import is_valid_record, split_record
from caseflow.functions.sql import array_of, evaluated_once, identifier, named_columns
from caseflow.operators.joins import LookupTable
from caseflow.operators.ordering import SEGMENT, OrderedGroups
from caseflow.sources.inputs import number_in_file_order, require_input
from caseflow.storage.scratch import materialize


class CsvReadResult(NamedTuple):
    """Parsed records and rejects from a set of CSV files.

    Attributes:
        records: The requested columns as strings, with ``file_name`` and the ``line_no`` on which the record starts,
            numbered across all files in name order. Empty and missing fields are null.
        rejected_records: ``line_no``, ``file_name``, ``record`` and ``reason`` for records with too many fields.
        rejected_files: ``file_name`` and ``reason`` for files rejected entirely: 'empty', 'bad_quotes' or
            'bad_header'. For a bad header, ``columns`` lists the requested columns that are missing or duplicated.
    """

    records: DataFrame
    rejected_records: DataFrame
    rejected_files: DataFrame


def _normalize_file_uri(uri_expr: str) -> str:
    """Build a SQL expression that normalizes a URI, as Spark reports local files as ``file:/`` or ``file:///``."""
    return f"regexp_replace({uri_expr}, '^([^/]+:)/+', '$1/')"


_FILE_NAME = (
    "url_decode(replace(substring_index(file, '/', -1), '+', '%2B')) AS file_name"
)


def _scan_lines(text_df: DataFrame) -> DataFrame:
    """Flag lines that start or end inside quotes, and drop empty lines and line terminators outside quotes."""
    lines_df = text_df.select(
        *named_columns(
            file=_normalize_file_uri("_metadata.file_path"),
            file_size="_metadata.file_size",
            line="value",
        )
    )
    lines_by_file = OrderedGroups(
        number_in_file_order(lines_df, "line_no"), ["file"], ["line_no"]
    )
    quote_parity_expr = (
        """(octet_length(line) - octet_length(replace(line, '"'))) % 2"""
    )
    flagged_df = lines_by_file.with_running_totals(
        lines_by_file.rows, odd_lines=quote_parity_expr, bytes="octet_length(line) + 1"
    ).select(
        "file",
        "line_no",
        *named_columns(
            starts_inside=f"(odd_lines - {quote_parity_expr}) % 2 = 1",
            ends_inside="odd_lines % 2 = 1",
            long_record="(odd_lines + 1) div 2",
            # The text reader strips the 3-byte BOM and does not report whether the trailing newline was missing.
            is_cut_off=f"bytes - file_size IN (1, -2) AND bytes = max(bytes) OVER (PARTITION BY file, {SEGMENT})",
            text=r"if(endswith(line, '\r') AND NOT ends_inside AND NOT is_cut_off, left(line, length(line) - 1), line)",
        ),
    )
    return materialize(
        flagged_df.filter("starts_inside OR text <> ''").drop("is_cut_off"), "lines"
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    concat_lines_expr = (
        r"array_join(sort_array(collect_list(struct(line_no, text))).text, '\n')"
    )
    multiline_records = lines_df.filter("starts_inside OR ends_inside").groupBy(
        "file", "long_record"
    )
    multiline_records = materialize(
        multiline_records.agg(
            *named_columns(line_no="min(line_no)", record=concat_lines_expr)
        ).drop("long_record"),
        "records",
    )
    single_line_records = lines_df.filter("NOT (starts_inside OR ends_inside)")
    return single_line_records.selectExpr("file", "line_no", "text AS record").union(
        multiline_records
    )


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> CsvReadResult:
    """Read ``columns`` from a file, directory or glob. Headers may differ in column order and have extra columns.

    Fields containing a comma, double quote or line break must be fully quoted, with inner quotes doubled. Whitespace
    is not trimmed. Records end with LF or CRLF. Empty lines and a leading byte-order mark (BOM) are skipped.
    """
    require_input(spark, path)
    text_df = spark.read.text(path, lineSep="\n")
    lines_df = _scan_lines(text_df)
    balanced_line_expr = (
        """if(starts_inside, '"', '') || text || if(ends_inside, '"', '')"""
    )
    is_malformed_expr = f"any(NOT {is_valid_record(balanced_line_expr)}) OR max_by(ends_inside, line_no)"
    file_status_df = materialize(
        lines_df.groupBy("file").agg(
            *named_columns(is_broken=is_malformed_expr, line_no="min(line_no)")
        ),
        "files",
    )
    malformed_files = LookupTable(
        file_status_df.filter("is_broken").drop("line_no"), ["file"]
    )
    records_df = _assemble_records(malformed_files.attach(lines_df, "anti"))

    required_columns_expr = array_of(columns)
    headers_df = LookupTable(file_status_df.select("line_no"), ["line_no"]).matching(
        records_df
    )
    layouts_df = headers_df.selectExpr(
        "*", _FILE_NAME, evaluated_once(names=split_record("record"))
    ).select(
        "file",
        "file_name",
        *named_columns(
            header_no="line_no",
            width="size(names)",
            places=f"transform({required_columns_expr}, name -> int(array_position(names, name)) - 1)",
            columns=f"filter({required_columns_expr}, name -> size(array_remove(names, name)) <> size(names) - 1)",
        ),
    )
    header_lookup = LookupTable(layouts_df, ["file"])
    data_rows_df = header_lookup.attach(records_df, "inner").filter(
        "size(columns) = 0 AND line_no > header_no"
    )
    data_rows_df = data_rows_df.selectExpr(
        "*", evaluated_once(fields=split_record("record"))
    )

    input_files_df = spark.createDataFrame(
        pa.table({"uri": pa.array(text_df.inputFiles(), pa.string())})
    )
    reason_expr = "CASE WHEN is_broken THEN 'bad_quotes' WHEN columns IS NULL THEN 'empty' ELSE 'bad_header' END"
    # Extracting each field separately would generate too much code for the JIT compiler.
    cells_expr = evaluated_once(
        cells="transform(places, place -> nullif(get(fields, place), ''))"
    )
    column_exprs = [
        f"get(cells, {i}) AS {identifier(name)}" for i, name in enumerate(columns)
    ]
    return CsvReadResult(
        data_rows_df.filter("size(fields) <= width")
        .selectExpr("*", cells_expr)
        .selectExpr("line_no", "file_name", *column_exprs),
        # Check for extra commas first, which rules out most records without splitting them.
        data_rows_df.filter(
            "substring_index(record, ',', width) <> record AND size(fields) > width"
        ).selectExpr("line_no", "file_name", "record", "'too_many_fields' AS reason"),
        input_files_df.selectExpr(f"{_normalize_file_uri('uri')} AS file")
        .join(header_lookup.table, "file", "left")
        .join(malformed_files.table, "file", "left")
        .filter("columns IS NULL OR size(columns) > 0")
        .selectExpr(_FILE_NAME, f"{reason_expr} AS reason", "columns"),
    )
