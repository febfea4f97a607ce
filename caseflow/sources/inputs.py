"""Readers for the raw inputs: Parquet tables, text exports, JSON catalogs and file streams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caseflow.errors import MissingInputError
from caseflow.functions.sql import named_columns
from caseflow.operators.joins import LookupTable
from caseflow.operators.ordering import OrderedGroups
from caseflow.operators.scalars import collect_global_aggregates
from caseflow.storage import files
from caseflow.storage.scratch import materialize


def require_input(spark: SparkSession, path: str) -> None:
    """Raise ``MissingInputError`` unless ``path`` matches a file or directory."""
    if not files.glob_exists(spark, path):
        raise MissingInputError(f"there is no input at {path}")


@contextmanager
def _translate_read_errors(spark: SparkSession, path: str) -> Iterator[None]:
    require_input(spark, path)
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise MissingInputError(f"there are no data files in {path}") from None
        raise


def number_in_file_order(df: DataFrame, output_column: str) -> DataFrame:
    """Add a 1-based row number to a file scan, ordered by file path and then by position in the file.

    Generated IDs follow file order only within a split, so they are materialized to scratch storage and
    then offset by the row count of all preceding splits.
    """
    split_keys = ["_file", "_start"]
    indexed_df = materialize(
        df.select(
            "*",
            *named_columns(
                _file="_metadata.file_path",
                _start="_metadata.file_block_start",
                _id="monotonically_increasing_id()",
            ),
        ),
        "records",
    )
    splits = OrderedGroups.computed_once(
        indexed_df.groupBy(*split_keys).agg(
            *named_columns(held="count(*)", last_id="max(_id)")
        ),
        [],
        split_keys,
    )
    offsets_df = splits.with_running_totals(splits.rows, so_far="held").selectExpr(
        *split_keys, "so_far - last_id AS _shift"
    )
    return (
        LookupTable(offsets_df, split_keys)
        .attach(indexed_df)
        .selectExpr(f"_id + _shift AS {output_column}", *df.columns)
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory. Raise ``MissingInputError`` if there are no data files."""
    with _translate_read_errors(spark, path):
        return spark.read.parquet(path)


def has_csv_files(spark: SparkSession, path: str) -> bool:
    """Return whether any file at ``path`` has a '.csv' extension, with or without a compression suffix."""
    with _translate_read_errors(spark, path):
        file_paths = spark.read.format("binaryFile").load(path).inputFiles()
    return any(
        re.search(r"\.csv(\.(gz|bz2|zst))?$", file_path, re.IGNORECASE)
        for file_path in file_paths
    )


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line, with ``line_id``, ``file_name`` and ``line_text``."""
    with _translate_read_errors(spark, path):
        lines_df = spark.read.text(path, lineSep="\n")
    return number_in_file_order(
        lines_df.selectExpr("_metadata.file_name", "value AS line_text"), "line_id"
    )


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each JSON file as one catalog document, using its modification time as ``published_at``."""
    with _translate_read_errors(spark, path):
        text_df = spark.read.text(path, wholetext=True)
    documents_df = text_df.selectExpr(
        "cast(_metadata.file_modification_time AS timestamp_ntz) AS published_at",
        "value AS body",
    )
    return number_in_file_order(documents_df, "catalog_id")


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the existing and newly arriving Parquet files in a directory."""
    require_input(spark, path)
    if files.is_file(spark, path):
        # The file source accepts only directories and globs, so build a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def fingerprint(spark: SparkSession, path: str) -> int | None:
    """Hash the file metadata under ``path`` to detect added, removed or rewritten files without reading them."""
    with _translate_read_errors(spark, path):
        files_df = spark.read.format("binaryFile").load(path)
    return collect_global_aggregates(
        files_df, digest="bit_xor(xxhash64(path, length, modificationTime))"
    )["digest"]
