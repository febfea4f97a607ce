"""Data quality reports for the event log: dropped rows, missing values and activity volume."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseflow.functions.numbers import compare_ratio, total
from caseflow.functions.sql import named_columns
from caseflow.functions.text import is_present, null_if_missing
from caseflow.functions.times import month_label, parse_log_time
from caseflow.operators.cleaning import IS_CORRUPT, require_log_columns
from caseflow.operators.joins import LookupTable
from caseflow.operators.scalars import with_global_aggregates
from caseflow.schema import LOG_COLUMNS, TIME_COLUMNS

# A column is sparse if more than this fraction of its values is missing.
SPARSE_SHARE = 0.98

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a standard error below 1%.
_SKETCH_BITS = 14


def cleaning_report(raw_log: DataFrame) -> DataFrame:
    """Return a single row reconciling raw and cleaned row counts. Reads only two columns."""
    require_log_columns(raw_log)
    by_ticket = raw_log.groupBy(*named_columns(ticket=null_if_missing("number")))
    return by_ticket.agg(
        *named_columns(raw="count(*)", corrupt=f"count_if({IS_CORRUPT})")
    ).agg(
        *named_columns(
            raw_rows=total("raw"),
            raw_tickets="count(ticket)",
            corrupt_rows=total("corrupt"),
            clean_rows=total("raw - corrupt"),
            tickets="count_if(ticket IS NOT NULL AND raw > corrupt)",
            rows_without_number=total("if(ticket IS NULL, raw - corrupt, 0)"),
        )
    )


def profile_log(raw_log: DataFrame) -> DataFrame:
    """Return ``cleaning_report`` with an exact count of duplicate rows, compared on all log columns.

    A row with a unique hash cannot be a duplicate, so only hashes are shuffled for the whole log.
    Full rows are shuffled only when their hash occurs more than once.
    """
    report = cleaning_report(raw_log)
    hashed = raw_log.selectExpr("*", f"xxhash64({', '.join(LOG_COLUMNS)}) AS digest")
    duplicate_hashes = LookupTable(
        hashed.groupBy("digest").count().filter("count > 1").select("digest"),
        ["digest"],
    )
    row_counts = (
        duplicate_hashes.matching(hashed)
        .groupBy(*LOG_COLUMNS)
        .agg(*named_columns(copies="count(*)"))
    )
    return with_global_aggregates(
        report, row_counts, repeated_updates=total("copies - 1")
    )


def column_quality(raw_log: DataFrame) -> DataFrame:
    """Count missing, unparsable and usable values per log column, excluding corrupt rows."""
    require_log_columns(raw_log)

    def build_counts_expr(column: str) -> str:
        present_count = f"count_if({is_present(column)})"
        usable_count = (
            f"count({parse_log_time(column)})"
            if column in TIME_COLUMNS
            else present_count
        )
        return f"struct('{column}' AS column_name, count(*) - {present_count} AS missing, {usable_count} AS usable)"

    return (
        raw_log.filter(f"NOT {IS_CORRUPT}")
        .agg(
            *named_columns(
                kept="count(*)",
                counts=f"array({', '.join(map(build_counts_expr, LOG_COLUMNS))})",
            )
        )
        .selectExpr("kept", "inline(counts)")
        .select(
            "column_name",
            *named_columns(
                missing_cells="missing",
                unparsable_cells="kept - missing - usable",
                usable_cells="usable",
                missing_share="try_divide(missing, kept)",
                is_sparse=compare_ratio("missing", "kept", ">", SPARSE_SHARE),
            ),
        )
    )


def approx_log_activity(log: DataFrame) -> DataFrame:
    """Count updates and approximate distinct tickets, callers and assignees, per month and overall ('ALL').

    The log is scanned once: the overall row merges the monthly sketches.
    """
    distinct_columns = {
        "tickets": "number",
        "callers": "caller_id",
        "assignees": "assigned_to",
    }
    sketches = {
        name: f"hll_sketch_agg({column}, {_SKETCH_BITS})"
        for name, column in distinct_columns.items()
    }
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}, true))"
        for name in distinct_columns
    }
    total_placeholder = log.sparkSession.sql("SELECT 'ALL' AS update_month")
    return (
        log.groupBy(*named_columns(first_day="trunc(date(sys_updated_at), 'month')"))
        .agg(*named_columns(updates="count(*)", **sketches))
        .selectExpr(
            "*", f"explode(array({month_label('first_day')}, 'ALL')) AS update_month"
        )
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("update_month")
        .agg(*named_columns(updates=total("updates"), **estimates))
    )
