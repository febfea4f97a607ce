"""CSV reports of the queue, rules and transitions for spreadsheet users."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from caseflow.functions.sql import literal
from caseflow.operators.ordering import OrderedGroups
from caseflow.operators.process import TRANSITION_ORDER
from caseflow.sources.csv_files import read_csv
from caseflow.sources.sinks import export
from caseflow.storage.workspace import Workspace
from caseflow.threads import run_concurrently

# Sort keys for the stored tables that have a defined row order.
TABLE_SORT_KEYS = {
    "traces": ("number IS NULL", "number", "step", "line_no"),
    "transitions": TRANSITION_ORDER,
    "rules": ("rule_order",),
    "queue": ("queue_position",),
}


class CsvReport(NamedTuple):
    """A report's file name, source table and headers. Headers match the table's columns case-insensitively."""

    name: str
    table: str
    headings: tuple[str, ...]


CSV_REPORTS = (
    CsvReport(
        "live_dispatcher_queue.csv",
        "queue",
        (
            "Ticket_ID",
            "Category",
            "Priority",
            "Breach_Risk",
            "Risk_Tier",
            "Recommended_Action",
            "Explainable_Reason",
        ),
    ),
    CsvReport(
        "root_cause_rules.csv",
        "rules",
        ("Antecedent", "Consequent", "Support", "Confidence", "Lift", "Frequency"),
    ),
    CsvReport(
        "process_bottlenecks.csv",
        "transitions",
        ("incident_state", "next_state", "frequency", "avg_duration_hrs"),
    ),
)


def read_sorted_table(workspace: Workspace, table: str) -> DataFrame:
    """Read a stored table, sorting it if it has an entry in ``TABLE_SORT_KEYS``."""
    df = workspace.tables[table].read()
    return (
        df.orderBy(*map(expr, TABLE_SORT_KEYS[table]))
        if table in TABLE_SORT_KEYS
        else df
    )


def write_csv_reports(workspace: Workspace) -> str:
    """Overwrite all three CSV reports together and return the output directory.

    Each report is a directory of part files ordered by name. Every part has a header, even if there are no records.
    """

    def write_report(report: CsvReport, output_dir: str) -> None:
        df = read_sorted_table(workspace, report.table).select(
            *map(str.lower, report.headings)
        )
        export(df.toDF(*report.headings), f"{output_dir}/{report.name}", "csv")

    def write_all_reports(output_dir: str) -> None:
        run_concurrently(
            workspace.spark,
            *[partial(write_report, report, output_dir) for report in CSV_REPORTS],
        )

    workspace.handouts.save(write_all_reports)
    return workspace.handouts.folder


def read_csv_reports(workspace: Workspace) -> DataFrame:
    """Read and union the CSV reports, cast to their source table types, with ``file_name`` and ``record_no`` added."""

    def read_report(report: CsvReport) -> DataFrame:
        records = read_csv(
            workspace.spark,
            f"{workspace.handouts.folder}/{report.name}",
            report.headings,
        ).records
        dtypes = dict(workspace.tables[report.table].read().dtypes)
        cast_exprs = [
            f"cast({header} AS {dtypes[header.lower()]}) AS {header.lower()}"
            for header in report.headings
        ]
        numbered = OrderedGroups.computed_once(records, [], ["line_no"]).numbered(
            "record_no"
        )
        return numbered.selectExpr(
            f"{literal(report.name)} AS file_name", "record_no", *cast_exprs
        )

    report_dfs = run_concurrently(
        workspace.spark, *[partial(read_report, report) for report in CSV_REPORTS]
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs)
