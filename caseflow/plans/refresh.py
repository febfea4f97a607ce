"""Incrementally refresh stored results from batches of new, late-arriving and corrected log lines.

Each batch is merged into the stored log. Every derived table records the last log version it
processed and recomputes only the tickets changed since then. Each step is therefore idempotent
and safe to restart after an interruption, and tables can be refreshed on different schedules.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from caseflow.functions.sql import named_columns
from caseflow.functions.text import is_present
from caseflow.operators import cases, process
from caseflow.operators.cleaning import clean_log, require_log_columns
from caseflow.operators.decisions import DecisionPolicy
from caseflow.operators.joins import LookupTable
from caseflow.operators.key_ranges import KeySetFilter
from caseflow.operators.scalars import collect_global_aggregates
from caseflow.operators.traces import UPDATE_COLUMNS, steps
from caseflow.plans.scoring import Scorer
from caseflow.schema import LOG_COLUMNS, LOG_SCHEMA, require_columns
from caseflow.sources.inputs import read_parquet
from caseflow.storage.scratch import materialize, scratch_scope
from caseflow.storage.tables import Table
from caseflow.storage.workspace import Workspace
from caseflow.threads import run_concurrently

# Transforms cleaned log lines into one row per ticket.
TicketTransform = Callable[[DataFrame], DataFrame]

# The added columns are null until a feed message upserts the line. ``previous_number`` is its prior ticket number.
_MERGED_SCHEMA = (
    StructType(list(LOG_SCHEMA))
    .add("feed_id", "long")
    .add("is_inserted", "boolean")
    .add("previous_number", "string")
)

# The log is sorted by ticket, so these columns are also indexed by line number to look up the rows to overwrite.
_INDEX_COLUMNS = ("line_no", "number", "feed_id", "is_inserted")


def _refresh_line_index(workspace: Workspace) -> Table:
    """Sync the line index with the log and return it. Runs before every merge, so it lags by at most one merge."""
    log = workspace.merged_log
    index = workspace.line_index
    indexed_version = index.notes.get("log_version")
    version = log.version
    if indexed_version != version:
        changes = log.written_since(indexed_version) if indexed_version else None
        if changes is None:
            index.replace(
                log.read(version).select(*_INDEX_COLUMNS), log_version=version
            )
        else:
            index.upsert(
                changes.select(*_INDEX_COLUMNS), ["line_no"], log_version=version
            )
    return index


def store_log(raw: DataFrame, workspace: Workspace) -> None:
    """Reset the merged log to a copy of a raw log, sorted so that refreshes can skip unaffected data."""
    require_log_columns(raw)
    workspace.merged_log.replace(raw.select(*LOG_SCHEMA.names).to(_MERGED_SCHEMA))
    _refresh_line_index(workspace)


def register_external_log(path: str, workspace: Workspace) -> None:
    """Reset the merged log to reference an external Parquet log without copying or modifying it.

    Data skipping during refreshes depends on the sort order of its files.
    """
    require_log_columns(read_parquet(workspace.spark, path))
    workspace.merged_log.adopt(path, _MERGED_SCHEMA)
    index_schema = StructType([_MERGED_SCHEMA[name] for name in _INDEX_COLUMNS])
    workspace.line_index.adopt(
        path, index_schema, log_version=workspace.merged_log.version
    )


def read_merged_log(workspace: Workspace) -> DataFrame:
    """Read the merged log with each line's ``change_type`` ('kept', 'inserted' or 'replaced') and ``feed_id``."""
    change_type = "CASE WHEN feed_id IS NULL THEN 'kept' WHEN is_inserted THEN 'inserted' ELSE 'replaced' END"
    return workspace.merged_log.read().selectExpr(
        "line_no", f"{change_type} AS change_type", "feed_id", *LOG_COLUMNS
    )


def split_feed_batches(feed: DataFrame, count: int) -> Iterator[DataFrame]:
    """Split a feed backlog on day boundaries into at most ``count`` batches, oldest first."""
    day_expr = "unix_date(date(delivered_at))"
    first_day, last_day = collect_global_aggregates(
        feed, first=f"min({day_expr})", last=f"max({day_expr})"
    )
    if first_day is not None:
        days_per_batch = (last_day - first_day) // count + 1
        for start_day in range(first_day, last_day + 1, days_per_batch):
            yield feed.filter(
                f"{day_expr} BETWEEN {start_day} AND {start_day + days_per_batch - 1}"
            )


@scratch_scope()
def merge_delivery(delivery: DataFrame, workspace: Workspace) -> None:
    """Upsert a batch into the merged log by ``line_no``, keeping the highest ``feed_id`` in any arrival order."""
    require_columns(delivery, ("feed_id", "line_no", *LOG_COLUMNS), "the feed")
    latest = delivery.groupBy("line_no").agg(
        *named_columns(message=f"max(struct(feed_id, {', '.join(LOG_COLUMNS)}))")
    )
    index_rows = _refresh_line_index(workspace).read(
        only=KeySetFilter(delivery, "line_no").matching
    )
    existing = index_rows.selectExpr(
        "line_no", "feed_id", "number", "is_inserted IS NOT true AS is_original"
    )
    changes = (
        latest.join(existing, "line_no", "left")
        .filter("feed_id IS NULL OR message.feed_id > feed_id")
        .selectExpr(
            "line_no",
            "message.*",
            "is_original IS NOT true AS is_inserted",
            "number AS previous_number",
        )
    )
    workspace.merged_log.upsert(changes, ["line_no"])


def _find_changed_tickets(log: Table, since_version: int | None) -> KeySetFilter | None:
    """Return a filter for tickets with lines added, removed or updated after ``since_version``, or None if unknown."""
    changes = log.written_since(since_version) if since_version else None
    if changes is None:
        return None
    ticket_numbers = changes.selectExpr(
        "explode(array(number, previous_number)) AS number"
    )
    return KeySetFilter(ticket_numbers.filter(is_present("number")), "number")


@scratch_scope()
def _refresh_ticket_table(
    table: Table,
    key: str,
    log: Table,
    build: TicketTransform,
    rebuild: TicketTransform,
    basis: object = None,
    needed: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> None:
    """Refresh a table with one row per ticket, incrementally where possible.

    An incremental refresh applies ``rebuild`` to the cleaned lines of changed tickets. A full refresh
    applies ``build`` to the whole log. It happens on the first run, when the changed tickets are unknown,
    and whenever ``basis``, which identifies the table's other inputs, has changed. In a full refresh,
    ``needed`` can filter out the raw lines of tickets that do not belong in the table.
    """
    metadata, version = table.notes, log.version
    new_metadata = {"log_version": version, "basis": basis}
    if metadata == new_metadata:
        return
    changed_tickets = (
        _find_changed_tickets(log, metadata.get("log_version"))
        if metadata.get("basis") == basis
        else None
    )
    if changed_tickets is None:
        table.replace(build(clean_log(needed(log.read(version)))), **new_metadata)
    else:
        updates = rebuild(clean_log(log.read(version, only=changed_tickets.matching)))
        table.upsert(
            updates, [key], delete=changed_tickets.table.toDF(key), **new_metadata
        )


def _build_traces(changed_ticket_lines: DataFrame) -> DataFrame:
    """Materialize the update columns so trace operators, which reread their input, do not repeat the log scan."""
    return materialize(changed_ticket_lines.select(*UPDATE_COLUMNS), "touched")


def refresh_feature_store(workspace: Workspace) -> None:
    """Refresh the feature store from the merged log, deleting tickets with no valid lines left."""

    def rebuild_features(lines: DataFrame) -> DataFrame:
        return cases.feature_store(
            cases.case_matrix(lines), process.process_features(_build_traces(lines))
        )

    _refresh_ticket_table(
        workspace.feature_store,
        "number",
        workspace.merged_log,
        cases.build_feature_store,
        rebuild_features,
    )


def _filter_open_ticket_lines(raw: DataFrame) -> DataFrame:
    """Filter to open tickets if their keys can be broadcast; else keep all lines to avoid shuffling the wide log."""
    open_tickets = LookupTable(cases.open_ticket_numbers(clean_log(raw)), ["number"])
    return open_tickets.matching(raw) if open_tickets.is_small else raw


def refresh_open_queue(
    workspace: Workspace, playbook: DecisionPolicy = DecisionPolicy()
) -> None:
    """Refresh the queue of unresolved tickets from the merged log and the saved models and rules."""

    def build_entries(log: DataFrame) -> DataFrame:
        return Scorer(workspace, playbook).queue_entries(
            materialize(cases.open_cases(log), "open")
        )

    dependencies = [workspace.models.version, workspace.rules.version, asdict(playbook)]
    _refresh_ticket_table(
        workspace.open_queue,
        "ticket_id",
        workspace.merged_log,
        build_entries,
        build_entries,
        dependencies,
        _filter_open_ticket_lines,
    )


def _update_transition_totals(totals: Table, log: Table, version: int) -> DataFrame:
    """Return the totals with changed tickets' previous contributions subtracted and their current ones added."""
    previous_version = totals.notes.get("log_version")
    changed_tickets = _find_changed_tickets(log, previous_version)
    if changed_tickets is None:
        return process.transition_totals(steps(clean_log(log.read(version))))

    def compute_subtotals(as_of: int) -> DataFrame:
        return process.transition_totals(
            steps(
                _build_traces(clean_log(log.read(as_of, only=changed_tickets.matching)))
            )
        )

    removed, added = run_concurrently(
        log.spark,
        lambda: compute_subtotals(previous_version),
        lambda: compute_subtotals(version),
    )
    return process.adjust_totals(totals.read(), removed, added)


@scratch_scope()
def refresh_transitions(workspace: Workspace) -> None:
    """Refresh the transitions from the merged log, removing those that no longer occur."""
    totals = workspace.transition_totals
    version = workspace.merged_log.version
    if totals.notes.get("log_version") != version:
        totals.replace(
            _update_transition_totals(totals, workspace.merged_log, version),
            log_version=version,
        )
    if workspace.transitions.notes.get("log_version") != version:
        workspace.transitions.replace(
            process.average_durations(totals.read()), log_version=version
        )
