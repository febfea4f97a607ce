"""Command-line interface to run, refresh, score and inspect a workspace."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from caseflow.errors import CaseflowError
from caseflow.functions.sql import literal
from caseflow.operators.intake import rejected_requests, validate_requests
from caseflow.plans import dashboard, handouts, ingest, refresh, scoring
from caseflow.plans.run import PHASES, run, run_summary
from caseflow.schema import FEED_SCHEMA, LOG_SCHEMA, NEW_TICKETS_SCHEMA, REQUESTS_SCHEMA
from caseflow.session import build_session
from caseflow.settings import Settings
from caseflow.sources import inputs
from caseflow.sources.sinks import EXPORT_FORMATS, export
from caseflow.storage.workspace import Workspace
from caseflow.streaming import intake, tickets

Arguments = argparse.Namespace

_STREAMS = {
    "requests": (intake.score_requests, REQUESTS_SCHEMA),
    "feed": (intake.ingest_feed, FEED_SCHEMA),
    "volume": (intake.count_intake, NEW_TICKETS_SCHEMA),
    "status": (tickets.track_status, LOG_SCHEMA),
    "features": (tickets.track_features, LOG_SCHEMA),
    "alerts": (tickets.raise_alerts, LOG_SCHEMA),
}
_REFRESHES = {
    "features": refresh.refresh_feature_store,
    "transitions": refresh.refresh_transitions,
    "open-queue": refresh.refresh_open_queue,
}
_VIEWS = {
    "kpis": dashboard.kpis,
    "top-transitions": dashboard.top_transitions,
    "top-rules": dashboard.top_rules,
    "queue-sample": dashboard.queue_sample,
    "next-urgent": dashboard.next_urgent_ticket,
    "run-summary": run_summary,
}


def _show_dataframe(df: DataFrame, num_rows: int = 25) -> None:
    df.show(num_rows, truncate=False, vertical=len(df.columns) > 10)


def _load_view_or_table(workspace: Workspace, name: str) -> DataFrame:
    if name in _VIEWS:
        return _VIEWS[name](workspace)
    if name in workspace.tables:
        return handouts.read_sorted_table(workspace, name)
    raise CaseflowError(f"{name} is none of: {', '.join([*_VIEWS, *workspace.tables])}")


def _run(workspace: Workspace, args: Arguments) -> None:
    """Run the phases from the raw log to the dispatcher queue."""
    settings = Settings(
        train_share=args.train_share, outlier_share=args.outlier_share, seed=args.seed
    )
    run(
        workspace.spark,
        args.log,
        workspace.path,
        settings,
        args.phases,
        args.resume,
        args.format,
    )
    if set(args.phases) == set(PHASES):
        _show_dataframe(run_summary(workspace))


def _import(workspace: Workspace, args: Arguments) -> None:
    """Import CSV exports as a raw log, setting unreadable lines aside."""
    log_df = ingest.import_exports(
        inputs.read_export_lines(workspace.spark, args.files), workspace
    )
    print(
        f"imported {log_df.count()} lines and rejected {workspace.rejected_lines.read().count()}; the log is at"
    )
    print(workspace.imported_log.folder)


def _score(workspace: Workspace, args: Arguments) -> None:
    """Score a Parquet table of typed tickets with the saved models."""
    cards_df = scoring.score_tickets(
        inputs.read_parquet(workspace.spark, args.tickets), workspace
    )
    export(cards_df, args.to, args.format)


def _decide(workspace: Workspace, args: Arguments) -> None:
    """Print the decision card for one ticket, given as a JSON object."""
    raw_df = workspace.spark.range(1).selectExpr(
        "id AS request_id", f"{literal(args.ticket)} AS body"
    )
    request_df = validate_requests(raw_df)
    if rejected := rejected_requests(request_df).first():
        reason = rejected["bad_fields"] or "expected one JSON object"
        raise CaseflowError(f"the ticket is {rejected['status']}: {reason}")
    _show_dataframe(
        scoring.Scorer(workspace).request_cards(request_df).drop("request_id")
    )


def _refresh(workspace: Workspace, args: Arguments) -> None:
    """Merge a delivery into the stored log, and bring derived tables up to date."""
    if args.log and args.in_place:
        refresh.register_external_log(args.log, workspace)
    elif args.log:
        refresh.store_log(ingest.load_log(args.log, workspace), workspace)
    if args.delivery:
        refresh.merge_delivery(
            inputs.read_parquet(workspace.spark, args.delivery), workspace
        )
    for table in args.tables:
        _REFRESHES[table](workspace)


def _stream(workspace: Workspace, args: Arguments) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    job, schema = _STREAMS[args.job]
    stream_df = inputs.stream_parquet(
        workspace.spark, args.folder, schema, args.files_per_batch
    )
    job(stream_df, workspace, args.every).awaitTermination()


def _catalog(workspace: Workspace, args: Arguments) -> None:
    """Publish the intake form's pick lists from the stored cases, or list those of JSON files."""
    if args.files:
        _show_dataframe(
            ingest.load_catalogs(
                inputs.read_catalog_files(workspace.spark, args.files), workspace
            ),
            args.rows,
        )
    else:
        ingest.publish_catalog(workspace.cases.read(), workspace)
        print(workspace.catalog.folder)


def _queue(workspace: Workspace, args: Arguments) -> None:
    """Print a page of the dispatcher queue."""
    _show_dataframe(
        dashboard.queue_page(
            workspace, args.tier, args.search, args.limit, args.offset
        ),
        max(args.limit, 1),
    )


def _show(workspace: Workspace, args: Arguments) -> None:
    """Print a dashboard view or the first rows of a stored table."""
    _show_dataframe(_load_view_or_table(workspace, args.name), args.rows)


def _export(workspace: Workspace, args: Arguments) -> None:
    """Copy a dashboard view or a stored table into a new folder."""
    export(_load_view_or_table(workspace, args.name), args.to, args.format)


def _export_reports(workspace: Workspace, args: Arguments) -> None:
    """Write the queue, the rules and the transitions as ordered CSV files."""
    print(handouts.write_csv_reports(workspace))


def _list_obsolete(workspace: Workspace, args: Arguments) -> None:
    """List the data folders that only old table versions use. Nothing is deleted."""
    for table in workspace.tables.values():
        for folder in table.obsolete_folders(table.version - args.keep + 1):
            print(folder)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="caseflow",
        description="Analytics for service-desk incident logs, on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Workspace, Arguments], None]
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "workspace", help="the folder that holds the stored outputs"
        )
        subparser.set_defaults(action=handler)
        return subparser.add_argument

    add_arg = add_command("run", _run)
    add_arg(
        "--log", help="the raw log: a Parquet table, or a CSV file or a folder of them"
    )
    add_arg(
        "--format",
        choices=ingest.LOG_FORMATS,
        help="the log's format, if the names of its files do not tell",
    )
    add_arg(
        "--phases",
        nargs="+",
        choices=PHASES,
        default=list(PHASES),
        help="run only these, from stored outputs",
    )
    add_arg("--resume", action="store_true", help="skip the phases that are up to date")
    add_arg(
        "--train-share",
        type=float,
        default=Settings.train_share,
        help="the share of tickets to train on",
    )
    add_arg(
        "--outlier-share",
        type=float,
        default=Settings.outlier_share,
        help="the share of tickets to flag",
    )
    add_arg("--seed", type=int, default=Settings.seed)

    add_arg = add_command("import", _import)
    add_arg("files", help="a file, folder or pattern of CSV exports")

    add_arg = add_command("score", _score)
    add_arg(
        "tickets", help="a Parquet table with a submission_id and the intake fields"
    )
    add_arg("to", help="a new folder for the decisions")
    add_arg("--format", choices=EXPORT_FORMATS, default="parquet")

    add_arg = add_command("decide", _decide)
    add_arg(
        "ticket",
        help='for example \'{"category": "Network 4", "priority": "2 - High"}\'',
    )

    add_arg = add_command("refresh", _refresh)
    add_arg("--log", help="start afresh from this raw log")
    add_arg(
        "--in-place",
        action="store_true",
        help="do not copy the log; it must be Parquet and never change",
    )
    add_arg("--delivery", help="a Parquet table of feed messages")
    add_arg(
        "--tables", nargs="*", choices=_REFRESHES, default=["features", "transitions"]
    )

    add_arg = add_command("stream", _stream)
    add_arg("job", choices=_STREAMS)
    add_arg("folder", help="where the Parquet files arrive")
    add_arg(
        "--every", help="keep running with a batch per interval, such as '1 minute'"
    )
    add_arg("--files-per-batch", type=int)

    add_arg = add_command("catalog", _catalog)
    add_arg("--files", help="JSON catalogs to list in natural order")
    add_arg("--rows", type=int, default=25)

    add_arg = add_command("queue", _queue)
    add_arg("--tier", help="HIGH RISK, MEDIUM, LOW RISK or ALL")
    add_arg("--search", help="text to find in the ticket id, category or action")
    add_arg("--limit", type=int, default=50)
    add_arg("--offset", type=int, default=0)

    add_arg = add_command("show", _show)
    add_arg("name", help=f"a table, or one of: {', '.join(_VIEWS)}")
    add_arg("--rows", type=int, default=25)

    add_arg = add_command("export", _export)
    add_arg("name", help="as for show")
    add_arg("to", help="a new folder")
    add_arg("--format", choices=EXPORT_FORMATS, default="csv")

    add_command("handouts", _export_reports)

    add_arg = add_command("obsolete", _list_obsolete)
    add_arg(
        "--keep",
        type=int,
        default=30,
        help="how many of each table's latest versions must stay readable",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("caseflow").setLevel(logging.INFO)
    try:
        args.action(Workspace(build_session(), args.workspace), args)
    except CaseflowError as error:
        print(f"caseflow: {error}", file=sys.stderr)
        return 1
    return 0
