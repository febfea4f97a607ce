"""Synthetic test data, much of it deliberately malformed."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from caseflow import schema
from caseflow.operators.boosting import BoostingConfig
from caseflow.operators.cleaning import clean_log
from caseflow.operators.models import TreeSettings
from caseflow.schema import WAITING_STATES
from caseflow.settings import Settings

_FAST_BOOSTING = BoostingConfig(rounds=2, depth=2, rate=0.1, leaf_rows=25)
FAST_SETTINGS = Settings(
    train_share=0.7,
    outlier_share=0.1,
    seed=1,
    trees=TreeSettings(_FAST_BOOSTING, _FAST_BOOSTING),
)

SCHEMAS = {
    "incident_log": schema.LOG_SCHEMA,
    "incident_feed": schema.FEED_SCHEMA,
    "export_lines": schema.EXPORT_LINES_SCHEMA,
    "intake_requests": schema.REQUESTS_SCHEMA,
    "new_tickets": schema.NEW_TICKETS_SCHEMA,
    "queue_views": schema.QUEUE_VIEWS_SCHEMA,
    "catalog_docs": schema.CATALOG_DOCS_SCHEMA,
    "events": StructType()
    .add("event_id", LongType())
    .add("ts", TimestampNTZType())
    .add("user_id", LongType())
    .add("event_type", StringType()),
}

# Daylight saving time starts in New York on the following day.
START = datetime(2024, 3, 9)

CATEGORIES = [
    "Net 4",
    "Net 42",
    "net 042",
    "It's \\ ${x}",
    "A AND B",
    "Other",
    "Réseau 😀",
    "Fax 9",
    "fax 10",
    "7",
    "?",
]
GROUPS = [
    "Team 1",
    "Team 10",
    "Team 2",
    "team 2",
    "Unknown",
    'Team "7", nights',
    *"ABCDEFGHI",
    "?",
    None,
]
STATES = [
    "New",
    "Active",
    "Active",
    "active",
    *WAITING_STATES,
    "Resolved",
    "Closed",
    "-100",
    "-100 ",
    "NA",
    None,
]
INVALID_TIMESTAMPS = [
    "31/2/2024 10:00",
    "1/1/2024 24:00",
    "1/1/1677 0:0",
    "2024-03-09 10:00",
    "1/1/2024 1:00 ",
    "?",
    None,
]


def make_arrow_table(rows: list[dict], table_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(table_schema))


def make_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a small DataFrame from Arrow so that reading it needs no Python worker."""
    table_schema = StructType.fromDDL(ddl)
    records = [dict(zip(table_schema.names, row)) for row in rows]
    return spark.createDataFrame(make_arrow_table(records, table_schema), table_schema)


def make_table_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS[name]), SCHEMAS[name])


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, table_schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), table_schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def at(hours: float) -> datetime:
    return START + timedelta(minutes=round(hours * 60))


def format_log_time(hours: float | None) -> str | None:
    return None if hours is None else at(hours).strftime("%d/%m/%Y %H:%M")


def update(
    number: str | None,
    hours: float | None = 0,
    state: str | None = "Active",
    group: str | None = None,
    **cells,
) -> dict:
    """Build a raw log row timestamped ``hours`` after ``START``."""
    return (
        dict(
            number=number,
            sys_updated_at=format_log_time(hours),
            incident_state=state,
            assignment_group=group,
        )
        | cells
    )


def numbered(updates: list[dict]) -> list[dict]:
    return [{"line_no": line_no, **row} for line_no, row in enumerate(updates, 1)]


def make_raw_log(spark: SparkSession, *updates: dict) -> DataFrame:
    return make_table_df(spark, "incident_log", numbered(list(updates)))


def log(spark: SparkSession, *updates: dict) -> DataFrame:
    return clean_log(make_raw_log(spark, *updates))


def _make_edge_case_ticket(
    rng: random.Random, number: str | None, num_updates: int
) -> list[dict]:
    def maybe_replace(value, *alternatives):
        return value if rng.random() < 0.85 else rng.choice(alternatives)

    opened_hours = rng.randrange(40) * 13
    category = rng.choice(CATEGORIES[: rng.choice([2, len(CATEGORIES)])])
    groups = rng.sample(GROUPS[: rng.choice([4, len(GROUPS)])], 2)
    resolved_at = (
        format_log_time(opened_hours + rng.randrange(-5, 90))
        if rng.random() < 0.6
        else "?"
    )
    is_breached = rng.random() < (0.9 if category == "Net 42" else 0.2)
    made_sla = "False" if is_breached else rng.choice(["True", " TRUE\t"])

    def random_update_time() -> str:
        return format_log_time(
            opened_hours + rng.randrange(num_updates * 4) * 6 + rng.choice([0, 0, 2.5])
        )

    return [
        update(
            number,
            state=rng.choice(STATES),
            group=maybe_replace(
                groups[step % 2 if category == "Net 4" else 0], *GROUPS
            ),
            sys_updated_at=maybe_replace(random_update_time(), *INVALID_TIMESTAMPS),
            opened_at=maybe_replace(format_log_time(opened_hours), *INVALID_TIMESTAMPS),
            resolved_at=maybe_replace(resolved_at, *INVALID_TIMESTAMPS),
            closed_at=(
                format_log_time(opened_hours + rng.randrange(100, 400))
                if rng.random() < 0.05
                else "nan"
            ),
            category=maybe_replace(category, "?", "Net 4"),
            subcategory=rng.choice(
                ["Topic 2", "Topic 10", "topic 02", "", f"Topic {opened_hours}"]
            ),
            priority=maybe_replace("3 - Moderate", "1 - Critical", "N/A"),
            **{
                name: rng.choice(["Site 9", "Site 10", " ?", "<NA>"])
                for name in ("location", "assigned_to", "caller_id")
            },
            **{
                name: maybe_replace("?", "linked", None)
                for name in (*schema.LINK_COLUMNS, "contact_type", "impact")
            },
            made_sla=maybe_replace(made_sla, "?", None, "yes"),
        )
        for step in range(num_updates)
    ]


def _to_csv_line(row: dict) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        row.get(name) for name in schema.LOG_COLUMNS
    )
    return buffer.getvalue()


def _make_edge_case_updates(rng: random.Random, num_tickets: int) -> list[dict]:
    rows = [
        row
        for n in range(num_tickets)
        for row in _make_edge_case_ticket(rng, f"INC{n}", rng.randrange(1, 7))
    ]
    for number, num_updates in [
        ("it's ${hot} \\", len(rows) // 2),
        (None, 40),
        ("?", 9),
    ]:
        rows += _make_edge_case_ticket(rng, number, num_updates)
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    return rows


def _make_edge_case_feed(
    rng: random.Random, num_tickets: int, updates: list[dict], log_rows: list[dict]
) -> list[dict]:
    """Build a feed with inserts, cross-ticket overwrites, two tickets marked corrupt, and duplicate deliveries."""
    new_rows = [
        row
        for n in range(num_tickets - 20, num_tickets + 20)
        for row in _make_edge_case_ticket(rng, f"INC{n}", 3)
    ]
    messages = [
        {
            "line_no": rng.choice([rng.randrange(60), rng.choice(log_rows)["line_no"]]),
            **row,
        }
        for row in new_rows + updates[:30]
    ]
    messages += [
        {**row, "incident_state": "-100"}
        for row in log_rows
        if row["number"] in ("INC1", "INC2")
    ]
    feed = [
        {"feed_id": n, "delivered_at": at(rng.randrange(200)), **row}
        for n, row in enumerate(messages)
    ]
    return feed + feed[::3] + feed[:1] * 60


def _make_edge_case_export(rng: random.Random, updates: list[dict]) -> list[dict]:
    def maybe_corrupt(line: str) -> str:
        return rng.choice(
            [
                line,
                line,
                line,
                f"{line}\r",
                f"{bom}{line}",
                line[:45],
                f"{line},",
                f'{line}"',
            ]
        )

    header = ",".join(schema.LOG_COLUMNS)
    bom = "\N{BYTE ORDER MARK}"
    lines = [
        header,
        f"{bom}{header}\r",
        "",
        "\r",
        None,
        '""',
        *(maybe_corrupt(_to_csv_line(row)) for row in updates),
    ]
    return [
        {"line_id": n, "file_name": f"desk{n % 3}.csv", "line_text": text}
        for n, text in enumerate(lines)
    ]


def _make_edge_case_submissions(rng: random.Random, updates: list[dict]) -> list[dict]:
    return [
        dict(
            row,
            submission_id=n,
            received_at=at(24 + rng.random() * 4),
            open_hour=rng.choice([3, 99, None]),
        )
        for n, row in enumerate(updates)
    ]


def _make_edge_case_views(rng: random.Random) -> list[dict]:
    views = [
        dict(
            tier=tier,
            search_text=search,
            page_limit=rng.choice([None, 0, 3, 2**31 - 1]),
            page_offset=offset,
        )
        for tier in (None, "", "all", "high risk", "LOW RISK", " MEDIUM")
        for search, offset in [
            (None, None),
            ("", 7),
            ("RÉSEAU", 0),
            ("net 4", 2),
            ("%", 0),
            ("inc", 2**31 - 1),
        ]
    ]
    return [{"view_id": n, **view} for n, view in enumerate(views)]


def _make_edge_case_events(rng: random.Random) -> list[dict]:
    events = [
        {
            "event_id": rng.randrange(5),
            "ts": rng.choice(
                [None, at(26) + timedelta(microseconds=rng.randrange(40) * 123_456_789)]
            ),
            "user_id": rng.choice([None, 1, 1, rng.randrange(50)]),
            "event_type": rng.choice(["view", "View", "click", None]),
        }
        for _ in range(600)
    ]
    return (
        events
        + [{"event_id": 1, "ts": at(26), "user_id": 1, "event_type": "view"}] * 300
    )


def make_edge_case_tables(
    seed: int = 7, num_tickets: int = 400
) -> dict[str, list[dict]]:
    """Generate tables with ties, nulls, duplicates, malformed text and skew (one ticket has a third of the log)."""
    rng = random.Random(seed)
    updates = _make_edge_case_updates(rng, num_tickets)
    log_rows = [
        {"line_no": (index - 500) * 2**40, **row} for index, row in enumerate(updates)
    ]
    rng.shuffle(log_rows)
    return {
        "incident_log": log_rows,
        "incident_feed": _make_edge_case_feed(rng, num_tickets, updates, log_rows),
        "export_lines": _make_edge_case_export(rng, updates[:400]),
        "new_tickets": _make_edge_case_submissions(rng, updates[:200]),
        "queue_views": _make_edge_case_views(rng),
        "events": _make_edge_case_events(rng),
    }
