"""Column names, domain constants and schemas for the service desk data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from caseflow.errors import MissingColumnsError

TIME_COLUMNS = ("sys_updated_at", "opened_at", "resolved_at", "closed_at")
INTAKE_TEXT = (
    "category",
    "subcategory",
    "contact_type",
    "location",
    "impact",
    "urgency",
    "priority",
)

# References to other records. They are nearly always empty, so only their presence is used.
LINK_COLUMNS = ("cmdb_ci", "problem_id", "rfc", "vendor", "caused_by")
LINK_FLAGS = tuple(f"has_{column}" for column in LINK_COLUMNS)

# String columns of a ticket update, in export order.
LOG_COLUMNS = (
    "number",
    "incident_state",
    "assignment_group",
    "assigned_to",
    *TIME_COLUMNS,
    *INTAKE_TEXT,
    "caller_id",
    *LINK_COLUMNS,
    "made_sla",
)

# Fields available when a ticket is opened, used as input features for both models.
INTAKE_NUMBERS = (*LINK_FLAGS, "open_hour", "open_dayofweek")
INTAKE_FIELDS = (*INTAKE_TEXT, *INTAKE_NUMBERS)

# Ticket states with a special meaning.
CORRUPT_STATE = "-100"
ACTIVE_STATE = "Active"
WAITING_STATES = (
    "Awaiting User Info",
    "Awaiting Vendor",
    "Awaiting Problem",
    "Awaiting Evidence",
)
FINISHED_STATES = ("Resolved", "Closed")

# Placeholder for an attribute or group that was never set on a ticket.
UNKNOWN = "Unknown"

# Default seed for all random operations.
SEED = 42

# Labels for the two SLA outcomes, indexed by ``is_breached``.
OUTCOME_NAMES = ("Met SLA", "Breached SLA")


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


LOG_SCHEMA = StructType(
    _fields(LongType(), "line_no") + _fields(StringType(), *LOG_COLUMNS)
)
FEED_SCHEMA = StructType(
    _fields(LongType(), "feed_id")
    + _fields(TimestampNTZType(), "delivered_at")
    + LOG_SCHEMA.fields
)
EXPORT_LINES_SCHEMA = StructType(
    _fields(LongType(), "line_id") + _fields(StringType(), "file_name", "line_text")
)
REQUESTS_SCHEMA = StructType(
    _fields(LongType(), "request_id")
    + _fields(TimestampNTZType(), "received_at")
    + _fields(StringType(), "body")
)
NEW_TICKETS_SCHEMA = StructType(
    _fields(LongType(), "submission_id")
    + _fields(TimestampNTZType(), "received_at")
    + _fields(StringType(), *INTAKE_TEXT)
    + _fields(IntegerType(), *INTAKE_NUMBERS)
)
QUEUE_VIEWS_SCHEMA = StructType(
    _fields(LongType(), "view_id")
    + _fields(StringType(), "tier", "search_text")
    + _fields(IntegerType(), "page_limit", "page_offset")
)
CATALOG_DOCS_SCHEMA = StructType(
    _fields(LongType(), "catalog_id")
    + _fields(TimestampNTZType(), "published_at")
    + _fields(StringType(), "body")
)


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``MissingColumnsError`` listing all ``columns`` missing from ``df``, if there are any."""
    actual_columns = set(df.columns)
    missing_columns = [column for column in columns if column not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{dataset_name} lacks required columns: {', '.join(missing_columns)}"
        )
