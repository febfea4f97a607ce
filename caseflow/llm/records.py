"""Pass input columns through an operator without column name collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseflow.functions.sql import identifier, named_columns

RECORD = "_record"


def wrap_records(rows: DataFrame, /, **temp_columns: str) -> DataFrame:
    """Nest all input columns in one struct to avoid name collisions, and add ``temp_columns`` alongside it."""
    return rows.select(*named_columns(**{RECORD: "struct(*)"}, **temp_columns))


def unwrap_records(rows: DataFrame, /, **new_columns: str) -> DataFrame:
    """Restore the input columns and append ``new_columns``, replacing any with the same name."""
    passthrough_columns = {
        name: f"{RECORD}.{identifier(name)}"
        for name in rows.schema[RECORD].dataType.names
        if name.lower() not in new_columns
    }
    return rows.select(*named_columns(**passthrough_columns, **new_columns))
