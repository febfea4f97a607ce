"""Helpers for using scalar values from a DataFrame in expressions without a join."""

from __future__ import annotations

import json
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row

from caseflow.functions.sql import literal, named_columns

# Preserve microseconds; JSON serialization truncates timestamps to milliseconds by default.
_JSON_TIMESTAMP_OPTIONS = "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS', 'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX')"


class Constant(NamedTuple):
    """A collected value, as both a SQL constant of its original type and parsed JSON."""

    sql: str
    value: Any


def fetch_constant(rows: DataFrame, expression: str) -> Constant:
    """Collect the result of ``expression``, which must be a single struct or array of bounded size.

    The value is serialized as JSON, which Catalyst parses once during constant folding.
    """
    result = rows.selectExpr(f"{expression} AS value")
    value_json = result.selectExpr(
        f"to_json(value, {_JSON_TIMESTAMP_OPTIONS})"
    ).collect()[0][0]
    schema_json = result.schema["value"].dataType.json()
    return Constant(
        f"from_json({literal(value_json)}, {literal(schema_json)}, {_JSON_TIMESTAMP_OPTIONS})",
        json.loads(value_json),
    )


def collect_global_aggregates(rows: DataFrame, **aggregates: str) -> Row:
    """Compute global aggregates over ``rows`` and collect them to the driver."""
    return rows.select(*named_columns(**aggregates)).collect()[0]


def with_global_aggregates(
    rows: DataFrame, source: DataFrame, **aggregates: str
) -> DataFrame:
    """Add global aggregates of ``source`` to every row, using a single scalar subquery."""
    fields = ", ".join(
        f"{aggregate} AS {name}" for name, aggregate in aggregates.items()
    )
    subquery = source.selectExpr(f"struct({fields})").scalar()
    return rows.withColumn("_overall", subquery).selectExpr(
        "* EXCEPT (_overall)", "_overall.*"
    )
