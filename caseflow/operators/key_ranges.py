"""Filter a large sorted table by a small set of keys, using predicate pushdown to avoid a full scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from caseflow.functions.sql import literal, named_columns
from caseflow.operators.joins import LookupTable
from caseflow.operators.scalars import with_global_aggregates

# Approximate limit on the number of key ranges, and the maximum length of a string bound.
MAX_RANGES = 16
_BOUND_CHARS = 32


def covering_ranges(rows: DataFrame, column: str) -> str:
    """Build a SQL predicate of a few ranges that cover all non-null values of a string or integer column.

    Unlike a join, the predicate is pushed down to the Parquet reader, which skips files and pages outside the
    ranges. Each range covers the values sharing a prefix, and prefixes are as long as ``MAX_RANGES`` allows, so
    both consecutive new tickets and a few scattered old ones get tight bounds. Scans ``rows`` twice.
    """
    keys_df = rows.select(column).dropna()
    is_string = isinstance(rows.schema[column].dataType, StringType)
    bound_expr = f"left({column}, {_BOUND_CHARS})" if is_string else column
    string_expr, max_length = (
        (bound_expr, _BOUND_CHARS)
        if is_string
        else (f"lpad(hex({column}), 16, '0')", 16)
    )
    prefix_counts_df = (
        keys_df.selectExpr(f"{string_expr} AS spelled")
        .selectExpr("*", f"explode(sequence(0, {max_length})) AS chars")
        .groupBy("chars")
        .agg(*named_columns(ranges="approx_count_distinct(left(spelled, chars), 0.1)"))
    )
    bounds = (
        with_global_aggregates(
            keys_df,
            prefix_counts_df.filter(f"ranges <= {MAX_RANGES}"),
            chars="max(chars)",
        )
        .groupBy(*named_columns(prefix=f"left({string_expr}, chars)"))
        .agg(*named_columns(low=f"min({bound_expr})", high=f"max({bound_expr})"))
        .collect()
    )
    predicates = [
        f"{column} >= {literal(low)} AND {column} <= {literal(high)}"
        for _, low, high in sorted(bounds)
    ]
    predicates += [
        f"startswith({column}, {literal(row.high)})"
        for row in bounds
        if is_string and len(row.high) == _BOUND_CHARS
    ]
    return " OR ".join(predicates) or "false"


class KeySetFilter(LookupTable):
    """A column's distinct values, used to filter a table that is sorted on that column."""

    def __init__(self, rows: DataFrame, column: str):
        super().__init__(rows.select(column).distinct(), [column])
        self._in_ranges = covering_ranges(self.table, column)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return super().matching(rows.filter(self._in_ranges))
