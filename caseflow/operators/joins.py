"""Lookup joins that choose a join strategy based on the size of the lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from caseflow.functions.numbers import total
from caseflow.functions.sql import identifier
from caseflow.operators.scalars import collect_global_aggregates
from caseflow.storage.scratch import materialize

# Maximum measured size, in bytes, at which a lookup table is broadcast.
BROADCAST_BYTES_KEY = "spark.caseflow.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 16


class LookupTable:
    """A table with one or a few rows per join key, materialized once and then measured.

    Small tables are broadcast. Large tables use a regular join and are always on the right side, so
    adaptive query execution can split skewed partitions.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table = materialize(table, "lookup")
        broadcast_threshold = int(
            table.sparkSession.conf.get(
                BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        (size_bytes,) = collect_global_aggregates(
            self.table,
            size=total(f"octet_length(to_json(struct(*))) + {_ROW_OVERHEAD_BYTES}L"),
        )
        self.is_small = size_bytes <= broadcast_threshold

    @classmethod
    def of_values(cls, df: DataFrame, column: str) -> LookupTable:
        """Build a lookup of a column's distinct values, for filtering other DataFrames."""
        return cls(df.select(column).distinct(), [column])

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` with the lookup table; ``how`` is 'left', 'inner', 'semi' or 'anti'."""
        return df.join(
            broadcast(self.table) if self.is_small else self.table, self.keys, how
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Semi-join ``df`` with the lookup table, preserving its column order."""
        return self.attach(df, "semi").selectExpr(*map(identifier, df.columns))
