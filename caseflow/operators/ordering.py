"""Exact window functions for skewed data.

``Window.partitionBy(key)`` sends a whole group to one task, and an unpartitioned window sends the
whole table there. ``OrderedGroups`` first samples the input to find groups that are too large for
one task, and picks range *boundaries* within them. Windows then run on the *segments* between boundaries:

* Lead and lag work across a boundary because the rows around it are replicated to both segments.
* Row numbers and running totals are offset by the totals of the preceding segments.

The sample affects only load balancing. Results are the same for any sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc
from pyspark.sql.types import StringType

from caseflow.functions.numbers import total
from caseflow.functions.sql import named_columns, is_in
from caseflow.operators.scalars import fetch_constant
from caseflow.storage.scratch import materialize
from caseflow.task_sizes import (
    PIECES_PER_TASK,
    repartition_for_sorting,
    get_sort_rows_per_task,
)

SEGMENT = "_segment"

# Groups with fewer rows than this are not split, since a single task sorts them quickly.
MIN_SEGMENT_ROWS_KEY = "spark.caseflow.minSegmentRows"
DEFAULT_MIN_SEGMENT_ROWS = 10_000

# A lower minimum for wide rows, or for spreading a few groups evenly across all tasks.
FINE_SEGMENT_ROWS = 100

# There are at most about MAX_SEGMENTS boundaries regardless of input size. This bounds the sample, the
# boundary list in the query plan and the broadcast per-segment totals.
MAX_SEGMENTS = 32_768
SAMPLES_PER_SEGMENT = 24

# Target segments per shuffle partition, subject to that limit. More are used if they would be too large to sort.
SEGMENTS_PER_PARTITION = 16

# Strings in a boundary are truncated to this length to bound the size of the query plan.
MAX_BOUNDARY_CHARS = 200

# Maximum number of rows ``with_neighbours`` can look back.
MAX_WINDOW_OFFSET = 2


def sort_key(exprs: Sequence[str]) -> str:
    """Return a SQL struct that sorts by ``exprs`` in ascending order, each with nulls last."""
    fields = ", ".join(
        f"{expr} IS NULL AS null{index}, {expr} AS part{index}"
        for index, expr in enumerate(exprs)
    )
    return f"struct({fields})"


def _boundary_key(rows: DataFrame, exprs: Sequence[str]) -> str:
    """Return a size-bounded ``sort_key``. Fields after a truncated string are nulled to preserve the sort order."""
    truncated_exprs, length_checks = [], ["true"]
    for expr, field in zip(exprs, rows.selectExpr(*exprs).schema):
        is_string = isinstance(field.dataType, StringType)
        truncated_exprs.append(
            f"if({' AND '.join(length_checks)}, {f'left({expr}, {MAX_BOUNDARY_CHARS})' if is_string else expr}, NULL)"
        )
        if is_string:
            length_checks.append(
                f"({expr} IS NULL OR octet_length({expr}) < {MAX_BOUNDARY_CHARS} OR length({expr}) < {MAX_BOUNDARY_CHARS})"
            )
    return sort_key(truncated_exprs)


def top_k_rows(
    rows: DataFrame, order: Sequence[str], k: int, rank_column: str
) -> DataFrame:
    """Return the first ``k`` rows in ascending ``order``, ranked from 1. Each task keeps only its local top ``k``."""
    top_df = rows.orderBy(*map(F.expr, order)).limit(k)
    return top_df.selectExpr(
        f"row_number() OVER (ORDER BY {', '.join(order)}) AS {rank_column}", "*"
    )


def most_frequent(rows: DataFrame, column: str, k: int) -> list:
    """Return a column's top ``k`` values by descending frequency, breaking ties by ascending value."""
    counts_df = rows.groupBy(column).count()
    return [
        row[0] for row in counts_df.orderBy(desc("count"), column).limit(k).collect()
    ]


def _rows_per_segment(
    spark: SparkSession, row_count: int, min_segment_rows: int
) -> int:
    """Return the target segment size: how many rows of a group one task handles before splitting is worthwhile."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_rows = int(spark.conf.get(MIN_SEGMENT_ROWS_KEY, str(min_segment_rows)))
    target_segments = max(
        num_partitions * SEGMENTS_PER_PARTITION,
        row_count * PIECES_PER_TASK // get_sort_rows_per_task(spark),
    )
    return max(
        min_rows, row_count // min(target_segments, MAX_SEGMENTS), MAX_WINDOW_OFFSET
    )


def _over_clause(
    partition_keys: Sequence[str], order: Sequence[str], frame: str = ""
) -> str:
    partition_by = f"PARTITION BY {', '.join(partition_keys)}" if partition_keys else ""
    return f"OVER ({partition_by} ORDER BY {', '.join(f'{expr} NULLS LAST' for expr in order)} {frame})"


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted in ascending ``order``, nulls last. Without keys, the order is global.

    ``order`` is a list of SQL expressions that uniquely identify a row within its group. The constructor
    counts and samples ``rows``, so the input must be deterministic and should be cheap, such as a scan with
    simple expressions. Otherwise use ``computed_once``. Lower ``min_segment_rows`` for wide rows.
    Pass ``row_count``, if known, to save a scan.

    Attributes:
        rows: The input with a ``SEGMENT`` column. The ``with_`` methods accept this DataFrame or each
            other's output, and share a single shuffle.
        row_count: The number of input rows.
        is_long: A SQL predicate on the keys that matches the groups that were split.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        min_segment_rows: int = DEFAULT_MIN_SEGMENT_ROWS,
        row_count: int | None = None,
    ):
        self.row_count = rows.count() if row_count is None else row_count
        self._keys, self._order = list(keys), list(order)
        self._sort_key = _boundary_key(rows, [*keys, *order])
        self._group_hash = f"xxhash64({', '.join(['0', *keys])})"

        self._cuts, group_hashes = self._choose_cuts(rows, min_segment_rows)
        self._cut_count = len(group_hashes)
        self.is_long = is_in(self._group_hash, sorted(set(group_hashes)))
        self.rows = self._with_segment(rows)

    @classmethod
    def computed_once(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Build an instance from an expensive input, materializing it to scratch storage first."""
        return cls(materialize(rows, "ordered"), keys, order)

    def numbered(self, output_column: str) -> DataFrame:
        """Return the input with a 1-based bigint row number within each group."""
        return self.with_running_totals(self.rows, **{output_column: "1"}).drop(SEGMENT)

    def with_running_totals(self, rows: DataFrame, **exprs: str) -> DataFrame:
        """Add a per-group running total, including the current row, for each named non-null expression."""
        running_window = self._in_segment("ROWS UNBOUNDED PRECEDING")
        local_totals_df = rows.selectExpr(
            "*",
            *[
                f"sum({expr}) {running_window} AS {name}"
                for name, expr in exprs.items()
            ],
        )
        if not self._cut_count:
            return local_totals_df
        total_exprs = [
            f"coalesce(_before_{name}, 0) + {name} AS {name}" for name in exprs
        ]
        return self._with_segment_totals(local_totals_df, **exprs).selectExpr(
            *rows.columns, *total_exprs
        )

    def with_neighbours(self, rows: DataFrame, **shifts: tuple[str, int]) -> DataFrame:
        """Add lead and lag columns, specified as ``name=(column, offset)``.

        Offset 1 is the next row in the group and -1 the previous one. The minimum is ``-MAX_WINDOW_OFFSET``.
        """
        if not all(-MAX_WINDOW_OFFSET <= offset <= 1 for _, offset in shifts.values()):
            raise ValueError(f"offsets must lie between -{MAX_WINDOW_OFFSET} and 1")
        lead_exprs = [
            f"lead({column}, {offset}) {self._in_segment()} AS {name}"
            for name, (column, offset) in shifts.items()
        ]
        if not self._cut_count:
            return self._by_segment(rows).selectExpr("*", *lead_exprs)
        # Replicate each boundary row to the previous segment, and the rows just before it to the next.
        # The overlap starts at an earlier sampled row, which guarantees enough rows for the lookback.
        segment_offsets = f"""CASE
            WHEN {SEGMENT} < 0 THEN array(0)
            ELSE sequence(
                if({self._sort_key} = get({self._cuts}.cut, {SEGMENT} - 1), -1, 0),
                if({self._sort_key} >= get({self._cuts}.overlap_from, {SEGMENT}), 1, 0))
        END"""
        replicated_df = rows.selectExpr("*", f"explode({segment_offsets}) AS _moved")
        reassigned_df = replicated_df.selectExpr(
            f"* EXCEPT ({SEGMENT})", f"{SEGMENT} + _moved AS {SEGMENT}"
        )
        return (
            self._by_segment(reassigned_df)
            .selectExpr("*", *lead_exprs)
            .filter("_moved = 0")
            .drop("_moved")
        )

    def rows_between(self, first: str, last: str) -> DataFrame:
        """Return each group's rows from position ``first`` to ``last``, with ``position`` and ``group_rows``.

        Both bounds are SQL expressions and may use ``group_rows``. Only segments overlapping the range are sorted.
        """
        position = f"bigint(row_number() {self._in_segment()})"
        group_rows = f"count(*) {self._in_segment('ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING')}"
        rows = self.rows
        if self._cut_count:
            rows = self._with_segment_totals(rows, rows="1").withColumnRenamed(
                "_overall_rows", "group_rows"
            )
            rows = rows.filter(
                f"group_rows IS NULL OR _before_rows < {last} AND _through_rows >= {first}"
            )
            position = f"coalesce(_before_rows, 0) + {position}"
            group_rows = f"coalesce(group_rows, {group_rows})"
        return (
            rows.selectExpr(
                *self.rows.columns,
                f"{position} AS position",
                f"{group_rows} AS group_rows",
            )
            .filter(f"position BETWEEN {first} AND {last}")
            .drop(SEGMENT)
        )

    def _by_segment(self, rows: DataFrame) -> DataFrame:
        """Repartition for a window, sized by row count: narrow rows take far more space in a sort than a shuffle."""
        # Without boundaries the segment is a constant, which Catalyst drops from the window's partition keys.
        keys = [*self._keys, SEGMENT] if self._cut_count else self._keys
        return repartition_for_sorting(rows, self.row_count, *keys) if keys else rows

    def _in_segment(self, frame: str = "") -> str:
        return _over_clause([*self._keys, SEGMENT], self._order, frame)

    def _choose_cuts(
        self, rows: DataFrame, min_segment_rows: int
    ) -> tuple[str, list[int]]:
        """Return the segment boundaries as a sorted SQL array constant, and each boundary's group hash."""
        segment_rows = _rows_per_segment(
            rows.sparkSession, self.row_count, min_segment_rows
        )
        if self.row_count <= 2 * segment_rows:
            return "NULL", []
        stride = min(SAMPLES_PER_SEGMENT, segment_rows)
        sample_df = rows.sample(fraction=stride / segment_rows, seed=0).selectExpr(
            f"sort_array(collect_set(struct({self._sort_key} AS key, {self._group_hash} AS owner))) AS drawn"
        )
        # Split a group only where it spans a full segment's worth of consecutive samples.
        boundaries = fetch_constant(
            sample_df,
            f"""array_compact(transform(drawn, (it, i) -> CASE
                WHEN i % {stride} = 0 AND get(drawn, i - {stride}).owner = it.owner
                THEN named_struct('owner', it.owner, 'cut', it.key, 'overlap_from', drawn[i - {MAX_WINDOW_OFFSET}].key)
            END))""",
        )
        return boundaries.sql, [boundary["owner"] for boundary in boundaries.value]

    def _with_segment(self, rows: DataFrame) -> DataFrame:
        """Add each row's segment ID: the number of boundaries at or before it, or -1 in an unsplit group.

        The binary search is unrolled into one column per step to keep it in whole-stage codegen.
        """
        if not self._cut_count:
            return rows.selectExpr("*", f"-1 AS {SEGMENT}")
        depth = self._cut_count.bit_length()
        search_exprs = [
            f"{self._cuts}.cut AS _cuts",
            # A null from the boundary array gives the key the exact element type, avoiding a cast at each step.
            f"if({self.is_long}, {self._sort_key}, get(_cuts, -1)) AS _key",
            f"if(_key IS NULL, -1, 0) AS _passed{depth}",
        ]
        for power in reversed(range(depth)):
            lower_bound = f"_passed{power + 1}"
            stride = 2**power
            search_exprs.append(
                f"{lower_bound} + if(_key >= get(_cuts, {lower_bound} + {stride - 1}), {stride}, 0) AS _passed{power}"
            )
        return rows.selectExpr("*", *search_exprs).selectExpr(
            *rows.columns, f"_passed0 AS {SEGMENT}"
        )

    def _with_segment_totals(self, rows: DataFrame, /, **exprs: str) -> DataFrame:
        """For split groups, add each expression's sum ``_before_`` the segment, ``_through_`` it and ``_overall_``."""
        running_window = _over_clause(self._keys, [SEGMENT])
        group_window = _over_clause(
            self._keys,
            [SEGMENT],
            "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
        )
        sum_exprs = {}
        for name in exprs:
            sum_exprs[f"_before_{name}"] = (
                f"sum(_within_{name}) {running_window} - _within_{name}"
            )
            sum_exprs[f"_through_{name}"] = f"sum(_within_{name}) {running_window}"
            sum_exprs[f"_overall_{name}"] = f"sum(_within_{name}) {group_window}"
        # A struct key makes the join null-safe.
        join_key = f"struct({', '.join([*self._keys, SEGMENT])})"
        segment_totals_df = (
            rows.filter(self.is_long)
            .groupBy(*self._keys, SEGMENT)
            .agg(
                *named_columns(
                    **{f"_within_{name}": total(expr) for name, expr in exprs.items()}
                )
            )
            .select(*named_columns(_identity=join_key, **sum_exprs))
        )
        return rows.selectExpr("*", f"{join_key} AS _identity").join(
            broadcast(segment_totals_df), "_identity", "left"
        )
