"""Partition sizing for tasks that sort their entire input."""

from __future__ import annotations

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from caseflow.functions.sql import named_columns
from caseflow.storage import files

# Target number of rows per sort task. Up to twice as many are tolerated, since repartitioning costs a shuffle.
SORT_ROWS_KEY = "spark.caseflow.sortRows"
DEFAULT_SORT_ROWS = 300_000

# Spark sizes tasks by compressed bytes, and log rows take about 15 times as much space in a sort.
SPLIT_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
LOG_MIB_PER_SPLIT = 16

# The split size also applies to the session's other scans, so it is never set below this.
_MIN_MIB_PER_SPLIT = 4

# Records the split size set by this module, to distinguish it from a user-configured value.
_APPLIED_SPLIT_BYTES_KEY = "spark.caseflow.internal.splitBytes"

# Scale down shuffle partitions with the splits. Also lower the file open cost, so small files need no extra tasks.
SORT_TASK_SETTINGS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# A user-configured split size is only an upper bound, so a minimum split count can still keep log splits small.
MIN_SPLITS_KEY = "spark.sql.files.minPartitionNum"

# Adaptive execution coalesces small shuffle partitions, but never splits those of an aggregate or a window.
# Shuffles therefore start with at least one partition per this many bytes of log files.
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
LOG_BYTES_PER_PARTITION = 8 * 2**20

_MAX_SAMPLED_FILES = 64

# Lower bound on the compressed size of a log row, used to skip the row count for small inputs.
_MIN_BYTES_PER_ROW = 4

# Long tickets are split into chunks, this many of which fill a task, so a few in one partition cause little skew.
PIECES_PER_TASK = 4


def _estimate_file_bytes(log_df: DataFrame) -> int:
    """Estimate the total input file size of ``log_df`` from a sample of at most ``_MAX_SAMPLED_FILES`` files."""
    uris = [] if log_df.isStreaming else sorted(log_df.inputFiles())
    sampled_sizes = [
        files.file_size(log_df.sparkSession, unquote(uri))
        for uri in uris[:: len(uris) // _MAX_SAMPLED_FILES + 1]
    ]
    return sum(sampled_sizes) * len(uris) // max(len(sampled_sizes), 1)


def _ensure_conf_at_least(
    spark: SparkSession, key: str, min_value: int, default: str
) -> None:
    if min_value > int(spark.conf.get(key, None) or default):
        spark.conf.set(key, min_value)


def _limit_split_size(
    spark: SparkSession, input_bytes: int, max_split_mib: int
) -> None:
    """Cap input splits at about ``max_split_mib`` without overwriting a user-configured split size."""
    conf = spark.conf
    if (current_split_size := conf.get(SPLIT_BYTES_KEY, None)) != conf.get(
        _APPLIED_SPLIT_BYTES_KEY, None
    ):
        default_splits = conf.get(
            "spark.sql.leafNodeDefaultParallelism",
            str(spark.sparkContext.defaultParallelism),
        )
        if current_split_size != f"{max_split_mib}m":
            _ensure_conf_at_least(
                spark,
                MIN_SPLITS_KEY,
                math.ceil(input_bytes / (max_split_mib * 2**20)),
                default_splits,
            )
    elif current_split_size is None or max_split_mib < int(
        current_split_size.removesuffix("m")
    ):
        for key in SPLIT_BYTES_KEY, _APPLIED_SPLIT_BYTES_KEY:
            conf.set(key, f"{max_split_mib}m")


def _count_total_and_max_task_rows(df: DataFrame) -> tuple[int, int]:
    task_counts_df = (
        df.select(*named_columns(task="spark_partition_id()")).groupBy("task").count()
    )
    return task_counts_df.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()


def get_sort_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per sort task."""
    return max(int(spark.conf.get(SORT_ROWS_KEY, str(DEFAULT_SORT_ROWS))), 1)


def repartition_for_sorting(
    df: DataFrame, row_count: int, *key_exprs: str
) -> DataFrame:
    """Repartition by the SQL expressions ``key_exprs`` to about ``get_sort_rows_per_task`` rows per partition.

    The partition count is explicit, so adaptive execution does not coalesce the result.
    """
    spark = df.sparkSession
    if row_count <= 2 * get_sort_rows_per_task(spark):
        return df
    num_partitions = max(
        math.ceil(row_count / get_sort_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *map(expr, key_exprs))


def size_tasks_for_sorting(log_df: DataFrame) -> None:
    """Configure the session so a larger ``log_df`` yields more tasks, not larger ones, on both sides of a shuffle.

    ``SORT_TASK_SETTINGS`` supplies defaults for unset keys. Split and partition counts are only ever increased.
    """
    spark = log_df.sparkSession
    conf = log_df.sparkSession.conf
    input_bytes = _estimate_file_bytes(log_df)
    _limit_split_size(spark, input_bytes, LOG_MIB_PER_SPLIT)
    for key, value in SORT_TASK_SETTINGS.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
    shuffle_partitions = conf.get("spark.sql.shuffle.partitions")
    _ensure_conf_at_least(
        spark,
        INITIAL_PARTITIONS_KEY,
        math.ceil(input_bytes / LOG_BYTES_PER_PARTITION),
        shuffle_partitions,
    )


def limit_partition_rows(log_df: DataFrame) -> DataFrame:
    """Limit partitions to about ``get_sort_rows_per_task`` rows, for steps that sort within partitions.

    File size is a poor proxy for row count, so rows are counted per partition, which scans only the filter columns.
    If a partition is too large, the split size is reduced. Large row groups and gzipped files are not splittable, so
    their rows are repartitioned instead: a ticket's nearby lines stay together, and a long ticket spans many tasks.
    """
    size_tasks_for_sorting(log_df)
    spark = log_df.sparkSession
    input_bytes = _estimate_file_bytes(log_df)
    target_rows = get_sort_rows_per_task(log_df.sparkSession)
    if input_bytes <= 2 * target_rows * _MIN_BYTES_PER_ROW:
        return log_df
    total_rows, max_task_rows = _count_total_and_max_task_rows(log_df)
    if max_task_rows > 2 * target_rows:
        _limit_split_size(
            spark,
            input_bytes,
            max(
                math.ceil(input_bytes * target_rows / total_rows / 2**20),
                _MIN_MIB_PER_SPLIT,
            ),
        )
        total_rows, max_task_rows = _count_total_and_max_task_rows(log_df)
    if max_task_rows <= 2 * target_rows:
        return log_df
    return repartition_for_sorting(
        log_df,
        total_rows,
        "number",
        f"line_no div {math.ceil(target_rows / PIECES_PER_TASK)}",
    )
