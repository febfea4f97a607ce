"""Helpers for running this package's NumPy code inside Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from caseflow.storage import files
from caseflow.storage.scratch import create_scratch_folder

# Text is processed in chunks of about this size to bound task memory.
CHUNK_BYTES = 4 * 2**20
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE = Path(__file__).parents[1]
_ARCHIVE = "caseflow-tasks.zip"
_ship_lock = threading.Lock()


def _ship_package(spark: SparkSession) -> None:
    """Ship the package so executors need not have it installed. When run from an archive, it is already shipped."""
    with _ship_lock:
        if not _PACKAGE.is_dir() or any(
            name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
                )
        path = f"{create_scratch_folder(spark, 'code').path}/{_ARCHIVE}"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package and limit Arrow batches to one chunk, unless the session already sets a limit."""
    _ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, CHUNK_BYTES * 3 // 4)


def _chunk_slices(texts: pa.Array) -> list[slice]:
    """Return slices of about ``CHUNK_BYTES`` each, without splitting any text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // CHUNK_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return list(map(slice, boundaries, boundaries[1:]))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Stream each partition's Arrow batches through ``func``."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to a DataFrame with a ``text`` column, one chunk at a time."""
    return map_partitions(
        df,
        lambda batches: (
            func(batch[chunk])
            for batch in batches
            for chunk in _chunk_slices(batch["text"])
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    _prepare_session(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def with_computed(
    df: DataFrame,
    name: str,
    func: Callable[[pa.Array], pa.Array],
    input_expr: str,
    return_type: str,
) -> DataFrame:
    """Add a column of type ``return_type`` by applying ``func`` to ``input_expr`` as an Arrow UDF."""

    def apply_in_chunks(values: pa.Array) -> pa.Array:
        is_text = values.type in (pa.string(), pa.large_string())
        return (
            pa.concat_arrays([func(values[chunk]) for chunk in _chunk_slices(values)])
            if is_text
            else func(values)
        )

    _prepare_session(df.sparkSession)
    return df.withColumn(
        name, arrow_udf(apply_in_chunks, return_type)(expr(input_expr))
    )
