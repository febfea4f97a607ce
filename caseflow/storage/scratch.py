"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results that are read more than once are written here as Parquet. Unlike cached
blocks, they survive executor loss, and later scans benefit from column pruning.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from caseflow.errors import InvalidSettingError
from caseflow.storage.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, where a local directory can serve as shared storage."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def _shared_root(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if is_local(spark):
        return tempfile.gettempdir()
    raise InvalidSettingError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create an empty scratch directory that is deleted no later than Spark application exit."""
    return TemporaryFolder(spark, _shared_root(spark), f"caseflow-{label}")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized inside the block when the block exits, rather than at application exit."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def _write_to_scratch(
    df: DataFrame, label: str, scope: list[TemporaryFolder]
) -> DataFrame:
    folder = create_scratch_folder(df.sparkSession, label)
    scope.append(folder)
    df.write.parquet(f"{folder.path}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder.path}/rows")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so it is computed only once."""
    return _write_to_scratch(df, label, _scoped_folders.get([]))


def keeps_only_result[**P](build: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize the DataFrame it returns and delete its intermediate scratch data."""

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        parent_scope = _scoped_folders.get([])
        with scratch_scope():
            return _write_to_scratch(build(*args, **kwargs), "result", parent_scope)

    return wrapper
