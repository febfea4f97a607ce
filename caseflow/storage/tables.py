"""Versioned Parquet outputs with atomic commits.

Every write goes to a new folder and is committed by publishing a small numbered manifest that lists
the current folders. A job that fails midway leaves the previous version readable, and no files are
ever deleted. Each output must have only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caseflow.errors import MissingInputError
from caseflow.storage import files
from caseflow.storage.scratch import materialize

# Pending upserts are merged on read, so they are compacted into one folder once there are this many.
MAX_PENDING_UPSERTS = 8

# The whole table is rewritten only once its pending upserts exceed this fraction of its size.
MAX_PENDING_SHARE = 0.25

# Appends are compacted into one folder once there are this many, to limit the number of small files.
MAX_PENDING_APPENDS = 32

# Parquet stores min/max statistics per page. In sorted tables, small pages improve data skipping.
SORTED_PAGE_ROWS = 2_000


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given DDL ``schema``."""
    return spark.range(0).selectExpr(
        f"inline(from_json('[]', 'array<struct<{schema}>>'))"
    )


@dataclass
class _VersionManifest:
    """Metadata for one version. Folders are relative to the output, or full paths for adopted external files."""

    written: str
    notes: dict[str, Any]
    schema: dict | None = None
    key: list[str] = field(default_factory=list)
    rows: list[str] = field(default_factory=list)
    appends: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)


class VersionedOutput:
    """A versioned output of any kind, such as saved models."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._newest_seen = 0

    @property
    def version(self) -> int:
        """The current version, starting at 1, or 0 if nothing has been committed."""
        # Versions are contiguous, so an exponential search finds the latest without a directory listing.
        latest, step = self._newest_seen, 1
        while step:
            found = files.exists(self.spark, self._record_path(latest + step))
            latest, step = (latest + step, step * 2) if found else (latest, step // 2)
        self._newest_seen = latest
        return latest

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata stored with the latest commit, such as the writer's source offset."""
        return self._record().notes if self.version else {}

    @property
    def folder(self) -> str:
        """The folder written by the latest commit."""
        return self._locate(self._record().written)

    def save(
        self, write_fn: Callable[[str], None] = lambda folder: None, **notes: Any
    ) -> None:
        """Call ``write_fn`` with a new folder path, then commit that folder as the current version."""
        self._publish(self.version, _VersionManifest(self._new_folder(write_fn), notes))

    def _locate(self, folder: str) -> str:
        return folder if "/" in folder else f"{self.path}/{folder}"

    def _new_folder(self, write_fn: Callable[[str], None]) -> str:
        name = f"data-{uuid.uuid4().hex}"
        write_fn(self._locate(name))
        return name

    def _record_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}.json"

    def _record(self, version: int | None = None) -> _VersionManifest:
        version = version or self.version
        if not version:
            raise MissingInputError(
                f"nothing is stored at {self.path}; run the job that writes it first"
            )
        return _VersionManifest(
            **json.loads(files.read_text(self.spark, self._record_path(version)))
        )

    def _publish(self, after: int, record: _VersionManifest) -> None:
        files.publish_text(
            self.spark, self._record_path(after + 1), json.dumps(asdict(record))
        )


class Table(VersionedOutput):
    """A versioned table that supports overwrites, plus either appends or upserts by key.

    Files are sorted by the ``layout`` columns, if any, so range filters on those columns skip most of the data.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Sequence[str] = ()):
        super().__init__(spark, path)
        self._layout = layout

    def read(
        self,
        version: int | None = None,
        only: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        ``only`` filters the rows. It runs before pending upserts are merged, so excluded rows are never shuffled.
        """
        manifest = self._record(version)
        base_df = only(self._scan(manifest.rows + manifest.appends, manifest.columns))
        if not manifest.upserts:
            return base_df
        unchanged_df = base_df.join(
            self._scan(manifest.upserts, manifest.columns).select(*manifest.key),
            manifest.key,
            "anti",
        )
        upserted_df = only(
            self._newest_changes(manifest).filter("NOT _deleted").drop("_deleted")
        )
        return unchanged_df.selectExpr(*base_df.columns).unionByName(upserted_df)

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with the DDL ``schema`` if it was never written."""
        return self.read() if self.version else empty_dataframe(self.spark, schema)

    def written_since(self, version: int) -> DataFrame | None:
        """Return rows appended, upserted or deleted after ``version``, or None if the table was overwritten since."""
        manifests = [
            self._record(later_version)
            for later_version in range(version + 1, self.version + 1)
        ]
        if any(manifest.rows == [manifest.written] for manifest in manifests):
            return None
        return self._scan(
            [manifest.written for manifest in manifests], manifests[-1].columns
        )

    def replace(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame over the written files."""
        folder = self._write(rows, in_ranges=True)
        self._publish(
            self.version,
            _VersionManifest(folder, notes, rows.schema.jsonValue(), rows=[folder]),
        )
        return self._scan([folder], rows.schema)

    def adopt(self, path: str, schema: StructType, **notes: Any) -> None:
        """Register existing Parquet files as the table's full contents without copying them.

        The files must not change afterwards. Columns of ``schema`` missing from the files are read as null.
        """
        folder = files.qualify_path(self.spark, path)
        self._publish(
            self.version,
            _VersionManifest(folder, notes, schema.jsonValue(), rows=[folder]),
        )

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append ``rows``, creating the table if it does not exist."""
        if not (version := self.version):
            self.replace(rows, **notes)
            return
        manifest = self._record(version)
        if len(manifest.appends) >= MAX_PENDING_APPENDS:
            manifest.rows.append(
                self._write(
                    self._scan(manifest.appends, manifest.columns), in_ranges=True
                )
            )
            manifest.appends = []
        manifest.written, manifest.notes = self._write(rows), notes
        manifest.appends.append(manifest.written)
        self._publish(version, manifest)

    def append_new(self, rows: DataFrame, id_column: str) -> None:
        """Append the rows whose integer id is not already in the table. ``rows`` is evaluated twice.

        Only existing ids within the incoming id range are compared, so Parquet skips most old files.
        """
        if self.version:
            ids_df = materialize(rows.select(id_column), "ids")
            min_id, max_id = ids_df.selectExpr(
                f"min({id_column})", f"max({id_column})"
            ).first()
            if min_id is None:
                return
            existing_df = (
                self.read()
                .filter(f"{id_column} BETWEEN {min_id} AND {max_id}")
                .join(ids_df, id_column, "semi")
            )
            rows = rows.join(existing_df, id_column, "anti")
        self.append(rows)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        delete: DataFrame | None = None,
        **notes: Any,
    ) -> None:
        """Delete the keys in ``delete``, then insert or replace ``rows``. Only the changes are written.

        ``key`` must be unique and non-null. The table is created if it does not exist, and no new
        version is committed if there is nothing to change.
        """
        if not (version := self.version):
            self.replace(rows, **notes)
            return
        changes_df = rows.selectExpr("*", "false AS _deleted")
        if delete is not None:
            changes_df = changes_df.unionByName(
                delete.selectExpr(*key, "true AS _deleted"), allowMissingColumns=True
            )
        manifest = self._record(version)
        folder = self._write(changes_df)
        if (
            notes == manifest.notes
            and self._scan([folder], changes_df.schema).isEmpty()
        ):
            return
        if len(manifest.upserts) >= MAX_PENDING_UPSERTS:
            if self._size(manifest.upserts) > MAX_PENDING_SHARE * self._size(
                manifest.rows
            ):
                manifest.rows = [self._write(self.read(version), in_ranges=True)]
                manifest.appends, manifest.upserts = [], []
            else:
                manifest.upserts = [self._write(self._newest_changes(manifest))]
        manifest.written, manifest.notes, manifest.key = folder, notes, list(key)
        manifest.upserts.append(folder)
        self._publish(version, manifest)

    def obsolete_folders(self, min_version: int) -> list[str]:
        """List the table-owned folders unreferenced from ``min_version`` onward, for a retention job to delete."""

        def get_referenced_folders(versions: range) -> set[str]:
            manifests = [self._record(version) for version in versions]
            return {
                folder
                for manifest in manifests
                for folder in manifest.rows + manifest.appends + manifest.upserts
            }

        min_version = max(min(min_version, self.version), 1)
        unreferenced = get_referenced_folders(
            range(1, min_version)
        ) - get_referenced_folders(range(min_version, self.version + 1))
        return sorted(
            self._locate(folder) for folder in unreferenced if "/" not in folder
        )

    def _write(self, rows: DataFrame, in_ranges: bool = False) -> str:
        """Write ``rows`` to a new folder. With ``in_ranges``, range-partition them by the layout columns first."""
        if not self._layout:
            return self._new_folder(rows.write.parquet)
        sorted_df = (
            rows.repartitionByRange(*self._layout) if in_ranges else rows
        ).sortWithinPartitions(*self._layout)
        return self._new_folder(
            sorted_df.write.option(
                "parquet.page.row.count.limit", SORTED_PAGE_ROWS
            ).parquet
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self._locate, folders))

    def _size(self, folders: Sequence[str]) -> int:
        return sum(files.size(self.spark, self._locate(folder)) for folder in folders)

    def _newest_changes(self, record: _VersionManifest) -> DataFrame:
        """Return the latest pending change per key. Within one upsert, a row takes precedence over a tombstone."""
        schema = record.columns.add("_deleted", "boolean")
        upsert_dfs = [
            self._scan([folder], schema).selectExpr("*", f"{sequence_number} AS _turn")
            for sequence_number, folder in enumerate(record.upserts)
        ]
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(record.key)} ORDER BY _turn DESC, _deleted) AS _rank"
        return (
            reduce(DataFrame.union, upsert_dfs)
            .selectExpr("*", rank_expr)
            .filter("_rank = 1")
            .drop("_turn", "_rank")
        )
