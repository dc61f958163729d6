"""A Parquet warehouse with atomic multi-table commits.

A job writes each output to a new folder, ``<table>/change=<id>``, and then adds one versioned
manifest that lists the folders of every table. Readers use the latest manifest, so they see all of
a job's outputs or none, and a job that fails partway needs no rollback. Folders are never
overwritten or deleted. Only one writer is supported at a time.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import StructType

from ledgerloom.sources.files import Folder

log = logging.getLogger(__name__)


class TableMetadata(NamedTuple):
    """A table's manifest entry. ``key`` is set only for edits tables."""

    ddl: str
    folders: Sequence[str]
    partitioned_by: Sequence[str] = ()
    key: Sequence[str] = ()


class ConflictError(RuntimeError):
    """Another job committed after this one read the tables. None of this job's writes are visible, so rerun it."""


def empty_dataframe(spark: SparkSession, ddl: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    return (
        spark.range(1).select(inline(lit(None).cast(f"array<struct<{ddl}>>"))).limit(0)
    )


def edits_table_name(name: str) -> str:
    """Return the name of the small table of rows added, replaced or deleted since the last full write."""
    return f"{name}_edits"


def schema_to_ddl(schema: StructType) -> str:
    return schema.toNullable().toDDL()


class Warehouse:
    """The tables and notes in a folder's latest manifest, as of the last ``refresh``."""

    def __init__(
        self, spark: SparkSession, path: str, manifest_dir: str = "_manifests"
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.version = 0
        self.tables: dict[str, TableMetadata] = {}
        self.notes: dict[str, Any] = {}
        self._manifests = manifest_dir
        self._lock = threading.Lock()
        self.refresh()

    def _manifest(self, version: int) -> str:
        return f"{self._manifests}/{version:010d}.json"

    def refresh(self) -> None:
        """Load the latest manifest. Versions are contiguous, so an exponential search avoids a directory listing."""
        step = 1
        while self.folder.has(self._manifest(self.version + step)):
            step *= 2
        candidates = range(self.version + 1, self.version + step)
        versions_behind = bisect_left(
            candidates,
            True,
            key=lambda version: not self.folder.has(self._manifest(version)),
        )
        if versions_behind:
            self.go_to(self.version + versions_behind)

    def go_to(self, version: int) -> None:
        manifest = json.loads(self.folder.read(self._manifest(version)))
        self.version, self.notes = version, manifest["notes"]
        self.tables = {
            name: TableMetadata(**entry) for name, entry in manifest["tables"].items()
        }

    def has_edits(self, name: str) -> bool:
        return edits_table_name(name) in self.tables and bool(
            self.tables[edits_table_name(name)].folders
        )

    def folders(self, name: str) -> list[str]:
        """Return the folders of a table and its edits, or an empty list if the table is not stored."""
        entries = (
            self.tables[table]
            for table in (name, edits_table_name(name))
            if table in self.tables
        )
        return [folder for entry in entries for folder in entry.folders]

    def read(self, name: str) -> DataFrame:
        ddl, folders, *_ = self.tables[name]
        # Folders at the same depth under the same base path can share one scan.
        folder_groups = groupby(
            folders, lambda folder: (folder.split("/")[0], folder.count("/"))
        )
        df = reduce(
            DataFrame.union,
            [self.scan(ddl, list(group)) for _, group in folder_groups]
            or [empty_dataframe(self.spark, ddl)],
        )
        if not self.has_edits(name):
            return df
        edits_df = self.read(edits_table_name(name))
        join_keys = list(self.tables[edits_table_name(name)].key)
        unchanged_df = df.join(
            edits_df.filter("edit <> 'added'").select(*join_keys),
            join_keys,
            "left_anti",
        )
        return (
            edits_df.filter("edit <> 'deleted'").drop("edit").unionByName(unchanged_df)
        )

    def scan(self, ddl: str, paths: Sequence[str]) -> DataFrame:
        """Read the given folders of one table, whether or not they are committed."""
        if not paths:
            return empty_dataframe(self.spark, ddl)
        root = self.folder.path
        schema = StructType.fromDDL(ddl)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{root}/{paths[0].split('/')[0]}"
        )
        return reader.parquet(*(f"{root}/{path}" for path in paths)).selectExpr(
            *schema.names
        )

    def new_path(self, name: str) -> str:
        return f"{name}/change=c{uuid.uuid4().hex}"

    def write(
        self,
        name: str,
        rows: DataFrame,
        by: Sequence[str] = (),
        first_by: Sequence[str] = (),
    ) -> str:
        """Write ``rows`` to a new folder and return its path. Readers do not see it until it is committed.

        The output is partitioned on the ``first_by`` columns, then the ``by`` columns. Rebalancing on ``by``
        avoids small files while still splitting partitions that are too large for one task.
        """
        path = self.new_path(name)
        writer = (rows.hint("rebalance", *by) if by else rows).write
        writer.partitionBy(*first_by, *by).parquet(f"{self.folder.path}/{path}")
        return path

    def commit(self, tables: dict[str, TableMetadata], notes: dict[str, Any]) -> None:
        """Publish a new manifest with the given tables and notes, carrying over all other entries."""
        with self._lock:
            all_tables = self.tables | tables
            all_notes = self.notes | notes
            entries = {
                name: metadata._asdict() for name, metadata in all_tables.items()
            }
            try:
                self.folder.create(
                    self._manifest(self.version + 1),
                    json.dumps({"tables": entries, "notes": all_notes}),
                )
            except FileExistsError as exc:
                raise ConflictError(f"Another job has written {exc}.") from None
            self.version, self.tables, self.notes = (
                self.version + 1,
                all_tables,
                all_notes,
            )
        log.info("committed %s %s", sorted(tables), notes or "")

    def draft(self, name: str) -> Warehouse:
        """Open a private branch of manifests from the current version, for a multi-stage run.

        Reopening a draft resumes it, unless another job has since committed to this warehouse. In that
        case its stages were computed from stale tables, so it starts over.
        """
        draft = Warehouse(
            self.spark, self.folder.path, f"_drafts/{name}-after-{self.version}"
        )
        if draft.version == 0:
            draft.tables, draft.notes = self.tables, self.notes
        return draft
