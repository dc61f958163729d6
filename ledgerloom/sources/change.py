"""Stage a job's writes so that they are committed atomically."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from ledgerloom.schema import TABLES
from ledgerloom.session import side_by_side
from ledgerloom.sources.counts import RowCounter
from ledgerloom.sources.scratch import materialize_if_any
from ledgerloom.sources.warehouse import (
    TableMetadata,
    Warehouse,
    schema_to_ddl,
    edits_table_name,
)


class _TableEdit(NamedTuple):
    kind: str
    rows: DataFrame
    key: Sequence[str] = ()

    def spared(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that this edit neither replaces nor deletes."""
        if not self.key:
            return df
        return df.join(self.rows.select(*self.key), list(self.key), "left_anti").select(
            *df.columns
        )


class ChangeSet:
    """A set of staged writes, obtained from ``Bank.change()``.

    The first change to a table writes it in full. After that, appends add a folder, while updates and deletes
    go to a small merge-on-read table, ``<table>_edits``, until ``fold`` compacts it into the base table. This
    way a micro-batch never rewrites the entire accounts table.
    """

    def __init__(
        self, warehouse: Warehouse, read_current: Callable[[str], DataFrame | None]
    ):
        self._warehouse = warehouse
        self._current = read_current
        self._edits: dict[str, list[_TableEdit]] = defaultdict(list)
        self._replaced: set[str] = set()
        self._written: dict[str, TableMetadata] = {}
        self._notes: dict[str, Any] = {}
        self._tallies: dict[str, RowCounter] = {}

    def append(self, name: str, df: DataFrame) -> None:
        self._edits[name].append(_TableEdit("added", df))

    def upsert(self, name: str, df: DataFrame, *key: str) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same key. The key must not be null."""
        self._edits[name].append(_TableEdit("replaced", df, key))

    def update(
        self,
        name: str,
        updated_df: DataFrame,
        changed: Column,
        *key: str,
        counted_as: str | None = None,
    ) -> None:
        """Update a declared table to match ``updated_df``, in which only the rows matching ``changed`` differ.

        If ``counted_as`` is set, those rows are counted during the write and the count is saved as a note of that name.
        """
        table, metadata = TABLES[name], self._stored(name)
        df = updated_df.filter(changed) if metadata else updated_df
        if counted_as:
            self._tallies[counted_as] = RowCounter(df, changed)
            df = self._tallies[counted_as].rows
        if metadata:
            self.upsert(name, df.select(*table.columns), *(key or table.key))
        else:
            self.replace(name, df.select(*table.columns))

    def delete(self, name: str, keys_df: DataFrame) -> None:
        """Delete the rows that match a row of ``keys_df`` on all of its columns."""
        self._edits[name].append(_TableEdit("deleted", keys_df, keys_df.columns))

    def replace(self, name: str, df: DataFrame) -> None:
        self._replaced.add(name)
        self._edits[name] = [_TableEdit("added", df)]

    def replace_partitions(
        self, name: str, df: DataFrame, column: str, values: Collection[str]
    ) -> None:
        """Write ``df`` eagerly, replacing the partitions in ``values`` and keeping all others."""
        path = self._warehouse.write(name, df, [column])
        metadata = self._stored(name)
        retained_folders = (
            [
                folder
                for folder in metadata.folders
                if folder.rsplit("=", 1)[1] not in values
            ]
            if metadata
            else []
        )
        new_folders = [
            f"{path}/{partition}"
            for partition in self._warehouse.folder.names(f"{path}/{column}=*")
        ]
        self._written[name] = TableMetadata(
            schema_to_ddl(df.schema), [*retained_folders, *new_folders], [column]
        )

    def fold(self, name: str) -> None:
        """Compact a stored table into one folder, merging its edits and preserving its partitioning."""
        self.replace(name, self._warehouse.read(name))

    def note(self, **notes: Any) -> None:
        """Save small metadata values in the manifest, such as a changed row count or a stream offset."""
        self._notes.update(notes)

    def record(self, name: str, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Eagerly append to a job's own log and return the written rows, for deriving its other outputs."""
        return self._add_written(name, df, [self._warehouse.write(name, df, by)], by)

    def sift(
        self,
        name: str,
        df: DataFrame,
        is_valid: Column,
        columns: list[str],
        by: Sequence[str] = (),
    ) -> tuple[DataFrame, DataFrame]:
        """Append valid rows to a table and all other rows to ``<name>_quarantine`` in a single pass.

        The table gets only ``columns``, while the quarantine keeps every column. Both are partitioned
        on the ``by`` columns. Returns the rows written to each.
        """
        status = when(is_valid, "loaded").otherwise("quarantined")
        path = self._warehouse.write(
            name, df.withColumn("verdict", status), by, first_by=["verdict"]
        )

        def list_folders(status: str) -> list[str]:
            return list(
                filter(self._warehouse.folder.has, [f"{path}/verdict={status}"])
            )

        valid_df = self._add_written(
            name, df.select(*columns), list_folders("loaded"), by
        )
        return valid_df, self._add_written(
            f"{name}_quarantine", df, list_folders("quarantined"), by
        )

    def commit(self) -> None:
        results = side_by_side(
            self._warehouse.spark, [partial(self._store, name) for name in self._edits]
        )
        tables = {
            name: metadata
            for result in (self._written, *results)
            for name, metadata in result.items()
        }
        self._warehouse.commit(
            tables,
            self._notes
            | {name: counter.count() for name, counter in self._tallies.items()},
        )

    def _stored(self, name: str) -> TableMetadata | None:
        return self._written.get(name) or self._warehouse.tables.get(name)

    def _add_written(
        self, name: str, schema_df: DataFrame, folders: list[str], by: Sequence[str]
    ) -> DataFrame:
        ddl = schema_to_ddl(schema_df.schema)
        metadata = self._stored(name)
        self._written[name] = TableMetadata(
            ddl, [*(metadata.folders if metadata else ()), *folders], by
        )
        return self._warehouse.scan(ddl, folders)

    def _store(self, name: str) -> dict[str, TableMetadata]:
        metadata = self._stored(name)
        if not metadata or name in self._replaced:
            return self._store_whole(name, metadata.partitioned_by if metadata else ())
        types = {
            field.name: field.dataType for field in StructType.fromDDL(metadata.ddl)
        }
        edits = [
            edit._replace(
                rows=edit.rows.select(
                    *(col(column).cast(types[column]) for column in edit.rows.columns)
                )
            )
            for edit in self._edits[name]
        ]
        if self._warehouse.has_edits(name) or any(edit.key for edit in edits):
            return self._store_edits(name, metadata, edits)
        counter = RowCounter(
            reduce(DataFrame.unionByName, [edit.rows for edit in edits])
        )
        folder = self._warehouse.write(name, counter.rows, metadata.partitioned_by)
        return {
            name: (
                metadata._replace(folders=[*metadata.folders, folder])
                if counter.count()
                else metadata
            )
        }

    def _store_whole(self, name: str, by: Sequence[str]) -> dict[str, TableMetadata]:
        df = None if name in self._replaced else self._current(name)
        for edit in self._edits[name]:
            if df is None:
                df = edit.rows
            else:
                df = (
                    edit.spared(df)
                    if edit.kind == "deleted"
                    else edit.spared(df).unionByName(edit.rows)
                )
        tables = {
            name: TableMetadata(
                schema_to_ddl(df.schema), [self._warehouse.write(name, df, by)], by
            )
        }
        if self._warehouse.has_edits(name):
            tables[edits_table_name(name)] = self._warehouse.tables[
                edits_table_name(name)
            ]._replace(folders=[])
        return tables

    def _store_edits(
        self, name: str, metadata: TableMetadata, edits: list[_TableEdit]
    ) -> dict[str, TableMetadata]:
        materialized = side_by_side(
            self._warehouse.spark,
            [partial(materialize_if_any, edit.rows) for edit in edits],
        )
        edits = [
            edit._replace(rows=df)
            for edit, df in zip(edits, materialized)
            if df is not None
        ]
        if not edits:
            return {}
        ddl = f"{metadata.ddl}, edit string"
        previous_edits = self._warehouse.tables.get(edits_table_name(name))
        edits_df = self._warehouse.scan(
            ddl, previous_edits.folders if previous_edits else []
        )
        for edit in edits:
            edits_df = edit.spared(edits_df).unionByName(
                edit.rows.withColumn("edit", lit(edit.kind)), True
            )
        key = (
            next((edit.key for edit in self._edits[name] if edit.key), None)
            or previous_edits.key
        )
        return {
            edits_table_name(name): TableMetadata(
                ddl, [self._warehouse.write(edits_table_name(name), edits_df)], key=key
            )
        }
