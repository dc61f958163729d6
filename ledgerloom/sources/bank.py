"""Access to the bank's current tables: raw extracts overlaid with committed warehouse tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from copy import copy
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, shiftright, struct

from ledgerloom.policy import DEMO_SSN_KEY, STANDARD_LIMITS, Limits
from ledgerloom.schema import CASH_LEDGER, EXTRACTS, TABLES
from ledgerloom.session import configure
from ledgerloom.sources import scratch
from ledgerloom.sources.change import ChangeSet
from ledgerloom.sources.warehouse import Warehouse, empty_dataframe

Extracts = str | PathLike | Mapping[str, DataFrame]

_MAX_RANGES = 64


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a pushdown predicate covering all values of ``column`` in ``df``, as a list of dates or a few ranges.

    An old duplicate in a batch then adds only its own date or range to the scan, not everything since.
    """
    if dict(df.dtypes)[column] == "date":
        return col(column).isin(
            [day for (day,) in df.select(column).distinct().collect()]
        )
    values_df = df.select(column).dropna()
    bounds = (F.min(column), F.max(column))
    ranges = (
        values_df.groupBy(shiftright(column, 20)).agg(*bounds).take(_MAX_RANGES + 1)
    )
    if len(ranges) > _MAX_RANGES:
        ranges = values_df.agg(*bounds).collect()
    return expr(
        " OR ".join(f"{column} BETWEEN {low} AND {high}" for *_, low, high in ranges)
        or "false"
    )


def anti_join_log(
    df: DataFrame, log_df: DataFrame, join_keys: list[str], clustered_by: str
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``log_df``.

    The log is much larger than a batch, so it is pruned on ``clustered_by`` and semi-joined to the batch's
    keys before the anti join. ``clustered_by`` is a date or numeric column whose value duplicates share.
    """
    pruned_df = log_df.filter(build_range_filter(df, clustered_by)).select(*join_keys)
    # Spark cannot split a skewed key on the right side of a semi join, so deduplicate the keys first.
    return df.join(
        pruned_df.join(df.select(*join_keys).distinct(), join_keys, "left_semi"),
        join_keys,
        "left_anti",
    )


class Bank:
    """A catalog of the bank's tables, accessed by name: ``bank["accounts"]``.

    ``extracts`` is a read-only folder of ``<table>.parquet`` files or folders, or a mapping of DataFrames
    in which missing tables are treated as empty. ``warehouse`` is the folder that jobs write to. If it is
    omitted, jobs write to scratch space, which gives a trial run that starts from the extracts.
    ``limits`` holds the thresholds used to evaluate requests.
    """

    def __init__(
        self,
        spark: SparkSession,
        extracts: Extracts | None = None,
        warehouse: str | PathLike | None = None,
        limits: Limits = STANDARD_LIMITS,
    ):
        self.spark = configure(spark)
        self.extracts = extracts or {}
        self.limits = limits
        self._warehouse = Warehouse(spark, str(warehouse)) if warehouse else None
        self._is_trial = not warehouse
        self._stand_ins: Mapping[str, DataFrame] = {}

    def with_extracts(self, extracts: Extracts) -> Bank:
        """Return a copy that shares this warehouse but reads different extracts."""
        other = copy(self)
        other.extracts, other._warehouse = extracts, self.warehouse
        return other

    def viewing(self, overrides: Mapping[str, DataFrame]) -> Bank:
        """Return a copy that shares this warehouse but overrides some tables, for evaluating requests."""
        other = self.with_extracts(self.extracts)
        other._stand_ins = {**self._stand_ins, **overrides}
        return other

    def at_version(self, version: int) -> Bank:
        """Return a snapshot of the bank as of an earlier commit, for time travel reads."""
        snapshot = copy(self)
        snapshot._warehouse = copy(self.warehouse)
        snapshot._warehouse.go_to(version)
        return snapshot

    def key_or_demo(self, ssn_key: str | None) -> str:
        """Return the SSN encryption key. Only trial runs, which persist nothing, may fall back to the demo key."""
        if not (ssn_key or self._is_trial):
            raise ValueError(
                "Pass ssn_key: SSNs in a warehouse must not be encrypted with the demonstration key."
            )
        return ssn_key or DEMO_SSN_KEY

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse, created lazily if none was given so that read-only reports need no writable location."""
        if self._warehouse is None:
            self._warehouse = Warehouse(self.spark, scratch.new_path(self.spark))
        return self._warehouse

    def stores(self, name: str) -> bool:
        """Return whether the table has been committed to the warehouse."""
        return self._warehouse is not None and name in self._warehouse.tables

    def table_names(self) -> list[str]:
        """List the declared tables and any additional tables that jobs have written."""
        return list(TABLES | (self._warehouse.tables if self._warehouse else {}))

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table without its nested child tables. Raw feeds are not deduplicated."""
        if name in self._stand_ins:
            return self._stand_ins[name]
        df = self._read(name)
        if name == "cash_transactions" and self.stores(CASH_LEDGER):
            return df.union(self[CASH_LEDGER].select(*df.columns))
        return df

    def _read(self, name: str) -> DataFrame:
        if self.stores(name):
            return self.warehouse.read(name)
        table = TABLES[name]
        if table.nested_in:
            flatten_expr = (
                f"{name}.*" if table.single else f"inline(array_compact({name}))"
            )
            return (
                self.extract(table.nested_in)
                .filter(isnotnull(name))
                .selectExpr(flatten_expr, table.columns[-1])
            )
        return (
            self.extract(name).selectExpr(*table.columns)
            if name in EXTRACTS
            else empty_dataframe(self.spark, table.ddl)
        )

    def get(self, name: str) -> DataFrame | None:
        """Like ``bank[name]``, but return ``None`` for a job output that has not been written yet."""
        return self[name] if name in TABLES or self.stores(name) else None

    def extract(self, name: str) -> DataFrame:
        """Read a raw extract with its declared schema, including nested child tables."""
        ddl = TABLES[name].extract_ddl
        if isinstance(self.extracts, Mapping):
            return (
                self.extracts[name]
                if name in self.extracts
                else empty_dataframe(self.spark, ddl)
            )
        return self.spark.read.schema(ddl).parquet(f"{self.extracts}/{name}.parquet")

    def is_nested(self, name: str) -> bool:
        """Return whether a child table is still read from its parent's extract."""
        return not (self.stores(name) or self.stores(TABLES[name].nested_in))

    def with_nested(self, name: str) -> DataFrame:
        """Return each parent row paired with each of its child rows as a struct, or with null if it has none.

        Raw extracts are already nested, so they need no join.
        """
        table = TABLES[name]
        parent = TABLES[table.nested_in]
        if self.is_nested(name):
            child_expr = name if table.single else f"explode_outer({name}) AS {name}"
            return self.extract(parent.name).selectExpr(*parent.columns, child_expr)
        child_df = self[name].select(
            *parent.key, struct(*table.columns[:-1]).alias(name)
        )
        return self[parent.name].join(child_df, parent.key, "left")

    def unseen(
        self, df: DataFrame, log_name: str, join_keys: list[str], clustered_by: str
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in the table ``log_name``. This makes reruns idempotent."""
        return (
            anti_join_log(df, self[log_name], join_keys, clustered_by)
            if self.stores(log_name)
            else df
        )

    @contextmanager
    def change(self) -> Iterator[ChangeSet]:
        """Stage writes and commit them atomically on exit. Nothing is committed if the block raises.

        Intermediate tables created inside the block are deleted on exit.
        """
        change = ChangeSet(self.warehouse, self.get)
        with scratch.scratch_scope(self.spark):
            yield change
            change.commit()

    @contextmanager
    def draft(self, name: str) -> Iterator[Bank]:
        """Yield a draft bank whose commits survive a restart but are published only when the block completes."""
        draft = copy(self)
        draft._warehouse = self.warehouse.draft(name)
        yield draft
        self.warehouse.commit(draft.warehouse.tables, draft.warehouse.notes)


Source = Bank | Extracts


def open_bank(spark: SparkSession, source: Source) -> Bank:
    """Return ``source`` as a ``Bank``, so that every query can accept either a ``Bank`` or raw extracts."""
    return source if isinstance(source, Bank) else Bank(spark, source)
