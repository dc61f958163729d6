"""Skew-tolerant running aggregates over each key's ordered history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lit, max_by, struct, when

from ledgerloom.operators.numbering import ascending, add_segments
from ledgerloom.session import max_group_rows
from ledgerloom.sources.scratch import materialize

Columns = Mapping[str, Column]


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key, split so that no task gets more than ``max_group_rows`` rows of one key.

    ``short`` holds the keys that fit in one task. ``long`` holds the skewed keys, if any, split
    into consecutive segments. Segments are processed in parallel, and only one summary row
    per segment is needed to carry values forward to the next.
    """

    short: DataFrame
    long: DataFrame | None
    key: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        census: DataFrame | None = None,
    ) -> Timeline:
        """Build a timeline from ``df``. The key must not be null, and ``order`` must be unique within each key.

        ``df`` is read more than once, so materialize it if it is expensive. If given, ``census`` is used to
        count rows per key instead. It can be any cheaper DataFrame with at least as many rows for each key.
        """
        census = df if census is None else census
        max_rows = max_group_rows(df.sparkSession)
        if not _has_more_rows(census, max_rows):
            return cls(df, None, key, order)
        skewed_keys_df = materialize(
            census.groupBy(*key).count().dropna().filter(col("count") > max_rows)
        )
        if skewed_keys_df.isEmpty():
            return cls(df, None, key, order)
        long_df = add_segments(
            df.join(skewed_keys_df, list(key), "left_semi"), [*key, *order]
        )
        return cls(df.join(skewed_keys_df, list(key), "left_anti"), long_df, key, order)

    @property
    def rows(self) -> DataFrame:
        return (
            self.short
            if self.long is None
            else self.short.unionByName(self.long.drop("position", "segment"))
        )

    def with_columns(self, **columns: Column) -> Timeline:
        long_df = None if self.long is None else self.long.withColumns(columns)
        return replace(self, short=self.short.withColumns(columns), long=long_df)

    def running(
        self, sums: Columns | None = None, previous: Columns | None = None
    ) -> Timeline:
        """Add running columns, given as mappings from output column name to expression.

        ``sums`` are cumulative sums of a non-null value, including the current row. ``previous`` columns hold
        the last non-null value before the current row.
        """
        sums, previous = sums or {}, previous or {}
        key_window = Window.partitionBy(*self.key).orderBy(*ascending(self.order))
        short_df = self.short.withColumns(
            _build_scan_columns(key_window, sums, previous)
        )
        return replace(
            self,
            short=short_df,
            long=None if self.long is None else self._scan_segments(sums, previous),
        )

    def _scan_segments(self, sums: Columns, previous: Columns) -> DataFrame:
        segment_key = [*self.key, "segment"]
        summary_df = self.long.groupBy(*segment_key).agg(
            *(F.sum(value).alias(name) for name, value in sums.items()),
            *(
                max_by(value, when(value.isNotNull(), col("position"))).alias(name)
                for name, value in previous.items()
            ),
        )
        preceding_window = (
            Window.partitionBy(*self.key)
            .orderBy("segment")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_forward = struct(
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
                for name in sums
            ),
            *(
                last(name, ignorenulls=True).over(preceding_window).alias(name)
                for name in previous
            ),
        )
        scanned_df = (
            self.long.withColumns(
                _build_scan_columns(
                    Window.partitionBy(*segment_key).orderBy("position"), sums, previous
                )
            )
            .join(
                summary_df.select(*segment_key, carry_forward.alias("carried")),
                segment_key,
            )
            .withColumns({name: col(name) + col(f"carried.{name}") for name in sums})
            .withColumns({name: coalesce(name, f"carried.{name}") for name in previous})
        )
        return materialize(scanned_df.drop("carried"))


def _has_more_rows(df: DataFrame, threshold: int) -> bool:
    """Return whether ``df`` exceeds ``threshold`` rows. Reads no columns, avoids a shuffle and stops early."""
    return bool(df.select().offset(threshold).take(1))


def _build_scan_columns(
    window: WindowSpec, sums: Columns, previous: Columns
) -> dict[str, Column]:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        **{name: F.sum(value).over(cumulative_window) for name, value in sums.items()},
        **{
            name: last(value, ignorenulls=True).over(preceding_window)
            for name, value in previous.items()
        },
    }
