"""Global row numbering without moving the whole table to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, monotonically_increasing_id

from ledgerloom.session import max_group_rows
from ledgerloom.sources.counts import RowCounter
from ledgerloom.sources.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_PARTITION_STRIDE = 1 << 33


def ascending(order_by: Order) -> list[Column]:
    """Return ascending, nulls-last sort expressions, the ordering used by all operators in this package."""
    return [asc_nulls_last(column) for column in order_by]


def _range_partition_with_ids(
    df: DataFrame, order_by: Order, output_col: str
) -> DataFrame:
    sort_cols = ascending(order_by)
    return (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(output_col, monotonically_increasing_id())
    )


def add_positions(
    df: DataFrame, order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Add a strictly increasing position, with gaps, following ``order_by``, which must be unique per row.

    The result is materialized so that retries and other readers cannot sample different range boundaries.
    """
    return materialize(_range_partition_with_ids(df, order_by, output_col))


def add_segments(df: DataFrame, order_by: Order) -> DataFrame:
    """Add ``position`` and ``segment``, where a segment holds at most ``max_group_rows`` consecutive rows."""
    segment_size = max_group_rows(df.sparkSession)
    return add_positions(df, order_by).withColumn(
        "segment", expr(f"position div {segment_size}")
    )


def within_segments(df: DataFrame, first_segment: int, last_segment: int) -> Column:
    """Return a filter for an inclusive segment range, using the stored position to allow predicate pushdown."""
    segment_size = max_group_rows(df.sparkSession)
    return col("position").between(
        first_segment * segment_size, (last_segment + 1) * segment_size - 1
    )


def add_row_numbers(
    df: DataFrame, order_by: Order, output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``, sorted by ``order_by``.

    Rows are numbered within each range partition. Only the per-partition row counts are collected, and
    that is skipped if the write shows that all rows are in the first partition.
    """
    later_partition_counter = RowCounter(
        _range_partition_with_ids(df, order_by, output_col),
        col(output_col) >= _PARTITION_STRIDE,
    )
    indexed_df = materialize(later_partition_counter.rows)
    if not later_partition_counter.count():
        return indexed_df.withColumn(output_col, col(output_col) + (after + 1))
    partition_id_sql = f"int({output_col} div {_PARTITION_STRIDE})"
    row_counts = dict(indexed_df.groupBy(expr(partition_id_sql)).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=after + 1,
    )
    offsets_sql = "array(" + ", ".join(f"{offset}L" for offset in offsets) + ")"
    return indexed_df.withColumn(
        output_col,
        expr(f"{offsets_sql}[{partition_id_sql}] + {output_col} % {_PARTITION_STRIDE}"),
    )
