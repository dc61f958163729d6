"""Join helpers that handle skewed keys and stay cheap when one side is small."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, ceil, col, count_if, lit

from ledgerloom.session import max_group_rows
from ledgerloom.sources.scratch import materialize

_PARTITION_COUNT_UPPER_BOUND = 1 << 20
_BULK_RATIO = 4


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str] | Column, how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` that has one row per key.

    Spark broadcasts the lookup table if it measures it as small. Otherwise it splits the skewed partitions,
    but only when both sides come directly from a shuffle, which an aggregate on the join key does
    not. The ``coalesce`` merges no partitions: it forces the planner to shuffle the lookup table separately.
    """
    return df.join(lookup_df.coalesce(_PARTITION_COUNT_UPPER_BOUND), on, how)


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint to prevent a broadcast in joins where both sides grow with the bank's data.

    Spark greatly underestimates the size of a few columns of a compressed file, and would send millions of
    rows through the driver.
    """
    return df.hint("merge")


def flag_matches(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows that match the distinct ``keys_df`` on all of its columns."""
    joined_df = lookup_join(
        df, keys_df.withColumn(flag_col, lit(True)), keys_df.columns
    )
    return joined_df.withColumn(flag_col, col(flag_col).isNotNull())


def _size(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _size(df) <= threshold


def is_bulk(batch_df: DataFrame, table_df: DataFrame) -> bool:
    """Return whether a working copy of ``table_df`` is at most ``_BULK_RATIO`` times the size of a stored ``batch_df``."""
    return _size(table_df) <= _BULK_RATIO * _size(batch_df)


def prefilter_by_batch_keys(
    batch_df: DataFrame, table_df: DataFrame, join_key: str
) -> DataFrame:
    """Prefilter ``table_df``, keeping at least the rows whose join key occurs in ``batch_df``.

    An outer join cannot broadcast its preserved side, so looking up a micro-batch in a large table would
    shuffle that table. With the prefilter it is only scanned. Large batches skip the prefilter.
    """
    keys_df = batch_df.select(join_key)
    if fits_broadcast(table_df) or not fits_broadcast(keys_df):
        return table_df
    return table_df.join(broadcast(keys_df), join_key, "left_semi")


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, join_key: str, left_id: str, right_id: str
) -> DataFrame:
    """Run a salted many-to-many inner join, for reports that output every matching pair.

    A key with modest inputs can produce a huge output, which Spark's skew handling does not detect. Each
    side of such a key is therefore hashed into salt buckets (stripes). Every pair of stripes forms a tile that
    is joined independently and yields about ``max_group_rows`` rows. A non-skewed key is a single tile.
    """
    spark = left_df.sparkSession
    rows_per_stripe = isqrt(max_group_rows(spark))
    keys_df = left_df.select(join_key, lit(True).alias("is_left")).union(
        right_df.select(join_key, lit(False))
    )
    stripe_counts_df = materialize(
        keys_df.dropna()
        .groupBy(join_key)
        .agg(
            ceil(count_if("is_left") / rows_per_stripe).alias("left_stripes"),
            ceil(count_if(~col("is_left")) / rows_per_stripe).alias("right_stripes"),
        )
        .filter("left_stripes > 1 OR right_stripes > 1")
    )
    salted_key = [join_key, "left_stripe", "right_stripe"]
    # Use an explicit partition count, or AQE would coalesce the tiles based on their small input size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, id_col: str, side: str, other_side: str) -> DataFrame:
        return (
            lookup_join(df, stripe_counts_df, join_key)
            .selectExpr(
                *df.columns,
                f"pmod(xxhash64({id_col}), greatest({side}_stripes, 1)) AS {side}_stripe",
                f"explode(sequence(0L, greatest({other_side}_stripes, 1) - 1)) AS {other_side}_stripe",
            )
            .repartition(num_partitions, *salted_key)
        )

    joined_df = add_salt(left_df, left_id, "left", "right").join(
        add_salt(right_df, right_id, "right", "left"), salted_key
    )
    return joined_df.drop("left_stripe", "right_stripe")
