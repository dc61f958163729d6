"""Buffer streaming rows in Spark's state store until the watermark passes their event-time window.

Spark advances the watermark only between micro-batches, so a backlog of months would otherwise be written to the
state store in full, only to be evicted one batch later. A stream that processes its backlog in a single batch
therefore precomputes the *next watermark*: the one in effect after that batch. Only rows beyond it need buffering.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    from_json,
    inline,
    struct,
    to_json,
    unix_millis,
    window,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from ledgerloom.sources.files import Folder
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.warehouse import schema_to_ddl, empty_dataframe

_MILLISECOND = timedelta(milliseconds=1)
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Spark drops rows whose event-time window ends before the watermark. This window ends after the year 2900.
_UNBOUNDED_WINDOW = "365000 days"


def _buffer_group(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    window_end_ms = int(key[0])
    buffered_rows = set(state.get[0] if state.exists else ())
    for batch in batches:
        buffered_rows.update(batch["row"])
    if window_end_ms < state.getCurrentWatermarkMs():
        state.remove()
        yield pd.DataFrame({"row": list(buffered_rows)})
    else:
        state.update((list(buffered_rows),))
        state.setTimeoutTimestamp(max(window_end_ms, 1))


def _parse_json_rows(json_df: DataFrame, schema: StructType) -> DataFrame:
    return json_df.select(
        inline(array(from_json("row", schema_to_ddl(schema), _JSON_OPTIONS)))
    )


def _slot_end_ms(time_col: str, window_size: timedelta) -> Column:
    """Return the end of each row's tumbling window (slot), in epoch milliseconds."""
    window_ms = window_size // _MILLISECOND
    return expr(
        f"unix_millis({time_col}) - pmod(unix_millis({time_col}), {window_ms}) + {window_ms}"
    )


def _next_batch_id(checkpoint: Folder) -> int:
    return max(
        (int(name) + 1 for name in checkpoint.names("commits/*") if name.isdigit()),
        default=0,
    )


def compute_next_watermark(
    checkpoint: str, backlog_df: DataFrame, watermark_col: Column, delay: timedelta
) -> int | None:
    """Return the watermark after the next micro-batch, in epoch milliseconds.

    That batch must consume all remaining rows of ``backlog_df``. A retried batch reads the same files as its first
    attempt, regardless of what has arrived since. The value is therefore persisted in ``checkpoint``, and is
    ``None`` if the first attempt did not record one.
    """
    checkpoint_dir = Folder(backlog_df.sparkSession, checkpoint)
    batch_id = _next_batch_id(checkpoint_dir)
    watermark_file = f"horizons/{batch_id}"
    if not checkpoint_dir.has(watermark_file):
        if checkpoint_dir.has(f"offsets/{batch_id}"):
            return None
        (max_time_ms,) = backlog_df.agg(unix_millis(F.max(watermark_col))).first()
        if max_time_ms is None:
            return None
        checkpoint_dir.create(watermark_file, str(max_time_ms))
    return int(checkpoint_dir.read(watermark_file)) - delay // _MILLISECOND


def buffer_until_watermark(
    stream_df: DataFrame,
    time_col: str,
    watermark_col: Column,
    delay: timedelta,
    window_size: timedelta,
    partition_key: Column,
    next_watermark_ms: int | None = None,
) -> DataFrame:
    """Buffer each row of ``stream_df`` until ``watermark_col`` is ``delay`` past the end of the row's window.

    Output batches are therefore ordered by ``time_col``. Late rows, whose window has already been emitted, are
    emitted immediately and never dropped. The state store has one key and one timer per window and
    ``partition_key``, which must keep each group small. Rows buffered in the same group are deduplicated.

    Rows whose window ends before ``next_watermark_ms`` bypass the state store and are emitted in the batch they
    arrive in. The caller adds expired rows from earlier batches to that batch (see ``materialize_expired_rows``),
    and must ignore those rows when the state store emits them later.
    """
    window_end_ms = _slot_end_ms(time_col, window_size)
    if next_watermark_ms is not None:
        buffered_df = buffer_until_watermark(
            stream_df.where(window_end_ms >= next_watermark_ms),
            time_col,
            watermark_col,
            delay,
            window_size,
            partition_key,
        )
        return stream_df.where(window_end_ms < next_watermark_ms).unionByName(
            buffered_df
        )
    serialized_df = stream_df.select(
        window_end_ms.alias("due"),
        partition_key.alias("part"),
        to_json(struct("*"), _JSON_OPTIONS).alias("row"),
        watermark_col.alias("clock"),
    )
    watermarked_df = serialized_df.withWatermark(
        "clock", f"{delay // _MILLISECOND} milliseconds"
    )
    grouped = watermarked_df.withColumn(
        "clock", window("clock", _UNBOUNDED_WINDOW)
    ).groupBy("due", "part")
    emitted_df = grouped.applyInPandasWithState(
        _buffer_group,
        "row string",
        "rows array<string>",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return _parse_json_rows(emitted_df, stream_df.schema)


def read_buffered_rows(
    spark: SparkSession, checkpoint: str, schema: StructType
) -> DataFrame:
    """Read the rows buffered in the state store at ``checkpoint``, as of the last committed micro-batch."""
    if not _next_batch_id(Folder(spark, checkpoint)):
        return empty_dataframe(spark, schema_to_ddl(schema))
    state_df = spark.read.format("statestore").load(checkpoint)
    return _parse_json_rows(
        state_df.select(explode("value.groupState.rows").alias("row")), schema
    )


def materialize_expired_rows(
    buffered_df: DataFrame,
    time_col: str,
    window_size: timedelta,
    next_watermark_ms: int,
) -> DataFrame:
    """Materialize the rows of ``buffered_df`` whose window ends before ``next_watermark_ms``."""
    return materialize(
        buffered_df.where(_slot_end_ms(time_col, window_size) < next_watermark_ms)
    )
