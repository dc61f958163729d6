"""Read feeds as streams and commit each micro-batch exactly once."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.schema import TABLES
from ledgerloom.sources.bank import Bank
from ledgerloom.sources.change import ChangeSet
from ledgerloom.sources.files import Folder
from ledgerloom.sources.warehouse import ConflictError, schema_to_ddl, empty_dataframe

log = logging.getLogger(__name__)

BatchHandler = Callable[[ChangeSet, DataFrame], None]


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a stream. By default, it processes all available files and then stops.

    Set ``every`` to a processing-time interval, such as "30 seconds", to keep it running.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def read_feed(bank: Bank, name: str, trigger_config: Pace) -> DataFrame:
    """Read an extract as a file stream with its declared schema, oldest file first."""
    if isinstance(bank.extracts, Mapping):
        if name not in bank.extracts:
            raise ValueError(
                f"A stream reads {name} from the extracts, and none were given for it."
            )
        return bank.extracts[name]
    reader = bank.spark.readStream.schema(TABLES[name].ddl)
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # The glob pattern matches either a single file or a directory of files.
    return reader.parquet(f"{bank.extracts}/{{{name}.parquet}}")


def read_backlog(bank: Bank, name: str, trigger_config: Pace) -> DataFrame | None:
    """Read a feed's existing files if the stream will process them in one batch and stop, else return ``None``."""
    if trigger_config != AVAILABLE_NOW or isinstance(bank.extracts, Mapping):
        return None
    return (
        bank.extract(name)
        if Folder(bank.spark, bank.extracts).has(f"{name}.parquet")
        else None
    )


def with_arrival_time(feed: DataFrame) -> DataFrame:
    """Add the source file's modification time as ``arrived_at``, unless the column already exists.

    This timestamp is independent of the row data and, unlike the system clock, is stable across batch retries.
    """
    if "arrived_at" in feed.columns:
        return feed
    return feed.withColumn("arrived_at", col("_metadata.file_modification_time"))


def _commit_batch_once(
    bank: Bank,
    progress_key: str,
    handler: BatchHandler,
    batch: DataFrame,
    batch_id: int,
) -> None:
    while True:
        bank.warehouse.refresh()
        if batch_id <= bank.warehouse.notes.get(progress_key, -1):
            # A stateful stream must still evaluate the batch to persist its state.
            batch.write.format("noop").mode("append").save()
            return
        try:
            with bank.change() as change:
                handler(change, batch)
                change.note(**{progress_key: batch_id})
            return
        except ConflictError:
            log.info(
                "%s: another job committed first, so batch %d is judged again",
                progress_key,
                batch_id,
            )


def checkpoint_path(bank: Bank, name: str) -> str:
    return f"{bank.warehouse.folder.path}/_streams/{name}"


def run_stream(
    bank: Bank,
    name: str,
    stream: DataFrame,
    handler: BatchHandler,
    trigger_config: Pace,
) -> None:
    """Run ``handler`` on each micro-batch, against the latest table state, until the stream terminates.

    The batch id is committed together with the tables. If the job stops after that commit but before
    Spark's own, Spark redelivers the batch and it is skipped. A stream that loses its checkpoint
    rereads all files and restarts its batch ids, so progress is tracked per query id.
    """
    spark = bank.spark
    checkpoint = checkpoint_path(bank, name)
    empty_df = empty_dataframe(spark, schema_to_ddl(stream.schema))

    def get_progress_key() -> str:
        query_id = json.loads(Folder(spark, checkpoint).read("metadata"))["id"]
        return f"stream_{name}_{query_id}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        # The union moves the rows out of the stream's own session, which may have adaptive query execution disabled.
        _commit_batch_once(
            bank, get_progress_key(), handler, empty_df.union(batch), batch_id
        )

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if get_progress_key() not in bank.warehouse.notes:
        # No files have arrived yet, so process an empty batch to create the output tables.
        with bank.change() as change:
            handler(change, empty_df)
