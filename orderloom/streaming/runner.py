"""Helpers for reading tables as streams and starting queries with exactly-once output."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderloom.schema import Table
from orderloom.session import is_local
from orderloom.sources import files
from orderloom.sources.manifest import TableVersion
from orderloom.sources.store import MissingTable, TableStore, empty, plain_table_path

# Never skip a file because of its age.
UNLIMITED_FILE_AGE = "36500d"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger and rate-limit settings for a streaming query.

    Attributes:
        interval: Processing-time trigger interval, such as ``"1 minute"``. If unset, the query
            processes all available files and stops.
        batch_bytes: Maximum input size per micro-batch. A batch always takes at least one file;
            files over the limit are deferred to later batches.
    """

    interval: str | None = None
    batch_bytes: int = 64 * 1024**3


def read_stream(
    spark: SparkSession,
    folder: str,
    table: Table,
    trigger: TriggerOptions = TriggerOptions(),
    **options: str,
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a file stream, using the table's declared schema."""
    if not files.exists(spark, plain_table_path(folder, table)):
        raise MissingTable(
            f"{plain_table_path(folder, table)} must exist before it can be streamed"
        )
    reader = spark.readStream.options(
        maxBytesPerTrigger=trigger.batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
    )
    # The file source requires a directory or a glob; a glob also lets the path be a single file.
    return (
        reader.options(**options)
        .schema(table.ddl)
        .parquet(f"{folder}/{{{table.name}.parquet}}")
    )


def _checkpoint_path(store: TableStore, job: str) -> str:
    return f"{store.root}/_streams/{job}"


def _start_query(
    writer: DataStreamWriter, store: TableStore, job: str, trigger: TriggerOptions
) -> StreamingQuery:
    """Start the query with defaults for any unset state settings, then restore the session config."""
    trigger_kwargs = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = writer.trigger(**trigger_kwargs).option(
        "checkpointLocation", _checkpoint_path(store, job)
    )
    conf = store.spark.conf
    settings = dict(STATE_SETTINGS)
    if is_local(store.spark):
        # Each partition opens its own state stores; the default of 200 is too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            store.spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, settings[key])
        return writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)


def start_append_stream(
    df: DataFrame, store: TableStore, table: Table, trigger: TriggerOptions
) -> StreamingQuery:
    """Append a stream to ``table``. Spark's file sink commits each batch atomically, exactly once."""
    writer = df.select(*table.columns).writeStream.format("parquet")
    return _start_query(
        writer.option("path", plain_table_path(store.root, table)),
        store,
        table.name,
        trigger,
    )


def start_foreach_batch(
    df: DataFrame,
    store: TableStore,
    job: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: TriggerOptions,
) -> StreamingQuery:
    """Call ``process_batch`` at least once with each update-mode micro-batch and its batch id."""
    return _start_query(
        df.writeStream.outputMode("update").foreachBatch(process_batch),
        store,
        job,
        trigger,
    )


def get_last_seen_version(store: TableStore, job: str) -> int:
    """Return the store version that ``job`` read for its last commit, or 0 if it has none."""
    return store.progress.get(f"{job}_seen", 0)


def build_version_progress(store: TableStore, job: str) -> dict[str, int]:
    """Build the progress entry recording that ``job`` has read this store version."""
    return {f"{job}_seen": store.version}


def start_publish_stream(
    df: DataFrame,
    store: TableStore,
    job: str,
    write_batch: Callable[[TableStore, DataFrame], Iterable[TableVersion]],
    trigger: TriggerOptions,
    aggregate_tables: Sequence[Table] = (),
) -> StreamingQuery:
    """Commit the table versions that ``write_batch`` returns for each update-mode micro-batch.

    The query id and batch id are committed with the tables, so a batch replayed after a restart is
    not applied twice. It is still fully consumed to bring the streaming state up to date. A query
    with a new checkpoint reprocesses all of its input, so the ``aggregate_tables`` that hold its
    running totals are truncated first.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        current_store = store.reopened()
        metadata = files.read_text(
            store.spark, f"{_checkpoint_path(store, job)}/metadata"
        )
        query_id = json.loads(metadata)["id"]
        is_new_query = current_store.progress.get(f"{job}_stream", query_id) != query_id
        if is_new_query and aggregate_tables:
            current_store.publish(*map(empty, aggregate_tables))
        if is_new_query or batch_id > current_store.progress.get(job, -1):
            progress = {
                job: batch_id,
                f"{job}_stream": query_id,
                **build_version_progress(current_store, job),
            }
            current_store.publish(*write_batch(current_store, batch), progress=progress)
        else:
            batch.write.format("noop").mode("overwrite").save()

    return start_foreach_batch(df, store, job, publish_batch, trigger)


@contextmanager
def staged(spark: SparkSession, batch: DataFrame) -> Iterator[DataFrame]:
    """Stage a stateful micro-batch in temporary Parquet files for the duration of the context.

    State is updated only once, however often the result is read. The result is also bound to
    ``spark`` rather than the query's own session, where Spark disables adaptive query execution.
    """
    with files.temporary_folder(spark) as folder:
        batch.write.parquet(f"{folder}/batch")
        yield spark.read.schema(batch.schema).parquet(f"{folder}/batch")
