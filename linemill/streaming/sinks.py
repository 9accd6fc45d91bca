"""Exactly-once streaming sinks.

Each stream stores its checkpoint inside its target table, so restarting with the same table resumes the
stream. Each micro-batch is committed as the table version matching its batch ID. Writes are idempotent:
a batch replayed after a restart is not written again if its version already exists.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linemill.sources.folders import exists, atomic_output_folder
from linemill.sources.versions import UpsertTable

CHECKPOINT_FOLDER = "_checkpoint"

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def upsert_stream(
    df: DataFrame,
    table: UpsertTable,
    interval: str | None,
    prepare: Callable[[DataFrame, int], DataFrame] = lambda batch, batch_id: batch,
) -> StreamingQuery:
    """Transform each micro-batch's updated rows with ``prepare(batch, batch_id)`` and upsert them into ``table``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id >= table.versions.next_number():
            table.upsert(prepare(batch, batch_id), batch_id)
        else:
            _recompute_batch(batch)

    writer = df.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start_query(df.sparkSession, writer, table.versions.path, interval)


def append_changes(
    df: DataFrame,
    path: str,
    interval: str | None,
    prepare: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Transform each micro-batch's updated rows with ``prepare`` and append them using ``append_batch``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not append_batch(prepare(batch), path, batch_id):
            _recompute_batch(batch)

    return _start_query(
        df.sparkSession,
        df.writeStream.outputMode("update").foreachBatch(write_batch),
        path,
        interval,
    )


def append_batch(df: DataFrame, path: str, batch_id: int) -> bool:
    """Write the Parquet partition ``batch=<batch_id>`` unless it already exists. Return whether it was written."""
    partition_path = f"{path}/batch={batch_id}"
    if exists(df.sparkSession, partition_path):
        return False
    with atomic_output_folder(df.sparkSession, partition_path) as temp_path:
        df.write.parquet(temp_path)
    return True


def append_stream(
    df: DataFrame,
    path: str,
    fmt: str,
    interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append rows to a file sink. Spark readers that load ``path`` see only committed batches."""
    writer = df.writeStream.format(fmt).option("path", path).partitionBy(*partition_by)
    return _start_query(df.sparkSession, writer, path, interval)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. Stop them all if one fails or the wait is interrupted."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def _recompute_batch(batch: DataFrame) -> None:
    """Evaluate an already written batch without writing it, since the state store only advances on evaluation."""
    batch.write.format("noop").mode("append").save()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, such as ``"1 minute"``, or with ``availableNow`` if unset."""
    writer = writer.option("checkpointLocation", f"{path}/{CHECKPOINT_FOLDER}")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    if spark.conf.get(STATE_STORE_SETTING, None):
        return writer.start()
    # Late records are never dropped, so state is unbounded. Use RocksDB to keep it off the JVM heap.
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    try:
        return writer.start()
    finally:
        spark.conf.unset(STATE_STORE_SETTING)
