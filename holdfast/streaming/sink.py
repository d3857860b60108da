"""Exactly-once streaming sink that commits each micro-batch to a `Store`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdfast.session import session_options
from holdfast.sources.store import Transaction, Store

# Data can arrive arbitrarily late, so state is never evicted. RocksDB keeps it off-heap.
_STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.blockCacheSizeMB": "64",
}


def start_stream(
    stream_df: DataFrame,
    store: Store,
    apply_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Run `apply_batch` on each batch's updated rows and commit its writes with the batch ID.

    With a trigger `interval` such as "1 minute", the query runs until stopped. Without one, it
    processes all available data and terminates. The checkpoint is kept in the store's folder, so
    restarting on the same folder resumes the query.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.notes.get("batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{store.folder.uri} is at batch {last_batch_id}, ahead of its checkpoint"
            )
        if batch_id == last_batch_id:
            # This batch is already committed, but Spark must still evaluate it to rebuild state.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit(batch=batch_id) as txn:
            apply_batch(txn, batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with session_options(stream_df.sparkSession, _STATE_STORE_OPTIONS):
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", store.folder.path("_stream"))
            .trigger(**trigger)
            .foreachBatch(commit_batch)
            .start()
        )
