"""Streaming job that ingests files as they arrive in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from holdfast.plans.ingest import ingest_incremental, find_new_files
from holdfast.settings import FileSettings
from holdfast.sources.deliveries import list_files, stream_files
from holdfast.sources.feeds import FEEDS
from holdfast.sources.store import Transaction, Store
from holdfast.streaming.sink import start_stream

# Spark's file stream skips empty files, so scan the input folder for them every this many batches.
BATCHES_PER_SEARCH = 100


def start_ingest_stream(
    spark: SparkSession,
    input_dir: str,
    folder: str,
    settings: FileSettings,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each new archive or CSV file to the same tables as the batch ingest, exactly once.

    Files must arrive atomically: upload under a dot-prefixed name, then rename. Each batch reads
    only its own files. Empty files contain no records and are added to the audit table on every
    startup and every `BATCHES_PER_SEARCH` batches.
    """
    store = Store(spark, folder)

    def list_empty_files() -> DataFrame:
        return list_files(spark, input_dir).filter(col("length") == 0)

    with store.commit() as txn:
        for feed in FEEDS:
            txn.declare(feed.table, feed.schema(settings.id_type))
        if not (
            new_empty_files_df := find_new_files(store, list_empty_files())
        ).isEmpty():
            ingest_incremental(txn, new_empty_files_df, settings)

    def apply_batch(txn: Transaction, files_df: DataFrame) -> None:
        if (txn.notes["batch"] + 1) % BATCHES_PER_SEARCH == 0:
            files_df = files_df.union(list_empty_files())
        ingest_incremental(txn, find_new_files(store, files_df), settings)

    return start_stream(stream_files(spark, input_dir), store, apply_batch, interval)
