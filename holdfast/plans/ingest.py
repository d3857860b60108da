"""Ingest delivered files into typed tables, accounting for every file and record.

The store holds one table per feed, `rejected` (quarantined records and files, each with a rejection
reason) and `files` (the audit table). All are updated in a single commit, so the audit table also
serves as the checkpoint of which files have already been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nvl2,
    when,
)

from holdfast.operators.frames import union_by_name
from holdfast.session import materialize
from holdfast.settings import FileSettings
from holdfast.sources.deliveries import (
    FILE_REJECTION_REASONS,
    identify_files,
    split_into_passes,
    list_files,
    read_records,
)
from holdfast.sources.feeds import FEEDS
from holdfast.sources.keyed import cluster_by_key, filter_by_batch_keys
from holdfast.sources.store import Transaction, Store

AUDIT_TABLE = "files"
REJECTED_TABLE = "rejected"

_TABLES = {
    **{feed.table: ("file_id", *feed.columns) for feed in FEEDS},
    REJECTED_TABLE: ("file_key", "file_id", "feed", "reason", "record"),
}


def ingest(
    spark: SparkSession, inbox: str, folder: str, settings: FileSettings
) -> Store:
    """Ingest the files under `inbox` that have not been processed yet, identified by path."""
    store = Store(spark, folder)
    with store.commit() as txn:
        ingest_incremental(
            txn, find_new_files(store, list_files(spark, inbox)), settings
        )
    return store


def find_new_files(store: Store, listed_files: DataFrame) -> DataFrame:
    """Identify the listed files and return those missing from the audit table.

    The audit table lookup is restricted to the keys of the listed files.
    """
    files = materialize(identify_files(listed_files))
    if AUDIT_TABLE not in store:
        return files
    audited_files = filter_by_batch_keys(store.read(AUDIT_TABLE), files, "file_key")
    return materialize(
        files.join(audited_files, "path", "left_anti").select(files.columns)
    )


def ingest_incremental(
    txn: Transaction, files: DataFrame, settings: FileSettings
) -> dict[str, DataFrame]:
    """Append the records of the files from `find_new_files` and return the new rows per table."""
    records = _write_records(txn, files, settings, replace=False)
    audit_df = _build_file_audit(files, records).sortWithinPartitions("file_key")
    txn.append_or_compact(
        AUDIT_TABLE, audit_df, lambda df: cluster_by_key(df, "file_key")
    )
    return {
        name: records.filter(col("destination") == name).select(*columns)
        for name, columns in _TABLES.items()
    }


def ingest_full_refresh(
    txn: Transaction, listed_files: DataFrame, settings: FileSettings
) -> None:
    """Overwrite all ingested tables with the contents of the listed files."""
    files = materialize(identify_files(listed_files))
    txn.replace(
        AUDIT_TABLE,
        _build_file_audit(files, _write_records(txn, files, settings, replace=True)),
    )


def rejection_summary(store: Store) -> DataFrame:
    """Count the affected files and rejected records per feed and rejection reason."""
    is_file_rejection = col("reason").isin(*FILE_REJECTION_REASONS)
    grouped = store.read(REJECTED_TABLE).groupBy("feed", "reason")
    return grouped.agg(
        count_distinct("file_key").alias("files"),
        count_if(~is_file_rejection).alias("records"),
    )


def _write_records(
    txn: Transaction, files: DataFrame, settings: FileSettings, replace: bool
) -> DataFrame:
    """Route each record of the files to its destination table and return all written records."""
    written_dfs = []
    for file_batch in split_into_passes(files):
        records = read_records(file_batch, settings, txn.scratch_folder())
        routed_df = records.withColumn(
            "destination", nvl2("reason", lit(REJECTED_TABLE), "feed")
        )
        written_dfs.append(
            txn.distribute(routed_df, _TABLES, replace and not written_dfs)
        )
    return union_by_name(*written_dfs)


def _build_file_audit(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per file with its `status` and, if loaded, accepted and rejected counts."""
    reason = col("reason")
    file_stats = records.groupBy("file_key").agg(
        F.max(array_position(lit(list(FILE_REJECTION_REASONS)), reason)).alias(
            "file_reason"
        ),
        count_if(reason.isNull()).alias("accepted"),
        count(reason).alias("rejected"),
    )
    is_loaded = col("file_reason") == 0
    return (
        files.join(file_stats, "file_key", "left")
        .fillna(0, subset=["file_reason", "accepted", "rejected"])
        .select(
            *files.drop("modified").columns,
            lit(["loaded", *FILE_REJECTION_REASONS])[col("file_reason")].alias(
                "status"
            ),
            when(is_loaded, col("accepted")).alias("accepted_records"),
            when(is_loaded, col("rejected")).alias("rejected_records"),
        )
    )
