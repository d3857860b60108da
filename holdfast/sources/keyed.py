"""Keyed tables with one current row per key, upserted without rewriting unchanged rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from holdfast.session import broadcast_if_small
from holdfast.sources.store import Transaction, Store

# Up to this many keys are pushed down to the Parquet reader so it can skip non-matching pages.
MAX_PUSHED_KEYS = 500


def cluster_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort rows so that each key lands in a single file and Parquet page."""
    return rows.repartitionByRange(key).sortWithinPartitions(key)


class BatchKeys:
    """The distinct keys of a batch, computed once and reused to filter multiple tables.

    `expected` is an estimated key count, used to skip collecting keys when there are too many to
    push down. It does not affect results.
    """

    def __init__(self, batch: DataFrame, key: str, expected: int = 0) -> None:
        keys_df = batch.select(key).distinct()
        key_rows = (
            keys_df.take(MAX_PUSHED_KEYS + 1) if expected <= MAX_PUSHED_KEYS else None
        )
        self.few = key_rows is not None and len(key_rows) <= MAX_PUSHED_KEYS
        self.found = (
            [row[0] for row in key_rows] if self.few else broadcast_if_small(keys_df)
        )


def filter_by_batch_keys(
    stored_df: DataFrame, batch: DataFrame | BatchKeys, key: str
) -> DataFrame:
    """Filter stored rows to the keys in a batch, ahead of any shuffle.

    Small key sets are pushed down as a scan filter. Larger ones use a semi join, and are broadcast
    if their measured size allows it.
    """
    keys = batch if isinstance(batch, BatchKeys) else BatchKeys(batch, key)
    if keys.few:
        return stored_df.filter(col(key).isin(keys.found))
    return stored_df.join(keys.found, key, "left_semi")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: upserts append changed rows, and reads deduplicate by key.

    The current row for a key is the one with the highest `precedence` values (nulls lowest), with
    ties going to the latest write. The table is periodically compacted to its current rows.
    """

    name: str
    key: str
    precedence: Sequence[str] = ()

    def upsert(self, txn: Transaction, rows: DataFrame) -> None:
        versioned_df = rows.withColumn("_version", lit(txn.version).cast("long"))
        txn.append_or_compact(
            self.name,
            versioned_df.sortWithinPartitions(self.key),
            lambda all_rows: cluster_by_key(self._winners(all_rows), self.key),
        )

    def read(
        self, store: Store, keys: DataFrame | BatchKeys | None = None
    ) -> DataFrame:
        """Return the current row for each key, optionally restricted to `keys`."""
        df = store.read(self.name)
        if keys is not None:
            df = filter_by_batch_keys(df, keys, self.key)
        return self._winners(df).drop("_version")

    def _winners(self, rows: DataFrame) -> DataFrame:
        values = struct(*(name for name in rows.columns if name != self.key))
        current_row = max_by(values, struct(*self.precedence, "_version"))
        return (
            rows.groupBy(self.key)
            .agg(current_row.alias("row"))
            .select(self.key, "row.*")
        )
