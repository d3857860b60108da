"""Exact context counts for a corpus of any size, and their lookup for the rows that need them.

The most frequent slots are sent to every task, up to the broadcast size limit. The rest stay in a
table and are looked up with a join. Results do not depend on where that cutoff falls.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    explode_outer,
    floor,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)

from holdfast.llm.batches import SLICE_BYTES, iter_text_slices
from holdfast.llm.bit_mixer import (
    NODES_PER_SLOT,
    ContextOrders,
    ContextPredictors,
    SlotLogOdds,
    counts_to_log_odds,
)
from holdfast.session import BROADCAST_BYTES, broadcast_if_small, materialize

# Each slot takes an 8-byte key plus one byte per node.
MAX_COMMON_SLOTS = BROADCAST_BYTES // (8 + NODES_PER_SLOT)

# Counts are binned on a log scale, which keeps the number of bins small.
_BINS_PER_DOUBLING = 8

# Each slice emits one row per distinct event, so larger slices emit fewer rows overall.
_COUNT_SLICE_BYTES = 2 * SLICE_BYTES


@dataclass(frozen=True)
class SlotTable:
    """All slots of a corpus: `common` slots in memory and `rare` slots, if any, in a DataFrame."""

    common: ContextPredictors
    rare: DataFrame | None

    def attach(self, df: DataFrame, missing_keys: Column) -> DataFrame:
        """Add a `rare` column with the rare slots that match each row's `missing_keys`.

        Rows whose hashes collide get each other's slots as well as their own, which is harmless.
        """
        if self.rare is None:
            null_slots = lit(None).cast("array<struct<slot long, odds binary>>")
            return df.withColumn("rare", null_slots)
        keyed_df = df.withColumn("asker", xxhash64(*df.columns))
        matched_df = (
            keyed_df.select(
                "asker", explode_outer(array_distinct(missing_keys)).alias("slot")
            )
            .filter(col("slot").isNotNull())
            .distinct()
            .join(self.rare, "slot")
            .groupBy("asker")
            .agg(collect_list(struct("slot", "odds")).alias("rare"))
        )
        return keyed_df.join(broadcast_if_small(matched_df), "asker", "left").drop(
            "asker"
        )


def load_predictors(common: ContextPredictors, rare: pa.ListArray) -> ContextPredictors:
    """Extend `common` with the `rare` column added by `SlotTable.attach`. Runs on executors."""
    return common.plus(SlotLogOdds.of(*rare.flatten().flatten()))


def count_events(texts_df: DataFrame, contexts: ContextOrders) -> DataFrame:
    """Return the count `n` of each `event` per `fold` (0 or 1). Identical texts share a fold."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold in (0, 1):
                fold_texts = batch["text"].filter(batch["fold"].to_numpy() == fold)
                for text_slice in iter_text_slices(fold_texts, _COUNT_SLICE_BYTES):
                    events, counts = contexts.count(text_slice)
                    columns = [
                        np.full(len(events), fold, np.int8),
                        events.view(np.int64),
                        counts,
                    ]
                    yield pa.record_batch(columns, names=["fold", "event", "n"])

    folds_df = texts_df.select("text", pmod(F.hash("text"), lit(2)).alias("fold"))
    partial_counts_df = folds_df.mapInArrow(
        count_partition, "fold byte, event long, n long"
    )
    return materialize(
        partial_counts_df.groupBy("fold", "event").agg(F.sum("n").alias("n"))
    )


def build_slot_table(
    events_df: DataFrame, contexts: ContextOrders, common_slots: int = MAX_COMMON_SLOTS
) -> SlotTable:
    """Aggregate event counts by order, context and nibble, and convert the sums to log odds."""

    def expand_to_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, nibbles = contexts.cells(batch["event"].to_numpy().view(np.uint64))
            event_counts = np.broadcast_to(batch["n"].to_numpy()[:, None], keys.shape)
            cells = pa.table(
                {
                    "slot": keys.ravel(),
                    "half": nibbles.ravel(),
                    "n": event_counts.ravel(),
                }
            )
            partial_sums = cells.group_by(
                ["slot", "half"], use_threads=False
            ).aggregate([("n", "sum")])
            yield from partial_sums.rename_columns({"n_sum": "n"}).to_batches()

    def pack_log_odds(counts: pa.Array) -> pa.Array:
        log_odds = counts_to_log_odds(counts.flatten().to_numpy().reshape(-1, 16))
        packed = pa.Array.from_buffers(
            pa.binary(NODES_PER_SLOT), len(log_odds), [None, pa.py_buffer(log_odds)]
        )
        return packed.cast(pa.binary())

    nibble_counts = array(
        *(F.sum(col("n") * (col("half") == k).cast("int")) for k in range(16))
    )
    slots_df = materialize(
        events_df.mapInArrow(expand_to_slots, "slot long, half byte, n long")
        .groupBy("slot")
        .agg(nibble_counts.alias("counts"), F.sum("n").alias("n"))
        .select(
            "slot",
            arrow_udf(pack_log_odds, "binary")("counts").alias("odds"),
            floor(log2("n") * _BINS_PER_DOUBLING).alias("grade"),
        )
    )
    common_df, rare_df = slots_df, None
    for count_bin, n_slots in sorted(
        slots_df.groupBy("grade").count().collect(), reverse=True
    ):
        common_slots -= n_slots
        if common_slots < 0:
            common_df, rare_df = slots_df.filter(
                slots_df.grade > count_bin
            ), slots_df.filter(slots_df.grade <= count_bin)
            break
    columns = (
        column.combine_chunks() for column in common_df.drop("grade").toArrow().columns
    )
    return SlotTable(ContextPredictors(contexts, (SlotLogOdds.of(*columns),)), rare_df)
