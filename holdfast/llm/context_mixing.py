"""Score texts by how well a context-mixing model of the corpus compresses them.

Several predictors, each keyed by the last few bytes, estimate the odds of every bit from exact
counts over all training texts. A logistic mixer combines them with gated weights and adapts online
to each text it scores. Ordinary prose takes few bits per byte; junk and out-of-distribution content
take many. Texts are modelled as UTF-8 with ASCII letters lowercased, plus an end-of-text marker.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length

from holdfast.llm.batches import SLICE_BYTES, make_list_array, iter_text_slices
from holdfast.llm.bit_mixer import ContextOrders, Mixer
from holdfast.llm.columns import null_to_empty
from holdfast.llm.context_counts import (
    MAX_COMMON_SLOTS,
    SlotTable,
    count_events,
    build_slot_table,
    load_predictors,
)
from holdfast.llm.mixer_weights import fit_weights
from holdfast.session import materialize

# Lookups and mixer steps are batched across the texts of a slice, so larger slices are cheaper.
_SCORE_SLICE_BYTES = 2 * SLICE_BYTES


@dataclass(frozen=True)
class ContextModel:
    """A fitted model: the `slots` of all training contexts and the mixer's initial `weights`."""

    slots: SlotTable
    weights: np.ndarray


def fit_mixer(
    training_df: DataFrame,
    contexts: ContextOrders = ContextOrders(),
    *,
    common_slots: int = MAX_COMMON_SLOTS,
) -> ContextModel:
    """Count the contexts in the `text` column and fit the mixer's initial weights.

    Each context is counted separately, and at most `common_slots` slots are collected to the driver
    at a time. The initial weights are cross-fitted on all texts, each fold against the other's counts.

    Null texts are treated as empty, and duplicates are counted each time. With no training rows,
    every byte takes 8 bits until the mixer has adapted.
    """
    events_df = count_events(
        training_df.select(null_to_empty("text").alias("text")), contexts
    )
    weights = fit_weights(events_df, contexts, common_slots)
    return ContextModel(build_slot_table(events_df, contexts, common_slots), weights)


def score_documents(
    documents_df: DataFrame,
    model: ContextModel,
    select_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return `select_cols` (derived from `doc_id` and `text`), then `score` and `bits_per_byte`.

    `score` is the log10 probability of the text. Both metrics include the end-of-text marker. Texts
    are shuffled only if the rare slots they need are too many to broadcast.

    Each text is scored in full, and mixer updates never carry over to other texts. Identical texts
    therefore get the same score, null or duplicate ids have no effect, and empty input returns no
    rows. Null texts are treated as empty. Other columns are ignored.
    """
    df = documents_df.select("doc_id", "text")
    bits = col("bits")
    if model.slots.rare is None:
        mixer = Mixer(model.slots.common, model.weights)
        bits = arrow_udf(lambda texts: _compute_code_lengths(mixer, texts), "double")(
            "text"
        )
    else:
        df = _score_in_batches(df, model)
    return df.select(
        *select_cols,
        (bits * -math.log10(2)).alias("score"),
        (bits / (octet_length(null_to_empty("text")) + 1)).alias("bits_per_byte"),
    )


def _compute_code_lengths(mixer: Mixer, texts: pa.Array) -> pa.Array:
    return pa.array(
        np.concatenate(
            list(map(mixer.code_lengths, iter_text_slices(texts, _SCORE_SLICE_BYTES)))
        )
    )


def _score_in_batches(df: DataFrame, model: ContextModel) -> DataFrame:
    """Add a `bits` column. Rare-slot lookups are batched over megabytes of text to limit repeats."""
    common = model.slots.common
    weights = model.weights
    row_schema = df.schema.toNullable()
    column_names = ["rows", "lacking"]

    def pack_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            remaining = batch.to_struct_array()
            for texts in iter_text_slices(batch["text"], _SCORE_SLICE_BYTES):
                arrays = remaining[: len(texts)], common.lacking(texts)
                yield pa.record_batch(
                    [make_list_array([len(values)], values) for values in arrays],
                    column_names,
                )
                remaining = remaining[len(texts) :]

    def score_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packed_row in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            rows = pa.RecordBatch.from_struct_array(packed_row["rows"].flatten())
            mixer = Mixer(load_predictors(common, packed_row["rare"]), weights)
            yield rows.append_column("bits", _compute_code_lengths(mixer, rows["text"]))

    packed_schema = f"rows array<{row_schema.simpleString()}>, lacking array<bigint>"
    packed_df = materialize(df.mapInArrow(pack_slices, packed_schema))
    with_slots_df = model.slots.attach(packed_df, col("lacking")).drop("lacking")
    return with_slots_df.mapInArrow(score_slices, f"{row_schema.toDDL()}, bits double")
