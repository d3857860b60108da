"""Fit the mixer's initial weights on every byte of the training texts.

The predictor inputs and the gate depend only on a byte's event, so event counts are sufficient
statistics for the texts. Each (gate, bit) pair is then a small logistic regression, solved with
Newton's method. Each iteration is one pass over the events, and only aggregates reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from holdfast.llm.batches import make_list_array
from holdfast.llm.bit_mixer import (
    LOG_ODDS_UNIT,
    ContextOrders,
    Mixer,
    ContextPredictors,
)
from holdfast.llm.context_counts import SlotTable, build_slot_table, load_predictors
from holdfast.session import materialize

# Strength of the L2 regularisation towards the untuned weights, which matters where data is sparse.
_PRIOR_STRENGTH = 10.0

# A regression has converged once a full step's predicted decrease is below this fraction of its loss.
_TOLERANCE = 1e-4


def fit_weights(
    events: DataFrame, contexts: ContextOrders, common_slots: int
) -> np.ndarray:
    """Cross-fit the weights so that each fold's counts best predict the other fold's events."""
    first_fold, second_fold = (events.filter(col("fold") == fold) for fold in (0, 1))
    examples = materialize(
        _build_examples(
            first_fold, build_slot_table(second_fold, contexts, common_slots)
        ).union(
            _build_examples(
                second_fold, build_slot_table(first_fold, contexts, common_slots)
            )
        )
    )
    prior_weights = np.moveaxis(
        Mixer.untuned(ContextPredictors(contexts, ())).weights, 0, -1
    ).astype(float)
    weights = prior_weights.copy()
    step = np.zeros_like(prior_weights)
    best_loss, predicted_decrease = np.full((2, *prior_weights.shape[:2]), np.inf)
    while True:
        loss, gradient, hessian = _evaluate_objective(
            examples, weights + step, prior_weights
        )
        improved = loss < best_loss
        newton_step = -np.linalg.solve(hessian, gradient[..., None])[..., 0]
        weights[improved] += step[improved]
        best_loss = np.where(improved, loss, best_loss)
        step = np.where(improved[..., None], newton_step, step / 2)
        predicted_decrease = np.where(
            improved, -(gradient * newton_step).sum(axis=-1) / 2, predicted_decrease / 2
        )
        if (predicted_decrease <= _TOLERANCE * (best_loss + 1)).all():
            # Round off floating-point noise from task summation order so that scores are reproducible.
            return np.moveaxis(weights, -1, 0).round(4).astype(np.float32, order="C")


def _build_examples(events: DataFrame, slot_table: SlotTable) -> DataFrame:
    """Return each event's `byte`, count `n`, `gate` and `odds` (eight packed into one long per order)."""
    common_slots = slot_table.common

    def find_missing_slots(event_keys: pa.Array) -> pa.Array:
        return common_slots.lacking_for(event_keys.to_numpy().view(np.uint64))

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            event_keys = batch["event"].to_numpy().view(np.uint64)
            sort_order = np.argsort(event_keys)
            odds, gates = load_predictors(common_slots, batch["rare"]).inputs(
                event_keys[sort_order]
            )
            packed_odds = make_list_array(
                np.full(len(event_keys), len(odds)),
                odds.view(np.int64)[..., 0].T.ravel(),
            )
            columns = [
                event_keys[sort_order].astype(np.int8),
                batch["n"].take(sort_order),
                gates,
                packed_odds,
            ]
            yield pa.record_batch(columns, names=["byte", "n", "gate", "odds"])

    events_with_slots = slot_table.attach(
        events, arrow_udf(find_missing_slots, "array<long>")("event")
    )
    return events_with_slots.mapInArrow(
        extract_features, "byte byte, n long, gate long, odds array<long>"
    )


def _evaluate_objective(
    examples: DataFrame, weights: np.ndarray, prior_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the regularised loss (code length in nats), gradient and Hessian per gate and bit."""
    n_gates, n_bits, n_orders = weights.shape
    shape = (n_gates, n_bits, 1 + n_orders + n_orders**2)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            byte_values, counts, gates = (
                batch[name].to_numpy() for name in ("byte", "n", "gate")
            )
            odds = (
                batch["odds"]
                .flatten()
                .to_numpy()
                .view(np.int8)
                .reshape(-1, n_orders, n_bits)
            )
            for gate in np.unique(gates):
                mask = gates == gate
                sums[gate] += _compute_gate_statistics(
                    odds[mask], byte_values[mask], counts[mask], weights[gate]
                )
        yield pa.record_batch({"place": np.arange(sums.size), "value": sums.ravel()})

    aggregated = (
        examples.mapInArrow(aggregate_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
    )
    sums = np.zeros(shape)
    for flat_index, value in aggregated.collect():
        sums.flat[flat_index] = value
    deviation = weights - prior_weights
    return (
        sums[..., 0] + _PRIOR_STRENGTH / 2 * (deviation**2).sum(axis=-1),
        sums[..., 1 : 1 + n_orders] + _PRIOR_STRENGTH * deviation,
        sums[..., 1 + n_orders :].reshape(*weights.shape, n_orders)
        + _PRIOR_STRENGTH * np.eye(n_orders),
    )


def _compute_gate_statistics(
    odds: np.ndarray, byte_values: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the loss, gradient and flattened Hessian of one gate's events, as one row per bit."""
    signs = np.unpackbits(byte_values.view(np.uint8)[None], axis=0) * 2.0 - 1
    inputs = odds.T.astype(float, order="C") * (signs * LOG_ODDS_UNIT)[:, None]
    log_loss = np.logaddexp(0, -(weights[:, None] @ inputs))
    p_correct = np.exp(-log_loss)
    gradient = (inputs * (p_correct - 1)) @ counts.astype(float)
    hessian = (inputs * (counts * p_correct * (1 - p_correct))) @ inputs.swapaxes(1, 2)
    return np.hstack([log_loss @ counts, gradient, hessian.reshape(len(weights), -1)])
