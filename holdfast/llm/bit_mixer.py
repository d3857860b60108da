"""Bitwise context mixing over one slice of texts: contexts, predictors and the mixer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from holdfast.llm.batches import (
    LOWERCASE_TABLE,
    make_list_array,
    sizes_to_offsets,
    concat_ranges,
)

# The mixer updates its state after every block and keeps it until the end of the text.
BLOCK_BYTES = 128

# Terminates every text and pads its last block. This byte never occurs in UTF-8.
END_MARKER = b"\xff"

# Log odds are quantised to int8 with this step size.
LOG_ODDS_UNIT = 1 / 12

_HISTORY_BYTES = 8
_TEXTS_PER_BATCH = 64
_MAX_LOG_ODDS = 15.99
_REFINER_BINS = 32
_WEIGHT_RATE = 0.1
_WEIGHT_INERTIA = 400.0
_REFINER_RATE = 0.005

# Byte classes: 0 whitespace or end marker, 1 ASCII letter, 2 non-ASCII, 3 anything else.
_BYTE_CLASSES = np.array(
    [
        (
            0
            if byte in b" \t\n\r" + END_MARKER
            else 2 if byte >= 0x80 else 1 if chr(byte).isalpha() else 3
        )
        for byte in range(256)
    ]
)
_GATE_ONE_HOT = np.eye(8, dtype=np.float32)
_BIT_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32)
    * 2
    - 1
)

# A slot stores a binary tree of log odds in level order. Each nibble has a path of four nodes.
NODES_PER_SLOT = 15
_NIBBLE_NODE_PATHS = np.array(
    [[2**bit - 1 + (nibble >> 4 - bit) for bit in range(4)] for nibble in range(16)]
)


@dataclass(frozen=True)
class TextBlocks:
    """Texts packed into rows of `BLOCK_BYTES`; text `i` occupies rows `offsets[i]:offsets[i + 1]`.

    `history` holds the bytes preceding each byte, with the most recent as the most significant.
    `used` is the number of non-padding bytes in each row, including the end marker.
    """

    data: np.ndarray
    history: np.ndarray
    used: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBlocks:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        lengths = np.array([len(text) for text in raw_texts], np.int64)
        row_counts = (lengths + _HISTORY_BYTES - 1) // BLOCK_BYTES + 1
        padded = (
            text.ljust(n * BLOCK_BYTES, END_MARKER)
            for text, n in zip(raw_texts, row_counts, strict=True)
        )
        buffer = b"".join([END_MARKER * _HISTORY_BYTES, *padded]).translate(
            LOWERCASE_TABLE
        )
        shape = (row_counts.sum(), BLOCK_BYTES)
        remaining = (
            np.repeat(lengths + 1, row_counts)
            - concat_ranges(np.zeros_like(row_counts), row_counts) * BLOCK_BYTES
        )
        return cls(
            data=np.ndarray(shape, np.uint8, buffer, offset=_HISTORY_BYTES),
            history=np.ndarray(shape, "<u8", buffer, strides=(BLOCK_BYTES, 1)),
            used=remaining.clip(0, BLOCK_BYTES),
            offsets=sizes_to_offsets(row_counts),
        )

    def in_use(self, rows: np.ndarray | slice) -> np.ndarray:
        return np.arange(BLOCK_BYTES) < self.used[rows, None]


@dataclass(frozen=True)
class ContextOrders:
    """The context length of each predictor, in bytes.

    An event is a byte packed with its longest context. A context has one slot for the high nibble
    of the next byte and 16 for the low nibble. A slot's 64-bit key uniquely encodes the order,
    context and nibble, so contexts never collide or share counts.
    """

    orders: tuple[int, ...] = (1, 2, 3, 4)

    def __post_init__(self) -> None:
        if not self.orders or not all(
            0 < order < _HISTORY_BYTES for order in self.orders
        ):
            raise ValueError(f"orders must lie between 1 and {_HISTORY_BYTES - 1}")

    def events(self, blocks: TextBlocks) -> np.ndarray:
        context_mask = 2**64 - 2 ** (64 - 8 * max(self.orders))
        events = blocks.history & np.uint64(context_mask)
        events |= blocks.data
        return events

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct events in the texts, including end markers, and their counts."""
        blocks = TextBlocks.of(texts)
        return np.unique(
            self.events(blocks)[blocks.in_use(slice(None))], return_counts=True
        )

    def cells(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot keys and nibbles of the events, both shaped `(orders, events, 2)`."""
        byte = (events & 255).view(np.int64)
        keys = np.empty((len(self.orders), len(events), 2), np.int64)
        for index, order in enumerate(self.orders):
            keys[index, :, 0] = (
                (events >> 64 - 8 * order) + (1 << 8 * order) << 5
            ).view(np.int64)
        keys[..., 1] = keys[..., 0] + 1 + (byte >> 4)
        nibbles = np.stack([byte >> 4, byte & 15], axis=1).astype(np.int8)
        return keys, np.broadcast_to(nibbles, keys.shape)


@dataclass(frozen=True)
class SlotLogOdds:
    """A lookup table from sorted slot `keys` to their log `odds`."""

    keys: np.ndarray
    odds: np.ndarray

    @classmethod
    def of(cls, keys: pa.Array, log_odds: pa.Array) -> SlotLogOdds:
        """Build a table from keys and packed `counts_to_log_odds` rows, deduplicating by key."""
        unique_keys, first_indices = np.unique(keys.to_numpy(), return_index=True)
        packed = log_odds.take(first_indices).buffers()[2] or b""
        return cls(
            unique_keys,
            np.frombuffer(packed, np.int8, len(first_indices) * NODES_PER_SLOT).reshape(
                -1, NODES_PER_SLOT
            ),
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the row index of each key, or -1 if it is missing."""
        if not len(self.keys):
            return np.full(keys.shape, -1)
        rows = np.searchsorted(self.keys, keys)
        return np.where(self.keys.take(rows, mode="clip") == keys, rows, -1)


def counts_to_log_odds(counts: np.ndarray, smoothing: float = 0.4) -> np.ndarray:
    """Convert each slot's 16 nibble counts to the quantised log odds of a 1 bit at each node."""
    levels = [
        counts.reshape(len(counts), 2**bit, 2, 8 >> bit).sum(axis=3) for bit in range(4)
    ]
    bit_counts = np.concatenate(levels, axis=1) + smoothing
    quantised = np.rint(np.log(bit_counts[..., 1] / bit_counts[..., 0]) / LOG_ODDS_UNIT)
    return quantised.clip(-127, 127).astype(np.int8)


@dataclass(frozen=True)
class ContextPredictors:
    """Context orders and their slot lookup tables. A slot missing from all tables has log odds 0."""

    contexts: ContextOrders
    tables: Sequence[SlotLogOdds]

    def plus(self, table: SlotLogOdds) -> ContextPredictors:
        return ContextPredictors(self.contexts, (*self.tables, table))

    def inputs(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-bit log odds, shaped `(orders, events, 8)`, and each event's gate."""
        keys, nibbles = self.contexts.cells(events)
        log_odds = np.zeros((keys.size, 4), np.int8)
        for table in self.tables:
            rows = table.find(keys.ravel())
            hits = np.flatnonzero(rows >= 0)
            paths = _NIBBLE_NODE_PATHS.take(nibbles.ravel()[hits], axis=0)
            paths += rows[hits, None] * NODES_PER_SLOT
            log_odds.view(np.int32)[hits] = table.odds.take(paths).view(np.int32)
        log_odds = log_odds.reshape(*keys.shape[:2], 8)
        return log_odds, 2 * _BYTE_CLASSES.take((events >> 56).view(np.int64)) + (
            log_odds[-1, :, 0] != 0
        )

    def read(self, blocks: TextBlocks) -> EventPredictions:
        events, codes = self._distinct_events(blocks)
        log_odds, gates = self.inputs(events)
        return EventPredictions(codes, log_odds.view(np.int64), gates.astype(np.uint8))

    def lacking(self, texts: pa.Array) -> pa.Array:
        """Return the distinct slot keys that the texts need but are missing from the tables."""
        return self.lacking_for(self.contexts.count(texts)[0]).flatten().unique()

    def lacking_for(self, events: np.ndarray) -> pa.ListArray:
        """Return, for each event, the slot keys that it needs but are missing from the tables."""
        keys, _ = self.contexts.cells(events)
        is_missing = np.all(
            [table.find(keys) < 0 for table in self.tables], axis=0
        ).swapaxes(0, 1)
        return make_list_array(
            is_missing.sum(axis=(1, 2)), keys.swapaxes(0, 1)[is_missing]
        )

    def _distinct_events(self, blocks: TextBlocks) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct events, sorted for lookup locality, and each byte's event index."""
        encoded = pa.array(self.contexts.events(blocks).ravel()).dictionary_encode()
        events, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        codes = inverse.astype(np.int32)[encoded.indices.to_numpy()]
        return events, codes.reshape(blocks.data.shape)


@dataclass(frozen=True)
class EventPredictions:
    """Packed log `odds` and `gates` per distinct event; `codes` maps each byte to its event."""

    codes: np.ndarray
    odds: np.ndarray
    gates: np.ndarray


@dataclass(frozen=True)
class Mixer:
    """Combines the predictors' log odds for each bit, learning online within each text.

    `weights[order, gate, bit]` are the initial weights for every text. The gate encodes the class
    of the previous byte and whether the last predictor's log odds are non-zero. The mixed log odds
    then pass through an adaptive calibration map per bit position, which learns a correction for
    each log-odds bin, even when no predictor has seen the context. Both are updated only from
    blocks that have already been scored, so the result is a valid probability of the text.
    """

    predictors: ContextPredictors
    weights: np.ndarray

    @classmethod
    def untuned(cls, predictors: ContextPredictors) -> Mixer:
        shape = (len(predictors.contexts.orders), len(_GATE_ONE_HOT), 8)
        return cls(predictors, np.full(shape, 1 / shape[0], np.float32))

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length of each text in bits, including its end marker."""
        blocks = TextBlocks.of(texts)
        bits = np.zeros(len(texts))
        predictions = self.predictors.read(blocks)
        row_counts = np.diff(blocks.offsets)
        longest_first = np.argsort(-row_counts, kind="stable")
        for start in range(0, len(row_counts), _TEXTS_PER_BATCH):
            batch = longest_first[start : start + _TEXTS_PER_BATCH]
            nats = self.mix(
                blocks, predictions, blocks.offsets[batch], row_counts[batch]
            )
            bits[batch] = nats / np.log(2)
        return bits

    def mix(
        self,
        blocks: TextBlocks,
        predictions: EventPredictions,
        start_rows: np.ndarray,
        row_counts: np.ndarray,
    ) -> np.ndarray:
        """Return code lengths in nats for a batch of texts, which must be sorted longest first."""
        weights = np.repeat(self.weights[:, None], len(start_rows), axis=1)
        sum_sq_gradients = np.full_like(weights, _WEIGHT_INERTIA)
        corrections = np.zeros(len(start_rows) * 8 * _REFINER_BINS, np.float32)
        bin_offsets = np.arange(len(start_rows) * 8).reshape(-1, 1, 8) * _REFINER_BINS
        nats = np.zeros(len(start_rows))
        for step in range(row_counts[0]):
            active = slice(np.count_nonzero(row_counts > step))
            inputs, gates, signs = _gather_mixer_inputs(
                blocks, predictions, start_rows[active] + step
            )

            mixed = np.einsum("osbi,osbi->sbi", gates @ weights[:, active], inputs)
            mixed = (mixed * LOG_ODDS_UNIT).clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
            bins = (mixed + _REFINER_BINS / 2).astype(np.int64) + bin_offsets[active]
            refined = mixed + corrections.take(bins, mode="wrap")
            inverse_probs = 1 + np.exp(-signs * refined) * np.abs(signs)
            nats[active] += np.log(inverse_probs).sum(axis=(1, 2))

            errors = signs - signs / inverse_probs
            inputs *= errors
            gradients = gates.transpose(0, 2, 1) @ inputs * LOG_ODDS_UNIT
            sum_sq_gradients[:, active] += gradients**2
            weights[:, active] += (
                _WEIGHT_RATE * gradients / np.sqrt(sum_sq_gradients[:, active])
            )
            np.add.at(corrections, bins.ravel(), _REFINER_RATE * errors.ravel())
        return nats


def _gather_mixer_inputs(
    blocks: TextBlocks, predictions: EventPredictions, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each byte's predictor log odds, one-hot gate and bit signs (1, -1, 0 for padding)."""
    codes = predictions.codes[rows]
    inputs = predictions.odds.take(codes, axis=1).view(np.int8)
    signs = _BIT_SIGNS.take(blocks.data[rows], axis=0)
    signs[~blocks.in_use(rows)] = 0
    return (
        inputs.astype(np.float32),
        _GATE_ONE_HOT.take(predictions.gates.take(codes), axis=0),
        signs,
    )
