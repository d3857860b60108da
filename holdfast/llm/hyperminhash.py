"""Shingle sets and their HyperMinHash sketches (Yu and Weber, "MinHash in LogLog space", 2017).

The top bits of a shingle's hash select one of `NUM_BUCKETS` buckets. Each bucket stores its minimum
hash in a floating-point encoding: the leading-zero count plus the mantissa bits that follow. This
takes 15 bits per bucket, compared with 64 for MinHash.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from holdfast.llm.batches import mix_hash64, split_words

NUM_BUCKETS = 256
REGISTER_DTYPE = np.dtype("<u2")

_MANTISSA_BITS = 10
_MAX_ZEROS = 31
_VALUE_BITS = 53

# Set on the register of an empty bucket, whose value is copied from another bucket.
_DENSIFIED_FLAG = 0x8000

# For each bucket, the order in which other buckets are probed during densification.
_DENSIFICATION_ORDER = np.argsort(
    mix_hash64(np.arange(1, NUM_BUCKETS**2 + 1, dtype=np.uint64)).reshape(
        NUM_BUCKETS, NUM_BUCKETS
    ),
    axis=0,
).astype(np.uint8)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes.

    Words are split on whitespace, with only A to Z lowercased. A text with fewer than `width` words
    produces a single shingle, and a text with no words produces an empty set.
    """
    tokens = split_words(texts)
    vocab_bytes = tokens.vocabulary.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    padded = np.insert(
        word_hashes[tokens.codes], np.repeat(tokens.offsets[1:], width), 0
    )
    shingles = padded
    for offset in range(1, width):
        shingles = mix_hash64(shingles[:-1]) + padded[offset:]

    shingle_sets = []
    for text_idx, (start, end) in enumerate(pairwise(tokens.offsets.tolist())):
        n_shingles = max(end - start - width + 1, min(end - start, 1))
        hashes = np.sort(shingles[start + text_idx * width :][:n_shingles])
        shingle_sets.append(
            np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        )
    return shingle_sets


def compute_sketches(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of HyperMinHash registers per shingle set.

    Sketches are densified: an empty bucket copies the first non-empty bucket in its fixed probe
    order. Every register of two sets then matches with probability equal to their Jaccard
    similarity, so LSH banding also works for short texts.
    """
    hashes = np.concatenate(shingle_sets)
    set_ids = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    register_idx = set_ids * NUM_BUCKETS + (hashes >> 56).astype(np.int64)
    min_idx = np.flatnonzero(np.diff(register_idx, prepend=-1))
    fraction, exponent = np.frexp(
        (hashes[min_idx] << 8 >> 64 - _VALUE_BITS | 1).astype(float)
    )
    leading_zeros = np.minimum(_VALUE_BITS - exponent, _MAX_ZEROS)
    mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).astype(np.int64)

    raw_registers = np.full(
        len(shingle_sets) * NUM_BUCKETS, _DENSIFIED_FLAG, REGISTER_DTYPE
    )
    raw_registers[register_idx[min_idx]] = leading_zeros << _MANTISSA_BITS | mantissa
    raw_registers = raw_registers.reshape(len(shingle_sets), NUM_BUCKETS)
    registers = raw_registers.copy()
    is_empty = raw_registers == _DENSIFIED_FLAG
    rows, buckets = np.nonzero(is_empty & ~is_empty.all(axis=1, keepdims=True))
    for source_buckets in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        probed = raw_registers[rows, source_buckets[buckets]]
        registers[rows, buckets] = probed | _DENSIFIED_FLAG
        rows = rows[probed == _DENSIFIED_FLAG]
        buckets = buckets[probed == _DENSIFIED_FLAG]
    return registers


class Sketches:
    """Sketches of sets with known cardinalities, prepared for Jaccard similarity estimation."""

    def __init__(self, registers: np.ndarray, set_sizes: np.ndarray) -> None:
        self.registers = registers
        self.filled = registers < _DENSIFIED_FLAG
        prob_none_below = (
            1 - 0.5 ** np.arange(_MAX_ZEROS + 2) / NUM_BUCKETS
        ) ** set_sizes[:, None]
        self.chance_of_zeros = np.diff(prob_none_below, axis=1)

    def jaccard(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between the sketch at `query` and those at `candidates`.

        The estimate is the fraction of non-empty buckets that match, corrected for the expected
        collisions between different minimum hashes.
        """
        n_matches = (
            (self.registers[candidates] == self.registers[query]) & self.filled[query]
        ).sum(axis=1)
        prob_same_zeros = self.chance_of_zeros[candidates] @ self.chance_of_zeros[query]
        expected_collisions = NUM_BUCKETS * prob_same_zeros / 2**_MANTISSA_BITS
        return (n_matches - expected_collisions) / (
            self.filled[candidates] | self.filled[query]
        ).sum(axis=1)
