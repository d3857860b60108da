"""Executor-side helpers that prepare Arrow batches of text for processing with NumPy."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Intermediate arrays take tens of bytes per byte of text, so batches are processed in slices.
SLICE_BYTES = 2 * 2**20

# Translation tables that lowercase A-Z. The second also maps non-alphanumeric ASCII to spaces.
LOWERCASE_TABLE = bytes(range(256)).lower()
ALPHANUMERIC_TABLE = bytes(
    (
        byte
        if byte >= 0x80 or chr(byte) in string.ascii_lowercase + string.digits
        else ord(" ")
    )
    for byte in LOWERCASE_TABLE
)

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: text `i` is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, about `slice_bytes` each. Nulls become empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    for chunk in chunk_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes
    ):
        yield texts[chunk].fill_null("").cast(pa.large_string())


def chunk_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into one or more consecutive chunks whose sizes sum to about `target_size`."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // target_size)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply `func`, which returns one value per text, as an Arrow UDF one slice at a time."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return arrow_udf(apply_to_slices, return_type)(text)


def split_words(
    texts: pa.Array, translation_table: bytes = LOWERCASE_TABLE
) -> TokenizedTexts:
    """Apply a byte translation table to a slice of texts, then split them on ASCII whitespace."""
    translated = [
        text.translate(translation_table)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    tokens = pc.ascii_split_whitespace(
        pa.array(translated, pa.large_binary()).view(texts.type)
    )
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(non_empty).dictionary_encode()
    offsets = sizes_to_offsets(non_empty)[tokens.offsets.to_numpy()]
    return TokenizedTexts(words.indices.to_numpy(), words.dictionary, offsets)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each pair of start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash in which every output bit depends on every input bit."""
    values = (values ^ (values >> 32)) * GOLDEN_RATIO_64
    values = (values ^ (values >> 29)) * GOLDEN_RATIO_64
    return values ^ (values >> 32)


def make_list_array(
    sizes: np.ndarray | list[int], values: pa.Array | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
