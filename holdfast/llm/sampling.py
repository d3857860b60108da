"""Deterministic, size-bounded sampling for training small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from holdfast.session import materialize

_HASH_SPACE_SIZE = 2**64


def sample_distinct(df: DataFrame, size: int) -> DataFrame:
    """Materialize and return the `size` distinct rows with the lowest hashes, or all if fewer exist.

    A plain sort and limit sends `size` rows from every task to a single task, a cost that grows
    with the input. Instead, only rows below a hash threshold are shuffled. The threshold initially
    passes about twice `size` rows and is raised if too few remain after deduplication. The result
    does not depend on the threshold or the partitioning.
    """
    row_hash = xxhash64(*df.columns)
    hash_range_size = _HASH_SPACE_SIZE * 2 * size // max(df.count(), 1)
    while True:
        threshold = min(hash_range_size, _HASH_SPACE_SIZE - 1) - _HASH_SPACE_SIZE // 2
        sample_df = materialize(
            df.filter(row_hash <= threshold).distinct().orderBy(row_hash).limit(size)
        )
        if hash_range_size >= _HASH_SPACE_SIZE or sample_df.count() == size:
            return sample_df
        hash_range_size *= 16
