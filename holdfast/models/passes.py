"""Helpers for iterating over rows packed into NumPy matrices and aggregating the results."""

from __future__ import annotations

import gc
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array_append, arrow_udf, col

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A garbage collection over this many objects takes about a millisecond.
_GC_FREEZE_THRESHOLD = 10_000


def to_matrix_rdd(
    vectors_df: DataFrame, num_features: int, block_size: int, max_tasks: int | None
) -> tuple[RDD, int]:
    """Pack `features` and `label` into matrices with one column per member and the label last.

    Return an RDD of matrices keyed by source partition ID, and the number of source partitions.
    The RDD is coalesced if it has more than `max_tasks` partitions.
    """
    arrays_df = vectors_df.select(
        array_append(vector_to_array("features"), col("label"))
    )
    packed_df = arrays_df.mapInArrow(
        lambda batches: _packed(batches, block_size * (num_features + 1)),
        "matrix binary",
    )

    def unpack_partition(
        partition_id: int, rows: Iterable[Row]
    ) -> Iterator[tuple[int, np.ndarray]]:
        return (
            (partition_id, np.frombuffer(row[0]).reshape(-1, num_features + 1).T.copy())
            for row in rows
        )

    matrix_rdd = packed_df.rdd.mapPartitionsWithIndex(unpack_partition)
    num_partitions = matrix_rdd.getNumPartitions()
    return (
        matrix_rdd.coalesce(max_tasks)
        if max_tasks and max_tasks < num_partitions
        else matrix_rdd
    ), num_partitions


def apply_matrix_udf(
    func: Callable[[np.ndarray], np.ndarray], input_columns: Iterable[Column]
) -> Column:
    """Apply `func` as an Arrow UDF that maps a feature-by-member matrix to one double per member."""

    @arrow_udf("double")
    def compute_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(func(np.stack([column.to_numpy() for column in columns])))

    return compute_batch(*input_columns)


def sum_blocks(
    block_rdd: RDD,
    num_partitions: int,
    aggregate: Callable[[Iterable], np.ndarray],
    max_fan_in: int,
) -> np.ndarray:
    """Apply `aggregate` per source partition and tree-reduce the sums, `max_fan_in` at a time.

    A fixed summation order keeps rounding, and so the whole fit, reproducible regardless of how
    partitions are assigned to tasks.
    """

    def aggregate_partitions(
        records: Iterable[tuple],
    ) -> Iterator[tuple[int, np.ndarray]]:
        _freeze_gc_objects()
        for partition_id, group in groupby(records, itemgetter(0)):
            yield partition_id, aggregate(block for _, block in group)

    partial_sums = block_rdd.mapPartitions(aggregate_partitions)
    while num_partitions > max_fan_in:
        num_partitions = -(-num_partitions // max_fan_in)
        grouped_rdd = partial_sums.partitionBy(
            num_partitions, lambda partition_id: partition_id // max_fan_in
        )
        partial_sums = grouped_rdd.mapPartitionsWithIndex(
            lambda partition_id, records: [(partition_id, _sum_in_order(records))]
        )
    return _sum_in_order(partial_sums.collect())


def _sum_in_order(partial_sums: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    return sum(value for _, value in sorted(partial_sums, key=itemgetter(0)))


def _freeze_gc_objects() -> None:
    """Exclude a worker's long-lived objects from the garbage collection that follows each task.

    Traversing everything NumPy, Arrow and PySpark have loaded takes longer than a short pass itself.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def _packed(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Pack values into fixed-size chunks, regardless of Arrow batch size. The last may be shorter."""
    remainder = np.empty(0)
    for batch in batches:
        values = np.concatenate([remainder, batch[0].flatten().to_numpy()])
        *full_chunks, remainder = np.split(
            values, range(chunk_size, len(values) + 1, chunk_size)
        )
        if full_chunks:
            yield pa.record_batch(
                {"matrix": [matrix.tobytes() for matrix in full_chunks]}
            )
    if len(remainder):
        yield pa.record_batch({"matrix": [remainder.tobytes()]})
