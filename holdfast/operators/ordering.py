"""Ranks and running totals over groups of any size.

A window shuffles a whole group to one task, and one model's scores form a group with a row for
every member. To avoid that, rows are range-partitioned on the sort order into ranges of similar
size. Each range is processed independently, and a table with one row per range and group supplies
the offsets from preceding ranges.

Every `order` must be a total order within a group, which also lets heavy ties spread over many
ranges. Group columns must not be null.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lead,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)
from pyspark.sql.window import WindowSpec

from holdfast.functions.shaping import nested_literal
from holdfast.session import (
    broadcast_if_small,
    materialize,
    session_options,
    shuffle_partitions,
)

Order = Sequence[Column | str]

RANGE_ID_COL = "_range"
_ROW_ID_COL = "_row"

# Maximum rows a single task may receive when merging the top rows of all other tasks.
MAX_MERGED_ROWS = 5_000_000
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def cumulative_window(partition_cols: Sequence[str], order: Order) -> WindowSpec:
    """Return a window spanning from the start of the partition to the current row."""
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_range_id(df: DataFrame, order: Order) -> DataFrame:
    """Add `RANGE_ID_COL`, which numbers consecutive range partitions of the sort order.

    Boundaries are resampled on each evaluation, so use the result in only one branch of one plan.
    """
    ranged_df = df.repartitionByRange(*order).withColumn(
        RANGE_ID_COL, spark_partition_id()
    )
    return _repartition_by_range_id(ranged_df)


def number_rows(df: DataFrame, order: Order, name: str) -> tuple[DataFrame, int]:
    """Add a 1-based global row number as column `name`. Also return the row count."""
    sorted_df = _materialize_sorted_ranges(df, order)
    range_stats = sorted(
        sorted_df.groupBy(RANGE_ID_COL).agg(F.min(_ROW_ID_COL), F.count("*")).collect()
    )
    offsets = [0] * (range_stats[-1][RANGE_ID_COL] + 1 if range_stats else 1)
    total = 0
    for range_id, first_row_id, row_count in range_stats:
        offsets[range_id] = total + 1 - first_row_id
        total += row_count
    position = (
        col(_ROW_ID_COL) + nested_literal(offsets, "array<bigint>")[col(RANGE_ID_COL)]
    )
    return sorted_df.select(*df.columns, position.alias(name)), total


def get_nth_smallest(df: DataFrame, value: Column | str, place: int) -> Any:
    """Return the value at 1-based position `place` in ascending order, shuffling only `value`."""
    numbered, _ = number_rows(df.select(value).toDF("value"), ["value"], "place")
    (row,) = numbered.filter(col("place") == place).collect()
    return row.value


def rank_within(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Add a 1-based `rank` within each group, and `group_size`."""
    sorted_df = _materialize_sorted_ranges(df, [*by, *order])
    range_stats = sorted_df.groupBy(*by, RANGE_ID_COL).agg(
        F.max(_ROW_ID_COL).alias("last"), F.count("*").alias("length")
    )
    offsets = range_stats.select(
        *by,
        RANGE_ID_COL,
        (
            F.sum("length").over(cumulative_window(by, [RANGE_ID_COL])) - col("last")
        ).alias("_shift"),
        F.sum("length").over(Window.partitionBy(*by)).alias("group_size"),
    )
    return sorted_df.join(broadcast_if_small(offsets), [*by, RANGE_ID_COL]).select(
        *df.columns, (col(_ROW_ID_COL) + col("_shift")).alias("rank"), "group_size"
    )


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: Order, value_cols: Sequence[str]
) -> DataFrame:
    """Add three columns for each of `value_cols`, all computed within the row's group.

    `<column>_so_far` is the running sum including the current row, `<column>_total` is the group
    total, and `<column>_next` is the value in the following row, or null in the last row.
    """
    sorted_df = _materialize_sorted_ranges(df, [*by, *order])
    range_keys = [*by, RANGE_ID_COL]
    range_aggs = []
    cross_range_exprs = []
    local_exprs = []
    output_exprs = []
    for column in value_cols:
        range_sum = f"_{column}_sum"
        range_first = f"_{column}_first"
        preceding_sum = f"_{column}_before"
        next_range_first = f"_{column}_after"
        local_sum = f"_{column}_so_far"
        local_next = f"_{column}_next"
        range_aggs += [
            F.sum(column).alias(range_sum),
            min_by(column, _ROW_ID_COL).alias(range_first),
        ]
        cross_range_exprs += [
            (
                F.sum(range_sum).over(cumulative_window(by, [RANGE_ID_COL]))
                - col(range_sum)
            ).alias(preceding_sum),
            lead(range_first)
            .over(Window.partitionBy(*by).orderBy(RANGE_ID_COL))
            .alias(next_range_first),
            F.sum(range_sum).over(Window.partitionBy(*by)).alias(f"{column}_total"),
        ]
        local_exprs += [
            F.sum(column)
            .over(cumulative_window(range_keys, [_ROW_ID_COL]))
            .alias(local_sum),
            lead(column)
            .over(Window.partitionBy(*range_keys).orderBy(_ROW_ID_COL))
            .alias(local_next),
        ]
        output_exprs += [
            (col(preceding_sum) + col(local_sum)).alias(f"{column}_so_far"),
            col(f"{column}_total"),
            coalesce(local_next, next_range_first).alias(f"{column}_next"),
        ]
    range_stats = broadcast_if_small(
        sorted_df.groupBy(*range_keys)
        .agg(*range_aggs)
        .select(*range_keys, *cross_range_exprs)
    )
    local_totals = _repartition_by_range_id(sorted_df).select("*", *local_exprs)
    return local_totals.join(range_stats, range_keys).select(*df.columns, *output_exprs)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Order, count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with their `rank`.

    Each task emits only its local top `count` rows per group, so no group is shuffled in full. If
    those rows would still overload one task, an intermediate merge stage reduces them first. If
    `count` is too large even for that, this falls back to a full ranking.
    """
    spark = df.sparkSession
    num_merge_tasks = math.ceil(count * shuffle_partitions(spark) / MAX_MERGED_ROWS)
    if count * num_merge_tasks > MAX_MERGED_ROWS:
        return (
            rank_within(df, by, order).filter(col("rank") <= count).drop("group_size")
        )

    def take_top_n(input_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        ranked = input_df.withColumn(
            "rank", row_number().over(cumulative_window(group_cols, order))
        )
        return ranked.filter(col("rank") <= count)

    if num_merge_tasks > 1:
        salted_df = df.withColumn(RANGE_ID_COL, spark_partition_id() % num_merge_tasks)
        df = take_top_n(salted_df, [*by, RANGE_ID_COL]).drop(RANGE_ID_COL)
    top_df = take_top_n(df, by).withColumn("rank", col("rank").cast("long"))
    if count <= int(spark.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        return top_df
    with session_options(spark, {_WINDOW_GROUP_LIMIT_CONF: count}):
        return materialize(top_df)


def _repartition_by_range_id(ranged_df: DataFrame) -> DataFrame:
    """Repartition for windows over `RANGE_ID_COL`, avoiding the skew of hash partitioning."""
    return ranged_df.repartitionById(
        shuffle_partitions(ranged_df.sparkSession), RANGE_ID_COL
    )


def _materialize_sorted_ranges(df: DataFrame, order: Order) -> DataFrame:
    """Add `RANGE_ID_COL` and a per-range sequential `_ROW_ID_COL`, materialized to stay stable."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {
        RANGE_ID_COL: spark_partition_id(),
        _ROW_ID_COL: monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_cols))
