"""Exact deduplication for streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def deduplicate_stream(
    stream_df: DataFrame, count_cols: Sequence[str] = ()
) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears, ignoring `count_cols`.

    Streaming deduplication has no map-side combine, so a hot key would send all its duplicates to
    one task. Duplicates are therefore pre-aggregated before the shuffle.
    """
    return preaggregate_duplicates(stream_df, count_cols).dropDuplicates(
        stream_df.drop(*count_cols).columns
    )


def preaggregate_duplicates(
    stream_df: DataFrame, count_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge duplicate rows within each Arrow batch, summing their `count_cols`.

    If `count_cols` is given, the result is repartitioned by the deduplication keys. Totals can then
    reuse the same shuffle as `deduplicate_stream` instead of scanning the stream again.
    """
    keys = stream_df.drop(*count_cols).columns
    df = stream_df.select(*keys, *(col(name).cast("long") for name in count_cols))

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(keys, use_threads=False)
            aggregated = grouped.aggregate([(name, "sum") for name in count_cols])
            yield from aggregated.rename_columns([*keys, *count_cols]).to_batches()

    aggregated_df = df.mapInArrow(aggregate_batches, df.schema.toNullable())
    return aggregated_df.repartition(*keys) if count_cols else aggregated_df
