"""Helpers for joining derived data back to documents and to groups that may be heavily skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    desc,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from holdfast.session import broadcast_if_small

# Each salt takes one bit of a 64-bit bitmask.
NUM_SALTS = 64


def document_key(*extra_cols: str) -> Column:
    """Build a key from `doc_id` and a content hash, which also works with null or duplicate ids.

    Keys sort by id, nulls last. Rows share a key only if both id and content are the same.
    """
    return struct(
        col("doc_id").isNull().alias("no_id"),
        "doc_id",
        xxhash64("text", *extra_cols).alias("content"),
    ).alias("key")


def join_by_document_key(
    documents_df: DataFrame, lookup_df: DataFrame, key: Column, how: str
) -> DataFrame:
    """Pack each document into a `row` struct and join it to `lookup_df` on `key`."""
    packed_df = documents_df.select(struct("*").alias("row"), key)
    return packed_df.join(broadcast_if_small(lookup_df), "key", how)


def add_salt(df: DataFrame, *hash_cols: str) -> DataFrame:
    """Add a `salt` column, hashed from `hash_cols`, to spread a group's rows across partitions."""
    return df.withColumn("salt", pmod(xxhash64(*hash_cols), lit(NUM_SALTS)).cast("int"))


def collect_salt_bitmask() -> Column:
    """Aggregate a group's `salt` values into a bitmask named `salts`."""
    return bit_or(expr("shiftleft(1L, salt)")).alias("salts")


def salted_join(
    salted_df: DataFrame, summary_df: DataFrame, join_key: str
) -> DataFrame:
    """Join salted rows to their group's summary without shuffling a whole group to one task.

    Each summary is replicated once per salt in its `salts`, so small groups add almost no overhead.
    """
    all_salts = sequence(lit(0), lit(NUM_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: getbit("salts", salt) == 1)
    return salted_df.join(
        summary_df.withColumn("salt", explode(used_salts)).drop("salts"),
        [join_key, "salt"],
    )


def get_labels_by_frequency(df: DataFrame, column: str) -> list:
    """Return the distinct non-null values of a label column, most frequent first."""
    counts_df = (
        df.filter(col(column).isNotNull()).groupBy(col(column).alias("value")).count()
    )
    return [row.value for row in counts_df.orderBy(desc("count"), "value").collect()]
