"""Count aggregation for high-cardinality phrase data, where most phrases occur once or twice.

With one row per phrase, per-row overhead would dominate both runtime and size. Instead, phrases are
hash-bucketed, and those in a bucket that match on all other columns, including the count, are
packed into one row. Spark groups the rows by bucket, and Arrow aggregates each group.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, split

PACKED_SCHEMA = "bucket bigint, lang string, words tinyint, since smallint, count bigint, phrases string"

_GROUP_KEYS = ["bucket", "lang", "words", "since"]

# This character never occurs in a phrase.
_SEPARATOR = "\n"


def pack_counts(counts: pa.Table) -> pa.Table:
    """Pack a table with one row per `phrase` and a dictionary-encoded `lang` into `PACKED_SCHEMA`."""
    group_cols = [*_GROUP_KEYS, "count"]
    groups = counts.group_by(group_cols, use_threads=False).aggregate(
        [("phrase", "list")]
    )
    columns = {name: groups[name] for name in group_cols} | {
        "lang": groups["lang"].cast(pa.string())
    }
    return pa.table(
        columns | {"phrases": pc.binary_join(groups["phrase_list"], _SEPARATOR)}
    )


def sum_packed_counts(packed_df: DataFrame) -> DataFrame:
    """Sum the counts per phrase and return packed rows in which each phrase appears once."""

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        phrases = pc.split_pattern(bucket["phrases"].combine_chunks(), _SEPARATOR)
        languages = bucket["lang"].combine_chunks().dictionary_encode()
        parent_rows = bucket.drop_columns(["lang", "phrases"]).append_column(
            "lang", languages
        )
        exploded = parent_rows.take(phrases.value_parent_indices()).append_column(
            "phrase", phrases.values
        )
        sums = exploded.group_by([*_GROUP_KEYS, "phrase"], use_threads=False).aggregate(
            [("count", "sum")]
        )
        return pack_counts(sums.rename_columns({"count_sum": "count"}))

    return packed_df.groupBy("bucket").applyInArrow(aggregate_bucket, PACKED_SCHEMA)


def unpack_counts(packed_df: DataFrame) -> DataFrame:
    """Explode packed rows into one row per phrase."""
    phrase = explode(split("phrases", _SEPARATOR)).alias("phrase")
    return packed_df.select("lang", phrase, "words", "since", "count")
