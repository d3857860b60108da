"""Search pages for any number of keywords in a single codegen pass, using an n-gram index.

Each keyword is indexed by a short byte n-gram that few other keywords share. A page's n-grams probe
the index through a broadcast join, and only the resulting candidates are compared in full. Cost
therefore scales with page length and is nearly independent of the number of keywords. Long keywords
are indexed by several adjacent n-grams, so their probes can skip positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    min_by,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from holdfast.functions.shaping import nested_literal
from holdfast.session import materialize

# Keywords of at least `_LONG_KEYWORD_LENGTH` bytes are probed with stride 3, others with stride 1.
_SHORT_RUN, _LONG_RUN, _LONG_STEP = 4, 6, 3
_LONG_KEYWORD_LENGTH = _LONG_RUN + _LONG_STEP - 1


def find_keyword_occurrences(pages: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return each row of `pages` once per match in its `page`, with `topic`, `keyword` and `start`.

    Pages and keywords are binary and matched exactly. The `(topic, keyword)` rows must be distinct
    and non-empty, and the caller must check that they are small enough to broadcast.
    """
    index = materialize(_build_ngram_index(keywords))
    ngram_specs = [
        row.asDict() for row in index.select("run", "step").distinct().collect()
    ]
    last_position = greatest(length("page") - col("run") + 1, lit(1))
    return (
        pages.select(
            "*",
            inline(nested_literal(ngram_specs, "array<struct<run: int, step: int>>")),
        )
        .withColumn("place", explode(sequence(lit(1), last_position, "step")))
        .withColumn("probe", _hash_ngram("page", col("place")))
        .join(broadcast(index.drop("run", "step")), "probe")
        .withColumn("start", col("place") - col("offset"))
        .filter(col("start") > 0)
        .filter(substring("page", col("start"), length("keyword")) == col("keyword"))
        .select(*pages.columns, "topic", "keyword", "start")
    )


def _build_ngram_index(keywords: DataFrame) -> DataFrame:
    """Return `probe` and `offset` for each keyword's rarest block of `step` adjacent n-grams."""
    keyword_length = length("keyword")
    ngram_length = col("run")
    stride = col("step")
    ngram_spec = {
        "run": when(keyword_length >= _LONG_KEYWORD_LENGTH, _LONG_RUN).otherwise(
            least(keyword_length, lit(_SHORT_RUN))
        ),
        "step": when(keyword_length >= _LONG_KEYWORD_LENGTH, _LONG_STEP).otherwise(1),
    }
    full_block_offsets = sequence(
        lit(0),
        keyword_length - ngram_length - (keyword_length - ngram_length + 1) % stride,
    )
    ngrams = (
        keywords.withColumns(ngram_spec)
        .withColumn("offset", explode(full_block_offsets))
        .withColumn("probe", _hash_ngram("keyword", col("offset") + 1))
    )
    key_cols = ["topic", "keyword", *ngram_spec]
    index_entries = collect_list(struct("probe", "offset"))
    return (
        ngrams.join(ngrams.groupBy("probe").count(), "probe")
        .groupBy(*key_cols, floor(col("offset") / stride))
        .agg(index_entries.alias("filed"), F.sum("count").alias("crowding"))
        .groupBy(key_cols)
        .agg(min_by("filed", "crowding").alias("filed"))
        .select(*key_cols, inline("filed"))
    )


def _hash_ngram(text_col: str, position: Column) -> Column:
    return xxhash64(substring(text_col, position, col("run")))
