"""Add-one smoothed unigram scores, used as a baseline for language model scores.

Tokens are whitespace-separated, ASCII-lowercased words, followed by one end token per text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
    when,
)

from holdfast.llm.batches import (
    make_list_array,
    offsets_to_segment_ids,
    apply_text_udf,
    iter_text_slices,
    split_words,
    make_struct_array,
)
from holdfast.session import materialize

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""

# Counts are binned on a log scale with this many bins per doubling, to keep the histogram small.
_BINS_PER_DOUBLING = 8


@dataclass(frozen=True)
class TokenCounts:
    """The count `n` of each `word`, plus the total, distinct and end token counts."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    n_ends: int


def count_tokens(train_df: DataFrame) -> TokenCounts:
    """Count the tokens in the `text` column. A null text contributes only an end token."""
    counts = materialize(
        train_df.select("text")
        .mapInArrow(_count_batch_tokens, "word string, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    end_token_count = F.sum(when(col("word") == _END_TOKEN, col("n")))
    totals = counts.agg(F.sum("n"), count("*"), end_token_count).first()
    return TokenCounts(counts, *(total or 0 for total in totals))


def compute_unigram_scores(
    documents: DataFrame,
    model: TokenCounts,
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
    common_words: int = 100_000,
    max_common_bytes: int = 64,
) -> DataFrame:
    """Return `passthrough_cols`, `n_tokens`, `n_known` and the log10 `base_score` for each row.

    Up to `common_words` of the most frequent words, each at most `max_common_bytes` long, are sent
    to the tasks; the rest are looked up with a join. The result is exact either way, but this keeps
    hot keys out of the shuffle. Each row is scored independently and without truncation, even if
    rows or ids are duplicated. A null or empty text has only an end token, empty input gives empty
    output, and columns not in `passthrough_cols` are dropped.
    """
    short_words = model.counts.filter(octet_length("word").between(1, max_common_bytes))
    common_counts = _select_most_frequent(short_words, common_words).toArrow()
    common_vocab = common_counts["word"].combine_chunks().cast(pa.large_string())
    log_counts = np.append(np.log10(common_counts["n"].to_numpy() + 1.0), 0)

    def lookup_common_words(texts: pa.Array) -> pa.StructArray:
        tokens = split_words(texts)
        indices = (
            pc.index_in(tokens.vocabulary, common_vocab)
            .fill_null(-1)
            .to_numpy()[tokens.codes]
        )
        text_ids = offsets_to_segment_ids(tokens.offsets)
        is_rare = indices < 0
        rare_words = tokens.vocabulary.take(tokens.codes[is_rare]).cast(pa.string())
        return make_struct_array(
            n_words=np.diff(tokens.offsets),
            log_counts=np.bincount(text_ids, log_counts[indices], len(texts)).astype(
                float
            ),
            rare=make_list_array(
                np.bincount(text_ids[is_rare], minlength=len(texts)), rare_words
            ),
        )

    lookup = apply_text_udf(
        lookup_common_words,
        "n_words bigint, log_counts double, rare array<string>",
        "text",
    )
    lookup_df = materialize(
        documents.select(
            struct(*passthrough_cols).alias("row"), lookup.alias("found")
        ).select("row", "found.*", monotonically_increasing_id().alias("number"))
    )
    rare_stats_df = (
        lookup_df.select("number", explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("number")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("n") + 1)).alias("rare_logs"),
        )
    )

    n_tokens = col("n_words") + 1
    n_known_words = col("n_words") - col("rare") + coalesce("rare_known", lit(0))
    log_count_sum = col("log_counts") + coalesce("rare_logs", lit(0.0))
    log_denominator = math.log10(model.n_tokens + model.n_distinct + 1)
    doc_stats_df = lookup_df.withColumn("rare", size("rare"))
    return doc_stats_df.join(rare_stats_df, "number", "left").select(
        "row.*",
        n_tokens.alias("n_tokens"),
        (n_known_words + int(model.n_ends > 0)).alias("n_known"),
        (
            log_count_sum + math.log10(model.n_ends + 1) - n_tokens * log_denominator
        ).alias("base_score"),
    )


def _select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return the highest log-scale bins of `n` that fit within `limit` rows, avoiding a sort."""
    count_bin = floor(log2("n") * _BINS_PER_DOUBLING)
    for bin_id, bin_size in sorted(
        counts.groupBy(count_bin).count().collect(), reverse=True
    ):
        limit -= bin_size
        if limit < 0:
            return counts.filter(count_bin > bin_id)
    return counts


def _count_batch_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            tokens = split_words(texts)
            words = pa.concat_arrays(
                [tokens.vocabulary.cast(pa.string()), pa.array([_END_TOKEN])]
            )
            counts = np.append(np.bincount(tokens.codes), len(texts))
            yield pa.record_batch({"word": words, "n": counts})
