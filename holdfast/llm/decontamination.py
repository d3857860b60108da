"""Detect benchmark text in training documents using suffix arrays over the training data.

Each task splits its documents into shards, builds a word-level suffix array per shard, and
binary-searches it for the suffixes of all benchmark items, skipping those whose first words cannot
occur in the shard. The benchmark is sent to the tasks in blocks of bounded size, with one scan per
block. Only the keys and matches of contaminated documents are materialized between scans.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. A
match is a run of at least `min_words` words of an item, or an entire item that is shorter than that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
)

from holdfast.llm.batches import (
    ALPHANUMERIC_TABLE,
    make_list_array,
    apply_text_udf,
    concat_ranges,
    mix_hash64,
    split_words,
    make_struct_array,
)
from holdfast.llm.columns import expand_struct_once, let, null_to_empty
from holdfast.llm.grouping import document_key, join_by_document_key
from holdfast.llm.suffix_array import SENTINEL, find_phrase_ranges, build_suffix_array
from holdfast.operators.frames import union_by_name
from holdfast.session import materialize

MIN_WORDS = 10
BLOCK_BYTES = 16 * 2**20

# Maximum n-gram length and hash width in bits for the bitmap that prefilters suffixes in each shard.
_OPENING_WORDS, _OPENING_BITS = 5, 24

_END_OF_ITEM = -1
_OCCURRENCES_PER_BATCH = 2**20
_MATCH_SCHEMA = (
    "struct<start: bigint, length: bigint, item_id: string, item_start: bigint>"
)


def find_matches(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words` and `matches` for every row of `documents_df`.

    `matches` lists all maximal exact matches, sorted by position. Each has a `start` and `length`
    in the document's words, an `item_id` as a string, and an `item_start`.

    Each row is searched in full and independently, so null or duplicate ids and duplicate rows are
    preserved. Null and empty texts have no words, in either input. A null `item_id` is reported as
    an empty string, items are deduplicated, and an empty benchmark matches nothing. A very long
    text gets its own shard. Other columns are ignored, and empty input returns no rows.
    """

    def deduplicate_sorted(sorted_matches: Column) -> Column:
        return F.filter(
            sorted_matches,
            lambda match, i: ~match.eqNullSafe(get(sorted_matches, i - 1)),
        )

    searched_df = _search_documents(
        documents_df.select("doc_id", "text"), benchmark_df, min_words, block_bytes
    )
    matches = let(sort_array("matches"), deduplicate_sorted)
    return searched_df.select("row.doc_id", "n_words", matches.alias("matches"))


def decontaminate(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows with no benchmark match (see `find_matches`), keeping all columns."""
    searched_df = _search_documents(documents_df, benchmark_df, min_words, block_bytes)
    return searched_df.filter(size("matches") == 0).select("row.*")


def count_covered_words(matches: Column | str) -> Column:
    """Count a document's words covered by at least one match. `matches` must be sorted."""

    def add_match(acc: Column, match: Column) -> Column:
        end = greatest(acc.end, match.start + match["length"])
        new_words = end - greatest(acc.end, match.start)
        return struct((acc.words + new_words).alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("words"), zero.alias("end")), add_match
    ).words


def _search_documents(
    documents_df: DataFrame, benchmark_df: DataFrame, min_words: int, block_bytes: int
) -> DataFrame:
    def search_block(items: list[Row], text_col: str) -> Column:
        search = _BenchmarkIndex.of(items, min_words).search
        return expand_struct_once(
            apply_text_udf(
                search, f"n_words bigint, found array<{_MATCH_SCHEMA}>", text_col
            )
        )

    blocks = _iter_benchmark_blocks(benchmark_df, block_bytes)
    match_dfs = []
    block = next(blocks)
    for next_block in blocks:
        keyed_df = documents_df.select(document_key(), search_block(block, "text"))
        match_dfs.append(materialize(keyed_df.filter(size("found") > 0).distinct()))
        block = next_block

    packed_df = documents_df.select(struct("*").alias("row"))
    matches = col("found")
    if match_dfs:
        prior_matches_df = (
            union_by_name(*match_dfs)
            .groupBy("key")
            .agg(collect_list("found").alias("before"))
        )
        packed_df = join_by_document_key(
            documents_df, prior_matches_df, document_key(), "left"
        )
        matches = concat(coalesce(flatten("before"), array()), matches)
    searched_df = packed_df.select("*", search_block(block, "row.text"))
    return searched_df.select("row", "n_words", matches.alias("matches"))


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    """Yield at least one block of whole items. Only a single-item block can exceed `block_bytes`."""
    items_df = benchmark_df.select(
        null_to_empty(col("item_id").cast("string")).alias("item_id"),
        null_to_empty("text").alias("text"),
    )
    block, current_bytes = [], 0
    for item in items_df.distinct().toLocalIterator():
        item_bytes = len(item.item_id) + len(item.text.encode())
        if block and current_bytes + item_bytes > block_bytes:
            yield block
            block, current_bytes = [], 0
        block.append(item)
        current_bytes += item_bytes
    yield block


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Benchmark items concatenated into one array of word ids, plus the suffixes to search for."""

    item_ids: pa.Array
    item_starts: np.ndarray
    vocabulary: pa.Array
    words: np.ndarray
    suffixes: np.ndarray
    words_needed: np.ndarray
    openings: np.ndarray

    @classmethod
    def of(cls, items: list[Row], min_words: int) -> _BenchmarkIndex:
        texts = pa.array([item.text for item in items], pa.large_string())
        tokenized = split_words(texts, ALPHANUMERIC_TABLE)
        lengths = np.diff(tokenized.offsets)
        starts = tokenized.offsets[:-1] + np.arange(len(items))
        min_lengths = np.minimum(lengths, min_words)
        n_suffixes = np.where(lengths > 0, lengths - min_lengths + 1, 0)
        words = np.insert(tokenized.codes + 1, tokenized.offsets[1:], _END_OF_ITEM)
        suffixes = concat_ranges(starts, n_suffixes)
        words_needed = np.repeat(min_lengths, n_suffixes)
        prefix_hashes = np.zeros(len(suffixes), np.uint32)
        for prefix_len, hashes in enumerate(_iter_prefix_hashes(words), 1):
            prefix_hashes[words_needed >= prefix_len] = hashes[
                suffixes[words_needed >= prefix_len]
            ]
        item_ids = pa.array([item.item_id for item in items], pa.string())
        return cls(
            item_ids,
            starts,
            tokenized.vocabulary,
            words,
            suffixes,
            words_needed,
            prefix_hashes,
        )

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Index one shard of training texts and return each text's word count and matches."""
        tokenized = split_words(texts, ALPHANUMERIC_TABLE)
        word_ids = pc.add(
            pc.index_in(tokenized.vocabulary, self.vocabulary), 1
        ).fill_null(SENTINEL)
        shard = np.insert(
            word_ids.to_numpy()[tokenized.codes], tokenized.offsets[1:], SENTINEL
        )
        benchmark_pos, shard_pos, lengths = self._longest_matches(shard)

        text_starts = tokenized.offsets[:-1] + np.arange(len(texts))
        text_idx = np.searchsorted(text_starts, shard_pos, "right") - 1
        item_idx = np.searchsorted(self.item_starts, benchmark_pos, "right") - 1
        matches = make_struct_array(
            start=shard_pos - text_starts[text_idx],
            length=lengths,
            item_id=self.item_ids.take(item_idx),
            item_start=benchmark_pos - self.item_starts[item_idx],
        )
        matches_by_text = make_list_array(
            np.bincount(text_idx, minlength=len(texts)),
            matches.take(np.argsort(text_idx)),
        )
        return make_struct_array(
            n_words=np.diff(tokenized.offsets), found=matches_by_text
        )

    def _longest_matches(
        self, shard: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the benchmark offset, shard offset and length of each maximal match.

        A long match appears as a chain of matching suffixes. Only each chain's endpoints are kept,
        so memory scales with the number of matches even when both inputs are highly repetitive.
        """
        bitmap = np.zeros(2**_OPENING_BITS, bool)
        for prefix_len, hashes in enumerate(_iter_prefix_hashes(shard), 1):
            if prefix_len == _OPENING_WORDS or prefix_len in self.words_needed:
                bitmap[hashes] = True
        candidates = np.flatnonzero(bitmap[self.openings])
        suffixes = self.suffixes[candidates]
        words_needed = self.words_needed[candidates]

        suffix_array = build_suffix_array(shard)
        low, high = find_phrase_ranges(
            shard, suffix_array, self.words, suffixes, words_needed
        )
        batch_bounds = (
            np.flatnonzero(np.diff(np.cumsum(high - low) // _OCCURRENCES_PER_BATCH)) + 1
        )
        starts, ends = [], []
        for batch in np.split(np.arange(len(low)), batch_bounds):
            counts = high[batch] - low[batch]
            suffix_idx = np.repeat(batch, counts)
            start = np.stack(
                [suffixes[suffix_idx], suffix_array[concat_ranges(low[batch], counts)]]
            )
            end = start + words_needed[suffix_idx]
            starts.append(start[:, self.words[start[0] - 1] != shard[start[1] - 1]])
            ends.append(end[:, self.words[end[0]] != shard[end[1]]])
        start = _sort_by_diagonal(np.hstack(starts))
        end = _sort_by_diagonal(np.hstack(ends))
        return start[0], start[1], end[0] - start[0]


def _iter_prefix_hashes(words: np.ndarray) -> Iterator[np.ndarray]:
    """For n from 1 to `_OPENING_WORDS`, yield truncated hashes of the n-gram at each position."""
    next_words = words.astype(np.uint64)
    hashes = np.zeros(len(words), np.uint64)
    for _ in range(_OPENING_WORDS):
        hashes = mix_hash64(hashes + next_words)
        yield (hashes >> 64 - _OPENING_BITS).astype(np.uint32)
        next_words, hashes = next_words[1:], hashes[:-1]


def _sort_by_diagonal(positions: np.ndarray) -> np.ndarray:
    benchmark_pos, shard_pos = positions
    return positions[:, np.lexsort((benchmark_pos, shard_pos - benchmark_pos))]
