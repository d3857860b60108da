"""Frequent phrase counting using dynamic itemset counting (Brin et al., 1997).

The corpus is split into shards that are scanned cyclically, one per step. Single words are counted
from the first step. A longer phrase is activated once the running counts of both its subphrases
reach the threshold, so several phrase lengths share a scan. Each phrase is counted for exactly one
cycle over the shards, which makes its count exact. Scanning ends when no active phrases remain.

Counts are keyed by phrase and stay on the executors. Active phrases are determined from a
fixed-size hash table that records the step in which each phrase became frequent. A hash collision
can only activate a phrase early. It is still counted for one full cycle, so counts are unaffected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
)

from holdfast.llm.batches import (
    LOWERCASE_TABLE,
    sizes_to_offsets,
    mix_hash64,
    iter_text_slices,
)
from holdfast.llm.tallies import (
    PACKED_SCHEMA,
    pack_counts,
    sum_packed_counts,
    unpack_counts,
)
from holdfast.operators.frames import union_by_name
from holdfast.session import (
    BROADCAST_BYTES,
    new_work_dir,
    session_options,
    shuffle_partitions,
)
from holdfast.sources.folders import Folder

UNKNOWN_LANGUAGE = "und"

# Phrases never span these characters. Between delimiters, words are separated by spaces and tabs.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_NORMALIZATION_TABLE = LOWERCASE_TABLE.translate(
    bytes.maketrans(b"\t" + PHRASE_DELIMITERS, b" " + b"\n" * len(PHRASE_DELIMITERS))
)
_SLICE_BYTES = 4 * 2**20
_UNSCHEDULED = 254

# Input bytes per phrase bucket, chosen so that one bucket's counts fit in a task's memory.
_TEXT_BYTES_PER_BUCKET = 8 * 2**20

# Each step is materialized, so its shuffle files can be cleaned up immediately. Concurrent writers
# avoid a sort when writing the shards.
_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.maxConcurrentOutputFileWriters": 16,
}


@dataclass(frozen=True)
class PhraseCountConfig:
    """Settings for counting phrases of up to `max_words` words with at least `min_count` occurrences.

    More `shards` activate phrases sooner but require more steps. `schedule_bytes` is the size of
    the broadcast hash table; the higher its load, the more rare phrases are counted unnecessarily.
    """

    max_words: int = 3
    min_count: int = 10
    shards: int = 3
    schedule_bytes: int = BROADCAST_BYTES

    def __post_init__(self) -> None:
        if min(self.max_words, self.min_count, self.shards, self.schedule_bytes) < 1:
            raise ValueError("all settings must be positive")
        if self.max_words * self.shards >= _UNSCHEDULED:
            raise ValueError(f"max_words times shards must stay below {_UNSCHEDULED}")


def count_phrases(
    documents: DataFrame, config: PhraseCountConfig = PhraseCountConfig()
) -> DataFrame:
    """Return `lang`, `phrase`, `words` and the exact `count` of every frequent word and phrase.

    `since` is the step in which the phrase was activated. The empty phrase holds the total word
    count of its language. ASCII letters are lowercased, occurrences may overlap, and a null `lang`
    becomes `und`. Null and empty texts contribute nothing, long texts are not truncated, and
    duplicate rows are each counted. Empty input gives an empty result. Other columns are ignored.
    """
    spark = documents.sparkSession
    work_dir = Folder(spark, new_work_dir(spark, "phrases"))
    schedule = np.full(config.schedule_bytes, _UNSCHEDULED, np.uint8)
    is_frequent = col("count") >= config.min_count
    step, last_step, active_dfs, completed_dfs = 0, config.shards - 1, [], []
    with session_options(spark, _SPARK_CONF):
        sharded_df = _shard_round_robin(
            documents, config.shards, work_dir.path("shards")
        )
        text_bytes = sharded_df.agg(F.sum("bytes")).first()[0] or 0
        num_buckets = max(
            4 * shuffle_partitions(spark), text_bytes // _TEXT_BYTES_PER_BUCKET
        )
        while step <= last_step:
            schedule_bc = spark.sparkContext.broadcast(schedule)
            shard_df = sharded_df.filter(col("shard") == step % config.shards)
            counts_df = sum_packed_counts(
                union_by_name(
                    _count_shard(shard_df, schedule_bc, step, config, num_buckets),
                    *active_dfs,
                )
            )
            is_active = col("since") + config.shards - 1 > step
            step_df = _materialize(
                counts_df.filter(is_active | is_frequent), work_dir.path(f"step-{step}")
            )
            schedule_bc.destroy()

            active_dfs = [step_df.filter(is_active)]
            completed_dfs.append(step_df.filter(~is_active))
            is_extensible = col("words").between(1, config.max_words - 1)
            if _schedule_phrases(
                schedule,
                unpack_counts(step_df.filter(is_frequent & is_extensible)),
                step,
            ):
                last_step = step + config.shards
            step += 1
        result_df = _materialize(
            unpack_counts(union_by_name(*completed_dfs)), work_dir.path("counts")
        )
    for name in ("shards", *(f"step-{i}" for i in range(step))):
        work_dir.remove(name)
    return result_df


def _shard_round_robin(documents: DataFrame, num_shards: int, path: str) -> DataFrame:
    """Assign rows to shards round-robin, so each shard is representative even for sorted input."""
    sharded_df = documents.filter(col("text").isNotNull()).select(
        coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"),
        "text",
        octet_length("text").alias("bytes"),
        (monotonically_increasing_id() % num_shards).alias("shard"),
    )
    return _materialize(sharded_df, path, "shard")


def _materialize(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    df.write.partitionBy(*partition_cols).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _count_shard(
    shard_df: DataFrame,
    schedule_bc: Broadcast,
    step: int,
    config: PhraseCountConfig,
    num_buckets: int,
) -> DataFrame:
    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word_batch in _iter_word_batches(batches):
            phrases_by_length = zip(
                word_batch.hashes(), word_batch.activations(schedule_bc.value)
            )
            for length, (hashes, start_steps) in zip(
                range(config.max_words + 1), phrases_by_length
            ):
                active_positions = np.flatnonzero(
                    (start_steps <= step) & (step < start_steps + config.shards)
                )
                if len(active_positions):
                    columns, positions = word_batch.tally(length, active_positions)
                    columns["bucket"] = (
                        hashes[positions] % np.uint64(num_buckets)
                    ).astype(np.int64)
                    yield from pack_counts(
                        pa.table(columns | {"since": start_steps[positions]})
                    ).to_batches()

    return shard_df.select("lang", "text").mapInArrow(count_batches, PACKED_SCHEMA)


def _schedule_phrases(schedule: np.ndarray, frequent_df: DataFrame, step: int) -> bool:
    """Write `step` to the phrases' unset `schedule` cells and return whether any were updated."""
    size = len(schedule)

    def compute_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word_batch in _iter_word_batches(batches):
            indices = np.concatenate(_cell_indices(word_batch.text_hashes(), size))
            yield pa.record_batch({"cell": indices.astype(np.int64)})

    phrases_df = frequent_df.select("lang", col("phrase").alias("text"))
    masks_df = (
        phrases_df.mapInArrow(compute_cells, "cell bigint")
        .groupBy(shiftright("cell", 6))
        .agg(bit_or(expr("shiftleft(1L, int(cell & 63))")))
    )
    mask_indices, masks = (column.to_numpy() for column in masks_df.toArrow().columns)
    bitmap = np.zeros(size // 64 + 1, "<i8")
    bitmap[mask_indices] = masks
    is_new = np.unpackbits(bitmap.view(np.uint8), count=size, bitorder="little") > (
        schedule < _UNSCHEDULED
    )
    schedule[is_new] = step
    return bool(is_new.any())


def _cell_indices(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> 32) * np.uint64(size) >> 32, (hashes << 32 >> 32) * np.uint64(
        size
    ) >> 32


def _hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_pylist()
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def _iter_word_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[_WordBatch]:
    for batch in batches:
        start = 0
        for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
            yield _WordBatch(texts, batch["lang"][start : start + len(texts)])
            start += len(texts)


class _WordBatch:
    """The flattened words of a batch of texts, with their languages and phrase boundaries."""

    def __init__(self, texts: pa.Array, languages: pa.Array) -> None:
        byte_strings = texts.cast(pa.large_binary()).to_pylist()
        joined = b"\n".join([b"", *byte_strings, b""]).translate(_NORMALIZATION_TABLE)
        characters = np.frombuffer(joined, np.uint8)
        is_delimiter = characters == ord("\n")
        boundaries = np.flatnonzero(np.diff(is_delimiter | (characters == ord(" "))))
        starts, ends = boundaries[::2], boundaries[1::2]
        buffers = map(
            pa.py_buffer,
            (sizes_to_offsets(ends - starts), joined.translate(None, b" \n")),
        )
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, *buffers])
        words = words.dictionary_encode()
        languages = languages.dictionary_encode()

        self.vocabulary = words.dictionary.cast(pa.string())
        self.codes = words.indices.to_numpy()
        self.firsts = np.searchsorted(
            starts, sizes_to_offsets([len(text) + 1 for text in byte_strings])
        )
        self.names = languages.dictionary
        self.languages = np.repeat(languages.indices.to_numpy(), np.diff(self.firsts))
        self.follows_break = np.zeros(len(starts) + 1, bool)
        self.follows_break[np.searchsorted(starts, np.flatnonzero(is_delimiter))] = True
        self._of_words = _hash_strings(self.vocabulary)[self.codes]
        self._of_phrases = [mix_hash64(_hash_strings(self.names))[self.languages]]

    def hashes(self) -> Iterator[np.ndarray]:
        """Yield the hash of the phrase starting at each word, for phrase lengths 0, 1, ..."""
        for length in count():
            if length == len(self._of_phrases):
                last_word_hashes = self._of_words[length - 1 :]
                prefix_hashes = self._of_phrases[-1][: len(last_word_hashes)]
                self._of_phrases.append(mix_hash64(prefix_hashes + last_word_hashes))
            yield self._of_phrases[length]

    def text_hashes(self) -> np.ndarray:
        """Return the hash of each full text. Each text must be a single phrase."""
        lengths = np.diff(self.firsts)
        result = np.zeros(len(self.firsts) - 1, np.uint64)
        for length, hashes in zip(range(lengths.max(initial=0) + 1), self.hashes()):
            result[lengths == length] = hashes[self.firsts[:-1][lengths == length]]
        return result

    def activations(self, schedule: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the activation step of the phrase starting at each word, for lengths 0, 1, ..."""
        start_steps = np.zeros(len(self.codes), np.int16)
        yield from (start_steps, start_steps)
        for hashes in islice(self.hashes(), 1, None):
            threshold_steps = np.maximum(
                *(schedule[cell] for cell in _cell_indices(hashes, len(schedule)))
            )
            ready_steps = np.maximum(start_steps, threshold_steps + 1)
            start_steps = np.maximum(ready_steps[:-1], ready_steps[1:])
            start_steps[self.follows_break[1 : len(start_steps) + 1]] = _UNSCHEDULED + 1
            yield start_steps

    def tally(self, length: int, starts: np.ndarray) -> tuple[dict, np.ndarray]:
        """Count the phrases of `length` words that begin at `starts`.

        Returns the output columns and the position of one occurrence of each distinct phrase.
        """
        group_ids = self.languages[starts]
        for offset in range(length):
            composite_keys = (
                group_ids.astype(np.int64) * len(self.vocabulary)
                + self.codes[starts + offset]
            )
            group_ids = pa.array(composite_keys).dictionary_encode().indices.to_numpy()
        counts = np.bincount(group_ids)
        positions = np.zeros_like(counts)
        positions[group_ids] = starts
        positions, counts = positions[counts > 0], counts[counts > 0]
        words = [
            self.vocabulary.take(self.codes[positions + offset])
            for offset in range(length)
        ]
        phrases = pc.binary_join_element_wise(
            *words or [pa.repeat("", len(counts))], " "
        )
        languages = pa.DictionaryArray.from_arrays(
            self.languages[positions], self.names
        )
        lengths = np.full(len(counts), length, np.int8)
        return {
            "lang": languages,
            "phrase": phrases,
            "words": lengths,
            "count": counts,
        }, positions
