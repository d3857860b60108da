"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are packed in blocks of eight, with one bit per language in every slot, so ANDing an
n-gram's slots tests all languages in a block at once. A text's hits are counted per language and
corrected for expected false positives, and the language with the highest count is predicted.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, desc

from holdfast.llm.batches import (
    sizes_to_offsets,
    apply_text_udf,
    iter_text_slices,
    make_struct_array,
)
from holdfast.operators.frames import create_literal_df
from holdfast.session import broadcast_if_small, materialize

UNDETERMINED = "und"
NGRAM_SIZES = (2, 3, 4)

# With three probes, this many slots per n-gram gives a false positive rate of about 1%.
_SLOTS_PER_NGRAM = 12

# The minimum initial filter size, whose memory cost is negligible, and the lower bound when halving
# a filter (one 64-bit word).
_CHEAP_SLOTS, _FEWEST_SLOTS = 2**19, 8

# Arbitrary odd multipliers: one for the rolling n-gram hash, the others for the Bloom filter probes.
_ROLLING_HASH_MULTIPLIER = np.uint32(0x2F0B4C47)
_PROBE_MULTIPLIERS = np.array([0x9E3779B1, 0x7A3D9F25, 0xD1B54A33], np.uint32)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters for `languages`, which are in descending order of training data size.

    Each array in `blocks` covers eight languages, using one byte per slot.
    """

    languages: tuple[str, ...]
    blocks: tuple[np.ndarray, ...]
    false_positive_rates: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of `lang_pred` and `score`, its share of all corrected hit counts."""
        return apply_text_udf(self._decide, "lang_pred string, score double", text)

    def _decide(self, texts: pa.Array) -> pa.StructArray:
        letters, offsets = _extract_letters(texts)
        ngram_counts = np.zeros(len(texts))
        hits = np.zeros((len(self.languages), len(texts)))
        for hashes, is_valid in _iter_ngram_hashes(letters):
            ngram_counts += np.add.reduceat(is_valid, offsets, dtype=np.int32)
            for block_idx, block in enumerate(self.blocks):
                masks = is_valid * np.uint8(0xFF)
                for slot in _iter_probe_slots(hashes, len(block)):
                    masks &= block.take(slot)
                for bit, lang_hits in enumerate(
                    hits[8 * block_idx : 8 * block_idx + 8]
                ):
                    lang_hits += np.add.reduceat(
                        masks >> bit & 1, offsets, dtype=np.int32
                    )

        fp_rates = self.false_positive_rates[:, None]
        corrected = np.maximum(hits - fp_rates * ngram_counts, 0) / np.maximum(
            1 - fp_rates, 1e-9
        )
        score = corrected.max(axis=0, initial=0) / np.maximum(
            corrected.sum(axis=0), 1e-9
        )
        best_idx = (
            corrected.argmax(axis=0) if self.languages else np.zeros(len(texts), int)
        )
        predictions = pa.array(self.languages or [UNDETERMINED]).take(best_idx)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return make_struct_array(
            lang_pred=pc.if_else(has_letter, predictions, UNDETERMINED),
            score=pc.if_else(has_letter, score, 0.0),
        )


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row, based only on its full text.

    The result is `UNDETERMINED` with score 0 if the text is null or has no letters, or if `filters`
    contains no languages. Ties, including texts with no hits, go to the language with the most
    training text. Null ids, duplicate ids and duplicate rows are preserved. Empty input returns an
    empty result, and other columns are ignored.
    """
    predicted = documents.select("doc_id", filters.predict("text").alias("predicted"))
    return predicted.select("doc_id", "predicted.*")


def fit_language_filters(
    labelled: DataFrame,
    noise_share: float = 1e-3,
    min_relative_share: float = 0.25,
    max_bytes: int = 128 * 2**20,
) -> LanguageFilters:
    """Fit one Bloom filter per language from the `text` and `lang` columns of all rows.

    Rows with a null language or no letters are ignored. A filter holds all n-grams of its language,
    with no cap on their number, except for two groups that are dropped to exclude noise and quoted
    text: the rarest n-grams, up to a combined `noise_share` of the language's n-gram occurrences,
    and n-grams whose relative frequency is below `min_relative_share` of that in another language.

    Filters are sized by their n-gram counts, and the n-grams themselves are never collected to the
    driver. While the total size exceeds `max_bytes`, the largest block is halved, which only raises
    the false positive rate.
    """
    counts = materialize(
        labelled.select("lang", "text")
        .filter(col("lang").isNotNull())
        .mapInArrow(_count_ngrams, "lang string, gram int, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    lang_stats = broadcast_if_small(_compute_totals_and_min_counts(counts, noise_share))
    languages = tuple(
        row.lang for row in lang_stats.orderBy(desc("total"), "lang").collect()
    )
    lang_lookup = create_literal_df(
        counts.sparkSession, enumerate(languages), "place int, lang string"
    )
    frequency = col("n") / col("total")
    selected_ngrams = materialize(
        counts.join(lang_stats, "lang")
        .filter(col("n") >= col("least"))
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
        .filter(frequency >= col("highest") * min_relative_share)
        .join(lang_lookup, "lang")
        .select("place", "gram")
    )

    block_sizes = [_CHEAP_SLOTS] * -(-len(languages) // 8)
    for lang_id, ngram_count in selected_ngrams.groupBy("place").count().collect():
        block_sizes[lang_id // 8] = max(
            block_sizes[lang_id // 8],
            2 ** (ngram_count * _SLOTS_PER_NGRAM).bit_length(),
        )
    while sum(block_sizes) > max_bytes and max(block_sizes) > _FEWEST_SLOTS:
        block_sizes[block_sizes.index(max(block_sizes))] //= 2
    blocks = _build_filter_blocks(selected_ngrams, block_sizes)
    fill_ratios = [
        (blocks[lang_id // 8] >> lang_id % 8 & 1).mean()
        for lang_id in range(len(languages))
    ]
    return LanguageFilters(
        languages, blocks, np.array(fill_ratios) ** len(_PROBE_MULTIPLIERS)
    )


def _compute_totals_and_min_counts(counts: DataFrame, noise_share: float) -> DataFrame:
    """Return each language's `total` n-gram count and `least`, its smallest non-noise count."""
    by_lang = Window.partitionBy("lang")
    sums = {
        "total": F.sum("mass").over(by_lang),
        "up_to": F.sum("mass").over(by_lang.orderBy("n")),
    }
    by_count = (
        counts.groupBy("lang", "n").agg(F.sum("n").alias("mass")).withColumns(sums)
    )
    above_noise = by_count.filter(col("up_to") > col("total") * noise_share)
    return above_noise.groupBy("lang", "total").agg(F.min("n").alias("least"))


def _build_filter_blocks(
    ngrams: DataFrame, block_sizes: list[int]
) -> tuple[np.ndarray, ...]:
    """Build the filter blocks with a bitwise OR aggregation over 64-bit words of eight slots."""
    offsets = sizes_to_offsets(block_sizes).astype(np.int64)

    def iter_bitmasks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang_ids = batch["place"].to_numpy()
            hashes = batch["gram"].to_numpy().view(np.uint32)
            for block in np.unique(lang_ids // 8):
                in_block = lang_ids // 8 == block
                for slot in _iter_probe_slots(hashes[in_block], block_sizes[block]):
                    word, bit = np.divmod(
                        (offsets[block] + slot) * 8 + lang_ids[in_block] % 8, 64
                    )
                    yield pa.record_batch({"word": word, "bits": 1 << bit})

    merged = (
        ngrams.mapInArrow(iter_bitmasks, "word long, bits long")
        .groupBy("word")
        .agg(bit_or("bits"))
    )
    word_idx, bits = (column.to_numpy() for column in merged.toArrow().columns)
    words = np.zeros(offsets[-1] // 8, "<i8")
    words[word_idx] = bits
    return tuple(np.split(words.view(np.uint8), offsets[1:])[:-1])


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                valid_hashes = [
                    hashes[is_valid]
                    for hashes, is_valid in _iter_ngram_hashes(
                        _extract_letters(texts)[0]
                    )
                ]
                hashes, counts = np.unique(
                    np.concatenate(valid_hashes), return_counts=True
                )
                columns = [
                    pa.repeat(language, len(hashes)),
                    hashes.view(np.int32),
                    counts,
                ]
                yield pa.record_batch(columns, ["lang", "gram", "n"])


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points (0 for all but letters and marks) and each text's offset."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    lowercase_table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code_point in [*range(128), *np.unique(code_points[code_points >= 128])]:
        if unicodedata.category(chr(code_point))[0] in "LM":
            lowercase_table[code_point] = ord(chr(code_point).lower()[0])
    return (
        lowercase_table.take(code_points),
        sizes_to_offsets([len(text) for text in padded])[:-1],
    )


def _iter_ngram_hashes(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the rolling hash at every position and a validity mask, for each n-gram size.

    An n-gram is valid if it lies within a single word, including the word's boundary characters.
    """
    padded = np.append(letters, np.zeros(max(NGRAM_SIZES), np.uint32))
    hashes = letters + np.uint32(1)
    inside_word = np.ones(len(letters), bool)
    for size in range(2, max(NGRAM_SIZES) + 1):
        last_chars = padded[size - 1 :][: len(letters)]
        hashes = hashes * _ROLLING_HASH_MULTIPLIER + last_chars
        if size in NGRAM_SIZES:
            yield hashes, inside_word if size > 2 else (letters | last_chars) != 0
        inside_word = inside_word & (last_chars != 0)


def _iter_probe_slots(hashes: np.ndarray, n_slots: int) -> Iterator[np.ndarray]:
    mixed = hashes ^ hashes >> 15
    for multiplier in _PROBE_MULTIPLIERS:
        yield mixed * multiplier >> 32 - (n_slots - 1).bit_length()
