"""Remove repeated runs of lines across a corpus by winnowing line hashes.

A run of consecutive lines qualifies once it reaches `min_lines`, `min_chars` or `min_words`. The
shortest qualifying run starting at each line is a window, and its minimum line hash is a fingerprint.
Two copies of a qualifying run contain the same window, so they are guaranteed to share a fingerprint.

Positions that share a fingerprint are extended line by line in both directions, and each extension
is compared with its earliest occurrence. Overlapping extensions cover the whole repeated run,
whatever its length. Comparing only against the earliest occurrence keeps the cost linear, even for a
line found in a third of all documents. Text is read only to hash it and to remove lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from holdfast.llm.columns import (
    WHITESPACE,
    expand_struct_once,
    let,
    null_to_empty,
    total,
    tokenize_words,
)
from holdfast.llm.grouping import (
    document_key,
    salted_join,
    add_salt,
    collect_salt_bitmask,
    join_by_document_key,
)
from holdfast.session import materialize


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size for a repeated run to be removed. Reaching any one threshold is sufficient."""

    min_lines: int = 3
    min_chars: int = 200
    min_words: int = 51

    def reached(self, lines: Column, chars: Column, words: Column) -> Column:
        return (
            (lines >= self.min_lines)
            | (chars >= self.min_chars)
            | (words >= self.min_words)
        )

    @property
    def extension(self) -> int:
        """Maximum number of lines compared at once. At least two, to cover blank lines in between."""
        return max(self.min_lines, 2)


def remove_repeated_runs(
    documents: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return `doc_id`, the remaining `text` and the line numbers in `removed_lines` for every row.

    Lines are split on line feeds, numbered from 0 and trimmed before comparison. Blank lines do not
    count towards a run and are removed only from inside one. The first occurrence of a run is kept,
    ordered by `doc_id` and then line number. Null ids sort last, and different texts with the same
    id are ordered by hash. Rows with the same id and text are treated as one document and get the
    same result. Null and empty texts are unchanged, and empty input gives empty output. Texts are
    processed in full regardless of length, and other columns are ignored.
    """
    deduplicated = _remove_duplicate_lines(
        documents.select("doc_id", "text"), thresholds
    )
    return deduplicated.select("row.doc_id", "text", "removed_lines")


def dedup_lines(
    documents: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Deduplicate lines as in `remove_repeated_runs` and drop documents that become blank.

    All columns are preserved. If present, `n_chars` is recomputed for texts that changed.
    """
    changed = size("removed_lines") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in documents.columns:
        char_count = length("text").cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(changed, char_count).otherwise(col("row.n_chars"))
        )
    retained = _remove_duplicate_lines(documents, thresholds).filter(
        ~changed | col("text").rlike(f"[^{WHITESPACE}]")
    )
    return retained.select(row.alias("row")).select("row.*")


def _remove_duplicate_lines(
    documents: DataFrame, thresholds: RunThresholds
) -> DataFrame:
    hashed_lines = materialize(
        documents.select(document_key(), _non_blank_lines(thresholds).alias("lines"))
    )
    runs = _extend_to_runs(
        _filter_repeated_fingerprints(_winnow_fingerprints(hashed_lines, thresholds)),
        thresholds,
    )
    removed_lines = (
        _find_duplicate_runs(runs)
        .select("place.key", explode(sequence("place.first", "last")).alias("line"))
        .groupBy("key")
        .agg(sort_array(collect_set("line")).alias("removed"))
    )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    text = when(col("removed").isNull(), col("row.text"))
    result = struct(
        text.otherwise(let(split("row.text", "\n"), rebuild_text)).alias("text"),
        coalesce("removed", array().cast("array<int>")).alias("removed_lines"),
    )
    return join_by_document_key(
        documents, removed_lines, document_key(), "left"
    ).select("row", expand_struct_once(result))


def _non_blank_lines(thresholds: RunThresholds) -> Column:
    """Return an array with the `number`, `hash`, `chars` and `words` of each non-blank line.

    Word counting is skipped for lines that already reach `min_chars`.
    """
    lines = transform(
        split(null_to_empty("text"), "\n"), lambda line: btrim(line, lit(WHITESPACE))
    )
    line_stats = transform(
        lines,
        lambda line, line_number: struct(
            line_number.alias("number"),
            xxhash64(line).alias("hash"),
            length(line).alias("chars"),
            size(tokenize_words(when(length(line) < thresholds.min_chars, line))).alias(
                "words"
            ),
        ),
    )
    return F.filter(line_stats, lambda line: line.chars > 0)


def _winnow_fingerprints(
    hashed_lines: DataFrame, thresholds: RunThresholds
) -> DataFrame:
    """Return one row per window minimum, with its context lines (`around`) and offset in them (`at`)."""
    lines = col("lines")
    radius = thresholds.extension - 1

    def window_argmin(_: Column, start: Column) -> Column:
        candidates = []
        chars = lit(0)
        words = lit(0)
        argmin_by_width = []
        for width in range(1, thresholds.min_lines + 1):
            index = start + (width - 1)
            line = get(lines, index)
            candidates.append(struct(line.hash.alias("hash"), index.alias("index")))
            chars += line.chars
            words += line.words
            is_window = line.isNotNull() & thresholds.reached(lit(width), chars, words)
            argmin_by_width.append(
                when(is_window, array_min(array(*candidates))["index"])
            )
        return coalesce(*argmin_by_width)

    def build_fingerprint(index: Column) -> Column:
        offset = least(index, lit(radius))
        context = F.slice(lines, index - offset + 1, offset + 1 + radius).alias(
            "around"
        )
        return struct(
            lines[index].hash.alias("fingerprint"), context, offset.alias("at")
        )

    min_indices = array_distinct(array_compact(transform(lines, window_argmin)))
    return hashed_lines.select("key", inline(transform(min_indices, build_fingerprint)))


def _filter_repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    salted = add_salt(fingerprints, "key", "around")
    counts = salted.groupBy("fingerprint").agg(
        count("*").alias("positions"), collect_salt_bitmask()
    )
    return salted_join(salted, counts.filter(col("positions") > 1), "fingerprint")


def _extend_to_runs(fingerprints: DataFrame, thresholds: RunThresholds) -> DataFrame:
    """Return every qualifying run of at most `extension` lines that contains a fingerprint."""
    spans = [
        struct(lit(lookback).alias("back"), lit(width).alias("width"))
        for width in range(1, thresholds.extension + 1)
        for lookback in range(width)
    ]
    start = col("at") - col("back")
    run = col("run")
    return (
        fingerprints.select("key", "around", "at", inline(array(*spans)))
        .filter((start >= 0) & (start + col("width") <= size("around")))
        .select(
            "key", F.slice("around", greatest(start, lit(0)) + 1, "width").alias("run")
        )
        .filter(thresholds.reached(size(run), total(run.chars), total(run.words)))
        .select(
            xxhash64(run.hash, run.chars).alias("content"),
            struct("key", run[0].number.alias("first")).alias("place"),
            element_at(run, -1).number.alias("last"),
        )
    )


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    salted = add_salt(materialize(runs), "place")
    run_stats = salted.groupBy("content").agg(
        F.min("place").alias("earliest"),
        count("*").alias("copies"),
        collect_salt_bitmask(),
    )
    occurrences = salted_join(salted, run_stats.filter(col("copies") > 1), "content")
    return occurrences.filter(col("place") > col("earliest"))
