"""Rule-based quality filtering: compute text metrics once, then filter on a stored bitmask.

The metrics table has one row per document, with its metrics and a bit set for each failed rule.
Once it is persisted, any existing or new policy is a bitwise test, and a rule ablation is an
aggregation over the few distinct bitmasks. Neither rescans the text.

Words are split on ASCII whitespace and lines on line feeds.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from holdfast.functions.shaping import nested_literal
from holdfast.llm.columns import (
    WHITESPACE,
    expand_struct_once,
    let,
    null_to_empty,
    word_ngrams,
    total,
    tokenize_words,
)

REPEAT_WINDOW = 8

# Failure condition for each rule. Append only: a rule's position is its bit in persisted bitmasks.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "2 * n_letters < word_chars",
    "shouting": "2 * n_capitals > n_letters",
    "stuttering": "100 * n_stutters > 30 * n_words",
    "unfinished_lines": "2 * n_finished_lines < n_lines",
    "too_many_words": "n_words > 100000",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self) -> Column:
        """Return a predicate that is true for metrics rows that pass this policy."""
        return col("failed_bits").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy("1-base", ("too_few_words", "repeated_passages"))
STANDARD_POLICY = Policy(
    "2-standard",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "shouting",
        "stuttering",
    ),
)
STRICT_POLICY = Policy(
    "3-strict", (*STANDARD_POLICY.rules, "unfinished_lines", "too_many_words")
)


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, the quality metrics and `failed_bits` for each row, without a shuffle.

    Each row is evaluated independently on its full text, so null ids, duplicate ids and duplicate
    rows are preserved, and empty input gives an empty result. A null text is treated as empty and
    fails only `too_few_words`. A value exactly at a threshold passes. Other columns are ignored.
    """
    return _evaluate_rules(documents, col("doc_id"))


def apply_policy(metrics_df: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the `kept` flag and `policy` version to the metrics, overwriting any existing values."""
    return metrics_df.withColumns(
        {"kept": policy.keeps(), "policy": lit(policy.version)}
    )


def filter_documents(
    documents: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass `policy`, with all their columns.

    See `compute_quality_metrics` for edge cases.
    """
    return (
        _evaluate_rules(documents, struct("*").alias("row"))
        .filter(policy.keeps())
        .select("row.*")
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return each rule's failing document count and the impact of toggling the rule.

    `decided_documents` and `decided_words` cover documents that fail this rule and no other rule in
    the policy. Disabling an `enforced` rule would retain them, and enabling an unenforced rule
    would drop them. Empty input gives an empty result.
    """
    bitmask_counts_df = metrics_df.groupBy("failed_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = [{"rule": name, "bit": bit} for name, bit in RULE_BITS.items()]
    failed_bits = col("failed_bits")
    bit = col("bit")
    fails_rule = failed_bits.bitwiseAND(bit) != 0
    is_only_failure = failed_bits.bitwiseAND(bit.bitwiseOR(policy.mask)) == bit
    return (
        bitmask_counts_df.select(
            "*",
            inline(nested_literal(rules, "array<struct<rule: string, bit: bigint>>")),
        )
        .groupBy("rule", (bit.bitwiseAND(policy.mask) != 0).alias("enforced"))
        .agg(
            F.sum(col("documents") * fails_rule.cast("int")).alias("failing_documents"),
            F.sum(col("documents") * is_only_failure.cast("int")).alias(
                "decided_documents"
            ),
            F.sum(col("words") * is_only_failure.cast("int")).alias("decided_words"),
        )
    )


def _evaluate_rules(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    text = null_to_empty("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]"))
    metrics = let(
        struct(tokenize_words(text).alias("words"), lines.alias("lines")),
        lambda parts: _measure_text(text, parts.words, parts.lines),
    )
    failures = (
        when(expr(RULES[name]), bit).otherwise(0) for name, bit in RULE_BITS.items()
    )
    failed_bits = reduce(
        lambda acc, bit: acc.bitwiseOR(bit), failures, lit(0).cast("long")
    )
    return documents.select(passthrough_col, expand_struct_once(metrics)).withColumn(
        "failed_bits", failed_bits
    )


def _measure_text(text: Column, words: Column, lines: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_metrics(word_chars: Column) -> Column:
        end_punctuation = rf"[.!?:\"'\p{{Pf}}。][{WHITESPACE}]*\z"
        metrics = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_window_words(words),
            "n_lines": size(lines),
            "n_finished_lines": size(
                F.filter(lines, lambda line: line.rlike(end_punctuation))
            ),
            "n_letters": word_chars - count_matches(rf"[^\p{{L}}\p{{M}}{WHITESPACE}]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return let(length(concat_ws("", words)), build_metrics)


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by windows (n-grams) that repeat in the text. Most texts have none."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                get(sorted_windows, i - 1).window, get(sorted_windows, i + 1).window
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        width = lit(REPEAT_WINDOW)
        return total(
            transform(starts, lambda start, i: least(start - get(starts, i - 1), width))
        )

    indexed_windows = transform(
        word_ngrams(words, REPEAT_WINDOW),
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    exact_count = let(
        let(sort_array(indexed_windows), find_duplicate_starts), count_covered_words
    )
    return when(_all_windows_distinct(words), 0).otherwise(exact_count)


def _all_windows_distinct(words: Column) -> Column:
    """Cheaply rule out repeated windows, using hashes whose span doubles up to the window size."""

    def double_hash_span(hashes: Column, width: int) -> Column:
        shifted = F.slice(hashes, width + 1, size(hashes))
        return zip_with(hashes, shifted, lambda left, right: xxhash64(left, right))

    hashes = words
    for level in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = let(hashes, partial(double_hash_span, width=2**level))
    return size(array_distinct(hashes)) == size(words)
