"""Soft domain classification of texts: naive Bayes on hashed words, trained on labelled data."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    btrim,
    coalesce,
    col,
    exp,
    explode,
    least,
    lit,
    lower,
    pmod,
    size,
    transform,
    try_divide,
)

from holdfast.functions.shaping import nested_literal
from holdfast.llm.columns import let, tokenize_words
from holdfast.llm.grouping import get_labels_by_frequency
from holdfast.session import materialize

# Catch-all label for unnamed domains and for the labels that a caller asks to pool.
OTHER_DOMAIN = "(other)"

_SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainModel:
    """A naive Bayes model holding the log probability of each word bucket in each domain.

    Words are far from independent, so plain naive Bayes is overconfident on long texts. Here the
    mean log-likelihood per word counts as at most `evidence_words` observations, so a text that
    mixes domains keeps some probability in each. The prior over domains is uniform.
    """

    domains: tuple[str, ...]
    log_shares: np.ndarray
    evidence_words: float = 4.0

    def posteriors(self, words: Column) -> Column:
        """Return an array of probabilities in `domains` order, uniform if `words` is empty."""

        def compute_scores(buckets: Column) -> Column:
            scale = least(try_divide(lit(self.evidence_words), size(buckets)), lit(1.0))
            log_probs = nested_literal(self.log_shares.tolist(), "array<array<double>>")
            return let(
                scale,
                lambda factor: transform(
                    log_probs, lambda row: _sum_at_indices(row, buckets) * factor
                ),
            )

        buckets = transform(
            words, lambda word: _word_bucket(word, self.log_shares.shape[1])
        )
        return let(let(buckets, compute_scores), _softmax)


def fit_domain_model(
    labelled_df: DataFrame, num_buckets: int = 2**13, max_domains: int | None = None
) -> DomainModel:
    """Fit a model on the `text` and `domain` columns. Rows with a null domain are ignored.

    Every label becomes a domain, except that rarer labels beyond `max_domains` are pooled as
    `OTHER_DOMAIN`. Only the model, with `num_buckets` values per domain, is collected to the driver.
    With no labelled rows, its only domain is `OTHER_DOMAIN`.
    """
    examples_df = materialize(
        labelled_df.select("text", "domain").filter(col("domain").isNotNull())
    )
    labels = get_labels_by_frequency(examples_df, "domain")
    top_labels = labels[:max_domains]
    domains = (
        tuple(labels)
        if labels and top_labels == labels
        else (*top_labels, OTHER_DOMAIN)
    )
    counts_df = (
        examples_df.select(
            label_index(top_labels, "domain").alias("row"),
            explode(tokenize_words("text")),
        )
        .groupBy("row", _word_bucket(col("col"), num_buckets))
        .count()
    )
    domain_idx, bucket_idx, counts = (
        column.to_numpy() for column in counts_df.toArrow().columns
    )
    smoothed_counts = np.full((len(domains), num_buckets), _SMOOTHING)
    smoothed_counts[domain_idx, bucket_idx] += counts
    return DomainModel(
        domains,
        np.log(smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)).round(3),
    )


def label_index(labels: list[str], column: str) -> Column:
    """Return each value's index in `labels`, or `len(labels)` for null and unknown values."""
    position = array_position(nested_literal(labels, "array<string>"), col(column))
    return pmod(coalesce(position, lit(0)) - 1, lit(len(labels) + 1)).cast("int")


def _word_bucket(word: Column, num_buckets: int) -> Column:
    """Hash a word to a bucket, ignoring case and surrounding punctuation (no domain signal)."""
    return pmod(F.hash(lower(btrim(word, lit(string.punctuation)))), lit(num_buckets))


def _sum_at_indices(values: Column, indices: Column) -> Column:
    return aggregate(indices, lit(0.0), lambda acc, i: acc + values[i])


def _softmax(scores: Column) -> Column:
    def normalize(exp_scores: Column) -> Column:
        total = aggregate(exp_scores, lit(0.0), lambda acc, x: acc + x)
        return transform(exp_scores, lambda x: x / total)

    return let(
        transform(scores, lambda score: exp(score - array_max(scores))), normalize
    )
