"""URL classification using logistic regression on hashed character n-grams of host and path.

The model is trained with DataFrame aggregations on a small labelled table and applied as a single
expression, so classifying a crawl scans only its URL column and needs no shuffle. Hand-written
rules take precedence over the model.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_union,
    coalesce,
    col,
    concat,
    exp,
    explode,
    get,
    greatest,
    lit,
    log1p,
    pmod,
    regexp_extract,
    split,
    sqrt,
    struct,
    when,
)

from holdfast.functions.shaping import nested_literal
from holdfast.llm.columns import (
    ascii_lower,
    expand_struct_once,
    let,
    null_to_empty,
    map_sliding_windows,
)
from holdfast.llm.sampling import sample_distinct
from holdfast.session import materialize

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_EXAMPLES_PER_TASK = 2_500

# Gradients and step sizes below this are indistinguishable from floating-point summation error.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Rule:
    """A verdict for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights: one per n-gram bucket, followed by the intercept."""

    weights: np.ndarray

    def log_odds(self, ngrams: Column) -> Column:
        weight_array = nested_literal(self.weights.tolist(), "array<double>")
        weight_sum = aggregate(
            ngrams, lit(0.0), lambda acc, bucket: acc + weight_array[bucket]
        )
        return weight_sum * _normalized_ngram_value(ngrams) + float(self.weights[-1])


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `block_probability` for each `url`.

    The host follows the first `://` and is ASCII-lowercased; the path ends at `?` or `#`. Both are
    empty if the URL is null or has no `://`, in which case the model's intercept decides. The
    longest matching rule sets the verdict, with ties going to the first. If no rule matches, a
    probability above 0.5 blocks the URL. Rows are classified independently of each other and of
    their ids, and empty input gives empty output. URLs are never truncated, and other columns are
    ignored.
    """
    ngrams = _ngram_buckets(len(model.weights) - 1)
    prediction = struct(
        _longest_matching_rule(rules).alias("ruling"),
        _sigmoid(let(ngrams, model.log_odds)).alias("chance"),
    )
    model_verdict = when(col("chance") > 0.5, BLOCK).otherwise(ALLOW)
    return (
        pages.select("page_id", _parse_host_and_path())
        .select("*", expand_struct_once(prediction))
        .select(
            "page_id",
            "host",
            "path",
            "ruling.rule",
            coalesce("ruling.verdict", model_verdict).alias("verdict"),
            col("chance").alias("block_probability"),
        )
    )


def label_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `url` and `verdict` for pages that match a rule, for use as training data."""
    verdicts_df = pages.select("url", _parse_host_and_path()).select(
        "url", _longest_matching_rule(rules).verdict.alias("verdict")
    )
    return verdicts_df.filter(col("verdict").isNotNull())


def fit_url_model(
    labelled_df: DataFrame,
    max_examples: int = 10_000,
    buckets: int = 2**14,
    penalty: float = 1e-4,
    tolerance: float = 0.01,
) -> UrlModel:
    """Fit a model on `url` and `verdict`, minimising mean log loss plus an L2 `penalty`.

    Uses at most `max_examples` distinct rows, sampled by hash. Rows whose verdict is neither
    `ALLOW` nor `BLOCK` are ignored. With no examples, every probability is 0.5, so the model allows
    every URL. Training stops once the gradient norm falls to `tolerance` times its initial value,
    and raises `ArithmeticError` if it cannot converge.
    """
    valid_df = labelled_df.filter(col("verdict").isin(ALLOW, BLOCK))
    label = (col("verdict") == BLOCK).cast("double").alias("blocked")
    sample_df = sample_distinct(
        valid_df.select(_parse_host_and_path(), label), max_examples
    )
    n_examples = sample_df.count()
    initial_weights = np.zeros(buckets + 1)
    if not n_examples:
        return UrlModel(initial_weights)
    repartitioned_df = sample_df.repartition(-(-n_examples // _EXAMPLES_PER_TASK))
    examples = materialize(
        repartitioned_df.select("blocked", _ngram_buckets(buckets).alias("grams"))
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = _loss_and_gradient(examples, UrlModel(weights))
        return (
            loss / n_examples + penalty / 2 * weights @ weights,
            gradient / n_examples + penalty * weights,
        )

    return UrlModel(_minimise(objective, initial_weights, tolerance).round(6))


def _parse_host_and_path() -> Column:
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return expand_struct_once(
        struct(ascii_lower(host).alias("host"), path.alias("path"))
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    sorted_rules = nested_literal(
        [
            {
                "rule": rule.name,
                "verdict": rule.verdict,
                "host": f".{rule.host}",
                "path": rule.path,
            }
            for rule in sorted(rules, key=lambda rule: -len(rule.name))
        ],
        "array<struct<rule: string, verdict: string, host: string, path: string>>",
    )

    def matches_url(rule: Column) -> Column:
        dotted_host = concat(lit("."), "host")
        return dotted_host.endswith(rule.host) & col("path").startswith(rule.path)

    return get(F.filter(sorted_rules, matches_url), 0)


def _ngram_buckets(buckets: int) -> Column:
    """Return the distinct n-gram hash buckets of host and path, which are hashed separately."""

    def hash_ngrams(col_name: str) -> Column:
        def hash_to_bucket(*chars: Column) -> Column:
            return pmod(F.hash(lit(col_name), *chars), lit(buckets))

        return let(
            split(concat(lit("^"), col_name, lit("$")), ""),
            lambda chars: concat(
                *(
                    map_sliding_windows(chars, size, hash_to_bucket)
                    for size in NGRAM_SIZES
                )
            ),
        )

    return array_union(hash_ngrams("host"), hash_ngrams("path"))


def _normalized_ngram_value(ngrams: Column) -> Column:
    """Return the feature value that gives a URL's vector unit L2 norm, regardless of URL length."""
    return 1 / sqrt(greatest(F.size(ngrams), lit(1)))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _loss_and_gradient(
    examples: DataFrame, model: UrlModel
) -> tuple[float, np.ndarray]:
    """Sum the loss and gradient in a single aggregation that returns at most one row per weight."""
    ngrams = col("grams")
    label = col("blocked")
    intercept_index = len(model.weights) - 1

    def compute_loss_terms(log_odds: Column) -> Column:
        softplus = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
        loss = softplus - label * log_odds
        error = _sigmoid(log_odds) - label
        return struct(
            loss.alias("loss"),
            error.alias("error"),
            _normalized_ngram_value(ngrams).alias("value"),
        )

    feature_value = when(col("place") == intercept_index, 1.0).otherwise(col("value"))
    sums_df = (
        examples.select(
            "grams", expand_struct_once(let(model.log_odds(ngrams), compute_loss_terms))
        )
        .withColumn("place", explode(array_append(ngrams, intercept_index)))
        .groupBy("place")
        .agg(F.sum(col("error") * feature_value), F.sum("loss"))
    )
    indices, gradients, losses = (
        column.to_numpy() for column in sums_df.toArrow().columns
    )
    return losses[indices == intercept_index].item(), np.bincount(
        indices, gradients, intercept_index + 1
    )


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    weights: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise `objective` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(weights)
    gradient_tolerance = np.linalg.norm(gradient) * tolerance + _ROUNDING_TOLERANCE
    history: list[tuple[np.ndarray, np.ndarray]] = []
    step_size = 1.0
    while np.linalg.norm(gradient) > gradient_tolerance:
        if step_size < _ROUNDING_TOLERANCE:
            raise ArithmeticError(
                f"the URL model cannot be fitted to a tolerance of {tolerance}"
            )
        weight_delta = -step_size * _apply_inverse_hessian(gradient, history)
        new_loss, new_gradient = objective(weights + weight_delta)
        if new_loss >= loss + 1e-4 * weight_delta @ gradient:
            step_size /= 2
            continue
        history.append((weight_delta, new_gradient - gradient))
        weights = weights + weight_delta
        loss = new_loss
        gradient = new_gradient
        step_size = 1.0
    return weights


def _apply_inverse_hessian(
    vector: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    alphas = []
    for weight_delta, grad_delta in reversed(history):
        alphas.append(weight_delta @ vector / (weight_delta @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    for weight_delta, grad_delta in history[-1:]:
        vector = vector * (weight_delta @ grad_delta) / (grad_delta @ grad_delta)
    for weight_delta, grad_delta in history:
        vector = vector + weight_delta * (
            alphas.pop() - grad_delta @ vector / (weight_delta @ grad_delta)
        )
    return vector
