"""Resample a corpus to target weights when documents can belong to several domains.

A document's tokens are attributed to domains in proportion to its posteriors, and in full to its
source. Each document gets a sampling rate: its expected number of copies in the mixture. The rates
minimise the squared gaps between expected and target token totals over all domains and sources, each
relative to its available tokens, subject to `rate >= 0` and, if set, `rate <= max_rate`.

The solver is projected gradient descent. Each step aggregates a narrow table to one row per source
and joins the result back to update every document's rate. Rates and sources stay on the executors.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zip_with,
)

from holdfast.functions.shaping import nested_literal
from holdfast.llm.columns import expand_struct_once, let, tokenize_words
from holdfast.llm.domains import OTHER_DOMAIN, DomainModel
from holdfast.llm.grouping import (
    document_key,
    salted_join,
    add_salt,
    collect_salt_bitmask,
    join_by_document_key,
)
from holdfast.llm.tables import written
from holdfast.operators.frames import create_literal_df
from holdfast.session import BROADCAST_BYTES, materialize, new_work_dir
from holdfast.sources.folders import Folder

log = logging.getLogger(__name__)

# A document's memberships sum to 2, which bounds the curvature, so any step size below 1 converges.
_STEP_SIZE = 2 / 3
_STEPS_PER_CHECKPOINT = 8

# Estimated broadcast size of one source's rate adjustments, excluding its name.
_ADJUSTMENT_ROW_BYTES = 64 + 8 * _STEPS_PER_CHECKPOINT


@dataclass(frozen=True)
class MixtureTargets:
    """Target composition and size of the mixture.

    `domains` and `sources` map names to weights. Omitted names get zero weight, and the weight of a
    name with no tokens is redistributed among the rest. Without a mapping, the current token shares
    are raised to `exponent`: 1 preserves them and 0 makes them uniform. Each source has its own
    target, and the null source is named `OTHER_DOMAIN`. The mixture has `size` times as many tokens
    as the corpus.
    """

    domains: Mapping[str, float] | None = None
    sources: Mapping[str, float] | None = None
    exponent: float = 0.5
    size: float = 1.0
    max_rate: float = math.inf
    tolerance: float = 1e-3

    def __post_init__(self) -> None:
        weights = [*(self.domains or {}).values(), *(self.sources or {}).values()]
        if min([*weights, self.size, self.max_rate]) < 0:
            raise ValueError("weights, size and max_rate must not be negative")


@dataclass(frozen=True)
class Mixture:
    """Fitted per-document `rates` and a `report` of available, target and expected token counts.

    The report's `gap` is `wanted - expected` as a fraction of `available`.
    """

    rates: DataFrame
    report: DataFrame


def fit_mixture(
    documents: DataFrame, model: DomainModel, targets: MixtureTargets = MixtureTargets()
) -> Mixture:
    """Fit sampling rates for documents with `doc_id`, `text` and `source` columns.

    Tokens are whitespace-separated words. `rates` has `key`, `doc_id`, `source`, `n_tokens`,
    `posteriors` and `rate` for every row. Null and empty texts get rate 0. Ids may be null or
    duplicated, and each duplicate row is counted. Documents with equal memberships get equal rates.
    Infeasible targets are approached as closely as the bounds allow, and the report shows the
    remaining gaps. Empty input gives no rates. Texts are classified and counted in full regardless
    of length, and other columns are ignored.
    """

    def compute_features(words: Column) -> Column:
        n_tokens = F.size(words).cast("long")
        return struct(
            n_tokens.alias("n_tokens"), model.posteriors(words).alias("posteriors")
        )

    features = expand_struct_once(let(tokenize_words("text"), compute_features))
    memberships = materialize(
        documents.select(document_key("source"), "source", features)
    )
    # Wrap the source in a struct so that the join key is null-safe.
    state = add_salt(memberships, "key").withColumns(
        {
            "group": struct("source"),
            "rate": lit(float(min(targets.size, targets.max_rate))),
        }
    )

    tokens = col("n_tokens")
    n_domains = len(model.domains)
    source_totals = materialize(
        state.groupBy("group").agg(
            F.sum(tokens).alias("available"),
            _sum_tokens_by_domain(tokens, n_domains),
            collect_salt_bitmask(),
        )
    )
    available = np.array(source_totals.agg(_domain_totals(n_domains)).first()[0])
    wanted = _compute_domain_targets(available, model.domains, targets)
    sources = materialize(
        _compute_source_targets(source_totals.drop("by_domain"), targets)
    )
    state, sources, expected = _optimise_rates(
        state, sources, available, wanted, targets
    )

    domain_report = create_literal_df(
        documents.sparkSession,
        zip(
            model.domains,
            available.tolist(),
            wanted.tolist(),
            expected.tolist(),
            strict=True,
        ),
        "name string, available double, wanted double, expected double",
    )
    report = domain_report.select(lit("domain").alias("kind"), "*").union(
        sources.select(lit("source"), *domain_report.columns)
    )
    gap = (col("wanted") - col("expected")) / greatest("available", lit(1))
    rate = when(col("n_tokens") > 0, col("rate")).otherwise(0.0).alias("rate")
    rates = state.select("key", "key.doc_id", "source", "n_tokens", "posteriors", rate)
    return Mixture(rates, report.withColumn("gap", gap))


def copies(seed: int = 0) -> Column:
    """Return the copy count for a `Mixture.rates` row by unbiased, hash-based rounding of its rate."""
    uniform_draw = shiftrightunsigned(xxhash64("key", lit(seed)), 11) / 2**53
    return floor(col("rate") + uniform_draw).cast("int")


def sample_mixture(documents: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Sample the mixture by repeating each fitted document row `copies` times, with all its columns.

    Null and empty texts have rate 0 and are dropped, and texts are never truncated. Ids and sources
    may be null, duplicate rows are sampled equally often, and empty input gives empty output.
    """
    copy_counts = mixture.rates.select("key", copies(seed).alias("copies")).filter(
        col("copies") > 0
    )
    sampled = join_by_document_key(
        documents, copy_counts.distinct(), document_key("source"), "inner"
    )
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _compute_domain_targets(
    available: np.ndarray, names: Sequence[str], targets: MixtureTargets
) -> np.ndarray:
    weights = targets.domains
    shares = (
        [weights.get(name, 0) for name in names]
        if weights
        else available**targets.exponent
    )
    shares = np.where(available > 0, shares, 0.0)
    return shares / (shares.sum() or 1) * available.sum() * targets.size


def _compute_source_targets(
    source_totals: DataFrame, targets: MixtureTargets
) -> DataFrame:
    """Return each observed or configured source with its `wanted` and initial `expected` tokens."""
    available = col("available")
    sources = source_totals.withColumn(
        "name", coalesce("group.source", lit(OTHER_DOMAIN))
    )
    if targets.sources:
        weight_rows = (
            (name, float(weight)) for name, weight in targets.sources.items()
        )
        weights = create_literal_df(
            source_totals.sparkSession, weight_rows, "name string, weight double"
        )
        sources = sources.join(weights, "name", "full").fillna(
            0, ["available", "weight"]
        )
    else:
        sources = sources.withColumn("weight", available**targets.exponent)
    effective_weight = when(available > 0, col("weight")).otherwise(0.0)
    total_weight, total_tokens = sources.agg(
        F.sum(effective_weight), F.sum(available)
    ).first()
    return sources.withColumns(
        {
            "wanted": effective_weight
            / (total_weight or 1)
            * (total_tokens or 0)
            * targets.size,
            "expected": available * float(min(targets.size, targets.max_rate)),
        }
    )


def _optimise_rates(
    state: DataFrame,
    sources: DataFrame,
    available: np.ndarray,
    wanted: np.ndarray,
    targets: MixtureTargets,
) -> tuple[DataFrame, DataFrame, np.ndarray]:
    """Iterate until the token totals are within tolerance of their targets or stop changing.

    No iteration limit is needed: each step reduces a convex sum of squares, so updates tend to zero.
    The arrays are indexed by domain. Returns the documents, the sources and the expected domain totals.
    """
    domain_scale = np.where(available > 0, available, 1)
    source_scale = greatest("available", lit(1))
    expected = available * min(targets.size, targets.max_rate)
    source_gap = (col("wanted") - col("expected")) / source_scale
    source_delta = (col("expected") - col("before")) / source_scale
    adjustment_bytes = coalesce(
        F.sum(octet_length("name") + _ADJUSTMENT_ROW_BYTES), lit(0)
    )
    max_source_gap, broadcast_size = sources.agg(
        _max_abs(source_gap), adjustment_bytes
    ).first()
    folder = Folder(state.sparkSession, new_work_dir(state.sparkSession, "sources"))
    checkpoint, domain_adjustments = state, []
    for step in count(1):
        domain_gaps = (wanted - expected) / domain_scale
        if max(np.abs(domain_gaps).max(), max_source_gap) <= targets.tolerance:
            break
        # Round off floating-point noise from task summation order so that sampling is reproducible.
        adjustment = array(F.round(_STEP_SIZE * source_gap, 9))
        sources = sources.withColumn(
            "pulls", concat("pulls", adjustment) if domain_adjustments else adjustment
        )
        domain_adjustments.append((_STEP_SIZE * domain_gaps).round(9).tolist())
        source_adjustments = sources.select("group", "salts", "pulls")
        if broadcast_size <= BROADCAST_BYTES:
            state = checkpoint.join(
                broadcast(source_adjustments.drop("salts")), "group"
            )
        else:
            state = salted_join(checkpoint, source_adjustments, "group")
        state = state.withColumn(
            "rate", _updated_rate(domain_adjustments, targets)
        ).drop("pulls")
        if step % _STEPS_PER_CHECKPOINT == 0:
            state = materialize(state)
            checkpoint, domain_adjustments = state, []
            for stale_dir in set(folder.names_in(".")) - {str(step - 1)}:
                folder.remove(stale_dir)

        sources = _with_expected_tokens(
            sources, state, len(available), folder.path(str(step))
        )
        domain_totals, max_source_gap, max_source_delta = sources.agg(
            _domain_totals(len(available)), _max_abs(source_gap), _max_abs(source_delta)
        ).first()
        previous = expected
        expected = np.array(domain_totals)
        if (
            max(np.abs((expected - previous) / domain_scale).max(), max_source_delta)
            <= targets.tolerance / 10
        ):
            log.warning(
                "the mix has settled short of its targets; its report shows the gaps"
            )
            break
    return state, sources, expected


def _updated_rate(
    domain_adjustments: list[list[float]], targets: MixtureTargets
) -> Column:
    """Apply all pending domain and source (`pulls`) adjustments to the checkpointed `rate`.

    The steps are replayed in one expression, so the plan has a single join regardless of their number.
    """
    domain_matrix = nested_literal(domain_adjustments, "array<array<double>>")

    def apply_step(rate: Column, step: Column) -> Column:
        deltas = zip_with(
            "posteriors",
            domain_matrix[step],
            lambda posterior, adjustment: posterior * adjustment,
        )
        unclipped_rate = aggregate(
            deltas, rate + col("pulls")[step], lambda acc, delta: acc + delta
        )
        return least(greatest(unclipped_rate, lit(0.0)), lit(float(targets.max_rate)))

    return aggregate(
        sequence(lit(0), lit(len(domain_adjustments) - 1)), col("rate"), apply_step
    )


def _with_expected_tokens(
    sources: DataFrame, state: DataFrame, n_domains: int, folder: str
) -> DataFrame:
    """Recompute each source's `expected` and `by_domain` tokens, keeping the previous total in `before`."""
    tokens = col("n_tokens") * col("rate")
    aggregates = F.sum(tokens).alias("expected"), _sum_tokens_by_domain(
        tokens, n_domains
    )
    previous = sources.drop("before", "by_domain").withColumnRenamed(
        "expected", "before"
    )
    updated = previous.join(
        state.groupBy("group").agg(*aggregates), "group", "left"
    ).fillna(0, "expected")
    return written(updated, folder)


def _sum_tokens_by_domain(tokens: Column, n_domains: int) -> Column:
    """Aggregate document tokens into a `by_domain` array of posterior-weighted sums."""
    sums = (F.sum(tokens * col("posteriors")[domain]) for domain in range(n_domains))
    return array(*sums).alias("by_domain")


def _domain_totals(n_domains: int) -> Column:
    sums = (F.sum(col("by_domain")[domain]) for domain in range(n_domains))
    return array(*(coalesce(total, lit(0.0)) for total in sums))


def _max_abs(value: Column) -> Column:
    return coalesce(F.max(F.abs(value)), lit(0.0))
