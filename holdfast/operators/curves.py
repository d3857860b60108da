"""Ranking metrics for churn scores: AUC, ROC curves and precision-recall curves."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from holdfast.functions.metrics import ratio_or_zero, to_wide_decimal
from holdfast.functions.shaping import nested_literal, alias_columns
from holdfast.operators.ordering import (
    RANGE_ID_COL,
    with_range_id,
    with_running_totals,
    cumulative_window,
)
from holdfast.operators.scores import MODEL_KEY, count_classes_by_score
from holdfast.session import broadcast_if_small

# The error per class is at most 1 / (2 * quantiles) + 1 / accuracy, or 0.0012 for both classes.
_SKETCH_QUANTILES = 1000
_SKETCH_ACCURACY = 10_000


def roc_auc(
    scores: DataFrame,
    by: Sequence[str] = MODEL_KEY,
    extra_sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return `member_count`, `churners`, `stayers` and the exact `auc` per group.

    AUC is the fraction of churner-stayer pairs in which the churner scores higher, ties counting
    half; it is null if a class is missing. Pairs are counted without a cross join: first within
    each range partition of the scores, then across partitions from their totals.

    `extra_sums` maps output names to expressions over `score`, `churners` and `stayers` that are
    summed in the same pass.
    """
    churners = col("churners")
    stayers = col("stayers")
    sum_exprs = {"churners": churners, "stayers": stayers, **(extra_sums or {})}
    # Double the win count so that ties, worth half a win, keep it an integer.
    per_range = (
        with_range_id(count_classes_by_score(scores, by), [*by, "score"])
        .withColumn(
            "up_to",
            F.sum(stayers).over(cumulative_window([*by, RANGE_ID_COL], ["score"])),
        )
        .groupBy(*by, RANGE_ID_COL)
        .agg(
            F.sum(to_wide_decimal(churners) * (col("up_to") * 2 - stayers)).alias(
                "double_wins"
            ),
            *(F.sum(expr).alias(name) for name, expr in sum_exprs.items()),
        )
    )
    double_wins = (
        col("double_wins") + to_wide_decimal(churners) * (col("up_to") - stayers) * 2
    )
    per_group = (
        per_range.withColumn(
            "up_to", F.sum(stayers).over(cumulative_window(by, [RANGE_ID_COL]))
        )
        .groupBy(*by)
        .agg(
            F.sum(double_wins).alias("double_wins"),
            *(F.sum(n).alias(n) for n in sum_exprs),
        )
    )
    pair_count = (to_wide_decimal(churners) * stayers).cast("double")
    return per_group.select(
        *by,
        (churners + stayers).alias("member_count"),
        *sum_exprs,
        try_divide(col("double_wins").cast("double"), pair_count * 2).alias("auc"),
    )


def approx_roc_auc(scores: DataFrame) -> DataFrame:
    """Return exact `member_count` and `churners`, and an `auc_estimate` within 0.002, per model.

    A single aggregation sketches each class's scores, and the AUC is computed from equally spaced
    quantiles of the two. Unlike with fixed bins, the error bound holds for heavily tied or
    clustered scores.
    """
    levels = [(i + 0.5) / _SKETCH_QUANTILES for i in range(_SKETCH_QUANTILES)]
    quantiles = percentile_approx(
        "score", nested_literal(levels, "array<double>"), _SKETCH_ACCURACY
    )
    churned = col("churn") == 1
    class_size = col("class_size")
    per_score = (
        scores.groupBy("model_name", "churn")
        .agg(count("*").alias("class_size"), quantiles.alias("quantiles"))
        .repartition("model_name")
        .select(
            "model_name", "churn", "class_size", explode("quantiles").alias("score")
        )
        .groupBy("model_name", "score")
        .agg(
            count_if(churned).alias("churn_points"),
            count_if(~churned).alias("stay_points"),
            F.max(when(churned, class_size).otherwise(0)).alias("churners"),
            F.max(when(~churned, class_size).otherwise(0)).alias("stayers"),
        )
    )
    stay_points_below = (
        F.sum("stay_points").over(cumulative_window(MODEL_KEY, ["score"]))
        - col("stay_points") / 2
    )
    pair_count = F.sum("churn_points") * F.sum("stay_points")
    return (
        per_score.withColumn("wins", col("churn_points") * stay_points_below)
        .groupBy("model_name")
        .agg(
            (F.max("churners") + F.max("stayers")).alias("member_count"),
            F.max("churners").alias("churners"),
            try_divide(F.sum("wins"), pair_count).alias("auc_estimate"),
        )
    )


def compute_cumulative_counts(class_counts: DataFrame) -> DataFrame:
    """Count the members of each class at or above each distinct score, per model."""
    return with_running_totals(
        class_counts, MODEL_KEY, [col("score").desc()], ["churners", "stayers"]
    )


def roc_curve(cumulative_counts: DataFrame, thin: bool = True) -> DataFrame:
    """Build ROC points from `compute_cumulative_counts`, plus an origin with a null threshold.

    With `thin`, drop interior points whose step from the previous point equals their step to the
    next.
    """
    if thin:
        same_tp_step = equal_null("churners", "churners_next")
        same_fp_step = equal_null("stayers", "stayers_next")
        cumulative_counts = cumulative_counts.filter(
            _is_first_step() | ~(same_tp_step & same_fp_step)
        )
    return _build_curve_points(cumulative_counts).select(
        "model_name",
        "fp",
        "tp",
        "threshold",
        try_divide("fp", "stayers_total").alias("fpr"),
        try_divide("tp", "churners_total").alias("tpr"),
    )


def pr_curve(cumulative_counts: DataFrame, tuned_thresholds: DataFrame) -> DataFrame:
    """Build precision-recall points from `compute_cumulative_counts`.

    The curve includes an endpoint with no predicted positives. `operating_point` marks the point
    that flags the same members as the model's tuned threshold.
    """
    flagged_at_threshold = col("optimal_cells.tp") + col("optimal_cells.fp")
    operating_points = tuned_thresholds.select(
        "model_name", flagged_at_threshold.alias("flagged_when_tuned")
    )
    flagged = col("tp") + col("fp")
    return (
        _build_curve_points(cumulative_counts)
        .join(broadcast_if_small(operating_points), "model_name")
        .select(
            "model_name",
            flagged.alias("flagged"),
            "threshold",
            coalesce(try_divide("tp", flagged), lit(1.0)).alias("precision"),
            ratio_or_zero(col("tp"), col("churners_total")).alias("recall"),
            (flagged == col("flagged_when_tuned")).alias("operating_point"),
        )
    )


def _is_first_step() -> Column:
    flagged = col("churners_so_far") + col("stayers_so_far")
    return flagged == col("churners") + col("stayers")


def _build_curve_points(cumulative_counts: DataFrame) -> DataFrame:
    """Return `threshold`, `tp` and `fp` per score. Each model's first row also emits the origin."""
    point = struct(
        col("score").alias("threshold"),
        col("churners_so_far").alias("tp"),
        col("stayers_so_far").alias("fp"),
    )
    origin = struct(*alias_columns({"threshold": None, "tp": 0, "fp": 0}))
    points = when(_is_first_step(), array(origin, point)).otherwise(array(point))
    return cumulative_counts.select(
        "model_name", "churners_total", "stayers_total", inline(points)
    )
