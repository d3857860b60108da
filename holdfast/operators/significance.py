"""Statistical significance of AUC differences between models, using DeLong's paired test."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_samp, when

from holdfast.functions.shaping import explode_rows
from holdfast.operators.ordering import with_running_totals
from holdfast.operators.scores import count_classes_by_score
from holdfast.session import materialize

# Critical z-value for a two-sided test at the 5% significance level.
CRITICAL_VALUE = 1.96

_MODEL_PAIR_KEY = ["model_a", "model_b"]


def compare_aucs(scores: DataFrame) -> DataFrame:
    """Compute each model pair's AUCs on shared members and the standard error of the difference.

    Placement values come from running totals over distinct scores, which avoids a cross join of
    members. AUCs are null if a class is missing. `standard_error` and `significant` are null if
    either class has fewer than two members.
    """
    paired_scores = materialize(_join_model_pairs(scores))
    long_scores = paired_scores.select(
        *_MODEL_PAIR_KEY,
        "churn",
        explode_rows({"side": side, "score": col(f"score_{side}")} for side in "ab"),
    )
    placements = materialize(
        _compute_delong_placements(long_scores, [*_MODEL_PAIR_KEY, "side"])
    )
    for side in "ab":
        side_placements = placements.filter(col("side") == side).drop("side")
        renamed = side_placements.withColumnsRenamed(
            {name: f"{name}_{side}" for name in ("score", "wins", "rivals")}
        )
        paired_scores = paired_scores.join(
            renamed, [*_MODEL_PAIR_KEY, "churn", f"score_{side}"]
        )

    def normalize_for_class(churn: int, value: Column) -> Column:
        return when(col("churn") == churn, try_divide(value, "rivals_a"))

    placement_diffs = [
        normalize_for_class(churn, col("wins_a") - col("wins_b")) for churn in (0, 1)
    ]
    variance = sum(try_divide(var_samp(diff), count(diff)) for diff in placement_diffs)
    abs_auc_diff = F.abs(col("auc_a") - col("auc_b"))
    return (
        paired_scores.groupBy(_MODEL_PAIR_KEY)
        .agg(
            count("*").alias("member_count"),
            *(
                avg(normalize_for_class(1, col(f"wins_{side}"))).alias(f"auc_{side}")
                for side in "ab"
            ),
            sqrt(variance).alias("standard_error"),
        )
        .withColumn(
            "significant", abs_auc_diff > CRITICAL_VALUE * col("standard_error")
        )
    )


def _join_model_pairs(scores: DataFrame) -> DataFrame:
    left_df, right_df = (
        scores.select(
            "member_id",
            "churn",
            col("model_name").alias(f"model_{side}"),
            col("score").alias(f"score_{side}"),
        )
        for side in "ab"
    )
    joined_df = left_df.join(right_df, ["member_id", "churn"]).drop("member_id")
    return joined_df.filter(col("model_a") < col("model_b"))


def _compute_delong_placements(scores: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute unnormalized DeLong placement values per score and class.

    `rivals` is the size of the opposite class. `wins` is the number of concordant pairs formed
    with that class, counting ties as half.
    """
    totals = with_running_totals(
        count_classes_by_score(scores, group_cols),
        group_cols,
        ["score"],
        ["churners", "stayers"],
    )
    stayers_below = col("stayers_so_far") - col("stayers") / 2
    churners_above = (
        col("churners_total") - col("churners_so_far") + col("churners") / 2
    )
    class_rows = [
        {"churn": 1, "wins": stayers_below, "rivals": col("stayers_total")},
        {"churn": 0, "wins": churners_above, "rivals": col("churners_total")},
    ]
    return totals.select(*group_cols, "score", explode_rows(class_rows))
