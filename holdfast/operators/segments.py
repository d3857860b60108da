"""Churn and model metrics by member segment: signup cohort and condition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if

from holdfast.functions.metrics import ratio_or_zero, tuned_prediction
from holdfast.operators.curves import roc_auc
from holdfast.operators.members import with_cohort
from holdfast.operators.thresholds import classify
from holdfast.operators.totals import aggregate_totals, drop_null_member_ids, indicator
from holdfast.settings import EvaluationSettings

COHORT_KEY = ("signup_year", "signup_month")
NO_CONDITION = "none"


def cohort_churn(
    labelled_df: DataFrame, visits: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute each signup cohort's size, contacted count, churn rate and activity per member."""
    activity = aggregate_totals(
        drop_null_member_ids(visits).select(
            "member_id", indicator(col("url").isNotNull()).alias("visits")
        ),
        drop_null_member_ids(events).select(
            "member_id", indicator(col("event_type").isNotNull()).alias("sessions")
        ),
    )
    return (
        with_cohort(labelled_df)
        .join(activity, "member_id", "left")
        .fillna(0, subset=["visits", "sessions"])
        .groupBy(*COHORT_KEY)
        .agg(
            count("*").alias("member_count"),
            count_if(col("outreach") == 1).alias("contacted"),
            avg("churn").alias("churn_rate"),
            avg("visits").alias("visits_per_member"),
            avg("sessions").alias("sessions_per_member"),
        )
    )


def metrics_by_cohort(scores: DataFrame) -> DataFrame:
    """Compute AUC and calibration (mean score vs. churn rate) per model and cohort."""
    group_cols = ["model_name", *COHORT_KEY]
    score_sum = col("score") * (col("churners") + col("stayers"))
    member_count = col("member_count")
    return roc_auc(with_cohort(scores), group_cols, {"score_sum": score_sum}).select(
        *group_cols,
        member_count,
        (col("score_sum") / member_count).alias("mean_score"),
        (col("churners") / member_count).alias("churn_rate"),
        "auc",
    )


def quality_by_condition(
    scores: DataFrame, conditions: DataFrame, settings: EvaluationSettings
) -> DataFrame:
    """Compute AUC, precision and recall per model and condition.

    Precision and recall use the model's overall tuned threshold. `conditions` contains
    `(member_id, condition_name)` rows. Unmatched members are assigned to the group `none`.
    """
    segmented_scores = (
        classify(scores, settings)
        .join(conditions, "member_id", "left")
        .fillna({"condition_name": NO_CONDITION})
    )
    prediction = tuned_prediction(col("score"), col("optimal_threshold"))
    sum_exprs = {"tp": prediction * col("churners"), "fp": prediction * col("stayers")}
    tp = col("tp")
    return roc_auc(
        segmented_scores,
        ["model_name", "condition_name", "optimal_threshold"],
        sum_exprs,
    ).select(
        "model_name",
        "condition_name",
        "member_count",
        "auc",
        ratio_or_zero(tp, tp + col("fp")).alias("precision"),
        ratio_or_zero(tp, col("churners")).alias("recall"),
    )
