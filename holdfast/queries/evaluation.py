"""Queries that evaluate the supplied model scores: thresholds, curves and model selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.models.blending import blend_scores
from holdfast.operators import curves, segments, thresholds
from holdfast.operators.calibration import calibrate
from holdfast.operators.conditions import member_conditions
from holdfast.operators.members import unique_members
from holdfast.operators.scores import (
    with_class_counts,
    join_member_scores,
    count_classes_by_score,
)
from holdfast.operators.selection import rank_models
from holdfast.operators.significance import compare_aucs
from holdfast.operators.splits import in_test
from holdfast.queries.inputs import QueryInputs, query
from holdfast.session import materialize
from holdfast.settings import Logistic


@query
def threshold_sweep(data: QueryInputs) -> DataFrame:
    """Compute confusion counts and four metrics for each model at 80 thresholds."""
    return thresholds.sweep_thresholds(_build_threshold_grid(data))


@query
def optimal_threshold(data: QueryInputs) -> DataFrame:
    """Return each model's optimal threshold for each of the four objectives."""
    return thresholds.best_thresholds_by_objective(_build_threshold_grid(data))


@query
def threshold_predictions(data: QueryInputs) -> DataFrame:
    """Return each scored member's predicted class at the default and tuned thresholds."""
    return thresholds.classify(data.labelled_scores(), data.settings.evaluation).select(
        "model_name",
        "member_id",
        "score",
        "optimal_threshold",
        "prediction_default",
        "prediction_optimal",
    )


@query
def confusion_matrix(data: QueryInputs) -> DataFrame:
    """Compute each model's confusion matrix at the default and tuned thresholds."""
    return thresholds.confusion_matrices(_tune_thresholds(data))


@query
def classification_report(data: QueryInputs) -> DataFrame:
    """Report per-class precision, recall, F1 and support, with averages, at both thresholds."""
    return thresholds.class_reports(_tune_thresholds(data))


@query
def threshold_comparison(data: QueryInputs) -> DataFrame:
    """Compare each metric between the default and tuned thresholds."""
    return thresholds.compare_threshold_rules(_tune_thresholds(data))


@query
def auc_vs_baseline(data: QueryInputs) -> DataFrame:
    """Compute each model's exact AUC and its improvement over the baseline."""
    auc_df = curves.roc_auc(data.labelled_scores()).drop("stayers")
    return auc_df.withColumn(
        "improvement", col("auc") - data.settings.evaluation.baseline_auc
    )


@query
def approx_roc_auc(data: QueryInputs) -> DataFrame:
    """Approximate each model's AUC to within 0.002 without sorting its scores."""
    return curves.approx_roc_auc(data.labelled_scores())


@query
def roc_curve(data: QueryInputs) -> DataFrame:
    """Return the corner points of each model's ROC curve."""
    class_counts = count_classes_by_score(data.labelled_scores())
    return curves.roc_curve(curves.compute_cumulative_counts(class_counts))


@query
def pr_curve(data: QueryInputs) -> DataFrame:
    """Return each model's precision-recall curve, with the tuned operating point flagged."""
    eval_settings = data.settings.evaluation
    class_counts = materialize(count_classes_by_score(data.labelled_scores()))
    tuned_thresholds = thresholds.select_optimal_thresholds(
        thresholds.threshold_grid(class_counts, eval_settings), eval_settings.objective
    )
    return curves.pr_curve(
        curves.compute_cumulative_counts(class_counts), tuned_thresholds
    )


@query
def best_model(data: QueryInputs) -> DataFrame:
    """Rank the supplied models by AUC on the test set (the latest signups)."""
    ranking = rank_models(materialize(data.split_scores()), data.settings.evaluation)
    return ranking.drop("optimal_cells", "default_cells")


@query
def blended_scores(data: QueryInputs) -> DataFrame:
    """Blend all supplied models into one probability per member.

    The result includes the test AUC of both the blend and the best individual model.
    """
    members = data.with_split(unique_members(data.table("members")))
    seed = data.settings.training.seed
    return blend_scores(data.table("model_scores"), members, Logistic(), seed)


@query
def auc_by_cohort(data: QueryInputs) -> DataFrame:
    """Compute each model's AUC and calibration per signup month."""
    return segments.metrics_by_cohort(data.labelled_scores("signup_date"))


@query
def metrics_by_condition(data: QueryInputs) -> DataFrame:
    """Evaluate each model and its tuned threshold on the members with each condition."""
    claims = data.table("claims")
    conditions = member_conditions(claims, data.settings.features.conditions)
    scores = data.labelled_scores()
    return segments.quality_by_condition(scores, conditions, data.settings.evaluation)


@query
def calibrated_scores(data: QueryInputs) -> DataFrame:
    """Convert every member's scores to churn probabilities calibrated on the training set."""
    splits = data.split().select("member_id", "split")
    members = unique_members(data.table("members")).join(splits, "member_id", "left")
    scores = join_member_scores(data.table("model_scores"), members)
    labelled_df = materialize(
        scores.select("model_name", "member_id", "split", "score", "churn")
    )
    return calibrate(labelled_df).drop("churn")


@query
def model_significance(data: QueryInputs) -> DataFrame:
    """Test whether the difference in test AUC is statistically significant for each model pair."""
    return compare_aucs(data.split_scores().filter(in_test()))


def _build_threshold_grid(data: QueryInputs) -> DataFrame:
    class_counts = with_class_counts(data.labelled_scores())
    return thresholds.threshold_grid(class_counts, data.settings.evaluation)


def _tune_thresholds(data: QueryInputs) -> DataFrame:
    return thresholds.tune_thresholds_from_scores(
        data.labelled_scores(), data.settings.evaluation
    )
