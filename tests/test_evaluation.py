import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col, lit

from holdfast.functions.metrics import floor_percent
from holdfast.operators import curves, thresholds
from holdfast.operators.scores import with_class_counts, count_classes_by_score
from holdfast.operators.selection import rank_models
from holdfast.settings import EvaluationSettings
from tests import brute_force
from tests.building import make_df
from tests.comparing import assert_rows_equal

SETTINGS = EvaluationSettings()

LABELS = [1, 1, 0, 1, 0, 1, 0, 0, 0, 0]
SCORES = [0.95, 0.80, 0.80, 0.50, 0.45, 0.35, 0.29, 0.20, 0.15, 0.05]


def make_scores_df(spark, labels=LABELS, scores=SCORES, model="m"):
    rows = [
        (model, n, int(churn), score)
        for n, (churn, score) in enumerate(zip(labels, scores))
    ]
    return make_df(
        spark, rows, "model_name string, member_id bigint, churn int, score double"
    )


def build_threshold_grid(scores):
    return thresholds.threshold_grid(with_class_counts(scores), SETTINGS)


def test_floor_percent_is_exact_at_and_just_below_each_threshold(spark):
    cases = [(percent / 100, percent) for percent in range(101)]
    cases += [
        (np.nextafter(percent / 100, 0), percent - 1) for percent in range(1, 101)
    ]
    scores = make_df(spark, cases, "score double, expected int")
    assert scores.filter(floor_percent(col("score")) != col("expected")).isEmpty()


def test_threshold_sweep_matches_hand_computed_metrics(spark):
    sweep_df = thresholds.sweep_thresholds(
        build_threshold_grid(make_scores_df(spark))
    ).filter("threshold_percent IN (29, 30, 50)")
    expected = [
        ("m", 29, 4, 3, 0, 3, 4 / 7, 1.0, 8 / 11, 0.75),
        ("m", 30, 4, 2, 0, 4, 2 / 3, 1.0, 0.8, 5 / 6),
        ("m", 50, 3, 1, 1, 5, 0.75, 0.75, 0.75, 19 / 24),
    ]
    assert_rows_equal(sweep_df, expected)


def test_best_threshold_breaks_ties_by_lowest_value(spark):
    best = thresholds.best_thresholds_by_objective(
        build_threshold_grid(make_scores_df(spark))
    ).select("objective", "threshold")
    assert dict(best.collect()) == {
        "f1": 0.30,
        "balanced_accuracy": 0.30,
        "precision": 0.81,
        "recall": 0.10,
    }


def test_default_threshold_classifies_exactly_one_half_as_no_churn(spark):
    tuned = thresholds.tune_thresholds_from_scores(
        make_scores_df(spark), EvaluationSettings(objective="precision")
    ).first()
    assert tuned.default_cells.asDict() == {"tp": 2, "fp": 1, "fn": 2, "tn": 5}
    assert tuned.optimal_threshold == 0.81


def test_metrics_are_compared_exactly_beyond_double_precision(spark):
    n = 10**10
    class_counts = [("m", 0.9, n, n - 1), ("m", 0.5, 1, 1)]
    assert n / (2 * n - 1) == (n + 1) / (2 * n + 1)
    schema = "model_name string, score double, churners bigint, stayers bigint"
    grid = thresholds.threshold_grid(make_df(spark, class_counts, schema), SETTINGS)
    best = dict(
        thresholds.best_thresholds_by_objective(grid)
        .select("objective", "threshold")
        .collect()
    )
    assert best == {
        "precision": 0.51,
        "balanced_accuracy": 0.51,
        "f1": 0.10,
        "recall": 0.10,
    }


def test_auc_and_roc_curve_match_hand_computed_values(spark, many_ranges):
    assert curves.roc_auc(make_scores_df(spark)).first().auc == 20.5 / 24
    cumulative_counts = curves.compute_cumulative_counts(
        count_classes_by_score(make_scores_df(spark))
    )
    expected_points = [(0, 0), (0, 1), (1, 2), (1, 3), (2, 3), (2, 4), (6, 4)]
    assert_rows_equal(
        curves.roc_curve(cumulative_counts).select("fp", "tp"), expected_points
    )
    assert curves.roc_curve(cumulative_counts, thin=False).count() == 10


def test_auc_matches_brute_force_and_mllib(spark, many_ranges):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 1500)
    values = np.where(
        rng.random(1500) < 0.4, 0.5, (rng.random(1500) + labels * 0.3) / 1.3
    )
    scores = make_scores_df(spark, labels, values)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="churn", numBins=0
    )
    auc = curves.roc_auc(scores).first().auc
    assert auc == pytest.approx(brute_force.auc(labels, values), abs=1e-12)
    assert auc == pytest.approx(evaluator.evaluate(scores), abs=1e-12)


@pytest.mark.parametrize(("label", "recall"), [(0, 1 / 3), (1, 2 / 3)])
def test_single_class_has_null_auc_and_complete_confusion_matrices(
    spark, label, recall
):
    scores = make_scores_df(spark, [label] * 3, [0.2, 0.6, 0.7])
    assert curves.roc_auc(scores).first().auc is None
    assert (
        thresholds.confusion_matrices(
            thresholds.tune_thresholds_from_scores(scores, SETTINGS)
        ).count()
        == 8
    )
    metrics_at_50 = (
        thresholds.sweep_thresholds(build_threshold_grid(scores))
        .filter("threshold_percent = 50")
        .first()
    )
    assert metrics_at_50.balanced_accuracy == recall


def test_tied_models_rank_by_preference_then_name(spark):
    tied_scores = make_scores_df(spark, model="b").union(
        make_scores_df(spark, model="a")
    )
    tied_scores = tied_scores.withColumn("split", lit("test"))
    assert (
        rank_models(tied_scores, SETTINGS).filter("selected").first().model_name == "a"
    )
    assert (
        rank_models(tied_scores, SETTINGS, ["b", "a"])
        .filter("selected")
        .first()
        .model_name
        == "b"
    )
