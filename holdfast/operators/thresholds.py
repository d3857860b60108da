"""Decision threshold tuning and classification reports.

Only `threshold_grid` aggregates the scores. Tuning and reporting use its 80 rows per model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, max_by, sequence, struct, when

from holdfast.functions.metrics import (
    CLASS_NAMES,
    THRESHOLD_PERCENTS,
    ConfusionMatrix,
    default_prediction,
    floor_percent,
    tuned_prediction,
)
from holdfast.functions.shaping import explode_rows
from holdfast.operators.scores import with_class_counts
from holdfast.session import broadcast_if_small, materialize
from holdfast.settings import METRICS, EvaluationSettings

THRESHOLD_RULES = ("default", "optimal")
_CLASS_METRICS = ("precision", "recall", "f1")


def threshold_grid(class_counts: DataFrame, settings: EvaluationSettings) -> DataFrame:
    """Compute confusion counts (`cells`, `default_cells`) per model and `threshold_percent`.

    Scores are first bucketed by whole percent to avoid comparing each score with every threshold.
    """
    score = col("score")
    histogram = class_counts.groupBy(
        "model_name",
        floor_percent(score).alias("reached"),
        default_prediction(score, settings.default_threshold).alias("by_default"),
    ).agg(F.sum("churners").alias("churners"), F.sum("stayers").alias("stayers"))

    percents = sequence(lit(THRESHOLD_PERCENTS[0]), lit(THRESHOLD_PERCENTS[-1]))
    return (
        histogram.repartition("model_name")
        .withColumn("threshold_percent", explode(percents))
        .groupBy("model_name", "threshold_percent")
        .agg(
            _confusion_counts(col("reached") >= col("threshold_percent")).alias(
                "cells"
            ),
            _confusion_counts(col("by_default") == 1).alias("default_cells"),
        )
    )


def sweep_thresholds(grid: DataFrame) -> DataFrame:
    """Return each model's confusion counts and four metrics at each candidate threshold."""
    metrics = ConfusionMatrix.of("cells").metrics()
    return grid.select("model_name", "threshold_percent", "cells.*", *metrics)


def select_optimal_thresholds(grid: DataFrame, objective: str) -> DataFrame:
    """Return one row per model with `optimal_threshold`, `optimal_cells` and `default_cells`."""
    best_df = grid.groupBy("model_name").agg(_best_row(objective).alias("best"))
    return best_df.select(
        "model_name",
        col("best.threshold").alias("optimal_threshold"),
        col("best.cells").alias("optimal_cells"),
        "best.default_cells",
    )


def tune_thresholds_from_scores(
    scores: DataFrame, settings: EvaluationSettings
) -> DataFrame:
    """Build the threshold grid from labelled scores and apply `select_optimal_thresholds`."""
    return select_optimal_thresholds(
        threshold_grid(with_class_counts(scores), settings), settings.objective
    )


def best_thresholds_by_objective(grid: DataFrame) -> DataFrame:
    """Return each model's best threshold per objective, with all four metrics at that threshold."""
    best_df = grid.groupBy("model_name").agg(
        *(_best_row(name).alias(name) for name in METRICS)
    )
    per_objective = explode_rows(
        {"objective": name, "best": col(name)} for name in METRICS
    )
    return best_df.select("model_name", per_objective).select(
        "model_name",
        "objective",
        "best.threshold",
        *ConfusionMatrix.of("best.cells").metrics(),
    )


def classify(scores: DataFrame, settings: EvaluationSettings) -> DataFrame:
    """Add each model's tuned threshold and the default and tuned predictions to labelled scores."""
    scores = materialize(scores)
    thresholds = tune_thresholds_from_scores(scores, settings).select(
        "model_name", "optimal_threshold"
    )
    return scores.join(broadcast_if_small(thresholds), "model_name").withColumns(
        {
            "prediction_default": default_prediction(
                col("score"), settings.default_threshold
            ),
            "prediction_optimal": tuned_prediction(
                col("score"), col("optimal_threshold")
            ),
        }
    )


def confusion_matrices(tuned_thresholds: DataFrame) -> DataFrame:
    """Return four confusion matrix rows per model and threshold rule, including zero counts."""
    matrix = ConfusionMatrix.of("cells")
    cell_counts = {
        (0, 0): matrix.tn,
        (0, 1): matrix.fp,
        (1, 0): matrix.fn,
        (1, 1): matrix.tp,
    }
    per_cell = explode_rows(
        {"actual": actual, "predicted": predicted, "member_count": count}
        for (actual, predicted), count in cell_counts.items()
    )
    return _unpivot_rules(tuned_thresholds).select(
        "model_name", "threshold_rule", per_cell
    )


def class_reports(tuned_thresholds: DataFrame) -> DataFrame:
    """Return five rows per model and rule: both classes, accuracy, macro and weighted averages."""
    matrix = ConfusionMatrix.of("cells")
    stayers = matrix.negatives
    churners = matrix.positives
    member_count = stayers + churners
    stayer_metrics = {name: matrix.swapped().metric(name) for name in _CLASS_METRICS}
    churner_metrics = {name: matrix.metric(name) for name in _CLASS_METRICS}

    def average_metrics(
        stayer_weight: Column | int, churner_weight: Column | int
    ) -> dict[str, Column]:
        return {
            name: (
                stayer_metrics[name] * stayer_weight
                + churner_metrics[name] * churner_weight
            )
            / (stayer_weight + churner_weight)
            for name in _CLASS_METRICS
        }

    accuracy = {
        "precision": None,
        "recall": None,
        "f1": (matrix.tp + matrix.tn) / member_count,
    }
    report = explode_rows(
        [
            {"report_row": CLASS_NAMES[0], **stayer_metrics, "support": stayers},
            {"report_row": CLASS_NAMES[1], **churner_metrics, "support": churners},
            {"report_row": "accuracy", **accuracy, "support": member_count},
            {
                "report_row": "macro avg",
                **average_metrics(1, 1),
                "support": member_count,
            },
            {
                "report_row": "weighted avg",
                **average_metrics(stayers, churners),
                "support": member_count,
            },
        ]
    )
    return _unpivot_rules(tuned_thresholds).select(
        "model_name", "threshold_rule", report
    )


def compare_threshold_rules(tuned_thresholds: DataFrame) -> DataFrame:
    """Return each model's metrics at the default and optimal thresholds, and their difference."""
    default = ConfusionMatrix.of("default_cells")
    optimal = ConfusionMatrix.of("optimal_cells")
    per_metric = explode_rows(
        {
            "metric": name,
            "default_value": default.metric(name),
            "optimal_value": optimal.metric(name),
        }
        for name in METRICS
    )
    improvement = col("optimal_value") - col("default_value")
    return tuned_thresholds.select("model_name", per_metric).withColumn(
        "improvement", improvement
    )


def _confusion_counts(predicted_positive: Column) -> Column:
    def sum_where(count_col: str, condition: Column) -> Column:
        return F.sum(when(condition, col(count_col)).otherwise(0))

    return ConfusionMatrix(
        tp=sum_where("churners", predicted_positive),
        fp=sum_where("stayers", predicted_positive),
        fn=sum_where("churners", ~predicted_positive),
        tn=sum_where("stayers", ~predicted_positive),
    ).as_struct()


def _best_row(objective: str) -> Column:
    """Aggregate to the grid row that maximizes the objective; ties go to the lowest threshold."""
    percent = col("threshold_percent")
    return max_by(
        struct((percent / 100).alias("threshold"), "cells", "default_cells"),
        struct(ConfusionMatrix.of("cells").exact_order(objective), -percent),
    )


def _unpivot_rules(tuned_thresholds: DataFrame) -> DataFrame:
    per_rule = explode_rows(
        {"threshold_rule": rule, "cells": col(f"{rule}_cells")}
        for rule in THRESHOLD_RULES
    )
    return tuned_thresholds.select("model_name", per_rule)
