"""Model selection based on test set performance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count_if

from holdfast.functions.metrics import THRESHOLD_PERCENTS
from holdfast.functions.shaping import nested_literal
from holdfast.operators.curves import roc_auc
from holdfast.operators.ordering import number_rows
from holdfast.operators.splits import in_test
from holdfast.operators.thresholds import tune_thresholds_from_scores
from holdfast.settings import EvaluationSettings

# With an empty test set all thresholds tie, so the lowest is selected.
UNTUNED_THRESHOLD = THRESHOLD_PERCENTS[0] / 100


def rank_models(
    scores: DataFrame,
    settings: EvaluationSettings,
    preferred_models: Sequence[str] = (),
) -> DataFrame:
    """Rank models by test AUC, given scores with a `split` column.

    Returns one row per model with `test_members`, `auc_test`, `model_rank`, `selected` and the
    columns of `tune_thresholds_from_scores`. A null AUC ranks last. Ties are broken by position in
    `preferred_models`, then by name. The test set is used to select both the threshold and the
    model, so the selected model's metrics are somewhat optimistic.

    `scores` is scanned three times, so pass a materialized DataFrame.
    """
    test_scores = scores.filter(in_test())
    aucs = roc_auc(test_scores).select("model_name", col("auc").alias("auc_test"))
    model_metrics = (
        scores.groupBy("model_name")
        .agg(count_if(in_test()).alias("test_members"))
        .join(aucs, "model_name", "left")
        .join(tune_thresholds_from_scores(test_scores, settings), "model_name", "left")
        .fillna({"optimal_threshold": UNTUNED_THRESHOLD})
    )
    preference_rank = array_position(
        nested_literal(list(preferred_models), "array<string>"), col("model_name")
    )
    sort_order = [col("auc_test").desc_nulls_last(), preference_rank, "model_name"]
    ranked, _ = number_rows(model_metrics, sort_order, "model_rank")
    rank = col("model_rank")
    return ranked.withColumns({"model_rank": rank.cast("int"), "selected": rank == 1})
