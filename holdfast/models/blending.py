"""Logistic stacking of several external models' scores into a single churn probability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    struct,
    when,
)

from holdfast.functions.shaping import alias_columns, explode_rows
from holdfast.models.examples import TrainingSet
from holdfast.models.fitting import fit
from holdfast.operators.curves import roc_auc
from holdfast.operators.scores import get_valid_scores
from holdfast.operators.splits import in_test, in_train
from holdfast.session import materialize
from holdfast.settings import Logistic


def blend_scores(
    external_scores: DataFrame, members: DataFrame, learner: Logistic, seed: int
) -> DataFrame:
    """Return each member's `blended_probability` and the test AUCs of the blend and its best input.

    `members` must have one row per member, with `churn` and `split` columns; `split` is null for
    unlabelled members. Each model that scored a training member becomes one input. Missing scores
    are imputed with that model's training mean, and `score_count` counts the non-imputed inputs.
    """
    score_map = map_from_entries(collect_list(struct("model_name", "score")))
    scores_df = (
        get_valid_scores(external_scores)
        .groupBy("member_id")
        .agg(score_map.alias("scores"))
    )
    member_cols = ["member_id", "churn", "split"]
    joined_df = materialize(
        members.select(member_cols).join(scores_df, "member_id", "left")
    )

    means = _compute_training_means(joined_df)
    input_cols = {
        f"input_{index}": col("scores")[name] for index, name in enumerate(means)
    }
    score_count = sum(
        (score.isNotNull().cast("int") for score in input_cols.values()), lit(0)
    )
    features_df = joined_df.select(
        *member_cols, score_count.alias("score_count"), *alias_columns(input_cols)
    )
    features_df = features_df.fillna(dict(zip(input_cols, means.values(), strict=True)))
    training_set = TrainingSet.of(features_df.filter(in_train()), list(input_cols))
    blended_df = fit(learner, training_set, seed).score(features_df)

    model_scores = (
        {"model_name": name, "score": col(name)} for name in ("score", *input_cols)
    )
    auc_df = roc_auc(
        blended_df.filter(in_test()).select("churn", explode_rows(model_scores))
    )
    is_blend = col("model_name") == "score"
    best_aucs = auc_df.agg(
        *(F.max(when(condition, col("auc"))) for condition in (is_blend, ~is_blend))
    ).first()
    return blended_df.select(
        "member_id",
        "split",
        "score_count",
        col("score").alias("blended_probability"),
        lit(best_aucs[0]).cast("double").alias("auc_blend"),
        lit(best_aucs[1]).cast("double").alias("auc_best_single"),
    )


def _compute_training_means(df: DataFrame) -> dict[str, float]:
    """Return each model's mean score on the training split.

    Decimal sums make the mean independent of row order. Clamping it to the observed range keeps a
    constant model constant after imputation.
    """
    mean = avg(col("value").cast("decimal(20, 18)")).cast("double")
    scores_by_model = df.filter(in_train()).select(explode("scores")).groupBy("key")
    clamped_mean = greatest(F.min("value"), least(mean, F.max("value")))
    return dict(sorted(scores_by_model.agg(clamped_mean).collect()))
