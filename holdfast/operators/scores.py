"""Score tables: validating raw scores, joining labels and counting classes per score.

Evaluation and outreach operators take a long-format DataFrame of `model_name, member_id, score`,
usually with `churn`. They handle scores from external and locally trained models the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

MODEL_KEY = ("model_name",)


def risk_sort_order() -> list[Column]:
    """Return the sort order for all risk rankings. `member_id` breaks ties, so ranks are unique."""
    return [col("score").desc(), col("member_id").asc()]


def get_valid_scores(raw_scores: DataFrame) -> DataFrame:
    """Return deduplicated scores in [0, 1], excluding null and NaN."""
    valid_scores = raw_scores.filter(col("score").between(0.0, 1.0))
    return valid_scores.select("model_name", "member_id", "score").distinct()


def join_member_scores(raw_scores: DataFrame, members: DataFrame) -> DataFrame:
    """Inner join valid scores to `members`, which must be unique on `member_id`."""
    return get_valid_scores(raw_scores).join(members, "member_id")


def with_class_counts(scores: DataFrame) -> DataFrame:
    """Add `churners` and `stayers` to each labelled row as class counts of 1 or 0."""
    churn = col("churn").cast("long")
    return scores.withColumns({"churners": churn, "stayers": 1 - churn})


def count_classes_by_score(
    scores: DataFrame, group_cols: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Count `churners` and `stayers` per group and score. Ties are combined before the shuffle."""
    per_score = with_class_counts(scores).groupBy(*group_cols, "score")
    return per_score.agg(
        F.sum("churners").alias("churners"), F.sum("stayers").alias("stayers")
    )
