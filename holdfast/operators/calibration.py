"""Calibrate scores to churn probabilities with exact isotonic regression.

The best non-decreasing fit is the slope of the lower convex hull of cumulative churners against
cumulative members, both in score order. The few hull vertices split the score range into constant
segments and the linear segments that connect them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from holdfast.functions.shaping import explode_rows
from holdfast.operators.hulls import lower_hull
from holdfast.operators.ordering import with_running_totals
from holdfast.operators.scores import MODEL_KEY, count_classes_by_score
from holdfast.operators.splits import in_train
from holdfast.session import broadcast_if_small

# Bucket count for the range join of scores to segments. Bucketing never affects the result.
_LOOKUP_CELLS = 1024


def calibrate(scores: DataFrame) -> DataFrame:
    """Add `calibrated_score`, fitted per model on the training split.

    Values are linearly interpolated between training scores, constant outside their range, and
    null for a model with no training scores.
    """
    score = col("score")
    low = col("low")
    high = col("high")
    buckets = sequence(_score_bucket(low), _score_bucket(least(high, lit(1.0))))
    segments = _build_calibration_segments(scores.filter(in_train())).withColumn(
        "cell", explode(buckets)
    )
    lookup = broadcast_if_small(segments.withColumnRenamed("model_name", "of_model"))

    same_bucket = (col("model_name") == col("of_model")) & (
        _score_bucket(score) == col("cell")
    )
    increment = (col("at_high") - col("at_low")) * ((score - low) / (high - low))
    return scores.join(
        lookup, same_bucket & (low <= score) & (score < high), "left"
    ).select(*scores.columns, (col("at_low") + increment).alias("calibrated_score"))


def _build_calibration_segments(train_df: DataFrame) -> DataFrame:
    """Return per-model `[low, high)` segments covering all scores, with their endpoint values."""
    class_counts = count_classes_by_score(train_df).withColumn(
        "members", col("churners") + col("stayers")
    )
    totals = with_running_totals(
        class_counts, MODEL_KEY, ["score"], ["members", "churners", "score"]
    )
    point = {
        "x": col("members_so_far"),
        "y": col("churners_so_far"),
        "score": col("score"),
        "next_score": col("score_next"),
    }
    is_lowest = col("members_so_far") == col("members")
    origin = {"x": when(is_lowest, 0), "y": 0, "score": 0.0, "next_score": 0.0}
    points = totals.select(*MODEL_KEY, explode_rows([point, origin])).dropna(subset="x")

    hull_window = Window.partitionBy(*MODEL_KEY).orderBy("x")
    churners, members = (col(axis) - lag(axis).over(hull_window) for axis in "yx")
    rate, last_score = col("rate"), col("score")
    pools = (
        lower_hull(points, MODEL_KEY)
        .withColumns(
            {"rate": churners / members, "first": lag("next_score").over(hull_window)}
        )
        .withColumn("next_rate", coalesce(lead(rate).over(hull_window), rate))
        .filter(col("x") > 0)
    )
    upper_bound = coalesce("next_score", lit(float("inf")))
    constant_segment = {
        "low": col("first"),
        "high": last_score,
        "at_low": rate,
        "at_high": rate,
    }
    linear_segment = {
        "low": last_score,
        "high": upper_bound,
        "at_low": rate,
        "at_high": col("next_rate"),
    }
    return pools.select(*MODEL_KEY, explode_rows([constant_segment, linear_segment]))


def _score_bucket(score: Column) -> Column:
    return floor(score * _LOOKUP_CELLS)
