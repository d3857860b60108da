"""Feature profiling: distributions, association with churn and train/test drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from holdfast.functions.metrics import to_wide_decimal
from holdfast.functions.shaping import nested_literal, explode_rows
from holdfast.operators.curves import roc_auc
from holdfast.operators.frames import create_literal_df
from holdfast.operators.ordering import RANGE_ID_COL, with_range_id, cumulative_window
from holdfast.operators.splits import in_test, in_train

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def approx_quantiles(
    features: DataFrame, feature_names: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute each feature's approximate percentiles and exact maximum in one aggregation."""
    probabilities = nested_literal(
        [percentile / 100 for percentile in percentiles], "array<double>"
    )
    sketches = features.agg(
        count("*").alias("member_count"),
        array(
            *(
                struct(
                    lit(name).alias("feature_name"),
                    F.max(name).cast("double").alias("max_value"),
                    percentile_approx(name, probabilities, _QUANTILE_ACCURACY)
                    .cast("array<double>")
                    .alias("estimates"),
                )
                for name in feature_names
            )
        ).alias("inputs"),
    )
    per_percentile = explode_rows(
        {"percentile": percentile, "estimate": col("estimates")[i]}
        for i, percentile in enumerate(percentiles)
    )
    return (
        sketches.filter(col("member_count") > 0)
        .select("member_count", inline("inputs"))
        .select("*", per_percentile)
        .select("feature_name", "percentile", "member_count", "max_value", "estimate")
    )


def churn_profile(
    labelled_features: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compute each feature's mean per class, zero count and univariate AUC."""
    value = col("score")
    churners = col("churners")
    stayers = col("stayers")
    sum_exprs = {
        "churner_sum": value * churners,
        "stayer_sum": value * stayers,
        "zero_members": when(value == 0, churners + stayers),
    }
    long_df = _unpivot_features(
        labelled_features, "churn", feature_names
    ).withColumnRenamed("value", "score")
    profile = roc_auc(long_df, ["feature_name"], sum_exprs).select(
        "feature_name",
        try_divide("churner_sum", churners).alias("mean_churned"),
        try_divide("stayer_sum", stayers).alias("mean_stayed"),
        "zero_members",
        "auc",
    )
    return _fill_missing_features(profile, feature_names).fillna({"zero_members": 0})


def compute_feature_drift(
    examples: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compute each feature's train and test means and exact Kolmogorov-Smirnov distance.

    The difference between the two empirical CDFs is a cumulative sum. Each value range computes
    its local maximum and minimum, which are then offset by the total of the preceding ranges.
    """
    train_size, test_size = examples.agg(
        count_if(in_train()), count_if(in_test())
    ).first()
    value = col("value")
    train_count = col("train")
    test_count = col("test")
    value_counts = (
        _unpivot_features(examples, "split", feature_names)
        .groupBy("feature_name", "value")
        .agg(count_if(in_train()).alias("train"), count_if(in_test()).alias("test"))
        .withColumn(
            "step",
            to_wide_decimal(train_count) * test_size
            - to_wide_decimal(test_count) * train_size,
        )
    )
    range_stats = (
        with_range_id(value_counts, ["feature_name", "value"])
        .withColumn(
            "gap",
            F.sum("step").over(
                cumulative_window(["feature_name", RANGE_ID_COL], ["value"])
            ),
        )
        .groupBy("feature_name", RANGE_ID_COL)
        .agg(
            F.sum("step").alias("step"),
            F.max("gap").alias("highest"),
            F.min("gap").alias("lowest"),
            F.sum(value * train_count).alias("train_sum"),
            F.sum(value * test_count).alias("test_sum"),
        )
        .withColumn(
            "start",
            F.sum("step").over(cumulative_window(["feature_name"], [RANGE_ID_COL]))
            - col("step"),
        )
    )
    max_abs_gap = greatest(
        *(F.abs(col("start") + col(bound)) for bound in ("highest", "lowest"))
    )
    normalizer = lit(float(train_size * test_size))
    drift = range_stats.groupBy("feature_name").agg(
        try_divide(F.sum("train_sum"), lit(train_size)).alias("train_mean"),
        try_divide(F.sum("test_sum"), lit(test_size)).alias("test_mean"),
        try_divide(F.max(max_abs_gap).cast("double"), normalizer).alias(
            "max_share_gap"
        ),
    )
    return _fill_missing_features(drift, feature_names)


def _unpivot_features(
    df: DataFrame, id_col: str, feature_names: Sequence[str]
) -> DataFrame:
    casted_df = df.select(id_col, *(col(name).cast("double") for name in feature_names))
    return casted_df.unpivot(id_col, list(feature_names), "feature_name", "value")


def _fill_missing_features(
    feature_stats: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Ensure every feature has a row, even when there are no members."""
    names_df = create_literal_df(
        feature_stats.sparkSession, zip(feature_names), "feature_name string"
    )
    return names_df.join(feature_stats, "feature_name", "left")
