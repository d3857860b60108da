"""Inputs, coefficients, risk factors and feature importances of fitted models, as DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, sort_array, struct

from holdfast.models.churn_model import ChurnModel
from holdfast.models.examples import build_input_columns
from holdfast.operators.frames import create_literal_df


def describe_model_inputs(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Return one row per input feature, in the order the classifier expects."""
    rows = [
        (position, name, model.name, model.threshold)
        for position, name in enumerate(model.inputs, start=1)
    ]
    schema = (
        "input_no int, feature_name string, model_name string, optimal_threshold double"
    )
    return create_literal_df(spark, rows, schema)


def coefficients(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Return a logistic model's coefficient and scaling per standardised feature, and its intercept."""
    classifier = model.classifier
    rows = [
        (name, *model.scaling[name], coefficient)
        for name, coefficient in zip(model.inputs, classifier.coefficients, strict=True)
    ]
    rows.append(("intercept", None, None, classifier.intercept))
    schema = "term string, train_mean double, train_scale double, coefficient double"
    return create_literal_df(spark, rows, schema)


def get_top_risk_factors(
    model: ChurnModel, features_df: DataFrame, top_n: int
) -> DataFrame:
    """Return up to `top_n` features that most increase each member's risk under a logistic model.

    `log_odds` is the feature's contribution relative to its training set mean.
    """
    scaled_columns = build_input_columns(model.inputs, model.scaling)
    contributions = [
        struct(
            (scaled_columns[name] * coefficient).alias("log_odds"),
            lit(name).alias("feature_name"),
            col(name).cast("double").alias("value"),
        )
        for name, coefficient in zip(
            model.inputs, model.classifier.coefficients, strict=True
        )
    ]
    top_contributions = F.slice(sort_array(array(*contributions), asc=False), 1, top_n)
    return (
        features_df.select(
            "member_id", posexplode(top_contributions).alias("place", "effect")
        )
        .filter(col("effect.log_odds") > 0)
        .select(
            "member_id",
            (col("place") + 1).alias("reason_rank"),
            "effect.feature_name",
            "effect.value",
            "effect.log_odds",
        )
    )


def importances(spark: SparkSession, models: Sequence[ChurnModel]) -> DataFrame:
    """Return the impurity-based importance and rank of each feature in each tree model."""
    rows = []
    for model in models:
        feature_importances = model.classifier.importances.tolist()
        ranked = sorted(
            zip(model.inputs, feature_importances, strict=True),
            key=lambda pair: -pair[1],
        )
        rows += [(model.name, *pair, rank) for rank, pair in enumerate(ranked, start=1)]
    schema = (
        "model_name string, feature_name string, importance double, importance_rank int"
    )
    return create_literal_df(spark, rows, schema)
