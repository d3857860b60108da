"""Validate the label table: unique members, training eligibility and rejection reasons."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    month,
    row_number,
    spark_partition_id,
    try_divide,
    when,
    year,
)

from holdfast.functions.dates import tenure_days
from holdfast.functions.metrics import CLASS_NAMES
from holdfast.functions.shaping import alias_columns, explode_rows


def has_label() -> Column:
    """Return whether `churn` is a valid label."""
    return col("churn").isin(0, 1)


def unique_members(members: DataFrame) -> DataFrame:
    """Keep rows with a unique, non-null id. All rows of a duplicate id are dropped as ambiguous."""
    attribute_aggs = [
        F.min(name).alias(name) for name in members.columns if name != "member_id"
    ]
    return (
        members.filter(col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(count("*").alias("_listings"), *attribute_aggs)
        .filter(col("_listings") == 1)
        .drop("_listings")
    )


def labelled_members(members: DataFrame) -> DataFrame:
    """Return the unique members whose churn is 0 or 1, used for training and evaluation."""
    return unique_members(members).filter(has_label())


def with_rejection_reason(members: DataFrame) -> DataFrame:
    """Add a `reason` column: null_id, repeated_id, bad_label, or null for accepted rows.

    Rows are counted within their input partition first. Only one row per id and partition enters
    the cross-partition count, so a heavily skewed id is never shuffled to a single task.
    """
    local_window = Window.partitionBy("member_id", "_slice")
    is_first_in_partition = (
        row_number().over(local_window.orderBy(*members.columns)) == 1
    )
    local_counts = members.withColumn("_slice", spark_partition_id()).select(
        *members.columns,
        count("*").over(local_window).alias("_local_rows"),
        when(~is_first_in_partition, col("_slice")).alias("_apart"),
    )
    cross_partition_count = count("*").over(Window.partitionBy("member_id", "_apart"))
    reason = (
        when(col("member_id").isNull(), "null_id")
        .when(greatest("_local_rows", cross_partition_count) > 1, "repeated_id")
        .when(~coalesce(has_label(), lit(False)), "bad_label")
    )
    return local_counts.select(*members.columns, reason.alias("reason"))


def signup_features(as_of: Column | date) -> dict[str, Column]:
    """Return tenure and signup cohort expressions by name; all are null without a signup date."""
    signup_date = col("signup_date")
    return {
        "tenure_days": tenure_days(signup_date, lit(as_of)),
        "signup_month": month(signup_date),
        "signup_year": year(signup_date),
    }


def temporal_features(members: DataFrame, as_of: date) -> DataFrame:
    """Return tenure and signup cohort for every row of the label table."""
    return members.select("member_id", *alias_columns(signup_features(as_of)))


def with_cohort(members: DataFrame) -> DataFrame:
    """Add `signup_year` and `signup_month`, both 0 when the signup date is null."""
    return members.withColumns(
        {
            "signup_year": coalesce(year("signup_date"), lit(0)),
            "signup_month": coalesce(month("signup_date"), lit(0)),
        }
    )


def class_distribution(labelled_df: DataFrame) -> DataFrame:
    """Return the member count and share of each non-empty class."""
    class_counts = labelled_df.agg(
        *(count_if(col("churn") == c).alias(f"n{c}") for c in CLASS_NAMES)
    )
    class_rows = explode_rows(
        {
            "churn": churn,
            "class_name": name,
            "member_count": col(f"n{churn}"),
            "share": try_divide(f"n{churn}", col("n0") + col("n1")),
        }
        for churn, name in CLASS_NAMES.items()
    )
    return class_counts.select(class_rows).filter(col("member_count") > 0)
