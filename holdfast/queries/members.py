"""Queries on the label table: data quality, class distribution and train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from holdfast.operators import members, segments, splits
from holdfast.plans.membership import REJECTED, MemberTable, validate_members
from holdfast.queries.inputs import QueryInputs, query


@query
def temporal_features(data: QueryInputs) -> DataFrame:
    """Compute tenure and signup cohort for every row of the label table."""
    return members.temporal_features(
        data.table("members"), data.settings.features.as_of
    )


@query
def member_validation(data: QueryInputs) -> DataFrame:
    """Write accepted and rejected member rows, and return the rejected rows with their reason."""
    output_dir = data.work_folder("member-validation")
    return validate_members(data.table("members"), output_dir).read(REJECTED)


@query
def members_upsert(data: QueryInputs) -> DataFrame:
    """Initialise the member table, upsert the updates in two batches, and return the result."""
    member_table = MemberTable(data.spark, data.work_folder("members"))
    member_table.start_from(data.table("members"))
    updates_df = data.table("member_updates")
    median_update_id = updates_df.agg(percentile_approx("update_id", 0.5, 100)).first()[
        0
    ]
    in_first_batch = col("update_id") <= lit(median_update_id)
    member_table.merge(updates_df.filter(in_first_batch))
    member_table.merge(updates_df.filter(~in_first_batch))
    return member_table.read().select(
        "member_id", "churn", "signup_date", "outreach", "update_id"
    )


@query
def class_distribution(data: QueryInputs) -> DataFrame:
    """Count labelled members by churn class."""
    return members.class_distribution(data.labelled())


@query
def temporal_split(data: QueryInputs) -> DataFrame:
    """Return each labelled member's position in signup order and train/test assignment."""
    split_df = splits.split_members(
        data.table("members"), data.settings.training.test_fraction
    )
    return split_df.select("member_id", "split_position", "split")


@query
def split_summary(data: QueryInputs) -> DataFrame:
    """Compute member count and churn rate overall and for the training and test sets."""
    return splits.split_summary(data.split())


@query
def class_weights(data: QueryInputs) -> DataFrame:
    """Compute the balanced class weight for each training member."""
    return splits.with_class_weights(_train_labels(data))


@query
def stratified_folds(data: QueryInputs) -> DataFrame:
    """Assign each training member to a stratified cross-validation fold."""
    training_settings = data.settings.training
    return splits.with_stratified_folds(
        _train_labels(data), training_settings.folds, training_settings.seed
    )


@query
def cohort_churn(data: QueryInputs) -> DataFrame:
    """Aggregate churn and engagement by signup month."""
    visits_df = data.table("web_visits")
    events_df = data.table("app_usage")
    return segments.cohort_churn(data.labelled(), visits_df, events_df)


def _train_labels(data: QueryInputs) -> DataFrame:
    return data.split().filter(splits.in_train()).select("member_id", "churn")
