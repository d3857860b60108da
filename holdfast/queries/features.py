"""Queries for the feature table, its web, app and clinical feature groups, and feature profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.models.examples import get_input_names
from holdfast.operators import features, profiles
from holdfast.operators.members import has_label
from holdfast.plans.features import FEATURES, SNAPSHOTS, build_features, build_snapshots
from holdfast.plans.modelling import MODEL_INPUTS, store_model_inputs
from holdfast.queries.inputs import QueryInputs, query, snapshot_dates

PERCENTILES = (25, 50, 75, 90, 99)


@query
def web_features(data: QueryInputs) -> DataFrame:
    """Compute visit count, active span, daily rate and health category counts per visitor."""
    return features.web_features(data.table("web_visits"), data.settings.features)


@query
def app_features(data: QueryInputs) -> DataFrame:
    """Compute session count, active span, daily rate and recent sessions per app user."""
    return features.app_features(data.table("app_usage"), data.settings.features)


@query
def clinical_features(data: QueryInputs) -> DataFrame:
    """Compute diagnosis count, priority condition flags and distinct code count per claimant."""
    return features.clinical_features(data.table("claims"), data.settings.features)


@query
def feature_table(data: QueryInputs) -> DataFrame:
    """Build and write the member feature table, then return the stored table."""
    members_df = data.table("members")
    logs = data.logs()
    output_dir = data.work_folder("features")
    return build_features(members_df, logs, output_dir, data.settings.features).read(
        FEATURES
    )


@query
def feature_snapshots(data: QueryInputs) -> DataFrame:
    """Backfill and return point-in-time feature snapshots for the last six month ends."""
    members_df = data.table("members")
    logs = data.logs()
    dates = snapshot_dates(data.settings.features.as_of)
    output_dir = data.work_folder("snapshots")
    return build_snapshots(
        members_df, logs, dates, output_dir, data.settings.features
    ).read(SNAPSHOTS)


@query
def model_inputs(data: QueryInputs) -> DataFrame:
    """Write and return the model-ready training and test sets."""
    output_dir = data.work_folder("model-inputs")
    return store_model_inputs(data.examples(), output_dir).read(MODEL_INPUTS)


@query
def standard_scale(data: QueryInputs) -> DataFrame:
    """Standardise labelled members' features using the training mean and standard deviation."""
    return data.examples().standardised()


@query
def feature_churn_profile(data: QueryInputs) -> DataFrame:
    """Compare each feature between churned and retained members, and report its univariate AUC."""
    labelled_df = data.features().filter(has_label())
    return profiles.churn_profile(labelled_df, get_input_names(labelled_df))


@query
def feature_drift(data: QueryInputs) -> DataFrame:
    """Measure each feature's drift between the training and test sets."""
    dataset = data.examples()
    return profiles.compute_feature_drift(dataset.rows, dataset.inputs)


@query
def approx_feature_quantiles(data: QueryInputs) -> DataFrame:
    """Compute approximate percentiles and the maximum of each feature across all members."""
    features_df = data.features()
    return profiles.approx_quantiles(
        features_df, get_input_names(features_df), PERCENTILES
    )
