"""Build one row of features per member from the label table and the activity logs."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from holdfast.functions.dates import is_recent
from holdfast.functions.shaping import alias_columns
from holdfast.operators import totals
from holdfast.operators.members import signup_features, unique_members
from holdfast.operators.recency import latest_time
from holdfast.settings import FeatureSettings
from holdfast.sources.tables import LOG_LAYOUTS, Logs


def web_features(visits: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Return volume, active span, daily rate and visits per category for each id with a visit."""
    return _web_totals(visits, settings).select(
        "member_id", *alias_columns(totals.web_columns(settings))
    )


def app_features(events: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Return sessions, active span, daily rate and recent sessions for each id with app events."""
    return _app_totals(events, settings).select(
        "member_id", *alias_columns(totals.app_columns())
    )


def clinical_features(claims: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Return diagnosis count, condition flags and distinct code count for each id with a claim."""
    columns = alias_columns(totals.clinical_columns(settings))
    return _claim_totals(claims, settings).select("member_id", *columns)


def build_feature_table(
    members: DataFrame, logs: Logs, settings: FeatureSettings
) -> DataFrame:
    """Return all features for each member with a unique id, followed by `churn` and `outreach`.

    Missing activity is zero-filled, so an empty log keeps its columns and saved models still apply.
    A log that is absent from `logs` adds no columns. Activity for ids not in `members` is dropped.

    Each log is aggregated by member before it is joined, and the joins reuse that partitioning.
    """
    aggregators = {
        "web_visits": _web_totals,
        "app_usage": _app_totals,
        "claims": _claim_totals,
    }
    totals_dfs = [aggregators[name](log, settings) for name, log in logs.items()]
    return features_from_totals(members, totals_dfs, settings, logs)


def features_from_totals(
    members: DataFrame,
    totals_dfs: Iterable[DataFrame],
    settings: FeatureSettings,
    log_names: Collection[str] = LOG_LAYOUTS,
) -> DataFrame:
    """Build the feature table from per-member totals that together cover `log_names`."""
    joined = unique_members(members)
    for totals_df in totals_dfs:
        joined = joined.join(totals_df, "member_id", "left")
    features = feature_columns(settings, settings.as_of, log_names)
    return joined.select("member_id", *alias_columns(features), "churn", "outreach")


def feature_columns(
    settings: FeatureSettings,
    as_of: Column | date,
    log_names: Collection[str] = LOG_LAYOUTS,
) -> dict[str, Column]:
    """Return zero-filled feature expressions, in table order, for members joined to totals."""
    columns = {
        name: coalesce(value, lit(0)) for name, value in signup_features(as_of).items()
    }
    for log_name, log_columns in totals.columns_by_log(settings).items():
        if log_name in log_names:
            columns |= log_columns
    return columns


def _web_totals(visits: DataFrame, settings: FeatureSettings) -> DataFrame:
    return totals.aggregate_totals(totals.visit_contributions(visits, settings))


def _app_totals(events: DataFrame, settings: FeatureSettings) -> DataFrame:
    recent = is_recent(col("ts"), latest_time(events), settings.recent_days)
    return totals.aggregate_totals(totals.session_contributions(events, recent))


def _claim_totals(claims: DataFrame, settings: FeatureSettings) -> DataFrame:
    contributions = totals.claim_contributions(claims, settings, "icd_code")
    per_code = totals.aggregate_totals(contributions, by=["member_id", "icd_code"])
    has_code = totals.indicator(col("icd_code").isNotNull())
    return totals.aggregate_totals(
        per_code.withColumn("comorbidity_score", has_code).drop("icd_code")
    )
