"""Queries over the activity logs: topics, conditions, recency and data quality."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from holdfast.operators import (
    conditions,
    content,
    log_health,
    recency,
    signals,
    silences,
)
from holdfast.operators.members import unique_members
from holdfast.operators.splits import in_train
from holdfast.queries.inputs import QueryInputs, query

WINDOW_DAYS = (7, 14, 30, 60, 90)


@query
def keyword_visits(data: QueryInputs) -> DataFrame:
    """Return one row per visit and health category that its page matches."""
    visits = data.table("web_visits")
    settings = data.settings.features
    tagged_visits = content.tag_visits(
        visits, settings.categories, settings.regex_keywords
    )
    return tagged_visits.select("member_id", "url", "ts", "category")


@query
def approx_category_reach(data: QueryInputs) -> DataFrame:
    """Count visits and approximate distinct readers per health category and month."""
    return content.monthly_reach(data.table("web_visits"), data.settings.features)


@query
def custom_topic_visits(data: QueryInputs) -> DataFrame:
    """Count visits per member and topic, using the user-supplied keyword table."""
    keywords = data.table("topic_keywords")
    return content.topic_visits(data.table("web_visits"), keywords)


@query
def keyword_usage(data: QueryInputs) -> DataFrame:
    """Count the visits and readers matched by each user-supplied keyword, to help prune them."""
    return content.keyword_usage(data.table("web_visits"), data.table("topic_keywords"))


@query
def recent_app_events(data: QueryInputs) -> DataFrame:
    """Return the app events within 30 days of the latest event."""
    events = data.table("app_usage").drop("load_date")
    return recency.recent_events(events, data.settings.features.recent_days)


@query
def recent_sessions_by_window(data: QueryInputs) -> DataFrame:
    """Count each member's recent sessions for five lookback windows, to help choose one."""
    return recency.sessions_by_window(data.table("app_usage"), WINDOW_DAYS)


@query
def priority_condition_members(data: QueryInputs) -> DataFrame:
    """Return the claim count and first and last diagnosis per member and priority condition."""
    claims = data.table("claims")
    return conditions.condition_history(claims, data.settings.features.conditions)


@query
def custom_condition_members(data: QueryInputs) -> DataFrame:
    """Return the members with each condition in the user-supplied table of code groups."""
    codes = data.table("condition_codes")
    return conditions.custom_condition_claims(data.table("claims"), codes)


@query
def member_activity_spans(data: QueryInputs) -> DataFrame:
    """Return the activity count and first and last timestamps per member ID and log."""
    return log_health.activity_spans(data.logs())


@query
def unknown_member_activity(data: QueryInputs) -> DataFrame:
    """Return orphaned IDs, whose activity the feature table omits for lack of a member row."""
    members = data.table("members")
    return log_health.unknown_member_activity(members, data.logs())


@query
def log_quality_report(data: QueryInputs) -> DataFrame:
    """Report incomplete, duplicate, late-arriving and orphaned rows per log."""
    return log_health.quality_report(data.table("members"), data.logs())


@query
def churn_signal_screen(data: QueryInputs) -> DataFrame:
    """Measure how each page word and diagnosis code is associated with churn in training data."""
    train_df = data.split().filter(in_train())
    return signals.screen_signals(
        train_df, data.table("web_visits"), data.table("claims")
    )


@query
def engagement_survival(data: QueryInputs) -> DataFrame:
    """Return the share of members with no 30-day inactivity gap yet, by days since first activity.

    There is one overall survival curve and one per priority condition, censored at the last
    complete day.
    """
    settings = data.settings.features
    activity_df = silences.activity_times(
        data.table("web_visits"), data.table("app_usage")
    )
    durations = silences.engagement_durations(
        activity_df, settings.as_of - timedelta(1)
    )
    member_durations = durations.join(
        unique_members(data.table("members")), "member_id", "left_semi"
    )
    conditions_df = conditions.member_conditions(
        data.table("claims"), settings.conditions
    )
    return silences.survival_curves(member_durations, conditions_df)
