"""Activity totals: mergeable partial aggregates for the web, app and clinical features.

Each log row contributes a few counts and a first and last timestamp. `aggregate_totals` is
associative, so merging partial totals gives the same result as aggregating the raw contributions.
The batch build, month-end snapshots, daily refresh and streams therefore share one definition of
every feature, and map-side aggregation reduces a skewed member to one row per task before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from holdfast.functions.dates import active_days, time_literal
from holdfast.functions.metrics import ratio_or_zero
from holdfast.operators.content import with_category_flags
from holdfast.operators.frames import union_by_name
from holdfast.settings import FeatureSettings

# Columns not listed here are summed.
_MIN_MAX_AGGREGATES = {
    "first_visit": F.min,
    "last_visit": F.max,
    "first_session": F.min,
    "last_session": F.max,
}


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def drop_null_member_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null `member_id`."""
    return df.filter(col("member_id").isNotNull())


def get_merge_aggregate(col_name: str) -> Column:
    """Return the aggregate expression (min, max or sum) that merges a totals column."""
    return _MIN_MAX_AGGREGATES.get(col_name, F.sum)(col_name)


def aggregate_totals(*dfs: DataFrame, by: Sequence[str] = ("member_id",)) -> DataFrame:
    """Aggregate contributions or partial totals into one row per key."""
    unioned_df = union_by_name(*dfs)
    agg_exprs = [
        get_merge_aggregate(name).alias(name)
        for name in unioned_df.columns
        if name not in by
    ]
    return unioned_df.groupBy(*by).agg(*agg_exprs)


def visit_contributions(
    visits: DataFrame, settings: FeatureSettings, *extra_cols: str
) -> DataFrame:
    """Return each visit's contribution to the web totals.

    A visit with a null `url` is not counted but still affects the first and last visit times.
    """
    flagged_df, flag_cols = with_category_flags(
        drop_null_member_ids(visits), settings.categories, settings.regex_keywords
    )
    has_url = col("url").isNotNull()
    return flagged_df.select(
        "member_id",
        *extra_cols,
        indicator(has_url).alias("total_visits"),
        col("ts").alias("first_visit"),
        col("ts").alias("last_visit"),
        *(
            indicator(has_url & col(flag)).alias(f"{name}_visits")
            for name, flag in flag_cols.items()
        ),
    )


def session_contributions(
    events: DataFrame, is_recent: Column, *extra_cols: str
) -> DataFrame:
    """Return each app event's contribution to the session totals.

    An event with a null `event_type` is not counted but still affects the first and last session
    times.
    """
    has_event_type = col("event_type").isNotNull()
    return drop_null_member_ids(events).select(
        "member_id",
        *extra_cols,
        indicator(has_event_type).alias("total_sessions"),
        col("ts").alias("first_session"),
        col("ts").alias("last_session"),
        indicator(has_event_type & is_recent).alias("recent_sessions"),
    )


def get_valid_sessions(events: DataFrame) -> DataFrame:
    """Return the app events with a non-null `member_id` and `event_type`."""
    return drop_null_member_ids(events).filter(col("event_type").isNotNull())


def expired_session_contributions(
    expired_sessions: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return a `recent_sessions` decrement for each session that has left the recency window."""
    return expired_sessions.select(
        "member_id", *extra_cols, lit(-1).alias("recent_sessions")
    )


def empty_session_totals() -> dict[str, Column]:
    """Return the default session totals for a member with no app events."""
    zero = lit(0).cast("long")
    null_ts = time_literal(None)
    return {
        "total_sessions": zero,
        "first_session": null_ts,
        "last_session": null_ts,
        "recent_sessions": zero,
    }


def claim_contributions(
    claims: DataFrame, settings: FeatureSettings, *extra_cols: str
) -> DataFrame:
    """Return each claim's contribution to the clinical totals.

    The distinct code count is excluded because it cannot be derived from a single row.
    """
    code = col("icd_code")
    return drop_null_member_ids(claims).select(
        "member_id",
        *extra_cols,
        indicator(code.isNotNull()).alias("total_diagnoses"),
        *(
            indicator(code == icd).alias(f"{name}_claims")
            for name, icd in settings.conditions.items()
        ),
    )


def get_valid_claims(claims: DataFrame) -> DataFrame:
    """Return the claims with a non-null `member_id` and `icd_code`."""
    return drop_null_member_ids(claims).filter(col("icd_code").isNotNull())


def new_code_contributions(new_codes: DataFrame, *extra_cols: str) -> DataFrame:
    """Return a `comorbidity_score` increment for each code that is new to a member."""
    return new_codes.select("member_id", *extra_cols, lit(1).alias("comorbidity_score"))


def web_columns(settings: FeatureSettings) -> dict[str, Column]:
    """Return the web feature expressions over the totals, defaulting to 0 for null totals."""
    days = active_days(col("first_visit"), col("last_visit"))
    return {
        "total_visits": _count_or_zero("total_visits"),
        "days_active": days,
        "avg_visits_per_day": ratio_or_zero(col("total_visits"), days),
        **{
            f"{name}_visits": _count_or_zero(f"{name}_visits")
            for name in settings.categories
        },
    }


def app_columns() -> dict[str, Column]:
    """Return the app feature expressions over the totals, defaulting to 0 for null totals."""
    days = active_days(col("first_session"), col("last_session"))
    return {
        "total_sessions": _count_or_zero("total_sessions"),
        "app_days_active": days,
        "avg_sessions_per_day": ratio_or_zero(col("total_sessions"), days),
        "recent_sessions": _count_or_zero("recent_sessions"),
    }


def clinical_columns(settings: FeatureSettings) -> dict[str, Column]:
    """Return the clinical feature expressions over the totals, defaulting to 0 for null totals."""
    return {
        "total_diagnoses": _count_or_zero("total_diagnoses"),
        **{
            f"has_{name}": indicator(col(f"{name}_claims") > 0)
            for name in settings.conditions
        },
        "comorbidity_score": _count_or_zero("comorbidity_score"),
    }


def columns_by_log(settings: FeatureSettings) -> dict[str, dict[str, Column]]:
    """Return the feature expressions for each source log, in feature table column order."""
    return {
        "web_visits": web_columns(settings),
        "app_usage": app_columns(),
        "claims": clinical_columns(settings),
    }


def _count_or_zero(col_name: str) -> Column:
    return coalesce(col(col_name), lit(0))
