"""Streaming job that maintains daily activity totals across the web and app feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from holdfast.operators.frames import union_by_name
from holdfast.operators.totals import aggregate_totals, indicator
from holdfast.sources.keyed import KeyedTable
from holdfast.sources.store import Store
from holdfast.streaming.distinct import deduplicate_stream, preaggregate_duplicates
from holdfast.streaming.sink import start_stream

DAILY_ENGAGEMENT = KeyedTable("daily_engagement", "activity_date")

_COUNT_COLUMNS = ("visits", "sessions")


def keep_daily_engagement(
    visits: DataFrame, events: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily counts of visits, sessions and exact distinct active members.

    Rows are grouped by event date, so late data updates past days.
    """
    activity_df = union_by_name(
        _to_activity_counts(visits, "url", "visits"),
        _to_activity_counts(events, "event_type", "sessions"),
    )
    # Always 1, but makes both branches read the same columns so they share one scan and shuffle.
    active_flag = indicator(coalesce(*_COUNT_COLUMNS) > 0).alias("active_members")
    daily_df = aggregate_totals(
        preaggregate_duplicates(activity_df, _COUNT_COLUMNS).drop("member_id"),
        deduplicate_stream(activity_df, _COUNT_COLUMNS).select(
            "activity_date", active_flag
        ),
        by=["activity_date"],
    ).fillna(0)
    return start_stream(
        daily_df,
        Store(daily_df.sparkSession, folder),
        DAILY_ENGAGEMENT.upsert,
        interval,
    )


def _to_activity_counts(log_df: DataFrame, value_col: str, count_col: str) -> DataFrame:
    return log_df.dropna(subset=["member_id", "ts", value_col]).select(
        col("ts").cast("date").alias("activity_date"),
        "member_id",
        lit(1).alias(count_col),
    )
