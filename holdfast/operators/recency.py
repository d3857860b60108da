"""Recent app activity, relative to the latest event timestamp rather than the current date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from holdfast.functions.dates import is_recent
from holdfast.functions.shaping import explode_rows
from holdfast.operators.totals import drop_null_member_ids


def latest_time(events: DataFrame) -> Column:
    """Return the maximum `ts` as a scalar subquery, including rows with a null member id."""
    return events.agg(F.max("ts")).scalar()


def recent_events(events: DataFrame, days: int) -> DataFrame:
    """Return events from the last `days` days, adding the reference timestamp as `anchor_ts`."""
    anchored_events = events.withColumn("anchor_ts", latest_time(events))
    return anchored_events.filter(is_recent(col("ts"), col("anchor_ts"), days))


def sessions_by_window(events: DataFrame, window_days: Sequence[int]) -> DataFrame:
    """Count each member's recent sessions for several lookback windows in one aggregation."""
    session_time = when(col("event_type").isNotNull(), col("ts"))
    count_cols = {days: f"last_{days}_days" for days in window_days}
    per_member = (
        drop_null_member_ids(events)
        .withColumn("anchor_ts", latest_time(events))
        .groupBy("member_id")
        .agg(
            *(
                count_if(is_recent(session_time, col("anchor_ts"), days)).alias(name)
                for days, name in count_cols.items()
            )
        )
    )
    per_window = explode_rows(
        {"window_days": days, "recent_sessions": col(name)}
        for days, name in count_cols.items()
    )
    return per_member.select("member_id", per_window)
