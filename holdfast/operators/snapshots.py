"""Point-in-time snapshots of the feature table, with no leakage from later activity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from holdfast.functions.dates import is_recent, time_literal
from holdfast.functions.shaping import alias_columns
from holdfast.operators import totals
from holdfast.operators.features import feature_columns
from holdfast.operators.members import unique_members
from holdfast.operators.ordering import cumulative_window
from holdfast.settings import FeatureSettings
from holdfast.sources.tables import Logs

_SNAPSHOT_DATE_COL = "snapshot_date"
_SNAPSHOT_KEY = [_SNAPSHOT_DATE_COL, "member_id"]


def feature_snapshots(
    members: DataFrame, logs: Logs, dates: Sequence[date], settings: FeatureSettings
) -> DataFrame:
    """Compute features per `snapshot_date` for each member who had signed up by that date.

    A log row counts from its `load_date`, so late-arriving data never changes an earlier snapshot.
    Each row is aggregated once, into the first snapshot that includes it, and a cumulative window
    over one row per date carries each member's totals forward. Adding dates therefore requires no
    extra passes over the logs.
    """
    dates = sorted(set(dates))
    first_snapshot_date = coalesce(
        *(when(col("load_date") <= day, day) for day in dates)
    )
    visits, events, claims = (
        logs[name]
        .filter(col("load_date") <= dates[-1])
        .withColumn(_SNAPSHOT_DATE_COL, first_snapshot_date)
        for name in ("web_visits", "app_usage", "claims")
    )
    claims_by_code = totals.get_valid_claims(claims).groupBy("member_id", "icd_code")
    deltas = totals.aggregate_totals(
        totals.visit_contributions(visits, settings, _SNAPSHOT_DATE_COL),
        totals.session_contributions(events, col("ts").isNotNull(), _SNAPSHOT_DATE_COL),
        _expired_session_deltas(events, dates, settings.recent_days),
        totals.claim_contributions(claims, settings, _SNAPSHOT_DATE_COL),
        totals.new_code_contributions(
            claims_by_code.agg(F.min(_SNAPSHOT_DATE_COL).alias(_SNAPSHOT_DATE_COL)),
            _SNAPSHOT_DATE_COL,
        ),
        by=_SNAPSHOT_KEY,
    )

    is_signed_up = col("signup_date").isNull() | (
        col("signup_date") <= col(_SNAPSHOT_DATE_COL)
    )
    date_spine = unique_members(members).withColumn(
        _SNAPSHOT_DATE_COL, explode(lit(dates))
    )
    snapshot_window = cumulative_window(["member_id"], [_SNAPSHOT_DATE_COL])
    running_totals = {
        name: totals.get_merge_aggregate(name).over(snapshot_window)
        for name in deltas.drop(*_SNAPSHOT_KEY).columns
    }
    return (
        date_spine.withColumn("signed_up", is_signed_up)
        .join(deltas, _SNAPSHOT_KEY, "full")
        .withColumns(running_totals)
        .filter("signed_up")
        .select(
            *_SNAPSHOT_KEY,
            *alias_columns(feature_columns(settings, col(_SNAPSHOT_DATE_COL))),
        )
    )


def _expired_session_deltas(
    events: DataFrame, dates: Sequence[date], days: int
) -> DataFrame:
    """Return deltas that subtract expired sessions from the recent session count.

    Every timestamped session is initially counted as recent. It is subtracted at the first
    snapshot where it is both loaded and outside the lookback window.
    """
    ts = col("ts")
    anchor_exprs = [
        F.max(when(col(_SNAPSHOT_DATE_COL) <= day, ts)).cast("string") for day in dates
    ]
    expiry_dates = [
        when(
            (col(_SNAPSHOT_DATE_COL) <= day)
            & ~is_recent(ts, time_literal(anchor), days),
            day,
        )
        for day, anchor in zip(dates, events.agg(*anchor_exprs).first())
    ]
    expired_sessions = (
        totals.get_valid_sessions(events)
        .withColumn(_SNAPSHOT_DATE_COL, coalesce(*expiry_dates))
        .dropna(subset=_SNAPSHOT_DATE_COL)
    )
    return totals.expired_session_contributions(expired_sessions, _SNAPSHOT_DATE_COL)
