"""Streaming job that opens an alert when a member goes inactive and closes it when they return."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from holdfast.functions.dates import active_days, is_recent, time_literal
from holdfast.operators.frames import union_by_name
from holdfast.operators.members import unique_members
from holdfast.operators.silences import (
    SILENT_DAYS,
    activity_times,
    compute_inactivity_gaps,
    spells,
    activity_bounds_by_period,
)
from holdfast.sources.keyed import (
    BatchKeys,
    KeyedTable,
    cluster_by_key,
    filter_by_batch_keys,
)
from holdfast.sources.store import Transaction, Store
from holdfast.streaming.sink import start_stream

_SILENCES = KeyedTable("silences", "member_id")
_MEMBERS_TABLE = "members"


def start_silence_alerts_stream(
    visits: DataFrame,
    events: DataFrame,
    members: DataFrame,
    folder: str,
    days: int = SILENT_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain an alert for every inactivity gap of at least `days` * 24 hours across both feeds.

    The clock is the maximum event time across all activity. Each member's row stores their
    activity intervals (`spells`), so arbitrarily late events can shorten, split or retract an
    alert. Each batch upserts the members it contains, plus those who cross the inactivity
    threshold as the clock advances. The label table is snapshotted on the first run.
    """
    store = Store(members.sparkSession, folder)
    with store.commit() as txn:
        txn.pin("silent days", str(days))
        if _MEMBERS_TABLE not in store:
            ids_df = unique_members(members).select("member_id")
            txn.replace(_MEMBERS_TABLE, cluster_by_key(ids_df, "member_id"))
            _update_silences(
                txn,
                ids_df.limit(0),
                ids_df.limit(0).withColumn("ts", time_literal(None)),
            )

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        _update_silences(txn, store.read(_MEMBERS_TABLE), batch_df)

    return start_stream(activity_times(visits, events), store, apply_batch, interval)


def read_alerts(store: Store) -> DataFrame:
    """Return all alerts as of the last batch.

    Open alerts have a null `returned_at` and are measured up to the maximum event time.
    """
    alerts_df = _SILENCES.read(store).select("member_id", inline("alerts"))
    end_time = coalesce("returned_at", time_literal(store.notes["clock"]))
    return alerts_df.withColumn(
        "silent_days", active_days(col("silent_since"), end_time) - 1
    )


def _update_silences(
    txn: Transaction, members: DataFrame, activity_df: DataFrame
) -> None:
    store = txn.store
    days = int(txn.notes["silent days"])
    bounds_df = txn.intermediate(activity_bounds_by_period(activity_df, days))
    prev_clock = time_literal(store.notes.get("clock"))
    max_event_time = greatest(F.max("last"), prev_clock).cast("string")
    txn.notes["clock"], row_count = bounds_df.agg(max_event_time, count("*")).first()
    clock = time_literal(txn.notes["clock"])

    affected_df = bounds_df
    if _SILENCES.name in store:
        last_seen = col("last_seen")
        newly_inactive = is_recent(last_seen, prev_clock, days) & ~is_recent(
            last_seen, clock, days
        )
        affected_df = union_by_name(
            bounds_df,
            store.read(_SILENCES.name).filter(newly_inactive).select("member_id"),
        )
    keys = BatchKeys(affected_df, "member_id", expected=row_count)

    intervals_df = bounds_df.join(
        filter_by_batch_keys(members, keys, "member_id"), "member_id"
    )
    if _SILENCES.name in store:
        stored_df = _SILENCES.read(store, keys=keys)
        intervals_df = union_by_name(
            intervals_df, stored_df.select("member_id", inline("spells"))
        )

    sorted_intervals = sort_array(collect_list(struct("first", "last"))).alias("spells")
    updates_df = (
        spells(intervals_df, days)
        .groupBy("member_id")
        .agg(sorted_intervals, F.max("last").alias("last_seen"))
    )
    _SILENCES.upsert(
        txn,
        updates_df.withColumn(
            "alerts", compute_inactivity_gaps(updates_df.spells, clock, days)
        ),
    )
