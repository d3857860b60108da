"""Build daily call lists from a risk ranking, applying member updates to eligibility."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    greatest,
    lead,
    lit,
    max_by,
    struct,
)

from holdfast.operators.frames import union_by_name
from holdfast.operators.members import unique_members
from holdfast.operators.ordering import top_n_per_group
from holdfast.operators.scores import risk_sort_order
from holdfast.operators.totals import drop_null_member_ids
from holdfast.session import materialize
from holdfast.sources.store import Store

CONTACT_HISTORY = "contact_history"


def extend_call_queue(
    scores: DataFrame,
    members: DataFrame,
    updates: DataFrame,
    start_date: date,
    end_date: date,
    list_size: int,
    folder: str,
) -> Store:
    """Write the `list_size` highest-risk eligible members for each unprocessed day to `end_date`.

    `scores` holds one `score` per `member_id`. A member is eligible on a day if, according to the
    updates made before that day, they have neither churned nor been contacted, and they are not on
    an earlier list. Each day is committed separately as an immutable `CONTACT_HISTORY` partition.

    The full population is ranked only once, regardless of the number of days. Each eligibility
    interval is pruned to the combined capacity of the lists before the daily selection.
    """
    store = Store(scores.sparkSession, folder)
    if "listed through" in store.notes:
        start_date = date.fromisoformat(store.notes["listed through"]) + timedelta(1)
    days = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    if not days:
        return store

    def exclude_already_listed(df: DataFrame, date_filter: Column) -> DataFrame:
        if CONTACT_HISTORY not in store:
            return df
        return df.join(
            store.read(CONTACT_HISTORY).filter(date_filter), "member_id", "left_anti"
        )

    intervals = get_eligibility_intervals(members, updates, start_date, end_date)
    is_before_start = col("call_date") < start_date
    pending_df = exclude_already_listed(
        intervals.join(scores.select("member_id", "score"), "member_id"),
        is_before_start,
    )
    candidates_df = top_n_per_group(
        pending_df, ["from_day", "until_day"], risk_sort_order(), list_size * len(days)
    )
    candidates_df = materialize(candidates_df.drop("rank"))
    for day in days:
        eligible_df = candidates_df.filter(
            (col("from_day") <= day) & (col("until_day") > day)
        )
        daily_df = exclude_already_listed(eligible_df, ~is_before_start).withColumn(
            "call_date", lit(day)
        )
        calls_df = top_n_per_group(
            daily_df, ["call_date"], risk_sort_order(), list_size
        )
        with store.commit(**{"listed through": day.isoformat()}) as txn:
            output_df = calls_df.select("call_date", "rank", "member_id", "score")
            txn.replace_partitions(CONTACT_HISTORY, output_df, "call_date", [day])
    return store


def get_eligibility_intervals(
    members: DataFrame, updates: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the half-open intervals `[from_day, until_day)` in which each member may be called.

    An update takes effect the day after it was made, or from the start if its timestamp is null.
    As in `MemberTable`, the latest update wins, ties are broken by the largest `update_id`, and any
    update takes precedence over the initial member row.
    """
    member_versions = union_by_name(
        unique_members(members), drop_null_member_ids(updates)
    )
    from_day = greatest(date_add(col("updated_at").cast("date"), 1), lit(start_date))
    is_excluded = col("churn").eqNullSafe(1) | col("outreach").eqNullSafe(1)
    member_window = Window.partitionBy("member_id").orderBy("from_day")
    until_day = coalesce(
        lead("from_day").over(member_window), lit(end_date + timedelta(1))
    )
    return (
        member_versions.filter(from_day <= end_date)
        .groupBy("member_id", from_day.alias("from_day"))
        .agg(max_by(is_excluded, struct("updated_at", "update_id")).alias("excluded"))
        .withColumn("until_day", until_day)
        .filter(~col("excluded"))
        .drop("excluded")
    )
