"""Web and app activity spells, inactivity gaps and survival analysis of engagement."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    get,
    least,
    lit,
    product,
    struct,
    transform,
    unix_date,
)

from holdfast.functions.dates import window_start
from holdfast.operators.frames import union_by_name
from holdfast.operators.ordering import cumulative_window

ALL_MEMBERS_GROUP = "all"
SILENT_DAYS = 30


def activity_times(visits: DataFrame, events: DataFrame) -> DataFrame:
    """Return `member_id` and `ts` of timestamped visits with a URL and app events with a type."""
    logs = visits.dropna(subset=["url", "ts"]), events.dropna(
        subset=["event_type", "ts"]
    )
    return union_by_name(*(log.select("member_id", "ts") for log in logs))


def activity_bounds_by_period(activity: DataFrame, days: int) -> DataFrame:
    """Return each member's `first` and `last` timestamp in every period of `days` days.

    An inactivity gap of that length cannot fit inside a period, so only the bounds are needed.
    Partial aggregation reduces even the most active member to a row per period before the shuffle.
    """
    period = floor(unix_date(col("ts").cast("date")) / days).alias("period")
    bounds = F.min("ts").alias("first"), F.max("ts").alias("last")
    return activity.groupBy("member_id", period).agg(*bounds).drop("period")


def spells(intervals: DataFrame, gap_days: int) -> DataFrame:
    """Merge activity intervals into spells, starting a new one after a gap of at least `gap_days`.

    The intervals may overlap and may be previously computed spells.
    """
    running_window = cumulative_window(["member_id"], ["first", "last"])
    previous_end = F.max("last").over(
        running_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    member_window = Window.partitionBy("member_id").orderBy("first", "last")
    return (
        intervals.withColumn(
            "resumes", previous_end <= window_start(col("first"), gap_days)
        )
        .withColumn("spell", count_if("resumes").over(member_window))
        .groupBy("member_id", "spell")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )


def engagement_durations(
    activity: DataFrame, end_date: date, inactive_days: int = SILENT_DAYS
) -> DataFrame:
    """Return whether each member `lapsed` by `end_date`, and their `duration_days`.

    The duration starts on the first active day. A member lapses on the day they first reach
    `inactive_days` consecutive calendar days without activity, even if they return later.
    Otherwise the duration is right-censored at `end_date`.
    """
    activity_date = col("ts").cast("date")
    truncated_activity = activity.filter(activity_date <= end_date).withColumn(
        "ts", activity_date.cast("timestamp_ntz")
    )
    first_spells = spells(
        activity_bounds_by_period(truncated_activity, inactive_days), inactive_days + 1
    ).filter("spell = 0")
    lapse_date = date_add(col("last").cast("date"), inactive_days)
    duration = datediff(least(lapse_date, lit(end_date)), col("first").cast("date"))
    return first_spells.select(
        "member_id",
        (lapse_date <= end_date).alias("lapsed"),
        duration.alias("duration_days"),
    )


def survival_curves(durations: DataFrame, conditions: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves for `ALL_MEMBERS_GROUP` and for each `condition_name`.

    Members are pre-aggregated by duration, so the cumulative product runs over one row per day.
    """
    member_conditions = conditions.groupBy("member_id").agg(
        collect_set("condition_name").alias("names")
    )
    groups = array_union(lit([ALL_MEMBERS_GROUP]), coalesce("names", array()))
    lapsed = col("lapsed")
    order_cols = ["duration_days"]
    at_risk = F.sum(lapsed + col("censored")).over(
        cumulative_window(["group_name"], [desc(*order_cols)])
    )
    survival = product(1 - lapsed / col("at_risk")).over(
        cumulative_window(["group_name"], order_cols)
    )
    return (
        durations.join(member_conditions, "member_id", "left")
        .withColumn("group_name", explode(groups))
        .groupBy("group_name", "duration_days")
        .agg(count_if(lapsed).alias("lapsed"), count_if(~lapsed).alias("censored"))
        .select(
            "group_name",
            "duration_days",
            at_risk.alias("at_risk"),
            "lapsed",
            "censored",
        )
        .withColumn("survival", survival)
    )


def compute_inactivity_gaps(sorted_spells: Column, as_of: Column, days: int) -> Column:
    """Return the inactivity gap after each of a member's spells.

    The open-ended gap after the last spell is included only once it has lasted `days` days.
    """

    def build_gap(spell: Column, index: Column) -> Column:
        returned_at = get(sorted_spells, index + 1)["first"]
        return struct(
            spell["last"].alias("silent_since"), returned_at.alias("returned_at")
        )

    cutoff = window_start(as_of, days)
    return F.filter(
        transform(sorted_spells, build_gap), lambda gap: gap.silent_since <= cutoff
    )
