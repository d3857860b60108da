"""Tenure, duration and recency. Timestamps are NTZ, so the session time zone has no effect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, datediff, extract, lit, make_dt_interval


def tenure_days(signup: Column, as_of: Column) -> Column:
    """Return the whole days from `signup` to the start of `as_of`, negative for later signups."""
    signup_date = signup.cast("date")
    return datediff(as_of, signup_date) - (signup > signup_date).cast("int")


def active_days(first_ts: Column, last_ts: Column) -> Column:
    """Return the whole 24-hour periods between two timestamps plus one, or 0 if either is null.

    This is elapsed time, not calendar days: 23:00 to 01:00 is one active day.
    """
    return coalesce(extract(lit("DAY"), last_ts - first_ts).cast("long") + 1, lit(0))


def window_start(window_end: Column, days: int) -> Column:
    """Return the exclusive lower bound of the `days`-day lookback window ending at `window_end`."""
    return window_end - make_dt_interval(lit(days))


def is_recent(timestamp: Column, window_end: Column, days: int) -> Column:
    """Check whether a timestamp is strictly after `window_end - days`, with no upper bound."""
    return timestamp > window_start(window_end, days)


def time_literal(text: str | None) -> Column:
    """Build a `timestamp_ntz` literal. Timestamps are passed to and from Spark as strings."""
    return lit(text).cast("timestamp_ntz")
