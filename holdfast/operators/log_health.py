"""Data quality checks for activity logs: coverage, nulls, duplicates, delays and unknown ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    datediff,
    lit,
    octet_length,
    rpad,
    sha2,
    try_divide,
    unhex,
    when,
)

from holdfast.functions.shaping import alias_columns
from holdfast.operators.frames import union_by_name
from holdfast.operators.totals import drop_null_member_ids
from holdfast.session import materialize, small_tasks
from holdfast.sources.tables import LOG_LAYOUTS, Logs

_ROW_COUNT_NAMES = {
    "web_visits": "web_rows",
    "app_usage": "app_rows",
    "claims": "claim_rows",
}

# Longer strings are shuffled as a SHA-256 digest during duplicate detection.
_MAX_UNHASHED_TEXT_LENGTH = 256

# Duplicate detection holds nearly all of a task's rows in memory, far above their compressed size.
_COMPRESSED_BYTES_PER_TASK = 16 * 2**20


def activity_spans(logs: Logs) -> DataFrame:
    """Return the non-null value count and the first and last time of any row, per log and id."""
    spans = []
    for name, log in logs.items():
        layout = LOG_LAYOUTS[name]
        per_member = drop_null_member_ids(log).groupBy("member_id")
        spans.append(
            per_member.agg(
                F.count(layout.value).alias("activity_count"),
                F.min(layout.time).cast("timestamp_ntz").alias("first_time"),
                F.max(layout.time).cast("timestamp_ntz").alias("last_time"),
            ).select(lit(name).alias("log_name"), "*")
        )
    return union_by_name(*spans)


def records_per_id(members: DataFrame, logs: Logs) -> DataFrame:
    """Count label rows and each log's non-null values for every id in any of the tables."""
    total_cols = {
        "web_visits": "total_visits",
        "app_usage": "total_sessions",
        "claims": "total_diagnoses",
    }
    flagged_logs = (
        logs[name].select(
            "member_id", col(LOG_LAYOUTS[name].value).isNotNull().alias(total_col)
        )
        for name, total_col in total_cols.items()
    )
    return (
        union_by_name(
            members.select("member_id", lit(True).alias("label_rows")), *flagged_logs
        )
        .dropna(subset="member_id")
        .groupBy("member_id")
        .agg(
            *(
                count_if(name).alias(name)
                for name in ("label_rows", *total_cols.values())
            )
        )
    )


def unknown_member_activity(members: DataFrame, logs: Logs) -> DataFrame:
    """Return active ids that are missing from the label table, with their row count per log.

    The label table is grouped together with the logs, so one shuffle also does the anti-join.
    """
    combined = union_by_name(
        members.select("member_id", lit(True).alias("listed")),
        *(
            log.select("member_id", "load_date", lit(True).alias(name))
            for name, log in logs.items()
        ),
    )
    return (
        drop_null_member_ids(combined)
        .groupBy("member_id")
        .agg(
            *(F.count(name).alias(_ROW_COUNT_NAMES[name]) for name in logs),
            F.max("load_date").alias("last_load_date"),
            F.count("listed").alias("listings"),
        )
        .filter(col("listings") == 0)
        .drop("listings")
    )


def quality_report(members: DataFrame, logs: Logs) -> DataFrame:
    """Return one row per log with its incomplete, duplicate and unknown-id counts and load delay.

    The report is materialized eagerly so that its task count can scale with the size of the logs.
    """
    known_ids = (
        drop_null_member_ids(members)
        .select("member_id")
        .distinct()
        .withColumn("listed", lit(True))
    )
    report = union_by_name(
        *(_compute_log_quality(name, log, known_ids) for name, log in logs.items())
    )
    with small_tasks(members.sparkSession, logs.values(), _COMPRESSED_BYTES_PER_TASK):
        return materialize(report)


def _compute_log_quality(name: str, log: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Scan a log once and aggregate it in three steps: by distinct row, by id, then globally."""
    value = col(LOG_LAYOUTS[name].value)
    time = col(LOG_LAYOUTS[name].time)
    log = _hash_text_columns(log, LOG_LAYOUTS[name].value)
    dedup_keys = [
        (_hash_long_text(col(column)) if dtype == "string" else col(column)).alias(
            column
        )
        for column, dtype in log.dtypes
        if column != "load_date"
    ]
    delay = datediff("load_date", time.cast("date"))
    distinct_rows = log.groupBy(*dedup_keys).agg(
        F.count("*").alias("copies"),
        F.sum(delay).alias("delay"),
        F.max(delay).alias("longest"),
    )

    copies = col("copies")
    per_id = distinct_rows.groupBy("member_id").agg(
        F.sum(copies).alias("rows"),
        F.sum(when(value.isNull(), copies)).alias("without_value"),
        F.sum(when(time.isNotNull(), copies).otherwise(0)).alias("with_time"),
        F.sum(copies - 1).alias("repeats"),
        F.sum("delay").alias("delay"),
        F.max("longest").alias("longest"),
    )

    row_count = col("rows")
    member_id = col("member_id")
    counts = {
        "total_rows": row_count,
        "null_member_rows": when(member_id.isNull(), row_count),
        "unknown_member_rows": when(
            member_id.isNotNull() & col("listed").isNull(), row_count
        ),
        "null_value_rows": col("without_value"),
        "null_time_rows": row_count - col("with_time"),
        "repeated_rows": col("repeats"),
    }
    return per_id.join(known_ids, "member_id", "left").agg(
        lit(name).alias("log_name"),
        *alias_columns(
            {metric: coalesce(F.sum(count), lit(0)) for metric, count in counts.items()}
        ),
        try_divide(F.sum("delay"), F.sum("with_time")).alias("avg_delay_days"),
        F.max("longest").alias("max_delay_days"),
    )


def _hash_text_columns(log: DataFrame, value: str) -> DataFrame:
    """Replace multiple text columns with one SHA-256 digest, keeping only `value`'s null status."""
    text_cols = [
        column for column, dtype in log.drop("member_id").dtypes if dtype == "string"
    ]
    if len(text_cols) < 2:
        return log
    # Length prefixes distinguish null from empty strings and keep column boundaries unambiguous.
    lengths = [
        coalesce(octet_length(text), lit(-1)).cast("string") for text in text_cols
    ]
    return log.select(
        *log.drop(*text_cols).columns,
        when(col(value).isNotNull(), True).alias(value),
        unhex(sha2(concat_ws(" ", *lengths, *text_cols), 256)).alias("texts"),
    )


def _hash_long_text(text: Column) -> Column:
    """Hash long text and keep short text as is. Digests are padded so short text cannot collide."""
    digest = rpad(sha2(text, 256), _MAX_UNHASHED_TEXT_LENGTH + 1, " ")
    return when(octet_length(text) > _MAX_UNHASHED_TEXT_LENGTH, digest).otherwise(text)
