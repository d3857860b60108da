"""Schemas and readers for the input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "members": "member_id bigint, churn int, signup_date date, outreach int",
    "web_visits": (
        "member_id bigint, url string, title string, description string, ts timestamp_ntz,"
        " load_date date"
    ),
    "app_usage": "member_id bigint, event_type string, ts timestamp_ntz, load_date date",
    "claims": "member_id bigint, icd_code string, diagnosis_date date, load_date date",
    "member_updates": (
        "update_id bigint, member_id bigint, churn int, signup_date date, outreach int,"
        " updated_at timestamp_ntz"
    ),
    "model_scores": "member_id bigint, model_name string, score double",
    "topic_keywords": "topic string, keyword string",
    "condition_codes": "condition_name string, icd_code string",
    "outreach_plans": (
        "plan_id bigint, cost_per_outreach int, revenue_per_retained int, retention_percent int"
    ),
}


@dataclass(frozen=True)
class LogLayout:
    """A log's value column, which must be non-null for a row to count, and event-time column."""

    value: str
    time: str


LOG_LAYOUTS = {
    "web_visits": LogLayout(value="url", time="ts"),
    "app_usage": LogLayout(value="event_type", time="ts"),
    "claims": LogLayout(value="icd_code", time="diagnosis_date"),
}

# Activity logs by table name.
Logs = dict[str, DataFrame]

# By default, a file stream silently skips files a week older than the newest one it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, id_type: str = "bigint"
) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(_get_schema(name, id_type)).parquet(
        table_path(folder, name)
    )


def read_logs(spark: SparkSession, folder: str, id_type: str = "bigint") -> Logs:
    """Read the three activity logs."""
    return {name: read_table(spark, folder, name, id_type) for name in LOG_LAYOUTS}


def read_members_and_logs(
    spark: SparkSession, folder: str, id_type: str
) -> tuple[DataFrame, Logs]:
    """Read the members table and activity logs used to build features."""
    return read_table(spark, folder, "members", id_type), read_logs(
        spark, folder, id_type
    )


def stream_table(
    spark: SparkSession,
    input_dir: str,
    name: str,
    bytes_per_batch: int = 64 * 2**30,
    id_type: str = "bigint",
) -> DataFrame:
    """Stream Parquet files from anywhere under `input_dir` using the schema of table `name`."""
    return (
        spark.readStream.schema(_get_schema(name, id_type))
        .options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=bytes_per_batch,
            **MAX_FILE_AGE_OPTIONS,
        )
        .parquet(input_dir)
    )


def _get_schema(name: str, id_type: str) -> str:
    return SCHEMAS[name].replace("member_id bigint", f"member_id {id_type}")
