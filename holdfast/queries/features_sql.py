"""DuckDB SQL equivalents of the queries in `holdfast.queries.features`."""

from holdfast.queries.inputs_sql import (
    CATEGORY_PATTERNS,
    SPLIT_CTES,
    UNIQUE_MEMBERS_CTE,
    auc_sql,
    category_match_sql,
)

ACTIVITY_FEATURES = (
    "total_visits",
    "days_active",
    "avg_visits_per_day",
    "nutrition_visits",
    "exercise_visits",
    "sleep_visits",
    "mental_health_visits",
    "total_sessions",
    "app_days_active",
    "avg_sessions_per_day",
    "recent_sessions",
    "total_diagnoses",
    "has_diabetes",
    "has_hypertension",
    "has_dietary_counseling",
    "comorbidity_score",
)
INPUTS = ("tenure_days", *ACTIVITY_FEATURES)

_ACTIVE_DAYS_EXPR = "((epoch_us(max(ts)) - epoch_us(min(ts))) // 86400000000 + 1)"


def _format_columns(
    template: str, columns: tuple[str, ...] = INPUTS, separator: str = ", "
) -> str:
    return separator.join(template.format(column) for column in columns)


def _web_features_sql(web_visits: str) -> str:
    category_counts = ", ".join(
        f"count(url) FILTER ({category_match_sql(name)}) AS {name}_visits"
        for name in CATEGORY_PATTERNS
    )
    return f"""
    SELECT member_id, count(url) AS total_visits, coalesce({_ACTIVE_DAYS_EXPR}, 0) AS days_active,
           coalesce(count(url) / {_ACTIVE_DAYS_EXPR}, 0) AS avg_visits_per_day, {category_counts}
    FROM {web_visits} WHERE member_id IS NOT NULL GROUP BY member_id"""


def _app_features_sql(app_usage: str) -> str:
    return f"""
    SELECT member_id, count(event_type) AS total_sessions, coalesce({_ACTIVE_DAYS_EXPR}, 0) AS app_days_active,
           coalesce(count(event_type) / {_ACTIVE_DAYS_EXPR}, 0) AS avg_sessions_per_day,
           count(event_type) FILTER (ts > anchor - INTERVAL 30 DAY) AS recent_sessions
    FROM (SELECT *, max(ts) OVER () AS anchor FROM {app_usage})
    WHERE member_id IS NOT NULL GROUP BY member_id"""


def _clinical_features_sql(claims: str) -> str:
    return f"""
    SELECT member_id, count(icd_code) AS total_diagnoses,
           max(if(icd_code = 'E11.9', 1, 0)) AS has_diabetes,
           max(if(icd_code = 'I10', 1, 0)) AS has_hypertension,
           max(if(icd_code = 'Z71.3', 1, 0)) AS has_dietary_counseling,
           count(DISTINCT icd_code) AS comorbidity_score
    FROM {claims} WHERE member_id IS NOT NULL GROUP BY member_id"""


def feature_table_sql(
    as_of: str = "2025-07-16",
    web_visits: str = "web_visits",
    app_usage: str = "app_usage",
    claims: str = "claims",
) -> str:
    """Build the feature table query. Each log source can be a table name or a subquery."""
    return f"""
    WITH {UNIQUE_MEMBERS_CTE}
    SELECT member_id,
           coalesce(DATE '{as_of}' - signup_date, 0)::INT AS tenure_days,
           coalesce(month(signup_date), 0)::INT AS signup_month,
           coalesce(year(signup_date), 0)::INT AS signup_year,
           {_format_columns("coalesce({0}, 0) AS {0}", ACTIVITY_FEATURES)}, churn, outreach
    FROM unique_members
    LEFT JOIN ({_web_features_sql(web_visits)}) USING (member_id)
    LEFT JOIN ({_app_features_sql(app_usage)}) USING (member_id)
    LEFT JOIN ({_clinical_features_sql(claims)}) USING (member_id)"""


def _snapshot_sql(snapshot_date: str) -> str:
    log_tables = ("web_visits", "app_usage", "claims")
    logs_as_of = {
        table: f"(FROM {table} WHERE load_date <= DATE '{snapshot_date}')"
        for table in log_tables
    }
    return f"""
    SELECT DATE '{snapshot_date}' AS snapshot_date, * EXCLUDE (churn, outreach)
    FROM ({feature_table_sql(snapshot_date, **logs_as_of)}) WHERE tenure_days >= 0"""


WEB_FEATURES_SQL = _web_features_sql("web_visits")
APP_FEATURES_SQL = _app_features_sql("app_usage")
CLINICAL_FEATURES_SQL = _clinical_features_sql("claims")
FEATURE_TABLE_SQL = feature_table_sql()

FEATURE_SNAPSHOTS_SQL = " UNION ALL ".join(
    _snapshot_sql(f"2025-{month_end}")
    for month_end in ("01-31", "02-28", "03-31", "04-30", "05-31", "06-30")
)

MODEL_INPUTS_SQL = f"""
SELECT member_id, split, churn, {_format_columns("{0}::DOUBLE AS {0}")}
FROM ({FEATURE_TABLE_SQL})
JOIN (WITH {SPLIT_CTES} SELECT member_id, split FROM split) USING (member_id)
"""

_STANDARDISE_TEMPLATE = """
({0} - avg({0}) FILTER (split = 'train') OVER ())
    / coalesce(nullif(stddev_pop({0}) FILTER (split = 'train') OVER (), 0), 1) AS {0}"""

STANDARD_SCALE_SQL = f"SELECT member_id, split, {_format_columns(_STANDARDISE_TEMPLATE)} FROM ({MODEL_INPUTS_SQL})"

# Defines `input_values`, with one row per member and feature, and `input_names`.
_INPUT_VALUES_CTE = f"""
input_values AS (
    UNPIVOT ({MODEL_INPUTS_SQL}) ON {_format_columns("{0}")} INTO NAME feature_name VALUE score
),
input_names AS (SELECT unnest([{_format_columns("'{0}'")}]) AS feature_name)"""

FEATURE_CHURN_PROFILE_SQL = f"""
WITH {_INPUT_VALUES_CTE}
SELECT feature_name,
       avg(score) FILTER (churn = 1) AS mean_churned,
       avg(score) FILTER (churn = 0) AS mean_stayed,
       count(*) FILTER (score = 0) AS zero_members,
       auc
FROM input_names
LEFT JOIN input_values USING (feature_name)
LEFT JOIN ({auc_sql("input_values", "feature_name")}) USING (feature_name)
GROUP BY ALL
"""

FEATURE_DRIFT_SQL = f"""
WITH {_INPUT_VALUES_CTE},
shares AS (
    SELECT *,
           count(*) FILTER (split = 'train') OVER up_to
               / nullif(count(*) FILTER (split = 'train') OVER whole, 0) AS train_share,
           count(*) FILTER (split = 'test') OVER up_to
               / nullif(count(*) FILTER (split = 'test') OVER whole, 0) AS test_share
    FROM input_values
    WINDOW whole AS (PARTITION BY feature_name), up_to AS (PARTITION BY feature_name ORDER BY score)
)
SELECT feature_name,
       avg(score) FILTER (split = 'train') AS train_mean,
       avg(score) FILTER (split = 'test') AS test_mean,
       max(abs(train_share - test_share)) AS max_share_gap
FROM input_names LEFT JOIN shares USING (feature_name)
GROUP BY ALL
"""
