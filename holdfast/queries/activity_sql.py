"""DuckDB SQL reference implementations of the queries in `holdfast.queries.activity`."""

from holdfast.queries.inputs_sql import (
    ACTIVITY_CTE,
    CATEGORY_PATTERNS,
    PRIORITY_CLAIMS_CTE,
    UNIQUE_MEMBERS_CTE,
    category_match_sql,
)

_LOGS = (
    ("web_visits", "url", "ts"),
    ("app_usage", "event_type", "ts"),
    ("claims", "icd_code", "diagnosis_date"),
)

KEYWORD_VISITS_SQL = " UNION ALL ".join(
    f"SELECT member_id, url, ts, '{name}' AS category FROM web_visits WHERE {category_match_sql(name)}"
    for name in CATEGORY_PATTERNS
)

CUSTOM_TOPIC_VISITS_SQL = """
SELECT member_id, topic, count(DISTINCT visit) AS visits
FROM (SELECT row_number() OVER () AS visit, * FROM web_visits)
JOIN topic_keywords
    ON contains(lower(title), lower(keyword)) OR contains(lower(description), lower(keyword))
WHERE member_id IS NOT NULL AND url IS NOT NULL AND topic IS NOT NULL AND keyword <> ''
GROUP BY ALL
"""

RECENT_APP_EVENTS_SQL = """
SELECT member_id, event_type, ts, max(ts) OVER () AS anchor_ts
FROM app_usage
QUALIFY ts > anchor_ts - INTERVAL 30 DAY
"""

RECENT_SESSIONS_BY_WINDOW_SQL = """
SELECT member_id, window_days,
       count(event_type) FILTER (ts > anchor - to_days(window_days)) AS recent_sessions
FROM (
    SELECT *, max(ts) OVER () AS anchor, unnest([7, 14, 30, 60, 90]) AS window_days FROM app_usage
)
WHERE member_id IS NOT NULL
GROUP BY ALL
"""

PRIORITY_CONDITION_MEMBERS_SQL = f"""
WITH {PRIORITY_CLAIMS_CTE}
SELECT member_id, condition_name, count(*) AS claim_count,
       min(diagnosis_date) AS first_diagnosis, max(diagnosis_date) AS last_diagnosis
FROM priority_claims GROUP BY ALL
"""

CUSTOM_CONDITION_MEMBERS_SQL = """
SELECT member_id, condition_name, count(*) AS claim_count,
       count(DISTINCT icd_code) AS distinct_codes
FROM claims JOIN (SELECT DISTINCT * FROM condition_codes) USING (icd_code)
WHERE member_id IS NOT NULL AND condition_name IS NOT NULL
GROUP BY ALL
"""

MEMBER_ACTIVITY_SPANS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{log}' AS log_name, member_id, count({value_col}) AS activity_count,
           min({time_col})::TIMESTAMP AS first_time, max({time_col})::TIMESTAMP AS last_time
    FROM {log} WHERE member_id IS NOT NULL GROUP BY member_id"""
    for log, value_col, time_col in _LOGS
)

UNKNOWN_MEMBER_ACTIVITY_SQL = """
SELECT member_id,
       count(*) FILTER (log = 'web') AS web_rows,
       count(*) FILTER (log = 'app') AS app_rows,
       count(*) FILTER (log = 'claims') AS claim_rows,
       max(load_date) AS last_load_date
FROM (
    SELECT 'web' AS log, member_id, load_date FROM web_visits
    UNION ALL SELECT 'app', member_id, load_date FROM app_usage
    UNION ALL SELECT 'claims', member_id, load_date FROM claims
) ANTI JOIN members USING (member_id)
WHERE member_id IS NOT NULL
GROUP BY ALL
"""

LOG_QUALITY_REPORT_SQL = " UNION ALL ".join(f"""
    SELECT '{log}' AS log_name,
           count(*) AS total_rows,
           count(*) - count(member_id) AS null_member_rows,
           (SELECT count(member_id) FROM {log} ANTI JOIN members USING (member_id))
               AS unknown_member_rows,
           count(*) - count({value_col}) AS null_value_rows,
           count(*) - count({time_col}) AS null_time_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (load_date) FROM {log}))
               AS repeated_rows,
           avg(load_date - {time_col}::DATE) AS avg_delay_days,
           max(load_date - {time_col}::DATE)::INT AS max_delay_days
    FROM {log}""" for log, value_col, time_col in _LOGS)

ENGAGEMENT_SURVIVAL_SQL = f"""
WITH {UNIQUE_MEMBERS_CTE}, {ACTIVITY_CTE}, {PRIORITY_CLAIMS_CTE},
days AS (
    SELECT *, lead(day, 1, DATE '2025-07-16') OVER (PARTITION BY member_id ORDER BY day) AS next_day
    FROM (SELECT DISTINCT member_id, ts::DATE AS day FROM activity)
    SEMI JOIN unique_members USING (member_id)
    WHERE day <= DATE '2025-07-15'
),
outcomes AS (
    SELECT member_id, min(day + 30) FILTER (next_day - day > 30) AS lapse,
           (coalesce(lapse, DATE '2025-07-15') - min(day))::INT AS duration_days
    FROM days
    GROUP BY member_id
),
counted AS (
    SELECT group_name, duration_days,
           (sum(count(*)) OVER (PARTITION BY group_name ORDER BY duration_days DESC))::BIGINT
               AS at_risk,
           count(lapse) AS lapsed, count(*) - count(lapse) AS censored
    FROM outcomes
    JOIN (
        SELECT member_id, 'all' AS group_name FROM outcomes
        UNION SELECT member_id, condition_name FROM priority_claims
    ) USING (member_id)
    GROUP BY group_name, duration_days
)
SELECT *,
       product(1 - lapsed / at_risk) OVER (PARTITION BY group_name ORDER BY duration_days)
           AS survival
FROM counted
"""

KEYWORD_USAGE_SQL = """
SELECT topic, keyword, count(member_id) AS visits, count(DISTINCT member_id) AS readers
FROM (SELECT DISTINCT * FROM topic_keywords WHERE topic IS NOT NULL AND keyword <> '')
LEFT JOIN (FROM web_visits WHERE url IS NOT NULL)
    ON contains(lower(title), lower(keyword)) OR contains(lower(description), lower(keyword))
GROUP BY topic, keyword
"""
