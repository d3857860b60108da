"""DuckDB reference queries for the streaming output tables once all input has been processed.

The feature streams need no queries of their own because they converge to the batch features.
"""

from holdfast.queries.inputs_sql import (
    ACTIVITY_CTE,
    RISK_RANK_EXPR,
    SCORES_CTES,
    UNIQUE_MEMBERS_CTE,
)

DAILY_ENGAGEMENT_SQL = """
SELECT ts::DATE AS activity_date, count(url) AS visits, count(event_type) AS sessions,
       count(DISTINCT member_id) AS active_members
FROM (FROM web_visits UNION ALL BY NAME FROM app_usage)
WHERE member_id IS NOT NULL AND ts IS NOT NULL AND coalesce(url, event_type) IS NOT NULL
GROUP BY ALL
"""

OUTREACH_LISTS_SQL = f"""
WITH {SCORES_CTES}
SELECT model_name, {RISK_RANK_EXPR} AS rank, member_id, score, outreach AS received_outreach
FROM scores
QUALIFY rank <= 200
"""

SILENCE_ALERTS_SQL = f"""
WITH {UNIQUE_MEMBERS_CTE}, {ACTIVITY_CTE},
silences AS (
    SELECT member_id, ts AS silent_since, max(ts) OVER () AS clock,
           lead(ts) OVER (PARTITION BY member_id ORDER BY ts) AS returned_at
    FROM activity
)
SELECT member_id, silent_since, returned_at,
       date_sub('day', silent_since, coalesce(returned_at, clock)) AS silent_days
FROM silences SEMI JOIN unique_members USING (member_id)
WHERE silent_days >= 30
"""
