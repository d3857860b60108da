"""DuckDB SQL equivalents of the queries in `holdfast.queries.members`."""

from holdfast.queries.inputs_sql import SPLIT_CTES, UNIQUE_MEMBERS_CTE

TEMPORAL_FEATURES_SQL = """
SELECT member_id,
       (DATE '2025-07-16' - signup_date)::INT AS tenure_days,
       month(signup_date)::INT AS signup_month,
       year(signup_date)::INT AS signup_year
FROM members
"""

MEMBER_VALIDATION_SQL = """
SELECT member_id, churn, signup_date, outreach,
       CASE WHEN member_id IS NULL THEN 'null_id'
            WHEN count(*) OVER (PARTITION BY member_id) > 1 THEN 'repeated_id'
            WHEN churn IS NULL OR churn NOT IN (0, 1) THEN 'bad_label'
       END AS reason
FROM members
QUALIFY reason IS NOT NULL
"""

MEMBERS_UPSERT_SQL = f"""
WITH {UNIQUE_MEMBERS_CTE},
winners AS (
    SELECT member_id, churn, signup_date, outreach, update_id
    FROM member_updates WHERE member_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY member_id ORDER BY updated_at DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT * FROM winners
UNION ALL
SELECT member_id, churn, signup_date, outreach, NULL
FROM unique_members ANTI JOIN winners USING (member_id)
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH {SPLIT_CTES}
SELECT churn, if(churn = 1, 'Churn', 'No Churn') AS class_name, count(*) AS member_count,
       count(*) / (SELECT count(*) FROM split) AS share
FROM split GROUP BY churn
"""

TEMPORAL_SPLIT_SQL = (
    f"WITH {SPLIT_CTES} SELECT member_id, split_position, split FROM split"
)

SPLIT_SUMMARY_SQL = f"""
WITH {SPLIT_CTES}
SELECT side AS split, count(member_id) AS member_count,
       count(*) FILTER (churn = 1) AS churners, avg(churn) AS churn_rate
FROM (VALUES ('train'), ('test'), ('all')) AS sides (side)
LEFT JOIN split AS s ON side IN (s.split, 'all')
GROUP BY side
"""

CLASS_WEIGHTS_SQL = f"""
WITH {SPLIT_CTES}
SELECT member_id, churn,
       count(*) OVER () / (count(DISTINCT churn) OVER () * count(*) OVER (PARTITION BY churn))
           AS weight
FROM split WHERE split = 'train'
"""

COHORT_CHURN_SQL = f"""
WITH {SPLIT_CTES}
SELECT signup_year, signup_month, count(*) AS member_count,
       count(*) FILTER (outreach = 1) AS contacted, avg(churn) AS churn_rate,
       coalesce(sum(visits), 0) / count(*) AS visits_per_member,
       coalesce(sum(sessions), 0) / count(*) AS sessions_per_member
FROM split
LEFT JOIN (SELECT member_id, count(url) AS visits FROM web_visits GROUP BY ALL) USING (member_id)
LEFT JOIN (SELECT member_id, count(event_type) AS sessions FROM app_usage GROUP BY ALL)
    USING (member_id)
GROUP BY ALL
"""
