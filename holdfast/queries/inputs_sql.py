"""Common table expressions (CTEs) and helpers shared by the other SQL modules."""

UNIQUE_MEMBERS_CTE = """
unique_members AS (
    SELECT * FROM members WHERE member_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY member_id) = 1
)"""

# Defines `split`: labelled members with their cohort, row number and train/test assignment.
SPLIT_CTES = f"""{UNIQUE_MEMBERS_CTE},
numbered AS (
    SELECT *,
           coalesce(year(signup_date), 0)::INT AS signup_year,
           coalesce(month(signup_date), 0)::INT AS signup_month,
           row_number() OVER (
               ORDER BY year(signup_date) NULLS FIRST, month(signup_date), member_id
           ) AS split_position
    FROM unique_members WHERE churn IN (0, 1)
),
split AS (
    SELECT *, if(split_position <= count(*) OVER () * 4 // 5, 'train', 'test') AS split
    FROM numbered
)"""

VALID_SCORES_CTE = """
usable AS (SELECT DISTINCT * FROM model_scores WHERE score BETWEEN 0 AND 1 AND NOT isnan(score))"""

# Defines `scores`: valid scores for labelled members, with the columns of `split`.
SCORES_CTES = f"""{SPLIT_CTES}, {VALID_SCORES_CTE},
scores AS (SELECT * FROM usable JOIN split USING (member_id))"""

# Defines `priority_claims`: claims for priority conditions, with the condition name.
PRIORITY_CLAIMS_CTE = """
priority_claims AS (
    SELECT *
    FROM claims
    JOIN (VALUES ('diabetes', 'E11.9'), ('hypertension', 'I10'), ('dietary_counseling', 'Z71.3'))
        AS conditions (condition_name, icd_code) USING (icd_code)
    WHERE member_id IS NOT NULL
)"""

# Defines `activity`: distinct web and app activity timestamps per member ID.
ACTIVITY_CTE = """
activity AS (
    SELECT member_id, ts FROM web_visits WHERE url IS NOT NULL AND ts IS NOT NULL
    UNION SELECT member_id, ts FROM app_usage WHERE event_type IS NOT NULL AND ts IS NOT NULL
)"""

# Regex pattern for each health content category.
CATEGORY_PATTERNS = {
    "nutrition": "nutrition|diet|mediterranean|fiber|eating",
    "exercise": "exercise|movement|fitness|cardio|strength",
    "sleep": "sleep|rest|apnea",
    "mental_health": "stress|mindfulness|meditation|wellness",
}

RISK_RANK_EXPR = (
    "row_number() OVER (PARTITION BY model_name ORDER BY score DESC, member_id)"
)


def category_match_sql(category: str) -> str:
    """Build a predicate that checks whether a visit's title or description matches a category."""
    pattern = CATEGORY_PATTERNS[category]
    return (
        f"(regexp_matches(title, '{pattern}', 'i')"
        f" OR regexp_matches(description, '{pattern}', 'i'))"
    )


def auc_sql(relation: str, group_by: str) -> str:
    """Build a query for `auc` per group from `score` and `churn` (Mann-Whitney rank sum)."""
    return f"""
    SELECT {group_by},
           (sum(churn * middle_rank) - sum(churn) * (sum(churn) + 1) / 2)
               / nullif(sum(churn) * sum(1 - churn), 0) AS auc
    FROM (
        SELECT {group_by}, churn,
               rank() OVER (PARTITION BY {group_by} ORDER BY score)
                   + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS middle_rank
        FROM {relation}
    )
    GROUP BY ALL"""
