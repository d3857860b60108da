"""DuckDB SQL equivalents of the queries in `holdfast.queries.outreach`."""

from holdfast.queries.evaluation_sql import RANKING_CTES
from holdfast.queries.inputs_sql import (
    PRIORITY_CLAIMS_CTE,
    RISK_RANK_EXPR,
    SCORES_CTES,
    VALID_SCORES_CTE,
)

_DECILE_EXPR = (
    f"ceil(10 * {RISK_RANK_EXPR} / count(*) OVER (PARTITION BY model_name))::INT"
)

# Defines `prefixes` (cumulative churners by training rank), `candidates` (list sizes to evaluate)
# and `sized` (the most profitable size per model).
_SIZING_CTES = f"""
prefixes AS (
    SELECT model_name, {RISK_RANK_EXPR} AS n, count(*) OVER (PARTITION BY model_name) AS population,
           (sum(churn) OVER (PARTITION BY model_name ORDER BY score DESC, member_id))::BIGINT
               AS churners
    FROM scores WHERE split = 'train'
),
candidates AS (FROM prefixes WHERE n % 50 = 0 AND n < population),
sized AS (
    SELECT model_name, max(300 * churners - 10 * n) AS profit,
           coalesce(first(n ORDER BY 300 * churners - 10 * n DESC, n), 200) AS outreach_size
    FROM (SELECT DISTINCT model_name FROM scores)
    LEFT JOIN (FROM candidates WHERE n < 1500) USING (model_name)
    GROUP BY model_name
)"""

# Defines `contacts`: the selected model's outreach list, with the columns of `ranking` and `sized`.
_CONTACTS_CTES = f"""{RANKING_CTES}, {_SIZING_CTES},
contacts AS (
    SELECT *, {RISK_RANK_EXPR} AS rank
    FROM scores JOIN ranking USING (model_name) JOIN sized USING (model_name)
    WHERE model_rank = 1
    QUALIFY rank <= outreach_size
)"""

RISK_RANK_SQL = f"""
WITH {VALID_SCORES_CTE} SELECT model_name, member_id, score, {RISK_RANK_EXPR} AS rank FROM usable
"""

RISK_DECILES_SQL = f"""
WITH {SCORES_CTES},
deciles AS (
    SELECT model_name, decile, count(*) AS member_count, sum(churn)::BIGINT AS churners,
           avg(score) AS mean_score, avg(churn) AS churn_rate
    FROM (SELECT *, {_DECILE_EXPR} AS decile FROM scores) GROUP BY ALL
)
SELECT *, sum(churners) OVER down_to / sum(member_count) OVER down_to AS cumulative_precision,
       sum(churners) OVER down_to / nullif(sum(churners) OVER whole, 0) AS captured_share
FROM deciles
WINDOW whole AS (PARTITION BY model_name), down_to AS (PARTITION BY model_name ORDER BY decile)
"""

OUTREACH_EFFECT_BY_RISK_SQL = f"""
WITH {SCORES_CTES}
SELECT model_name, decile,
       count(*) FILTER (outreach = 1) AS contacted,
       count(*) FILTER (outreach = 0) AS uncontacted,
       avg(churn) FILTER (outreach = 1) AS contacted_churn_rate,
       avg(churn) FILTER (outreach = 0) AS uncontacted_churn_rate,
       1 - contacted_churn_rate / nullif(uncontacted_churn_rate, 0) AS observed_retention
FROM (SELECT *, {_DECILE_EXPR} AS decile FROM scores WHERE outreach IN (0, 1))
GROUP BY model_name, decile
"""

OUTREACH_LIST_OVERLAP_SQL = f"""
WITH {VALID_SCORES_CTE},
listed AS (
    SELECT * FROM (
        SELECT model_name, member_id, {RISK_RANK_EXPR} AS rank, unnest([1, 5, 10, 20]) AS top_percent,
               count(*) OVER (PARTITION BY model_name) AS population
        FROM usable
    )
    WHERE rank <= ceil(population * top_percent / 100)
),
lists AS (SELECT model_name, top_percent, list(member_id) AS ids FROM listed GROUP BY ALL)
SELECT a.model_name AS model_a, b.model_name AS model_b, top_percent,
       len(a.ids) AS size_a, len(b.ids) AS size_b,
       len(list_intersect(a.ids, b.ids)) AS shared_members,
       shared_members / len(list_distinct(a.ids || b.ids)) AS jaccard
FROM lists AS a JOIN lists AS b USING (top_percent)
WHERE a.model_name < b.model_name
"""

PRIORITY_CONDITION_OUTREACH_SQL = f"""
WITH {SCORES_CTES}, {PRIORITY_CLAIMS_CTE}
SELECT model_name, condition_name,
       row_number() OVER (PARTITION BY model_name, condition_name ORDER BY score DESC, member_id)
           AS rank,
       member_id, score
FROM scores JOIN (SELECT DISTINCT member_id, condition_name FROM priority_claims) USING (member_id)
QUALIFY rank <= 200
"""

PRECISION_AT_N_SQL = f"""
WITH {SCORES_CTES},
lists AS (
    SELECT model_name, split, count(*) OVER from_top AS size,
           (sum(churn) OVER from_top)::BIGINT AS churners,
           count(*) OVER (PARTITION BY model_name, split) AS members
    FROM scores
    WINDOW from_top AS (PARTITION BY model_name, split ORDER BY score DESC, member_id)
)
SELECT train.model_name, train.size / train.members AS share, train.size AS train_size,
       train.churners AS train_churners, train.churners / train.size AS train_precision,
       test.size AS test_size, test.churners AS test_churners,
       test.churners / test.size AS test_precision
FROM lists AS train
LEFT JOIN lists AS test
    ON test.model_name = train.model_name AND test.split = 'test'
    AND test.size = ceil(train.size * test.members / train.members)
WHERE train.split = 'train' AND train.size % 50 = 0
"""

PROFIT_CURVE_SQL = f"""
WITH {SCORES_CTES}, {_SIZING_CTES}
SELECT model_name, n AS outreach_size, churners, 10 * n AS cost, 300 * churners AS revenue,
       revenue - cost AS profit
FROM candidates WHERE n < 1500
"""

OPTIMAL_OUTREACH_SIZE_SQL = f"""
WITH {SCORES_CTES}, {_SIZING_CTES}
SELECT sized.model_name, outreach_size, profit, churners / n AS train_precision
FROM sized
LEFT JOIN prefixes
    ON prefixes.model_name = sized.model_name AND n = least(outreach_size, population)
"""

OUTREACH_PLAN_SIZES_SQL = f"""
WITH {SCORES_CTES}, {_SIZING_CTES},
model_plans AS (
    SELECT *, unnest((SELECT list(DISTINCT model_name) FROM scores)) AS model_name
    FROM outreach_plans
    WHERE cost_per_outreach IS NOT NULL AND revenue_per_retained IS NOT NULL
        AND retention_percent IS NOT NULL
),
priced AS (
    SELECT *, churners::HUGEINT * revenue_per_retained * retention_percent
                  - n::HUGEINT * cost_per_outreach * 100 AS hundredths
    FROM model_plans LEFT JOIN candidates USING (model_name)
)
SELECT model_name, plan_id, coalesce(n, 200) AS outreach_size, churners, hundredths / 100 AS profit
FROM priced
QUALIFY row_number() OVER (PARTITION BY model_name, plan_id ORDER BY hundredths DESC, n) = 1
"""

OUTREACH_LIST_SQL = f"""
WITH {_CONTACTS_CTES}
SELECT member_id, score AS churn_probability,
       (score >= optimal_threshold)::INT AS churn_prediction_optimal,
       churn AS actual_churn, outreach AS received_outreach, rank
FROM contacts
"""

RECOMMENDATIONS_SQL = f"""
WITH {RANKING_CTES}
SELECT model_name, member_id, score AS prioritization_score,
       (score >= optimal_threshold)::INT AS churn_prediction, {RISK_RANK_EXPR} AS rank
FROM scores JOIN ranking USING (model_name)
QUALIFY rank <= 200
"""

ANALYSIS_SUMMARY_SQL = f"""
WITH {_CONTACTS_CTES}
SELECT model_name, auc_test, 0.501202::DOUBLE AS baseline_auc, auc_test - 0.501202 AS improvement,
       optimal_threshold, 'f1' AS objective, outreach_size, avg(churn) AS list_churn_rate
FROM contacts GROUP BY model_name, auc_test, optimal_threshold, outreach_size
"""

DAILY_CALL_QUEUE_SQL = f"""
WITH RECURSIVE {RANKING_CTES},
daily_members AS (
    SELECT DATE '2025-07-16' + day::INT AS call_date, member_id, churn, outreach
    FROM range(15) AS days (day), (FROM unique_members UNION ALL BY NAME FROM member_updates)
    WHERE updated_at IS NULL OR updated_at < call_date
    QUALIFY row_number() OVER (
        PARTITION BY day, member_id ORDER BY updated_at DESC NULLS LAST, update_id DESC NULLS LAST
    ) = 1
),
eligible AS MATERIALIZED (
    SELECT call_date, member_id, score
    FROM daily_members JOIN usable USING (member_id) JOIN ranking USING (model_name)
    WHERE model_rank = 1 AND churn IS DISTINCT FROM 1 AND outreach IS DISTINCT FROM 1
),
queue (call_date, called) AS (
    SELECT DATE '2025-07-16', []::BIGINT[]
    UNION ALL
    SELECT call_date + 1, list_concat(called, (
        SELECT list(member_id ORDER BY score DESC, member_id)[:200]
        FROM eligible
        WHERE eligible.call_date = queue.call_date AND NOT list_contains(called, member_id)
    ))
    FROM queue
    WHERE call_date < DATE '2025-07-30'
)
SELECT call_date, row_number() OVER (PARTITION BY call_date ORDER BY score DESC, member_id) AS rank,
       member_id, score
FROM eligible JOIN queue USING (call_date)
WHERE NOT list_contains(called, member_id)
QUALIFY rank <= 200
"""
