"""DuckDB SQL reference implementations of the queries in `holdfast.queries.evaluation`."""

from holdfast.queries.inputs_sql import PRIORITY_CLAIMS_CTE, SCORES_CTES, auc_sql

_CONFUSION_COUNTS = """
    count(*) FILTER (flagged AND churn = 1) AS tp,
    count(*) FILTER (flagged AND churn = 0) AS fp,
    count(*) FILTER (NOT flagged AND churn = 1) AS fn,
    count(*) FILTER (NOT flagged AND churn = 0) AS tn"""

_METRICS = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    coalesce(
        (tp * (fp + tn) + tn * (tp + fn)) / nullif(2 * (tp + fn) * (fp + tn), 0),
        (tp + tn) / nullif(tp + fp + fn + tn, 0)
    ) AS balanced_accuracy"""


def _build_tuning_ctes(predicate: str) -> str:
    """Build the `sweep` and `tuned` CTEs, counting only the scores that satisfy `predicate`."""
    return f"""
    sweep AS (
        SELECT *, threshold_percent / 100 AS threshold, {_METRICS}
        FROM (
            SELECT model_name, threshold_percent, {_CONFUSION_COUNTS}
            FROM (
                SELECT model_name, if({predicate}, churn, NULL) AS churn,
                       step::INT AS threshold_percent, score >= step / 100 AS flagged
                FROM (SELECT *, unnest(range(10, 90)) AS step FROM scores)
            )
            GROUP BY ALL
        )
    ),
    tuned AS (
        SELECT model_name, first(threshold ORDER BY f1 DESC, threshold) AS optimal_threshold
        FROM sweep GROUP BY ALL
    )"""


_TUNED_CTES = f"{SCORES_CTES}, {_build_tuning_ctes('true')}"

# Defines `ruled` (one row per score and threshold rule) and `by_rule` (confusion counts and
# metrics per model and rule).
_THRESHOLD_RULE_CTES = f"""{_TUNED_CTES},
ruled AS (
    SELECT model_name, churn, unnest(['default', 'optimal']) AS threshold_rule,
           unnest([score > 0.5, score >= optimal_threshold]) AS flagged
    FROM scores JOIN tuned USING (model_name)
),
by_rule AS (
    SELECT *, {_METRICS} FROM (SELECT model_name, threshold_rule, {_CONFUSION_COUNTS} FROM ruled GROUP BY ALL)
)"""

# Defines `points`: cumulative class counts at or above each distinct score, per model.
_CURVE_POINTS_CTE = """
points AS (
    SELECT model_name, score AS threshold, sum(churn) AS rise, sum(1 - churn) AS run,
           (sum(rise) OVER from_top)::BIGINT AS tp, (sum(run) OVER from_top)::BIGINT AS fp,
           sum(rise) OVER whole AS churners, sum(run) OVER whole AS stayers
    FROM scores GROUP BY model_name, score
    WINDOW whole AS (PARTITION BY model_name),
           from_top AS (PARTITION BY model_name ORDER BY score DESC)
)"""

# Defines `ranking`: the models ranked by AUC on the test set.
RANKING_CTES = f"""{SCORES_CTES}, {_build_tuning_ctes("split = 'test'")},
ranking AS (
    SELECT model_name, test_members, auc AS auc_test, optimal_threshold,
           (row_number() OVER (ORDER BY auc DESC NULLS LAST, model_name))::INT AS model_rank
    FROM (SELECT model_name, count(*) FILTER (split = 'test') AS test_members
          FROM scores GROUP BY ALL)
    JOIN tuned USING (model_name)
    LEFT JOIN ({auc_sql("scores WHERE split = 'test'", "model_name")}) USING (model_name)
)"""

THRESHOLD_SWEEP_SQL = f"WITH {_TUNED_CTES} SELECT * EXCLUDE (threshold) FROM sweep"

OPTIMAL_THRESHOLD_SQL = f"""
WITH {_TUNED_CTES}
SELECT model_name, objective, threshold, "precision", recall, f1, balanced_accuracy
FROM (
    SELECT *, unnest(['precision', 'recall', 'f1', 'balanced_accuracy']) AS objective,
           unnest(["precision", recall, f1, balanced_accuracy]) AS reached
    FROM sweep
)
QUALIFY row_number() OVER (PARTITION BY model_name, objective ORDER BY reached DESC, threshold) = 1
"""

THRESHOLD_PREDICTIONS_SQL = f"""
WITH {_TUNED_CTES}
SELECT model_name, member_id, score, optimal_threshold, (score > 0.5)::INT AS prediction_default,
       (score >= optimal_threshold)::INT AS prediction_optimal
FROM scores JOIN tuned USING (model_name)
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_THRESHOLD_RULE_CTES}
SELECT model_name, threshold_rule, unnest([0, 0, 1, 1]) AS actual,
       unnest([0, 1, 0, 1]) AS predicted, unnest([tn, fp, fn, tp]) AS member_count
FROM by_rule
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {_THRESHOLD_RULE_CTES},
classes AS (
    SELECT *, tp + fn AS members, {_METRICS}
    FROM (
        SELECT model_name, threshold_rule, 'Churn' AS class, tp, fp, fn, tn FROM by_rule
        UNION ALL
        SELECT model_name, threshold_rule, 'No Churn', tn, fn, fp, tp FROM by_rule
    )
)
SELECT model_name, threshold_rule, class AS report_row, "precision", recall, f1, members AS support
FROM classes
UNION ALL
SELECT model_name, threshold_rule, 'accuracy', NULL, NULL, sum(tp) / sum(members),
       sum(members)::BIGINT
FROM classes GROUP BY model_name, threshold_rule
UNION ALL
SELECT model_name, threshold_rule, 'macro avg', avg("precision"), avg(recall), avg(f1),
       sum(members)::BIGINT
FROM classes GROUP BY model_name, threshold_rule
UNION ALL
SELECT model_name, threshold_rule, 'weighted avg', sum("precision" * members) / sum(members),
       sum(recall * members) / sum(members), sum(f1 * members) / sum(members), sum(members)::BIGINT
FROM classes GROUP BY model_name, threshold_rule
"""

THRESHOLD_COMPARISON_SQL = f"""
WITH {_THRESHOLD_RULE_CTES}
SELECT model_name, metric,
       max(reached) FILTER (threshold_rule = 'default') AS default_value,
       max(reached) FILTER (threshold_rule = 'optimal') AS optimal_value,
       optimal_value - default_value AS improvement
FROM (UNPIVOT by_rule ON "precision", recall, f1, balanced_accuracy INTO NAME metric VALUE reached)
GROUP BY model_name, metric
"""

AUC_VS_BASELINE_SQL = f"""
WITH {SCORES_CTES}
SELECT model_name, count(*) AS member_count, count(*) FILTER (churn = 1) AS churners, auc,
       auc - 0.501202 AS improvement
FROM scores JOIN ({auc_sql("scores", "model_name")}) USING (model_name)
GROUP BY model_name, auc
"""

ROC_CURVE_SQL = f"""
WITH {SCORES_CTES}, {_CURVE_POINTS_CTE},
corners AS (
    SELECT model_name, fp, tp, threshold, churners, stayers FROM points
    WINDOW from_top AS (PARTITION BY model_name ORDER BY threshold DESC)
    QUALIFY row_number() OVER from_top = 1
        OR rise IS DISTINCT FROM lead(rise) OVER from_top
        OR run IS DISTINCT FROM lead(run) OVER from_top
)
SELECT model_name, fp, tp, threshold,
       fp / nullif(stayers, 0) AS fpr, tp / nullif(churners, 0) AS tpr
FROM (FROM corners UNION ALL SELECT DISTINCT model_name, 0, 0, NULL, churners, stayers FROM points)
"""

PR_CURVE_SQL = f"""
WITH {_THRESHOLD_RULE_CTES}, {_CURVE_POINTS_CTE}
SELECT model_name, flagged, threshold, "precision", recall, flagged = when_tuned AS operating_point
FROM (
    SELECT model_name, tp + fp AS flagged, threshold, tp / (tp + fp) AS "precision",
           coalesce(tp / nullif(churners, 0), 0) AS recall
    FROM points
    UNION ALL
    SELECT model_name, 0, NULL, 1, 0 FROM tuned
)
JOIN (SELECT model_name, tp + fp AS when_tuned FROM by_rule WHERE threshold_rule = 'optimal')
    USING (model_name)
"""

BEST_MODEL_SQL = (
    f"WITH {RANKING_CTES} SELECT *, model_rank = 1 AS selected FROM ranking"
)

AUC_BY_COHORT_SQL = f"""
WITH {SCORES_CTES}
SELECT model_name, signup_year, signup_month, count(*) AS member_count, avg(score) AS mean_score,
       avg(churn) AS churn_rate, auc
FROM scores
JOIN ({auc_sql("scores", "model_name, signup_year, signup_month")})
    USING (model_name, signup_year, signup_month)
GROUP BY ALL
"""

METRICS_BY_CONDITION_SQL = f"""
WITH {_TUNED_CTES}, {PRIORITY_CLAIMS_CTE},
grouped AS (
    SELECT model_name, coalesce(condition_name, 'none') AS condition_name, score, churn,
           score >= optimal_threshold AS flagged
    FROM scores
    JOIN tuned USING (model_name)
    LEFT JOIN (SELECT DISTINCT member_id, condition_name FROM priority_claims) USING (member_id)
),
measured AS (
    SELECT *, {_METRICS}
    FROM (SELECT model_name, condition_name, {_CONFUSION_COUNTS} FROM grouped GROUP BY ALL)
)
SELECT model_name, condition_name, tp + fp + fn + tn AS member_count, auc, "precision", recall
FROM measured
JOIN ({auc_sql("grouped", "model_name, condition_name")}) USING (model_name, condition_name)
"""
