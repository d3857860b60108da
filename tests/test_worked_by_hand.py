"""Test the report queries on five synthetic members against hand-calculated expected values."""

from datetime import date, datetime

import pytest

from holdfast.queries import activity, evaluation, features, members, outreach
from tests.building import write_tables
from tests.comparing import assert_rows_equal

# Members 1 to 4 are the training set and member 5 is the test set. Model "a" ranks them in ID order.
# Its optimal threshold is 0.21, which flags members 1, 2 and 3; the default rule flags 1 and 2.
TABLES = {
    "members": [
        (1, 1, "2025-01-10", 1),
        (2, 0, "2025-01-20", 0),
        (3, 1, "2025-02-01", 0),
        (4, 0, "2025-02-11", 1),
        (5, 0, "2025-03-01", None),
    ],
    "web_visits": [
        (1, "/a", "Diet", None, "2025-07-01 10:00:00", "2025-07-02"),
        (1, "/a", "Diet", None, "2025-07-01 10:00:00", "2025-07-04"),
        (2, None, None, None, "2025-07-03 00:00:00", "2025-07-05"),
        (9, "/b", None, None, None, "2025-07-06"),
        (None, "/b", None, None, None, "2025-07-06"),
    ],
    "app_usage": [
        (2, "session", "2025-07-15 12:00:00", "2025-07-16"),
        (2, "session", "2025-07-08 12:00:00", "2025-07-09"),
        (3, "", "2025-05-01 00:00:00", "2025-05-02"),
        (5, "session", None, "2025-07-01"),
    ],
    "claims": [
        (1, "I10", "2025-06-01", "2025-06-11"),
        (1, "E11.9", "2025-06-03", "2025-06-03"),
        (2, "I10", None, "2025-06-11"),
        (9, "I10 ", None, "2025-07-10"),
    ],
    "condition_codes": [
        ("chronic", "I10"),
        ("chronic", "I10"),
        ("chronic", "E11.9"),
        ("x", "I1"),
    ],
    "model_scores": [
        *(
            (n, "a", score)
            for n, score in enumerate([0.9, 0.6, 0.4, 0.2, 0.1], start=1)
        ),
        *((n, "b", 0.5) for n in [1, *range(100, 109)]),
    ],
}
MODEL_A_FILTER = "model_name = 'a'"

CASES = [
    (
        evaluation.classification_report,
        f"{MODEL_A_FILTER} AND threshold_rule = 'default'",
        [
            ("a", "default", "No Churn", 2 / 3, 2 / 3, 2 / 3, 3),
            ("a", "default", "Churn", 0.5, 0.5, 0.5, 2),
            ("a", "default", "accuracy", None, None, 0.6, 5),
            ("a", "default", "macro avg", 7 / 12, 7 / 12, 7 / 12, 5),
            ("a", "default", "weighted avg", 0.6, 0.6, 0.6, 5),
        ],
    ),
    (
        evaluation.threshold_comparison,
        MODEL_A_FILTER,
        [
            ("a", "precision", 0.5, 2 / 3, 1 / 6),
            ("a", "recall", 0.5, 1.0, 0.5),
            ("a", "f1", 0.5, 0.8, 0.3),
            ("a", "balanced_accuracy", 7 / 12, 5 / 6, 0.25),
        ],
    ),
    (
        evaluation.auc_by_cohort,
        MODEL_A_FILTER,
        [
            ("a", 2025, 1, 2, 0.75, 0.5, 1.0),
            ("a", 2025, 2, 2, 0.3, 0.5, 1.0),
            ("a", 2025, 3, 1, 0.1, 0.0, None),
        ],
    ),
    (
        evaluation.metrics_by_condition,
        MODEL_A_FILTER,
        [
            ("a", "diabetes", 1, None, 1.0, 1.0),
            ("a", "hypertension", 2, 1.0, 0.5, 1.0),
            ("a", "none", 3, 1.0, 1.0, 1.0),
        ],
    ),
    (
        features.feature_drift,
        "feature_name IN ('total_sessions', 'tenure_days')",
        [("total_sessions", 0.75, 1.0, 0.5), ("tenure_days", 171.0, 137.0, 1.0)],
    ),
    (
        features.feature_churn_profile,
        "feature_name IN ('total_sessions', 'nutrition_visits')",
        [
            ("total_sessions", 0.5, 1.0, 2, 1 / 3),
            ("nutrition_visits", 1.0, 0.0, 4, 0.75),
        ],
    ),
    (
        activity.log_quality_report,
        "true",
        [
            ("web_visits", 5, 1, 1, 1, 2, 1, 2.0, 3),
            ("app_usage", 4, 0, 0, 0, 1, 0, 1.0, 1),
            ("claims", 4, 0, 1, 0, 2, 0, 5.0, 10),
        ],
    ),
    (activity.unknown_member_activity, "true", [(9, 1, 0, 1, date(2025, 7, 10))]),
    (
        activity.member_activity_spans,
        "member_id = 2",
        [
            ("web_visits", 2, 0, datetime(2025, 7, 3), datetime(2025, 7, 3)),
            ("app_usage", 2, 2, datetime(2025, 7, 8, 12), datetime(2025, 7, 15, 12)),
            ("claims", 2, 1, None, None),
        ],
    ),
    (
        activity.custom_condition_members,
        "true",
        [(1, "chronic", 2, 2), (2, "chronic", 1, 1)],
    ),
    (
        activity.recent_sessions_by_window,
        "recent_sessions > 0",
        [(2, 7, 1), (2, 14, 2), (2, 30, 2), (2, 60, 2), (2, 90, 2), (3, 90, 1)],
    ),
    (
        members.cohort_churn,
        "true",
        [
            (2025, 1, 2, 1, 0.5, 1.0, 1.0),
            (2025, 2, 2, 1, 0.5, 0.0, 0.5),
            (2025, 3, 1, 0, 0.0, 0.0, 1.0),
        ],
    ),
    (
        outreach.risk_deciles,
        MODEL_A_FILTER,
        [
            ("a", 2, 1, 1, 0.9, 1.0, 1.0, 0.5),
            ("a", 4, 1, 0, 0.6, 0.0, 0.5, 0.5),
            ("a", 6, 1, 1, 0.4, 1.0, 2 / 3, 1.0),
            ("a", 8, 1, 0, 0.2, 0.0, 0.5, 1.0),
            ("a", 10, 1, 0, 0.1, 0.0, 0.4, 1.0),
        ],
    ),
    (
        outreach.outreach_list_overlap,
        "top_percent >= 10",
        [("a", "b", 10, 1, 1, 1, 1.0), ("a", "b", 20, 1, 2, 1, 0.5)],
    ),
]


@pytest.mark.parametrize(
    ("query", "shown", "expected"), CASES, ids=[c[0].__name__ for c in CASES]
)
def test_report_matches_hand_calculated_values(spark, tmp_path, query, shown, expected):
    assert_rows_equal(
        query(spark, write_tables(tmp_path, TABLES)).filter(shown), expected
    )


def test_outreach_effect_when_churn_halves_in_top_risk_decile(spark, tmp_path):
    tables = {
        "members": [(n, int(n < 3), None, n % 2) for n in range(40)],
        "model_scores": [(n, "a", 1 - n / 40) for n in range(40)],
    }
    effects_df = outreach.outreach_effect_by_risk(spark, write_tables(tmp_path, tables))
    expected = [("a", 1, 2, 2, 0.5, 1.0, 0.5), ("a", 2, 2, 2, 0.0, 0.0, None)]
    assert_rows_equal(effects_df.filter("decile <= 2"), expected)
