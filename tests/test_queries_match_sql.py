"""Compare each query that has a SQL equivalent with that SQL, on sample and edge-case data."""

import pytest

from holdfast.queries import (
    activity,
    activity_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    members,
    members_sql,
    outreach,
    outreach_sql,
)
from tests.building import make_edge_case_tables, write_tables
from tests.comparing import assert_matches_sql

QUERY_SQL_PAIRS = [
    (members.temporal_features, members_sql.TEMPORAL_FEATURES_SQL),
    (members.member_validation, members_sql.MEMBER_VALIDATION_SQL),
    (members.members_upsert, members_sql.MEMBERS_UPSERT_SQL),
    (members.class_distribution, members_sql.CLASS_DISTRIBUTION_SQL),
    (members.temporal_split, members_sql.TEMPORAL_SPLIT_SQL),
    (members.split_summary, members_sql.SPLIT_SUMMARY_SQL),
    (members.class_weights, members_sql.CLASS_WEIGHTS_SQL),
    (members.cohort_churn, members_sql.COHORT_CHURN_SQL),
    (activity.keyword_visits, activity_sql.KEYWORD_VISITS_SQL),
    (activity.custom_topic_visits, activity_sql.CUSTOM_TOPIC_VISITS_SQL),
    (activity.keyword_usage, activity_sql.KEYWORD_USAGE_SQL),
    (activity.recent_app_events, activity_sql.RECENT_APP_EVENTS_SQL),
    (activity.recent_sessions_by_window, activity_sql.RECENT_SESSIONS_BY_WINDOW_SQL),
    (activity.priority_condition_members, activity_sql.PRIORITY_CONDITION_MEMBERS_SQL),
    (activity.custom_condition_members, activity_sql.CUSTOM_CONDITION_MEMBERS_SQL),
    (activity.member_activity_spans, activity_sql.MEMBER_ACTIVITY_SPANS_SQL),
    (activity.unknown_member_activity, activity_sql.UNKNOWN_MEMBER_ACTIVITY_SQL),
    (activity.log_quality_report, activity_sql.LOG_QUALITY_REPORT_SQL),
    (activity.engagement_survival, activity_sql.ENGAGEMENT_SURVIVAL_SQL),
    (features.web_features, features_sql.WEB_FEATURES_SQL),
    (features.app_features, features_sql.APP_FEATURES_SQL),
    (features.clinical_features, features_sql.CLINICAL_FEATURES_SQL),
    (features.feature_table, features_sql.FEATURE_TABLE_SQL),
    (features.feature_snapshots, features_sql.FEATURE_SNAPSHOTS_SQL),
    (features.model_inputs, features_sql.MODEL_INPUTS_SQL),
    (features.standard_scale, features_sql.STANDARD_SCALE_SQL),
    (features.feature_churn_profile, features_sql.FEATURE_CHURN_PROFILE_SQL),
    (features.feature_drift, features_sql.FEATURE_DRIFT_SQL),
    (evaluation.threshold_sweep, evaluation_sql.THRESHOLD_SWEEP_SQL),
    (evaluation.optimal_threshold, evaluation_sql.OPTIMAL_THRESHOLD_SQL),
    (evaluation.threshold_predictions, evaluation_sql.THRESHOLD_PREDICTIONS_SQL),
    (evaluation.confusion_matrix, evaluation_sql.CONFUSION_MATRIX_SQL),
    (evaluation.classification_report, evaluation_sql.CLASSIFICATION_REPORT_SQL),
    (evaluation.threshold_comparison, evaluation_sql.THRESHOLD_COMPARISON_SQL),
    (evaluation.auc_vs_baseline, evaluation_sql.AUC_VS_BASELINE_SQL),
    (evaluation.roc_curve, evaluation_sql.ROC_CURVE_SQL),
    (evaluation.pr_curve, evaluation_sql.PR_CURVE_SQL),
    (evaluation.best_model, evaluation_sql.BEST_MODEL_SQL),
    (evaluation.auc_by_cohort, evaluation_sql.AUC_BY_COHORT_SQL),
    (evaluation.metrics_by_condition, evaluation_sql.METRICS_BY_CONDITION_SQL),
    (outreach.risk_rank, outreach_sql.RISK_RANK_SQL),
    (outreach.risk_deciles, outreach_sql.RISK_DECILES_SQL),
    (outreach.outreach_effect_by_risk, outreach_sql.OUTREACH_EFFECT_BY_RISK_SQL),
    (outreach.outreach_list_overlap, outreach_sql.OUTREACH_LIST_OVERLAP_SQL),
    (
        outreach.priority_condition_outreach,
        outreach_sql.PRIORITY_CONDITION_OUTREACH_SQL,
    ),
    (outreach.precision_at_n, outreach_sql.PRECISION_AT_N_SQL),
    (outreach.profit_curve, outreach_sql.PROFIT_CURVE_SQL),
    (outreach.optimal_outreach_size, outreach_sql.OPTIMAL_OUTREACH_SIZE_SQL),
    (outreach.outreach_plan_sizes, outreach_sql.OUTREACH_PLAN_SIZES_SQL),
    (outreach.outreach_list, outreach_sql.OUTREACH_LIST_SQL),
    (outreach.daily_call_queue, outreach_sql.DAILY_CALL_QUEUE_SQL),
    (outreach.recommendations_csv, outreach_sql.RECOMMENDATIONS_SQL),
    (outreach.analysis_summary, outreach_sql.ANALYSIS_SUMMARY_SQL),
]

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@parametrize_queries
def test_matches_sql_on_sample_data(spark, sample_tables, query, sql):
    assert_matches_sql(query(spark, sample_tables), sql, sample_tables)


@parametrize_queries
def test_matches_sql_on_edge_cases(spark, many_ranges, awkward, query, sql):
    assert_matches_sql(query(spark, awkward), sql, awkward)
