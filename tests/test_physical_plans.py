"""Test physical plan properties that matter at scale but do not show up in results on small data."""

import re

import pytest

from holdfast.queries import activity, evaluation, features, inputs, members, outreach
from holdfast.session import session_options

uncached_features = inputs.query(inputs.QueryInputs.features)


@pytest.fixture
def plan_of(spark, sample_tables):
    """Yield a function that returns a query's physical plan, with auto-broadcast off to mimic large tables."""

    def explain(query):
        return (
            query(spark, sample_tables)._jdf.queryExecution().executedPlan().toString()
        )

    options = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 1000,
        "spark.sql.debug.maxToStringFields": 1000,
    }
    with session_options(spark, options):
        yield explain


@pytest.mark.parametrize(
    "query",
    [
        uncached_features,
        members.temporal_split,
        activity.custom_topic_visits,
        activity.recent_app_events,
        evaluation.auc_vs_baseline,
        evaluation.roc_curve,
        outreach.outreach_list_overlap,
        outreach.outreach_plan_sizes,
    ],
)
def test_no_python_udf_cross_join_or_unpartitioned_window(plan_of, query):
    plan = plan_of(query)
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def test_feature_table_joins_reuse_aggregate_partitioning(plan_of):
    plan = plan_of(uncached_features)
    assert plan.count("web_visits.parquet") == plan.count("claims.parquet") == 1
    exchange_children = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert len(exchange_children) == 5
    assert all(
        "HashAggregate" in node and "partial_" in node for node in exchange_children
    )


@pytest.mark.parametrize(
    "query",
    [features.web_features, activity.keyword_visits, activity.custom_topic_visits],
)
def test_page_text_is_lowercased_once_for_all_keywords(plan_of, query):
    assert len(re.findall(r"lower\((?!keyword)", plan_of(query))) == 2


def test_predicate_pushdown_and_column_pruning(plan_of):
    assert "In(icd_code, [E11.9,I10,Z71.3])" in plan_of(
        activity.priority_condition_members
    )
    assert "description" not in plan_of(members.cohort_churn)


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    plan = plan_of(outreach.priority_condition_outreach)
    assert re.search(r"WindowGroupLimit .* 200, Partial", plan)


def test_running_totals_shuffle_once_by_range(plan_of):
    shuffles = re.findall(r"\bExchange (\w+)", plan_of(evaluation.roc_curve))
    assert shuffles == ["shufflepartitionidpassthrough"]
