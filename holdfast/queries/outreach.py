"""Outreach queries based on precomputed model scores: risk rankings, list sizes and call lists."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.operators import risk, sizing
from holdfast.operators.campaign import plan_campaign
from holdfast.operators.conditions import member_conditions
from holdfast.operators.selection import rank_models
from holdfast.plans.call_queue import CONTACT_HISTORY, extend_call_queue
from holdfast.plans.reporting import (
    RECOMMENDATIONS,
    SUMMARY,
    evaluate_scores,
    export_call_lists,
)
from holdfast.queries.inputs import QueryInputs, query
from holdfast.session import materialize
from holdfast.settings import OutreachSettings
from holdfast.sources.call_lists import read_call_list_per_model

CUTOFF_PERCENTS = (1, 5, 10, 20, 50)
OVERLAP_PERCENTS = (1, 5, 10, 20)
QUEUE_DAYS = 15


@query
def risk_rank(data: QueryInputs) -> DataFrame:
    """Rank all scored member IDs by risk for each model."""
    return risk.with_risk_rank(data.all_scores()).drop("group_size")


@query
def approx_risk_cutoffs(data: QueryInputs) -> DataFrame:
    """Compute approximate score cutoffs for each model's top 1 to 50 percent by risk."""
    return risk.approx_cutoffs(data.all_scores(), CUTOFF_PERCENTS)


@query
def risk_deciles(data: QueryInputs) -> DataFrame:
    """Compute churn rate, cumulative precision and cumulative recall by risk decile."""
    return risk.decile_gains(data.labelled_scores())


@query
def outreach_effect_by_risk(data: QueryInputs) -> DataFrame:
    """Compare churn rates of contacted and uncontacted members within each risk decile."""
    return risk.outreach_effect(data.labelled_scores("outreach"))


@query
def outreach_list_overlap(data: QueryInputs) -> DataFrame:
    """Measure the outreach list overlap for each pair of models."""
    return risk.list_overlap(data.all_scores(), OVERLAP_PERCENTS)


@query
def priority_condition_outreach(data: QueryInputs) -> DataFrame:
    """Return the highest-risk members (200 by default) per model and priority condition."""
    claims_df = data.table("claims")
    conditions_df = member_conditions(claims_df, data.settings.features.conditions)
    condition_scores_df = data.labelled_scores().join(conditions_df, "member_id")
    group_cols = ["model_name", "condition_name"]
    top_n_df = risk.top_n_by_risk(
        condition_scores_df, data.call_list_size(), group_cols
    )
    return top_n_df.select(*group_cols, "rank", "member_id", "score")


@query
def precision_at_n(data: QueryInputs) -> DataFrame:
    """Compute precision for the top 50, 100, ... training members and the same test set share."""
    scores_df = materialize(data.split_scores())
    return sizing.precision_by_share(scores_df, data.settings.outreach.size_step)


@query
def profit_curve(data: QueryInputs) -> DataFrame:
    """Compute the expected profit of contacting each model's top 50, 100, ... training members."""
    candidates_df = sizing.candidate_lists(data.split_scores(), data.settings.outreach)
    curve_df = sizing.profit_curve(candidates_df, data.settings.outreach)
    return _cast_amounts_if_integral(
        curve_df, data.settings.outreach, "cost", "revenue", "profit"
    )


@query
def optimal_outreach_size(data: QueryInputs) -> DataFrame:
    """Find the outreach list size that maximises profit for each model."""
    candidates_df = sizing.candidate_lists(data.split_scores(), data.settings.outreach)
    best_sizes_df = sizing.best_sizes(candidates_df, data.settings.outreach).drop(
        "churners"
    )
    return _cast_amounts_if_integral(best_sizes_df, data.settings.outreach, "profit")


@query
def outreach_plan_sizes(data: QueryInputs) -> DataFrame:
    """Find the most profitable list size per model and user-defined plan, with no size limit."""
    uncapped_settings = replace(data.settings.outreach, size_limit=None)
    candidates_df = sizing.candidate_lists(data.split_scores(), uncapped_settings)
    plans_df = data.table("outreach_plans")
    best_sizes_df = sizing.best_sizes_per_plan(
        candidates_df, plans_df, uncapped_settings.fallback_size
    )
    return best_sizes_df.drop("train_precision").withColumn(
        "profit", col("profit").cast("double")
    )


@query
def outreach_list(data: QueryInputs) -> DataFrame:
    """Select the model, threshold and list size, and return the members to contact."""
    scores_df = materialize(data.split_scores())
    model_ranking_df = rank_models(scores_df, data.settings.evaluation)
    return plan_campaign(
        scores_df, model_ranking_df, data.settings.outreach
    ).outreach_list()


@query
def daily_call_queue(data: QueryInputs) -> DataFrame:
    """Build 15 daily call lists from the best model, excluding churned or contacted members."""
    model_ranking_df = rank_models(
        materialize(data.split_scores()), data.settings.evaluation
    )
    selected_models = [
        row.model_name for row in model_ranking_df.filter("selected").collect()
    ]
    scores_df = data.all_scores().filter(col("model_name").isin(selected_models))
    member_dfs = data.table("members"), data.table("member_updates")
    start_date = data.settings.features.as_of
    output_dir = data.work_folder("calls")
    end_date = start_date + timedelta(QUEUE_DAYS - 1)
    store = extend_call_queue(
        scores_df, *member_dfs, start_date, end_date, data.call_list_size(), output_dir
    )
    return store.read(CONTACT_HISTORY)


@query
def recommendations_csv(data: QueryInputs) -> DataFrame:
    """Export one CSV call list per model (200 members by default) and read the files back."""
    scores_df = data.split_scores()
    output_dir = data.work_folder("call-lists")
    store = export_call_lists(
        scores_df, data.call_list_size(), output_dir, data.settings.evaluation
    )
    (path,) = store.paths(RECOMMENDATIONS)
    return read_call_list_per_model(data.spark, path, data.settings.files.id_type)


@query
def analysis_summary(data: QueryInputs) -> DataFrame:
    """Write the evaluation report for the best-performing model and return its summary row."""
    scores_df = data.split_scores()
    output_dir = data.work_folder("report")
    return evaluate_scores(scores_df, output_dir, data.settings).read(SUMMARY)


def _cast_amounts_if_integral(
    df: DataFrame, settings: OutreachSettings, *amount_cols: str
) -> DataFrame:
    """Cast monetary columns to bigint unless the settings can produce fractional amounts."""
    revenue_per_churner = (
        settings.revenue_per_retained * settings.retention_percent / 100
    )
    if settings.cost_per_outreach % 1 or revenue_per_churner % 1:
        return df
    return df.withColumns({name: col(name).cast("bigint") for name in amount_cols})
