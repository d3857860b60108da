"""Risk ranking of the full scored population: ranks, deciles, cutoffs and list overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    percentile_approx,
    sort_array,
    struct,
    try_divide,
    when,
)

from holdfast.functions.metrics import ceil_div
from holdfast.functions.shaping import explode_rows
from holdfast.operators.ordering import rank_within, cumulative_window, top_n_per_group
from holdfast.operators.scores import MODEL_KEY, risk_sort_order

# The relative rank error of an approximate cutoff is at most 1 / accuracy.
_CUTOFF_ACCURACY = 10_000


def with_risk_rank(scores: DataFrame) -> DataFrame:
    """Add each member's `rank` under each model, and the model's `group_size`."""
    return rank_within(scores, MODEL_KEY, risk_sort_order())


def top_n_by_risk(
    scores: DataFrame, n: int, group_cols: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Return the `n` highest-risk members of each group, with their `rank`."""
    return top_n_per_group(scores, group_cols, risk_sort_order(), n)


def approx_cutoffs(scores: DataFrame, top_percents: Sequence[int]) -> DataFrame:
    """Estimate each model's top-percent cutoffs with approximate percentiles to avoid a sort."""
    probabilities = [1 - percent / 100 for percent in top_percents]
    sketches = scores.groupBy("model_name").agg(
        count("*").alias("members"),
        percentile_approx("score", probabilities, _CUTOFF_ACCURACY).alias("cutoffs"),
    )
    per_percent = explode_rows(
        {
            "top_percent": percent,
            "member_count": col("members"),
            "cutoff": col("cutoffs")[i],
        }
        for i, percent in enumerate(top_percents)
    )
    return sketches.select("model_name", per_percent)


def decile_gains(scores: DataFrame) -> DataFrame:
    """Build a gains table: churn per risk decile, with cumulative precision and recall."""
    deciles = _with_decile(scores).groupBy("model_name", "decile")
    decile_stats = deciles.agg(
        count("*").alias("member_count"),
        F.sum("churn").alias("churners"),
        avg("score").alias("mean_score"),
        avg("churn").alias("churn_rate"),
    )
    decile_window = cumulative_window(MODEL_KEY, ["decile"])
    cumulative_churners = F.sum("churners").over(decile_window)
    total_churners = F.sum("churners").over(Window.partitionBy(*MODEL_KEY))
    return decile_stats.withColumns(
        {
            "cumulative_precision": cumulative_churners
            / F.sum("member_count").over(decile_window),
            "captured_share": try_divide(cumulative_churners, total_churners),
        }
    )


def outreach_effect(scores: DataFrame) -> DataFrame:
    """Compare the churn rates of contacted and uncontacted members within each risk decile.

    `observed_retention` is the relative churn reduction associated with contact. Contact was not
    randomized, so treat it as a sanity check on the assumed rate, not as a causal estimate.
    """
    is_contacted = col("outreach") == 1
    churn = col("churn")
    rates = (
        _with_decile(scores.filter(col("outreach").isin(0, 1)))
        .groupBy("model_name", "decile")
        .agg(
            count_if(is_contacted).alias("contacted"),
            count_if(~is_contacted).alias("uncontacted"),
            avg(when(is_contacted, churn)).alias("contacted_churn_rate"),
            avg(when(~is_contacted, churn)).alias("uncontacted_churn_rate"),
        )
    )
    relative_risk = try_divide("contacted_churn_rate", "uncontacted_churn_rate")
    return rates.withColumn("observed_retention", 1 - relative_risk)


def list_overlap(scores: DataFrame, top_percents: Sequence[int]) -> DataFrame:
    """Count the members shared by each pair of models' top-risk lists, for each list size.

    Members are pre-aggregated by list membership before models are paired, which avoids
    generating a row per member and model pair.
    """
    percents = sorted(set(top_percents))
    ranked = with_risk_rank(scores)
    exploded_percent = explode(lit(percents)).alias("top_percent")

    min_top_percent = coalesce(
        *(when(col("rank") <= _list_size(p), p) for p in percents)
    )
    top_members = ranked.withColumn("listed_from", min_top_percent).dropna(
        subset="listed_from"
    )
    overlap_counts = (
        top_members.groupBy("member_id")
        .agg(
            sort_array(collect_list(struct("model_name", "listed_from"))).alias("lists")
        )
        .groupBy("lists")
        .agg(count("*").alias("members"))
        .withColumn("a", explode("lists"))
        .withColumn("b", explode(F.filter("lists", lambda other: other > col("a"))))
        .select("members", "a", "b", exploded_percent)
        .filter(col("top_percent") >= greatest("a.listed_from", "b.listed_from"))
        .groupBy(
            col("a.model_name").alias("model_a"),
            col("b.model_name").alias("model_b"),
            "top_percent",
        )
        .agg(F.sum("members").alias("shared_members"))
    )

    model_lists = ranked.filter(col("rank") == 1).select(
        "model_name", "group_size", exploded_percent
    )
    left_df, right_df = (
        model_lists.select(
            col("model_name").alias(f"model_{side}"),
            "top_percent",
            _list_size(col("top_percent")).alias(f"size_{side}"),
        )
        for side in "ab"
    )
    union_size = col("size_a") + col("size_b") - col("shared_members")
    return (
        left_df.join(right_df, "top_percent")
        .filter(col("model_a") < col("model_b"))
        .join(overlap_counts, ["model_a", "model_b", "top_percent"], "left")
        .fillna({"shared_members": 0})
        .withColumn("jaccard", col("shared_members") / union_size)
    )


def _list_size(percent: Column | int) -> Column:
    return ceil_div(col("group_size") * percent, 100)


def _with_decile(scores: DataFrame) -> DataFrame:
    decile = ceil_div(col("rank") * 10, col("group_size")).cast("int")
    return with_risk_rank(scores).withColumn("decile", decile)
