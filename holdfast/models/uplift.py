"""Outreach uplift modelling with a T-learner: one model each for contacted and uncontacted members."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from holdfast.models.churn_model import ChurnModel
from holdfast.models.examples import LabelledDataset, TrainingSet
from holdfast.models.fitting import fit
from holdfast.operators.ordering import number_rows
from holdfast.operators.splits import in_train
from holdfast.session import run_in_parallel
from holdfast.settings import Learner, Settings


def rank_by_uplift(
    features_df: DataFrame, learner: Learner, settings: Settings
) -> DataFrame:
    """Score each member's churn risk with and without outreach, and rank by the difference.

    Outreach is `recommended` when `uplift` times the revenue per retained member exceeds its cost.
    The estimate is causal only to the extent that the features explain past treatment assignment.
    """
    dataset = LabelledDataset(features_df, settings.training.test_fraction)

    def fit_group(outreach: int) -> ChurnModel:
        train_df = dataset.rows.filter(in_train() & (col("outreach") == outreach))
        return fit(
            learner, TrainingSet.of(train_df, dataset.inputs), settings.training.seed
        )

    treatment_groups = {"churn_if_contacted": 1, "churn_if_uncontacted": 0}
    models = run_in_parallel(
        features_df.sparkSession,
        (partial(fit_group, g) for g in treatment_groups.values()),
    )
    scored_df = features_df.join(
        dataset.rows.select("member_id", "split"), "member_id", "left"
    )
    for column_name, model in zip(treatment_groups, models):
        scored_df = model.score(scored_df).withColumnRenamed("score", column_name)

    uplift = col("churn_if_uncontacted") - col("churn_if_contacted")
    expected_profit = (
        uplift * settings.outreach.revenue_per_retained
        - settings.outreach.cost_per_outreach
    )
    uplift_df = scored_df.select("member_id", "split", *treatment_groups).withColumns(
        {
            "uplift": uplift,
            "expected_profit": expected_profit,
            "recommended": expected_profit > 0,
        }
    )
    return number_rows(uplift_df, [desc("uplift"), "member_id"], "rank")[0]
