"""Queries that train, score and evaluate churn models, and run the end-to-end analysis."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.models import inspection, validation
from holdfast.models.churn_model import ChurnModel
from holdfast.models.content_model import ContentModel, with_signals
from holdfast.models.examples import LabelledDataset, get_input_names
from holdfast.models.fitting import fit
from holdfast.models.lapses import forecast_lapses
from holdfast.models.uplift import rank_by_uplift
from holdfast.operators.campaign import plan_campaign
from holdfast.operators.features import build_feature_table
from holdfast.operators.selection import rank_models
from holdfast.operators.snapshots import feature_snapshots
from holdfast.operators.splits import in_train
from holdfast.operators.totals import columns_by_log
from holdfast.plans import modelling, promotion
from holdfast.plans.analysis import (
    MODEL_COMPARISON,
    RANKED_MEMBERS,
    Analysis,
    analyse_tables,
)
from holdfast.plans.features import FEATURES
from holdfast.plans.membership import MemberTable
from holdfast.plans.reporting import SUMMARY
from holdfast.queries.inputs import QueryInputs, query, snapshot_dates
from holdfast.session import run_in_parallel, materialize, new_work_dir
from holdfast.settings import (
    CATEGORIES,
    CONDITIONS,
    GradientBoosting,
    RandomForest,
    Learner,
    Logistic,
    MultilayerPerceptron,
    Settings,
)
from holdfast.sources.store import Store

BACKTEST_STEP_PERCENT = 20
REASONS_PER_MEMBER = 3


@query
def logistic_regression_scores(data: QueryInputs) -> DataFrame:
    """Predict churn probability for labelled members with regularised logistic regression."""
    return _fit_and_score(data, Logistic())


@query
def random_forest_scores(data: QueryInputs) -> DataFrame:
    """Predict churn probability for labelled members with a class-balanced random forest."""
    return _fit_and_score(data, RandomForest())


@query
def gradient_boosting_scores(data: QueryInputs) -> DataFrame:
    """Predict churn probability for labelled members with gradient-boosted trees."""
    return _fit_and_score(data, GradientBoosting())


@query
def neural_network_scores(data: QueryInputs) -> DataFrame:
    """Predict churn probability for labelled members with a two-hidden-layer neural network."""
    return _fit_and_score(data, MultilayerPerceptron())


@query
def content_churn_model(data: QueryInputs) -> DataFrame:
    """Fit and save a model on features, web visit text and diagnosis codes; score all members."""
    features_df = materialize(data.features())
    enriched_df = with_signals(
        features_df, data.table("web_visits"), data.table("claims")
    )
    split_df = materialize(data.with_split(enriched_df))
    store = Store(data.spark, data.work_folder("content-model"))
    with store.commit() as txn:
        ContentModel.fit(
            split_df.filter(in_train()), get_input_names(features_df), Logistic()
        ).save(txn)
    return ContentModel.load(store).score(split_df, "split")


@query
def logistic_coefficients(data: QueryInputs) -> DataFrame:
    """Return the logistic regression coefficient of each standardised feature."""
    model = fit(Logistic(), data.examples().train, data.settings.training.seed)
    return inspection.coefficients(data.spark, model)


@query
def member_risk_reasons(data: QueryInputs) -> DataFrame:
    """Return each member's top three risk factors, as context for outreach calls."""
    features_df = materialize(data.features())
    dataset = LabelledDataset(features_df, data.settings.training.test_fraction)
    model = fit(Logistic(), dataset.train, data.settings.training.seed)
    return inspection.get_top_risk_factors(model, features_df, REASONS_PER_MEMBER)


@query
def logistic_outreach_list(data: QueryInputs) -> DataFrame:
    """Fit the logistic model, tune its threshold, and return the most profitable uncapped list."""
    dataset = data.examples()
    model = fit(Logistic(), dataset.train, data.settings.training.seed)
    scores_df = materialize(model.score(dataset.rows).drop(*dataset.inputs))
    model_ranking_df = rank_models(scores_df, data.settings.evaluation)
    uncapped_settings = replace(data.settings.outreach, size_limit=None)
    return plan_campaign(scores_df, model_ranking_df, uncapped_settings).outreach_list()


@query
def tree_feature_importance(data: QueryInputs) -> DataFrame:
    """Rank features by importance in the random forest and gradient boosting models."""
    train_set = data.examples().train
    seed = data.settings.training.seed
    fit_tasks = [
        partial(fit, learner, train_set, seed)
        for learner in (RandomForest(), GradientBoosting())
    ]
    return inspection.importances(data.spark, run_in_parallel(data.spark, fit_tasks))


@query
def cross_validated_auc(data: QueryInputs) -> DataFrame:
    """Compute the logistic model's AUC for each training set fold (five by default)."""
    train_set = data.examples().train
    fold_metrics_df = validation.cross_validate(
        train_set, [Logistic()], data.settings.training
    )
    return fold_metrics_df.drop("model_name", "settings")


@query
def source_ablation_auc(data: QueryInputs) -> DataFrame:
    """Compute the logistic model's test AUC with all data sources and with each one excluded."""
    ablations = {"none": {}, **columns_by_log(data.settings.features)}
    dataset = data.examples()
    return validation.ablate(dataset, ablations, Logistic(), data.settings.training)


@query
def cohort_backtest(data: QueryInputs) -> DataFrame:
    """Backtest the logistic model's AUC on each 20% of signups, training on all earlier signups."""
    dataset = data.examples()
    return validation.backtest(
        dataset, BACKTEST_STEP_PERCENT, Logistic(), data.settings.training
    )


@query
def model_settings_search(data: QueryInputs) -> DataFrame:
    """Search hyperparameters by cross-validated AUC and flag the best set per model family."""
    dataset = data.examples()
    output_dir = data.work_folder("search")
    search_space = validation.SEARCH_SPACE
    settings = data.settings.training
    store = modelling.run_hyperparameter_search(
        dataset, search_space, output_dir, settings
    )
    return store.read(modelling.SEARCH_RESULTS)


@query
def model_comparison(data: QueryInputs) -> DataFrame:
    """Compare the four model families on a holdout of recent signups and by cross-validation."""
    output_dir = data.work_folder("comparison")
    analysis = Analysis.of_tables(data.spark, data.tables, output_dir, data.settings)
    return analysis.comparison.read(MODEL_COMPARISON)


@query
def model_bundle(data: QueryInputs) -> DataFrame:
    """Publish the logistic model, reload the bundle, and describe its inputs."""
    output_dir = data.work_folder("bundle")
    modelling.publish_model(data.examples(), Logistic(), output_dir, data.settings)
    return inspection.describe_model_inputs(
        data.spark, ChurnModel.load(Store(data.spark, output_dir))
    )


@query
def score_members(data: QueryInputs) -> DataFrame:
    """Publish the logistic model, then score and classify every member using the saved bundle."""
    features_df = materialize(data.features())
    output_dir = data.work_folder("scores")
    dataset = LabelledDataset(features_df, data.settings.training.test_fraction)
    modelling.publish_model(dataset, Logistic(), output_dir, data.settings)
    return modelling.score_members(features_df, output_dir, output_dir).read(
        modelling.SCORES
    )


@query
def resumable_analysis(data: QueryInputs) -> DataFrame:
    """Run the analysis through the first model fit, resume it, and return the final summary."""
    training_settings = replace(data.settings.training, cross_validate=False)
    settings = replace(data.settings, training=training_settings)
    output_dir = data.work_folder("analysis")
    Analysis.of_tables(data.spark, data.tables, output_dir, settings).fitted(
        training_settings.learners[0]
    )
    summary_df = analyse_tables(data.spark, data.tables, output_dir, settings).read(
        SUMMARY
    )
    count_cols = ["train_members", "test_members"]
    return summary_df.select(
        *count_cols, *summary_df.drop(*count_cols, "objective").columns
    )


@query
def bundle_call_list(data: QueryInputs) -> DataFrame:
    """Publish the logistic model, rank all members using only the bundle, and export the top N."""
    features_df = materialize(data.features())
    output_dir = data.work_folder("call-list")
    dataset = LabelledDataset(features_df, data.settings.training.test_fraction)
    modelling.publish_model(dataset, Logistic(), output_dir, data.settings)
    unlabelled_df = features_df.drop("churn", "outreach")
    store = modelling.export_call_list(
        unlabelled_df, output_dir, data.call_list_size(), output_dir
    )
    return store.read(modelling.RANKING)


def run_configured_analysis(
    spark: SparkSession, tables: str, settings: Settings | None = None
) -> DataFrame:
    """Run the full analysis with `settings`, defaulting to the example `renewal_campaign.json`.

    Returns each labelled member's rank along with the features that depend on the settings:
    tenure, recent sessions, and any custom categories and conditions.
    """
    settings = settings or Settings.from_file(
        resources.files() / "renewal_campaign.json"
    )
    analysis = Analysis.of_tables(
        spark, tables, new_work_dir(spark, "analysis"), settings
    )
    ranked_df = analysis.run().read(RANKED_MEMBERS)
    return ranked_df.join(analysis.features.read(FEATURES), "member_id").select(
        "member_id",
        "split",
        "tenure_days",
        *(
            f"{name}_visits"
            for name in settings.features.categories
            if name not in CATEGORIES
        ),
        "recent_sessions",
        *(
            f"has_{name}"
            for name in settings.features.conditions
            if name not in CONDITIONS
        ),
        "churn_probability",
        "optimal_threshold",
        "rank",
        "recommended",
    )


@query
def retrain_and_promote(data: QueryInputs) -> DataFrame:
    """Publish a model, upsert the member updates, retrain, and keep the better-performing model."""
    settings = data.settings
    output_dir = data.work_folder("promotion")
    modelling.publish_model(data.examples(), Logistic(), output_dir, settings)
    member_table = MemberTable(data.spark, data.work_folder("members"))
    member_table.start_from(data.table("members"))
    member_table.merge(data.table("member_updates"))
    features_df = build_feature_table(
        member_table.read(), data.logs(), settings.features
    )
    updated_dataset = LabelledDataset(features_df, settings.training.test_fraction)
    store = promotion.retrain_and_promote(
        updated_dataset, Logistic(), output_dir, settings
    )
    return store.read(promotion.PROMOTION_DECISION)


@query
def lapse_forecast(data: QueryInputs) -> DataFrame:
    """At each month end, predict each member's probability of no activity in the next 30 days."""
    logs = data.logs()
    dates = snapshot_dates(data.settings.features.as_of)
    snapshots_df = feature_snapshots(
        data.table("members"), logs, dates, data.settings.features
    )
    return forecast_lapses(
        snapshots_df, logs, dates, Logistic(), data.settings.training.seed
    )


@query
def outreach_uplift(data: QueryInputs) -> DataFrame:
    """Estimate how much outreach reduces each member's churn risk and whether it is profitable."""
    return rank_by_uplift(materialize(data.features()), Logistic(), data.settings)


def _fit_and_score(data: QueryInputs, learner: Learner) -> DataFrame:
    dataset = data.examples()
    scored_df = fit(learner, dataset.train, data.settings.training.seed).score(
        dataset.rows
    )
    return scored_df.select(
        "member_id", "split", "churn", col("score").alias("churn_probability")
    )
