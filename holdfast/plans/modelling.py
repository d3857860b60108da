"""Single-model jobs: storing training data, publishing a model and batch scoring."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from holdfast.models.churn_model import ChurnModel
from holdfast.models.comparison import with_tuned_threshold
from holdfast.models.examples import LabelledDataset, require_both_classes
from holdfast.models.fitting import fit
from holdfast.models.validation import search_settings
from holdfast.operators.log_health import records_per_id
from holdfast.operators.ordering import number_rows
from holdfast.operators.splits import TEST, TRAIN
from holdfast.plans.features import FEATURES, build_features_from_files, landed_inputs
from holdfast.plans.reporting import RECOMMENDATIONS
from holdfast.settings import MODEL_FAMILIES, Learner, Settings, TrainingSettings
from holdfast.sources.call_lists import write_call_list
from holdfast.sources.store import Transaction, Store

MODEL_INPUTS = "model_inputs"
SCORES = "scores"
RANKING = "ranking"
TRAINING_MEMBERS = "trained_on"
SEARCH_RESULTS = "search_results"


def store_model_inputs(dataset: LabelledDataset, folder: str) -> Store:
    """Write the training and test sets, partitioned by split.

    The `inputs` note records the order of the feature columns.
    """
    store = Store(dataset.rows.sparkSession, folder)
    with store.commit(inputs=list(dataset.inputs)) as txn:
        txn.replace_partitions(MODEL_INPUTS, dataset.unscaled(), "split", [TRAIN, TEST])
    return store


def publish_model(
    dataset: LabelledDataset, learner: Learner, folder: str, settings: Settings
) -> Store:
    """Fit on the training set, tune the threshold on the test set and save the model to `folder`.

    `TRAINING_MEMBERS` records the training member IDs so that later evaluations can exclude them.
    """
    model = fit(learner, dataset.train, settings.training.seed)
    store = Store(dataset.rows.sparkSession, folder)
    with store.commit() as txn:
        with_tuned_threshold(model, dataset.test, settings.evaluation).save(txn)
        txn.replace(TRAINING_MEMBERS, dataset.train.rows.select("member_id"))
    return store


def score_members(features: DataFrame, model_folder: str, folder: str) -> Store:
    """Score and classify every row of a feature table, labelled or not, with a published model."""
    spark = features.sparkSession
    model = ChurnModel.load(Store(spark, model_folder))
    store = Store(spark, folder)
    with store.commit(model_name=model.name) as txn:
        txn.replace(SCORES, model.classify(features))
    return store


def export_call_list(
    features: DataFrame,
    model_folder: str,
    list_size: int,
    folder: str,
    members_per_file: int | None = None,
) -> Store:
    """Rank every row of a feature table with a published model and export the top `list_size`.

    This is inference only and reads no labels. `RANKING` holds the full ranking and
    `RECOMMENDATIONS` holds the CSV export.
    """
    spark = features.sparkSession
    store = Store(spark, folder)
    with store.commit() as txn:
        write_ranking(
            txn, features, Store(spark, model_folder), list_size, members_per_file
        )
    return store


def write_ranking(
    txn: Transaction,
    features: DataFrame,
    model_store: Store,
    list_size: int,
    members_per_file: int | None,
) -> None:
    """Overwrite `RANKING` and `RECOMMENDATIONS`, the outputs of `export_call_list`."""
    model = ChurnModel.load(model_store)
    txn.notes["model_name"] = model.name
    scored_df = model.classify(features).withColumnRenamed(
        "churn_probability", "prioritization_score"
    )
    ranked_df, _ = number_rows(
        scored_df, [desc("prioritization_score"), "member_id"], "rank"
    )
    full_ranking_df = txn.replace(
        RANKING, ranked_df.withColumn("recommended", col("rank") <= list_size)
    )
    export_path = txn.replace_files(RECOMMENDATIONS)
    write_call_list(
        full_ranking_df.filter("recommended"), list_size, export_path, members_per_file
    )


def call_list_from_files(
    spark: SparkSession,
    inbox: str,
    learner: Learner,
    list_size: int,
    folder: str,
    settings: Settings,
) -> DataFrame:
    """Ingest files, build features, publish one model and export its call list, all in `folder`.

    Return the record counts for every ID found in an accepted record. Rows for known members also
    include their train/test split, churn probability and rank.
    """
    store = build_features_from_files(spark, inbox, folder, settings)
    features = store.read(FEATURES)
    dataset = LabelledDataset(features, settings.training.test_fraction)
    publish_model(dataset, learner, folder, settings)
    ranking = export_call_list(features, folder, list_size, folder).read(RANKING)
    probability = col("prioritization_score").alias("churn_probability")
    return (
        records_per_id(*landed_inputs(store))
        .join(dataset.rows.select("member_id", "split"), "member_id", "left")
        .join(ranking.select("member_id", probability, "rank"), "member_id", "left")
    )


def run_hyperparameter_search(
    dataset: LabelledDataset,
    candidates: Sequence[Learner],
    folder: str,
    settings: TrainingSettings,
) -> Store:
    """Cross-validate the candidates on the training set and store the results.

    The `learners` note records each model family's best hyperparameters in settings file format.
    """
    train_set = dataset.train
    require_both_classes("training", train_set.members, train_set.churners)
    store = Store(dataset.rows.sparkSession, folder)
    with store.commit() as txn:
        results = txn.replace(
            SEARCH_RESULTS, search_settings(train_set, candidates, settings)
        )
        best_params = dict(
            results.filter(col("selected")).select("model_name", "settings").collect()
        )
        txn.notes["learners"] = {
            key: json.loads(best_params[family.name])
            for key, family in MODEL_FAMILIES.items()
            if family.name in best_params
        }
    return store
