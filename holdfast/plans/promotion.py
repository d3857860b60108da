"""Retrain on updated member data and promote the new model only if it beats the published one."""

from __future__ import annotations

from pyspark.sql.functions import lit

from holdfast.models.churn_model import ChurnModel
from holdfast.models.examples import LabelledDataset
from holdfast.operators.curves import roc_auc
from holdfast.operators.frames import create_literal_df, union_by_name
from holdfast.plans.modelling import TRAINING_MEMBERS, publish_model
from holdfast.settings import Learner, Settings
from holdfast.sources.store import Store

PROMOTION_DECISION = "promotion"
CURRENT, CANDIDATE = "current", "candidate"

_DECISION_SCHEMA = (
    "model_role string, train_members bigint, judged_members bigint, churners bigint, auc double,"
    " published boolean"
)


def retrain_and_promote(
    updated_dataset: LabelledDataset, learner: Learner, folder: str, settings: Settings
) -> Store:
    """Train a candidate, saved under `candidate/`, and compare it with the model in `folder`.

    Both are evaluated by AUC on the updated test members that neither was trained on. The candidate
    is promoted only if it is strictly better. The selected model and the `PROMOTION_DECISION` table
    are published in a single commit.
    """
    spark = updated_dataset.rows.sparkSession
    stores = {CURRENT: Store(spark, folder)}
    holdout_df = updated_dataset.test.join(
        stores[CURRENT].read(TRAINING_MEMBERS), "member_id", "left_anti"
    )
    stores[CANDIDATE] = publish_model(
        updated_dataset, learner, f"{folder}/{CANDIDATE}", settings
    )
    models = {role: ChurnModel.load(store) for role, store in stores.items()}

    score_dfs = (
        model.score(holdout_df).withColumn("role", lit(role))
        for role, model in models.items()
    )
    metrics_df = roc_auc(union_by_name(*score_dfs), ["role"]).select(
        "role", "member_count", "churners", "auc"
    )
    metrics_by_role = dict.fromkeys(stores, (0, 0, None)) | {
        row[0]: row[1:] for row in metrics_df.collect()
    }
    best_role = max(stores, key=lambda role: metrics_by_role[role][-1] or 0)

    decision_rows = [
        (
            role,
            store.read(TRAINING_MEMBERS).count(),
            *metrics_by_role[role],
            role == best_role,
        )
        for role, store in stores.items()
    ]
    with stores[CURRENT].commit() as txn:
        txn.replace(
            PROMOTION_DECISION,
            create_literal_df(spark, decision_rows, _DECISION_SCHEMA),
        )
        if best_role == CANDIDATE:
            models[CANDIDATE].save(txn)
            txn.replace(TRAINING_MEMBERS, stores[CANDIDATE].read(TRAINING_MEMBERS))
    return stores[CURRENT]
