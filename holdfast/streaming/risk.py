"""Streaming jobs that maintain risk scores and top-N lists of the highest-risk members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import StreamingQuery

from holdfast.models.churn_model import MODEL_BUNDLE, ChurnModel
from holdfast.operators import totals
from holdfast.operators.frames import union_by_name
from holdfast.operators.members import labelled_members
from holdfast.operators.risk import top_n_by_risk
from holdfast.operators.scores import get_valid_scores
from holdfast.session import broadcast_if_small
from holdfast.settings import FeatureSettings
from holdfast.sources.keyed import KeyedTable, cluster_by_key, filter_by_batch_keys
from holdfast.sources.store import Transaction, Store
from holdfast.streaming.features import compute_updated_app_totals
from holdfast.streaming.sink import start_stream

RISK_SCORES = KeyedTable("risk_scores", "member_id")
OUTREACH_LISTS = "outreach_lists"

_STATIC_FEATURES_TABLE = "fixed_features"
_MEMBERS_TABLE = "members"


def start_risk_scores_stream(
    events: DataFrame,
    features: DataFrame,
    model_folder: str,
    folder: str,
    settings: FeatureSettings,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `RISK_SCORES` from a stream of app events using a published model.

    The first run snapshots the non-app columns of `features` and scores all members as inactive.
    Each batch then rescores members who have new events or whose sessions age out of the window.
    Scores from different models must not be mixed, so a newly published model needs a new folder.
    """
    spark = events.sparkSession
    model_store = Store(spark, model_folder)
    store = Store(spark, folder)
    model = ChurnModel.load(model_store)

    def score_members(df: DataFrame) -> DataFrame:
        return model.score(df.withColumns(totals.app_columns())).select(
            "member_id",
            *totals.empty_session_totals(),
            col("score").alias("churn_probability"),
        )

    with store.commit() as txn:
        txn.pin("model", *model_store.paths(MODEL_BUNDLE))
        if _STATIC_FEATURES_TABLE not in store:
            materialized_df = txn.intermediate(features.drop(*totals.app_columns()))
            static_df = txn.replace(
                _STATIC_FEATURES_TABLE, cluster_by_key(materialized_df, "member_id")
            )
            RISK_SCORES.upsert(
                txn, score_members(static_df.withColumns(totals.empty_session_totals()))
            )

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        updates_df = txn.intermediate(
            compute_updated_app_totals(txn, RISK_SCORES, batch_df, settings)
        )
        static_df = filter_by_batch_keys(
            store.read(_STATIC_FEATURES_TABLE), updates_df, "member_id"
        )
        RISK_SCORES.upsert(txn, score_members(updates_df.join(static_df, "member_id")))

    return start_stream(events, store, apply_batch, interval)


def start_outreach_lists_stream(
    scores: DataFrame,
    members: DataFrame,
    size: int,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `OUTREACH_LISTS`, each model's top `size` members by risk, from a stream of scores.

    Each model scores a member only once, so a member evicted from a list can never re-enter it.
    The lists are therefore the only state needed. The label table is snapshotted on the first run.
    """
    store = Store(scores.sparkSession, folder)
    if _MEMBERS_TABLE not in store:
        with store.commit() as txn:
            received_outreach = col("outreach").alias("received_outreach")
            labelled_df = labelled_members(members).select(
                "member_id", received_outreach
            )
            txn.replace(_MEMBERS_TABLE, cluster_by_key(labelled_df, "member_id"))

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        existing_lists = [store.read(OUTREACH_LISTS)] if OUTREACH_LISTS in store else []
        if existing_lists:
            batch_df = _filter_by_list_cutoff(batch_df, *existing_lists, size)
        valid_df = txn.intermediate(get_valid_scores(batch_df))
        members_df = filter_by_batch_keys(
            store.read(_MEMBERS_TABLE), valid_df, "member_id"
        )
        candidates_df = (
            union_by_name(valid_df.join(members_df, "member_id"), *existing_lists)
            .drop("rank")
            .distinct()
        )
        txn.replace(OUTREACH_LISTS, top_n_by_risk(candidates_df, size))

    return start_stream(scores, store, apply_batch, interval)


def _filter_by_list_cutoff(
    scores: DataFrame, lists_df: DataFrame, size: int
) -> DataFrame:
    """Drop scores below the lowest score on their model's list, if that list is full."""
    cutoffs_df = lists_df.filter(col("rank") == size).select(
        "model_name", col("score").alias("to_beat")
    )
    joined_df = scores.join(broadcast_if_small(cutoffs_df), "model_name", "left")
    return joined_df.filter(col("score") >= coalesce("to_beat", "score")).drop(
        "to_beat"
    )
