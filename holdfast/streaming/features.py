"""Streaming jobs that maintain feature tables with one row per member.

Each micro-batch upserts only the rows it changes. Late data is never dropped, so after any
micro-batch the tables match the batch features computed over all data received so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdfast.functions.shaping import alias_columns
from holdfast.operators import totals
from holdfast.plans.increments import session_increments
from holdfast.settings import FeatureSettings
from holdfast.sources.keyed import KeyedTable
from holdfast.sources.store import Transaction, Store
from holdfast.streaming.distinct import deduplicate_stream
from holdfast.streaming.sink import start_stream

WEB_FEATURES = KeyedTable("web_features", "member_id")
APP_FEATURES = KeyedTable("app_features", "member_id")
CLINICAL_FEATURES = KeyedTable("clinical_features", "member_id")


def start_web_features_stream(
    visits: DataFrame,
    folder: str,
    settings: FeatureSettings,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `WEB_FEATURES` from a stream of visits, keeping totals in Spark's state store."""
    totals_df = totals.aggregate_totals(totals.visit_contributions(visits, settings))
    features_df = totals_df.select(
        "member_id", *alias_columns(totals.web_columns(settings))
    )
    return _start_upsert_stream(WEB_FEATURES, features_df, folder, settings, interval)


def start_clinical_features_stream(
    claims: DataFrame,
    folder: str,
    settings: FeatureSettings,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `CLINICAL_FEATURES` from a stream of claims, counting codes on first occurrence."""
    new_codes_df = deduplicate_stream(
        totals.get_valid_claims(claims).select("member_id", "icd_code")
    )
    totals_df = totals.aggregate_totals(
        totals.claim_contributions(claims, settings),
        totals.new_code_contributions(new_codes_df),
    )
    features_df = totals_df.select(
        "member_id", *alias_columns(totals.clinical_columns(settings))
    )
    return _start_upsert_stream(
        CLINICAL_FEATURES, features_df, folder, settings, interval
    )


def start_app_features_stream(
    events: DataFrame,
    folder: str,
    settings: FeatureSettings,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `APP_FEATURES`, and each member's first and last session, from a stream of events.

    Any member's event can advance the window for all members, which per-key state cannot express.
    Totals are therefore kept in the stored table, and each batch also updates members whose
    sessions age out of the window.
    """

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        updates_df = compute_updated_app_totals(txn, APP_FEATURES, batch_df, settings)
        APP_FEATURES.upsert(txn, updates_df.withColumns(totals.app_columns()))

    return start_stream(
        events, Store(events.sparkSession, folder), apply_batch, interval
    )


def compute_updated_app_totals(
    txn: Transaction, table: KeyedTable, events: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Return updated app totals for affected members by adding increments to their `table` rows."""
    txn.pin("counting rules", settings.counting_rules)
    increments_df = totals.aggregate_totals(
        session_increments(txn, events, settings.recent_days)
    )
    if table.name not in txn.store:
        return increments_df
    increments_df = txn.intermediate(increments_df)
    previous_df = table.read(txn.store, keys=increments_df).select(
        increments_df.columns
    )
    return totals.aggregate_totals(previous_df, increments_df)


def _start_upsert_stream(
    table: KeyedTable,
    df: DataFrame,
    folder: str,
    settings: FeatureSettings,
    interval: str | None,
) -> StreamingQuery:
    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.pin("counting rules", settings.counting_rules)
        table.upsert(txn, batch_df)

    return start_stream(df, Store(df.sparkSession, folder), apply_batch, interval)
