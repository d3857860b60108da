"""Test that streaming tables match the batch results after every micro-batch, restart and replay."""

import time
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from holdfast.models.churn_model import ChurnModel
from holdfast.models.examples import LabelledDataset
from holdfast.operators.features import build_feature_table
from holdfast.operators.totals import app_columns
from holdfast.plans.ingest import REJECTED_TABLE
from holdfast.plans.modelling import publish_model
from holdfast.queries import features_sql
from holdfast.session import session_options
from holdfast.settings import FeatureSettings, FileSettings, Logistic, Settings
from holdfast.sources import keyed
from holdfast.sources.store import Store
from holdfast.sources.tables import read_logs, read_table, stream_table
from holdfast.streaming import alerts, engagement, features, landing, results_sql, risk
from tests.building import (
    make_edge_case_tables,
    make_df,
    write_files,
    write_tables,
    make_zip,
)
from tests.comparing import assert_matches_sql, assert_rows_equal

SETTINGS = FeatureSettings(as_of=date(2025, 7, 16))
TABLES = make_edge_case_tables()


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_options(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def delete_last_checkpoint_commit(output_dir):
    """Simulate a crash between the table store commit and Spark's checkpoint commit."""
    commits_dir = output_dir / "_stream" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()


def replay_in_batches(spark, base_dir, start_stream, *names):
    """Stream tables in three batches, yielding the store and an input snapshot path after each.

    Logs arrive in `load_date` order, with batch boundaries close enough that successive time
    windows overlap. The second batch is replayed.
    """
    sorted_logs = {
        n: sorted(TABLES[n], key=lambda row: row[-1])
        for n in names
        if n != "model_scores"
    }
    input_tables = {name: sorted_logs.get(name, TABLES[name]) for name in names}
    for batch_id, (start_pct, end_pct) in enumerate([(0, 60), (60, 67), (67, 100)]):
        ingested = {}
        for name, table in input_tables.items():
            ingested[name] = table[: len(table) * end_pct // 100]
            batch = ingested[name][len(table) * start_pct // 100 :]
            write_tables(base_dir / name / str(batch_id), {name: batch})
        streams = [stream_table(spark, str(base_dir / name), name) for name in names]
        start_stream(*streams, str(base_dir / "output")).awaitTermination()
        snapshot_dir = write_tables(base_dir / f"after_{batch_id}", TABLES | ingested)
        yield Store(spark, base_dir / "output"), snapshot_dir
        if batch_id == 1:
            delete_last_checkpoint_commit(base_dir / "output")


def test_web_features(spark, tmp_path):
    def start_stream(visits_df, output_dir):
        return features.start_web_features_stream(visits_df, output_dir, SETTINGS)

    for store, snapshot_dir in replay_in_batches(
        spark, tmp_path, start_stream, "web_visits"
    ):
        assert_matches_sql(
            features.WEB_FEATURES.read(store),
            features_sql.WEB_FEATURES_SQL,
            snapshot_dir,
        )


def test_app_features(spark, tmp_path):
    def start_stream(events_df, output_dir):
        return features.start_app_features_stream(events_df, output_dir, SETTINGS)

    for store, snapshot_dir in replay_in_batches(
        spark, tmp_path, start_stream, "app_usage"
    ):
        actual_df = features.APP_FEATURES.read(store).select(
            "member_id", *app_columns()
        )
        assert_matches_sql(actual_df, features_sql.APP_FEATURES_SQL, snapshot_dir)


def test_clinical_features(spark, tmp_path):
    def start_stream(claims_df, output_dir):
        return features.start_clinical_features_stream(claims_df, output_dir, SETTINGS)

    for store, snapshot_dir in replay_in_batches(
        spark, tmp_path, start_stream, "claims"
    ):
        actual_df = features.CLINICAL_FEATURES.read(store)
        assert_matches_sql(actual_df, features_sql.CLINICAL_FEATURES_SQL, snapshot_dir)


def test_daily_engagement(spark, tmp_path):
    start_stream = engagement.keep_daily_engagement
    for store, snapshot_dir in replay_in_batches(
        spark, tmp_path, start_stream, "web_visits", "app_usage"
    ):
        actual_df = engagement.DAILY_ENGAGEMENT.read(store)
        assert_matches_sql(actual_df, results_sql.DAILY_ENGAGEMENT_SQL, snapshot_dir)


def test_daily_engagement_reads_each_row_once_and_counts_duplicates(spark, tmp_path):
    day1_ts = datetime(2025, 1, 1, 23)
    day2_ts = datetime(2025, 1, 2)
    invalid_rows = [(None, "a", day1_ts), (3, None, day1_ts), (3, "a", None)]
    visits = [(1, "a", day1_ts)] * 25 + [(2, "", day1_ts), *invalid_rows]
    events = [(1, "a", day1_ts), (1, "", day2_ts), (1, "", day2_ts), *invalid_rows]
    tables = {
        "web_visits": [
            (member_id, url, None, None, ts, None) for member_id, url, ts in visits
        ],
        "app_usage": [(*event, None) for event in events],
    }
    streams = [
        stream_table(spark, write_tables(tmp_path / name, {name: rows}), name)
        for name, rows in tables.items()
    ]
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        query = engagement.keep_daily_engagement(*streams, tmp_path / "output")
    query.awaitTermination()

    actual_df = engagement.DAILY_ENGAGEMENT.read(Store(spark, tmp_path / "output"))
    assert_rows_equal(
        actual_df, [(day1_ts.date(), 26, 1, 2), (day2_ts.date(), 0, 2, 1)]
    )
    assert sum(batch.numInputRows for batch in query.recentProgress) == len(
        visits
    ) + len(events)


@pytest.mark.parametrize("pushed_keys", [5, keyed.MAX_PUSHED_KEYS])
def test_silence_alerts_scan_each_batch_once_for_keys(
    spark, tmp_path, monkeypatch, pushed_keys
):
    members_df = make_df(spark, TABLES["members"], "members")
    scans = []

    def track_scans(action):
        def wrapper(df):
            if any("/scratch-" in file for file in df.inputFiles()):
                scans.append(action)
            return action(df)

        return wrapper

    def start_stream(visits_df, events_df, output_dir):
        return alerts.start_silence_alerts_stream(
            visits_df, events_df, members_df, output_dir
        )

    monkeypatch.setattr(keyed, "MAX_PUSHED_KEYS", pushed_keys)
    for name in ("collect", "checkpoint"):
        monkeypatch.setattr(
            type(members_df), name, track_scans(getattr(type(members_df), name))
        )
    for store, snapshot_dir in replay_in_batches(
        spark, tmp_path, start_stream, "web_visits", "app_usage"
    ):
        assert_matches_sql(
            alerts.read_alerts(store), results_sql.SILENCE_ALERTS_SQL, snapshot_dir
        )
        # Each update adds a part, after one scan for the max event time and one for the keys.
        assert len(scans) == 2 * len(store.paths("silences"))


def test_batch_without_activity_leaves_max_event_time_and_alerts_unchanged(
    spark, tmp_path
):
    members_df = make_df(spark, [(1, None, None, None)], "members")
    last_active_ts = datetime(2025, 1, 1)
    max_ts = datetime(2025, 2, 1, microsecond=1)
    write_tables(tmp_path / "web_visits", {"web_visits": []})

    def run_batch(batch_name, *events):
        write_tables(tmp_path / "app_usage" / batch_name, {"app_usage": events})
        streams = [
            stream_table(spark, str(tmp_path / n), n)
            for n in ("web_visits", "app_usage")
        ]
        alerts.start_silence_alerts_stream(
            *streams, members_df, tmp_path / "output"
        ).awaitTermination()
        return alerts.read_alerts(Store(spark, tmp_path / "output"))

    expected = [(1, last_active_ts, None, 31)]
    assert_rows_equal(run_batch("a"), [])
    assert_rows_equal(
        run_batch("b", (1, "", last_active_ts, None), (None, "", max_ts, None)),
        expected,
    )
    assert_rows_equal(
        run_batch("c", (1, None, max_ts, None), (1, "", None, None)), expected
    )


def test_outreach_lists(spark, tmp_path):
    def start_stream(scores_df, output_dir):
        members_df = make_df(spark, TABLES["members"], "members")
        return risk.start_outreach_lists_stream(scores_df, members_df, 200, output_dir)

    columns = ["model_name", "rank", "member_id", "score", "received_outreach"]
    for store, snapshot_dir in replay_in_batches(
        spark, tmp_path, start_stream, "model_scores"
    ):
        actual_df = store.read(risk.OUTREACH_LISTS).select(columns)
        assert_matches_sql(actual_df, results_sql.OUTREACH_LISTS_SQL, snapshot_dir)


def test_risk_scores(spark, tmp_path):
    def build_features(tables_dir):
        members_df = read_table(spark, tables_dir, "members")
        return build_feature_table(members_df, read_logs(spark, tables_dir), SETTINGS)

    features_df = build_features(write_tables(tmp_path / "all", TABLES))
    bundle_dir = tmp_path / "bundle"
    model = ChurnModel.load(
        publish_model(
            LabelledDataset(features_df, 0.2), Logistic(), bundle_dir, Settings()
        )
    )

    def start_stream(events_df, output_dir):
        return risk.start_risk_scores_stream(
            events_df, features_df, bundle_dir, output_dir, SETTINGS
        )

    columns = ["member_id", "total_sessions", "recent_sessions"]
    for store, snapshot_dir in replay_in_batches(
        spark, tmp_path, start_stream, "app_usage"
    ):
        expected = (
            model.score(build_features(snapshot_dir))
            .select(*columns, "score")
            .collect()
        )
        assert_rows_equal(
            risk.RISK_SCORES.read(store).select(*columns, "churn_probability"), expected
        )


def test_store_ahead_of_checkpoint_fails_stream_to_prevent_data_loss(spark, tmp_path):
    with Store(spark, tmp_path / "output").commit(batch=3):
        pass
    visits_df = stream_table(
        spark, write_tables(tmp_path / "in", {"web_visits": []}), "web_visits"
    )
    with pytest.raises(StreamingQueryException, match="ahead of its checkpoint"):
        features.start_web_features_stream(
            visits_df, tmp_path / "output", SETTINGS
        ).awaitTermination()


def test_archives_are_ingested_exactly_once_while_running_and_after_restart(
    spark, tmp_path
):
    archive = make_zip(
        {"a.csv": "member_id,url,title,description,timestamp\n7,/a,,,\n7,/a,,,\n"}
    )
    input_dir = write_files(tmp_path / "inbox", {"1_web_visits.zip": archive})
    output_dir = tmp_path / "output"
    landing.start_ingest_stream(
        spark, input_dir, output_dir, FileSettings()
    ).awaitTermination()
    delete_last_checkpoint_commit(output_dir)

    query = landing.start_ingest_stream(
        spark, input_dir, output_dir, FileSettings(), interval="1 second"
    )
    try:
        new_files = {"2_web_visits.zip": archive[:40], "3_web_visits.zip": archive}
        write_files(tmp_path / "uploading", new_files)
        (tmp_path / "uploading").rename(tmp_path / "inbox" / "later")
        deadline = time.monotonic() + 120
        while (
            Store(spark, output_dir).notes["batch"] < 1 and time.monotonic() < deadline
        ):
            query.processAllAvailable()
    finally:
        query.stop()

    store = Store(spark, output_dir)
    assert_rows_equal(
        store.read("web_visits").select("file_id", "member_id"), [(1, 7), (3, 7)] * 2
    )
    assert_rows_equal(
        store.read(REJECTED_TABLE).select("file_id", "reason"), [(2, "bad_archive")]
    )


def test_empty_archive_is_rejected_even_as_only_file_in_batch(spark, tmp_path):
    for name in ("1_web_visits.zip", "2_web_visits.zip"):
        input_dir = write_files(tmp_path / "inbox", {name: b""})
        landing.start_ingest_stream(
            spark, input_dir, tmp_path / "output", FileSettings()
        ).awaitTermination()
    rejected_df = Store(spark, tmp_path / "output").read(REJECTED_TABLE)
    assert_rows_equal(
        rejected_df.select("file_id", "reason"),
        [(1, "bad_archive"), (2, "bad_archive")],
    )
