"""Tests for day-over-day behavior of the nightly run, call queue and inactivity alerts."""

from datetime import date, datetime, timedelta

import pytest
from holdfast.operators.features import build_feature_table
from holdfast.operators.silences import engagement_durations
from holdfast.plans.call_queue import CONTACT_HISTORY, extend_call_queue
from holdfast.plans.modelling import RANKING, export_call_list, publish_model
from holdfast.queries.inputs import SETTINGS
from holdfast.sources.store import Store
from holdfast.sources.tables import LOG_LAYOUTS, stream_table
from holdfast.streaming.alerts import start_silence_alerts_stream, read_alerts
from tests.building import make_df, write_tables
from tests.comparing import assert_rows_equal


def build_features(spark, tables):
    logs = {name: make_df(spark, tables[name], name) for name in LOG_LAYOUTS}
    return build_feature_table(
        make_df(spark, tables["members"], "members"), logs, SETTINGS.features
    )


def timestamp_at(days, hours=0):
    return datetime(2025, 1, 1) + timedelta(days, hours=hours)


def test_call_queue_applies_updates_without_changing_past_days(spark, tmp_path):
    rows = [
        (n, int(n == 1), None, {2: 1, 3: None, 4: 9}.get(n, 0))
        for n in (*range(1, 10), 9)
    ]
    members = make_df(spark, rows, "members")
    scores = make_df(
        spark, [(n, "m", 0.9 if n < 7 else 0.5) for n in range(1, 12)], "model_scores"
    )
    updates = [
        (1, 5, 0, None, 1, timestamp_at(0, 23)),
        (2, 1, 0, None, 0, timestamp_at(1)),
        (3, 10, 1, None, 0, None),
        (4, 10, None, None, None, None),
        (5, 3, 0, None, 0, timestamp_at(0, 1)),
        (6, None, 0, None, 0, None),
    ]

    def run_queue_through(day):
        input_dfs = scores, members, make_df(spark, updates * 2, "member_updates")
        store = extend_call_queue(
            *input_dfs, timestamp_at(0).date(), timestamp_at(day).date(), 2, tmp_path
        )
        history = store.read(CONTACT_HISTORY).orderBy("call_date", "rank").collect()
        return [(row.call_date.day, row.rank, row.member_id) for row in history]

    first_two_days = [(1, 1, 3), (1, 2, 4), (2, 1, 6), (2, 2, 7)]
    assert run_queue_through(1) == first_two_days
    updates.append((7, 2, 0, None, 0, timestamp_at(-5)))
    assert run_queue_through(1) == first_two_days
    assert run_queue_through(4) == [
        *first_two_days,
        (3, 1, 1),
        (3, 2, 2),
        (4, 1, 8),
        (4, 2, 10),
    ]


def test_alerts_are_opened_closed_split_and_retracted(spark, tmp_path):
    members = make_df(
        spark, [(n, None, None, None) for n in (1, 2, 3, 4, 5, 5)], "members"
    )

    def process_batch(batch, visits, events):
        visit_rows = [(member_id, "", None, None, ts, None) for member_id, ts in visits]
        session_rows = [(member_id, "session", ts, None) for member_id, ts in events]
        null_type_event = (2, None, timestamp_at(99), None)
        streams = []
        for name, rows in (
            ("web_visits", visit_rows),
            ("app_usage", [*session_rows, null_type_event]),
        ):
            write_tables(tmp_path / name / batch, {name: rows})
            streams.append(stream_table(spark, str(tmp_path / name), name))
        start_silence_alerts_stream(
            *streams, members, tmp_path / "alerts"
        ).awaitTermination()
        return read_alerts(Store(spark, tmp_path / "alerts"))

    assert_rows_equal(
        process_batch(
            "a",
            [
                (1, timestamp_at(-70)),
                (2, timestamp_at(0)),
                (3, timestamp_at(0, 1)),
                (5, timestamp_at(0)),
            ],
            [(1, timestamp_at(30))],
        ),
        [(1, timestamp_at(-70), timestamp_at(30), 100), (2, timestamp_at(0), None, 30)],
    )
    split_alerts = [
        (1, timestamp_at(-70), timestamp_at(-40), 30),
        (1, timestamp_at(-40), timestamp_at(30), 70),
    ]
    assert_rows_equal(
        process_batch(
            "b",
            [(None, timestamp_at(35)), (2, timestamp_at(20))],
            [(1, timestamp_at(-40)), (1, timestamp_at(-40))],
        ),
        [*split_alerts, (3, timestamp_at(0, 1), None, 34)],
    )
    assert_rows_equal(
        process_batch("c", [(3, timestamp_at(50))], [(1, timestamp_at(-41))]),
        [
            split_alerts[1],
            (2, timestamp_at(20), None, 30),
            (3, timestamp_at(0, 1), timestamp_at(50), 49),
        ],
    )


def test_lapse_requires_thirty_full_calendar_days_of_inactivity(spark):
    events = [
        (1, timestamp_at(0)),
        (1, timestamp_at(30, 23)),
        (1, timestamp_at(60)),
        (2, timestamp_at(0, 23)),
        (2, timestamp_at(31)),
        (2, timestamp_at(60)),
    ]
    events += [
        (3, timestamp_at(40)),
        (4, timestamp_at(41)),
        (4, timestamp_at(90)),
        (5, timestamp_at(71)),
    ]
    events_df = make_df(spark, events, "member_id bigint, ts timestamp_ntz")
    assert_rows_equal(
        engagement_durations(events_df, date(2025, 1, 1) + timedelta(70)),
        [(1, False, 70), (2, True, 30), (3, True, 30), (4, False, 29)],
    )
