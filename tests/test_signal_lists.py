"""Test that per-member word aggregation keeps task size bounded, even when visits are skewed."""

import pytest

from holdfast.models.content_model import with_signals
from holdfast.operators import signals
from tests.building import make_df
from tests.comparing import assert_rows_equal


@pytest.fixture
def tables(spark, monkeypatch):
    """Member 1 has too much page text for one row; member 2 has little, 3 has no words, 4 has no visits."""
    monkeypatch.setattr(signals, "_BYTES_PER_READER", 1000)
    visits = [(1, "/", f"Diet {n}", "diet Été") for n in range(100)]
    visits += [
        (2, "/", "DIET", "Sleep"),
        (2, "/", "sleep", None),
        (2, None, "unread", None),
    ]
    visits += [
        (3, "/", "42", None),
        (None, "/", "nobody", None),
        (9, "/", "stranger", None),
    ]
    return (
        make_df(spark, [(1, 1), (2, 0), (3, 0), (4, 1)], "member_id bigint, churn int"),
        make_df(spark, [(*visit, None, None) for visit in visits], "web_visits"),
        make_df(
            spark,
            [(2, code, None, None) for code in ("I10", "I10", "", None)],
            "claims",
        ),
    )


def test_word_lists_are_split_only_for_skewed_members(tables):
    word_lists_df = signals.member_signals(*tables).filter("signal_kind = 'word'")
    assert_rows_equal(
        word_lists_df.groupBy("member_id").count(), [(1, 2), (2, 1), (3, 1)]
    )
    rows = with_signals(*tables).collect()
    assert sorted(
        (row.member_id, sorted(row.words), sorted(row.codes)) for row in rows
    ) == [
        (1, ["diet", "été"], []),
        (2, ["diet", "sleep"], ["", "I10"]),
        (3, [], []),
        (4, [], []),
    ]


def test_partition_count_scales_with_text_volume(tables, monkeypatch):
    monkeypatch.setattr(signals, "_BYTES_PER_TASK", 100)
    assert signals.member_signals(*tables).rdd.getNumPartitions() > 50
    counts_df = signals.screen_signals(*tables).select(
        "signal", "member_count", "churners"
    )
    assert_rows_equal(
        counts_df,
        [("diet", 2, 1), ("été", 1, 1), ("sleep", 1, 0), ("I10", 1, 0), ("", 1, 0)],
    )


def test_partition_count_scales_with_claim_volume(spark, tables, monkeypatch):
    monkeypatch.setattr(signals, "_BYTES_PER_TASK", 430)
    members_df, visits_df, _ = tables
    claims_df = make_df(
        spark, [(1 + n % 3, f"I1{n % 2}", None, None) for n in range(300)], "claims"
    )
    inputs = members_df, visits_df.limit(0), claims_df
    assert signals.member_signals(*inputs).rdd.getNumPartitions() >= 30
    counts_df = signals.screen_signals(*inputs).select(
        "signal", "member_count", "churners"
    )
    assert_rows_equal(counts_df, [("I10", 3, 1), ("I11", 3, 1)])
