import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from holdfast.operators import ordering
from tests.building import make_df
from tests.comparing import assert_rows_equal

pytestmark = pytest.mark.usefixtures("many_ranges")

SCHEMA = "team string, score double, id bigint, amount int"


def score_desc_order():
    return [desc("score"), "id"]


@pytest.fixture(scope="module")
def rows():
    """Skewed data: most rows belong to one team, and about half of all rows tie on score."""
    rng = random.Random(1)
    teams = ["big"] * 2500 + ["small"] * 40 + ["alone"]
    records = [
        (t, rng.choice([0.5, rng.random()]), n, rng.randrange(5))
        for n, t in enumerate(teams)
    ]
    return rng.sample(records, len(records))


@pytest.fixture(scope="module")
def teams(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[0], -row[1], row[2]))
    return [list(team) for _, team in groupby(sorted_rows, key=lambda row: row[0])]


def test_skewed_group_with_ties_is_spread_across_partitions(spark, rows):
    partitioned_df = ordering.with_range_id(
        make_df(spark, rows, SCHEMA), ["team", *score_desc_order()]
    )
    partition_counts = partitioned_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < len(rows) / 4


def test_row_numbers_are_consecutive(spark, rows, teams):
    numbered_df, total = ordering.number_rows(
        make_df(spark, rows, SCHEMA), ["team", *score_desc_order()], "n"
    )
    assert total == len(rows)
    assert_rows_equal(
        numbered_df, [(*row, n) for n, row in enumerate(sum(teams, []), start=1)]
    )


def test_ranks_restart_in_each_group(spark, rows, teams):
    ranked_df = ordering.rank_within(
        make_df(spark, rows, SCHEMA), ["team"], score_desc_order()
    )
    expected = [
        (*row, n, len(team)) for team in teams for n, row in enumerate(team, start=1)
    ]
    assert_rows_equal(ranked_df, expected)


def test_running_totals_and_lead_values_cross_range_boundaries(spark, rows, teams):
    expected = []
    for team in teams:
        amounts = [row[3] for row in team]
        for row, running_total, next_amount in zip(
            team, accumulate(amounts), [*amounts[1:], None]
        ):
            expected.append((*row, running_total, sum(amounts), next_amount))
    totals_df = ordering.with_running_totals(
        make_df(spark, rows, SCHEMA), ["team"], score_desc_order(), ["amount"]
    )
    assert_rows_equal(totals_df, expected)


@pytest.mark.parametrize("count", [0, 30, 1500, 2100, 9000])
def test_top_n_per_group_is_correct_for_every_strategy(
    spark, monkeypatch, rows, teams, count
):
    monkeypatch.setattr(ordering, "MAX_MERGED_ROWS", 2000 * 8)
    top_df = ordering.top_n_per_group(
        make_df(spark, rows, SCHEMA), ["team"], score_desc_order(), count
    )
    assert_rows_equal(
        top_df,
        [(*row, n) for team in teams for n, row in enumerate(team[:count], start=1)],
    )


def test_small_top_n_skips_full_ranking_with_many_partitions(spark, monkeypatch, rows):
    monkeypatch.setattr(ordering, "shuffle_partitions", lambda _: 8000)
    monkeypatch.delattr(ordering, "rank_within")
    top_df = ordering.top_n_per_group(
        make_df(spark, rows, SCHEMA), ["team"], score_desc_order(), 1500
    )
    assert top_df.count() == 1500 + 40 + 1


def test_handles_empty_input(spark):
    empty_df = make_df(spark, [], SCHEMA)
    assert ordering.number_rows(empty_df, ["id"], "n")[1] == 0
    assert ordering.rank_within(empty_df, ["team"], ["id"]).isEmpty()
    assert ordering.with_running_totals(
        empty_df, ["team"], ["id"], ["amount"]
    ).isEmpty()
