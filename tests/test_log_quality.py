"""Tests for the log quality report: duplicate detection and limits on data per task."""

from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import concat, lit

from holdfast.operators import log_health
from holdfast.queries.activity import log_quality_report
from holdfast.queries.activity_sql import LOG_QUALITY_REPORT_SQL
from holdfast.session import session_options, shuffle_partitions, small_tasks
from tests.building import make_df, write_tables
from tests.comparing import assert_matches_sql, assert_rows_equal

TIME = datetime(2025, 1, 1)
LOADED = date(2025, 1, 3)
SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"


def test_duplicates_require_exact_match_on_every_text_column(spark, tmp_path):
    # Synthetic values that are ambiguous when concatenated.
    texts = [None, "", " ", "a", "A", "a a", "-1", "x" * 300, "x" * 300 + "y"]
    visits = list(product([1, 2, None], texts, texts, texts, [TIME, None], [LOADED]))
    tables = {
        "members": [(member_id, 0, None, 0) for member_id in (1, 1, None)],
        "web_visits": visits
        + [(*visit[:-1], date(2025, 2, 1)) for visit in visits[::7]],
        "app_usage": list(product([1, 2, None], texts, [TIME, None], [LOADED])) * 2,
        "claims": [],
    }
    data_dir = write_tables(tmp_path, tables)
    assert_matches_sql(
        log_quality_report(spark, data_dir), LOG_QUALITY_REPORT_SQL, data_dir
    )


def test_string_ids_are_matched_against_members(spark):
    rows = [(member_id, "/", "a", "b", TIME, LOADED) for member_id in (1, 1, 2)]
    string_id_columns = {"member_id": concat(lit("m" * 40), "member_id")}
    visits = make_df(spark, rows, "web_visits").withColumns(string_id_columns)
    members = make_df(spark, [(1, 0, None, 0)], "members").withColumns(
        string_id_columns
    )
    report = log_health.quality_report(members, {"web_visits": visits})
    assert_rows_equal(
        report.select("total_rows", "unknown_member_rows", "repeated_rows"), [(3, 1, 1)]
    )


@pytest.mark.parametrize("splits", [20, 40])
def test_duplicate_check_shuffles_without_page_text_into_one_partition_per_split(
    spark, monkeypatch, splits
):
    monkeypatch.setattr(log_health, "materialize", plan_lines)
    visit = (1, "/", "a", "b", TIME, LOADED)
    rdd = spark.sparkContext.parallelize([visit], splits)
    visits = spark.createDataFrame(rdd, make_df(spark, [visit], "web_visits").schema)
    plan = log_health.quality_report(
        make_df(spark, [], "members"), {"web_visits": visits}
    )

    [exchange_index] = [
        n for n, line in enumerate(plan) if "Exchange hash" in line and " ts#" in line
    ]
    assert f", {splits})" in plan[exchange_index]
    assert (
        "title" not in plan[exchange_index]
        and "description" not in plan[exchange_index]
    )
    assert "partial_count" in plan[exchange_index + 1]


@pytest.mark.parametrize(("own", "used"), [("1g", 2**20), ("1k", 2**10)])
def test_small_tasks_never_increases_split_size_and_restores_session_config(
    spark, own, used
):
    with session_options(spark, {SPLIT_SIZE_KEY: own}):
        original_conf = spark.conf.getAll
        with small_tasks(spark, [spark.range(100, numPartitions=50)], 2**20):
            assert (int(spark.conf.get(SPLIT_SIZE_KEY)), shuffle_partitions(spark)) == (
                used,
                50,
            )
        assert spark.conf.getAll == original_conf


def plan_lines(report):
    return report._jdf.queryExecution().executedPlan().toString().splitlines()
