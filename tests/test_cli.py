import json

import pytest

from holdfast import cli
from holdfast.plans.call_queue import CONTACT_HISTORY
from holdfast.plans.modelling import SCORES
from holdfast.sources.store import Store
from tests.building import (
    to_delivered_files,
    make_tables_with_churn_signal,
    write_files,
    write_tables,
)
from tests.comparing import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Return a function that runs a CLI command and returns its stdout; `@` expands to `tmp_path`."""
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    write_files(tmp_path / "files", to_delivered_files(make_tables_with_churn_signal()))
    write_tables(tmp_path / "tables", make_tables_with_churn_signal())
    training = {"learners": {"logistic": {}}, "cross_validate": False}
    settings = {"features": {"as_of": "2025-07-16"}, "training": training}

    def run_command(command, **overrides):
        (tmp_path / "settings.json").write_text(json.dumps(settings | overrides))
        args = f"--settings @/settings.json {command}".split()
        cli.main([arg.replace("@", str(tmp_path)) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_call_queue_resumes_from_contact_history(spark, tmp_path, run):
    scores = [
        (n, model_name, n / 9 if model_name == "m" else 1 - n / 9)
        for n in range(4)
        for model_name in "mx"
    ]
    members = [(n, 0, None, 0) for n in range(4)]
    tables = {"members": members, "model_scores": scores, "member_updates": []}
    write_tables(tmp_path / "own", tables)
    for day in ("2025-07-16", "2025-07-17"):
        run(
            f"queue --tables @/own --model-name m --size 1 --through {day} --output @/calls"
        )
    history = Store(spark, tmp_path / "calls").read(CONTACT_HISTORY).collect()
    assert {row.call_date.day: row.member_id for row in history} == {16: 3, 17: 2}


def test_results_can_be_stored_and_shown(run):
    assert "claims: file:" in run("ingest --files @/files --output @/landed")
    output = run("query class_distribution --tables @/tables --output @/answers")
    assert "No Churn" in output
    assert run("show @/answers class_distribution") == output


def test_settings_are_passed_to_queries(spark, tmp_path, run):
    member_sql = (
        "SELECT '007' member_id, 0 churn, DATE'2030-01-01' signup_date, 0 outreach"
    )
    spark.sql(member_sql).write.parquet(str(tmp_path / "own/members.parquet"))
    command = "query temporal_features --tables @/own --output @/answers"
    run(command, features={"as_of": "2030-01-11"}, files={"id_type": "string"})
    result_df = Store(spark, tmp_path / "answers").read("temporal_features")
    assert_rows_equal(result_df, [("007", 10, 1, 2030)])
