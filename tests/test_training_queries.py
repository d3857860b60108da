"""Test the training queries against an exact logistic regression fit on the sample data."""

import numpy as np
import pytest

from holdfast.queries import training
from holdfast.queries.features_sql import FEATURE_SNAPSHOTS_SQL, FEATURE_TABLE_SQL
from holdfast.queries.features_sql import INPUTS as INPUT_NAMES
from holdfast.queries.members_sql import MEMBERS_UPSERT_SQL, TEMPORAL_SPLIT_SQL
from tests import brute_force
from tests.building import write_tables
from tests.comparing import assert_rows_equal, connect

INPUTS = list(INPUT_NAMES)


def load_split_features(connection):
    sql = (
        f"FROM ({FEATURE_TABLE_SQL}) LEFT JOIN ({TEMPORAL_SPLIT_SQL}) USING (member_id)"
    )
    pdf = connection.sql(sql).df().set_index("member_id").sort_index()
    return pdf.fillna({"churn": -1, "split_position": 0}).astype({"churn": int})


@pytest.fixture(scope="module")
def members(sample_tables):
    return load_split_features(connect(sample_tables))


@pytest.fixture(scope="module")
def exact(members):
    train = members[members.split == "train"]
    return brute_force.ExactLogistic(train[INPUTS], train.churn)


@pytest.fixture(scope="module")
def threshold(members, exact):
    test = members[members.split == "test"]
    return brute_force.best_f1_threshold(
        test.churn.to_numpy(), exact.score(test[INPUTS])
    )


def to_pandas_by_member(df):
    return df.toPandas().set_index("member_id").sort_index()


def holdout_auc(train, test, feature_cols=INPUTS):
    model = brute_force.ExactLogistic(train[feature_cols], train.churn)
    return brute_force.auc(test.churn, model.score(test[feature_cols]))


def test_scores(spark, sample_tables, members, exact):
    scores = to_pandas_by_member(
        training.logistic_regression_scores(spark, sample_tables)
    )
    labelled = members.dropna(subset="split")
    assert scores.split.to_dict() == labelled.split.to_dict()
    assert np.allclose(
        scores.churn_probability, exact.score(labelled[INPUTS]), atol=1e-6
    )


@pytest.mark.parametrize(
    ("query", "allowance"),
    [(training.random_forest_scores, 0.08), (training.neural_network_scores, 0.15)],
)
def test_full_size_model_auc_within_tolerance_of_logistic(
    spark, sample_tables, members, query, allowance
):
    test = to_pandas_by_member(query(spark, sample_tables).where("split = 'test'"))
    logistic_auc = holdout_auc(
        members[members.split == "train"], members[members.split == "test"]
    )
    assert (
        brute_force.auc(test.churn, test.churn_probability) > logistic_auc - allowance
    )


def test_coefficients(spark, sample_tables, exact):
    terms = training.logistic_coefficients(spark, sample_tables).toPandas()
    assert list(terms.term) == [*INPUTS, "intercept"]
    assert np.allclose(terms.coefficient, exact.weights, atol=1e-5)
    assert np.allclose(terms.train_mean, [*exact.mean, np.nan], equal_nan=True)
    assert np.allclose(terms.train_scale, [*exact.scale, np.nan], equal_nan=True)


def test_bundle(spark, sample_tables, threshold):
    expected = [
        (n, name, "Logistic Regression", threshold) for n, name in enumerate(INPUTS, 1)
    ]
    assert_rows_equal(training.model_bundle(spark, sample_tables), expected)


def test_scoring_from_bundle(spark, sample_tables, members, exact, threshold):
    scores = to_pandas_by_member(training.score_members(spark, sample_tables))
    assert list(scores.index) == list(members.index)
    assert np.allclose(
        scores.churn_probability, exact.score(members[INPUTS]), atol=1e-6
    )
    assert set(scores.optimal_threshold) == {threshold}
    assert (scores.churn_prediction == (scores.churn_probability >= threshold)).all()


def test_risk_reasons(spark, sample_tables, members, exact):
    contributions = (
        (members[INPUTS].to_numpy(float) - exact.mean)
        / exact.scale
        * exact.weights[:-1]
    )
    expected = [
        (int(member_id), rank, INPUTS[feature_idx])
        for member_id, row in zip(members.index, contributions)
        for rank, feature_idx in enumerate(np.argsort(-row)[:3], start=1)
        if row[feature_idx] > 0
    ]
    reasons_df = training.member_risk_reasons(spark, sample_tables)
    assert_rows_equal(
        reasons_df.select("member_id", "reason_rank", "feature_name"), expected
    )


def test_outreach_list(spark, sample_tables, members, exact, threshold):
    labelled = members.dropna(subset="split")
    ranked = labelled.assign(score=exact.score(labelled[INPUTS]))
    ranked = ranked.sort_values("score", ascending=False, kind="stable")
    list_size = brute_force.best_list_size(
        ranked[ranked.split == "train"].churn.to_numpy(), np.inf
    )
    expected = [
        (member_id, int(score >= threshold), rank)
        for rank, (member_id, score) in enumerate(
            ranked.score.head(list_size).items(), start=1
        )
    ]
    outreach_df = training.logistic_outreach_list(spark, sample_tables)
    assert_rows_equal(
        outreach_df.select("member_id", "churn_prediction_optimal", "rank"), expected
    )


def test_ablation(spark, sample_tables, members):
    splits = members[members.split == "train"], members[members.split == "test"]
    features_by_ablation = {
        "none": INPUTS,
        "web_visits": INPUTS[:1] + INPUTS[8:],
        "app_usage": INPUTS[:8] + INPUTS[12:],
        "claims": INPUTS[:12],
    }
    expected = [
        (name, len(cols), holdout_auc(*splits, cols))
        for name, cols in features_by_ablation.items()
    ]
    assert_rows_equal(training.source_ablation_auc(spark, sample_tables), expected)


def test_backtest(spark, sample_tables, members):
    ordered = members.dropna(subset="split").sort_values("split_position")
    expected = []
    for percent in (20, 40, 60, 80):
        train_end = len(ordered) * percent // 100
        test_end = len(ordered) * (percent + 20) // 100
        auc = holdout_auc(ordered.iloc[:train_end], ordered.iloc[train_end:test_end])
        expected.append((percent, train_end, test_end - train_end, auc))
    assert_rows_equal(training.cohort_backtest(spark, sample_tables), expected)


def assert_ranked_by(pdf, column):
    sorted_pdf = pdf.sort_values(column, ascending=False, kind="stable")
    assert list(sorted_pdf["rank"]) == list(range(1, len(pdf) + 1))


def test_finds_large_optimal_outreach_list(spark, tmp_path):
    """Every second member churns, and having a claim predicts churn perfectly."""
    tables = {"members": [(n, n % 2, None, 0) for n in range(5000)], "web_visits": []}
    tables |= {
        "claims": [(n, "I10", None, None) for n in range(1, 5000, 2)],
        "app_usage": [],
    }
    assert (
        training.logistic_outreach_list(spark, write_tables(tmp_path, tables)).count()
        == 2000
    )


def test_call_list_from_bundle(spark, sample_tables, members, exact, threshold):
    ranked = to_pandas_by_member(training.bundle_call_list(spark, sample_tables))
    assert np.allclose(
        ranked.prioritization_score, exact.score(members[INPUTS]), atol=1e-6
    )
    assert (ranked.churn_prediction == (ranked.prioritization_score >= threshold)).all()
    assert (ranked.recommended == (ranked["rank"] <= 200)).all()
    assert_ranked_by(ranked, "prioritization_score")


def test_uplift(spark, sample_tables, members):
    result = to_pandas_by_member(training.outreach_uplift(spark, sample_tables))
    train = members[members.split == "train"]
    risks = []
    for outreach in (0, 1):
        group = train[train.outreach.fillna(-1) == outreach]
        risks.append(
            brute_force.ExactLogistic(group[INPUTS], group.churn).score(members[INPUTS])
        )
    assert np.allclose(result.uplift, risks[0] - risks[1], atol=1e-6)
    assert (result.recommended == (result.uplift > 0.01)).all()
    assert list(result.split.fillna("")) == list(members.split.fillna(""))
    assert_ranked_by(result, "uplift")


def test_lapse_forecast(spark, sample_tables):
    snapshots = connect(sample_tables).sql(f"""
        WITH activity AS (
            SELECT member_id, ts FROM web_visits WHERE url IS NOT NULL
            UNION ALL SELECT member_id, ts FROM app_usage WHERE event_type IS NOT NULL
        )
        SELECT *, NOT EXISTS (
            FROM activity WHERE activity.member_id = snapshot.member_id
                AND ts::DATE - snapshot_date BETWEEN 1 AND 30
        ) AS lapsed
        FROM ({FEATURE_SNAPSHOTS_SQL}) AS snapshot ORDER BY snapshot_date, member_id
    """).df()
    month = snapshots.snapshot_date.dt.month
    model = brute_force.ExactLogistic(
        snapshots[month < 5][INPUTS], snapshots.lapsed[month < 5]
    )

    forecast_df = training.lapse_forecast(spark, sample_tables)
    result = forecast_df.orderBy("snapshot_date", "member_id").toPandas()
    assert list(result.split) == list(
        month.map({5: "test", 6: "forecast"}).fillna("train")
    )
    assert list(result.lapsed.fillna(-1)) == list(
        np.where(month == 6, -1, snapshots.lapsed)
    )
    assert np.allclose(
        result.lapse_probability, model.score(snapshots[INPUTS]), atol=1e-4
    )


def test_retraining(spark, tmp_path, sample_tables, members):
    connection = connect(sample_tables)
    connection.execute(f"COPY ({MEMBERS_UPSERT_SQL}) TO '{tmp_path}/updated.parquet'")
    connection.execute(
        f"CREATE OR REPLACE VIEW members AS FROM '{tmp_path}/updated.parquet'"
    )
    updated = load_split_features(connection)
    train_sets = [pdf[pdf.split == "train"] for pdf in (members, updated)]
    holdout = updated[
        (updated.split == "test") & ~updated.index.isin(train_sets[0].index)
    ]
    current_auc, candidate_auc = (holdout_auc(train, holdout) for train in train_sets)
    holdout_counts = len(holdout), int(holdout.churn.sum())
    assert_rows_equal(
        training.retrain_and_promote(spark, sample_tables),
        [
            (
                "current",
                len(train_sets[0]),
                *holdout_counts,
                current_auc,
                current_auc >= candidate_auc,
            ),
            (
                "candidate",
                len(train_sets[1]),
                *holdout_counts,
                candidate_auc,
                candidate_auc > current_auc,
            ),
        ],
    )


def test_settings_file_applies_to_every_stage(spark, sample_tables, members):
    result = to_pandas_by_member(training.run_configured_analysis(spark, sample_tables))
    train = result[result.split == "train"]
    test = result[result.split == "test"]
    assert len(train) == len(result) * 3 // 4
    expected = connect(sample_tables).sql("""
        SELECT member_id, coalesce(DATE '2025-09-30' - signup_date, 0),
            (SELECT count(url) FROM web_visits WHERE member_id = m.member_id
                AND regexp_matches(concat(title, ' ', description), '(?i)invoice|co-pay')),
            (SELECT count(event_type) FROM app_usage WHERE member_id = m.member_id
                AND ts > (SELECT max(ts) - INTERVAL 14 DAY FROM app_usage)),
            EXISTS (FROM claims WHERE member_id = m.member_id AND icd_code = 'E11')::INT
        FROM members AS m
    """)
    actual = result[
        ["tenure_days", "billing_visits", "recent_sessions", "has_other_diabetes"]
    ]
    assert_rows_equal(
        actual.itertuples(),
        [row for row in expected.fetchall() if row[0] in result.index],
    )

    def balanced_accuracy(threshold):
        is_correct = (test.churn_probability >= threshold) == members.churn[test.index]
        return is_correct.groupby(members.churn[test.index]).mean().mean()

    best_threshold = max(
        (percent / 100 for percent in range(10, 90)), key=balanced_accuracy
    )
    assert set(result.optimal_threshold) == {best_threshold}
    labels = members.churn[train.sort_values("rank").index].to_numpy()
    list_size = max(
        range(50, len(train), 50), key=lambda n: 200 * labels[:n].sum() - 60 * n
    )
    assert (result.recommended == (result["rank"] <= list_size)).all()
