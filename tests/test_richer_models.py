"""Compare score blending and the content model with exact logistic regression fits."""

import numpy as np
import pandas as pd
import pytest
import regex

from holdfast.models.blending import blend_scores
from holdfast.models.content_model import ContentModel, with_signals
from holdfast.models.examples import MissingClassError, get_input_names
from holdfast.queries.evaluation import blended_scores
from holdfast.queries.inputs import QueryInputs
from holdfast.queries.training import content_churn_model
from holdfast.settings import Logistic
from tests import brute_force
from tests.building import make_edge_case_tables, make_df, write_tables

SPLIT_MEMBERS_SCHEMA = "member_id bigint, churn int, split string"


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return QueryInputs(
        spark, write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())
    )


def to_pandas_by_member(df):
    return df.toPandas().set_index("member_id").sort_index()


def test_blend_matches_exact_fit_on_imputed_scores(spark, data):
    actual = to_pandas_by_member(blended_scores(spark, data.tables))
    members = to_pandas_by_member(data.features())
    assert list(actual.index) == list(members.index) and actual.split.isna().any()
    is_train = actual.split == "train"
    is_test = actual.split == "test"
    scores = data.all_scores().toPandas().pivot(index="member_id", columns="model_name")
    scores = scores.reindex(actual.index)
    scores = scores.loc[:, scores[is_train].notna().any()]
    imputed = scores.fillna(scores[is_train].mean())
    assert (
        list(actual.score_count) == list(scores.count(axis=1)) and scores.shape[1] == 4
    )

    # One synthetic model's scores differ only in their last digits, so they count as constant.
    non_constant = imputed.loc[:, imputed.std() > 1e-9]
    expected = brute_force.ExactLogistic(
        non_constant[is_train], members.churn[is_train]
    ).score(non_constant)
    assert np.allclose(actual.blended_probability, expected, atol=1e-5)
    labels = members.churn[is_test]
    assert np.allclose(
        actual.auc_blend, brute_force.auc(labels, actual.blended_probability[is_test])
    )
    single_model_aucs = [
        brute_force.auc(labels, imputed[name][is_test]) for name in imputed
    ]
    assert np.allclose(actual.auc_best_single, max(single_model_aucs))


def test_blend_without_inputs_predicts_training_churn_rate(spark):
    members_df = make_df(
        spark, [(n, int(n == 0), "train") for n in range(4)], SPLIT_MEMBERS_SCHEMA
    )
    scores_df = make_df(spark, [(9, "stranger", 0.5)], "model_scores")
    rows = blend_scores(scores_df, members_df, Logistic(), seed=0).collect()
    assert [row[2:] for row in rows] == [(0, pytest.approx(0.25), None, None)] * 4
    with pytest.raises(MissingClassError):
        blend_scores(scores_df, members_df.where("churn = 0"), Logistic(), seed=0)


def test_content_model_matches_exact_fit_on_all_words_and_codes(spark, data):
    actual = to_pandas_by_member(content_churn_model(spark, data.tables))
    features = to_pandas_by_member(data.features())
    member_signals = {
        (visit.member_id, f"word {word.lower()}")
        for visit in data.table("web_visits")
        .dropna(subset=["member_id", "url"])
        .collect()
        for word in regex.findall(
            r"\p{L}+", f"{visit.title or ''} {visit.description or ''}"
        )
    }
    claims = data.table("claims").select("member_id", "icd_code").dropna().collect()
    member_signals |= {(member_id, f"code {code}") for member_id, code in claims}
    is_train = actual.split == "train"
    signals = pd.crosstab(*map(np.array, zip(*member_signals))).reindex(
        features.index, fill_value=0
    )
    signals = signals.loc[:, signals[is_train].any()]
    assert list(actual.known_words) == list(signals.filter(regex="^word").sum(axis=1))
    assert list(actual.known_codes) == list(signals.filter(regex="^code").sum(axis=1))

    inputs = features[list(get_input_names(data.features()))].join(signals)
    labels = features.churn[is_train]
    reference_model = brute_force.ExactLogistic(
        inputs[is_train], labels, unscaled=signals.shape[1]
    )
    assert np.allclose(
        actual.churn_probability, reference_model.score(inputs), atol=2e-3
    )


def test_ignores_signals_unseen_in_training(spark):
    members = [(n, n % 2, n // 4) for n in range(9)]
    features_df = make_df(spark, members, "member_id bigint, churn int, x int")
    claims_df = make_df(spark, [(0, "I10", None, None)], "claims")
    df = with_signals(features_df, make_df(spark, [], "web_visits"), claims_df)
    scored = to_pandas_by_member(
        ContentModel.fit(df.where("member_id > 0"), ["x"], Logistic()).score(df)
    )
    assert not scored.known_words.any() and not scored.known_codes.any()
    assert scored.churn_probability[0] == scored.churn_probability[1]
