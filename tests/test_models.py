import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from holdfast.models import fitting, inspection
from holdfast.models.churn_model import ChurnModel
from holdfast.models.examples import LabelledDataset, MissingClassError, TrainingSet
from holdfast.models.fitting import fit
from holdfast.operators.splits import with_stratified_folds
from holdfast.plans import modelling
from holdfast.session import session_options
from holdfast.settings import (
    RandomForest,
    Logistic,
    MultilayerPerceptron,
    Settings,
    TrainingSettings,
)
from holdfast.sources.store import Store
from tests import brute_force
from tests.building import SMALL_LEARNERS, make_df
from tests.comparing import assert_rows_equal

TRAINING_SETTINGS = TrainingSettings()
INPUTS = ["strong", "weak", "noise", "constant"]
SCHEMA = (
    "member_id bigint, signup_month int, signup_year int,"
    " strong double, weak bigint, noise double, constant double, churn int, outreach int"
)

parametrize_learners = pytest.mark.parametrize(
    "learner", SMALL_LEARNERS, ids=lambda learner: learner.name
)


@pytest.fixture(scope="module")
def features(spark):
    """2,000 labelled members, including one extreme outlier; churn is a noisy function of two features."""
    rng = np.random.default_rng(2)
    rows = [(0, 1, 2024, 0.0, 0, 1e5, 0.1, 0, 0)]
    for member_id in range(1, 2000):
        strong = rng.normal()
        weak = int(rng.poisson(3))
        noise = rng.normal()
        churn = int(rng.logistic() < 2 * strong - 0.4 * weak - 1)
        rows.append(
            (member_id, 1 + member_id // 200, 2024, strong, weak, noise, 0.1, churn, 0)
        )
    return make_df(spark, [*rows, (-1, 0, 0, 9.0, 0, 0.0, 0.1, None, 0)], SCHEMA)


@pytest.fixture(scope="module")
def examples(features):
    return LabelledDataset(features, 0.2)


@pytest.fixture(scope="module")
def models(examples):
    return {learner: fit(learner, examples.train, 42) for learner in SMALL_LEARNERS}


def collect_scores(model, df):
    return model.score(df).select("member_id", "score").collect()


def assert_matches_exact_logistic(model, examples, penalty, tolerance):
    scored_pdf = model.score(examples.rows).toPandas()
    train_pdf = scored_pdf[scored_pdf.split == "train"]
    reference_model = brute_force.ExactLogistic(
        train_pdf[INPUTS], train_pdf.churn, penalty
    )
    assert (
        np.abs(scored_pdf.score - reference_model.score(scored_pdf[INPUTS])).max()
        < tolerance
    )


@parametrize_learners
def test_each_learner_exceeds_min_auc(examples, models, learner):
    test_pdf = models[learner].score(examples.test).toPandas()
    assert test_pdf.score.between(0, 1).all()
    assert brute_force.auc(test_pdf.churn, test_pdf.score) > 0.8


def test_fit_is_independent_of_test_labels_and_partitioning(features, models):
    churn = when(col("member_id") >= 1600, 1 - col("churn")).otherwise(col("churn"))
    perturbed = LabelledDataset(features.withColumn("churn", churn).repartition(5), 0.2)
    for learner, model in models.items():
        assert_rows_equal(
            collect_scores(fit(learner, perturbed.train, 42), features),
            collect_scores(model, features),
        )


def test_seeded_forest_is_independent_of_shuffle_partitions(spark, features):
    copy_index = explode(sequence(lit(0), lit(6)))
    replicated_df = features.withColumn("copy", copy_index).withColumn(
        "member_id", expr("member_id * 7 + copy")
    )
    scores = []
    for num_partitions in (4, 8):
        with session_options(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            training = LabelledDataset(replicated_df.drop("copy"), 0.2).train
            assert training.members > 10_000
            scores.append(
                collect_scores(
                    fit(RandomForest(trees=10, depth=4), training, 42), features
                )
            )
    assert_rows_equal(*scores)


@pytest.mark.parametrize(("members", "held"), [(2, 1), (200, 20)])
def test_holdout_is_exact_fraction_with_at_least_one_member(examples, members, held):
    training = TrainingSet.measure(
        examples.train.rows.where(f"member_id < {members}"), INPUTS
    )
    assert [df.count() for df in fitting.split_holdout(training, 0.1, 42)] == [
        members - held,
        held,
    ]


@parametrize_learners
def test_reloaded_bundle_gives_same_scores_in_any_column_order(
    spark, tmp_path, features, models, learner
):
    with Store(spark, tmp_path).commit() as transaction:
        replace(models[learner], threshold=0.37).save(transaction)
    loaded = ChurnModel.load(Store(spark, tmp_path))
    assert (loaded.name, loaded.inputs, loaded.threshold) == (
        learner.name,
        INPUTS,
        0.37,
    )
    reordered_df = features.select(features.columns[::-1])
    assert_rows_equal(
        collect_scores(loaded, reordered_df), collect_scores(models[learner], features)
    )


@pytest.mark.parametrize("penalty", [0.01, 1.0, 300.0])
def test_logistic_fit_converges_to_exact_optimum(examples, penalty):
    model = fit(Logistic(penalty=penalty), examples.train, 42)
    assert_matches_exact_logistic(model, examples, penalty, 1e-6)
    assert model.scaling["constant"] == [pytest.approx(0.1), 1.0]


def test_logistic_fit_recovers_when_newton_does_not_converge(examples, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_NEWTON_PASSES", 1)
    assert_matches_exact_logistic(
        fit(Logistic(), examples.train, 42), examples, 1.0, 1e-4
    )


def test_class_weights_raise_mean_forest_score_above_churn_rate(examples, models):
    train_pdf = models[SMALL_LEARNERS[1]].score(examples.train.rows).toPandas()
    assert train_pdf.churn.mean() < 0.25 and train_pdf.score.mean() > 0.33


def test_early_stopping_restores_best_weights(examples, monkeypatch):
    losses, scored_dfs = iter([0.6, 0.5, 0.55]), []

    def fake_log_loss(scores_df):
        scored_dfs.append(scores_df)
        return next(losses)

    monkeypatch.setattr(fitting, "_log_loss", fake_log_loss)
    model = fit(
        MultilayerPerceptron(hidden_layers=(4, 2), patience=2), examples.train, 42
    )
    holdout_df = scored_dfs[1].drop("score")
    assert len(scored_dfs) == 3 and 120 < holdout_df.count() < 200
    assert_rows_equal(
        collect_scores(model, holdout_df),
        scored_dfs[1].select("member_id", "score").collect(),
    )


def test_tree_importances_rank_strong_feature_first(spark, models):
    importances = inspection.importances(
        spark, [models[learner] for learner in SMALL_LEARNERS[1:3]]
    ).toPandas()
    assert list(importances[importances.importance_rank == 1].feature_name) == [
        "strong",
        "strong",
    ]
    assert list(importances[importances.feature_name == "constant"].importance) == [
        0,
        0,
    ]
    assert importances.importance.sum() == pytest.approx(2)


def test_single_class_raises_missing_class_error(features):
    non_churners = LabelledDataset(features.where("churn = 0"), 0.2)
    for learner in SMALL_LEARNERS:
        with pytest.raises(MissingClassError, match="training side needs both classes"):
            fit(learner, non_churners.train, 42)
    with pytest.raises(MissingClassError, match="test side"):
        LabelledDataset(
            features.where("churn = 0 OR member_id < 900"), 0.2
        ).require_both_classes()


def test_search_selects_best_hyperparameters_per_model_family(tmp_path, examples):
    stump = RandomForest(trees=1, depth=1)
    forest = RandomForest(trees=10, depth=4)
    candidates = [stump, forest, Logistic()]
    store = modelling.run_hyperparameter_search(
        examples, candidates, tmp_path, replace(TRAINING_SETTINGS, folds=2)
    )
    results = store.read(modelling.SEARCH_RESULTS).collect()
    rejected = [json.loads(row.settings) for row in results if not row.selected]
    assert len(results) == 3 and rejected == [{"trees": 1, "depth": 1}]
    best_settings = Settings.from_dict(
        {"training": {"learners": store.notes["learners"]}}
    )
    assert best_settings.training.learners == (Logistic(), forest)


def test_republishing_replaces_bundle_used_for_scoring(tmp_path, features, examples):
    bundle_dir = tmp_path / "bundle"
    output_dir = tmp_path / "scores"
    for learner in SMALL_LEARNERS[:2]:
        modelling.publish_model(examples, learner, bundle_dir, Settings())
    store = modelling.score_members(features, bundle_dir, output_dir)
    assert store.notes["model_name"] == "Random Forest"
    assert store.read(modelling.SCORES).count() == 2001
    with pytest.raises(ValueError, match="lack these model inputs: weak"):
        modelling.score_members(features.drop("weak"), bundle_dir, output_dir)
