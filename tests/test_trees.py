"""Test that the array-backed tree models used for large training sets match MLlib's scores."""

import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassificationModel

from holdfast.models import fitting, inspection
from holdfast.models.churn_model import ChurnModel
from holdfast.models.examples import TrainingSet
from holdfast.settings import GradientBoosting, RandomForest
from holdfast.sources.store import Store

INPUTS = ["strong", "count", "sparse", "flag", "constant"]
BOOSTING = GradientBoosting(trees=12, depth=3)


@pytest.fixture(scope="module")
def training(spark):
    df = spark.range(100_000, numPartitions=2).selectExpr(
        "id AS member_id",
        "randn(1) AS strong",
        "floor(rand(20) * 50) AS count",
        "if(id % 3 = 0, rand(30), 0) AS sparse",
        "id % 2 AS flag",
        "7 AS constant",
    )
    churn_expr = (
        "int(strong + count / 25 - sparse + flag * rand(40) + randn(50) > 2) AS churn"
    )
    return TrainingSet.of(df.selectExpr("*", churn_expr), INPUTS)


def fit_with_mllib(learner, training):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fitting, "_MANY_MEMBERS", training.members + 1)
        return fitting.fit(learner, training, 42)


def collect_scores(model, training):
    return model.score(training.rows).select("score").toArrow()[0].to_numpy()


@pytest.fixture(scope="module")
def boosted(training):
    """Return a histogram-based gradient boosting model and the MLlib reference model."""
    mllib_model = fit_with_mllib(BOOSTING, training)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(GBTClassifier, "fit", None)
        return fitting.fit(BOOSTING, training, 42), mllib_model


def test_histogram_boosting_scores_match_mllib(training, boosted):
    scores, expected = (collect_scores(model, training) for model in boosted)
    assert abs(scores - expected).max() < 1e-12


def test_boosting_stops_splitting_at_pure_nodes(training):
    df = training.rows.withColumn("churn", training.rows.flag.cast("int"))
    separable_set = TrainingSet.measure(df, INPUTS)
    learner = GradientBoosting(trees=2, depth=3)
    scores = collect_scores(fitting.fit(learner, separable_set, 42), separable_set)
    assert len(set(scores)) == 2
    assert (
        abs(
            scores
            - collect_scores(fit_with_mllib(learner, separable_set), separable_set)
        ).max()
        < 1e-10
    )


def test_save_and_load_preserves_scores(spark, remote, training, boosted):
    with Store(spark, remote).commit() as transaction:
        boosted[0].save(transaction)
    loaded_model = ChurnModel.load(Store(spark, remote))
    assert (
        collect_scores(loaded_model, training) == collect_scores(boosted[0], training)
    ).all()


def test_histogram_boosting_feature_importances_match_mllib(spark, boosted):
    actual, expected = (
        inspection.importances(spark, [model]).toPandas() for model in boosted
    )
    assert list(actual.feature_name) == list(expected.feature_name)
    assert list(actual.importance) == pytest.approx(
        list(expected.importance), abs=1e-12
    )


def test_large_forest_batch_scoring_matches_row_by_row_scoring(training, monkeypatch):
    learner = RandomForest(trees=5, depth=7)
    mllib_model = fit_with_mllib(learner, training)
    expected_scores = collect_scores(mllib_model, training)
    monkeypatch.setattr(RandomForestClassificationModel, "transform", None)
    model = fitting.fit(learner, training, 42)
    assert (collect_scores(model, training) == expected_scores).all()
    assert (model.classifier.importances == mllib_model.classifier.importances).all()
