"""Test that MLP training on cached matrices takes the same optimizer steps as MLlib's trainer."""

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier

from holdfast.models import fitting, perceptron
from holdfast.models.examples import TrainingSet, build_input_columns
from holdfast.session import session_options
from holdfast.settings import MultilayerPerceptron

INPUTS = ["strong", "weak"]
LAYERS = [2, 6, 3, 2]


@pytest.fixture(scope="module")
def training(spark):
    df = spark.range(3100).selectExpr(
        "id AS member_id",
        "int(id % 10 + id % 7 < 5) AS churn",
        "id % 10 strong",
        "id % 14 weak",
    )
    return TrainingSet.of(df, INPUTS)


@pytest.fixture(scope="module")
def vectors(training):
    train_df, _ = fitting.split_holdout(training, 0.1, 42)
    return fitting._labelled_vectors(
        train_df, build_input_columns(INPUTS, training.scaling).values()
    )


def test_weights_match_mllib_without_passing_it_training_data(
    training, vectors, monkeypatch
):
    trainer = MultilayerPerceptronClassifier(layers=LAYERS, seed=42, maxIter=10)
    expected = (
        trainer.setInitialWeights(trainer.fit(vectors).weights).fit(vectors).weights
    )
    row_counts = []
    original_fit = MultilayerPerceptronClassifier.fit

    def spy_fit(estimator, df):
        row_counts.append(df.count())
        return original_fit(estimator, df)

    monkeypatch.setattr(MultilayerPerceptronClassifier, "fit", spy_fit)
    model = fitting.fit(
        MultilayerPerceptron(hidden_layers=(6, 3), max_passes=20), training, 42
    )
    assert model.classifier.model.weights.toArray() == pytest.approx(
        expected.toArray(), abs=1e-7
    )
    assert set(row_counts) == {1}


def test_gradient_is_independent_of_batch_size_and_partial_sums(
    spark, vectors, monkeypatch
):
    weights = np.random.default_rng(0).normal(size=47)
    with perceptron.log_loss_of(vectors, LAYERS) as objective:
        expected = np.hstack(objective(weights))
    monkeypatch.setattr(perceptron, "_MOST_TERMS", 2)
    with (
        session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}),
        perceptron.log_loss_of(vectors, LAYERS) as objective,
    ):
        assert np.hstack(objective(weights)) == pytest.approx(expected, abs=1e-14)
