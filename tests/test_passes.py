"""Test that training passes over cached matrices can use fewer tasks without changing results."""

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdfast.models import fitting, perceptron
from holdfast.models.examples import TrainingSet
from holdfast.settings import MultilayerPerceptron

INPUTS = ["signal", "noise"]
LAYERS = [2, 4, 2]
WEIGHTS = np.random.default_rng(0).normal(size=22)


@pytest.fixture(scope="module")
def training(spark):
    df = spark.range(15_000).selectExpr(
        "id AS member_id",
        "int(id % 10 < 3) AS churn",
        "id % 10D AS signal",
        "id % 7D AS noise",
    )
    return TrainingSet.of(df, INPUTS)


def test_gradient_is_identical_with_fewer_tasks(training):
    vectors_df = fitting._labelled_vectors(training.rows, INPUTS)
    results = []
    for num_tasks in (None, 3):
        with perceptron.log_loss_of(vectors_df, LAYERS, num_tasks) as objective:
            results.append(np.hstack(objective(WEIGHTS)).tolist())
    assert results[0] == results[1]


def test_early_stopping_does_not_score_row_by_row(training, monkeypatch):
    monkeypatch.setattr(MultilayerPerceptronClassificationModel, "transform", None)
    model = fitting.fit(
        MultilayerPerceptron(hidden_layers=(4,), max_passes=4, patience=2), training, 42
    )
    assert len(model.classifier.model.weights) == len(WEIGHTS)


def test_early_stopping_scores_match_final_model(spark, training):
    input_cols = list(map(col, INPUTS))
    scored_df = fitting._build_perceptron(spark, LAYERS, 42, WEIGHTS).with_score(
        training.rows, input_cols
    )
    abs_error = F.abs(
        col("score") - perceptron.churn_probability(input_cols, LAYERS, WEIGHTS)
    )
    assert scored_df.agg(F.max(abs_error)).first()[0] < 1e-14
