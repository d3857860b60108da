"""Model fitting makes hundreds of passes, so its input must not have many small partitions."""

import pytest

from holdfast.models import fitting, inspection
from holdfast.models.examples import PartitionLayout, TrainingSet
from holdfast.settings import GradientBoosting, RandomForest, MultilayerPerceptron

STUMP = GradientBoosting(trees=1, depth=1)


@pytest.fixture(scope="module")
def training(spark):
    df = spark.range(40_000).selectExpr(
        "id AS member_id",
        "int(id % 10 < 3) AS churn",
        "id % 10 AS signal",
        "id % 7 AS noise",
    )
    return TrainingSet.of(df, ["signal", "noise"])


@pytest.fixture
def tasks(monkeypatch):
    """Record the number of input partitions for each model fit."""
    partition_counts = []
    labelled_vectors = fitting._labelled_vectors

    def record_partition_count(df, inputs):
        partition_counts.append(df.rdd.getNumPartitions())
        return labelled_vectors(df, inputs)

    monkeypatch.setattr(fitting, "_labelled_vectors", record_partition_count)
    return partition_counts


def assert_separates_the_classes(learner, training):
    scores = fitting.fit(learner, training, 42).score(training.rows).toPandas()
    assert scores[scores.churn == 1].score.min() > scores[scores.churn == 0].score.max()


def test_partition_count_exceeds_soft_limit_only_when_partitions_are_full(training):
    assert (training.rows.rdd.getNumPartitions(), training.members) == (8, 40_000)
    row_counts = [0, 1_600, 16_000, 160_000, 1_600_000, 15_000_000]
    assert [PartitionLayout().tasks(row_count) for row_count in row_counts] == [
        1,
        1,
        8,
        8,
        11,
        100,
    ]


def test_gradient_boosting_uses_few_partitions(training, tasks):
    assert_separates_the_classes(STUMP, training)
    assert tasks == [2]


def test_multilayer_perceptron_uses_few_partitions(training, tasks):
    assert_separates_the_classes(
        MultilayerPerceptron(hidden_layers=(4,), max_passes=10), training
    )
    assert tasks == [8]


def test_feature_importances_come_from_fits_with_few_partitions(spark, training, tasks):
    models = [
        fitting.fit(learner, training, 42) for learner in (RandomForest(10, 2), STUMP)
    ]
    top_features = (
        inspection.importances(spark, models).where("importance_rank = 1").collect()
    )
    assert ([row.feature_name for row in top_features], tasks) == (
        ["signal"] * 2,
        [8, 2],
    )


def test_random_forest_uses_few_partitions(training, tasks):
    assert_separates_the_classes(RandomForest(trees=10, depth=2), training)
    assert tasks == [8]
