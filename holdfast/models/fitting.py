"""Distributed training for the four MLlib model families."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, greatest, lit, log, when, xxhash64

from holdfast.functions.metrics import balanced_weight
from holdfast.models.boosting import fit_gradient_boosted_trees
from holdfast.models.churn_model import ChurnModel
from holdfast.models.classifiers import (
    Classifier,
    LogisticWeights,
    MllibClassifier,
    assemble_vector,
)
from holdfast.models.descent import OptimizerState, minimize_lbfgs
from holdfast.models.examples import (
    PartitionLayout,
    TrainingSet,
    build_input_columns,
    require_both_classes,
)
from holdfast.models.forest import fit_random_forest, can_fit_level_wise
from holdfast.models.perceptron import churn_probability, log_loss_of
from holdfast.models.trees import MAX_DEPTH, flatten
from holdfast.operators.ordering import get_nth_smallest
from holdfast.settings import (
    GradientBoosting,
    RandomForest,
    Learner,
    Logistic,
    MultilayerPerceptron,
)

# Newton's method converges in about ten iterations if it converges at all.
MAX_NEWTON_PASSES = 40

# The feature value in a penalty row. The smaller it is, the closer the row's loss is to quadratic.
_REG_PARAM_SCALE = 1e-4

# A boosting pass does so little work per row that launch overhead would dominate smaller tasks.
_BOOSTING_LAYOUT = PartitionLayout(fewest_rows=6_000, most_small_tasks=2)

# At or above this row count, the per-row work outweighs the overhead of using NumPy for trees.
_MANY_MEMBERS = 100_000

# The minimum decrease in validation log-loss that counts as an improvement for early stopping.
_MIN_IMPROVEMENT = 1e-4


def fit(learner: Learner, training: TrainingSet, seed: int) -> ChurnModel:
    """Fit one model. Tree models use raw features; the other families use standardised features."""
    require_both_classes("training", training.members, training.churners)
    training = training.in_layout(get_partition_layout(learner))
    scaling = (
        training.scaling
        if isinstance(learner, Logistic | MultilayerPerceptron)
        else None
    )
    inputs = list(build_input_columns(training.inputs, scaling).values())
    match learner:
        case Logistic():
            classifier = _fit_logistic_regression(learner, training, inputs)
        case RandomForest():
            classifier = _fit_random_forest(learner, training, inputs, seed)
        case GradientBoosting():
            classifier = _fit_boosting(learner, training, inputs, seed)
        case MultilayerPerceptron():
            classifier = _fit_neural_network(learner, training, inputs, seed)
    return ChurnModel(learner.name, training.inputs, scaling, classifier)


def get_partition_layout(learner: Learner) -> PartitionLayout:
    """Return the layout that `fit` requires. Data already in this layout is not repartitioned."""
    return (
        _BOOSTING_LAYOUT if isinstance(learner, GradientBoosting) else PartitionLayout()
    )


def _labelled_vectors(rows: DataFrame, inputs: Sequence[Column]) -> DataFrame:
    label = col("churn").cast("double")
    return rows.select(label.alias("label"), assemble_vector(inputs).alias("features"))


def _fit_logistic_regression(
    learner: Logistic, training: TrainingSet, inputs: list[Column]
) -> LogisticWeights:
    """Fit with Newton's method, which needs a tenth of L-BFGS's passes on collinear features.

    MLlib's Newton solver rescales `regParam` on every iteration, so the L2 penalty is encoded as
    data instead (Greenland's data augmentation prior): each coefficient w gets one heavily weighted
    row with label 0.5 and a tiny value in that feature only. Up to a constant, that row's loss is
    penalty * w**2 / 2.
    """
    if not inputs:
        num_retained = training.members - training.churners
        return LogisticWeights([], math.log(training.churners / num_retained))
    one = lit(1.0)
    train_df = _labelled_vectors(training.rows, [*inputs, one]).withColumn(
        "weight", one
    )
    penalty_features = [
        when(col("id") == index, _REG_PARAM_SCALE).otherwise(0.0)
        for index in range(len(inputs) + 1)
    ]
    penalty_df = train_df.sparkSession.range(len(inputs), numPartitions=1).select(
        lit(0.5),
        assemble_vector(penalty_features),
        lit(4 * learner.penalty / _REG_PARAM_SCALE**2),
    )
    max_iter = min(learner.max_passes, MAX_NEWTON_PASSES)
    newton_model = GeneralizedLinearRegression(
        family="binomial", fitIntercept=False, weightCol="weight", maxIter=max_iter
    ).fit(train_df.union(penalty_df))
    if newton_model.summary.numIterations < max_iter or max_iter == learner.max_passes:
        *coefficients, intercept = newton_model.coefficients.tolist()
        return LogisticWeights(coefficients, intercept)

    # Newton's method can overshoot indefinitely. Fall back to L-BFGS, which is slower but reliable.
    lbfgs_model = LogisticRegression(
        regParam=learner.penalty / training.members,
        standardization=False,
        maxIter=learner.max_passes - max_iter,
        tol=1e-10,
    ).fit(_labelled_vectors(training.rows, inputs))
    return LogisticWeights(
        lbfgs_model.coefficients.toArray().tolist(), lbfgs_model.intercept
    )


def _fit_random_forest(
    learner: RandomForest, training: TrainingSet, inputs: list[Column], seed: int
) -> Classifier:
    vectors_df = _labelled_vectors(training.rows, inputs)
    features_per_node = math.isqrt(len(inputs))
    if _should_use_numpy(learner, training) and can_fit_level_wise(
        learner, features_per_node
    ):
        return fit_random_forest(
            vectors_df,
            training.members,
            training.churners,
            learner,
            features_per_node,
            seed,
        )
    class_weight = balanced_weight(col("label"), training.members, training.churners)
    estimator = RandomForestClassifier(
        numTrees=learner.trees,
        maxDepth=learner.depth,
        featureSubsetStrategy=str(features_per_node),
        weightCol="weight",
        cacheNodeIds=True,
        seed=seed,
    )
    weighted_df = vectors_df.withColumn("weight", class_weight)
    model = estimator.fit(weighted_df)
    if _should_use_numpy(learner, training):
        return flatten(weighted_df.sparkSession, model)
    return MllibClassifier(model)


def _fit_boosting(
    learner: GradientBoosting, training: TrainingSet, inputs: list[Column], seed: int
) -> Classifier:
    vectors_df = _labelled_vectors(training.rows, inputs)
    if _should_use_numpy(learner, training):
        return fit_gradient_boosted_trees(
            vectors_df, training.members, learner, seed, training.packed_tasks
        )
    estimator = GBTClassifier(
        maxIter=learner.trees,
        maxDepth=learner.depth,
        stepSize=learner.learning_rate,
        checkpointInterval=5,
        seed=seed,
    )
    return MllibClassifier(estimator.fit(vectors_df))


def _should_use_numpy(
    learner: RandomForest | GradientBoosting, training: TrainingSet
) -> bool:
    return training.members >= _MANY_MEMBERS and learner.depth <= MAX_DEPTH


def _fit_neural_network(
    learner: MultilayerPerceptron,
    training: TrainingSet,
    inputs: list[Column],
    seed: int,
) -> MllibClassifier:
    """Train with early stopping, validating every `patience` passes and keeping the best weights."""
    train_df, validation_df = split_holdout(training, learner.held_out_fraction, seed)
    spark = train_df.sparkSession
    layers = [len(inputs), *learner.hidden_layers, 2]
    initial_weights = _build_perceptron(spark, layers, seed).model.weights.toArray()
    best_weights, best_loss = None, math.inf
    vectors_df = _labelled_vectors(train_df, inputs)
    with log_loss_of(vectors_df, layers, training.packed_tasks) as objective:
        state = OptimizerState(initial_weights, *objective(initial_weights))
        for completed_passes in range(0, learner.max_passes, learner.patience):
            state = minimize_lbfgs(
                objective,
                state,
                min(learner.patience, learner.max_passes - completed_passes),
            )
            score = churn_probability(inputs, layers, state.weights)
            loss = _log_loss(validation_df.withColumn("score", score))
            if loss > best_loss - _MIN_IMPROVEMENT:
                break
            best_weights, best_loss = state.weights, loss
    return _build_perceptron(spark, layers, seed, best_weights)


def _build_perceptron(
    spark: SparkSession, layers: list[int], seed: int, weights: np.ndarray | None = None
) -> MllibClassifier:
    """Build an MLlib perceptron with the given or random weights, using a zero-iteration fit."""
    estimator = MultilayerPerceptronClassifier(layers=layers, seed=seed, maxIter=0)
    if weights is not None:
        estimator.setInitialWeights(weights)
    dummy_columns = {
        "label": lit(0.0),
        "features": assemble_vector([lit(0.0)] * layers[0]),
    }
    return MllibClassifier(
        estimator.fit(spark.range(1, numPartitions=1).withColumns(dummy_columns))
    )


def split_holdout(
    training: TrainingSet, fraction: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Split by hash into training rows and an exact holdout fraction. Neither split is empty."""
    holdout_size = min(max(1, round(training.members * fraction)), training.members - 1)
    member_hash = xxhash64(lit(f"held out {seed}"), "member_id")
    cutoff = get_nth_smallest(training.rows, member_hash, holdout_size)
    return training.rows.filter(member_hash > cutoff), training.rows.filter(
        member_hash <= cutoff
    )


def _log_loss(scored_df: DataFrame) -> float:
    likelihood = when(col("churn") == 1, col("score")).otherwise(1 - col("score"))
    return scored_df.agg(avg(-log(greatest(likelihood, lit(1e-15))))).first()[0]
