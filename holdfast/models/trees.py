"""Tree ensembles stored as flat arrays for vectorised, level-by-level batch scoring."""

from __future__ import annotations

import sys
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession

from holdfast.models.passes import apply_matrix_udf
from holdfast.session import new_work_dir
from holdfast.sources.folders import Folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TREES_FILE = "trees.json"

# The arrays reserve a slot for every possible node, so their size doubles with each level.
MAX_DEPTH = 10


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Trees of equal depth. The root is node 1, and node n has children 2n and 2n + 1.

    A boosted tree's leaf holds its margin contribution; a forest's leaf holds both class probabilities.
    """

    inputs: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    importances: np.ndarray

    def with_score(self, df: DataFrame, input_columns: Iterable[Column]) -> DataFrame:
        tree_arrays = self.inputs, self.thresholds, self.leaves
        return df.withColumn(
            "score",
            apply_matrix_udf(
                lambda matrix: _predict_probability(matrix, *tree_arrays), input_columns
            ),
        )

    def save(self, folder: Folder) -> None:
        folder.create_json(
            TREES_FILE, {name: array.tolist() for name, array in vars(self).items()}
        )

    @classmethod
    def load(cls, folder: Folder) -> TreeEnsemble:
        return cls(
            **{
                name: np.array(values)
                for name, values in folder.read_json(TREES_FILE).items()
            }
        )


def flatten(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> TreeEnsemble:
    """Convert an MLlib forest to arrays. MLlib only exposes its nodes through the saved model."""
    model_path = new_work_dir(spark, "forest")
    forest.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    table = nodes_df.selectExpr(
        "treeID",
        "id",
        "if(leftChild < 0, 0, leftChild - id) AS to_left",
        "if(rightChild < 0, 0, rightChild - id) AS to_right",
        "bigint(greatest(split.featureIndex, 0)) AS input",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        "impurityStats[0] AS stayers",
        "impurityStats[1] AS churners",
    ).toArrow()
    sorted_table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
    (
        _,
        node_ids,
        left_offsets,
        right_offsets,
        split_features,
        thresholds,
        *class_totals,
    ) = map(np.asarray, sorted_table.columns)

    # A leaf is its own child, so it propagates to the last level. The root also pads unused index 0.
    level = np.flatnonzero(node_ids == 0)[:, None]
    nodes = level
    for _ in range(forest.getMaxDepth()):
        nodes = np.hstack([nodes, level])
        level = np.dstack(
            [level + left_offsets[level], level + right_offsets[level]]
        ).reshape(len(level), -1)
    votes = np.column_stack(class_totals)[level]
    total = votes.sum(axis=-1, keepdims=True)
    np.divide(votes, total, out=votes, where=total != 0)
    importances = forest.featureImportances.toArray()
    return TreeEnsemble(split_features[nodes], thresholds[nodes], votes, importances)


def get_node_indices(
    matrix: np.ndarray,
    split_features: np.ndarray,
    thresholds: np.ndarray,
    member_indices: np.ndarray | None = None,
) -> np.ndarray:
    """Return each member's node index in the level below the splits. Values <= threshold go left."""
    member_indices = (
        np.arange(matrix.shape[1]) if member_indices is None else member_indices
    )
    values = matrix.ravel()
    feature_offsets = split_features * matrix.shape[1]
    node_ids = np.ones_like(member_indices)
    for _ in range(len(split_features).bit_length() - 1):
        flat_indices = feature_offsets.take(node_ids, mode="clip")
        flat_indices += member_indices
        goes_left = values.take(flat_indices, mode="clip") <= thresholds.take(
            node_ids, mode="clip"
        )
        node_ids += node_ids
        node_ids += ~goes_left
    return node_ids - len(split_features)


def _predict_probability(
    matrix: np.ndarray,
    split_features: np.ndarray,
    thresholds: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    raw_predictions = np.zeros((matrix.shape[1], leaves.shape[-1]))
    for *splits, leaf_values in zip(split_features, thresholds, leaves):
        raw_predictions += leaf_values.take(get_node_indices(matrix, *splits), axis=0)
    if raw_predictions.shape[1] == 2:
        return raw_predictions[:, 1] / raw_predictions.sum(axis=1)
    with np.errstate(over="ignore"):
        return 1 - 1 / (1 + np.exp(2 * raw_predictions[:, 0]))
