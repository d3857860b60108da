"""Fitted classifier types with a common interface for scoring and persistence."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit

from holdfast.models.trees import TREES_FILE, TreeEnsemble
from holdfast.sources.folders import Folder

_WEIGHTS_FILE = "weights.json"
_MLLIB_FOLDER = "classifier"


def assemble_vector(inputs: Iterable[Column]) -> Column:
    return array_to_vector(array(*inputs))


@dataclass(frozen=True)
class LogisticWeights:
    """A logistic model scored with column arithmetic, inside the scan's whole-stage codegen."""

    coefficients: Sequence[float]
    intercept: float

    def with_score(self, df: DataFrame, inputs: Iterable[Column]) -> DataFrame:
        terms = (
            value * weight
            for value, weight in zip(inputs, self.coefficients, strict=True)
        )
        return df.withColumn("score", 1 / (1 + exp(-sum(terms, lit(self.intercept)))))

    def save(self, folder: Folder) -> None:
        folder.create_json(_WEIGHTS_FILE, asdict(self))


@dataclass(frozen=True)
class MllibClassifier:
    """A wrapper for an MLlib random forest, gradient-boosted trees or neural network model."""

    model: Transformer

    @property
    def importances(self) -> np.ndarray:
        return self.model.featureImportances.toArray()

    def with_score(self, df: DataFrame, inputs: Iterable[Column]) -> DataFrame:
        predictions_df = self.model.transform(
            df.withColumn("features", assemble_vector(inputs))
        )
        return predictions_df.select(
            *df.columns, vector_to_array("probability")[1].alias("score")
        )

    def save(self, folder: Folder) -> None:
        PipelineModel([self.model]).save(folder.path(_MLLIB_FOLDER))


Classifier = LogisticWeights | MllibClassifier | TreeEnsemble


def load_classifier(folder: Folder) -> Classifier:
    """Load the classifier saved in `folder`."""
    file_names = folder.names_in(".")
    if TREES_FILE in file_names:
        return TreeEnsemble.load(folder)
    if _WEIGHTS_FILE in file_names:
        return LogisticWeights(**folder.read_json(_WEIGHTS_FILE))
    return MllibClassifier(*PipelineModel.load(folder.path(_MLLIB_FOLDER)).stages)
