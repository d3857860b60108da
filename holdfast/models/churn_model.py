"""A fitted classifier bundled with the metadata needed for inference."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from holdfast.functions.metrics import tuned_prediction
from holdfast.models.classifiers import Classifier, load_classifier
from holdfast.models.examples import Scaling, build_input_columns
from holdfast.sources.folders import Folder
from holdfast.sources.store import Transaction, Store

MODEL_BUNDLE = "model"

_METADATA_FILE = "bundle.json"
_METADATA_FIELDS = ("name", "inputs", "scaling", "threshold")


@dataclass(frozen=True)
class ChurnModel:
    """A classifier with its ordered input names, optional scaling and optional tuned threshold."""

    name: str
    inputs: Sequence[str]
    scaling: Scaling | None
    classifier: Classifier
    threshold: float | None = None

    def score(self, features: DataFrame) -> DataFrame:
        """Add `model_name` and `score`, the churn probability. Inputs are resolved by name."""
        missing_cols = [name for name in self.inputs if name not in features.columns]
        if missing_cols:
            raise ValueError(
                f"the features lack these model inputs: {', '.join(missing_cols)}"
            )
        inputs = build_input_columns(self.inputs, self.scaling).values()
        scored_df = self.classifier.with_score(features, inputs)
        return scored_df.withColumn("model_name", lit(self.name))

    def classify(self, features: DataFrame) -> DataFrame:
        """Return each member's churn probability and the prediction at the tuned threshold."""
        if self.threshold is None:
            raise ValueError(f"{self.name} has no tuned threshold")
        return self.score(features).select(
            "member_id",
            col("score").alias("churn_probability"),
            lit(self.threshold).alias("optimal_threshold"),
            tuned_prediction(col("score"), self.threshold).alias("churn_prediction"),
        )

    def save(self, transaction: Transaction) -> None:
        """Replace the store's model, publishing all its files atomically as one bundle."""
        bundle = Folder(
            transaction.store.spark, transaction.replace_files(MODEL_BUNDLE)
        )
        self.classifier.save(bundle)
        bundle.create_json(
            _METADATA_FILE, {name: getattr(self, name) for name in _METADATA_FIELDS}
        )

    @classmethod
    def load(cls, store: Store) -> ChurnModel:
        """Load the latest model saved in `store`. The training data is not required."""
        bundle = Folder(store.spark, *store.paths(MODEL_BUNDLE))
        return cls(
            classifier=load_classifier(bundle), **bundle.read_json(_METADATA_FILE)
        )
