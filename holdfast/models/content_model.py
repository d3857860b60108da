"""A churn model that combines member features with the words they read and their diagnosis codes.

Each word and code in the training set is a separate feature, so members are sparse vectors.
Only the vocabulary and one weight per entry are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    flatten,
    lit,
    nvl,
    size,
    unwrap_udt,
)

from holdfast.models.classifiers import assemble_vector
from holdfast.models.examples import (
    Scaling,
    TrainingSet,
    build_input_columns,
    repartition_deterministically,
    require_both_classes,
)
from holdfast.operators.signals import member_signals
from holdfast.settings import Logistic
from holdfast.sources.folders import Folder
from holdfast.sources.store import Transaction, Store

CONTENT_MODEL = "content_model"

# Maps each signal kind to the array column that holds a member's signals of that kind.
SIGNAL_COLUMNS = {"word": "words", "icd_code": "codes"}

_MAX_VOCAB_SIZE = 2**31 - 1
_METADATA_FILE = "inputs.json"
_PIPELINE_FOLDER = "pipeline"


def with_signals(
    features: DataFrame, visits: DataFrame, claims: DataFrame
) -> DataFrame:
    """Add each member's distinct `words` and `codes` to a feature table."""
    signals_df = member_signals(features.select("member_id"), visits, claims)
    joined_df = features
    for kind, name in SIGNAL_COLUMNS.items():
        signals_by_member = signals_df.filter(col("signal_kind") == kind).groupBy(
            "member_id"
        )
        signal_lists_df = signals_by_member.agg(
            flatten(collect_list("signals")).alias(name)
        )
        joined_df = joined_df.join(signal_lists_df, "member_id", "left")
    return joined_df.withColumns(
        {name: nvl(name, array()) for name in SIGNAL_COLUMNS.values()}
    )


@dataclass(frozen=True)
class ContentModel:
    """A count vectorizer and logistic regression pipeline, with its input names and scaling."""

    inputs: Sequence[str]
    scaling: Scaling
    pipeline: PipelineModel

    @classmethod
    def fit(
        cls, train_df: DataFrame, inputs: Sequence[str], learner: Logistic
    ) -> ContentModel:
        """Fit the vocabulary, scaling and weights using only labelled rows from `with_signals`."""
        training_set = TrainingSet.measure(
            repartition_deterministically(train_df), inputs
        )
        require_both_classes("training", training_set.members, training_set.churners)
        scaled_df = _with_scaled_inputs(training_set.rows, inputs, training_set.scaling)
        vectorizers = [
            CountVectorizer(
                inputCol=name, outputCol=f"known_{name}", vocabSize=_MAX_VOCAB_SIZE
            ).fit(scaled_df)
            for name in SIGNAL_COLUMNS.values()
            if not scaled_df.filter(size(name) > 0).isEmpty()
        ]
        vector_cols = [
            "scaled",
            *(vectorizer.getOutputCol() for vectorizer in vectorizers),
        ]
        feature_stages = [
            VectorSizeHint(
                inputCol="scaled", size=len(inputs), handleInvalid="optimistic"
            ),
            *vectorizers,
            VectorAssembler(inputCols=vector_cols, outputCol="features"),
        ]
        classifier = LogisticRegression(
            labelCol="churn",
            regParam=learner.penalty / training_set.members,
            standardization=False,
            maxIter=learner.max_passes,
            tol=1e-9,
        ).fit(PipelineModel(feature_stages).transform(scaled_df))
        return cls(
            list(inputs),
            training_set.scaling,
            PipelineModel([*feature_stages, classifier]),
        )

    def score(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return each member's `passthrough_cols`, in-vocabulary signal counts and churn risk."""
        scored_df = self.pipeline.transform(
            _with_scaled_inputs(df, self.inputs, self.scaling)
        )

        def count_nonzeros(name: str) -> Column:
            count = (
                size(unwrap_udt(name).indices) if name in scored_df.columns else lit(0)
            )
            return count.cast("long").alias(name)

        known_counts = (
            count_nonzeros(f"known_{name}") for name in SIGNAL_COLUMNS.values()
        )
        probability = vector_to_array("probability")[1].alias("churn_probability")
        return scored_df.select(
            "member_id", *passthrough_cols, *known_counts, probability
        )

    def save(self, transaction: Transaction) -> None:
        """Publish the weights, vocabulary, scaling and input names atomically."""
        bundle = Folder(
            transaction.store.spark, transaction.replace_files(CONTENT_MODEL)
        )
        self.pipeline.save(bundle.path(_PIPELINE_FOLDER))
        bundle.create_json(
            _METADATA_FILE, {"inputs": self.inputs, "scaling": self.scaling}
        )

    @classmethod
    def load(cls, store: Store) -> ContentModel:
        bundle = Folder(store.spark, *store.paths(CONTENT_MODEL))
        pipeline = PipelineModel.load(bundle.path(_PIPELINE_FOLDER))
        return cls(pipeline=pipeline, **bundle.read_json(_METADATA_FILE))


def _with_scaled_inputs(
    df: DataFrame, inputs: Sequence[str], scaling: Scaling
) -> DataFrame:
    return df.withColumn(
        "scaled", assemble_vector(build_input_columns(inputs, scaling).values())
    )
