"""Training data: labelled datasets, feature columns, and training set statistics."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, stddev_pop

from holdfast.functions.shaping import alias_columns
from holdfast.operators.members import has_label
from holdfast.operators.splits import in_test, in_train, with_sides
from holdfast.session import materialize

# The ID, label, treatment, and split and storage keys. Every other column is a feature.
NON_FEATURE_COLUMNS = (
    "member_id",
    "churn",
    "outreach",
    "signup_month",
    "signup_year",
    "bucket",
)

# A fit makes hundreds of passes, so tasks should amortise launch overhead yet still fit in memory.
_MAX_ROWS_PER_TASK = 150_000

# Rows packed into matrices need far less memory and time, so a task can hold more of them.
_MAX_PACKED_ROWS_PER_TASK = 1_000_000

# Merging one more task result costs about as much as processing this many rows, so the task count
# grows with the square root of the row count.
_MIN_ROWS_PER_MERGE = 225

# A standard deviation this small relative to the mean is floating-point error on a constant column.
_EPSILON = 1e-12

# Maps each feature to its mean and scale. Both are None if the training set is empty.
Scaling = Mapping[str, Sequence[float | None]]


class MissingClassError(ValueError):
    """Raised when a split does not contain both churners and non-churners."""


def require_both_classes(split_name: str, num_members: int, num_churners: int) -> None:
    if not 0 < num_churners < num_members:
        raise MissingClassError(
            f"the {split_name} side needs both classes, but {num_churners} of its {num_members} members churned"
        )


def get_input_names(features: DataFrame) -> tuple[str, ...]:
    """Return the model input column names of a feature table, in column order."""
    return tuple(name for name in features.columns if name not in NON_FEATURE_COLUMNS)


def build_input_columns(
    input_names: Sequence[str], scaling: Scaling | None = None
) -> dict[str, Column]:
    """Cast the input columns to double, and standardise them if `scaling` is given."""
    columns = {name: col(name).cast("double") for name in input_names}
    if scaling is None:
        return columns
    return {
        name: (column - scaling[name][0]) / scaling[name][1]
        for name, column in columns.items()
    }


@dataclass(frozen=True)
class PartitionLayout:
    """Policy for partitioning training rows across tasks.

    Every task returns a model-sized result on each pass, regardless of its row count. So at most
    `most_small_tasks` tasks may be as small as `fewest_rows`; more are added once those are full.
    """

    fewest_rows: int = 1_000
    most_small_tasks: int = 8

    def tasks(self, num_rows: int) -> int:
        efficient_tasks = min(
            num_rows // self.fewest_rows, math.isqrt(num_rows // _MIN_ROWS_PER_MERGE)
        )
        return max(
            1,
            min(efficient_tasks, self.most_small_tasks),
            math.ceil(num_rows / _MAX_ROWS_PER_TASK),
        )


def repartition_deterministically(
    df: DataFrame, layout: PartitionLayout = PartitionLayout()
) -> DataFrame:
    """Repartition by `member_id`, sort within partitions, and materialise the result.

    MLlib samples random numbers per partition, so this makes seeded fits reproducible on any cluster.
    """
    num_partitions = layout.tasks(df.count())
    return materialize(
        df.repartition(num_partitions, "member_id").sortWithinPartitions("member_id")
    )


@dataclass(frozen=True)
class TrainingSet:
    """Training rows for one fit, with class counts and scaling computed from those rows only."""

    rows: DataFrame
    inputs: Sequence[str]
    members: int
    churners: int
    scaling: Scaling
    layout: PartitionLayout = PartitionLayout()
    fits_at_once: int = 1

    @classmethod
    def of(cls, df: DataFrame, input_names: Sequence[str]) -> TrainingSet:
        """Repartition and materialise labelled rows, then compute their statistics."""
        return cls.measure(
            repartition_deterministically(
                df.select("member_id", "churn", *input_names)
            ),
            input_names,
        )

    @classmethod
    def measure(cls, df: DataFrame, input_names: Sequence[str]) -> TrainingSet:
        """Compute class counts and scaling. The scale is the population stddev, or 1 if constant."""
        num_members, num_churners, means, stddevs = df.agg(
            count("*"),
            count_if(col("churn") == 1),
            array(*map(avg, input_names)),
            array(*map(stddev_pop, input_names)),
        ).first()
        scaling = {
            name: [
                mean,
                1.0 if num_members and stddev <= abs(mean) * _EPSILON else stddev,
            ]
            for name, mean, stddev in zip(input_names, means, stddevs)
        }
        return cls(df, input_names, num_members, num_churners, scaling)

    def in_layout(self, layout: PartitionLayout) -> TrainingSet:
        """Return this training set in `layout`, repartitioning only if the layout differs."""
        if layout == self.layout:
            return self
        return replace(
            self, rows=repartition_deterministically(self.rows, layout), layout=layout
        )

    @property
    def packed_tasks(self) -> int:
        """Task count for a matrix pass: this fit's share of the cores, or more if the rows need it."""
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return math.ceil(
            max(num_cores / self.fits_at_once, self.members / _MAX_PACKED_ROWS_PER_TASK)
        )

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.churners < self.members


class LabelledDataset:
    """The labelled rows of a feature table, split into train and test sets by signup cohort."""

    def __init__(self, features: DataFrame, test_fraction: float) -> None:
        self.inputs = get_input_names(features)
        self.rows = with_sides(features.filter(has_label()), test_fraction)

    @cached_property
    def train(self) -> TrainingSet:
        return TrainingSet.of(self.rows.filter(in_train()), self.inputs)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(in_test())

    def unscaled(self) -> DataFrame:
        """Return each member's split, label and unscaled features."""
        return self.rows.select(
            "member_id",
            "split",
            "churn",
            *alias_columns(build_input_columns(self.inputs)),
        )

    def standardised(self) -> DataFrame:
        """Return each member's split and features, standardised with training set statistics."""
        scaling = TrainingSet.measure(self.rows.filter(in_train()), self.inputs).scaling
        return self.rows.select(
            "member_id",
            "split",
            *alias_columns(build_input_columns(self.inputs, scaling)),
        )

    def require_both_classes(self) -> None:
        """Fail fast if either split lacks a class, as models could not be trained or compared."""
        require_both_classes("training", self.train.members, self.train.churners)
        test_counts = self.test.agg(count("*"), count_if(col("churn") == 1)).first()
        require_both_classes("test", *test_counts)
