"""Train/test splits and cross-validation folds for labelled members."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when, xxhash64

from holdfast.functions.metrics import balanced_weight
from holdfast.functions.shaping import explode_rows
from holdfast.operators.members import labelled_members, with_cohort
from holdfast.operators.ordering import number_rows, get_nth_smallest
from holdfast.session import materialize

TRAIN, TEST = "train", "test"

_UNKNOWN_COHORT = -(2**31)


def in_train() -> Column:
    return col("split") == TRAIN


def in_test() -> Column:
    return col("split") == TEST


def temporal_split(cohorts: DataFrame, test_fraction: float) -> DataFrame:
    """Add `split_position` and `split`, assigning the latest signups to the test set.

    Members are ordered by `signup_year`, `signup_month` (0, meaning unknown, comes first) and id.
    The day is ignored, and the split boundary may fall within a month.
    """
    numbered_df, member_count = with_split_position(cohorts)
    return _assign_split(
        numbered_df, col("split_position") <= _train_size(member_count, test_fraction)
    )


def with_split_position(cohorts: DataFrame) -> tuple[DataFrame, int]:
    """Add the `split_position` used by `temporal_split`. Also return the member count."""
    return number_rows(cohorts, [_cohort_index(), "member_id"], "split_position")


def with_sides(cohorts: DataFrame, test_fraction: float) -> DataFrame:
    """Materialize members and add the same `split` as `temporal_split`, without `split_position`.

    Member ids must be unique. Counts per signup month identify the month containing the split
    boundary. Only that month's ids are sorted, and the full rows are not shuffled.
    """
    df, cohort = materialize(cohorts), _cohort_index()
    cohort_sizes = dict(df.groupBy(cohort).count().collect())
    remaining_train_size = _train_size(sum(cohort_sizes.values()), test_fraction)
    for month, size in sorted(cohort_sizes.items()):
        if remaining_train_size < size:
            first_test_id = get_nth_smallest(
                df.filter(cohort == month), "member_id", remaining_train_size + 1
            )
            is_before_boundary = (cohort == month) & (col("member_id") < first_test_id)
            return _assign_split(df, (cohort < month) | is_before_boundary)
        remaining_train_size -= size
    return _assign_split(df, lit(True))


def split_members(members: DataFrame, test_fraction: float) -> DataFrame:
    """Return the labelled members of a raw label table, with their cohort and split."""
    return temporal_split(with_cohort(labelled_members(members)), test_fraction)


def split_summary(split_df: DataFrame) -> DataFrame:
    """Return the size and churn rate of the train, test and combined sets; always three rows."""
    split_filters = {TRAIN: in_train(), TEST: in_test(), "all": lit(True)}
    is_churner = col("churn") == 1
    counts = split_df.agg(
        *(
            count_if(in_split).alias(f"{split}_members")
            for split, in_split in split_filters.items()
        ),
        *(
            count_if(in_split & is_churner).alias(f"{split}_churners")
            for split, in_split in split_filters.items()
        ),
    )
    return counts.select(
        explode_rows(
            {
                "split": split,
                "member_count": col(f"{split}_members"),
                "churners": col(f"{split}_churners"),
                "churn_rate": try_divide(f"{split}_churners", f"{split}_members"),
            }
            for split in split_filters
        )
    )


def with_class_weights(train_df: DataFrame) -> DataFrame:
    """Add a balanced class `weight` so that both classes contribute equally to training."""
    member_count, churner_count = train_df.agg(
        count("*"), count_if(col("churn") == 1)
    ).first()
    return train_df.withColumn(
        "weight", balanced_weight(col("churn"), member_count, churner_count)
    )


def with_stratified_folds(train_df: DataFrame, num_folds: int, seed: int) -> DataFrame:
    """Add a `fold` such that fold sizes differ by at most one, per class and overall.

    Each class is ordered by a seeded hash of the id and assigned to folds round-robin, with the
    second class continuing where the first ended. The result is independent of input order and
    partitioning.
    """
    sort_order = ["churn", xxhash64(lit(seed), "member_id"), "member_id"]
    numbered_df, _ = number_rows(train_df, sort_order, "fold")
    return numbered_df.withColumn("fold", ((col("fold") - 1) % num_folds).cast("int"))


def _cohort_index() -> Column:
    month_index = col("signup_year") * 12 + col("signup_month")
    return when(col("signup_month") > 0, month_index).otherwise(_UNKNOWN_COHORT)


def _train_size(member_count: int, test_fraction: float) -> int:
    return math.floor(member_count * (1 - Fraction(str(test_fraction))))


def _assign_split(df: DataFrame, is_train: Column) -> DataFrame:
    return df.withColumn("split", when(is_train, TRAIN).otherwise(TEST))
