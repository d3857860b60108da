import pytest
from pyspark.sql.functions import desc

from holdfast.operators.members import class_distribution
from holdfast.operators.splits import (
    split_members,
    with_class_weights,
    with_sides,
    with_stratified_folds,
)
from holdfast.queries.members import stratified_folds, temporal_split
from tests.building import make_df
from tests.comparing import assert_rows_equal

LABEL_SCHEMA = "member_id bigint, churn int"


def test_split_ignores_day_of_month_and_sorts_null_signups_first(spark):
    signups = ["2025-01-20", "2024-12-31", "2025-03-28", "2025-03-02", None]
    members = make_df(
        spark, [(n, 0, day, 0) for n, day in enumerate(signups, start=1)], "members"
    )
    split_df = split_members(members, 0.2).select(
        "split_position", "member_id", "split"
    )
    expected_train = [
        (1, 5, "train"),
        (2, 2, "train"),
        (3, 1, "train"),
        (4, 3, "train"),
    ]
    assert_rows_equal(split_df, [*expected_train, (5, 4, "test")])


def test_split_cutoff_avoids_floating_point_error(spark):
    """In double precision, 90 * (1 - 0.3) is just under 63."""
    members = make_df(spark, [(n, 0, None, 0) for n in range(90)], "members")
    assert split_members(members, 0.3).where("split = 'train'").count() == 63


@pytest.mark.parametrize(
    ("count", "test_fraction", "id_type"),
    [
        (40, 0.2, "bigint"),
        (40, 0.25, "bigint"),
        (40, 0.9, "string"),
        (1, 0.2, "bigint"),
        (0, 0.2, "bigint"),
    ],
)
def test_train_test_assignment_matches_fully_sorted_split(
    spark, count, test_fraction, id_type
):
    signups = ["2025-03-28", None, "2024-12-31", "2025-01-20"]
    members = make_df(
        spark, [(n, 0, signups[n % 4], 0) for n in range(count)], "members"
    )
    members = members.withColumn("member_id", members.member_id.cast(id_type))
    expected_df = split_members(members, test_fraction).drop("split_position")
    assert_rows_equal(
        with_sides(expected_df.drop("split"), test_fraction), expected_df.collect()
    )


def test_class_names_are_unchanged_when_churn_is_majority_class(spark):
    labelled = make_df(spark, [(1, 1), (2, 1), (3, 1), (4, 0)], LABEL_SCHEMA)
    assert_rows_equal(
        class_distribution(labelled), [(1, "Churn", 3, 0.75), (0, "No Churn", 1, 0.25)]
    )


def test_single_class_has_weight_one(spark):
    weighted = with_class_weights(make_df(spark, [(1, 1), (2, 1)], LABEL_SCHEMA))
    assert_rows_equal(weighted, [(1, 1, 1.0), (2, 1, 1.0)])


def test_stratified_folds_cover_training_set_evenly(spark, sample_tables, many_ranges):
    folds = stratified_folds(spark, sample_tables).toPandas()
    train = temporal_split(spark, sample_tables).where("split = 'train'").toPandas()
    assert sorted(folds.member_id) == sorted(train.member_id)
    for subset in (folds, folds[folds.churn == 0], folds[folds.churn == 1]):
        fold_sizes = subset.fold.value_counts()
        assert sorted(fold_sizes.index) == [0, 1, 2, 3, 4]
        assert fold_sizes.max() - fold_sizes.min() <= 1


def test_folds_depend_on_seed_but_not_on_row_order_or_partitioning(spark):
    train = make_df(spark, [(n, int(n % 7 == 0)) for n in range(203)], LABEL_SCHEMA)

    def assign_folds(df, seed):
        return [
            row.fold for row in sorted(with_stratified_folds(df, 5, seed).collect())
        ]

    assert assign_folds(train, 42) == assign_folds(
        train.orderBy(desc("member_id")).repartition(3), 42
    )
    assert assign_folds(train, 42) != assign_folds(train, 43)
