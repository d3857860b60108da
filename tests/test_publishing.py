"""Tests for call lists and model promotion based on a published model bundle."""

import pytest
from pyspark.sql.functions import col

from holdfast.models.churn_model import ChurnModel
from holdfast.models.examples import LabelledDataset
from holdfast.plans import modelling, promotion
from holdfast.settings import Logistic, Settings
from holdfast.sources.store import Store
from tests.building import make_df
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize(("flipped", "winner"), [(0, "current"), (1, "candidate")])
def test_candidate_is_promoted_only_if_strictly_better(
    spark, tmp_path, flipped, winner
):
    schema = (
        "member_id bigint, signup_month int, signup_year int, signal int, churn int"
    )
    features_df = make_df(
        spark, [(n, 1, 2025, n % 2, n % 2) for n in range(20)], schema
    )
    modelling.publish_model(
        LabelledDataset(features_df, 0.2), Logistic(), tmp_path, Settings()
    )

    updated_dataset = LabelledDataset(
        features_df.withColumn("churn", (col("churn") + flipped) % 2), 0.5
    )
    store = promotion.retrain_and_promote(
        updated_dataset, Logistic(), tmp_path, Settings()
    )
    assert_rows_equal(
        store.read(promotion.PROMOTION_DECISION),
        [
            ("current", 16, 4, 2, 1.0 - flipped, winner == "current"),
            ("candidate", 10, 4, 2, 1.0, winner == "candidate"),
        ],
    )
    (coefficient,) = ChurnModel.load(Store(spark, tmp_path)).classifier.coefficients
    assert (coefficient < 0) == flipped
