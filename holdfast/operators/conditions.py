"""Derive member conditions from claims. Diagnosis codes are always matched exactly."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, explode, when

from holdfast.operators.totals import drop_null_member_ids
from holdfast.session import broadcast_if_small


def condition_history(claims: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Return the claim count and first and last diagnosis dates per member and condition."""
    code = col("icd_code")
    condition_names = array(
        *(when(code == icd, name) for name, icd in conditions.items())
    )
    return (
        drop_null_member_ids(claims)
        .filter(code.isin(*conditions.values()))
        .withColumn("condition_name", explode(condition_names.cast("array<string>")))
        .filter(col("condition_name").isNotNull())
        .groupBy("member_id", "condition_name")
        .agg(
            count("*").alias("claim_count"),
            F.min("diagnosis_date").alias("first_diagnosis"),
            F.max("diagnosis_date").alias("last_diagnosis"),
        )
    )


def member_conditions(claims: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Return one `(member_id, condition_name)` row for each condition a member has."""
    return condition_history(claims, conditions).select("member_id", "condition_name")


def custom_condition_claims(claims: DataFrame, condition_codes: DataFrame) -> DataFrame:
    """Count claims and distinct codes per member and condition, using user-defined code groups."""
    code_groups = (
        condition_codes.select("condition_name", "icd_code").dropna().distinct()
    )
    return (
        drop_null_member_ids(claims)
        .join(broadcast_if_small(code_groups), "icd_code")
        .groupBy("member_id", "condition_name")
        .agg(
            count("*").alias("claim_count"),
            count_distinct("icd_code").alias("distinct_codes"),
        )
    )
