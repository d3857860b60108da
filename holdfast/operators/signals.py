"""Association of churn with each word in visited pages and each diagnosis code in claims."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bool_or,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sqrt,
    transform,
    try_divide,
)

from holdfast.functions.metrics import to_wide_decimal
from holdfast.functions.shaping import alias_columns
from holdfast.operators.content import PAGE_TEXTS
from holdfast.operators.frames import union_by_name
from holdfast.session import broadcast_if_small, materialize, shuffle_partitions

# Target text size per task, and the maximum size of one member's pages to concatenate into a row.
_BYTES_PER_TASK = 32 * 2**20
_BYTES_PER_READER = 2**20

# Per-row overhead of a visit or claim, excluding its text.
_ROW_BYTES = 40


def member_signals(
    members: DataFrame, visits: DataFrame, claims: DataFrame
) -> DataFrame:
    """Join unique members to their `signals` arrays, one row per array with its `signal_kind`.

    Words are lowercased runs of letters from the page text of visits with a URL. Signals are
    binary, so each appears exactly once across a member's arrays.

    The partition count scales with the text size. Pages are partitioned by member and then
    tokenized, which avoids shuffling words. Skewed members with too much text are instead spread
    across all partitions and get one array per word. The partition count for codes scales with the
    size of the claims.
    """
    pages = visits.dropna(subset=["member_id", "url"]).select(
        "member_id", concat_ws(" ", *PAGE_TEXTS).alias("text")
    )
    member_sizes = materialize(pages.groupBy("member_id").agg(_size("text")))
    is_skewed = col("size") > _BYTES_PER_READER
    total_bytes, has_skew = member_sizes.agg(F.sum("size"), bool_or(is_skewed)).first()
    num_partitions = _estimate_num_partitions(visits.sparkSession, total_bytes)

    def build_signal_rows(df: DataFrame, kind: str, signals: Column) -> DataFrame:
        signal_cols = alias_columns({"signal_kind": kind, "signals": signals})
        return df.join(members, "member_id").select(*members.columns, *signal_cols)

    signal_dfs = [
        build_signal_rows(_member_codes(claims), "icd_code", array("icd_code"))
    ]
    if has_skew:
        skewed_members = broadcast_if_small(
            member_sizes.filter(is_skewed).select("member_id")
        )
        words = _explode_member_words(
            pages.join(skewed_members, "member_id", "left_semi"), num_partitions
        )
        signal_dfs.append(build_signal_rows(words, "word", array("word")))
        pages = pages.join(skewed_members, "member_id", "left_anti")
    concatenated_text = array_join(collect_set("text"), " ").alias("text")
    member_texts = (
        pages.repartition(num_partitions, "member_id")
        .groupBy("member_id")
        .agg(concatenated_text)
    )
    return union_by_name(
        build_signal_rows(member_texts, "word", _extract_distinct_words()), *signal_dfs
    )


def screen_signals(
    labelled_df: DataFrame, visits: DataFrame, claims: DataFrame
) -> DataFrame:
    """Compute churn rates with and without each word or code, and its correlation with churn.

    No minimum frequency is applied.
    """
    labels = labelled_df.select("member_id", "churn")
    total_members, total_churners = labels.agg(
        count("*"), count_if(col("churn") == 1)
    ).first()
    member_count = col("member_count")
    churners = col("churners")
    scaled_covariance = (
        to_wide_decimal(churners) * total_members
        - to_wide_decimal(member_count) * total_churners
    ).cast("double")
    scaled_variance_product = (
        member_count
        * float(total_churners * (total_members - total_churners))
        * (total_members - member_count)
    )
    return (
        member_signals(labels, visits, claims)
        # A plain explode would tokenize the text a second time to check for empty arrays.
        .select("churn", "signal_kind", explode_outer("signals").alias("signal"))
        .filter(col("signal").isNotNull())
        .groupBy("signal_kind", "signal")
        .agg(count("*").alias("member_count"), F.sum("churn").alias("churners"))
        .withColumns(
            {
                "churn_rate": churners / member_count,
                "other_churn_rate": try_divide(
                    total_churners - churners, total_members - member_count
                ),
                "correlation": try_divide(
                    scaled_covariance, sqrt(scaled_variance_product)
                ),
            }
        )
    )


def _size(text: str) -> Column:
    return F.sum(octet_length(text) + _ROW_BYTES).alias("size")


def _estimate_num_partitions(spark: SparkSession, size: int | None) -> int:
    return max(shuffle_partitions(spark), math.ceil((size or 0) / _BYTES_PER_TASK))


def _member_codes(claims: DataFrame) -> DataFrame:
    """Deduplicate each member's diagnosis codes, then repartition by member.

    Claims compress so well that a partition sized by compressed bytes would hold millions of rows.
    """
    codes = claims.select("member_id", "icd_code").dropna()
    num_partitions = _estimate_num_partitions(
        claims.sparkSession, codes.agg(_size("icd_code")).first()[0]
    )
    return (
        codes.repartition(num_partitions, *codes.columns)
        .distinct()
        .repartition(num_partitions, "member_id")
    )


def _extract_distinct_words() -> Column:
    tokens = array_distinct(regexp_extract_all("text", lit(r"\p{L}+"), 0))
    return array_distinct(transform(tokens, lower))


def _explode_member_words(pages: DataFrame, num_partitions: int) -> DataFrame:
    distinct_pages = pages.repartition(num_partitions, "member_id", "text").distinct()
    return distinct_pages.select(
        "member_id", explode(_extract_distinct_words()).alias("word")
    ).distinct()
