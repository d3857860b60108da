"""Collocation mining: find phrases whose parts mostly co-occur, wherever the phrase is split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    desc,
    explode,
    lit,
    sequence,
    size,
    split,
    struct,
)

from holdfast.llm.grouping import salted_join, add_salt, collect_salt_bitmask
from holdfast.llm.phrase_counts import PhraseCountConfig, count_phrases
from holdfast.operators.ordering import top_n_per_group

# The score of a phrase whose parts occur nowhere else.
MAX_SCORE = 1_000_000


def mine_collocations(
    documents_df: DataFrame,
    top_n: int = 2000,
    config: PhraseCountConfig = PhraseCountConfig(),
    nested_percent: int = 50,
) -> DataFrame:
    """Return the `top_n` phrases per language, with their `rank` and the language's word count `n`.

    Phrases are scored by `score_phrases`. Ties are broken by count, then by the phrase's bytes. See
    `count_phrases` for how null, empty, long and duplicate texts are handled. A language with no
    frequent phrase produces no rows, as does empty input. Only `lang` and `text` are read.
    """
    counts_df = count_phrases(documents_df, config)
    rank_order = [desc("score"), desc("a"), "phrase"]
    ranked_df = top_n_per_group(
        score_phrases(counts_df, nested_percent), ["lang"], rank_order, top_n
    )
    totals_df = counts_df.filter(col("words") == 0).select(
        "lang", col("count").alias("n")
    )
    return ranked_df.join(totals_df, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def score_phrases(counts_df: DataFrame, nested_percent: int = 50) -> DataFrame:
    """Return `lang`, `phrase`, its count `a`, and `l`, `r` and `score` of its lowest-scoring split.

    A split into parts that occur l and r times scores `MAX_SCORE` * a * a / (l * r), rounded down
    in exact arithmetic. Ties go to the first split. A phrase is dropped if any single longer phrase
    containing it has at least `nested_percent` percent of its count.
    """
    phrases_df = counts_df.filter(col("words") > 1).select(
        "lang", split("phrase", " ").alias("spelled"), col("count").alias("a")
    )
    extensions_df = _max_extension_counts(phrases_df)
    is_standalone = col("longer").isNull() | (
        100 * col("longer") < nested_percent * col("a")
    )
    standalone_df = (
        phrases_df.join(extensions_df, ["lang", "spelled"], "left")
        .filter(is_standalone)
        .drop("longer")
    )

    phrase_count, left_count, right_count = (
        col(name).cast("decimal(19, 0)") for name in ("a", "l", "r")
    )
    score = call_function(
        "div", phrase_count * phrase_count * MAX_SCORE, left_count * right_count
    ).alias("score")
    splits_df = standalone_df.withColumn(
        "cut", explode(sequence(lit(1), size("spelled") - 1))
    )
    split_pos = col("cut")
    splits_df = _join_side_count(
        splits_df, F.slice("spelled", 1, split_pos), "l", counts_df
    )
    splits_df = _join_side_count(
        splits_df, F.slice("spelled", split_pos + 1, size("spelled")), "r", counts_df
    )
    return (
        splits_df.groupBy("lang", array_join("spelled", " ").alias("phrase"), "a")
        .agg(F.min(struct(score, "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )


def _max_extension_counts(phrases_df: DataFrame) -> DataFrame:
    """Return, for each subphrase, the highest count of any longer phrase that contains it.

    A phrase is never more frequent than its subphrases, so one-word extensions suffice.
    """
    subphrase_len = size("spelled") - 1
    subphrase = explode(
        array(
            F.slice("spelled", 1, subphrase_len), F.slice("spelled", 2, subphrase_len)
        )
    )
    subphrases_df = phrases_df.filter(subphrase_len > 1).withColumn(
        "spelled", subphrase
    )
    return subphrases_df.groupBy("lang", "spelled").agg(F.max("a").alias("longer"))


def _join_side_count(
    splits_df: DataFrame, words: Column, output_col: str, counts_df: DataFrame
) -> DataFrame:
    """Add the count of one side of each split. Common words skew the join, so it is salted."""

    def make_join_key(phrase: Column) -> Column:
        return struct("lang", phrase.alias("phrase")).alias("part")

    salted_df = add_salt(
        splits_df.select("*", make_join_key(array_join(words, " "))), "spelled"
    )
    lookup_df = counts_df.select(
        make_join_key(col("phrase")), col("count").alias(output_col)
    )
    side_counts_df = (
        salted_df.groupBy("part").agg(collect_salt_bitmask()).join(lookup_df, "part")
    )
    return salted_join(salted_df, side_counts_df, "part").drop("part", "salt")
