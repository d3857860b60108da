"""Categorize web visits by matching keywords against the page title and description."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    contains,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    trunc,
    when,
)

from holdfast.functions.text import (
    fold_case,
    matches_any,
    contains_any_keyword,
    to_search_bytes,
)
from holdfast.operators.frames import union_by_name
from holdfast.operators.keyword_index import find_keyword_occurrences
from holdfast.session import BROADCAST_BYTES, materialize
from holdfast.settings import FeatureSettings

PAGE_TEXTS = ("title", "description")

# Up to this many keywords, one substring search per keyword is faster than probing an index.
MAX_PLAIN_SEARCHES = 100

# 2**14 sketch registers keep the standard error of a distinct count near 0.8%.
_REACH_SKETCH_PRECISION = 14


def with_category_flags(
    visits: DataFrame, keywords: Mapping[str, Sequence[str]], regex: bool = False
) -> tuple[DataFrame, dict[str, str]]:
    """Add one boolean column per category. Also return each category's column name."""
    text_cols = [col(name) for name in PAGE_TEXTS]
    flag_names = {
        category: f"_mentions_{index}" for index, category in enumerate(keywords)
    }
    if regex:
        flag_exprs = {
            flag_names[name]: matches_any(text_cols, words)
            for name, words in keywords.items()
        }
        return visits.withColumns(flag_exprs), flag_names

    page = to_search_bytes(
        text_cols, (word for words in keywords.values() for word in words)
    )
    flag_exprs = {
        flag_names[name]: contains_any_keyword(col("_page"), words)
        for name, words in keywords.items()
    }
    return (
        visits.withColumn("_page", page).withColumns(flag_exprs).drop("_page"),
        flag_names,
    )


def tag_visits(
    visits: DataFrame, keywords: Mapping[str, Sequence[str]], regex: bool = False
) -> DataFrame:
    """Return one row per visit and matching `category`. Visits with no match are dropped."""
    flagged, flag_names = with_category_flags(visits, keywords, regex)
    matches = array(
        *(when(col(flag), category) for category, flag in flag_names.items())
    )
    category = explode(matches.cast("array<string>")).alias("category")
    return flagged.select(*visits.columns, category).filter(col("category").isNotNull())


def monthly_reach(visits: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Return exact visit counts and approximate distinct visitors per category and month."""
    valid_visits = visits.dropna(subset=["member_id", "url", "ts"])
    visitor_sketch = hll_sketch_agg("member_id", _REACH_SKETCH_PRECISION)
    return (
        tag_visits(valid_visits, settings.categories, settings.regex_keywords)
        .groupBy(
            "category", trunc(col("ts").cast("date"), "month").alias("visit_month")
        )
        .agg(
            count("*").alias("visits"),
            hll_sketch_estimate(visitor_sketch).alias("reach_estimate"),
        )
    )


def topic_visits(
    visits: DataFrame, topic_keywords: DataFrame, chunk_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Count visits per member and topic, given a table of `(topic, keyword)` rows.

    Keywords match literally. A visit counts once per topic, however many of its keywords match.

    The keywords are size-checked and broadcast, so page text is never shuffled. A keyword table
    larger than `chunk_bytes` is broadcast in chunks, with one scan of the visits per chunk. Visits
    are identified by row position, so pass a stored table, which a retried task reads in the same
    order.
    """
    normalized_keyword = fold_case(col("keyword")).cast("binary")
    keywords = (
        _get_valid_keywords(topic_keywords)
        .withColumn("keyword", normalized_keyword)
        .distinct()
    )
    keyword_count, size_bytes = keywords.agg(
        count("*"), F.sum(length(to_json(struct("*"))))
    ).first()
    page = to_search_bytes([col(name) for name in PAGE_TEXTS]).alias("page")
    pages = visits.dropna(subset=["member_id", "url"]).select("member_id", page)
    if keyword_count <= MAX_PLAIN_SEARCHES:
        tagged = _match_topics_by_scan(pages, keywords.collect())
    else:
        tagged = _match_topics_by_index(
            pages, keywords, math.ceil(size_bytes / chunk_bytes)
        )
    return tagged.groupBy("member_id", "topic").agg(count("*").alias("visits"))


def keyword_usage(visits: DataFrame, topic_keywords: DataFrame) -> DataFrame:
    """Count the `visits` and distinct `readers` matched by each row of a keyword table.

    Useful for finding keywords that match nothing or match far more than intended.
    """
    valid_keywords = _get_valid_keywords(topic_keywords)
    per_reader = topic_visits(
        visits, valid_keywords.withColumn("topic", col("keyword"))
    )
    count_aggs = F.sum("visits").alias("visits"), count("*").alias("readers")
    per_keyword = per_reader.groupBy(col("topic").alias("keyword")).agg(*count_aggs)
    usage = valid_keywords.join(per_keyword, "keyword", "left").fillna(0)
    return usage.select("topic", "keyword", "visits", "readers")


def _get_valid_keywords(topic_keywords: DataFrame) -> DataFrame:
    return (
        topic_keywords.select("topic", "keyword")
        .dropna()
        .filter("keyword != ''")
        .distinct()
    )


def _match_topics_by_scan(
    pages: DataFrame, keywords: Sequence[tuple[str, bytes]]
) -> DataFrame:
    matches = array(
        *(when(contains("page", lit(word)), topic) for topic, word in keywords)
    )
    topic = explode(array_distinct(matches.cast("array<string>"))).alias("topic")
    return pages.select("member_id", topic).dropna()


def _match_topics_by_index(
    pages: DataFrame, keywords: DataFrame, num_chunks: int
) -> DataFrame:
    """Match topics by index. With multiple chunks, materialize pages to keep visit ids stable."""
    pages_with_id = pages.withColumn("visit", monotonically_increasing_id())
    pages_with_id = materialize(pages_with_id) if num_chunks > 1 else pages_with_id
    chunk_id = pmod(F.hash("topic", "keyword"), lit(num_chunks))
    matches = union_by_name(
        *(
            find_keyword_occurrences(pages_with_id, keywords.filter(chunk_id == n))
            for n in range(num_chunks)
        )
    )
    return matches.select("member_id", "topic", "visit").distinct()
