import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from holdfast.llm.collocations import mine_collocations, score_phrases
from holdfast.llm.phrase_counts import PhraseCountConfig, count_phrases
from holdfast.llm.queries import phrase_collocations
from holdfast.llm.queries_sql import PHRASE_COLLOCATIONS_SQL
from tests.building import make_arrow_table, make_df
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    make_edge_case_documents,
    word_ngrams,
)


def make_synthetic_corpus():
    rng = random.Random(5)
    words = ["A", "a", "b", "É", "é", "😀", "￿", "x\x00", "c d", *map(str, range(30))]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    separators = [*" " * 30, "\t", "  ", *".,;:!?\n\x0b\x0c\r"]

    def random_text():
        return "".join(
            word + rng.choice(separators) for word in rng.choices(words, weights, k=90)
        )

    rows = [
        (n, random_text(), rng.choice(["en", "de", "und", None, ""]))
        for n in range(150)
    ]
    rows += [
        (200, "new york city. " * 10 + "new york, " * 10, "x"),
        (201, "ha " * 12, "x"),
    ]
    rows += [(202, "los angeles area. " * 10 + "los angeles, " * 11, "x")]
    rows += [(203, "only just enough", "x")] * 10 + [(204, "one too few", "x")] * 9
    return rows + [(*row, "odd") for row in make_edge_case_documents()]


def reference_ngram_counts(rows, max_words):
    counts = Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split("[.,;:!?\n-\r]", ascii_lower(text)):
            words = re.findall("[^ \t]+", segment)
            counts[lang, "", 0] += len(words)
            for length in range(1, max_words + 1):
                counts.update(
                    (lang, " ".join(phrase), length)
                    for phrase in word_ngrams(words, length)
                )
    return counts


@pytest.mark.parametrize(
    "counting",
    [
        PhraseCountConfig(4, 5, shards=2),
        PhraseCountConfig(shards=1),
        PhraseCountConfig(schedule_bytes=300),
    ],
    ids=["four words", "one shard", "crowded schedule"],
)
def test_frequent_phrase_counts_are_exact(spark, counting):
    rows = make_synthetic_corpus()
    result_df = count_phrases(
        make_documents_df(spark, rows, ", lang string"), counting
    ).drop("since")
    counts = reference_ngram_counts(rows, counting.max_words).items()
    assert_rows_equal(
        result_df,
        [(*key, count) for key, count in counts if count >= counting.min_count],
    )


def test_counting_of_longer_phrases_starts_before_shorter_ones_finish(spark):
    rows = [(1, "all the time", "en")] * 60 + [(2, "now and then", "en")] * 10
    result_df = count_phrases(
        make_documents_df(spark, rows, ", lang string").coalesce(1)
    )
    since_by_phrase = dict(result_df.select("phrase", "since").collect())
    assert [
        since_by_phrase[phrase] for phrase in ("all", "all the", "all the time")
    ] == [0, 1, 2]
    assert [
        since_by_phrase[phrase] for phrase in ("now", "now and", "now and then")
    ] == [0, 3, 6]


def test_handles_edge_case_rows_ties_and_nested_phrases(spark, tmp_path):
    rows = make_synthetic_corpus()
    table = make_arrow_table(rows, "doc_id bigint, text string, lang string")
    pq.write_table(table, tmp_path / "documents.parquet")
    result_df = mine_collocations(make_documents_df(spark, rows, ", lang string"))
    assert_matches_sql(result_df, PHRASE_COLLOCATIONS_SQL, tmp_path)
    assert_rows_equal(
        result_df.filter("lang = 'x'").select("rank", "phrase", "a", "l", "r", "score"),
        [
            (1, "los angeles", 21, 21, 21, 1_000_000),
            (2, "only just enough", 10, 10, 10, 1_000_000),
            (3, "ha ha ha", 10, 12, 11, 757_575),
            (4, "new york city", 10, 20, 10, 500_000),
            (5, "los angeles area", 10, 21, 10, 476_190),
        ],
    )


def test_scores_are_exact_when_products_overflow_int64(spark):
    a = 10**15
    counts = [("x", "p q", 2, a - 1), ("x", "p", 1, a - 1), ("x", "q", 1, a)]
    counts += [("y", "p q", 2, a), ("y", "p", 1, 2 * a + 1), ("y", "q", 1, 2 * a - 1)]
    counts += [("z", "p q", 2, a), ("z", "p", 1, 2 * a + 1), ("z", "q", 1, 2 * a)]
    counts_df = make_df(
        spark, counts, "lang string, phrase string, words int, count bigint"
    )
    expected = [("x", 999_999), ("y", 250_000), ("z", 249_999)]
    assert_rows_equal(score_phrases(counts_df).select("lang", "score"), expected)


def test_empty_input(spark):
    assert mine_collocations(make_documents_df(spark, [], ", lang string")).isEmpty()


def test_sample_corpus_matches_reference_sql(spark, sample_tables):
    result_df = phrase_collocations(spark, sample_tables)
    assert_matches_sql(result_df, PHRASE_COLLOCATIONS_SQL, sample_tables)
