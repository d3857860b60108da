import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.decontamination import (
    decontaminate,
    find_matches,
    count_covered_words,
)
from holdfast.llm.queries import benchmark_overlap
from holdfast.llm.suffix_array import SENTINEL, find_phrase_ranges, build_suffix_array
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    make_edge_case_documents,
    check_and_drop_conflicting_columns,
    random_sentence,
    read_stored_rows,
    word_ngrams,
)

ITEM_SCHEMA = "item_id bigint, text string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_longest_matches(text, items, min_words):
    """Find maximal matches by checking every alignment of the text with every benchmark item."""
    doc_words, matches = words(text), set()
    for item_id, item_text in items:
        item_words = words(item_text)
        for start in (
            start for start, word in enumerate(doc_words) if word in item_words
        ):
            for offset in range(len(item_words)):
                if start and offset and doc_words[start - 1] == item_words[offset - 1]:
                    continue
                pairs = list(
                    zip(doc_words[start : start + len(item_words)], item_words[offset:])
                )
                length = next(
                    (n for n, (a, b) in enumerate(pairs) if a != b), len(pairs)
                )
                if length >= min(min_words, len(item_words)):
                    matches.add(
                        (start, length, "" if item_id is None else str(item_id), offset)
                    )
    return sorted(matches)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=60), st.lists(st.integers(1, 2), min_size=1)
)
def test_suffix_array_search_matches_linear_scan(text, phrase):
    shard = np.array([*text, SENTINEL])
    suffix_array = build_suffix_array(shard)
    starts = np.array([0])
    lengths = np.array([len(phrase)])
    (low,), (high,) = find_phrase_ranges(
        shard, suffix_array, np.array(phrase), starts, lengths
    )
    expected = [
        pos for pos in range(len(text)) if text[pos : pos + len(phrase)] == phrase
    ]
    assert sorted(suffix_array[low:high]) == expected


@pytest.mark.parametrize("block_bytes", [2**20, 150])
def test_matches_equal_brute_force_with_single_or_multiple_blocks(spark, block_bytes):
    rng = random.Random(4)

    def random_text(num_words):
        return " ".join(rng.choices(["a", "B,", "b", "é"], k=num_words))

    items = [(n, random_text(rng.randint(3, 20))) for n in range(10)]
    items += [items[0], (0, "a " * 15), (None, "Ünï"), (20, None), (21, "?!")]
    items.append((22, random_sentence(("long", 4999), 12)))
    rows = [(n, random_text(rng.randrange(40))) for n in range(40)] + [
        (40, "a " * 50),
        *make_edge_case_documents(),
    ]

    matches_df = find_matches(
        make_documents_df(spark, rows),
        make_df(spark, items, ITEM_SCHEMA),
        5,
        block_bytes,
    )
    assert_rows_equal(
        [
            (row.doc_id, row.n_words, list(map(tuple, row.matches)))
            for row in matches_df.collect()
        ],
        [
            (n, len(words(text)), brute_force_longest_matches(text, items, 5))
            for n, text in rows
        ],
    )


def test_contamination_requires_ten_consecutive_words_in_one_document(spark):
    item_words = random_sentence("item", 30).split()
    clean_rows = [
        (1, " ".join(item_words[:9])),
        (2, " ".join(item_words[9:18])),
        *make_edge_case_documents(),
    ]
    input_df = make_documents_df(
        spark,
        [
            *clean_rows,
            (3, f"{random_sentence(3)} {'-'.join(item_words[7:17]).upper()}"),
        ],
    )
    benchmark_df = make_df(spark, [(1, " ".join(item_words))], ITEM_SCHEMA)
    assert_rows_equal(
        check_and_drop_conflicting_columns(
            decontaminate(input_df, benchmark_df), input_df
        ),
        clean_rows,
    )


def test_handles_document_with_many_matches(spark):
    matches_df = find_matches(
        make_documents_df(spark, [(1, "a b " * 100_000)]),
        make_df(spark, [(1, "b")], ITEM_SCHEMA),
    )
    assert_rows_equal(
        matches_df.select("n_words", count_covered_words("matches")),
        [(200_000, 100_000)],
    )


def test_empty_tables(spark):
    documents_df = make_documents_df(spark, [(1, "a b")])
    benchmark_df = make_df(spark, [(1, "a")], ITEM_SCHEMA)
    assert_rows_equal(find_matches(documents_df, benchmark_df.limit(0)), [(1, 2, [])])
    assert decontaminate(make_documents_df(spark, []), benchmark_df).isEmpty()


def test_sample_corpus_matches_reference_ngram_overlap(spark, sample_tables):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in read_stored_rows(
        sample_tables, "benchmark", "item_id", "text"
    ):
        for ngram in word_ngrams(words(text), min(10, len(words(text)) or 1)):
            item_ids_by_ngram[ngram].add(str(item_id))
    widths = set(map(len, item_ids_by_ngram))
    expected = []
    for doc_id, text in read_stored_rows(sample_tables, "documents", "doc_id", "text"):
        doc_words = words(text)
        covered_positions = set()
        item_ids = set()
        for width in widths:
            for start, ngram in enumerate(word_ngrams(doc_words, width)):
                if ngram in item_ids_by_ngram:
                    covered_positions.update(range(start, start + width))
                    item_ids |= item_ids_by_ngram[ngram]
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(doc_words),
                len(covered_positions),
                len(item_ids),
                digest,
                bool(covered_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(
        benchmark_overlap(spark, sample_tables).drop("longest_match"), expected
    )
