import random
from collections import Counter

from holdfast.llm import quality
from holdfast.llm.queries import quality_ledger
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    split_on_whitespace,
    make_documents_df,
    make_edge_case_documents,
    check_and_drop_conflicting_columns,
    random_sentence,
    read_stored_rows,
    word_ngrams,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_quality_metrics(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(word_ngrams(words, 8))
    repeat_starts = [
        start
        for start, ngram in enumerate(word_ngrams(words, 8))
        if ngram_counts[ngram] > 1
    ]
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(8)}),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "a\n", "a\t", "#😀 ", "\n", "\r\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(120)
    ] + make_edge_case_documents()
    metrics_df = quality.compute_quality_metrics(make_documents_df(spark, rows))
    assert_rows_equal(
        metrics_df.select(BASE_COLUMNS),
        [reference_quality_metrics(*row) for row in rows],
    )


def test_each_rule_can_fail_in_isolation(spark):
    words = random_sentence("rules").split()
    failing_texts = {
        "too_few_words": random_sentence(1, 19),
        "repeated_passages": f"{random_sentence(1, 10)} {random_sentence(2, 40)} {random_sentence(1, 10)}",
        "many_symbols": "#" * 7 + random_sentence(1),
        "repeated_lines": "\n".join([random_sentence(1), *["Menu."] * 4]),
        "odd_word_length": " ".join(word * 4 for word in words),
        "few_letters": " ".join("1234567" + word for word in words),
        "shouting": random_sentence(1).upper(),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "unfinished_lines": "\n".join(words),
        "too_many_words": random_sentence(1, 100_001),
    }
    rows = [(quality.RULE_BITS[rule], failing_texts[rule]) for rule in quality.RULES]
    metrics_df = quality.compute_quality_metrics(
        make_documents_df(spark, [*rows, (0, random_sentence(1, 20)), (1, None)])
    )
    assert all(row.failed_bits == row.doc_id for row in metrics_df.collect())


def test_policies_and_ablations_need_only_stored_metrics(spark):
    short_bit, uppercase_bit, unfinished_bit = map(
        quality.RULE_BITS.get, ("too_few_words", "shouting", "unfinished_lines")
    )
    bitmasks = [
        0,
        short_bit,
        short_bit | uppercase_bit,
        uppercase_bit,
        uppercase_bit | unfinished_bit,
        unfinished_bit,
    ]
    rows = [(bitmask, 10**n) for n, bitmask in enumerate(bitmasks)]
    metrics_df = make_df(spark, rows, "failed_bits bigint, n_words bigint")
    for policy, expected_count in [
        (quality.BASE_POLICY, 4),
        (quality.STANDARD_POLICY, 2),
        (quality.STRICT_POLICY, 1),
    ]:
        assert (
            quality.apply_policy(metrics_df, policy).filter("kept").count()
            == expected_count
        )
    assert_rows_equal(
        quality.compute_rule_ablations(metrics_df).filter("failing_documents > 0"),
        [
            ("too_few_words", True, 2, 1, 10),
            ("shouting", True, 3, 2, 11_000),
            ("unfinished_lines", False, 2, 1, 100_000),
        ],
    )


def test_filter_preserves_all_columns(spark):
    input_df = make_documents_df(spark, make_edge_case_documents())
    expected = [
        row
        for row in make_edge_case_documents()
        if len(split_on_whitespace(row[1])) >= 20
    ]
    assert_rows_equal(
        check_and_drop_conflicting_columns(
            quality.filter_documents(input_df), input_df
        ),
        expected,
    )


def test_empty_input(spark):
    assert quality.compute_rule_ablations(
        quality.compute_quality_metrics(make_documents_df(spark, []))
    ).isEmpty()


def test_sample_corpus_matches_reference_and_labels(spark, sample_tables):
    metrics = quality_ledger(spark, sample_tables).collect()
    reference = [
        reference_quality_metrics(*row)
        for row in read_stored_rows(sample_tables, "documents", "doc_id", "text")
    ]
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in reference]
    assert_rows_equal([row[:7] for row in metrics], expected)
    assert not any(row.kept and row.base_failed for row in metrics)

    labels = dict(read_stored_rows(sample_tables, "labels", "doc_id", "quality"))
    labelled_rows = [
        row for row in metrics if row.doc_id in labels and not row.base_failed
    ]
    assert sum(row.kept == labels[row.doc_id] for row in labelled_rows) > 0.98 * len(
        labelled_rows
    )
