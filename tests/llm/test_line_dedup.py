import random

import pytest

from holdfast.llm.columns import WHITESPACE
from holdfast.llm.line_dedup import RunThresholds, remove_repeated_runs, dedup_lines
from holdfast.llm.queries import line_dedup
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    split_on_whitespace,
    make_documents_df,
    make_edge_case_documents,
    check_and_drop_conflicting_columns,
    random_sentence,
    read_stored_rows,
)


def brute_force_dedup(rows, thresholds):
    """Enumerate every run of lines and remove repeat occurrences that meet any length threshold."""
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        nonblank_indices = [
            index for index, line in enumerate(lines) if line.strip(WHITESPACE)
        ]
        for start, first in enumerate(nonblank_indices):
            run = ()
            for last in nonblank_indices[start:]:
                run += (lines[last].strip(WHITESPACE),)
                meets_threshold = (
                    len(run) >= thresholds.min_lines
                    or sum(map(len, run)) >= thresholds.min_chars
                )
                if run in seen and (
                    meets_threshold
                    or len(split_on_whitespace(" ".join(run))) >= thresholds.min_words
                ):
                    removed.update(range(first, last + 1))
                seen.add(run)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        result.append((doc_id, deduped_text, sorted(removed)))
    return result


@pytest.mark.parametrize(
    "length",
    [
        RunThresholds(1, 99),
        RunThresholds(3, 12),
        RunThresholds(5, 16),
        RunThresholds(4, 99, 4),
    ],
)
def test_winnowing_matches_brute_force(spark, length):
    rng = random.Random(length.min_lines)
    lines = ["hot"] * 6 + [
        "",
        " ",
        "a",
        "a\r",
        "bb",
        "ccc",
        "é",
        "eight ch",
        "a much longer line",
    ]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for n in range(150)]
    assert_rows_equal(
        remove_repeated_runs(make_documents_df(spark, rows), length),
        brute_force_dedup(rows, length),
    )


def test_removes_duplicate_runs_and_preserves_edge_case_rows(spark):
    passage = random_sentence("passage", 51)
    unchanged_rows = [(1, f"a\nb\nc\nd\n{passage}", 7), (2, "x\na\nb\ny", None)]
    unchanged_rows += [(*row, None) for row in make_edge_case_documents()]
    rows_with_duplicates = [
        (3, "é\nb\n\nc\nd\nz", 0),
        (4, "a\nb\nc\n", 0),
        (None, f"{passage}\nend", None),
    ]
    input_df = make_documents_df(
        spark,
        [*rows_with_duplicates, (5, "spam\n" * 3000, 0), *unchanged_rows],
        ", n_chars bigint",
    )
    expected = [*unchanged_rows, (3, "é\nz", 3), (None, "end", 3), (5, "spam\n", 5)]
    assert_rows_equal(
        check_and_drop_conflicting_columns(dedup_lines(input_df), input_df), expected
    )


def test_removes_duplicate_runs_over_fifty_words_regardless_of_char_count(spark):
    one_line = "a " * 51
    two_lines = "b " * 25 + "\n" + "c " * 26
    fifty_words = "d " * 50
    rows = list(enumerate([one_line, two_lines, fifty_words] * 2))
    deduped_df = remove_repeated_runs(make_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert_rows_equal(deduped_df, [*rows[:3], (3, ""), (4, ""), (5, fifty_words)])


def test_handles_document_with_many_lines(spark):
    unique_text = "\n".join(map(str, range(75_000)))
    deduped_df = remove_repeated_runs(
        make_documents_df(spark, [(1, f"{unique_text}\n{unique_text}")])
    )
    assert deduped_df.first().text == unique_text


def test_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample_tables):
    expected = brute_force_dedup(
        read_stored_rows(sample_tables, "documents", "doc_id", "text"), RunThresholds()
    )
    expected_with_counts = [
        (doc_id, text, len(removed)) for doc_id, text, removed in expected
    ]
    assert_rows_equal(line_dedup(spark, sample_tables), expected_with_counts)
