import zlib

import pytest

from holdfast.llm.language_id import (
    UNDETERMINED,
    fit_language_filters,
    identify_languages,
)
from holdfast.llm.queries import document_languages
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    random_sentence,
    read_stored_rows,
    word_ngrams,
)

LABELLED_SCHEMA = "text string, lang string"

# Ten synthetic languages, so the language bitmask spans more than one byte. Adjacent alphabets overlap.
LETTERS = "abcdefghijklmnopqrstuvwxyzαβγδεжзи"
ALPHABETS = {f"l{n}": LETTERS[3 * n : 3 * n + 5] for n in range(10)}


def make_language_sample(language, seed, num_words=30):
    return random_sentence((language, seed), num_words, ALPHABETS[language])


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (make_language_sample(language, n), language)
        for language in ALPHABETS
        for n in range(20)
    ]
    rows += [
        (make_language_sample("l3", "more", 900), "l3"),
        (make_language_sample("l9", "mislabelled"), "l0"),
    ]
    return fit_language_filters(
        make_df(
            spark, [*rows, (None, "l1"), ("abc", None), ("1", "mute")], LABELLED_SCHEMA
        )
    )


def test_classifies_unseen_text_case_insensitively(spark, filters):
    rows = [
        (n, make_language_sample(language, "unseen", 8).upper())
        for n, language in enumerate(ALPHABETS)
    ]
    predictions_df = identify_languages(make_documents_df(spark, rows), filters)
    assert_rows_equal(
        predictions_df.select("doc_id", "lang_pred"), enumerate(ALPHABETS)
    )


def test_prediction_uses_full_text(spark, filters):
    text = f"{make_language_sample('l1', 1, 20_000)} {make_language_sample('l8', 1, 30_000)}"
    assert (
        identify_languages(make_documents_df(spark, [(1, text)]), filters)
        .first()
        .lang_pred
        == "l8"
    )


def test_handles_edge_case_rows(spark, filters):
    rows = [*make_edge_case_documents(), (1, "12 + 3 😀"), (2, "語")]
    predictions = identify_languages(make_documents_df(spark, rows), filters).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == UNDETERMINED
    ]
    assert_rows_equal(
        undetermined, [(doc_id, 0.0) for doc_id in (9001, 9002, 9003, None, 1)]
    )
    assert (2, "l3", 0.0) in predictions


def test_saturated_filter_false_positives_do_not_bias_prediction(spark):
    rows = [
        (random_sentence(1, 4000, "fghijklmnopq"), "crowded"),
        (random_sentence(1, 300, "ab"), "sparse"),
    ]
    small_filters = fit_language_filters(
        make_df(spark, rows, LABELLED_SCHEMA), max_bytes=2**14
    )
    assert (
        small_filters.false_positive_rates[small_filters.languages.index("crowded")]
        > 0.5
    )
    text = f"{random_sentence(2, 100, 'ab')} {random_sentence(2, 200, 'αβγδεжзи')}"
    assert (
        identify_languages(make_documents_df(spark, [(1, text)]), small_filters)
        .first()
        .lang_pred
        == "sparse"
    )


def test_scores_approximate_exact_ngram_set_lookup(spark):
    def char_ngrams(text):
        words = (f" {word} " for word in text.rstrip(".").split())
        return [
            ngram
            for word in words
            for size in (2, 3, 4)
            for ngram in word_ngrams(word, size)
        ]

    training_texts = {
        lang: make_language_sample(lang, 0, 400) for lang in ("l0", "l1", "l2")
    }
    rows = [(text, lang) for lang, text in training_texts.items()]
    fitted_filters = fit_language_filters(
        make_df(spark, rows, LABELLED_SCHEMA), noise_share=0, min_relative_share=0
    )
    ngrams_by_lang = {
        lang: set(char_ngrams(text)) for lang, text in training_texts.items()
    }
    texts = [random_sentence(n, 300, LETTERS[n % 6 : n % 6 + 6]) for n in range(18)]
    for row in identify_languages(
        make_documents_df(spark, enumerate(texts)), fitted_filters
    ).collect():
        doc_ngrams = char_ngrams(texts[row.doc_id])
        hits = {
            lang: sum(ngram in vocab for ngram in doc_ngrams)
            for lang, vocab in ngrams_by_lang.items()
        }
        assert hits[row.lang_pred] == max(hits.values())
        assert row.score == pytest.approx(
            max(hits.values()) / sum(hits.values()), abs=0.02
        )


def test_scales_to_600_languages_with_skewed_ngram_counts(spark):
    scripts = ["".join(chr(0x4E00 + 3 * n + k) for k in range(3)) for n in range(600)]
    large_text = random_sentence(
        "large", 12_000, "".join(map(chr, range(0x6000, 0x7000)))
    )
    rows = [
        (random_sentence(n, 20, script), str(n)) for n, script in enumerate(scripts)
    ] + [(large_text, "600")]
    fitted_filters = fit_language_filters(make_df(spark, rows, LABELLED_SCHEMA))
    assert fitted_filters.false_positive_rates.max() < 0.02
    test_rows = [
        (n, random_sentence(-n, 9, script)) for n, script in enumerate(scripts)
    ] + [(600, large_text[-90:])]
    predictions_df = identify_languages(
        make_documents_df(spark, test_rows), fitted_filters
    )
    assert_rows_equal(predictions_df.drop("score"), [(n, str(n)) for n in range(601)])


def test_empty_tables(spark, filters):
    assert identify_languages(make_documents_df(spark, []), filters).isEmpty()
    empty_filters = fit_language_filters(make_df(spark, [], LABELLED_SCHEMA))
    assert_rows_equal(
        identify_languages(make_documents_df(spark, [(1, "a")]), empty_filters),
        [(1, UNDETERMINED, 0)],
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_tables):
    labels = dict(read_stored_rows(sample_tables, "documents", "doc_id", "lang"))
    rows = document_languages(spark, sample_tables).collect()
    assert_rows_equal(
        [row[:2] for row in rows], [(n, zlib.crc32(b"%d" % n) % 5 == 0) for n in labels]
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) > 0.97 * len(is_correct)
