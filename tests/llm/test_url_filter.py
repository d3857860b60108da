"""Tests for URL filtering. All URLs are synthetic."""

import random

import numpy as np
import pytest

from holdfast.llm.queries import URL_RULES, url_verdicts
from holdfast.llm.tables import read_table
from holdfast.llm.url_filter import (
    ALLOW,
    BLOCK,
    _ngram_buckets,
    fit_url_model,
    classify_urls,
    label_by_rules,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import read_stored_rows, with_conflicting_columns

PAGES = "page_id bigint, url string"
LABELLED = "url string, verdict string"


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(
        make_df(spark, [("http://a.test/", None), (None, "maybe")], LABELLED)
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, untrained):
    long_path = "/es/" + "x" * 200_000
    cases = [
        (
            "X://WWW.Example.COM/en/A?q#f",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "x://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("x://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("x://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
        ("x://example.com?/en/", "example.com", "", None, ALLOW),
        ("://É.net/fr/\nx://b.com/", "É.net", "/fr/\nx://b.com/", "net/fr/", BLOCK),
        ("x://a.net:80/fr/", "a.net:80", "/fr/", None, ALLOW),
        (f"x://net{long_path}", "net", long_path, "net/es/", BLOCK),
        ("a.net/fr/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, [(None, url) for url, *_ in cases], PAGES)
    )
    expected = [(None, *expected_fields, 0.5) for _, *expected_fields in cases]
    assert_rows_equal(classify_urls(pages_df, untrained, URL_RULES), expected)


def test_model_generalizes_to_unseen_urls_and_distinguishes_host_from_path(spark):
    rng = random.Random(8)

    def make_example():
        name, page = ("".join(rng.choices("bdfgklmprtuvz", k=6)) for _ in range(2))
        return rng.choice(
            [
                (f"https://{name}casino.test/{page}", BLOCK),
                (f"https://{name}.test/adclick/{page}", BLOCK),
                (f"https://{name}.test/casino/{page}", ALLOW),
                (f"https://{name}.test/{page}", ALLOW),
            ]
        )

    labelled_df = make_df(
        spark, [make_example() for _ in range(900)] + [(None, ALLOW)], LABELLED
    )
    model = fit_url_model(labelled_df, max_examples=400)
    held_out = [make_example() for _ in range(300)]
    pages_df = make_df(spark, [(n, url) for n, (url, _) in enumerate(held_out)], PAGES)
    predictions = classify_urls(pages_df, model).collect()
    assert sum(row.verdict == held_out[row.page_id][1] for row in predictions) >= 297


def test_fit_matches_newtons_method_on_same_ngram_features(spark):
    rng = random.Random(1)
    urls = [
        f"x://{rng.randrange(999)}.test/{rng.choice(['ad', 'news'])}/{n}"
        for n in range(80)
    ]
    is_blocked = np.array(
        [rng.random() < (0.8 if "/ad/" in url else 0.1) for url in urls]
    )
    labelled_df = make_df(
        spark, zip(urls, np.where(is_blocked, BLOCK, ALLOW).tolist()), LABELLED
    )
    model = fit_url_model(labelled_df, buckets=256, penalty=0.01, tolerance=1e-4)
    predictions = classify_urls(make_df(spark, enumerate(urls), PAGES), model)
    predictions = (
        predictions.withColumn("grams", _ngram_buckets(256))
        .orderBy("page_id")
        .toPandas()
    )

    features = np.zeros((80, 257))
    weights = np.zeros(257)
    for row, bucket_ids in zip(features, predictions.grams):
        row[bucket_ids], row[-1] = len(bucket_ids) ** -0.5, 1
    for _ in range(12):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features / 80 + 0.01 * np.eye(257)
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - is_blocked) / 80 + 0.01 * weights
        )
    assert np.allclose(predictions.block_probability, probabilities, atol=1e-3)


def test_empty_input(spark, untrained):
    assert classify_urls(make_df(spark, [], PAGES), untrained).isEmpty()


def test_model_agrees_with_rules_on_sample_pages(spark, sample_tables):
    predictions = url_verdicts(spark, sample_tables).toPandas()
    assert len(predictions) == len(read_stored_rows(sample_tables, "pages", "page_id"))
    rule_matches = predictions.dropna(subset="rule")
    assert (
        (rule_matches.block_probability > 0.5) == (rule_matches.verdict == BLOCK)
    ).mean() > 0.95


def test_held_out_accuracy_with_labelled_table(spark, sample_tables):
    train_df = read_table(spark, sample_tables, "pages").where("page_id % 3 > 0")
    predictions_df = url_verdicts(
        spark, sample_tables, label_by_rules(train_df, URL_RULES)
    )
    held_out = predictions_df.where("page_id % 3 = 0 AND rule IS NOT NULL").toPandas()
    assert (
        (held_out.block_probability > 0.5) == (held_out.verdict == BLOCK)
    ).mean() > 0.9
