import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from holdfast.llm import mixing
from holdfast.llm.domains import OTHER_DOMAIN, fit_domain_model
from holdfast.llm.mixing import MixtureTargets, copies, sample_mixture, fit_mixture
from holdfast.llm.queries import language_domains, mixture_report, source_mixture
from holdfast.session import session_options
from tests.building import make_df
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    check_and_drop_conflicting_columns,
    read_stored_rows,
)

LABELLED_SCHEMA = "text string, domain string"
RNG = random.Random(3)


def about(domain, words=40):
    return " ".join(f"{domain}{RNG.randrange(30)}" for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(about(domain), domain) for domain in ("code", "law", "news") * 20]
    return fit_domain_model(
        make_df(spark, [*rows, (None, "law"), ("code1", None)], LABELLED_SCHEMA)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus skewed towards news and one source; every third document samples two topics."""
    topics = ["news"] * 4 + ["law", "code"]
    sources = ["web", "web", "web", "books", None]
    rows = [
        (
            n,
            " ".join(map(about, RNG.choices(topics, k=1 + (n % 3 == 0)))),
            RNG.choice(sources),
        )
        for n in range(900)
    ]
    return make_documents_df(
        spark,
        rows + [(*row, "web") for row in make_edge_case_documents()],
        ", source string",
    )


def test_mixed_domain_document_splits_its_posterior(spark, model):
    rows = [
        (1, about("law"), "s"),
        (2, f"{about('law')} {about('code')}", "s"),
        (3, None, "s"),
    ]
    rates = fit_mixture(
        make_documents_df(spark, rows, ", source string"),
        model,
        MixtureTargets(exponent=1),
    ).rates
    posteriors = {
        row.doc_id: dict(zip(model.domains, row.posteriors)) for row in rates.collect()
    }
    assert posteriors[1]["law"] > 0.99
    assert posteriors[2] == pytest.approx(
        {"law": 0.5, "code": 0.5, "news": 0}, abs=0.05
    )
    assert list(posteriors[3].values()) == pytest.approx([1 / 3] * 3)


def test_expected_tokens_match_targets_and_sample_matches_rates(corpus, model):
    domain_targets = {"news": 0.4, "law": 0.35, "code": 0.25}
    source_targets = {"web": 3, "books": 1, "gone": 5}
    mixture = fit_mixture(
        corpus, model, MixtureTargets(domain_targets, source_targets, size=0.8)
    )
    rates = mixture.rates.withColumn("copies", copies()).toPandas()
    expected_tokens = rates.n_tokens * rates.rate
    budget = 0.8 * rates.n_tokens.sum()

    assert rates.rate.between(0, 4).all() and not rates.rate[rates.n_tokens == 0].any()
    by_domain = dict(
        zip(model.domains, expected_tokens @ np.stack(rates.posteriors) / budget)
    )
    assert by_domain == pytest.approx(domain_targets, abs=0.003)
    by_source = (
        expected_tokens.groupby(rates.source.fillna(OTHER_DOMAIN)).sum() / budget
    ).to_dict()
    assert by_source == pytest.approx(
        {"web": 0.75, "books": 0.25, OTHER_DOMAIN: 0}, abs=0.003
    )
    report = {row.name: row.expected / budget for row in mixture.report.collect()}
    assert report == pytest.approx({**by_domain, **by_source, "gone": 0})

    assert ((rates.copies - rates.rate).abs() < 1).all()
    assert rates.copies.sum() == pytest.approx(rates.rate.sum(), rel=0.06)
    sample_counts = Counter(
        row[0]
        for row in check_and_drop_conflicting_columns(
            sample_mixture(corpus, mixture), corpus
        )
    )
    assert sample_counts.total() == rates.copies.sum()
    assert all(
        sample_counts[doc_id] == count
        for doc_id, count in rates.groupby("doc_id").copies.sum().items()
    )


def test_conflicting_targets_converge_to_nonnegative_least_squares_totals(
    spark, model, caplog
):
    doc_specs = [
        ("law", "a"),
        ("news", "b"),
        ("news code", "b"),
        ("law news", "c"),
        ("code", "c"),
    ]
    rows = [
        (n, " ".join(map(about, topics.split())), source)
        for n, (topics, source) in enumerate(doc_specs)
    ]
    targets = MixtureTargets(
        {"law": 8, "news": 1, "code": 1}, {"a": 1, "b": 8, "c": 1}, tolerance=3e-3
    )
    mixture = fit_mixture(
        make_documents_df(spark, rows, ", source string"), model, targets
    )
    rates, report = mixture.rates.toPandas(), mixture.report.toPandas().set_index(
        "name"
    )
    report = report.loc[[*model.domains, *"abc"]]

    shares = np.c_[
        np.stack(rates.posteriors), rates.source.to_numpy()[:, None] == [*"abc"]
    ]
    tokens = shares.T * rates.n_tokens.to_numpy()
    scale = np.sqrt(report.available.to_numpy())
    feasible_totals = []
    for mask in product([False, True], repeat=len(rows)):
        solution = np.linalg.lstsq(
            tokens[:, mask] / scale[:, None], report.wanted / scale
        )[0]
        if (solution >= 0).all():
            feasible_totals.append(tokens[:, mask] @ solution)
    best_totals = min(
        feasible_totals,
        key=lambda totals: (((totals - report.wanted) / scale) ** 2).sum(),
    )
    assert list(report.expected) == pytest.approx(best_totals, abs=0.5)
    assert report.gap.abs().max() > 0.1 and "short of its targets" in caplog.text


def test_unmatched_labels_do_not_displace_rare_language(spark):
    rows = [
        (n, about("news" if n else "law"), "common" if n else "rare")
        for n in range(200)
    ]
    input_df = make_documents_df(
        spark,
        rows + [(*row, None) for row in make_edge_case_documents()],
        ", lang string",
    )
    few_labels_model, many_labels_model = (
        language_domains(
            input_df, spark.range(count).selectExpr("id doc_id", "1 quality"), 20
        )
        for count in (200, 100_000)
    )
    assert few_labels_model.domains == many_labels_model.domains == ("common", "rare")
    assert np.array_equal(few_labels_model.log_shares, many_labels_model.log_shares)


def test_unreachable_target_is_capped_at_max_rate(spark, model):
    rows = [(n, about("law" if n < 2 else "news"), "s") for n in range(100)]
    targets = MixtureTargets({"law": 1, "news": 1}, max_rate=3)
    rates = fit_mixture(
        make_documents_df(spark, rows, ", source string"), model, targets
    ).rates.collect()
    assert {row.rate for row in rates if row.doc_id < 2} == {3}


def test_rare_domain_is_upsampled_to_its_target(spark, model):
    rows = [(n, about("news" if n else "law"), "s") for n in range(200)]
    rates = fit_mixture(make_documents_df(spark, rows, ", source string"), model).rates
    assert rates.where("doc_id = 0").first().rate == pytest.approx(
        200 / (1 + 199**0.5), rel=0.01
    )


def test_many_equal_sources_all_get_rate_one(spark):
    input_df = make_documents_df(
        spark, [(n, "law1 news1", f"s{n}") for n in range(1000)], ", source string"
    )
    mixture = fit_mixture(
        input_df, fit_domain_model(make_df(spark, [], LABELLED_SCHEMA))
    )
    assert [row.rate for row in mixture.rates.collect()] == pytest.approx([1] * 1000)
    assert mixture.report.where("kind = 'source'").count() == 1000


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_many_sources_meet_targets_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", broadcast_bytes)
    sources = [None, OTHER_DOMAIN, *(f"s{n}" for n in range(400))]
    sizes = np.arange(len(sources)) % 9 + 1
    rows = [(n, "word " * sizes[n], source) for n, source in enumerate(sources)]
    single_domain_model = fit_domain_model(make_df(spark, [], LABELLED_SCHEMA))
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        rates = fit_mixture(
            make_documents_df(spark, rows, ", source string"), single_domain_model
        ).rates
        actual = [row.rate for row in rates.orderBy("doc_id").collect()]
    assert actual == pytest.approx(
        sizes.sum() / np.sqrt(sizes).sum() / np.sqrt(sizes), abs=1e-3
    )


def test_each_label_becomes_a_separate_domain(spark):
    labels = [f"d{n}" for n in range(70)]
    model = fit_domain_model(
        make_df(spark, [(f"{label} " * 9, label) for label in labels], LABELLED_SCHEMA)
    )
    input_df = make_documents_df(
        spark, [(n, label, "s") for n, label in enumerate(labels)], ", source string"
    )
    rates = fit_mixture(input_df, model).rates.orderBy("doc_id").collect()
    assert [model.domains[np.argmax(row.posteriors)] for row in rates] == labels


def test_rare_labels_are_grouped_into_other_domain(spark):
    labelled_df = make_df(
        spark, [("x", "a"), ("x", "a"), ("y", "b"), ("z", "c")], LABELLED_SCHEMA
    )
    assert fit_domain_model(labelled_df, max_domains=1).domains == ("a", OTHER_DOMAIN)


def test_empty_labels_and_empty_documents(spark):
    model = fit_domain_model(make_df(spark, [], LABELLED_SCHEMA))
    single_row_df, empty_df = (
        make_documents_df(spark, rows, ", source string")
        for rows in ([(1, "a", None)], [])
    )
    assert check_and_drop_conflicting_columns(
        sample_mixture(single_row_df, fit_mixture(single_row_df, model)), single_row_df
    ) == [(1, "a", None)]
    assert sample_mixture(empty_df, fit_mixture(empty_df, model)).isEmpty()


def test_source_mixture_on_sample_corpus(spark, sample_tables):
    mix = source_mixture(spark, sample_tables).toPandas()
    languages = mix.doc_id.map(
        dict(read_stored_rows(sample_tables, "documents", "doc_id", "lang"))
    )
    assert (mix.domain == languages).mean() > 0.93
    sqrt_tokens = np.sqrt(mix.groupby("source").n_tokens.sum())
    expected = (mix.n_tokens * mix.rate).groupby(mix.source).sum()
    assert np.allclose(
        expected, sqrt_tokens / sqrt_tokens.sum() * mix.n_tokens.sum(), rtol=0.005
    )
    assert mix.rate.groupby(languages).mean().idxmin() == languages.mode()[0]
    report = mixture_report(spark, sample_tables).where("kind = 'source'").toPandas()
    assert dict(zip(report.name, report.expected)) == pytest.approx(expected.to_dict())
