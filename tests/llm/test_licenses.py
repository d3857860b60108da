import random
import re

import pytest

from holdfast.llm.license_notices import NOTICES, Notice
from holdfast.llm.licenses import PIECE_SIZES, ScanSettings, find_licenses
from holdfast.llm.queries import document_licenses
from holdfast.session import session_options
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    random_sentence,
    read_stored_rows,
    word_ngrams,
)


@pytest.mark.parametrize("piece_size", PIECE_SIZES)
def test_uses_fewest_lsh_bands_that_satisfy_max_miss_rate(piece_size):
    settings = ScanSettings()
    band_miss_rate = 1 - settings.least_similarity(piece_size) ** settings.rows_per_band
    num_bands = settings.bands(piece_size)
    assert (
        band_miss_rate**num_bands
        <= settings.max_miss_rate
        < band_miss_rate ** (num_bands - 1)
    )


def test_detects_each_notice_at_every_offset_without_matching_similar_licenses(spark):
    rows, expected = [], []
    for notice in NOTICES:
        for offset in range(9):
            suffix = random_sentence(len(rows), offset % 3 * 10)
            expected.append((len(rows), notice.license, 1.0, offset))
            rows.append(
                (
                    len(rows),
                    f"{random_sentence(offset, offset)} {notice.text.upper()}\n{suffix}",
                )
            )
    assert_rows_equal(find_licenses(make_documents_df(spark, rows)), expected)


def test_handles_edited_fragmented_and_edge_case_text_across_notice_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr("holdfast.llm.licenses._BLOCK_CHARS", 100)
    terms = random_sentence("terms", 41).split()
    notices = [
        Notice("own", " ".join(terms)),
        Notice("short", "keep it free"),
        Notice("x", "it"),
    ]
    rows = [
        (1, " ".join([*terms[:9], "changed", *terms[10:25], "put", "in", *terms[25:]])),
        (2, " ".join(terms[:25])),
        (3, f"keep it {random_sentence(3)} it free"),
        (4, f"{random_sentence(4, 30_000)} Keep it free, keep it free."),
        (None, "keep it free"),
        (None, "keep it free"),
        *make_edge_case_documents(),
    ]
    expected = [
        (1, "own", 37 / 40, 0),
        (4, "short", 1.0, 30_000),
        (None, "short", 1.0, 0),
    ]
    expected += [(3, "x", 1.0, 1), (4, "x", 1.0, 30_001), (None, "x", 1.0, 1)]
    assert_rows_equal(find_licenses(make_documents_df(spark, rows), notices), expected)


def test_header_matches_only_its_declared_license(spark):
    header = (
        "This is free software; you can redistribute it and/or modify it under the terms of the GNU"
        " {} Public License as published by the Free Software Foundation; either version {}, or (at"
        " your option) any later version."
    )
    license_by_header = {
        header.format("Library General", "2 of the License"): "LGPL-2.0",
        header.format("General", "1"): "GPL-1.0",
        "// SPDX-License-Identifier: MIT": "MIT",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "Apache License\n   Version 2.0, January 2004": "Apache-2.0",
    }
    unknown_headers = [
        header.format("General", "7 of the License"),
        "SPDX-License-Identifier: Apache-1.0",
    ]
    result_df = find_licenses(
        make_documents_df(spark, enumerate([*license_by_header, *unknown_headers]))
    )
    assert_rows_equal(
        result_df.select("doc_id", "license"), enumerate(license_by_header.values())
    )


def test_edited_notices_from_dataframe_approximate_exact_bigram_containment(spark):
    rng = random.Random(7)
    templates = [random_sentence(n, 12 + 9 * n).rstrip(".") for n in range(25)]
    notices = [
        *((str(n), text) for n, text in enumerate(templates)),
        ("tie", templates[9]),
    ]
    rows, expected = [], set()
    for doc_id in range(400):
        words = templates[doc_id % 25].split()
        for _ in range(rng.randrange(2 + len(words) // 6)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = ["edit"] * rng.randrange(2)
        rows.append(
            (
                doc_id,
                f"{random_sentence(-doc_id - 1, doc_id % 40)} {' '.join(words)} {random_sentence('end')}",
            )
        )
        for name, text in notices:
            bigrams = set(word_ngrams(text.split(), 2))
            if len(bigrams & set(word_ngrams(words, 2))) / len(bigrams) >= 0.8:
                expected.add((doc_id, name))
    notices_df = make_df(
        spark, [*notices, (None, "x"), ("x", None)], "license string, text string"
    )
    actual = {
        row[:2]
        for row in find_licenses(make_documents_df(spark, rows), notices_df).collect()
    }
    assert 200 < len(expected) < 416 and any(name == "tie" for _, name in actual)
    assert actual <= expected and len(actual) >= 0.99 * len(expected)


def test_empty_documents_or_notices(spark):
    assert find_licenses(make_documents_df(spark, [])).isEmpty()
    assert find_licenses(
        make_documents_df(spark, [(1, "All rights reserved.")]), []
    ).isEmpty()


def test_sample_corpus_matches_substring_search(spark, sample_tables):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    normalized_notices = [
        (notice.license, normalize(notice.text)) for notice in NOTICES
    ]
    expected = []
    for doc_id, text in read_stored_rows(sample_tables, "documents", "doc_id", "text"):
        normalized_text = normalize(text)
        licenses = sorted(
            {
                name
                for name, notice_text in normalized_notices
                if notice_text in normalized_text
            }
        )
        expected.append((doc_id, len(licenses), ",".join(licenses) or None))
    assert any(row[1] for row in expected)
    result_df = document_licenses(spark, sample_tables)
    assert_rows_equal(result_df.select("doc_id", "n_licenses", "licenses"), expected)


def test_band_loop_codegen_stays_under_jit_method_size_limit(spark):
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = find_licenses(
            make_documents_df(spark, [(1, "text")])
        )._jdf.queryExecution()
        generated_code = spark._jvm.PythonSQLUtils.explainString(plan, "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000
