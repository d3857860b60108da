import random

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import near_dedup
from holdfast.llm.components import connected_components, merge_components
from holdfast.llm.hyperminhash import Sketches, build_shingle_sets, compute_sketches
from holdfast.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from holdfast.llm.queries import near_duplicates
from holdfast.session import checkpoint_by_key
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    brute_force_near_dedup,
    make_documents_df,
    make_edge_case_documents,
    check_and_drop_conflicting_columns,
    random_sentence,
    shingles,
    read_stored_rows,
)


@pytest.fixture
def compared(spark, monkeypatch):
    """Return an accumulator that counts the candidate pairs across all tiles."""
    pair_count = spark.sparkContext.accumulator(0)
    original_link = near_dedup._link

    def counting_link(tile, similarity):
        pair_count.add(sum(tile["probe"].to_pylist()) * len(tile))
        return original_link(tile, similarity)

    monkeypatch.setattr(near_dedup, "_link", counting_link)
    return pair_count


def estimate_similarities(size, overlap, pairs=300):
    rng, hash_sets = np.random.default_rng(size), []
    for _ in range(pairs):
        hashes = rng.integers(2**64, size=2 * size - overlap, dtype=np.uint64)
        hash_sets += [np.sort(hashes[:size]), np.sort(hashes[-size:])]
    registers = compute_sketches(hash_sets)
    sketches = Sketches(registers, np.full(len(hash_sets), size))
    estimates = [
        sketches.jaccard(n, np.array([n + 1])) for n in range(0, len(hash_sets), 2)
    ]
    return np.concatenate(estimates), (registers[::2] == registers[1::2]).mean()


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_set_sizes_match_reference(width):
    texts = [
        "",
        "a",
        "A a a a a a a",
        "a b",
        "b a b a",
        " É é\n",
        random_sentence(1),
        "\x00 \x1c",
    ]
    shingle_sets = build_shingle_sets(pa.array(texts, pa.large_string()), width)
    assert list(map(len, shingle_sets)) == [
        len(shingles(text, width)) for text in texts
    ]


@pytest.mark.parametrize("size", [9, 270, 9000])
def test_jaccard_estimates_at_threshold_are_unbiased_and_above_cutoff(size):
    estimates, register_match_rate = estimate_similarities(size, size * 8 // 9)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert register_match_rate == pytest.approx(0.8, abs=0.01)
    assert estimates.min() > SimilarityConfig().least_estimate


def test_jaccard_estimates_correct_for_hash_collisions():
    estimates, register_match_rate = estimate_similarities(3000, 0, pairs=3000)
    assert abs(estimates.mean()) < register_match_rate / 4


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, n) for n in range(100, 900)),
        (7, 7),
        (900, 900),
    ]
    components_df = connected_components(
        make_df(spark, edges * 2, "node bigint, other bigint")
    )
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in (*range(101, 900), 5000)
    ]
    assert_rows_equal(components_df, expected)


def test_many_iterations_do_not_inflate_plan_size_estimate(spark):
    chain_df = spark.range(2000).selectExpr("id AS node", "id + 1 AS other")
    components_df = connected_components(chain_df)
    assert_rows_equal(components_df, [(n, 0) for n in range(1, 2001)])
    assert (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 2**20
    )


def test_merge_components_relabels_entire_components(spark):
    components_df = make_df(
        spark, [(2, 1), (4, 3), (5, 3), (8, 7)], "node bigint, other bigint"
    )
    merges_df = make_df(spark, [(3, 1), (6, 1)], "node bigint, other bigint")
    assert_rows_equal(
        merge_components(components_df, merges_df),
        [*((n, 1) for n in range(2, 7)), (8, 7)],
    )


def test_checkpoint_by_key_avoids_reshuffle_on_join(spark):
    texts_df = checkpoint_by_key(
        spark.range(100).selectExpr("id AS node", "string(id) AS text"), "node"
    )
    joined_df = spark.range(50).toDF("node").join(texts_df.hint("merge"), "node")
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert_rows_equal(joined_df, [(n, str(n)) for n in range(50)])


def test_near_miss_of_large_group_is_not_compared_once_per_band(spark, compared):
    text = random_sentence("copied", 200)
    rows = [(n, f"{text} {random_sentence(n, 6)}") for n in range(1000)] + [
        (1000, f"{text} {random_sentence(-1, 60)}")
    ]
    groups_df = find_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(2)
    )
    assert_rows_equal(groups_df.filter("kept").select("doc_id"), [(0,), (1000,)])
    assert compared.value < 1000 * 12


def test_early_bucket_merge_reduces_join_rows_and_preserves_members(spark, monkeypatch):
    text = random_sentence("copied", 200)
    config = SimilarityConfig(2, tile_rows=8)
    duplicates_df = make_documents_df(
        spark, [(n, f"{text} {random_sentence(n, 6 + n % 50)}") for n in range(150)]
    )
    nodes_df = (
        near_dedup._build_profiles(duplicates_df, config)
        .selectExpr("*", "key.doc_id AS node")
        .cache()
    )
    members_by_limit = {}
    for early_merge_limit in (0, 10, 1000):
        monkeypatch.setattr(near_dedup, "_MERGED_EARLY", early_merge_limit)
        members_df = near_dedup._assign_lsh_buckets(nodes_df, config)
        members_by_limit[early_merge_limit] = members_df.select(
            "leader", "node"
        ).collect()
    assert (
        set(members_by_limit[0])
        == set(members_by_limit[10])
        == set(members_by_limit[1000])
    )
    assert len(members_by_limit[1000]) < len(members_by_limit[0]) / 3


def test_borderline_duplicates_in_small_tiles_match_brute_force(spark):
    rng = random.Random(6)
    original = random_sentence("original", 80).split()
    rows = []
    for doc_id in range(200):
        words = list(original)
        for _ in range(rng.randint(2, 7)):
            words[rng.randrange(80)] = f"edit{rng.randrange(2)}"
        rows.append((doc_id, " ".join(words)))
    rows += [
        (300, "a b c d e"),
        (301, "A b c d e f"),
        (302, "x"),
        (303, " X "),
        (304, ""),
    ]
    rows += [(305, ""), (306, "p q r s"), (307, "p q r s t")]
    expected = brute_force_near_dedup(rows, 2)
    assert 30 < sum(row[3] for row in expected) < 180
    assert_rows_equal(
        find_duplicate_groups(
            make_documents_df(spark, rows), SimilarityConfig(2, tile_rows=16)
        ),
        expected,
    )


def make_templated_pages(count, suffix_lengths):
    template = random_sentence("template", 170)
    return [
        (n, f"{template} {random_sentence(n, suffix_lengths[n % len(suffix_lengths)])}")
        for n in range(count)
    ]


def test_templated_pages_around_threshold_match_brute_force(spark):
    rows = make_templated_pages(300, range(18, 45))
    rows += [(1000 + n, f"{text} and more") for n, text in rows[20:60]]
    expected = brute_force_near_dedup(rows, 2)
    assert 100 < sum(row[3] for row in expected) < 290
    assert_rows_equal(
        find_duplicate_groups(
            make_documents_df(spark, rows), SimilarityConfig(2, tile_rows=32)
        ),
        expected,
    )


def test_templated_pages_need_few_comparisons_per_page(spark, compared):
    pages_df = make_documents_df(spark, make_templated_pages(3000, [30]))
    groups_df = find_duplicate_groups(pages_df, SimilarityConfig(2, tile_rows=16))
    assert groups_df.filter("kept").count() == 3000
    assert 3000 < compared.value < 3000 * 20


def test_null_and_duplicate_ids(spark):
    text = random_sentence(1)
    other_text = random_sentence(2)
    rows = [(None, text), (7, text), (7, text), (7, other_text), (8, other_text)]
    rows += [(None, random_sentence(3)), (None, None)]
    expected = [(None, 56, 7, False), *[(7, 56, 7, True)] * 3, (8, 56, 7, False)]
    expected += [(None, 56, None, True), (None, 0, None, True)]
    assert_rows_equal(find_duplicate_groups(make_documents_df(spark, rows)), expected)


def test_keeps_one_row_per_group_including_edge_cases(spark):
    text = random_sentence("copied", 200)
    edge_cases = make_edge_case_documents()
    duplicates = [(n, f"{text} {n % 50}") for n in range(2, 900)] + [(None, text)]
    input_df = make_documents_df(
        spark, [*duplicates, (1, text), (9999, edge_cases[3][1] + " more"), *edge_cases]
    )
    assert_rows_equal(
        check_and_drop_conflicting_columns(drop_near_duplicates(input_df), input_df),
        {(1, text), *edge_cases},
    )


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample_tables):
    rows = read_stored_rows(sample_tables, "documents", "doc_id", "text")
    assert_rows_equal(
        near_duplicates(spark, sample_tables), brute_force_near_dedup(rows, 2)
    )
