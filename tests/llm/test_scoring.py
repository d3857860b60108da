import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm.bit_mixer import TextBlocks, ContextOrders, Mixer, counts_to_log_odds
from holdfast.llm.context_mixing import fit_mixer, score_documents
from holdfast.llm.queries import language_model_scores
from holdfast.llm.unigram import count_tokens, compute_unigram_scores
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    ascii_lower,
    split_on_whitespace,
    make_documents_df,
    make_edge_case_documents,
    random_sentence,
    read_stored_rows,
)

CONTEXTS = ContextOrders()
VOCABULARY = random_sentence("vocabulary", 50).split()


def sample_sentence(seed, n_words=80):
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, n_words))


TRAINING_DOCUMENTS = [(n, sample_sentence(n)) for n in range(150)] + [(None, None)] * 2


@pytest.fixture(scope="module")
def model(spark):
    return fit_mixer(make_documents_df(spark, TRAINING_DOCUMENTS), CONTEXTS)


@pytest.fixture(scope="module")
def mixer(model):
    assert model.slots.rare is None
    return Mixer(model.slots.common, model.weights)


def reference_unigram_scores(train_rows, rows):
    def tokenize(text):
        return [*split_on_whitespace(ascii_lower(text)), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), sum(
            math.log10((c + 1) / denominator) for c in token_counts
        )


def test_distributed_counts_match_local_counts(mixer):
    events, event_counts = CONTEXTS.count(
        pa.array([text or "" for _, text in TRAINING_DOCUMENTS])
    )
    keys, nibbles = CONTEXTS.cells(events)
    slot_keys, slot_indices = np.unique(keys, return_inverse=True)
    counts = np.zeros((len(slot_keys), 16), np.int64)
    np.add.at(counts, (slot_indices, nibbles), event_counts[:, None])
    n_bytes = sum(len(text or "") + 1 for _, text in TRAINING_DOCUMENTS)
    assert counts.sum() == 2 * len(CONTEXTS.orders) * n_bytes
    (table,) = mixer.predictors.tables
    assert np.array_equal(table.keys, slot_keys)
    assert np.array_equal(table.odds, counts_to_log_odds(counts))


def test_context_slots_do_not_collide_at_high_cardinality(spark):
    # Synthetic text of random characters, so that nearly every context is unique.
    text = bytes(np.random.default_rng(0).integers(33, 65, 150_000, np.uint8))
    padded = b"\xff" * 4 + text + b"\xff"
    expected_slots = {
        (padded[pos - order : pos], high_nibble)
        for pos in range(4, len(padded))
        for order in CONTEXTS.orders
        for high_nibble in (None, padded[pos] >> 4)
    }
    (table,) = fit_mixer(
        make_documents_df(spark, [(1, text.decode())])
    ).slots.common.tables
    assert len(table.keys) == len(expected_slots) > 2**18


def test_scores_are_unchanged_when_rare_slots_are_joined(spark, model):
    split_model = fit_mixer(
        make_documents_df(spark, TRAINING_DOCUMENTS), CONTEXTS, common_slots=200
    )
    assert (
        0
        < len(split_model.slots.common.tables[0].keys)
        <= 200
        < split_model.slots.rare.count()
    )
    docs_df = make_documents_df(
        spark,
        [
            (1, sample_sentence(700)),
            (2, random_sentence(2)),
            *make_edge_case_documents(),
        ],
    )
    assert_rows_equal(
        score_documents(docs_df, split_model), score_documents(docs_df, model).collect()
    )


def test_next_byte_probabilities_sum_to_one(mixer):
    prefix = sample_sentence(900).encode()
    blocks = TextBlocks.of(pa.array([prefix] * 257))
    first_blocks = blocks.offsets[:-1]
    block_counts = np.diff(blocks.offsets)
    rows = first_blocks + len(prefix) // blocks.data.shape[1]
    column = len(prefix) % blocks.data.shape[1]
    data = blocks.data.copy()
    used = blocks.used.copy()
    data[rows[:256], column] = range(256)
    used[rows[256]] -= 1
    continuations = TextBlocks(data, blocks.history, used, blocks.offsets)
    nats = mixer.mix(
        continuations, mixer.predictors.read(continuations), first_blocks, block_counts
    )
    assert np.exp(nats[256] - nats[:256]).sum() == pytest.approx(1, abs=1e-3)


def reference_code_length(text, train_texts, initial_weights):
    """Compute the code length of a text bit by bit from raw context counts."""

    def iter_bits(doc_text):
        data = b"\xff" * 4 + ascii_lower(doc_text).encode() + b"\xff"
        for pos in range(4, len(data)):
            for bit in range(8):
                bit_prefix = bit, data[pos] >> 8 - bit
                contexts = [
                    (data[pos - order : pos], bit_prefix) for order in CONTEXTS.orders
                ]
                yield pos - 4, bit, contexts, data[pos] >> 7 - bit & 1

    def log_odds(context):
        unquantized = math.log((counts[context, 1] + 0.4) / (counts[context, 0] + 0.4))
        return max(-127, min(127, round(unquantized * 12))) / 12

    events = (event for doc_text in train_texts for event in iter_bits(doc_text))
    counts = Counter(
        (context, value) for _, _, contexts, value in events for context in contexts
    )
    weights = initial_weights.astype(float)
    squared_gradient_sum = 400.0
    gradients = np.zeros(initial_weights.shape)
    corrections = Counter()
    pending_corrections = Counter()
    code_length = 0
    for pos, bit, contexts, value in iter_bits(text):
        if pos % 128 == bit == 0:
            squared_gradient_sum += gradients**2
            weights += 0.1 * gradients / np.sqrt(squared_gradient_sum)
            corrections.update(pending_corrections)
            gradients = gradients * 0
            pending_corrections = Counter()
        inputs = np.array([log_odds(context) for context in contexts])
        if bit == 0:
            prev_byte = contexts[0][0]
            byte_classes = [
                prev_byte in b" \t\n\r\xff",
                prev_byte.isalpha(),
                prev_byte >= b"\x80",
                True,
            ]
            gate = 2 * byte_classes.index(True) + (inputs[-1] != 0)
        logit = max(-15.99, min(15.99, weights[:, gate, bit] @ inputs))
        probability = 1 / (1 + math.exp(-logit - corrections[bit, int(logit + 16)]))
        code_length -= math.log2(probability if value else 1 - probability)
        gradients[:, gate, bit] += (value - probability) * inputs
        pending_corrections[bit, int(logit + 16)] += 0.005 * (value - probability)
    return code_length


def test_scores_match_bit_by_bit_reference(spark, model):
    rows = [
        (1, sample_sentence(700, 200)),
        (2, f"{random_sentence(2)} Ünï, 12\n" * 3),
        (3, None),
    ]
    scores = dict(
        score_documents(make_documents_df(spark, rows), model)
        .drop("bits_per_byte")
        .collect()
    )
    train_texts = [text for _, text in TRAINING_DOCUMENTS]
    expected = {
        n: -math.log10(2) * reference_code_length(text, train_texts, model.weights)
        for n, text in rows
    }
    assert scores == pytest.approx(expected, rel=1e-4)


def test_tuning_and_online_adaptation_reduce_code_length(mixer):
    held_out_texts = pa.array([sample_sentence(n) for n in range(500, 520)])
    untuned = Mixer.untuned(mixer.predictors)
    assert (
        mixer.code_lengths(held_out_texts).sum()
        < untuned.code_lengths(held_out_texts).sum()
    )
    short_bits, long_bits = mixer.code_lengths(pa.array(["wxyz" * 30, "wxyz" * 1800]))
    assert long_bits / 60 < 0.9 * short_bits


def test_adaptation_persists_across_long_text(mixer):
    base_bits, doubled_bits = mixer.code_lengths(
        pa.array(["wxyz" * 2048, "wxyz" * 4096])
    )
    assert doubled_bits - base_bits < 0.97 * base_bits


def test_rarely_used_gate_is_tuned(spark):
    texts = [sample_sentence(n, 5) for n in range(20_000)] + [
        "éàü" * (40 + n) for n in range(5)
    ]
    weights = fit_mixer(make_documents_df(spark, list(enumerate(texts)))).weights
    non_ascii_gate_weights = weights[:, 5]
    assert np.abs(non_ascii_gate_weights - 1 / len(CONTEXTS.orders)).max() > 0.01


def test_in_domain_text_takes_fewer_bits_and_rows_are_scored_independently(
    spark, model, mixer
):
    rows = [
        (1, sample_sentence(700)),
        (2, sample_sentence(700).upper()),
        (3, random_sentence(3)),
        *make_edge_case_documents(),
    ]
    scored = score_documents(make_documents_df(spark, rows), model).collect()
    by_id = {row.doc_id: row for row in scored}
    assert (
        by_id[1].bits_per_byte
        == by_id[2].bits_per_byte
        < 1.5
        < 5
        < by_id[3].bits_per_byte
    )
    individual_scores = [
        mixer.code_lengths(pa.array([text or ""]))[0] * -math.log10(2)
        for _, text in rows
    ]
    assert sorted(row.score for row in scored) == pytest.approx(
        sorted(individual_scores)
    )
    assert all(row.score < 0 for row in scored)


@pytest.mark.parametrize("common_words", [5, 100_000])
def test_unigram_scores_match_reference_for_any_common_word_limit(spark, common_words):
    train_rows = TRAINING_DOCUMENTS + make_edge_case_documents()[4:]
    rows = [(1, f"{sample_sentence(700).upper()} unseen"), *make_edge_case_documents()]
    model = count_tokens(make_documents_df(spark, train_rows))
    scored_df = compute_unigram_scores(
        make_documents_df(spark, rows), model, common_words=common_words
    )
    assert_rows_equal(scored_df, reference_unigram_scores(train_rows, rows))


def test_empty_tables(spark, model):
    empty_df = make_documents_df(spark, [])
    single_row_df = make_documents_df(spark, [(1, "a b")])
    assert score_documents(empty_df, model).isEmpty()
    assert score_documents(
        single_row_df, fit_mixer(empty_df, CONTEXTS)
    ).first().bits_per_byte == pytest.approx(8)
    assert_rows_equal(
        compute_unigram_scores(single_row_df, count_tokens(empty_df)), [(1, 3, 0, 0.0)]
    )


def test_language_model_scores_on_sample_corpus(spark, sample_tables):
    rows = read_stored_rows(sample_tables, "documents", "doc_id", "text")
    train_rows = [row for row in rows if zlib.crc32(b"%d" % row[0]) % 7 != 2]
    scored = language_model_scores(spark, sample_tables).toPandas()
    unigram_scores = scored[["doc_id", "n_tokens", "n_known", "base_score"]].itertuples(
        index=False
    )
    assert_rows_equal(unigram_scores, reference_unigram_scores(train_rows, rows))
    assert set(scored.train_tokens) == {scored.n_tokens[~scored.held_out].sum()}
    assert scored.bits_per_byte[scored.held_out].median() < 2.6
