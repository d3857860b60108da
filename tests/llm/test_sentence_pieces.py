import hashlib
import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from holdfast.llm.backtracking import BacktrackingEncoder
from holdfast.llm.queries import piece_round_trip
from holdfast.llm.sentence_pieces import (
    DEFAULT_MODEL,
    decode_ids,
    encode_documents,
    load_model,
)
from holdfast.llm.tables import get_tokenizer_path
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def model():
    return load_model()


def reference_bpe_merge(word, scores):
    """Tokenize a word by repeatedly merging the highest-scoring adjacent pair."""
    symbols = list(word)
    while candidates := [
        n for n in range(len(symbols) - 1) if symbols[n] + symbols[n + 1] in scores
    ]:
        best = max(candidates, key=lambda n: scores[symbols[n] + symbols[n + 1]])
        symbols[best] += symbols.pop(best + 1)
    return symbols


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=4), st.integers(-4, 0), min_size=1
    ),
    st.text("aabbc", min_size=1, max_size=60),
)
def test_backtracking_matches_reference_bpe_with_tied_scores(scores, word):
    assert BacktrackingEncoder(scores).pieces(word) == reference_bpe_merge(word, scores)


def test_edge_case_encoding_and_decoding_match_sentencepiece(spark, library, model):
    rng, pieces = random.Random(3), sorted(model.ids)
    texts = [
        " " * n_spaces + suffix
        for n_spaces in range(70)
        for suffix in ("", "the", "\n")
    ]
    texts += [
        "▁",
        "a▁▁ b ",
        "<s></s><unk><0x41>",
        "�\U0010ffff",
        "ab" * 100_000,
        "=" * 5000,
    ]
    texts += ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(2000)]
    texts += ["".join(map(chr, rng.choices(range(0xD800), k=20))) for _ in range(50)]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    encoded_df = encode_documents(make_documents_df(spark, rows), model)
    expected = [(n, library.encode(text or "", add_eos=True)) for n, text in rows]
    assert_rows_equal(
        encoded_df.withColumn("text", decode_ids("ids", model)),
        [(n, ids, library.decode(ids)) for n, ids in expected],
    )


@pytest.mark.parametrize(
    ("start", "end"), [(True, True), (True, False), (False, False)]
)
def test_bos_and_eos_tokens(spark, library, model, start, end):
    rows = [(1, None), (2, ""), (3, "Two words"), (4, ""), (5, "x")]
    assert_rows_equal(
        encode_documents(make_documents_df(spark, rows).coalesce(1), model, start, end),
        [
            (n, library.encode(text or "", add_bos=start, add_eos=end))
            for n, text in rows
        ],
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library, model):
    rng = random.Random(4)
    byte_ids = [
        model.byte_ids[byte] for byte in b" A\xe2\x96\x81\xed\xa0\xf0\xc0\xfe\xff"
    ]
    candidate_ids = [
        0,
        1,
        2,
        model.ids[" "],
        model.ids["  "],
        model.ids[" the"],
        *byte_ids,
    ]
    rows = [rng.choices(candidate_ids, k=rng.randrange(7)) for _ in range(3000)]
    expected = [(ids, library.decode(ids)) for ids in rows]
    expected += [(None, ""), ([None, model.ids[" the"], -1, 32_000], "the��")]
    ids_df = spark.createDataFrame([row[:1] for row in expected], "ids array<int>")
    assert_rows_equal(ids_df.select("ids", decode_ids("ids", model)), expected)


def test_empty_input(spark, model):
    assert (
        encode_documents(make_documents_df(spark, []), model)
        .select(decode_ids("ids", model))
        .isEmpty()
    )


def test_load_model_rejects_non_bpe_model(tmp_path, library):
    proto = ModelProto.FromString(library.serialized_model_proto())
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="must be BPE"):
        load_model(tmp_path / "other.model")


def test_load_model_raises_when_tokenizer_dir_is_unset(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(RuntimeError, match="set TOKENIZER_DIR"):
        load_model()


def test_round_trip_on_sample_corpus(spark, sample_tables, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in read_stored_rows(sample_tables, "documents", "doc_id", "text"):
        ids = library.encode(text or "", add_eos=True)
        serialized_ids = " ".join(map(str, ids))
        expected.append(
            (
                doc_id,
                len(ids),
                sha256_hex(serialized_ids),
                sha256_hex(library.decode(ids)),
            )
        )
    result = piece_round_trip(spark, sample_tables)
    assert_rows_equal(result, expected)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("encode(") == 1 and "Exchange" not in plan
