"""Tests for chat formatting and loss masking. All conversations defined here are synthetic."""

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.chat import (
    MARKERS,
    TURN_END,
    ChatFormat,
    format_conversations,
    parse_turns,
)
from holdfast.llm.chat_audit import audit_conversations
from holdfast.llm.tables import SCHEMAS, read_table
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import random_sentence, read_stored_rows, with_conflicting_columns

CONVERSATION_SCHEMA = SCHEMAS["conversations"]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [*MARKERS, "<|endoftext|>", "\\", "<", "turn>", "/", " ", "\n", "😀", "é", "a"]
    ),
    max_size=8,
).map("".join)


@pytest.fixture(scope="module")
def chat_format():
    return ChatFormat.load()


@pytest.fixture(scope="module")
def json_format():
    return ChatFormat.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, assistant_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        )
        yield conv_id, len(turns), transcript_digest, len(
            assistant_text
        ), assistant_digest


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.just("assistant") | EDGE_CASE_TEXT_STRATEGY, EDGE_CASE_TEXT_STRATEGY
        ),
        min_size=1,
        max_size=5,
    )
)
def test_text_cannot_inject_special_tokens_or_leak_into_loss_mask(chat_format, turns):
    text, token_ids, mask = chat_format.encode(turns)
    assert parse_turns(text) == turns
    special_tokens = chat_format.encoder.controls
    assert [special_tokens[n] for n in token_ids if n in special_tokens] == [
        *MARKERS
    ] * len(turns)
    assistant_text = "".join(content for role, content in turns if role == "assistant")
    assert chat_format.text_under_loss(np.array(token_ids), mask) == assistant_text


@settings(deadline=None, database=None)
@given(
    st.lists(EDGE_CASE_TEXT_STRATEGY | st.text("ab '7\t語ß"), max_size=6).map("".join)
)
def test_both_vocabulary_files_produce_same_tokens_and_spans(
    chat_format, json_format, text
):
    np.testing.assert_equal(
        chat_format.encoder.encode(text), json_format.encoder.encode(text)
    )


@pytest.mark.parametrize("blanks", [1024, 1025, 1026, 2049, 1_100_000])
def test_both_vocabulary_files_encode_long_whitespace_runs_identically(
    chat_format, json_format, blanks
):
    turns = [("assistant", "\n" * blanks + "end")]
    np.testing.assert_equal(chat_format.encode(turns), json_format.encode(turns))


def test_loss_mask_can_include_turn_end_token():
    stop_format = ChatFormat.load(learn_to_stop=True)
    _, token_ids, mask = stop_format.encode(
        [("user", "Hello"), ("assistant", "Hi"), ("user", "Bye")]
    )
    assert stop_format.text_under_loss(np.array(token_ids), mask) == f"Hi{TURN_END}"


def test_concatenated_parts_match_full_conversation_encoding(spark, chat_format):
    turns = [(["user", "assistant"][n % 2], f" turn {n} ") for n in range(50)]
    input_df = make_df(
        spark,
        [(1, n, *turn) for n, turn in enumerate(turns)][::-1],
        CONVERSATION_SCHEMA,
    )
    parts = (
        format_conversations(input_df, chat_format, turns_per_part=8)
        .orderBy("part")
        .collect()
    )
    text, token_ids, mask = chat_format.encode(turns)
    assert {part.n_parts for part in parts} == {7}
    assert len(parts) == 7 and "".join(part.text for part in parts) == text
    assert [n for part in parts for n in part.token_ids] == token_ids.tolist()
    assert [flag for part in parts for flag in part.loss_mask] == mask.tolist()


def test_edge_case_rows_round_trip(spark, chat_format):
    rows = [
        (1, None, "assistant", "last"),
        (1, 5000, "assistant", random_sentence(1, 40_000)),
        (1, -1, None, None),
        (2, 0, "user", "tie"),
        (2, 0, "assistant", "twice\\"),
        (2, 0, "assistant", "twice\\"),
        (3, 0, "assistant", ""),
        (None, 1, "assistant", "\x00\r\n"),
        (None, 0, "user", "nobody's"),
        (None, None, "assistant", "in a part of its own"),
        (4, None, "assistant", "whole, without a turn"),
        (5, 9000, "assistant", "whole, in a late part"),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(make_df(spark, rows, CONVERSATION_SCHEMA)), chat_format
    )
    audit_rows = audit_conversations(formatted_df, chat_format).collect()
    assert_rows_equal([row[:5] for row in audit_rows], reference_digests(rows))


def test_empty_input(spark, chat_format):
    formatted_df = format_conversations(
        make_df(spark, [], CONVERSATION_SCHEMA), chat_format
    )
    assert audit_conversations(formatted_df, chat_format).isEmpty()


def test_sample_conversations_match_reference_digests(
    spark, sample_tables, chat_format
):
    formatted_df = format_conversations(
        read_table(spark, sample_tables, "conversations"), chat_format
    )
    rows = read_stored_rows(
        sample_tables, "conversations", "conv_id", "turn", "role", "text"
    )
    audit_rows = audit_conversations(formatted_df, chat_format).collect()
    assert_rows_equal([row[:5] for row in audit_rows], reference_digests(rows))
