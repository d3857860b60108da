"""Tokenize conversations and build a loss mask over the assistant's messages.

A conversation is rendered in full and encoded once, keeping each token's character offsets. The
sorted spans of the assistant's messages are then mapped to token indices by binary search. The
markers are special tokens, so no token crosses a message boundary.

    <turn>user<text>Hello</turn><turn>assistant<text>Hi</turn>

In roles and texts, backslashes are doubled and control strings are escaped with a backslash after
their first character. This prevents marker injection, and unescaping restores the exact original.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    expr,
    floor,
    lit,
    sort_array,
    struct,
)

from holdfast.llm.columns import null_to_empty
from holdfast.llm.encoders import Encoder, load_encoder
from holdfast.llm.tables import get_tokenizer_path
from holdfast.session import broadcast_if_small

TURN_START, TEXT_START, TURN_END = MARKERS = ("<turn>", "<text>", "</turn>")
DEFAULT_TOKENIZER = "byte_bpe_50k.tiktoken"

_TURN_PATTERN = re.compile("(.*?)".join(map(re.escape, MARKERS)), re.DOTALL)
_CONVERSATIONS_PER_BATCH = 128


@dataclass(frozen=True)
class ChatFormat:
    """A tokenizer with the chat markers as special tokens, plus the loss mask settings.

    The mask covers the text of `loss_roles` turns and, with `learn_to_stop`, their end markers.
    """

    encoder: Encoder
    needs_escape: re.Pattern
    loss_roles: tuple[str, ...] = ("assistant",)
    learn_to_stop: bool = False

    @classmethod
    def load(cls, path: str | None = None, **options) -> ChatFormat:
        """Load a rank file or JSON vocabulary, by default the byte-level one in `$TOKENIZER_DIR`."""
        encoder = load_encoder(
            Path(path or get_tokenizer_path(DEFAULT_TOKENIZER)), MARKERS
        )
        control_strings = encoder.controls.values()
        first_char_patterns = (
            f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in control_strings
        )
        return cls(
            encoder, re.compile("|".join([r"\\", *first_char_patterns])), **options
        )

    def escape(self, text: str) -> str:
        return self.needs_escape.sub(r"\g<0>\\", text)

    def render(self, turns: Iterable[tuple[str, str]]) -> tuple[str, np.ndarray]:
        """Return the formatted conversation and the character spans included in the loss."""
        rendered_turns, spans, length = [], [], 0
        for role, text in turns:
            header = TURN_START + self.escape(role) + TEXT_START
            rendered_turns.append(header + self.escape(text) + TURN_END)
            start = length + len(header)
            length = length + len(rendered_turns[-1])
            if role in self.loss_roles:
                spans.append(
                    (start, length if self.learn_to_stop else length - len(TURN_END))
                )
        return "".join(rendered_turns), np.array(spans, np.int64).reshape(-1, 2)

    def encode(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, np.ndarray, np.ndarray]:
        """Return the formatted conversation, its token ids and its loss mask."""
        text, spans = self.render(turns)
        tokens = self.encoder.encode(text)
        mask_deltas = np.zeros(len(tokens.ids) + 1, np.int64)
        np.add.at(mask_deltas, np.searchsorted(tokens.ends, spans[:, 0], "right"), 1)
        np.add.at(mask_deltas, np.searchsorted(tokens.starts, spans[:, 1], "left"), -1)
        return text, tokens.ids, np.cumsum(mask_deltas[:-1]) > 0

    def text_under_loss(self, token_ids: np.ndarray, loss_mask: np.ndarray) -> str:
        """Return the training target: the tokens selected by the mask, decoded and unescaped."""
        return unescape(self.encoder.decode(token_ids[loss_mask]))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation back into `(role, text)` pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def format_conversations(
    turns_df: DataFrame, chat_format: ChatFormat, turns_per_part: int = 1024
) -> DataFrame:
    """Encode `conv_id, turn, role, text` as `conv_id, part, n_parts, text, token_ids, loss_mask`.

    Each range of `turns_per_part` turn numbers forms a `part`, so no conversation has to fit in one
    task. Concatenating the `n_parts` parts in order gives exactly the full text, tokens and mask.

    Null roles and texts are treated as empty. Rows with the same turn number are all kept, ordered
    by role and text. Rows with a null turn come last, in a null part, and rows with a null id form
    one conversation. Text is never truncated, other columns are ignored, and empty input gives
    empty output.
    """
    turn = struct(
        "turn", null_to_empty("role").alias("role"), null_to_empty("text").alias("text")
    )
    part = floor(col("turn") / turns_per_part)
    bucketed_df = turns_df.select("conv_id", part.alias("part"), turn.alias("turn"))
    multipart_counts_df = (
        bucketed_df.groupBy(col("conv_id").alias("divided_id"))
        .agg(count_distinct(struct("part")).alias("n_parts"))
        .filter(col("n_parts") > 1)
    )
    parts_df = (
        bucketed_df.groupBy("conv_id", "part")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .join(
            broadcast_if_small(multipart_counts_df),
            expr("conv_id <=> divided_id"),
            "left",
        )
        .select(
            "conv_id", "part", coalesce("n_parts", lit(1)).alias("n_parts"), "turns"
        )
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _CONVERSATIONS_PER_BATCH):
                yield _encode_parts(
                    batch.slice(start, _CONVERSATIONS_PER_BATCH), chat_format
                )

    id_type = turns_df.schema["conv_id"].dataType.simpleString()
    return parts_df.mapInArrow(
        encode_batches,
        f"conv_id {id_type}, part bigint, n_parts bigint, text string, token_ids array<int>,"
        " loss_mask array<boolean>",
    )


def _encode_parts(parts: pa.RecordBatch, chat_format: ChatFormat) -> pa.RecordBatch:
    encoded = (
        chat_format.encode((turn["role"], turn["text"]) for turn in turns)
        for turns in parts["turns"].to_pylist()
    )
    texts, token_ids, masks = zip(*encoded, strict=True)
    return pa.record_batch(
        {
            "conv_id": parts["conv_id"],
            "part": parts["part"],
            "n_parts": parts["n_parts"],
            "text": pa.array(texts, pa.string()),
            "token_ids": pa.array(token_ids, pa.list_(pa.int32())),
            "loss_mask": pa.array(masks, pa.list_(pa.bool_())),
        }
    )
