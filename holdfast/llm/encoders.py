"""Tokenizers that return character offsets, for tiktoken and Hugging Face vocabulary files."""

from __future__ import annotations

import base64
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import Tokenizer

END_OF_TEXT = "<|endoftext|>"

# Pre-tokenization pattern for byte-level BPE. Long runs of whitespace are matched in fixed-size
# chunks, which gives the same splits without overflowing the regex engine's stack.
BYTE_BPE_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{1024}(?=\s\s))*\s+(?!\S)|\s+"
)


class Tokens(NamedTuple):
    """Token ids and their character spans. A character split across tokens is in each one's span."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class RankEncoder:
    """Byte-level BPE from a `.tiktoken` file, extended with `END_OF_TEXT` and `special_tokens`.

    The tokens reproduce the text byte for byte, so their spans are cumulative sums of their lengths.
    """

    def __init__(
        self,
        path: Path,
        special_tokens: Sequence[str],
        split_pattern: str = BYTE_BPE_SPLIT_PATTERN,
    ) -> None:
        lines = map(bytes.split, path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.controls = dict(
            enumerate([END_OF_TEXT, *special_tokens], start=max(ranks.values()) + 1)
        )
        special_token_ids = {text: token_id for token_id, text in self.controls.items()}
        self._encoding = tiktoken.Encoding(
            path.name,
            pat_str=split_pattern,
            mergeable_ranks=ranks,
            special_tokens=special_token_ids,
        )
        self._characters_begun = np.zeros(self._encoding.n_vocab, np.int32)
        self._begins_midway = np.zeros(self._encoding.n_vocab, bool)
        for token_id in [*ranks.values(), *self.controls]:
            token = self._encoding.decode_single_token_bytes(token_id)
            is_continuation = [byte & 0xC0 == 0x80 for byte in token]
            self._characters_begun[token_id] = is_continuation.count(False)
            self._begins_midway[token_id] = any(is_continuation[:1])

    def encode(self, text: str) -> Tokens:
        ids = self._encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        char_counts = self._characters_begun[ids]
        ends = np.cumsum(char_counts)
        return Tokens(ids, ends - char_counts - self._begins_midway[ids], ends)

    def decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode(ids.tolist())


class JsonEncoder:
    """Any tokenizer in the Hugging Face `tokenizers` JSON format, extended with `special_tokens`."""

    def __init__(self, path: Path, special_tokens: Sequence[str]) -> None:
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A post-processor may trim whitespace from offsets, which would leave gaps in the loss mask.
        self._tokenizer.post_processor = None
        self._tokenizer.add_special_tokens(list(special_tokens))
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self.controls = {
            token_id: token.content
            for token_id, token in added_tokens.items()
            if token.special
        }

    def encode(self, text: str) -> Tokens:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        starts, ends = np.array(encoding.offsets, np.int64).reshape(-1, 2).T
        return Tokens(np.array(encoding.ids, np.int32), starts, ends)

    def decode(self, ids: np.ndarray) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)


type Encoder = RankEncoder | JsonEncoder


def load_encoder(path: Path, special_tokens: Sequence[str]) -> Encoder:
    """Load the encoder for the file's extension. `.tiktoken` files encode several times faster."""
    return (RankEncoder if path.suffix == ".tiktoken" else JsonEncoder)(
        path, special_tokens
    )
