"""Encode text to token ids and decode it again with a SentencePiece BPE model.

Both are narrow transformations, so neither shuffles. No piece spans a word and the spaces that
follow it. Each task therefore pre-tokenizes at those boundaries, encodes each distinct word once
by backtracking, and gathers the ids for all occurrences with vectorized operations.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from holdfast.llm.backtracking import BacktrackingEncoder
from holdfast.llm.batches import (
    make_list_array,
    sizes_to_offsets,
    concat_ranges,
    chunk_by_size,
    iter_text_slices,
)
from holdfast.llm.tables import get_tokenizer_path

DEFAULT_MODEL = "piece_bpe_32k.model"

# The symbol that represents a space in a model file.
_SPACE_SYMBOL = "▁"

# Each task clears its cache of encoded words when it reaches roughly this size.
_CACHE_BYTES = 96 * 2**20
_BYTES_PER_WORD = 120

_IDS_PER_SLICE = 2**20

# Neither byte occurs in valid UTF-8. During decoding, 0xFF marks control ids, and 0xFE is the
# placeholder for a literal 0xFE or 0xFF byte.
_CONTROL_MARK, _NEVER_VALID = b"\xff", b"\xfe"
_ESCAPED_BYTES = {0xDC00 + byte: "�" for byte in range(0x80, 0xFF)} | {0xDCFF: ""}


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with literal spaces. `surfaces` holds the bytes for each id."""

    ids: Mapping[str, int]
    scores: Mapping[str, float]
    byte_ids: Sequence[int]
    surfaces: Sequence[bytes]
    leading_blank: bool
    start_id: int
    end_id: int
    unknown_id: int


def load_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece model file, defaulting to `DEFAULT_MODEL` in `$TOKENIZER_DIR`.

    The model must use BPE with byte fallback and no text normalization.
    """
    proto = ModelProto.FromString(
        Path(path or get_tokenizer_path(DEFAULT_MODEL)).read_bytes()
    )
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    ids, scores, byte_ids, surfaces = {}, {}, {}, []
    for piece_id, entry in enumerate(proto.pieces):
        piece = entry.piece.replace(_SPACE_SYMBOL, " ")
        if entry.type == entry.NORMAL and not re.search("[^ ] ", piece):
            ids[piece], scores[piece] = piece_id, entry.score
            surfaces.append(piece.encode())
        elif entry.type == entry.BYTE:
            byte_ids[byte := int(piece[1:-1], 16)] = piece_id
            surfaces.append(min(bytes([byte]), _NEVER_VALID))
        elif entry.type == entry.CONTROL:
            surfaces.append(_CONTROL_MARK)
        elif entry.type == entry.UNKNOWN:
            surfaces.append(trainer.unk_surface.encode())
        else:
            raise ValueError(
                f"piece {entry.piece!r} is user-defined, unused or spans words"
            )
    normalizes_text = (
        normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
    )
    if trainer.model_type != TrainerSpec.BPE or len(byte_ids) != 256 or normalizes_text:
        raise ValueError(
            "the model must be BPE with byte fallback and without normalisation"
        )
    ids_by_byte = [byte_ids[byte] for byte in range(256)]
    special_ids = trainer.bos_id, trainer.eos_id, trainer.unk_id
    return PieceModel(
        ids, scores, ids_by_byte, surfaces, normalizer.add_dummy_prefix, *special_ids
    )


def encode_documents(
    documents: DataFrame, model: PieceModel, add_bos: bool = False, add_eos: bool = True
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each row's full text, with optional BOS and EOS ids.

    Null and empty texts produce only the requested BOS and EOS ids. Out-of-vocabulary characters
    fall back to byte ids. Among merges with equal scores, the leftmost is applied first. Duplicate
    rows and rows with a null `doc_id` are encoded normally. Empty input gives an empty result.
    Other columns are ignored.
    """
    prefix_ids = [model.start_id] * add_bos
    suffix_ids = [model.end_id] * add_eos

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _WordEncoder(model)
        for texts in batches:
            parts = [
                _encode_texts(chunk, encoder, prefix_ids, suffix_ids)
                for chunk in iter_text_slices(texts)
            ]
            yield pa.concat_arrays(parts)

    return documents.select(
        "doc_id", arrow_udf(encode, "array<int>")("text").alias("ids")
    )


def decode_ids(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text. A null array decodes to an empty string.

    Control ids and null ids produce no text. Each invalid UTF-8 byte and each out-of-vocabulary id
    decodes to U+FFFD. U+2581 in the original text decodes to a space.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        surfaces = pa.array([*model.surfaces, _NEVER_VALID, _CONTROL_MARK], pa.binary())
        for rows in batches:
            sizes = pc.list_value_length(rows).fill_null(0).to_numpy()
            chunks = chunk_by_size(sizes, _IDS_PER_SLICE)
            parts = [
                _decode_rows(rows[chunk], sizes[chunk], surfaces, model)
                for chunk in chunks
            ]
            yield pa.concat_arrays(parts)

    return arrow_udf(decode, "string")(ids)


class _WordEncoder(dict):
    """A cache that maps each word to its token ids, packed as 32-bit integers."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self._pieces = BacktrackingEncoder(model.scores).pieces
        self._packed = {
            piece: array("i", [piece_id]).tobytes()
            for piece, piece_id in model.ids.items()
        }
        self._size = 0

    def __missing__(self, word: bytes) -> bytes:
        if self._size > _CACHE_BYTES:
            self.clear()
            self._size = 0
        packed = self._packed
        pieces = self._pieces(word.decode(errors="replace"))
        self[word] = ids = b"".join(
            [packed.get(piece) or self._bytes(piece) for piece in pieces]
        )
        self._size += _BYTES_PER_WORD + len(word) + len(ids)
        return ids

    def _bytes(self, character: str) -> bytes:
        return array(
            "i", [self.model.byte_ids[byte] for byte in character.encode()]
        ).tobytes()


def _encode_texts(
    texts: pa.Array, encoder: _WordEncoder, prefix_ids: list, suffix_ids: list
) -> pa.Array:
    dummy_prefix = b" " * encoder.model.leading_blank
    byte_strings = [
        text and dummy_prefix + text.replace(_SPACE_SYMBOL.encode(), b" ")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    words, first_word_indices = _pretokenize(byte_strings)
    encoded_words = [encoder[word] for word in words.dictionary.to_pylist()]
    lengths = np.fromiter(map(len, encoded_words), np.int64) // 4
    codes = words.indices.to_numpy()
    gather_indices = concat_ranges(sizes_to_offsets(lengths)[codes], lengths[codes])
    ids = np.frombuffer(b"".join(encoded_words), np.int32)[gather_indices]
    offsets = sizes_to_offsets(lengths[codes])

    offsets = offsets[first_word_indices]
    insert_positions = np.array(
        [offsets[:-1]] * len(prefix_ids) + [offsets[1:]] * len(suffix_ids), np.int64
    )
    output_ids = np.insert(
        ids, insert_positions.T.ravel(), np.tile(prefix_ids + suffix_ids, len(texts))
    )
    return make_list_array(np.diff(offsets) + len(insert_positions), output_ids)


def _pretokenize(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words, including their leading spaces, and the index of each text's first word."""
    joined = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    is_space = np.frombuffer(joined, np.uint8) == ord(" ")
    is_word_start = np.zeros(len(joined) + 1, bool)
    is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[offsets] = True
    starts = np.flatnonzero(is_word_start)
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(joined)]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(starts, offsets)


def _decode_rows(
    rows: pa.Array, sizes: np.ndarray, surfaces: pa.Array, model: PieceModel
) -> pa.Array:
    raw_ids = pc.list_flatten(rows)
    vocab_size = len(model.surfaces)
    in_vocab = pc.and_(pc.greater_equal(raw_ids, 0), pc.less(raw_ids, vocab_size))
    ids = pc.if_else(in_vocab, raw_ids, vocab_size).fill_null(vocab_size + 1).to_numpy()
    joined = pc.binary_join(make_list_array(sizes, surfaces.take(ids)), b"").to_pylist()

    texts = []
    literal_ids = {*model.byte_ids, model.unknown_id}
    for raw_text, start in zip(joined, sizes_to_offsets(sizes).tolist()):
        text = raw_text.lstrip(_CONTROL_MARK)
        if (
            model.leading_blank
            and text
            and ids[start + len(raw_text) - len(text)] not in literal_ids
        ):
            text = text.removeprefix(b" ")
        try:
            texts.append(text.rstrip(_CONTROL_MARK).decode())
        except UnicodeDecodeError:
            texts.append(
                text.decode(errors="surrogateescape").translate(_ESCAPED_BYTES)
            )
    return pa.array(texts, pa.string())
