"""Backtracking byte-pair encoding (BPE), which avoids running merges over the whole word.

A piece sequence is the BPE encoding of its text if and only if every adjacent pair re-encodes to
the same two pieces in isolation. The encoder therefore tries the longest match at each position and
backtracks by shortening the previous piece. Only one valid sequence reaches any position, so failed
positions never need to be retried and the running time is linear in the length of the word.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import ahocorasick

_PAIR_CACHE_SIZE = 2**18


class BacktrackingEncoder:
    """BPE encoder built from per-piece merge scores. Any single character is a valid piece."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._shorter = {
            piece: self._longest_prefix(piece) for piece in scores if len(piece) > 1
        }
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        # On reversed input, the automaton groups matches by start position, longest first.
        self._automaton = ahocorasick.Automaton()
        for piece in self._shorter or scores:
            self._automaton.add_word(piece[::-1], piece)
        self._automaton.make_automaton()

    def pieces(self, word: str) -> list[str]:
        """Split a non-empty word into BPE pieces."""
        longest_matches = self._longest_matches(word)
        length = len(word)
        is_compatible = self._compatible
        failed_bitset = bytearray(length // 8 + 1)
        stack, start, piece = [""], 0, longest_matches[0]
        while True:
            end = start + len(piece)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and is_compatible(
                stack[-1], piece
            ):
                stack.append(piece)
                if end == length:
                    return stack[1:]
                start, piece = end, longest_matches[end]
                continue
            while len(piece) == 1:
                failed_bitset[start >> 3] |= 1 << (start & 7)
                piece = stack.pop()
                start -= len(piece)
            piece = self._shorter[piece]

    def _longest_matches(self, word: str) -> list[str]:
        matches, prev_index = list(word), -1
        for reverse_index, piece in self._automaton.iter(word[::-1]):
            if reverse_index != prev_index:
                matches[~reverse_index], prev_index = piece, reverse_index
        return matches

    def _longest_prefix(self, piece: str) -> str:
        prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
        return next((prefix for prefix in prefixes if prefix in self._scores), piece[0])

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check that a pair re-encodes to itself, merging by highest score, leftmost on ties."""
        symbols, scores = list(left + right), self._scores
        while True:
            candidates = enumerate(map("".join, pairwise(symbols)))
            merges = [
                (-scores[piece], index, piece)
                for index, piece in candidates
                if piece in scores
            ]
            if not merges:
                return symbols == ([left, right] if left else [right])
            _, index, piece = min(merges)
            symbols[index : index + 2] = [piece]
