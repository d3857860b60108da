"""Suffix array construction and batched phrase search over one shard of word ids."""

from __future__ import annotations

import numpy as np

# Terminates a suffix. Separates documents and replaces words that cannot occur in any phrase.
SENTINEL = 0


def build_suffix_array(word_ids: np.ndarray) -> np.ndarray:
    """Return the suffix array of `word_ids`, which must end with `SENTINEL`.

    Uses prefix doubling: each pass doubles the prefix length and sorts only the tied suffixes.
    """
    suffix_array = np.argsort(word_ids)
    keys = word_ids[suffix_array]
    is_group_start = np.append(True, keys[1:] != keys[:-1]) | (keys == SENTINEL)
    unresolved = np.arange(len(word_ids))
    rank = np.empty(len(word_ids), np.int64)
    prefix_length = 1
    while True:
        rank[suffix_array[unresolved]] = np.maximum.accumulate(
            unresolved * is_group_start
        )
        unresolved = unresolved[~(is_group_start & np.append(is_group_start[1:], True))]
        if not len(unresolved):
            return suffix_array
        tied_suffixes = suffix_array[unresolved]
        keys = rank[tied_suffixes] * len(word_ids) + rank[tied_suffixes + prefix_length]
        sort_order = np.argsort(keys)
        suffix_array[unresolved], keys = tied_suffixes[sort_order], keys[sort_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        prefix_length *= 2


def find_phrase_ranges(
    word_ids: np.ndarray,
    suffix_array: np.ndarray,
    query_ids: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `suffix_array` range prefixed by each phrase `query_ids[start:start + size]`."""
    low = np.zeros(len(starts), np.int64)
    high = np.full(len(starts), len(suffix_array))
    for depth in range(sizes.max(initial=0)):
        active = np.flatnonzero((low < high) & (sizes > depth))
        targets = query_ids[starts[active] + depth]
        low[active] = _bisect_left(
            word_ids[depth:], suffix_array, low[active], high[active], targets
        )
        high[active] = _bisect_left(
            word_ids[depth:], suffix_array, low[active], high[active], targets + 1
        )
    return low, high


def _bisect_left(
    word_ids: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Binary search each range for the first index whose word id is not less than its target."""
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        is_less = word_ids[suffix_array[mid]] < targets[active]
        low[active[is_less]] = mid[is_less] + 1
        high[active[~is_less]] = mid[~is_less]
    return low
