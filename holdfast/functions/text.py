"""Case-insensitive keyword search in page text."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, contains, lit, lower, replace

# This byte never occurs in UTF-8, so no keyword can match across two texts joined by it.
_TEXT_BOUNDARY = b"\xff"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def fold_case(text: Column) -> Column:
    """Lowercase the text and normalise Greek final sigma to the standard sigma."""
    return replace(lower(text), lit("ς"), lit("σ"))


def to_search_bytes(
    texts: Sequence[Column], keywords: Iterable[str] | None = None
) -> Column:
    """Concatenate the texts into one case-folded byte string for `contains_any_keyword`.

    Nulls are treated as empty. Sigma normalisation is skipped if the given keywords have no sigma.
    """
    needs_sigma = keywords is None or any(
        "σ" in _casefold_keyword(word) for word in keywords
    )
    fold = fold_case if needs_sigma else lower
    folded = [fold(coalesce(text, lit(""))).cast("binary") for text in texts]
    return reduce(lambda left, right: concat(left, lit(_TEXT_BOUNDARY), right), folded)


def contains_any_keyword(search_bytes: Column, keywords: Iterable[str]) -> Column:
    """Check whether the output of `to_search_bytes` contains any keyword as a substring."""
    return any_of(
        contains(search_bytes, lit(_casefold_keyword(word).encode()))
        for word in keywords
    )


def matches_any(texts: Sequence[Column], patterns: Iterable[str]) -> Column:
    """Check whether any regular expression matches any of the texts, ignoring case."""
    has_match = any_of(
        text.rlike(f"(?iu){pattern}") for pattern in patterns for text in texts
    )
    return coalesce(has_match, lit(False))


def _casefold_keyword(keyword: str) -> str:
    return keyword.lower().replace("ς", "σ")
