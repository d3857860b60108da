"""Column expressions shared by the operators that run entirely in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    concat_ws,
    greatest,
    inline,
    lit,
    size,
    split,
    transform,
    translate,
)

WHITESPACE = " \t\n\x0b\x0c\r"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text: Column | str, separator: str = f"[{WHITESPACE}]+") -> Column:
    """Split `text` on `separator` into non-empty tokens. Null returns an empty array."""
    return array_remove(split(null_to_empty(text), separator), "")


def map_sliding_windows(
    items: Column, width: int, func: Callable[..., Column]
) -> Column:
    """Apply `func` to each sliding window of `width` items. Bind `items` with `let` if expensive."""
    first_items = F.slice(items, 1, greatest(size(items) - (width - 1), lit(0)))
    return transform(
        first_items,
        lambda first, i: func(first, *(items[i + k] for k in range(1, width))),
    )


def word_ngrams(words: Column, width: int) -> Column:
    """Return all n-grams of `width` words as space-separated strings."""
    return map_sliding_windows(words, width, lambda *window: concat_ws(" ", *window))


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once, even if `body` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct into columns so that downstream filters do not re-evaluate it."""
    return inline(array(struct))
