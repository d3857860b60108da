"""Strict parsing of raw strings into typed values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_csv, when

# A plain cast is too lenient: it trims whitespace and accepts partial dates, time zones and year 0.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_INTEGER_PATTERN = r"[+-]?\d+"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" \d\d:\d\d:\d\d",
}


def null_if_missing(text: Column, missing_tokens: Sequence[str]) -> Column:
    """Replace missing-value placeholders with null."""
    return when(~text.isin(*missing_tokens), text)


def parse_strictly(text: Column, data_type: str, pattern: str | None = None) -> Column:
    """Parse a string as `data_type`, returning null unless it matches the format exactly.

    Dates are `yyyy-MM-dd` and timestamps `yyyy-MM-dd HH:mm:ss`, unless `pattern` overrides this.
    """
    if data_type == "string":
        return text
    if pattern is None:
        return when(
            text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
        )
    # from_csv is Spark's only pattern-based parser that neither raises nor applies a time zone.
    options = {"timestampNTZFormat": pattern, "sep": "\x1f"}
    return from_csv(text, "value timestamp_ntz", options)["value"].cast(data_type)
