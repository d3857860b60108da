"""Expressions that build rows and literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, inline, lit, struct


def alias_columns(columns: Mapping[str, Any]) -> list[Column]:
    """Return each column or Python value as a column aliased to its key."""
    return [lit(value).alias(name) for name, value in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into the given rows, which must all have the same keys."""
    return inline(array(*(struct(*alias_columns(row)) for row in rows)))


def nested_literal(value: Any, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)
