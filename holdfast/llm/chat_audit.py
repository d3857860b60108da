"""Audit formatted conversations by parsing them back to detect lost text or incorrect masking."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.llm.chat import ChatFormat, parse_turns

type _Record = dict[str, Any]

_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint, n_tokens bigint, loss_tokens bigint"
)
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "loss_tokens")
_CHARS_PER_BATCH = 2**20


def audit_conversations(formatted_df: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests from `format_conversations` output alone.

    `turns_sha256` covers the role and the text of each parsed turn, each followed by a line feed.
    `loss_sha256` and `loss_chars` cover the decoded tokens selected by the loss mask.

    Parts are parsed and decoded before the shuffle, and single-part conversations are hashed there
    too. Hashing is sequential, so the texts of a multi-part conversation are then streamed through
    a single task, which only hashes them, one batch at a time.
    """

    def summarize_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[_Record]:
        for batch in batches:
            yield from (
                _summarize_part(part, chat_format) for part in batch.to_struct_array()
            )

    def merge_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[_Record]:
        parts = (part for batch in batches for part in batch.to_pylist())
        for (conv_id, is_single_part), group in groupby(
            parts, itemgetter("conv_id", "whole")
        ):
            yield from (
                group
                if is_single_part
                else [{"conv_id": conv_id, **_compute_digests(group)}]
            )

    part_schema = (
        f"{_DIGEST_SCHEMA}, part bigint, whole boolean, said string, taught string"
    )
    sorted_parts_df = (
        _map_to_records(formatted_df, summarize_parts, part_schema)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("part"))
    )
    return _map_to_records(sorted_parts_df, merge_parts, _DIGEST_SCHEMA)


def _summarize_part(part: pa.StructScalar, chat_format: ChatFormat) -> _Record:
    """Return a part's counts, plus its digests if it is the only part, or its texts otherwise."""
    text = part["text"].as_py()
    turns = parse_turns(text)
    mask = part["loss_mask"].values.to_numpy(zero_copy_only=False)
    loss_text = chat_format.text_under_loss(part["token_ids"].values.to_numpy(), mask)
    summary = {
        "said": "".join(f"{role}\n{content}\n" for role, content in turns),
        "taught": loss_text,
        "n_turns": len(turns),
        "loss_chars": len(loss_text),
        "formatted_chars": len(text),
        "n_tokens": len(mask),
        "loss_tokens": int(mask.sum()),
    }
    is_single_part = part["n_parts"].as_py() == 1
    metadata = {
        "conv_id": part["conv_id"].as_py(),
        "part": part["part"].as_py(),
        "whole": is_single_part,
    }
    return metadata | (_compute_digests([summary]) if is_single_part else summary)


def _compute_digests(parts: Iterable[_Record]) -> _Record:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    for part in parts:
        turns_hash.update(part["said"].encode())
        loss_hash.update(part["taught"].encode())
        for name in _COUNT_COLUMNS:
            counts[name] += part[name]
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _map_to_records(
    df: DataFrame,
    map_fn: Callable[[Iterable[pa.RecordBatch]], Iterator[_Record]],
    fields_ddl: str,
) -> DataFrame:
    """Apply `map_fn` to each partition. The output schema is `conv_id` plus `fields_ddl`."""
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(fields_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, n_chars = [], 0
        for record in map_fn(batches):
            records.append(record)
            n_chars += record["formatted_chars"]
            if n_chars >= _CHARS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records, arrow_schema)
                records, n_chars = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return df.mapInArrow(map_partition, schema)
