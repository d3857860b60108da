"""Read raw file bytes as rows of bounded size, using Spark's built-in file sources.

Paths therefore resolve as they do in Spark, on any storage and with Spark's credentials. A small
file is read as one row by the `binaryFile` source. A large file is split by the `text` source,
which splits arbitrary bytes on line feeds without decoding, and its lines are regrouped into chunks.

Both return `file_key`, `length` (the file size), `block` and `content`. `block` starts at 0 and
increases through the file. Every `content` ends with a line feed, though the final one may not be
in the original file.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, replace, url_decode, when, xxhash64

from holdfast.operators.frames import create_literal_df
from holdfast.session import session_options, shuffle_partitions

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each file path to its size in bytes.
FileSizes = Mapping[str, int]

_MAX_BLOCK_BYTES = 4 * 2**20
_CHUNK_SCHEMA = "file_key bigint, length bigint, block bigint, content binary"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def block_bytes(split_bytes: int) -> int:
    """Return the target bytes of text per row. A row may exceed this to complete its last line."""
    return min(split_bytes, _MAX_BLOCK_BYTES)


def read_whole_files(
    spark: SparkSession, file_sizes: FileSizes, split_bytes: int
) -> DataFrame:
    """Read each file as a single chunk, coalescing partitions to avoid small output files."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, sum(file_sizes.values()) // split_bytes
    )
    scan_df = _load_exact_paths(spark, "binaryFile", file_sizes).coalesce(
        num_partitions
    )
    return scan_df.select(
        xxhash64("path").alias("file_key"),
        "length",
        lit(0).cast("long").alias("block"),
        _append_newline(col("content")),
    )


def read_in_chunks(
    spark: SparkSession, file_sizes: FileSizes, split_bytes: int
) -> DataFrame:
    """Read each file in parallel splits. Chunk boundaries are deterministic across evaluations."""
    lines_df = _read_lines(spark, file_sizes, split_bytes)
    column_names = lines_df.columns

    def build_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_key, parts in groupby(
            _group_lines_by_chunk(batches, block_bytes(split_bytes)), itemgetter(0)
        ):
            row = (*chunk_key, b"".join(content for _, content in parts))
            yield pa.record_batch([[value] for value in row], column_names)

    return lines_df.mapInArrow(build_chunks, _CHUNK_SCHEMA)


def read_sequentially(spark: SparkSession, file_sizes: FileSizes) -> DataFrame:
    """Read each file sequentially in its own task, with one row per line and no `block` column."""
    return _read_lines(spark, file_sizes, max(file_sizes.values())).drop("block")


def concat_content_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], bytes]]:
    """Yield each file's concatenated content within each batch, keyed by `(file_key, length)`."""
    for batch in batches:
        file_keys = batch["file_key"].to_numpy()
        lengths = batch["length"].to_numpy()
        for start, end in _find_group_bounds(file_keys):
            yield (file_keys[start], lengths[start]), _concat_lines(
                batch["content"], (start, end)
            )


def uri_to_path(uri: Column) -> Column:
    """Normalize a file URI to match the `path` column of the `binaryFile` source."""
    without_empty_host = replace(uri, lit(":///"), lit(":/"))
    return url_decode(replace(without_empty_host, lit("+"), lit("%2B")))


def _read_lines(
    spark: SparkSession, file_sizes: FileSizes, split_bytes: int
) -> DataFrame:
    uri = col("_metadata.file_path")
    lines_df = _load_exact_paths(
        _clone_session_with_fixed_splits(spark, split_bytes), "text", file_sizes
    ).select(
        xxhash64(when(uri.contains("%"), uri_to_path(uri)).otherwise(uri)),
        "_metadata.file_size",
        "_metadata.file_block_start",
        _append_newline(col("value").cast("binary")),
    )
    # A union runs in the session of its left side, so this binds the result to the original session.
    return create_literal_df(spark, [], _CHUNK_SCHEMA).limit(0).union(lines_df)


def _append_newline(content: Column) -> Column:
    return concat(content, lit(b"\n")).alias("content")


def _load_exact_paths(
    spark: SparkSession, file_format: str, paths: Iterable[str]
) -> DataFrame:
    """Load exactly the given files, without directory listing or glob expansion."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    with session_options(spark, {_LISTING_PARALLELISM_KEY: shuffle_partitions(spark)}):
        return spark.read.load(
            escaped_paths, file_format, recursiveFileLookup=True, lineSep="\n"
        )


def _clone_session_with_fixed_splits(
    spark: SparkSession, split_bytes: int
) -> SparkSession:
    """Clone the session with a fixed split size, which otherwise depends on the available cores."""
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(key, value)
    cloned_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    cloned_session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    return cloned_session


def _group_lines_by_chunk(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[tuple, bytes]]:
    """Yield concatenated lines keyed by the chunk they start in, regardless of Arrow batching."""
    current_split, offset = None, 0
    for batch in batches:
        file_keys, lengths, split_starts = (
            column.to_numpy() for column in batch.columns[:3]
        )
        for start, end in _find_group_bounds(file_keys, split_starts):
            if current_split != (file_keys[start], split_starts[start]):
                current_split = (file_keys[start], split_starts[start])
                offset = 0
            lines = batch["content"][start:end]
            line_sizes = pc.binary_length(lines).to_numpy()
            line_ends = offset + np.cumsum(line_sizes, dtype=np.int64)
            block_ids = split_starts[start] + (line_ends - line_sizes) // block_bytes
            offset = line_ends[-1]
            for bounds in _find_group_bounds(block_ids):
                yield (
                    file_keys[start],
                    lengths[start],
                    block_ids[bounds[0]],
                ), _concat_lines(lines, bounds)


def _concat_lines(lines: pa.Array, bounds: tuple[int, int]) -> bytes:
    (joined,) = pc.binary_join(
        pa.ListArray.from_arrays(bounds, lines), pa.scalar(b"", lines.type)
    )
    return joined.as_py()


def _find_group_bounds(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    is_boundary = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return pairwise([0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(columns[0])])
