"""Decompress ZIP archives into blocks of lines, since Spark's built-in sources cannot read ZIP.

Python never opens the input files directly: all bytes arrive as rows. A ZIP archive has its central
directory at the end but is decompressed from the start, so an archive larger than one block is
spilled to an anonymous temp file on the executor's local disk. Neither a large archive nor the full
decompressed text of any archive is ever held in memory.
"""

from __future__ import annotations

import io
import os
import sys
import zipfile
from collections.abc import Iterable, Iterator
from errno import EINVAL
from itertools import count, groupby
from operator import itemgetter
from tempfile import TemporaryFile
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from holdfast.sources.chunks import concat_content_by_file

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_SCHEMA = pa.schema(
    {
        "file_key": pa.int64(),
        "block": pa.int64(),
        "text": pa.string(),
        "damaged": pa.bool_(),
    }
)


def decompress_archives(archives_df: DataFrame, block_bytes: int) -> DataFrame:
    """Decompress archives into line-aligned blocks of `text`.

    Each archive's rows must be contiguous and in order within one partition, as nothing is shuffled
    or sorted. An archive that does not contain exactly one valid UTF-8 file also yields a row
    flagged `damaged`, and its other rows must be discarded.
    """

    def decompress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (file_key, length), parts in groupby(
            concat_content_by_file(batches), itemgetter(0)
        ):
            with (
                io.BytesIO() if length <= block_bytes else _open_temp_file()
            ) as archive_file:
                archive_file.writelines(content for _, content in parts)
                archive_file.truncate(min(archive_file.tell(), length))
                for block in _iter_text_blocks(archive_file, block_bytes):
                    yield pa.RecordBatch.from_pylist(
                        [{"file_key": file_key, **block}], _BLOCK_SCHEMA
                    )

    content_df = archives_df.select("file_key", "length", "content")
    return content_df.mapInArrow(
        decompress_partition,
        "file_key bigint, block bigint, text string, damaged boolean",
    )


def _open_temp_file() -> BinaryIO:
    return TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0] or None
    )


def _iter_text_blocks(archive_file: BinaryIO, block_bytes: int) -> Iterator[dict]:
    """Yield an archive's text blocks, ending with a `damaged` row if it is corrupt.

    Corruption raises many different exception types, so the handler is broad. Memory and system
    errors are re-raised to fail the task.
    """
    try:
        archive = zipfile.ZipFile(archive_file)
        (entry,) = (entry for entry in archive.infolist() if not entry.is_dir())
        with io.BufferedReader(archive.open(entry)) as reader:
            for block_index in count():
                if not (lines := reader.read(block_bytes) + reader.readline()):
                    return
                terminated_lines = lines if lines.endswith(b"\n") else lines + b"\n"
                yield {
                    "block": block_index,
                    "text": terminated_lines.decode(),
                    "damaged": False,
                }
    except Exception as error:
        # EINVAL, from seeking to an invalid offset, is the only system error caused by corruption.
        if isinstance(error, MemoryError) or getattr(error, "errno", None) not in (
            None,
            EINVAL,
        ):
            raise
        yield {"damaged": True}
