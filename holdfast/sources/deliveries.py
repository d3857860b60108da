"""Turning a folder of delivered CSV and ZIP files into typed records.

A file is named after its feed, such as `claims.csv`, optionally behind a delivery number that
becomes its `file_id`, such as `1042_claims.csv`. Spark's file sources list, split and read the
files. A large one is parsed by many tasks, and no size of file, record or header changes a result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    make_valid_utf8,
    nvl2,
    pmod,
    regexp_extract,
    substr,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from holdfast.functions.parsing import null_if_missing, parse_strictly
from holdfast.functions.shaping import alias_columns
from holdfast.operators.frames import union_by_name
from holdfast.session import materialize
from holdfast.settings import FileSettings
from holdfast.sources.archives import decompress_archives
from holdfast.sources.chunks import (
    FileSizes,
    uri_to_path,
    block_bytes,
    read_in_chunks,
    read_sequentially,
    read_whole_files,
)
from holdfast.sources.csv_lines import assemble_records, split_fields
from holdfast.sources.feeds import COLUMN_TYPES, FEEDS, get_column_types
from holdfast.sources.folders import Folder
from holdfast.sources.tables import MAX_FILE_AGE_OPTIONS

# The reasons for which a whole file is rejected.
FILE_REJECTION_REASONS = ("unknown_name", "bad_archive", "missing_column")

_FILE_NAME_PATTERN = r"(?s)/(?:(-?\d+)_)?([^/]*)\z"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_COLUMNS = ["file_key", "file_id", "feed"]

# The paths of this many files are handed to Spark at a time, and some facts on each are broadcast.
FILES_PER_PASS = 100_000

# A listing opens no file, so its tasks take far more files than Spark would give those of a scan.
_LISTED_FILES_PER_TASK = 2_000

_BYTE_ORDER_MARK = "\ufeff"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """`path`, `length` and `modified` of a file, or of the files anywhere under a folder.

    Names that start with a dot or an underscore are hidden. Empty files, which a scan skips but
    the audit has to show, come from the scan's index of files and have no `modified`.
    """
    scan = spark.read.load(
        Folder(spark, path).uri, "binaryFile", recursiveFileLookup=True
    )
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    as_text = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    indexed = spark._jsparkSession.createDataset(uris, as_text)
    paths = DataFrame(indexed.toDF(), spark).select(
        uri_to_path(col("value")).alias("path")
    )
    tasks = max(
        spark.sparkContext.defaultParallelism, uris.size() // _LISTED_FILES_PER_TASK
    )
    return paths.join(
        _select_file_metadata(scan).coalesce(tasks), "path", "left"
    ).fillna({"length": 0})


def stream_files(
    spark: SparkSession, inbox: str, files_per_batch: int = 10_000
) -> DataFrame:
    """`list_files` as a stream. An empty file starts a batch, but has no row in it."""
    return _select_file_metadata(
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            **MAX_FILE_AGE_OPTIONS,
        )
        .load(inbox)
    )


def identify_files(files: DataFrame) -> DataFrame:
    """Add `file_id`, `file_name` and `feed` (null if unknown), and a `file_key` for the path."""
    name = regexp_extract("path", _FILE_NAME_PATTERN, 2)
    return files.select(
        xxhash64("path").alias("file_key"),
        regexp_extract("path", _FILE_NAME_PATTERN, 1)
        .try_cast("bigint")
        .alias("file_id"),
        name.alias("file_name"),
        coalesce(*(when(name == feed.file_name, feed.table) for feed in FEEDS)).alias(
            "feed"
        ),
        "path",
        "length",
        "modified",
    )


def split_into_passes(files: DataFrame) -> list[DataFrame]:
    """Stored, identified files in at least one group, each of about `FILES_PER_PASS` at most."""
    passes = max(1, math.ceil(files.count() / FILES_PER_PASS))
    return [
        files.filter(pmod("file_key", lit(passes)) == number)
        for number in range(passes)
    ]


def read_records(files: DataFrame, settings: FileSettings, scratch: str) -> DataFrame:
    """One row per record of one pass of files, with the columns of all feeds.

    An accepted record has a null `reason`. A rejected one has a reason and its text in `record`.
    A rejected file gives a single row, with one of `FILE_REASONS`. No other file is opened. The
    text of archives is written to the unused path `scratch`, from where many tasks parse it.
    """
    spark = files.sparkSession
    known = files.filter(col("feed").isNotNull()).select("path", "length").collect()
    archives, plain = (
        [row for row in known if row.path.endswith(end)] for end in ("zip", "csv")
    )
    inflated = _read_archive_blocks(spark, archives, settings.piece_bytes, scratch)
    damaged = broadcast(inflated.filter("damaged").select("file_key", "damaged"))
    sound = inflated.join(damaged, "file_key", "left_anti").drop("damaged")

    text = col("text")
    marked = (col("block") == 0) & text.startswith(_BYTE_ORDER_MARK)
    blocks = sound.union(_read_text_blocks(spark, plain, settings.piece_bytes))
    blocks = blocks.withColumn(
        "text", when(marked, substr(text, lit(2))).otherwise(text)
    )
    headers, records = assemble_records(blocks)

    checked = materialize(
        _with_header_layout(files.join(damaged, "file_key", "left"), headers)
    )
    loads = col("reason").isNull()
    fields = _extract_columns(
        records.join(broadcast(checked.filter(loads)), "file_key"), settings
    )
    return _cast_columns(
        union_by_name(fields, checked.filter(~loads).select(*_FILE_COLUMNS, "reason")),
        settings,
    )


def _select_file_metadata(files: DataFrame) -> DataFrame:
    return files.select(
        "path", "length", unix_micros("modificationTime").alias("modified")
    )


def _read_archive_blocks(
    spark: SparkSession, files: Sequence[Row], piece_bytes: int, path: str
) -> DataFrame:
    """Row groups are kept small, as they are what tasks can share of one archive's text.

    The text gets no statistics. A writer holds the least and the greatest value of every row group
    until its file is closed, and with a few blocks per group that is most of the archive.
    """
    small, large = _split_by_size(files, piece_bytes)
    size = block_bytes(piece_bytes)
    blocks = decompress_archives(read_whole_files(spark, small, piece_bytes), size)
    if not files:
        return blocks.limit(0)
    if large:
        blocks = blocks.union(
            decompress_archives(read_sequentially(spark, large), size)
        )
    layout = {
        "parquet.block.size": size,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 1,
        "parquet.enable.dictionary": False,
        "parquet.column.statistics.enabled#text": False,
    }
    blocks.write.options(**layout).parquet(path)
    return spark.read.schema(blocks.schema).parquet(path)


def _read_text_blocks(
    spark: SparkSession, files: Sequence[Row], piece_bytes: int
) -> DataFrame:
    """As in Spark's own readers, bytes outside UTF-8 are replaced."""
    small, large = _split_by_size(files, block_bytes(piece_bytes))
    chunks = read_whole_files(spark, small, piece_bytes)
    if large:
        chunks = chunks.union(read_in_chunks(spark, large, piece_bytes))
    text = make_valid_utf8(col("content").cast("string"))
    return chunks.select("file_key", "block", text.alias("text"))


def _split_by_size(files: Sequence[Row], limit: int) -> tuple[FileSizes, FileSizes]:
    small = {row.path: row.length for row in files if row.length <= limit}
    return small, {row.path: row.length for row in files if row.length > limit}


def _with_header_layout(files: DataFrame, headers: DataFrame) -> DataFrame:
    """Per file: its `width` and the `places` of its columns, or a `reason` to reject it."""

    def place(column: str) -> Column:
        return _select_by_feed(
            (feed.table, array_position("names", feed.headings[column]).cast("int"))
            for feed in FEEDS
            if column in feed.columns
        )

    names = split_fields(col("text")).alias("names")
    empty_archive = col("file_name").endswith(".zip") & (col("length") == 0)
    reason = (
        when(col("feed").isNull(), "unknown_name")
        .when(col("damaged") | empty_archive, "bad_archive")
        .when(col("width").isNull() | array_contains("places", 0), "missing_column")
    )
    return (
        files.join(headers.select("file_key", names), "file_key", "left")
        .withColumns(
            {"width": array_size("names"), "places": array(*map(place, COLUMN_TYPES))}
        )
        .select(*_FILE_COLUMNS, "width", "places", reason.alias("reason"))
    )


def _select_by_feed(values: Iterable[tuple[str, Column]]) -> Column:
    return coalesce(*(when(col("feed") == table, value) for table, value in values))


def _extract_columns(records: DataFrame, settings: FileSettings) -> DataFrame:
    """The text of each column, null if it is missing, or a `reason` why the record has none."""
    fields = transform(
        split_fields(col("text")),
        lambda field: null_if_missing(field, settings.missing_tokens),
    )
    misshapen = F.size("fields") != col("width")
    reason = when(col("unclosed"), "unclosed_quote")
    sound = col("reason").isNull()
    texts = {
        column: get("fields", get("places", number) - 1)
        for number, column in enumerate(COLUMN_TYPES)
    }
    either = {"fields": when(sound, col("fields")), "record": when(~sound, col("text"))}
    return (
        records.withColumn("fields", fields)
        .withColumn("reason", reason.when(misshapen, "field_count"))
        .withColumns(either)
        .select(*_FILE_COLUMNS, "reason", "record", *alias_columns(texts))
    )


def _cast_columns(texts: DataFrame, settings: FileSettings) -> DataFrame:
    types = get_column_types(settings.id_type)
    patterns = {"date": settings.date_pattern, "timestamp_ntz": settings.time_pattern}
    values = {name: col(f"{name}_value") for name in types}
    parsed = texts.withColumns(
        {
            f"{name}_value": parse_strictly(col(name), kind, patterns.get(kind))
            for name, kind in types.items()
        }
    )
    bad_value = coalesce(
        *(
            when(col(name).isNotNull() & values[name].isNull(), f"bad_{name}")
            for name, kind in types.items()
            if kind != "string"
        )
    )
    fields = [concat(lit(f"{name}="), name) for name in types]
    return parsed.select(
        "file_key",
        "file_id",
        "feed",
        *alias_columns(values),
        coalesce("reason", bad_value).alias("reason"),
        nvl2(bad_value, concat_ws(", ", *fields), "record").alias("record"),
    )
