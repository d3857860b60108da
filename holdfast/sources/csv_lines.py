"""Parse blocks of CSV lines into records and fields, entirely in Spark SQL.

Spark's CSV source applies one column order to all files, and reads a file with quoted line breaks
in a single task. Here, a first scan computes two flags per block: whether it ends inside a quoted
field when it starts outside one, and when it starts inside one. Chaining these flags through the
file gives each block's actual starting quote state. Records are then extracted from each block in
place, and only records that span a block boundary are shuffled.

A field is quoted only if it starts with a quote. Any other quote is treated as literal text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lag,
    last,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from holdfast.functions.shaping import explode_rows
from holdfast.operators.ordering import cumulative_window
from holdfast.session import BROADCAST_BYTES, materialize

# All quantifiers are possessive, so long fields or blocks cannot overflow the regex engine's stack.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_QUOTES_PATTERN = rf'(?<=[^,\n])"|"{_QUOTED_TEXT_PATTERN}"'
_BALANCED_QUOTES_PATTERN = rf'(?:[^"]++|{_QUOTES_PATTERN})*+\z'
_RECORD_PATTERN = rf'(?:[^"\n]++|{_QUOTES_PATTERN})*+'
_EMPTY_LINES_PATTERN = r"(?:\r?\n)*+"
_RECORD_REMAINDER_PATTERN = rf'{_QUOTED_TEXT_PATTERN}"{_RECORD_PATTERN}\n'

_BLOCK_KEY_COLUMNS = ["file_key", "block"]
_BYTES_PER_BOUNDARY_ROW = 80


def assemble_records(blocks_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse `(file_key, block, text)` blocks into headers and data records, skipping empty lines.

    `block` must increase from 0 within each file, and each `text` must end with a line feed. The
    input is scanned up to three times. Both results have `file_key` and `text`. If a file ends
    inside a quoted field, the lines of its last record are returned as separate rows flagged
    `unclosed`.
    """
    boundaries_df = materialize(_find_block_boundaries(blocks_df))
    boundary_count, continuation_count = boundaries_df.agg(
        count("*"), count_if("starts_inside")
    ).first()
    block_flags_df = boundaries_df.withColumn(
        "header_goes_on", col("header") == ""
    ).drop("header")
    if boundary_count * _BYTES_PER_BOUNDARY_ROW <= BROADCAST_BYTES:
        block_flags_df = broadcast(block_flags_df)

    headers_df = boundaries_df.filter(col("header") != "").select(
        "file_key", col("header").alias("text")
    )
    records_df = _parse_records_within_blocks(
        blocks_df.join(block_flags_df, _BLOCK_KEY_COLUMNS, "left")
    )
    if continuation_count:
        merged_df = materialize(_merge_records_across_blocks(blocks_df, block_flags_df))
        headers_df = headers_df.union(
            merged_df.filter("is_header").select(headers_df.columns)
        )
        merged_records_df = merged_df.filter(~col("is_header"))
        records_df = records_df.union(
            merged_records_df.select("file_key", "text", lit(False))
        )

    text = col("text")
    text_without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return headers_df.withColumn("text", text_without_cr), records_df.withColumn(
        "text", text_without_cr
    )


def split_fields(record: Column) -> Column:
    """Split a record into field values, with a fast path for the common case of no quotes."""
    field_pattern = lit(f',((?:"{_QUOTED_TEXT_PATTERN}")?+[^,]*+)')
    raw_fields = regexp_extract_all(concat(lit(","), record), field_pattern)
    unquoted_fields = transform(raw_fields, _unquote)
    return when(record.contains('"'), unquoted_fields).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        regexp_extract(field, f'(?s)"({_QUOTED_TEXT_PATTERN})"(.*)', n) for n in (1, 2)
    )
    value = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), value).otherwise(field)


def _find_block_boundaries(blocks_df: DataFrame) -> DataFrame:
    """Return the blocks that start or end inside a quoted field, or in which a header begins.

    Blocks that end partway through the same record share a `seam` ID. A record left open in a
    file's last seam is never closed. `header` is empty if the header does not end in its block.
    """
    text = col("text")
    starts_inside = col("starts_inside")
    may_close_quote = (col("block") > 0) & text.contains('"')
    transitions_df = blocks_df.select(
        *_BLOCK_KEY_COLUMNS,
        (text.contains('"') & ~text.rlike(rf"\A{_BALANCED_QUOTES_PATTERN}")).alias(
            "from_outside"
        ),
        (
            ~(
                may_close_quote
                & text.rlike(rf'\A{_QUOTED_TEXT_PATTERN}"{_BALANCED_QUOTES_PATTERN}')
            )
        ).alias("from_inside"),
        (may_close_quote & text.rlike(rf"\A{_RECORD_REMAINDER_PATTERN}")).alias(
            "ends_record"
        ),
        (~text.rlike(rf"\A{_EMPTY_LINES_PATTERN}\z")).alias("filled"),
        regexp_extract(
            text, rf"\A{_EMPTY_LINES_PATTERN}({_RECORD_PATTERN})\n", 1
        ).alias("first_record"),
    )
    file_window = Window.partitionBy("file_key")
    running_window = cumulative_window(["file_key"], ["block"])
    is_first_nonempty = col("filled") & (count_if("filled").over(running_window) == 1)
    record_boundary_count = count_if(~starts_inside | col("ends_record"))
    return (
        _with_end_quote_state(transitions_df)
        .withColumn(
            "starts_inside",
            lag("ends_inside", 1, False).over(file_window.orderBy("block")),
        )
        .select(
            *_BLOCK_KEY_COLUMNS,
            "starts_inside",
            "ends_inside",
            record_boundary_count.over(running_window).alias("seam"),
            (
                record_boundary_count.over(running_window)
                == record_boundary_count.over(file_window)
            ).alias("last_seam"),
            when(is_first_nonempty, col("first_record")).alias("header"),
        )
        .filter(starts_inside | col("ends_inside") | col("header").isNotNull())
    )


def _with_end_quote_state(blocks_df: DataFrame) -> DataFrame:
    """Add `ends_inside`, which is true if a block ends inside a quoted field.

    Each block either resets the quote state regardless of earlier blocks, preserves it, or flips
    it. The result is the state at the last reset, inverted once for each flip since then.
    """
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    running_window = cumulative_window(["file_key"], ["block"])
    flipped = col("flipped")
    reset_state = when(from_outside == from_inside, from_outside != flipped)
    last_reset_state = coalesce(
        last(reset_state, ignorenulls=True).over(running_window), lit(False)
    )
    flip_count = count_if(from_outside & ~from_inside).over(running_window)
    parity_df = blocks_df.withColumn("flipped", flip_count % 2 == 1)
    return parity_df.withColumn("ends_inside", last_reset_state != flipped)


def _parse_records_within_blocks(blocks_df: DataFrame) -> DataFrame:
    def extract_records_after(anchor: str) -> Column:
        return regexp_extract_all(
            "text", lit(rf"{anchor}{_EMPTY_LINES_PATTERN}({_RECORD_PATTERN})\n")
        )

    after_continuation = extract_records_after(
        rf"(?:\A{_RECORD_REMAINDER_PATTERN}|\G(?!\A))"
    )
    complete_records = when(col("starts_inside"), after_continuation).otherwise(
        extract_records_after(r"\G")
    )
    trailing_lines = array_remove(split(_trailing_partial_record(), "\n"), "")
    unclosed_lines = when(
        col("ends_inside") & col("last_seam"), trailing_lines
    ).otherwise(array())
    is_header = col("header_goes_on").isNotNull() & (col("pos") == 0)
    return (
        blocks_df.select(
            "file_key",
            "header_goes_on",
            complete_records.alias("whole"),
            unclosed_lines.alias("lines"),
        )
        .withColumn("closed", size("whole"))
        .select(
            "file_key", "header_goes_on", "closed", posexplode(concat("whole", "lines"))
        )
        .filter(~is_header)
        .select("file_key", "col", col("pos") >= col("closed"))
        .toDF("file_key", "text", "unclosed")
    )


def _merge_records_across_blocks(
    blocks_df: DataFrame, block_flags_df: DataFrame
) -> DataFrame:
    starts_inside = col("starts_inside")
    has_continuation = col("ends_inside") & ~col("last_seam")
    closing_fragment = regexp_extract(
        "text", rf'\A({_QUOTED_TEXT_PATTERN}"{_RECORD_PATTERN})\n', 1
    )
    fragments = [
        {
            "seam": col("seam") - 1,
            "part": when(starts_inside, closing_fragment),
            "is_header": False,
        },
        {
            "seam": col("seam"),
            "part": when(has_continuation, _trailing_partial_record()),
            "is_header": col("header_goes_on"),
        },
    ]
    sorted_fragments = sort_array(collect_list(struct("block", "part")))
    return (
        blocks_df.join(
            block_flags_df.filter(starts_inside | has_continuation), _BLOCK_KEY_COLUMNS
        )
        .select(*_BLOCK_KEY_COLUMNS, explode_rows(fragments))
        .filter(col("part") != "")
        .groupBy("file_key", "seam")
        .agg(
            array_join(sorted_fragments.part, "").alias("text"),
            F.max("is_header").alias("is_header"),
        )
    )


def _trailing_partial_record() -> Column:
    complete_records_pattern = rf"(?:{_RECORD_PATTERN}\n)*+"
    from_inside, from_outside = (
        regexp_extract("text", rf"(?s)\A{prefix_pattern}(.*)", 1)
        for prefix_pattern in (
            f"(?:{_RECORD_REMAINDER_PATTERN}{complete_records_pattern})?+",
            complete_records_pattern,
        )
    )
    return when(col("starts_inside"), from_inside).otherwise(from_outside)
