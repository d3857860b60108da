"""Schemas and I/O helpers for the corpus tables, and path lookup for tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read `<base_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def written(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to a new directory and read it back with accurate size statistics.

    Iterative jobs must truncate lineage this way. A checkpoint retains the size estimate of its
    upstream joins, and each iteration raises that estimate to a power, until query planning
    exhausts time and memory.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in `$TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"pass a tokenizer's path, or set TOKENIZER_DIR to the folder of {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
