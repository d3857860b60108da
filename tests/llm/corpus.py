"""Small test corpora and reference implementations. All generated text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

# Column names the operators use internally, for testing collisions with input columns.
INTERNAL_COLUMN_NAMES = (
    "row key salt words lines matches found n_words n_tokens kept score rate copies group node"
    " component host path rule verdict start part removed failed_bits hashes license a.b"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_sentence(
    seed: object, num_words: int = 60, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate a deterministic sentence of random words, distinct for each seed."""
    rng = random.Random(str(seed))
    return (
        " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(3, 8)))
            for _ in range(num_words)
        )
        + "."
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, null IDs, and duplicate rows and IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "\n".join(random_sentence(("long", line), 12) for line in range(5_000))),
        (9005, "Ünï 😀\u00a0x\x00y İß\u2028z"),
        (9006, random_sentence("repeated row")),
        (9006, random_sentence("repeated row")),
        (9007, random_sentence("repeated id")),
        (9007, random_sentence("the same id again")),
        (None, random_sentence("no id")),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text` and the `extra_schema` columns, plus conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, rows, f"doc_id bigint, text string{extra_schema}").coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        lit("mine").alias(name)
        for name in INTERNAL_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_columns)


def check_and_drop_conflicting_columns(
    result_df: DataFrame, input_df: DataFrame
) -> list[tuple]:
    """Assert that the schema and conflicting columns are unchanged, and return rows without those columns."""
    assert result_df.dtypes == input_df.dtypes
    rows = result_df.collect()
    assert all(set(row[-len(INTERNAL_COLUMN_NAMES) :]) == {"mine"} for row in rows)
    return [row[: -len(INTERNAL_COLUMN_NAMES)] for row in rows]


def read_stored_rows(tables_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{tables_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: Sequence, width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_on_whitespace(ascii_lower(text))
    return set(word_ngrams(words, min(width, len(words)) or 1))


def brute_force_near_dedup(rows: Iterable[Sequence], width: int) -> list[tuple]:
    """Cluster near-duplicate documents by all-pairs Jaccard similarity of their shingles."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = (
            len(left & right) if 0.7 * len(left) < len(right) < len(left) / 0.7 else 0
        )
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingle_sets[n]), min(cluster), n == min(cluster))
        for n, cluster in clusters.items()
    ]
