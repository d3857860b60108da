"""Build a training mix from raw documents: filter, deduplicate, decontaminate and resample.

Each stage is a function of `(spark, docs, sf_dir)`, where `docs` is the output of the previous
stage and `sf_dir` is the directory of the corpus tables. Every stage preserves its input columns.
See the operator each stage calls for how it handles null, empty and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.decontamination import decontaminate
from holdfast.llm.line_dedup import dedup_lines
from holdfast.llm.mixing import sample_mixture, fit_mixture
from holdfast.llm.near_dedup import drop_near_duplicates
from holdfast.llm.quality import filter_documents
from holdfast.llm.queries import language_domains
from holdfast.llm.tables import read_table
from holdfast.session import new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null and empty texts."""
    return filter_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left empty."""
    return dedup_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of documents sharing 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to the target token share of each source and language.

    Targets are proportional to the square roots of the current shares, and total size is preserved.
    A null source is its own group, null and empty texts are dropped, long texts count in full, and
    duplicate rows are sampled alike. Empty input gives empty output; extra columns pass through.
    """
    model = language_domains(docs, read_table(spark, sf_dir, "labels"))
    return sample_mixture(docs, fit_mixture(docs, model))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, writing each result as Parquet to the shared directory."""
    work_dir = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs
