import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from holdfast.llm import queries
from holdfast.llm.tables import SCHEMAS, read_table
from tests.building import make_arrow_table
from tests.llm.corpus import (
    brute_force_near_dedup,
    split_on_whitespace,
    make_documents_df,
    make_edge_case_documents,
    check_and_drop_conflicting_columns,
    random_sentence,
    with_conflicting_columns,
)

CLEAN_DOC_IDS = range(100, 160)
PASSAGE = random_sentence("passage")
QUESTION = random_sentence("question", 15)
DOCUMENTS = [
    (1, f"{random_sentence(1)}\n{PASSAGE}"),
    (2, f"{PASSAGE}\n{random_sentence(2)}"),
    (3, random_sentence(3).upper()),
    (4, random_sentence(4, 200)),
    (5, random_sentence(4, 200)),
    (6, f"Now {random_sentence(4, 200)}"),
    (7, f"{random_sentence(7)} {QUESTION}"),
    *((n, random_sentence(n)) for n in CLEAN_DOC_IDS),
]


def write_corpus(directory, rows):
    tables = {"documents": rows, "benchmark": [(1, QUESTION), (None, None)]}
    tables["labels"] = [(n, 1, 0) for n in CLEAN_DOC_IDS] + [(None, None, None)]
    for name, table_rows in tables.items():
        pq.write_table(
            make_arrow_table(table_rows, SCHEMAS[name]), directory / f"{name}.parquet"
        )
    return str(directory)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rows = [
        (n, text, "en", "small" if n % 10 else "tiny", len(text))
        for n, text in DOCUMENTS
    ]
    tables_dir = write_corpus(
        tmp_path,
        rows + [(*row, None, None, None) for row in make_edge_case_documents()],
    )
    docs_df = input_df = with_conflicting_columns(
        read_table(spark, tables_dir, "documents")
    )
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, tables_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        rows_by_stage[name] = check_and_drop_conflicting_columns(docs_df, input_df)

    ids_by_stage = {
        name: [row[0] for row in stage_rows]
        for name, stage_rows in rows_by_stage.items()
    }
    valid_ids = {1, 2, 4, *CLEAN_DOC_IDS, 9004, 9006, 9007, None}
    assert set(ids_by_stage["quality_rules"]) == {*valid_ids, 5, 6, 7}
    assert set(ids_by_stage["line_dedup"]) == {*valid_ids, 6, 7}
    assert (
        2,
        random_sentence(2),
        "en",
        "small",
        len(random_sentence(2)),
    ) in rows_by_stage["line_dedup"]
    assert (
        set(ids_by_stage["near_dedup"]) == {*valid_ids, 7}
        and ids_by_stage["near_dedup"].count(9006) == 1
    )
    assert set(ids_by_stage["decontamination"]) == valid_ids
    assert set(ids_by_stage["source_mixing"]) <= valid_ids

    token_counts = Counter()
    for _, text, _, source, _ in rows_by_stage["decontamination"]:
        token_counts[source] += len(split_on_whitespace(text))
    sqrt_sum = sum(map(math.sqrt, token_counts.values()))
    for doc_id, source in ((100, "tiny"), (101, "small")):
        rate = (
            math.sqrt(token_counts[source])
            / sqrt_sum
            * token_counts.total()
            / token_counts[source]
        )
        assert rate > 2 and abs(ids_by_stage["source_mixing"].count(doc_id) - rate) < 1


def test_near_dedup_with_scattered_edits_matches_brute_force(spark, tmp_path):
    rng, rows = random.Random(1), []
    for doc_id in range(120):
        words = random_sentence(doc_id % 40, 400).split()
        for pos in rng.sample(range(400), doc_id // 40 * (1 + doc_id % 12)):
            words[pos] = "edit"
        rows.append((doc_id, " ".join(words)))
    expected = {row[0] for row in brute_force_near_dedup(rows, 5) if row[3]}
    deduped_df = corpus_pipeline.near_dedup(
        spark, make_documents_df(spark, rows), str(tmp_path)
    )
    assert {row.doc_id for row in deduped_df.collect()} == expected and 40 < len(
        expected
    ) < 100


def test_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert result.isEmpty() and result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
    ]


@pytest.mark.parametrize(
    ("stage", "costly_step"),
    [
        (corpus_pipeline.quality_rules, "Generate"),
        (corpus_pipeline.decontamination, "EvalPython"),
    ],
)
def test_filters_evaluate_each_document_once_without_shuffle(
    spark, sample_tables, stage, costly_step
):
    result = stage(spark, read_table(spark, sample_tables, "documents"), sample_tables)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count(costly_step) == 1 and "Exchange" not in plan


@pytest.mark.parametrize("query", [queries.quality_ledger, queries.document_licenses])
def test_scans_avoid_python_udfs_and_cross_joins(spark, sample_tables, query):
    plan = query(spark, sample_tables)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan)
