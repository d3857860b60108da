"""Predefined queries built on the corpus operators, each a function of `(spark, tables)`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    element_at,
    lit,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from holdfast.functions.shaping import nested_literal
from holdfast.llm import (
    context_mixing,
    decontamination,
    mixing,
    near_dedup,
    quality,
    unigram,
)
from holdfast.llm.chat import ChatFormat, format_conversations
from holdfast.llm.chat_audit import audit_conversations
from holdfast.llm.collocations import mine_collocations
from holdfast.llm.domains import DomainModel, fit_domain_model
from holdfast.llm.hard_negatives import mine_hard_negatives
from holdfast.llm.language_id import fit_language_filters, identify_languages
from holdfast.llm.licenses import find_licenses
from holdfast.llm.line_dedup import remove_repeated_runs
from holdfast.llm.sentence_pieces import decode_ids, encode_documents, load_model
from holdfast.llm.tables import read_table
from holdfast.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    classify_urls,
    label_by_rules,
)
from holdfast.operators.ordering import top_n_per_group
from holdfast.session import materialize

# URL allowlist and blocklist for the crawl.
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# Rows whose id is a multiple of this value are used as anchors for triplet mining.
ANCHOR_INTERVAL = 50


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's benchmark overlap: matched words, matched items and longest match."""
    matches_df = decontamination.find_matches(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    )
    item_ids = sort_array(array_distinct("matches.item_id"))
    return matches_df.select(
        "doc_id",
        "n_words",
        decontamination.count_covered_words("matches").alias("n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size("matches") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's text without runs of lines that appear earlier in the corpus."""
    deduped_df = remove_repeated_runs(read_table(spark, tables, "documents"))
    return deduped_df.select(
        "doc_id", "text", size("removed_lines").cast("long").alias("n_removed")
    )


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's sampling rate and copy count for rebalancing sources and languages."""
    documents = read_table(spark, tables, "documents")
    model = language_domains(documents, read_table(spark, tables, "labels"))
    max_posterior = array_max("posteriors")
    domain_index = array_position("posteriors", max_posterior).cast("int")
    return mixing.fit_mixture(documents, model).rates.select(
        "doc_id",
        "source",
        "n_tokens",
        element_at(nested_literal(model.domains, "array<string>"), domain_index).alias(
            "domain"
        ),
        max_posterior.alias("membership"),
        "rate",
        mixing.copies().alias("copies"),
    )


def mixture_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report available, target and expected tokens per language and source for `source_mixture`."""
    documents = read_table(spark, tables, "documents")
    model = language_domains(documents, read_table(spark, tables, "labels"))
    return mixing.fit_mixture(documents, model).report


def language_domains(
    documents: DataFrame, labels: DataFrame, max_examples: int = 5_000
) -> DomainModel:
    """Fit a model with one domain per language on a sample of documents labelled high quality.

    `max_examples` is split evenly across languages, with at least one example each. Rows with a
    null id or language are excluded, and duplicate labels count once. With no examples, the model
    has a single domain.
    """
    high_quality_ids = labels.filter(col("quality") == 1).select("doc_id")
    doc_langs_df = documents.select("doc_id", "lang").dropna()
    candidates_df = materialize(
        doc_langs_df.join(high_quality_ids, "doc_id", "left_semi").distinct()
    )
    max_per_lang = max(
        1, max_examples // (candidates_df.select("lang").distinct().count() or 1)
    )
    sample_df = top_n_per_group(
        candidates_df, ["lang"], [xxhash64("doc_id")], max_per_lang
    )
    train_df = documents.join(broadcast(sample_df), ["doc_id", "lang"], "left_semi")
    return fit_domain_model(train_df.select("text", col("lang").alias("domain")))


def url_verdicts(
    spark: SparkSession, tables: str, labelled_df: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked using `URL_RULES`, falling back to a model.

    The model is trained on the URLs and verdicts in `labelled_df`. If that is omitted, it is
    trained on the pages that match a rule and inherits the bias of the rules.
    """
    pages = read_table(spark, tables, "pages")
    train_df = label_by_rules(pages, URL_RULES) if labelled_df is None else labelled_df
    return classify_urls(pages, fit_url_model(train_df), URL_RULES)


def quality_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and base and standard policy results."""
    metrics_df = quality.compute_quality_metrics(read_table(spark, tables, "documents"))
    evaluated_df = quality.apply_policy(metrics_df).withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps()
    )
    leading_cols = [
        *metrics_df.columns[: metrics_df.columns.index("n_lines")],
        "base_failed",
        "kept",
    ]
    return evaluated_df.select(
        *leading_cols,
        *(name for name in evaluated_df.columns if name not in leading_cols),
    )


def quality_ablations(spark: SparkSession, tables: str) -> DataFrame:
    """Count the documents that fail each quality rule, and those that fail no other policy rule."""
    return quality.compute_rule_ablations(
        quality.compute_quality_metrics(read_table(spark, tables, "documents"))
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the data to evaluate accuracy."""
    documents = read_table(spark, tables, "documents")
    is_held_out = _in_fold(0, of=5)
    predictions_df = identify_languages(
        documents, fit_language_filters(documents.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's declared licenses and the containment score of its best match."""
    documents = read_table(spark, tables, "documents")
    licenses_df = (
        find_licenses(documents)
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_licenses"),
            array_join(sort_array(collect_list("license")), ",").alias("licenses"),
            F.max("containment").alias("containment"),
            F.min("first_word").alias("first_word"),
        )
    )
    return (
        documents.select("doc_id")
        .join(licenses_df, "doc_id", "left")
        .fillna({"n_licenses": 0})
    )


def chat_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Run `conversation_digests` on the `conversations` table."""
    return conversation_digests(read_table(spark, tables, "conversations"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, then parse its turns and loss text back from the output."""
    chat_format = ChatFormat.load()
    return audit_conversations(format_conversations(turns, chat_format), chat_format)


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document with the context-mixing and unigram models, holding out one seventh."""
    documents = read_table(spark, tables, "documents")
    is_held_out = _in_fold(2, of=7)
    train_df = documents.filter(~is_held_out)
    model = context_mixing.fit_mixer(train_df)
    token_counts = unigram.count_tokens(train_df)
    scored_df = context_mixing.score_documents(documents, model, ["doc_id", "text"])
    passthrough_cols = [
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        "bits_per_byte",
    ]
    return unigram.compute_unigram_scores(
        scored_df, token_counts, passthrough_cols
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(token_counts.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate group (80% bigram similarity) and whether it is kept."""
    documents = read_table(spark, tables, "documents")
    return near_dedup.find_duplicate_groups(
        documents, near_dedup.SimilarityConfig(shingle_words=2)
    )


def piece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = load_model()
    encoded_df = encode_documents(read_table(spark, tables, "documents"), model)
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(decode_ids("ids", model), 256).alias("decoded_sha256"),
    )


def hard_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Run `training_triplets` on the `embeddings` table."""
    return training_triplets(read_table(spark, tables, "embeddings"))


def training_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine three hard negatives for each of the top five positives per anchor (every 50th id)."""
    return mine_hard_negatives(embeddings, col("vec_id") % ANCHOR_INTERVAL == 0)


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 2,000 two- and three-word collocations per language, ranked by cohesion."""
    return mine_collocations(read_table(spark, tables, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership using a deterministic hash of `doc_id`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
