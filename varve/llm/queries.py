"""Named queries that apply each operator to a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url) and ``conversations`` (conv_id, turn, role, text). Large results
are reported as SHA-256 digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    regexp_extract,
    sha2,
    size,
    transform,
)

from varve.llm import bpe
from varve.llm.chat import format_chats
from varve.llm.crf import LineCrf
from varve.llm.decontamination import find_leaks
from varve.llm.exact_dedup import find_exact_duplicates
from varve.llm.language import identify_languages, fit_language_profiles
from varve.llm.near_dedup import SimilarityConfig, find_near_copies
from varve.llm.pii import detect_pii
from varve.llm.pii_kinds import PII_KINDS
from varve.llm.quality import MIN_SCORE, train_quality_model, score_quality
from varve.llm.secret_scan import BASE_RULES, find_secrets
from varve.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    classify_urls,
    match_listed_rule,
    mine_rules,
)

LISTED_RULES = (
    ListedRule(ALLOW, "com", "/"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)
TOKENIZER_FILE = "byte_bpe_50k.json"


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the listed rules, falling back to mined rules when none matches.

    Training labels for rule mining come from the listed rules' verdicts or, for unmatched pages, from
    ``labels``: a page is labelled blocked if its path ends with the id of a toxic or low-quality document.
    """
    pages = read_table(spark, folder, "pages")
    doc_id = regexp_extract(
        "url", r"^[^?#]*/([0-9]{1,18})(?:\.\w+|/)?(?:[?#]|$)", 1
    ).try_cast("long")
    verdicts = pages.select(
        "url",
        doc_id.alias("doc_id"),
        match_listed_rule(LISTED_RULES)["verdict"].alias("verdict"),
    )
    rule_labels = verdicts.select("url", (col("verdict") == BLOCK).alias("blocked"))
    labels = read_table(spark, folder, "labels").selectExpr(
        "doc_id", "toxic = 1 OR quality = 0 AS blocked"
    )
    fallback_labels = (
        verdicts.filter("verdict IS NULL")
        .join(labels, "doc_id")
        .select("url", "blocked")
    )
    return classify_urls(
        pages, mine_rules(rule_labels.union(fallback_labels)), LISTED_RULES
    )


def bpe_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document; return the token count and digests of the token ids and decoded text."""
    return tokenize_documents(read_table(spark, folder, "documents")).drop("ids")


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Render conversations as ChatML with assistant turn spans, dropping any that is a prefix of another."""
    chats = format_chats(read_table(spark, folder, "conversations"))
    return chats.withColumn("targets", _format_spans(col("targets"), "start", "end"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on the two thirds that are not ``held_out``."""
    docs = read_table(spark, folder, "documents")
    held_out = _assign_fold(3) == 1
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Detect secrets in each document, with counts and a digest of the base rule matches.

    A base span covers the full match, so an assignment's span includes both the name and the value.
    """
    kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("spans", lambda span: span["kind"].isin(kinds))
    return _build_span_report(
        find_secrets(read_table(spark, folder, "documents")), base_spans, kinds
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, training on the labels of the four fifths that are not ``held_out``."""
    return score_quality(
        read_table(spark, folder, "documents"), build_quality_model(spark, folder)
    ).select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
        size("line_scores").alias("n_lines"),
        size(F.filter("line_scores", lambda score: score < 0.5)).alias("n_bad_lines"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and identify the one to keep per group."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination in each document and report the spans of the highest-coverage item."""
    leaks = find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    top_leak = get("leaks", 0)
    return leaks.select(
        "doc_id",
        top_leak.isNotNull().alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        top_leak["item_id"].alias("item_id"),
        coalesce(top_leak["coverage"], lit(0.0)).alias("coverage"),
        _format_spans(top_leak["spans"], "start", "end").alias("spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components at 85% shingle similarity, and identify the one to keep in each."""
    return find_near_copies(
        read_table(spark, folder, "documents"), SimilarityConfig(threshold=0.85)
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in each document, with counts and a digest of the base spans."""
    detections = detect_pii(read_table(spark, folder, "documents"))
    base_spans = F.filter("spans", lambda span: span["base"])
    return _build_span_report(
        detections, base_spans, [kind.name for kind in PII_KINDS if kind.base]
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def build_quality_model(spark: SparkSession, folder: str) -> LineCrf:
    """Train the quality classifier on the folder's labels, holding out a fifth for evaluation."""
    labels = read_table(spark, folder, "labels").filter(_assign_fold(5) != 0)
    return train_quality_model(read_table(spark, folder, "documents"), labels)


def tokenize_documents(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the ids and decoded text.

    The vocabulary is read from ``tokenizer_folder``, falling back to the ``TOKENIZER_DIR`` environment variable.
    """
    vocabulary = bpe.Vocabulary(
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )
    return bpe.encode(docs, vocabulary, round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _format_spans(spans: Column, *fields: str) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", *[span[name] for name in fields])
    )
    return array_join(formatted, ",")


def _build_span_report(
    detections: DataFrame, base_spans: Column, kinds: Iterable[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detections.select(
        "doc_id",
        *map(count_spans, kinds),
        sha2(_format_spans(base_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )
