"""Entry points that run each operator on a data directory with production settings, called as ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.llm.classifier import fit_classifier, quality_score
from shelflens.llm.corpus import (
    select_id_and_text,
    in_fold,
    deduplicate_by_id,
    read_corpus_table,
)
from shelflens.llm.exact_dedup import find_exact_duplicates
from shelflens.llm.katz import KatzModel
from shelflens.llm.licenses import scan_licenses
from shelflens.llm.mixing import mix_sources
from shelflens.llm.near_dedup import find_near_duplicates
from shelflens.llm.packing import pack_documents
from shelflens.llm.quality_rules import apply_quality_rules
from shelflens.llm.sketches import ShingleSimilarity
from shelflens.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
MIN_QUALITY = 0.7
VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0

# DuckDB SQL equivalent of exact_dedup.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def get_vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, training without the labels of the 25% ``held_out`` fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), quality_score(spark, model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.85 on three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(
        docs, ShingleSimilarity(shingle_words=3, threshold=0.85)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL, using the longest matching rule and falling back to character models."""
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses by known phrase (``base_labels``), and by phrase or fuzzy match (``labels``).

    ``score`` is 1 for a phrase match, otherwise the highest containment of a matching template, or 0 if none match.
    """
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.word) AS first_word",
        "array_max(places.word) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(places.label, blocks.label)), ',') AS labels",
        "if(size(places) > 0, 1D, coalesce(array_max(blocks.containment), 0D)) AS score",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, get_vocabulary_path(tokenizer_dir), END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes both the fixed rules and the isolation forest."""
    return apply_quality_rules(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a Katz backoff model fit without the 20% ``held_out`` fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    model = KatzModel.fit(docs.filter(~held_out))
    train_tokens = (
        F.lit(model.estimator.train_tokens).cast("bigint").alias("train_tokens")
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with rebalanced sources, returning one row per document occurrence."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, and add the SHA-256 digest of its text."""
    docs = deduplicate_by_id(
        select_id_and_text(read_corpus_table(spark, data_dir, "documents"))
    )
    return find_exact_duplicates(docs).join(
        docs.select("doc_id", F.sha2("text", 256).alias("text_sha256")), "doc_id"
    )
