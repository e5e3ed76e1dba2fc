"""Pipeline from raw documents to packed training sequences: quality filtering, deduplication, source mixing, packing.

Each stage is a function ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last
return the ``documents`` schema. Every stage drops extra columns and rows with a null id, and deduplicates
by id, keeping the greatest row. Nulls in the remaining columns pass through, and null text is treated
as empty. Texts are never truncated, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.llm.classifier import fit_classifier, quality_score
from shelflens.llm.corpus import DOCUMENT_COLUMNS, deduplicate_by_id, read_corpus_table
from shelflens.llm.exact_dedup import find_exact_duplicates
from shelflens.llm.mixing import MixTarget, mix_sources
from shelflens.llm.near_dedup import find_near_duplicates
from shelflens.llm.packing import pack_documents
from shelflens.llm.queries import END_OF_DOCUMENT_ID, MIN_QUALITY, get_vocabulary_path
from shelflens.llm.scratch import materialize
from shelflens.runtime import scratch_path

MAX_BROADCAST_IDS = 2_000_000

# Documents are never repeated, so large sources are downsampled, dropping at most a third of all tokens.
MIX_TARGET = MixTarget(entropy=0.95, max_repeats=1, least_budget=2 / 3)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    classifier = fit_classifier(
        *(read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return _select_unique_documents(docs).filter(
        quality_score(spark, classifier) >= MIN_QUALITY
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, including empty ones, keeping the document with the largest id."""
    docs = _select_unique_documents(docs)
    return _exclude_documents(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Texts are linked if they share 80% of their five-word shingles. Texts without words are always kept.
    """
    docs = _select_unique_documents(docs)
    return _exclude_documents(docs, find_near_duplicates(docs).filter("NOT kept"))


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources until the mixture meets :data:`MIX_TARGET`. Null counts as a separate source."""
    docs = _select_unique_documents(docs)
    return _exclude_documents(
        docs, docs.join(mix_sources(docs, MIX_TARGET), "doc_id", "left_anti")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its chunks of token ids with their positions in the packed sequences.

    An empty text yields a single end-of-document token.
    """
    return pack_documents(
        _select_unique_documents(docs), get_vocabulary_path(), END_OF_DOCUMENT_ID
    )


STAGES = [
    ("quality_classifier", keep_good),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", even_out_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes a Parquet table under ``output_dir``, which the next one reads."""
    output_dir = output_dir or scratch_path(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs


def _select_unique_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``. The documents are shuffled only if there are too many ids to broadcast."""
    ids_df = materialize(excluded_df.select("doc_id"), "dropped-ids")
    return docs.join(
        ids_df.hint("broadcast" if ids_df.count() <= MAX_BROADCAST_IDS else "merge"),
        "doc_id",
        "left_anti",
    )
