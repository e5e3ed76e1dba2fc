"""Corpus table schemas and helpers shared by all operators."""

from __future__ import annotations

import string
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint",
    "pages": "page_id bigint, url string, html string",
}
DOCUMENT_COLUMNS = tuple(field.split()[0] for field in SCHEMAS["documents"].split(", "))

# Maximum rows per key in one task before the key is salted. Kept low because a row may hold a full document.
ROWS_PER_SALT = 250


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep the greatest row per id, comparing columns in order.

    If the table has no duplicates, only the ids are shuffled.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    return (
        df.groupBy(key).agg(F.max(F.struct(*df.columns)).alias("_row")).select("_row.*")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``. Uses the CRC32 of its id so other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a threshold to an exact fraction so boundary cases can be compared with integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)
