"""Validate document labels and draw samples small enough to train a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Convert ``(doc_id, quality)`` to ``(doc_id, good)``, dropping non-binary and conflicting labels."""
    grouped = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(
        "doc_id"
    )
    consistent = grouped.agg(
        F.min("quality").alias("worst"), F.max("quality").alias("best")
    ).filter("worst = best")
    return consistent.selectExpr("doc_id", "best = 1 AS good")


def sample_documents(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Return a uniform sample that is independent of partitioning. Assumes ``doc_id`` is unique."""
    return df.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(max_rows)
