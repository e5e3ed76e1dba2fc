"""Deduplication of redelivered rows in a stream."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from shelflens.runtime import map_batches


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, no matter how far apart the duplicates arrive.

    A streaming ``dropDuplicates`` shuffles every row. Exact duplicates are first dropped map-side,
    within each Arrow batch, so that a producer that keeps resending one row does not cause skew.
    """
    return map_batches(df, _deduplicate_batches, df.schema).dropDuplicates(list(keys))


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
