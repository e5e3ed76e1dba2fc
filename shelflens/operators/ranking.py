"""Deduplicate, rank and number rows without shuffling a whole group or table into a single task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.operators.joins import bitmap_prefilter


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols`` with nulls lowest.

    This uses an aggregation, so each map task emits only one row per key.
    """
    value_cols = ", ".join(name for name in df.columns if name not in keys)
    order_expr = (
        version_cols[0]
        if len(version_cols) == 1
        else f"struct({', '.join(version_cols)})"
    )
    latest_df = df.groupBy(*keys).agg(
        F.expr(f"max_by(struct({value_cols}), {order_expr}) AS _row")
    )
    return latest_df.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def get_latest_wide_rows(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Like :func:`get_latest_rows`, but for wide rows: drop most superseded rows before any sort or shuffle.

    ``df`` is read twice (once for the keys and version only), so it should be a plain scan or materialized.
    """
    max_versions = df.groupBy(*keys).agg(F.max(version_col).alias(version_col))
    return get_latest_rows(
        bitmap_prefilter(df, max_versions, ", ".join([*keys, version_col])),
        keys,
        [version_col],
    )


def with_row_numbers(df: DataFrame, output_col: str, start: int) -> DataFrame:
    """Add consecutive row numbers from ``start`` to a materialized ``df``, collecting only per-partition counts."""
    counts = df.groupBy(F.spark_partition_id().alias("partition")).count().toArrow()
    sizes = np.bincount(
        counts["partition"].to_numpy(), counts["count"].to_numpy()
    ).astype(np.int64)
    offsets = pa.table(
        {"_partition": np.arange(len(sizes)), "_start": start + sizes.cumsum() - sizes}
    )
    # monotonically_increasing_id() stores the row's position within its partition in the low 33 bits.
    indexed_df = df.withColumns(
        {
            "_partition": F.spark_partition_id(),
            "_at": F.monotonically_increasing_id() % 2**33,
        }
    )
    joined_df = indexed_df.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), "_partition"
    )
    return joined_df.withColumn(output_col, F.expr("_start + _at")).drop(
        "_partition", "_start", "_at"
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: str, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, sorted by the SQL expression ``order``, with a 1-based ``rank``.

    Spark pushes a rank filter of up to 1,000 down into every map task, so each task shuffles
    at most ``k`` rows per group to the window.
    """
    rank = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    )
    return df.withColumn("rank", rank).filter(f"rank <= {k}")
