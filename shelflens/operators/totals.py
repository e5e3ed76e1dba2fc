"""Aggregate vectors and matrices over a DataFrame, pre-aggregating within each task to minimize data transfer."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from shelflens.functions.arrays import slice_batches, to_list_array, to_matrix
from shelflens.runtime import map_batches

MAX_COLLECTED_NUMBERS = 4_000_000

_VECTOR_BATCH_SIZE = 1024


def compute_mean_vectors(
    df: DataFrame, keys: Sequence[str], vector_col: str
) -> DataFrame:
    """Return the row count (``n_images``) and the element-wise ``mean`` of ``vector_col`` for each key."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    mean = vector_to_array(Summarizer.mean(array_to_vector(F.col(vector_col))))
    return df.groupBy(*keys).agg(F.expr("count(*) AS n_images"), mean.alias("mean"))


def sum_batches(
    df: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    max_collected: int = MAX_COLLECTED_NUMBERS,
) -> np.ndarray:
    """Sum ``aggregate_batch(batch)``, an array of fixed ``shape``, over a materialized DataFrame.

    Each task returns one partial sum. If these hold more than ``max_collected`` values in total, they
    are aggregated in Spark before being collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            map(aggregate_batch, slice_batches(batches, _VECTOR_BATCH_SIZE)),
            np.zeros(shape),
        )
        yield pa.record_batch({"total": to_list_array(total.reshape(1, -1))})

    partial_sums = map_batches(df, sum_partition, "total array<double>")
    n_partitions = df.rdd.getNumPartitions()
    if n_partitions == 0:
        return np.zeros(shape)
    if n_partitions * math.prod(shape) <= max_collected:
        return to_matrix(partial_sums.toArrow()["total"]).sum(axis=0).reshape(shape)
    element_sums = (
        partial_sums.selectExpr("posexplode(total)")
        .groupBy("pos")
        .agg(F.expr("sum(col) AS entry"))
    )
    return element_sums.toArrow().sort_by("pos")["entry"].to_numpy().reshape(shape)


def compute_moments(
    df: DataFrame, vector_col: str, dim: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and population covariance of a materialized column of ``dim``-dimensional vectors."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            [to_matrix(batch[vector_col]), np.ones(batch.num_rows)]
        )
        return augmented.T @ augmented

    gram = sum_batches(df, compute_gram_matrix, (dim + 1, dim + 1))
    count = round(gram[-1, -1])
    mean = gram[-1, :-1] / max(count, 1)
    return count, mean, gram[:-1, :-1] / max(count, 1) - np.outer(mean, mean)


def map_vectors(
    df: DataFrame,
    vector_col: str,
    transform: Callable[[np.ndarray], Sequence[pa.Array | np.ndarray]],
    output_fields: Mapping[str, pa.DataType],
    keep_vector: bool = False,
) -> DataFrame:
    """Add ``output_fields`` by applying ``transform`` to each batch of ``vector_col`` values as a matrix."""
    passthrough_fields = [
        field for field in df.schema if keep_vector or field.name != vector_col
    ]
    schema = StructType(
        [*passthrough_fields, *from_arrow_schema(pa.schema(output_fields))]
    )

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _VECTOR_BATCH_SIZE):
            columns = [
                *(batch[field.name] for field in passthrough_fields),
                *transform(to_matrix(batch[vector_col])),
            ]
            yield pa.record_batch(columns, names=schema.names)

    return map_batches(df, transform_batches, schema)
