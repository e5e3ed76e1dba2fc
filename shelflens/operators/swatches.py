"""Map colors to the named swatches that shoppers filter by."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.arrays import to_matrix
from shelflens.operators.clustering import Codebook
from shelflens.operators.joins import collect_bounded
from shelflens.operators.totals import map_vectors, sum_batches
from shelflens.runtime import materialize

MAX_SWATCHES = 1024

_CHANNELS = ("red", "green", "blue")


class Swatches:
    """A small lookup table of ``(swatch_id, swatch_name, red, green, blue)`` that is sent to every task.

    Each color is assigned to the nearest swatch by squared distance, with ties broken by the lowest id.
    """

    def __init__(self, swatches: DataFrame) -> None:
        table = collect_bounded(swatches, MAX_SWATCHES)
        if table is None or table.num_rows == 0:
            raise ValueError(f"there must be between 1 and {MAX_SWATCHES} swatches")
        table = table.sort_by("swatch_id")
        self._names = (
            table.select(["swatch_id", "swatch_name"]).combine_chunks().to_batches()[0]
        )
        self._colors = np.column_stack(
            [table[channel].to_numpy() for channel in _CHANNELS]
        )

    def name(self, df: DataFrame) -> DataFrame:
        """Replace the ``[r, g, b]`` column ``color`` with the nearest ``swatch_id`` and ``swatch_name``."""
        names, centers = self._names, self._colors
        fields = dict(zip(names.schema.names, names.schema.types))
        return map_vectors(
            df,
            "color",
            lambda colors: names.take(_nearest(colors, centers)).columns,
            fields,
        )

    def each(self) -> Column:
        """Return an expression that explodes a row into one row per swatch, with ``swatch_id`` and ``color``."""
        struct_exprs = (
            f"named_struct('swatch_id', {swatch_id}L, 'color', array({red}, {green}, {blue}))"
            for swatch_id, (red, green, blue) in zip(
                self._names["swatch_id"].to_pylist(), self._colors
            )
        )
        return F.expr(f"inline(array({', '.join(struct_exprs)}))")

    def refine(self, colors: DataFrame, iterations: int) -> DataFrame:
        """Refine the swatches with integer k-means. ``n_colors`` is each cluster's size in the last iteration.

        Identical colors are pre-aggregated, so an iteration reads at most 256 ** 3 rows regardless of input size.
        """
        color_counts = materialize(colors.groupBy("color").count())
        centers = self._colors
        counts = np.zeros(len(self._colors), np.int64)
        for _ in range(iterations):
            sums, counts = _sum_by_nearest_center(color_counts, centers)
            new_centers = np.where(
                counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centers
            )
            if np.array_equal(new_centers, centers):
                break
            centers = new_centers
        columns = [*self._names.columns, *centers.astype(np.int32).T, counts]
        refined = pa.table(columns, [*self._names.schema.names, *_CHANNELS, "n_colors"])
        return colors.sparkSession.createDataFrame(refined)


def _nearest(colors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return Codebook(centers[None].astype(float)).encode(colors.astype(float))[:, 0]


def _sum_by_nearest_center(
    color_counts: DataFrame, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count-weighted channel sums and the total count of the colors assigned to each center."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        colors = to_matrix(batch["color"])
        counts = batch["count"].to_numpy()
        assignments = _nearest(colors, centers)
        return np.column_stack(
            [
                np.bincount(assignments, counts * values, len(centers))
                for values in (*colors.T, 1)
            ]
        )

    totals = sum_batches(color_counts, aggregate_batch, (len(centers), 4)).astype(
        np.int64
    )
    return totals[:, :3], totals[:, 3]
