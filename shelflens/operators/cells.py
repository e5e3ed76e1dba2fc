"""Partition groups of vectors or palettes into cells of similar rows, and compute per-cell score upper bounds."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.functions.arrays import to_matrix
from shelflens.functions.metrics import Scorer, flatten_palettes
from shelflens.functions.vectors import unit
from shelflens.operators.clustering import hash_sample
from shelflens.operators.joins import salted_join
from shelflens.operators.neighbors import Nearest
from shelflens.operators.ranking import get_latest_wide_rows, top_k_per_group
from shelflens.operators.totals import compute_mean_vectors
from shelflens.runtime import materialize

# Cosine similarities are ranked to 9 decimal places, so bounds are relaxed by slightly more than that.
SCORE_TOLERANCE = 1e-8


class CellPartitioner(Protocol):
    def divide(self, df: DataFrame, search: Nearest) -> tuple[DataFrame, DataFrame]:
        """Return the rows with a ``cell`` column and a summary with ``n_rows`` per group and cell, both materialized."""

    def ceilings(self, summaries: pa.Table) -> Scorer:
        """Return a scorer that gives an upper bound on a query's score against any row in each cell."""

    def affinities(self, summaries: pa.Table) -> Scorer:
        """Return a scorer that gives high scores to the cells likely to contain good matches for a query."""


@dataclass(frozen=True)
class VoronoiCells:
    """Assign each unit vector to the nearest pivot in its group.

    One in ``cell_rows`` rows is sampled as an initial pivot. Each of the ``refinements`` iterations then moves every
    pivot to the mean of its rows. Groups are capped at ``most_cells`` cells, using larger cells where necessary,
    so that assignment takes linear time.
    """

    cell_rows: int = 256
    refinements: int = 1
    most_cells: int = 1024

    def divide(self, df: DataFrame, search: Nearest) -> tuple[DataFrame, DataFrame]:
        group_keys = search.within
        id_col = search.match_id
        vector_col = search.metric.column
        cell_keys = [*group_keys, "cell"]
        pivot_search = replace(
            search, k=1, query_id=id_col, match_id="cell", unlike=None
        )

        def assign_cells(pivots: DataFrame) -> DataFrame:
            assigned = pivot_search.search_few_candidates(
                df.withColumn("_vector", F.col(vector_col)), pivots
            )
            return assigned.withColumnsRenamed(
                {"_vector": vector_col, "match_cell": "cell"}
            )

        sampled = hash_sample(df, id_col, 1 / self.cell_rows).union(
            get_latest_wide_rows(df, group_keys, id_col)
        )
        candidates = sampled.select(
            *group_keys, F.xxhash64(*group_keys, vector_col).alias("cell"), vector_col
        )
        initial_pivots = top_k_per_group(
            candidates.dropDuplicates(cell_keys),
            group_keys or ["0"],
            "cell",
            self.most_cells,
        )
        pivots = materialize(initial_pivots.drop("rank"))
        for _ in range(self.refinements):
            means = compute_mean_vectors(
                assign_cells(pivots), cell_keys, vector_col
            ).withColumnsRenamed({key: f"_{key}" for key in cell_keys})
            updated_pivot = F.when(
                F.expr("exists(mean, x -> x != 0)"), unit("mean")
            ).otherwise(F.col(vector_col))
            join_condition = [
                F.col(key).eqNullSafe(F.col(f"_{key}")) for key in cell_keys
            ]
            pivots = materialize(
                pivots.join(means, join_condition).select(
                    *cell_keys, updated_pivot.alias(vector_col)
                )
            )

        assigned = materialize(assign_cells(pivots))
        summaries = (
            assigned.select(*cell_keys, "score")
            .unionByName(pivots, allowMissingColumns=True)
            .groupBy(*cell_keys)
            .agg(
                F.count("score").alias("n_rows"),
                F.min("score").alias("rim"),
                F.first(vector_col, True).alias("pivot"),
            )
        )
        return assigned.select(*df.columns, "cell"), materialize(
            summaries.filter("n_rows > 0")
        )

    def ceilings(self, summaries: pa.Table) -> Scorer:
        """Return a scorer that takes the tighter of two upper bounds on cosine similarity.

        A cell's rows lie within its angular radius (derived from ``rim``), and on the far side of the
        bisecting hyperplane between its pivot and the query's nearest pivot.
        """
        pivots = to_matrix(summaries["pivot"])
        radii = np.arccos(np.clip(summaries["rim"].to_numpy() - SCORE_TOLERANCE, -1, 1))

        def compute_upper_bounds(queries: pa.Array) -> np.ndarray:
            cosines = to_matrix(queries) @ pivots.T
            pivot_distances = np.sqrt(
                np.maximum(2 - 2 * pivots[cosines.argmax(axis=1)] @ pivots.T, 0)
                + SCORE_TOLERANCE
            )
            plane_distances = np.clip(
                (cosines.max(axis=1, keepdims=True) - cosines - SCORE_TOLERANCE)
                / pivot_distances,
                0,
                1,
            )
            min_angles = np.maximum(
                np.arccos(np.clip(cosines + SCORE_TOLERANCE, -1, 1)) - radii, 0
            )
            return np.minimum(np.sqrt(1 - plane_distances**2), np.cos(min_angles))

        return compute_upper_bounds

    def affinities(self, summaries: pa.Table) -> Scorer:
        pivots = to_matrix(summaries["pivot"])
        return lambda queries: to_matrix(queries) @ pivots.T


@dataclass(frozen=True)
class ColorBoxPartitioner:
    """Split the RGB cube into 3 x 3 x 3 boxes, and partition palettes by the bitmask of boxes their colors occupy.

    Bitmasks with fewer than ``min_cell_rows`` palettes are merged into cell 0, which every query scans.
    Palettes must be flat lists of channel values, the compact representation used by their metric.
    """

    min_cell_rows: int = 16

    def divide(self, df: DataFrame, search: Nearest) -> tuple[DataFrame, DataFrame]:
        palette_col = search.metric.column
        red, green, blue = (
            f"{palette_col}[i + {channel}] * 3 div 256" for channel in range(3)
        )
        offsets_expr = f"sequence(0, size({palette_col}) - 1, 3)"
        box_expr = f"int({red} * 9 + {green} * 3 + {blue})"
        with_masks = df.selectExpr(
            "*",
            f"aggregate({offsets_expr}, 0, (bits, i) -> bits | shiftleft(1, {box_expr})) AS _boxes",
        )
        with_masks = with_masks.withColumn("_set", F.xxhash64(*search.within, "_boxes"))
        frequent_masks = (
            with_masks.groupBy("_set").count().filter(f"count >= {self.min_cell_rows}")
        )
        cell_expr = "if(count IS NULL, 0, _boxes) AS cell"
        assigned = materialize(
            salted_join(with_masks, frequent_masks, "_set", "left").selectExpr(
                *df.columns, cell_expr
            )
        )
        aggregations = F.count("*").alias("n_rows"), F.expr(
            f"max(size({palette_col})) div 3 AS most_colors"
        )
        return assigned, materialize(
            assigned.groupBy(*search.within, "cell").agg(*aggregations)
        )

    def ceilings(self, summaries: pa.Table) -> Scorer:
        """Return a scorer that bounds palette scores using the distances to each cell's boxes.

        Every palette in a cell has at least one color in each of the cell's boxes and none outside them.
        """
        box_coords = np.indices((3, 3, 3)).reshape(3, -1).T
        box_mins = np.ceil(box_coords * 256 / 3)
        box_maxes = np.ceil((box_coords + 1) * 256 / 3) - 1
        occupied = (
            summaries["cell"].to_numpy() >> np.arange(len(box_coords))[:, None] & 1
        ).astype(np.float32)
        empty_box_penalty = np.where(occupied, 0, np.inf).astype(np.float32)

        def compute_upper_bounds(queries: pa.Array) -> np.ndarray:
            colors, lengths = flatten_palettes(queries)
            colors = colors[:, None]
            offsets = lengths.cumsum() - lengths
            box_distances = ((colors - np.clip(colors, box_mins, box_maxes)) ** 2).sum(
                axis=2, dtype=np.float32
            )
            cell_distances = np.array(
                [
                    (distances[:, None] + empty_box_penalty).min(axis=0)
                    for distances in box_distances
                ],
                float,
            )
            total = (
                np.add.reduceat(cell_distances, offsets)
                + np.minimum.reduceat(box_distances, offsets) @ occupied
            )
            return np.where(total < np.inf, -total, 0) / (
                lengths[:, None] + summaries["most_colors"].to_numpy()
            )

        return compute_upper_bounds

    affinities = ceilings
