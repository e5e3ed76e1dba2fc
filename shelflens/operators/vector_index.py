"""A two-level inverted file (IVF) index for approximate cosine search (Sivic and Zisserman, 2003).

K-means partitions the unit vectors into regions, and each region into cells. A query probes its
nearest regions, then the nearest cells within them, and is compared only with the rows in those cells.
The number of probes needed at each level depends on the data, so it is calibrated at build time.

Neighboring cells are grouped into bundles and searched together. A query is shuffled once to each
bundle that contains cells it probes, and only its top matches across those cells are returned.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflens import storage
from shelflens.functions.arrays import top_k_indices, group_values, to_matrix
from shelflens.functions.metrics import DotProduct
from shelflens.functions.vectors import to_single_precision
from shelflens.operators.cells import VoronoiCells
from shelflens.operators.clustering import Codebook, sample_rows, run_kmeans_step
from shelflens.operators.joins import join_lookup
from shelflens.operators.neighbors import MAX_BROADCAST_ROWS, Nearest
from shelflens.operators.tiles import MAX_BROADCAST_GROUPS, Tiling
from shelflens.operators.totals import map_vectors
from shelflens.runtime import materialize, ship_package

_MAX_CELL_ROWS = 4096
_REGION_ITERATIONS, _CELL_ITERATIONS = 3, 1
_CALIBRATION_QUERIES = 400
_MAX_LISTED_CELLS = 1000
_MOST_BUNDLE_ROWS = 16 * _MAX_CELL_ROWS
_CROWDED_CELL_ROWS = 4 * _MAX_CELL_ROWS
_MAX_TILE_MATCHES = 1_500_000


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """``entries`` holds each row's id, ``unit`` vector and ``cell``; ``cells`` holds each cell's centroid and region.

    Only the region centroids are sent to every task. Their count is the square root of the cell count.
    """

    entries: DataFrame
    cells: DataFrame
    regions: Codebook
    region_sizes: np.ndarray
    region_probes: int = 1
    cell_probes: int = 1

    @property
    def row_id(self) -> str:
        return self.entries.columns[0]

    @classmethod
    def build(
        cls, vectors: DataFrame, row_id: str, k: int = 10, recall: float = 0.98
    ) -> VectorIndex:
        """Index the ``unit`` column so that searches find about ``recall`` of the true ``k`` nearest neighbors.

        Centroids are initialized from random rows, so dense areas get more of them, and then trained on all rows.
        """
        vectors = materialize(
            vectors.select(row_id, to_single_precision("unit").alias("unit"))
        )
        n_rows = vectors.count()
        if n_rows == 0:
            cells = vectors.selectExpr(
                "0 AS region", "0L AS cell", "0L AS n_rows", "unit"
            )
            return cls(
                vectors.selectExpr("*", "0L AS cell"),
                cells,
                Codebook(np.zeros((1, 0, 0))),
                np.zeros(0, int),
            )
        cell_rows = min(math.ceil(2 * math.sqrt(n_rows)), _MAX_CELL_ROWS)
        seeds = sample_rows(
            vectors,
            row_id,
            math.ceil(math.sqrt(n_rows / cell_rows)),
            n_rows,
            salt="regions",
        )
        regions = Codebook(to_matrix(seeds.toArrow()["unit"]).astype(float)[None])
        for _ in range(_REGION_ITERATIONS):
            regions, _ = run_kmeans_step(vectors, "unit", regions)

        def assign_regions(unit_vectors: np.ndarray) -> list[np.ndarray]:
            return [regions.encode(unit_vectors)[:, 0].astype(np.int32)]

        with_region = materialize(
            map_vectors(
                vectors,
                "unit",
                assign_regions,
                {"region": pa.int32()},
                keep_vector=True,
            )
        )
        nearest_in_region = Nearest(1, row_id, row_id, ["region"])
        assigned, cells = VoronoiCells(cell_rows, _CELL_ITERATIONS).divide(
            with_region, nearest_in_region
        )
        region_stats = (
            cells.groupBy("region")
            .agg(F.sum("n_rows").alias("rows"), F.count("*").alias("cells"))
            .toArrow()
        )
        sizes = np.bincount(
            region_stats["region"], region_stats["rows"], regions.centers.shape[1]
        ).astype(int)
        centers = cells.selectExpr("region", "cell", "n_rows", "pivot AS unit")
        index = cls(assigned.drop("region"), centers, regions, sizes)
        return index._calibrated(
            assigned, pc.max(region_stats["cells"]).as_py(), k, recall
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. Entries are sorted by cell so that scans can skip unprobed cells."""
        path = storage.qualify_path(self.entries.sparkSession, path)
        self.entries.hint("rebalance", "cell").sortWithinPartitions(
            "cell"
        ).write.parquet(f"{path}/entries")
        self.cells.write.parquet(f"{path}/cells")
        buffer = io.BytesIO()
        probes = [self.region_probes, self.cell_probes]
        np.savez(
            buffer, centers=self.regions.centers, sizes=self.region_sizes, probes=probes
        )
        storage.write_file(f"{path}/regions.npz", buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        path = storage.qualify_path(spark, path)
        arrays = np.load(io.BytesIO(storage.read_file(f"{path}/regions.npz")))
        entries, cells = (
            spark.read.parquet(f"{path}/{name}") for name in ("entries", "cells")
        )
        return cls(
            entries,
            cells,
            Codebook(arrays["centers"]),
            arrays["sizes"],
            *arrays["probes"].tolist(),
        )

    def search(
        self, queries: DataFrame, query_id: str, k: int = 10, skip_self: bool = False
    ) -> DataFrame:
        """Return the top ``k`` matches per query, or all rows if there are fewer, in the schema of :class:`Nearest`.

        Cosine scores are rounded to 9 decimal places. The queries are read twice, so they should be materialized.
        """
        metric = DotProduct(
            block_rows=min(
                2 * _MOST_BUNDLE_ROWS, max(_MAX_TILE_MATCHES // k, _MAX_CELL_ROWS)
            )
        )
        exclusion_col = self.row_id if skip_self else None
        nearest = Nearest(
            k, query_id, self.row_id, ["bundle"], exclusion_col, metric, among="cell"
        )
        bundles = self._bundles()
        probed_cells = self._cells_to_visit(queries, query_id, k + skip_self)
        per_bundle = join_lookup(
            probed_cells, bundles, "cell", MAX_BROADCAST_GROUPS
        ).groupBy(query_id, "bundle")
        routes = materialize(per_bundle.agg(F.collect_list("cell").alias("cell")))
        entries = self._entries_along(routes, bundles, nearest)
        tiling = Tiling.of(routes, entries, nearest.within, metric.block_rows)
        matches = nearest.search(queries.join(routes, query_id), entries, tiling).drop(
            "bundle"
        )
        # Each tile already returns only its top matches, so ranking before the shuffle would add a redundant sort.
        return nearest.best_of(matches.repartition(query_id)).withColumn(
            "score", F.expr(nearest.rounded_score)
        )

    def _bundles(self) -> DataFrame:
        """Assign cells to bundles and return ``(cell, n_rows, bundle)``."""
        ship_package(self.cells.sparkSession)
        max_rows = _MOST_BUNDLE_ROWS
        schema = "cell bigint, n_rows bigint, bundle bigint"
        return materialize(
            self.cells.groupBy("region").applyInArrow(
                lambda cells: _bundle_cells(cells, max_rows), schema
            )
        )

    def _entries_along(
        self, routes: DataFrame, bundles: DataFrame, nearest: Nearest
    ) -> DataFrame:
        """Return candidate entries for ``routes`` with their ``bundle``, dropping excess duplicates in oversized cells."""
        cell_ids = [
            cell
            for (cell,) in routes.select(F.explode("cell"))
            .distinct()
            .take(_MAX_LISTED_CELLS + 1)
        ]
        entries = (
            self.entries
            if len(cell_ids) > _MAX_LISTED_CELLS
            else self.entries.filter(F.col("cell").isin(cell_ids))
        )
        entries = join_lookup(entries, bundles, "cell", MAX_BROADCAST_GROUPS)
        is_oversized = F.col("n_rows") > _CROWDED_CELL_ROWS
        if not bundles.filter(is_oversized).isEmpty():
            pruned = materialize(
                nearest.without_surplus_copies(entries.filter(is_oversized))
            )
            entries = entries.filter(~is_oversized).unionByName(pruned)
        return entries.drop("n_rows")

    def _cells_to_visit(
        self, queries: DataFrame, query_id: str, min_rows: int
    ) -> DataFrame:
        """Return each query's nearest cells with their ``rank``, adding more as needed to cover ``min_rows`` rows."""
        regions = self.regions
        sizes = self.region_sizes
        probes = self.region_probes

        def route_to_regions(unit_vectors: np.ndarray) -> list[pa.Array]:
            return [
                _select_probe_regions(unit_vectors, regions, sizes, probes, min_rows)
            ]

        routed = map_vectors(
            queries.select(query_id, "unit"),
            "unit",
            route_to_regions,
            {"region": pa.list_(pa.int32())},
            True,
        )
        nearest = Nearest(max(self.cell_probes, min_rows), query_id, "cell")
        if self.cells.count() <= MAX_BROADCAST_ROWS:
            matches = replace(nearest, among="region").search_few_candidates(
                routed, self.cells
            )
        else:
            query_regions = materialize(routed).withColumn(
                "region", F.explode("region")
            )
            matches = replace(nearest, within=["region"]).search(
                query_regions, self.cells
            )
        cumulative_rows = F.sum("match_n_rows").over(
            Window.partitionBy(query_id).orderBy("rank")
        )
        return (
            nearest.best_of(matches.repartition(query_id))
            .withColumn("rows_before", cumulative_rows - F.col("match_n_rows"))
            .filter(f"rank <= {self.cell_probes} OR rows_before < {min_rows}")
            .selectExpr(query_id, "match_cell AS cell", "rank")
        )

    def _calibrated(
        self, assigned: DataFrame, max_cells_per_region: int, k: int, recall: float
    ) -> VectorIndex:
        """Calibrate the probe counts from the region and cell ranks of a sample's exact nearest neighbors."""
        row_id = self.row_id
        n_rows = int(self.region_sizes.sum())
        vectors = assigned.select(row_id, "unit")
        sample_table = sample_rows(
            vectors, row_id, _CALIBRATION_QUERIES, n_rows, salt="calibration"
        ).toArrow()
        sample_df = assigned.sparkSession.createDataFrame(sample_table)
        ground_truth = (
            Nearest(k, row_id, row_id, unlike=row_id)
            .search_few_queries(sample_df, assigned)
            .toArrow()
        )
        if ground_truth.num_rows == 0:
            return self

        def estimate_probe_count(neighbor_ranks: np.ndarray) -> int:
            """Return the probes needed at one level. Each of the two levels gets half of the allowed recall loss."""
            return int(np.quantile(neighbor_ranks, (1 + recall) / 2, method="higher"))

        region_order = (
            -self.regions.closeness(to_matrix(sample_table["unit"]))
        ).argsort(axis=1, kind="stable")
        query_indices = pc.index_in(
            ground_truth[row_id], sample_table[row_id]
        ).to_numpy()
        region_probes = estimate_probe_count(
            region_order.argsort(axis=1)[
                query_indices, ground_truth["match_region"].to_numpy()
            ]
            + 1
        )
        all_cells_index = replace(
            self,
            region_probes=region_probes,
            cell_probes=region_probes * max_cells_per_region,
        )
        true_cells = assigned.sparkSession.createDataFrame(ground_truth).selectExpr(
            row_id, "match_cell AS cell"
        )
        ranks = (
            all_cells_index._cells_to_visit(sample_df, row_id, 1)
            .join(true_cells, [row_id, "cell"])
            .toArrow()["rank"]
        )
        return replace(
            all_cells_index, cell_probes=estimate_probe_count(ranks.to_numpy())
        )


def _bundle_cells(cells: pa.Table, max_rows: int) -> pa.Table:
    """Bisect a region's cells along the principal axis until each bundle has one cell or at most ``max_rows`` rows."""
    cells = cells.sort_by("cell")
    ids = cells["cell"].to_numpy()
    sizes = cells["n_rows"].to_numpy()
    centers = to_matrix(cells["unit"])
    bundles = np.empty_like(ids)
    pending = [np.arange(len(ids))]
    while pending:
        members = pending.pop()
        if len(members) == 1 or sizes[members].sum() <= max_rows:
            bundles[members] = ids[members].min()
        else:
            offsets = centers[members] - centers[members].mean(axis=0)
            projections = offsets @ np.linalg.svd(offsets, full_matrices=False).Vh[0]
            pending += np.array_split(members[projections.argsort(kind="stable")], 2)
    return pa.table({"cell": ids, "n_rows": sizes, "bundle": bundles})


def _select_probe_regions(
    unit_vectors: np.ndarray,
    regions: Codebook,
    sizes: np.ndarray,
    probes: int,
    min_rows: int,
) -> pa.Array:
    """Return each vector's ``probes`` nearest regions, adding more as needed to cover ``min_rows`` rows."""
    non_empty = np.flatnonzero(sizes).astype(np.int32)
    if not len(non_empty):
        return group_values(pa.array(non_empty), np.zeros(len(unit_vectors), int))
    nearest = non_empty[
        top_k_indices(
            regions.closeness(unit_vectors)[:, non_empty], max(probes, min_rows)
        )
    ]
    rows_before = sizes[nearest].cumsum(axis=1) - sizes[nearest]
    probe_mask = (np.arange(nearest.shape[1]) < probes) | (rows_before < min_rows)
    return group_values(pa.array(nearest[probe_mask]), probe_mask.sum(axis=1))
