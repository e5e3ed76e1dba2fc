"""Compress vectors into short codes using product quantization (Jégou, Douze and Schmid, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelflens.functions.arrays import group_values, to_list_array, to_matrix
from shelflens.operators.clustering import (
    Codebook,
    run_kmeans_step,
    sample_seed_candidates,
)
from shelflens.operators.totals import map_vectors, compute_moments

_CODES_PER_BYTE = 256


@dataclass(frozen=True, eq=False)
class ProductQuantizer:
    """Encodes vectors so that byte ``i`` of a code selects one of 256 centroids for the subspace ``dimensions[i]``."""

    dimensions: np.ndarray
    pieces: Codebook

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        id_col: str,
        vector_col: str,
        width: int,
        code_bytes: int,
        iterations: int,
    ) -> ProductQuantizer:
        """Train on all ``width``-dimensional vectors in a materialized ``df``. Only initial centroids are sampled."""
        if width % code_bytes:
            raise ValueError(
                f"{width} dimensions cannot be shared equally among {code_bytes} bytes"
            )
        n_rows, _, covariance = compute_moments(df, vector_col, width)
        seed_candidates = sample_seed_candidates(df, id_col, vector_col, width, n_rows)
        dimensions = _group_correlated_dimensions(covariance, code_bytes)
        codebook = Codebook.seeded(
            seed_candidates[:, dimensions.ravel()], _CODES_PER_BYTE, code_bytes
        )
        permutation = ", ".join(map(str, dimensions.ravel()))
        permuted_df = df.selectExpr(
            f"transform(array({permutation}), at -> {vector_col}[at]) AS {vector_col}"
        )
        for _ in range(iterations):
            codebook, _ = run_kmeans_step(permuted_df, vector_col, codebook)
        return cls(
            dimensions, Codebook(codebook.centers.astype(np.float32).astype(float))
        )

    def encode(self, df: DataFrame, vector_col: str) -> DataFrame:
        """Replace ``vector_col`` with its quantized ``code``."""

        def encode_batch(vectors: np.ndarray) -> list[pa.Array]:
            centroid_ids = self.pieces.encode(vectors[:, self.dimensions.ravel()])
            return [pa.array(map(bytes, centroid_ids.astype(np.uint8)), pa.binary())]

        return map_vectors(df, vector_col, encode_batch, {"code": pa.binary()})

    def decode(self, df: DataFrame) -> DataFrame:
        """Add a ``decoded`` column with the vector reconstructed from each ``code``."""

        def decode_batch(codes: np.ndarray) -> list[pa.Array]:
            return [
                to_list_array(
                    self.pieces.decode(codes)[
                        :, self.dimensions.argsort(axis=None)
                    ].astype(np.float32)
                )
            ]

        return map_vectors(
            df,
            "code",
            decode_batch,
            {"decoded": pa.list_(pa.float32())},
            keep_vector=True,
        )

    def to_table(self) -> pa.Table:
        """Serialize the quantizer as one ``(position, dimensions, pieces)`` row per code byte."""
        code_bytes, n_centroids, subspace_dim = self.pieces.centers.shape
        centroids = to_list_array(
            self.pieces.centers.reshape(-1, subspace_dim).astype(np.float32)
        )
        return pa.table(
            {
                "position": np.arange(code_bytes, dtype=np.int32),
                "dimensions": to_list_array(self.dimensions.astype(np.int32)),
                "pieces": group_values(centroids, np.full(code_bytes, n_centroids)),
            }
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> ProductQuantizer:
        table = table.sort_by("position")
        dimensions = to_matrix(table["dimensions"])
        centroids = to_matrix(pc.list_flatten(table["pieces"])).reshape(
            len(dimensions), _CODES_PER_BYTE, -1
        )
        return cls(dimensions, Codebook(centroids.astype(float)))


def _group_correlated_dimensions(covariance: np.ndarray, n_groups: int) -> np.ndarray:
    """Greedily form equal-sized groups of correlated dimensions, which quantize better than uncorrelated ones."""
    stddevs = np.sqrt(np.maximum(covariance.diagonal(), 0))
    scales = np.outer(stddevs, stddevs)
    squared_corr = (
        np.divide(covariance, scales, out=np.zeros_like(scales), where=scales > 0) ** 2
    )
    unassigned = np.argsort(-stddevs, kind="stable").tolist()
    groups = []
    for _ in range(n_groups):
        group = [unassigned.pop(0)]
        while len(group) < len(squared_corr) // n_groups:
            group.append(
                unassigned.pop(
                    squared_corr[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(group)
    return np.array(groups)
