"""K-means over a vector column, on either whole vectors or equal-length subvectors for product quantization.

Each iteration is a single pass over the table, in which every task computes partial sums per centroid.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.functions.arrays import to_matrix
from shelflens.operators.totals import sum_batches

MAX_CODEBOOK_VALUES = 2**24

_MAX_SEED_CANDIDATES = 2048
_SCORES_PER_CHUNK = 2**20
_MIN_CHUNK_ROWS = 128


@dataclass(frozen=True, eq=False)
class Codebook:
    """K-means centroids. ``centers`` has shape ``subspaces x centroids x subvector length``.

    Plain k-means uses a single subspace.
    """

    centers: np.ndarray

    def __post_init__(self) -> None:
        if self.centers.size > MAX_CODEBOOK_VALUES:
            raise ValueError(
                f"a codebook is sent to every task and may hold {MAX_CODEBOOK_VALUES} numbers"
            )

    @classmethod
    def seeded(
        cls, vectors: np.ndarray, n_centroids: int, n_subspaces: int = 1, seed: int = 0
    ) -> Codebook:
        """Initialize ``n_centroids`` per subspace from ``vectors`` with k-means++ (Arthur and Vassilvitskii, 2007)."""
        points = np.ascontiguousarray(_split_subvectors(vectors, n_subspaces))
        sq_norms = (points**2).sum(axis=2)
        min_sq_distances = np.full(sq_norms.shape, np.inf)
        selected = np.zeros(n_subspaces, int)
        centroids = []
        for quantile in np.random.default_rng(seed).random(
            (n_centroids, n_subspaces, 1)
        ):
            centroid = points[np.arange(n_subspaces), selected]
            centroids.append(centroid)
            sq_distances = (
                sq_norms
                - 2 * (points @ centroid[:, :, None])[:, :, 0]
                + (centroid**2).sum(axis=1, keepdims=True)
            )
            min_sq_distances = np.minimum(min_sq_distances, np.maximum(sq_distances, 0))
            cumulative_weights = min_sq_distances.cumsum(axis=1)
            selected = (
                cumulative_weights > quantile * cumulative_weights[:, -1:]
            ).argmax(axis=1)
        return cls(np.stack(centroids, axis=1))

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return a ``vectors x subspaces`` matrix of nearest-centroid indices, breaking ties by lowest index."""
        n_subspaces, n_centroids, _ = self.centers.shape
        codes = np.empty((len(vectors), n_subspaces), np.intp)
        chunk_size = max(_MIN_CHUNK_ROWS, _SCORES_PER_CHUNK // n_centroids)
        for subspace, points in enumerate(_split_subvectors(vectors, n_subspaces)):
            for start in range(0, len(points), chunk_size):
                codes[start : start + chunk_size, subspace] = self.closeness(
                    points[start : start + chunk_size], subspace
                ).argmax(axis=1)
        return codes

    def closeness(self, points: np.ndarray, subspace: int = 0) -> np.ndarray:
        """Return a ``points x centroids`` score matrix. Within a row, nearer centroids score higher."""
        scores = points @ self.centers[subspace].T
        scores -= 0.5 * np.einsum(
            "ij,ij->i", self.centers[subspace], self.centers[subspace]
        )
        return scores

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return self.centers[np.arange(len(self.centers)), codes].reshape(len(codes), -1)

    def totals(
        self, vectors: np.ndarray, previous: Codebook | None = None
    ) -> np.ndarray:
        """Return each centroid's vector sum, point count and number of points reassigned since ``previous``."""
        n_subspaces, n_centroids, dim = self.centers.shape
        codes = self.encode(vectors)
        reassigned = (
            np.zeros_like(codes)
            if previous is None
            else previous.encode(vectors) != codes
        )
        values = np.dstack(
            [
                vectors.reshape(len(vectors), n_subspaces, dim),
                np.ones_like(codes),
                reassigned,
            ]
        )
        flat_indices = (codes + np.arange(n_subspaces) * n_centroids)[:, :, None] * (
            dim + 2
        ) + np.arange(dim + 2)
        return np.bincount(
            flat_indices.ravel(), values.ravel(), n_subspaces * n_centroids * (dim + 2)
        ).reshape(n_subspaces, n_centroids, -1)

    def moved_to_means(self, totals: np.ndarray) -> Codebook:
        """Return a codebook with each centroid set to the mean of its points. Empty clusters keep their centroid."""
        sums = totals[:, :, :-2]
        counts = totals[:, :, -2:-1]
        return Codebook(
            np.where(counts > 0, sums / np.maximum(counts, 1), self.centers)
        )


def run_kmeans_step(
    df: DataFrame, vector_col: str, codebook: Codebook, previous: Codebook | None = None
) -> tuple[Codebook, float]:
    """Run one k-means iteration over a materialized table.

    Returns the updated codebook and the fraction of points reassigned since ``previous``.
    """

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        return codebook.totals(to_matrix(batch[vector_col]), previous)

    n_subspaces, n_centroids, dim = codebook.centers.shape
    totals = sum_batches(df, aggregate_batch, (n_subspaces, n_centroids, dim + 2))
    return codebook.moved_to_means(totals), totals[:, :, -1].sum() / max(
        totals[:, :, -2].sum(), 1
    )


def fit_kmeans(
    df: DataFrame,
    vector_col: str,
    codebook: Codebook,
    tolerance: float,
    max_iterations: int = 100,
) -> tuple[Codebook, Codebook]:
    """Run k-means until the fraction of points that would be reassigned is at most ``tolerance``.

    Returns the codebook used to assign the points, and a codebook with the resulting cluster means.
    """
    means, _ = run_kmeans_step(df, vector_col, codebook)
    for _ in range(max_iterations):
        next_means, reassigned_fraction = run_kmeans_step(
            df, vector_col, means, previous=codebook
        )
        if reassigned_fraction <= tolerance:
            return codebook, means
        codebook, means = means, next_means
    raise RuntimeError(f"k-means did not settle within {max_iterations} iterations")


def hash_sample(
    df: DataFrame, id_col: str, fraction: float, salt: str = ""
) -> DataFrame:
    """Sample about ``fraction`` of the rows for model fitting. The result does not depend on partitioning."""
    return (
        df
        if fraction >= 1
        else df.filter(
            f"xxhash64('{salt}', {id_col}) / pow(2, 64) + 0.5 < {fraction!r}D"
        )
    )


def sample_rows(
    df: DataFrame, id_col: str, sample_size: int, n_rows: int, salt: str = ""
) -> DataFrame:
    """Return a reproducible random sample of at most ``sample_size`` rows from a table of ``n_rows`` rows."""
    oversampled = hash_sample(
        df, id_col, (2 * sample_size + 100) / max(n_rows, 1), salt
    )
    return oversampled.orderBy(F.expr(f"xxhash64('{salt}', {id_col})")).limit(
        sample_size
    )


def sample_seed_candidates(
    df: DataFrame, id_col: str, vector_col: str, dim: int, n_rows: int
) -> np.ndarray:
    """Collect a bounded sample of vectors for centroid initialization, or one zero vector if the table is empty."""
    if n_rows == 0:
        return np.zeros((1, dim))
    return to_matrix(
        sample_rows(df, id_col, _MAX_SEED_CANDIDATES, n_rows).toArrow()[vector_col]
    )


def _split_subvectors(vectors: np.ndarray, n_subspaces: int) -> np.ndarray:
    return vectors.reshape(len(vectors), n_subspaces, -1).swapaxes(0, 1)
