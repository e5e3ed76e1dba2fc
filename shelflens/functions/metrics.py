"""Vectorized similarity metrics for scoring queries against candidates. A higher score is a closer match."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelflens.functions.arrays import to_matrix

Scorer = Callable[[pa.Array], np.ndarray]


class Metric(Protocol):
    """A similarity metric over ``column``. Scores equal to ``decimals`` places tie; None compares them exactly.

    ``block_rows`` is the side length of a tile, and ``chunk_scores`` is the size of each score matrix within it.
    """

    column: str
    decimals: int | None
    block_rows: int
    chunk_scores: int

    def narrowed(self) -> str:
        """Return SQL for the most compact form of ``column`` that :meth:`against` accepts and scores identically."""

    def against(self, candidates: pa.Array) -> Scorer:
        """Return a function that maps a batch of queries to a ``queries x candidates`` score matrix."""


@dataclass(frozen=True)
class DotProduct:
    """Dot product, which equals cosine similarity for unit vectors."""

    column: str = "unit"
    decimals: int | None = 9
    block_rows: int = 8192
    chunk_scores: int = 2**19

    def narrowed(self) -> str:
        return self.column

    def against(self, candidates: pa.Array) -> Scorer:
        transposed = to_matrix(candidates).astype(np.float64, copy=False).T
        return lambda queries: to_matrix(queries) @ transposed


@dataclass(frozen=True)
class ColorDistance:
    """Negative squared Euclidean distance between two ``[r, g, b]`` colors."""

    column: str = "color"
    decimals: int | None = None
    block_rows: int = 16384
    chunk_scores: int = 2**19

    def narrowed(self) -> str:
        return self.column

    def against(self, candidates: pa.Array) -> Scorer:
        right_terms = _right_distance_terms(to_matrix(candidates)).T
        return lambda queries: -(
            _left_distance_terms(to_matrix(queries)) @ right_terms
        ).astype(np.float64)


@dataclass(frozen=True)
class PaletteDistance:
    """Negative mean squared distance from each color of both palettes to the nearest color in the other palette."""

    column: str = "palette"
    decimals: int | None = None
    block_rows: int = 2048
    chunk_scores: int = 2**16

    def narrowed(self) -> str:
        """Flatten the palette. In Spark's row format a color takes 40 bytes as a nested array and 6 when flattened."""
        return f"CAST(flatten({self.column}) AS array<smallint>)"

    def against(self, candidates: pa.Array) -> Scorer:
        candidate_groups = [
            (columns, _right_distance_terms(colors).T)
            for columns, colors in _group_by_length(candidates)
        ]

        def score(queries: pa.Array) -> np.ndarray:
            scores = np.empty((len(queries), len(candidates)))
            for rows, colors in _group_by_length(queries):
                left_terms = _left_distance_terms(colors)
                for columns, right_terms in candidate_groups:
                    sq_dists = (left_terms @ right_terms).reshape(
                        len(left_terms) // len(rows), len(rows), -1, len(columns)
                    )
                    total = sq_dists.min(axis=2).sum(
                        axis=0, dtype=float
                    ) + sq_dists.min(axis=0).sum(axis=1, dtype=float)
                    scores[np.ix_(rows, columns)] = total / -(
                        sq_dists.shape[0] + sq_dists.shape[2]
                    )
            return scores

        return score


def flatten_palettes(palettes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of all colors and the color count per palette. Accepts nested or flat lists of channels."""
    items = pc.list_flatten(palettes)
    lengths = pc.list_value_length(palettes).to_numpy()
    if pa.types.is_integer(items.type):
        return items.to_numpy().astype(np.int32).reshape(-1, 3), lengths // 3
    return to_matrix(items), lengths


def _group_by_length(palettes: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group palettes by length into ``(row indices, colors)`` pairs, with colors ordered by position, then by row."""
    colors, lengths = flatten_palettes(palettes)
    offsets = lengths.cumsum() - lengths
    groups = []
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        groups.append(
            (rows, colors[(offsets[rows] + np.arange(length)[:, None]).ravel()])
        )
    return groups


def _left_distance_terms(colors: np.ndarray) -> np.ndarray:
    """Build the left operand of a matrix product that computes pairwise squared distances.

    :func:`_right_distance_terms` builds the right operand. All terms are exact in float32.
    """
    return np.column_stack(
        [colors, (colors**2).sum(axis=1), np.ones(len(colors))]
    ).astype(np.float32)


def _right_distance_terms(colors: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [-2 * colors, np.ones(len(colors)), (colors**2).sum(axis=1)]
    ).astype(np.float32)
