"""Find pairs of unit vectors whose cosine similarity meets a threshold, using locality-sensitive hashing (LSH).

Identical vectors are deduplicated before the search. Quantized random projections hash the distinct
vectors into small buckets (Datar et al., 2004), and only vectors in the same bucket are compared.
The collision probability depends only on the distance between two vectors, so features concentrated
in one region of the space hash as well as any others. Enough hash tables are used that a pair exactly
at the threshold is missed with at most the requested probability. Closer pairs are missed less often,
and there are no false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflens.functions.arrays import to_list_array, to_matrix
from shelflens.functions.vectors import distance, fingerprint, to_single_precision
from shelflens.operators.graphs import (
    component_labels,
    connected_components,
    summarize_components,
)
from shelflens.operators.joins import salted_join
from shelflens.operators.tiles import Tiling
from shelflens.operators.totals import map_vectors, compute_mean_vectors
from shelflens.runtime import materialize

# The LSH bin width and the typical distance between unrelated images, as multiples of the threshold distance.
_INTERVAL, _UNRELATED = 8.0, 5.0
# With this many projections, one in a thousand unrelated pairs collides.
_MIN_PROJECTIONS = 11
_SCORES_PER_CHUNK = 2**19
_HOT_BUCKET_BLOCKS = 4
# Duplicates of two vectors are paired in blocks of this size, so that no single task generates all their pairs.
_COPIES_PER_BLOCK, _BLOCKS_PER_SALT = 1024, 2
_TOLERANCE = 1e-5

_EDGES_SCHEMA = StructType().add("a", "string").add("b", "string")
_SCORED_EDGES_SCHEMA = StructType([*_EDGES_SCHEMA]).add("cosine", "double")


@dataclass(frozen=True)
class SimilarPairSearch:
    """A similarity self-join on the ``unit`` vectors of a table with the unique key ``row_id``.

    Larger tables use more projections, so that at most about ``bucket_rows`` unrelated vectors share a bucket.
    """

    row_id: str
    min_cosine: float
    miss_chance: float = 0.01
    bucket_rows: int = 16_384
    block_rows: int = 8192
    seed: int = 0

    def pairs(self, vectors: DataFrame, unlike: str | None = None) -> DataFrame:
        """Return each similar pair once, in either order.

        The output has ``cosine`` and the non-vector columns of both rows, suffixed ``_a`` and ``_b``.
        Pairs of rows with the same value in column ``unlike`` are excluded without being generated.
        """
        keyed_rows, entries = self._hash(vectors)
        node_pairs = self._tiling(entries, entries).within(
            entries, "node", self._new_pairs, _SCORED_EDGES_SCHEMA
        )
        columns = vectors.drop("unit").columns
        blocks = self._blocks_of_copies(keyed_rows, columns, unlike)
        duplicated_nodes = (
            blocks.groupBy("node")
            .agg(F.expr("sum(size(rows)) AS n_rows"))
            .filter("n_rows > 1")
        )

        pairs = node_pairs.union(duplicated_nodes.selectExpr("node", "node", "1D"))
        for side in "ab":
            side_blocks = blocks.toDF(
                side, f"kind_{side}", f"block_{side}", f"rows_{side}"
            )
            pairs = salted_join(
                materialize(pairs), side_blocks, side, rows_per_salt=_BLOCKS_PER_SALT
            )
        pairs = pairs.filter("a != b OR block_a <= block_b")
        if unlike:
            pairs = pairs.filter("kind_a IS DISTINCT FROM kind_b")
        return (
            pairs.selectExpr(
                "cosine",
                "block_a = block_b AS one_block",
                "explode(rows_a) AS a",
                "explode(rows_b) AS b",
            )
            .filter(f"NOT one_block OR a.{self.row_id} < b.{self.row_id}")
            .selectExpr(
                *(
                    f"{side}.{name} AS {name}_{side}"
                    for side in "ab"
                    for name in columns
                ),
                "cosine",
            )
        )

    def components(self, vectors: DataFrame) -> DataFrame:
        """Return each row's ``row_id`` and its connected ``component`` in the graph of similar pairs."""
        keyed_rows, entries = self._hash(vectors)
        members = salted_join(
            keyed_rows, connected_components(self._links(entries)), "node", "left"
        )
        return members.selectExpr(self.row_id, "coalesce(component, node) AS component")

    def layout(self, n_rows: int) -> tuple[int, int]:
        """Return ``(projections per hash table, number of hash tables)`` for ``n_rows`` distinct vectors."""
        required_projections = math.ceil(
            math.log(
                self.bucket_rows / max(n_rows, 1), _collision_probability(_UNRELATED)
            )
        )
        n_projections = max(_MIN_PROJECTIONS, required_projections)
        return n_projections, math.ceil(
            math.log(self.miss_chance, 1 - _collision_probability(1.0) ** n_projections)
        )

    def buckets(self, unit_vectors: np.ndarray, n_rows: int) -> np.ndarray:
        """Return a ``vectors x hash tables`` matrix of bucket ids, using the layout for ``n_rows`` distinct vectors."""
        n_projections, n_tables = self.layout(n_rows)
        rng = np.random.default_rng(self.seed)
        shape = (n_tables, n_projections)
        projections = np.tensordot(
            unit_vectors, rng.standard_normal((unit_vectors.shape[1], *shape)), 1
        )
        bins = np.floor(
            projections / (_INTERVAL * self._max_distance) + rng.random(shape)
        ).astype(np.int64)
        return (bins * rng.integers(2**62, size=shape)).sum(axis=2) + np.arange(
            n_tables
        )

    @property
    def _max_distance(self) -> float:
        return math.sqrt(2 - 2 * self.min_cosine + _TOLERANCE)

    def _hash(self, vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows keyed by vector fingerprint (``node``), and one ``bucket`` entry per node and hash table.

        Many buckets are grouped into each ``batch`` to amortize the per-tile call overhead.
        """
        float_vectors = vectors.withColumn("unit", to_single_precision("unit"))
        keyed_rows = materialize(float_vectors.withColumn("node", fingerprint("unit")))
        n_nodes = keyed_rows.select("node").distinct().count()
        nodes = keyed_rows.select("node", "unit").dropDuplicates(["node"])
        fields = {"buckets": pa.list_(pa.int64())}
        hashed = materialize(
            map_vectors(
                nodes,
                "unit",
                lambda matrix: [to_list_array(self.buckets(matrix, n_nodes))],
                fields,
                keep_vector=True,
            )
        )
        n_batches = 4 * n_nodes * self.layout(n_nodes)[1] // self.block_rows + 1
        entries = hashed.selectExpr("*", "posexplode(buckets) AS (hashing, bucket)")
        return keyed_rows.drop("unit"), entries.withColumn(
            "batch", F.expr(f"pmod(xxhash64(bucket), {n_batches})")
        )

    def _blocks_of_copies(
        self, keyed_rows: DataFrame, columns: list[str], unlike: str | None
    ) -> DataFrame:
        """Group rows by node and ``unlike`` value into blocks of bounded size, as ``(node, kind, block, rows)``."""
        packed = keyed_rows.selectExpr(
            "node", f"{unlike or 0} AS kind", f"struct({', '.join(columns)}) AS row"
        )
        packed = packed.withColumn("alike", fingerprint("node, kind"))
        block_index_expr = (
            f"pmod(xxhash64(row.{self.row_id}), ceil(count / {_COPIES_PER_BLOCK}))"
        )
        with_counts = salted_join(
            packed.select("*", f"row.{self.row_id}"),
            packed.groupBy("alike").count(),
            "alike",
        )
        blocks = with_counts.groupBy(
            "node", "kind", F.expr(f"concat(alike, '/', {block_index_expr}) AS block")
        )
        return materialize(blocks.agg(F.collect_list("row").alias("rows")))

    def _tiling(self, left: DataFrame, right: DataFrame) -> Tiling:
        return Tiling.of(left, right, ["batch"], self.block_rows)

    def _links(self, entries: DataFrame) -> DataFrame:
        """Return edges ``(a, b)`` with the same connectivity as the similar pairs, at most one per node and tile.

        A hot bucket may contain large clusters of near-duplicates. Comparing within random blocks is
        enough to connect such a cluster (``crowd``). Its members then only need to be compared with
        nearby entries outside the cluster, not with each other.
        """

        def find_edges(df: DataFrame, tiling: Tiling) -> DataFrame:
            return tiling.within(
                df, "node", lambda left, right: [self._span(left, right)], _EDGES_SCHEMA
            )

        tiling = self._tiling(entries, entries)
        if tiling.most_right_blocks < _HOT_BUCKET_BLOCKS:
            return find_edges(entries, tiling)
        sampled_edges = tiling.diagonal(
            entries.filter("hashing < 2"), "node, hashing", self._span, _EDGES_SCHEMA
        )
        clusters = summarize_components(
            connected_components(sampled_edges), "node"
        ).filter(f"n_members > {self.block_rows}")
        clusters = materialize(clusters.selectExpr("node", "first_member AS crowd"))
        entries = materialize(entries.join(clusters, "node", "left"))
        unclustered = entries.filter("crowd IS NULL")
        members = entries.filter("crowd IS NOT NULL")
        cluster_batch = F.xxhash64("crowd", "batch")
        candidates = materialize(
            self._visitors(entries, members).withColumn("batch", cluster_batch)
        )
        members = members.withColumn("batch", cluster_batch)
        cross_edges = self._tiling(candidates, members).between(
            candidates, "node", members, "node", self._span, _EDGES_SCHEMA
        )
        return (
            find_edges(unclustered, self._tiling(unclustered, unclustered))
            .union(clusters)
            .union(cross_edges)
        )

    def _visitors(self, entries: DataFrame, members: DataFrame) -> DataFrame:
        """Return each entry once per other cluster (``crowd``) in its bucket that is close enough to hold a match."""
        member_vectors = members.filter("hashing = 0").select("crowd", "node", "unit")
        centroids = materialize(
            compute_mean_vectors(member_vectors, ["crowd"], "unit").drop("n_images")
        )
        radius = F.max(distance("unit", "mean")).alias("radius")
        radii = (
            salted_join(member_vectors, centroids, "crowd").groupBy("crowd").agg(radius)
        )
        bounding_spheres = salted_join(
            members.select("crowd", "bucket").distinct(),
            centroids.join(radii, "crowd"),
            "crowd",
        )
        return (
            salted_join(
                entries.withColumnRenamed("crowd", "own_crowd"),
                bounding_spheres,
                "bucket",
            )
            .filter("own_crowd IS NULL OR own_crowd < crowd")
            .filter(distance("unit", "mean") <= F.col("radius") + self._max_distance)
            .select(*entries.columns)
        )

    def _new_pairs(self, left: pa.Table, right: pa.Table) -> Iterator[pa.Table]:
        """Yield a tile's similar pairs, emitting each only for the first hash table in which its nodes collide."""
        for left_indices, right_indices, cosines in self._hits(left, right, kinds=None):
            collisions = (
                to_matrix(left["buckets"])[left_indices]
                == to_matrix(right["buckets"])[right_indices]
            )
            is_first = (
                collisions.argmax(axis=1) == left["hashing"].to_numpy()[left_indices]
            )
            a = left["node"].take(left_indices[is_first])
            b = right["node"].take(right_indices[is_first])
            yield pa.table({"a": a, "b": b, "cosine": cosines[is_first]})

    def _span(self, left: pa.Table, right: pa.Table) -> pa.Table:
        """Return a spanning forest of the tile, linking each row to the first row of its local component."""
        offset = 0 if left is right else left.num_rows
        nodes = (
            left
            if left is right
            else pa.concat_tables([left, right], promote_options="default")
        )["node"]
        labels = np.arange(len(nodes))
        for left_indices, right_indices, _ in self._hits(
            left, right, kinds=(labels[: left.num_rows], labels[offset:])
        ):
            labels[:] = component_labels(
                len(nodes), labels[left_indices], labels[right_indices + offset]
            )[labels]
        non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
        return pa.table(
            {"a": nodes.take(non_roots), "b": nodes.take(labels[non_roots])}
        )

    def _hits(
        self,
        left: pa.Table,
        right: pa.Table,
        kinds: tuple[np.ndarray, np.ndarray] | None,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(left indices, right indices, cosines)`` for a tile's similar pairs, in chunks of bounded size.

        ``kinds`` optionally labels the left and right rows; pairs with equal labels are skipped.
        """
        if not (left.num_rows and right.num_rows):
            return
        left_vectors, right_vectors = (
            to_matrix(side["unit"]).astype(float) for side in (left, right)
        )
        matches, n_matches = [], 0
        for left_indices, right_indices in _iter_bucket_rows(
            left["bucket"].to_numpy(), right["bucket"].to_numpy(), left is right
        ):
            candidates, chunk_size = right_vectors[right_indices].T, max(
                1, _SCORES_PER_CHUNK // len(right_indices)
            )
            for chunk in (
                left_indices[start : start + chunk_size]
                for start in range(0, len(left_indices), chunk_size)
            ):
                cosines = left_vectors[chunk] @ candidates
                is_match = cosines >= self.min_cosine
                if kinds:
                    is_match &= kinds[0][chunk, None] != kinds[1][right_indices]
                if left is right:
                    is_match &= chunk[:, None] < right_indices
                positions = is_match.nonzero()
                matches.append(
                    (
                        chunk[positions[0]],
                        right_indices[positions[1]],
                        np.minimum(cosines[positions], 1),
                    )
                )
                n_matches += len(positions[0])
                if n_matches >= self.block_rows:
                    yield tuple(map(np.concatenate, zip(*matches)))
                    matches, n_matches = [], 0
        if n_matches:
            yield tuple(map(np.concatenate, zip(*matches)))


def _iter_bucket_rows(
    left: np.ndarray, right: np.ndarray, is_self_join: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over the left and right row indices of each bucket that contains a candidate pair."""
    buckets, sizes = np.unique(left, return_counts=True)
    buckets = buckets[sizes > 1] if is_self_join else np.intersect1d(buckets, right)

    def group_indices(bucket_ids: np.ndarray) -> Iterator[np.ndarray]:
        order = np.argsort(bucket_ids, kind="stable")
        starts, ends = (
            np.searchsorted(bucket_ids[order], buckets, side)
            for side in ("left", "right")
        )
        return (order[start:end] for start, end in zip(starts, ends))

    return zip(group_indices(left), group_indices(right))


def _collision_probability(relative_distance: float) -> float:
    """Return the per-projection collision probability at ``relative_distance`` times the threshold distance."""
    width = _INTERVAL / relative_distance
    return math.erf(width / math.sqrt(2)) - math.sqrt(2 / math.pi) / width * (
        1 - math.exp(-(width**2) / 2)
    )
