"""Exact k-nearest-neighbor search within groups, for vectors, colors and palettes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflens.functions.arrays import top_k_indices, factorize_pair
from shelflens.functions.metrics import DotProduct, Metric
from shelflens.functions.vectors import fingerprint
from shelflens.operators.joins import collect_bounded
from shelflens.operators.ranking import top_k_per_group
from shelflens.operators.tiles import Tiling
from shelflens.runtime import map_batches, materialize

MAX_BROADCAST_ROWS = 20_000

# Once a group has this many blocks, a deduplication pass costs less than tiling the duplicates.
_MIN_BLOCKS_TO_PREFILTER = 3
_MATCHES_PER_BATCH = 2**16


@dataclass(frozen=True)
class Nearest:
    """Finds each query's ``k`` highest-scoring candidates among those with the same ``within`` column values.

    Grouping is null-safe. Candidates are excluded if they equal the query in the ``unlike`` column or do
    not score above the query's ``floor`` column. Ties are broken by ascending ``match_id``.
    If ``among`` is set, that column holds the partition of its group that each candidate belongs to
    and, for each query, the list of partitions to search.

    Each result row has the query's columns, the candidate's other columns prefixed with ``match_``,
    ``score`` and ``rank``; the metric column and ``among`` are dropped. Inputs are read more than
    once, so they should be materialized.
    """

    k: int
    query_id: str
    match_id: str
    within: Sequence[str] = ()
    unlike: str | None = None
    metric: Metric = DotProduct()
    floor: str | None = None
    among: str | None = None

    def search(
        self, queries: DataFrame, candidates: DataFrame, tiling: Tiling | None = None
    ) -> DataFrame:
        """Search by shuffling both sides into tiles. The cost is O(queries * candidates) per group."""
        tiling = tiling or Tiling.of(
            queries, candidates, self.within, self.metric.block_rows
        )
        if tiling.most_right_blocks >= _MIN_BLOCKS_TO_PREFILTER:
            candidates = materialize(self.without_surplus_copies(candidates))
            tiling = Tiling.of(queries, candidates, self.within, self.metric.block_rows)
        schema = self.result_schema(queries, candidates)
        if queries is candidates and tiling.n_tiles == 0:
            # Each group is a single block compared only with itself, so both sides can share one shuffle.
            return tiling.diagonal(
                queries, self.query_id, self.tile_matcher(schema), schema
            )
        matches = tiling.between(
            queries,
            self.query_id,
            candidates,
            self.match_id,
            self.tile_matcher(schema),
            schema,
        )
        return self.best_of(matches) if tiling.most_right_blocks > 1 else matches

    def search_stored(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        group_sizes: DataFrame | None = None,
    ) -> DataFrame:
        """Shuffle the queries to candidates already bucketed by ``within``, in groups of up to about one block.

        Candidates are read only for scoring. If a group may be larger, ``group_sizes`` must provide its ``n_rows``.
        """
        tiling = Tiling.of_stored(
            queries, group_sizes, self.within, 2 * self.metric.block_rows
        )
        schema = self.result_schema(queries, candidates)
        match_tile = self.tile_matcher(schema)
        matches = tiling.between_stored(
            queries, self.query_id, candidates, self.match_id, match_tile, schema
        )
        return self.best_of(matches) if tiling.most_right_blocks > 1 else matches

    def search_few_queries(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ) -> DataFrame:
        """Broadcast the queries if they fit within ``max_broadcast_rows``, to avoid shuffling the candidates."""
        table = collect_bounded(queries, max_broadcast_rows)
        if table is None:
            return self.search(queries, candidates)
        return self.best_of(
            self._scan(
                candidates,
                table,
                self.result_schema(queries, candidates),
                few_are_queries=True,
            )
        )

    def search_few_candidates(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ) -> DataFrame:
        """Broadcast the candidates if they fit within ``max_broadcast_rows``, to avoid any shuffle."""
        table = collect_bounded(candidates, max_broadcast_rows)
        if table is None:
            return self.search(queries, candidates)
        return self._scan(
            queries,
            table,
            self.result_schema(queries, candidates),
            few_are_queries=False,
        )

    def best_of(self, matches: DataFrame) -> DataFrame:
        """Merge matches from several candidate sets into the top ``k`` per query."""
        return top_k_per_group(
            matches,
            [self.query_id],
            f"{self.rounded_score} DESC, match_{self.match_id}",
            self.k,
        )

    @property
    def rounded_score(self) -> str:
        """The SQL expression for the score, rounded to the precision used for ranking."""
        decimals = self.metric.decimals
        return (
            "score"
            if decimals is None
            else f"rint(score * 1e{decimals}) / 1e{decimals}"
        )

    def tile_matcher(
        self, schema: StructType
    ) -> Callable[[pa.Table, pa.Table], pa.Table]:
        """Return the per-task function that maps a tile's queries and candidates to :meth:`result_schema` rows."""
        return _Matcher(self, to_arrow_schema(schema)).best_of_tile

    def without_surplus_copies(self, candidates: DataFrame) -> DataFrame:
        """Drop duplicate candidates beyond the first ``k`` eligible ones; duplicates tie, so the rest never match."""
        excludes_self = self.unlike == self.match_id
        dedup_keys = [
            *self.within,
            "_value",
            *filter(None, [None if excludes_self else self.unlike, self.among]),
        ]
        hashed_df = candidates.withColumn("_value", fingerprint(self.metric.column))
        return top_k_per_group(
            hashed_df, dedup_keys, self.match_id, self.k + excludes_self
        ).drop("_value", "rank")

    def _scan(
        self,
        large_df: DataFrame,
        small_table: pa.Table,
        schema: StructType,
        few_are_queries: bool,
    ) -> DataFrame:
        match_tile = self.tile_matcher(schema)
        group_cols = self.within
        bc_groups = large_df.sparkSession.sparkContext.broadcast(
            split_groups(small_table, group_cols)
        )

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for key, group in split_groups(pa.table(batch), group_cols).items():
                    if key in bc_groups.value:
                        sides = (
                            (bc_groups.value[key], group)
                            if few_are_queries
                            else (group, bc_groups.value[key])
                        )
                        yield from match_tile(*sides).to_batches()

        return map_batches(large_df, match_batches, schema)

    def result_schema(self, queries: DataFrame, candidates: DataFrame) -> StructType:
        schema = StructType(
            [
                field
                for field in queries.schema
                if field.name not in (self.metric.column, self.among)
            ]
        )
        for field in candidates.schema:
            if field.name not in (self.metric.column, self.among, *self.within):
                schema.add(f"match_{field.name}", field.dataType)
        return schema.add("score", "double").add("rank", "integer").toNullable()


@dataclass(frozen=True)
class _Matcher:
    search: Nearest
    schema: pa.Schema

    def best_of_tile(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not (queries.num_rows and candidates.num_rows):
            return self.schema.empty_table()
        candidates = candidates.sort_by(self.search.match_id)
        indices, scores = (self._best_in_parts if self.search.among else self._best)(
            queries, candidates
        )
        thresholds = (
            queries[self.search.floor].to_numpy()[:, None]
            if self.search.floor
            else -np.inf
        )
        query_idx, rank_idx = np.nonzero(scores > thresholds)
        candidate_idx = indices[query_idx, rank_idx]
        computed_columns = {
            "score": scores[query_idx, rank_idx],
            "rank": (rank_idx + 1).astype(np.int32),
        }

        def get_column(name: str) -> pa.ChunkedArray | np.ndarray:
            if name in computed_columns:
                return computed_columns[name]
            if name in queries.column_names:
                return queries[name].take(query_idx)
            return candidates[name.removeprefix("match_")].take(candidate_idx)

        matches = pa.table(
            [get_column(name) for name in self.schema.names], schema=self.schema
        )
        return pa.Table.from_batches(
            matches.to_batches(_MATCHES_PER_BATCH), self.schema
        )

    def _best(
        self, queries: pa.Table, candidates: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        indices, scores = zip(*self._best_by_chunk(queries, candidates))
        return np.concatenate(indices), np.concatenate(scores)

    def _best_in_parts(
        self, queries: pa.Table, candidates: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search each partition with the queries that list it, and merge the results into their running top ``k``."""
        k, part_col = self.search.k, self.search.among
        compared_cols = [self.search.metric.column, *filter(None, [self.search.unlike])]
        left, right = (
            side.select(compared_cols).combine_chunks()
            for side in (queries, candidates)
        )
        probe_query_idx = np.arange(queries.num_rows).repeat(
            pc.list_value_length(queries[part_col]).to_numpy()
        )
        probes_by_part = _group_rows(
            pa.table({part_col: pc.list_flatten(queries[part_col])}), [part_col]
        )
        indices = np.zeros((queries.num_rows, k), np.intp)
        scores = np.full((queries.num_rows, k), -np.inf)
        for part, candidate_idx in _group_rows(candidates, [part_col]).items():
            if part in probes_by_part:
                query_idx = probe_query_idx[probes_by_part[part]]
                part_idx, part_scores = self._best(
                    left.take(query_idx), right.take(candidate_idx)
                )
                merged_idx = np.hstack([indices[query_idx], candidate_idx[part_idx]])
                merged_scores = np.hstack([scores[query_idx], part_scores])
                top_k = np.lexsort((merged_idx, -self._grades(merged_scores)))[:, :k]
                indices[query_idx] = np.take_along_axis(merged_idx, top_k, axis=1)
                scores[query_idx] = np.take_along_axis(merged_scores, top_k, axis=1)
        return indices, scores

    def _best_by_chunk(
        self, queries: pa.Table, candidates: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the top candidates' indices and scores for each chunk of queries; unused slots score ``-inf``."""
        metric = self.search.metric
        exclusion_col = self.search.unlike
        score_fn = metric.against(candidates[metric.column].combine_chunks())
        query_values = queries[metric.column].combine_chunks()
        if exclusion_col:
            query_codes, candidate_codes = factorize_pair(
                queries[exclusion_col], candidates[exclusion_col]
            )
        chunk_size = max(1, metric.chunk_scores // candidates.num_rows)
        for start in range(0, len(query_values), chunk_size):
            scores = score_fn(query_values.slice(start, chunk_size))
            if exclusion_col:
                np.putmask(
                    scores,
                    query_codes[start : start + chunk_size, None] == candidate_codes,
                    -np.inf,
                )
            indices = top_k_indices(self._grades(scores), self.search.k)
            yield indices, np.take_along_axis(scores, indices, axis=1)

    def _grades(self, scores: np.ndarray) -> np.ndarray:
        if self.search.metric.decimals is None:
            return scores
        scaled = scores * 10.0**self.search.metric.decimals
        return np.rint(scaled, out=scaled)


def split_groups(table: pa.Table, keys: Sequence[str]) -> dict[tuple, pa.Table]:
    if not keys:
        return {(): table}
    return {
        key: table.take(indices) for key, indices in _group_rows(table, keys).items()
    }


def _group_rows(table: pa.Table, keys: Sequence[str]) -> dict[tuple, np.ndarray]:
    indexed = table.select(keys).append_column(
        "row", pa.array(np.arange(table.num_rows))
    )
    groups = indexed.group_by(list(keys), use_threads=False).aggregate(
        [("row", "list")]
    )
    key_values = zip(*(groups[key].to_pylist() for key in keys))
    return {
        key: indices.values.to_numpy()
        for key, indices in zip(key_values, groups["row_list"])
    }
