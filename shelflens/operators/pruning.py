"""Exact k-nearest-neighbor search with pruning to avoid all-pairs comparison (after Lu, Shen, Chen and Ooi, 2012).

Every group larger than a block is partitioned into cells of similar rows. A query first probes its most
promising cells, which gives a lower bound (``floor``) on the scores of its true neighbors. It then probes
only the cells whose upper bound reaches that threshold. No neighbor is missed, and the more clustered a group
is, the more of it is pruned. Cells are packed into bundles of about one block, and a query is shuffled once per
bundle, so small cells add no shuffle cost over an unpartitioned search. Duplicate rows are searched only once.
The bundles are bucketed, so a search shuffles only those that must be split into several tiles.
Their sizes are known from the cell summaries, so a search reads stored rows only to score them.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from shelflens.functions.arrays import top_k_indices, group_values
from shelflens.functions.vectors import fingerprint
from shelflens.operators.cells import SCORE_TOLERANCE, CellPartitioner
from shelflens.operators.joins import join_lookup, salted_join, prefilter
from shelflens.operators.neighbors import Nearest
from shelflens.operators.tiles import MAX_BROADCAST_GROUPS, Tiling
from shelflens.runtime import materialize, materialize_bucketed

_INITIAL_PROBE_CELLS = 2
_QUERIES_PER_CHUNK = 256
_ROUTED_BLOCK_ROWS = 2048
_MAX_LISTED_BUNDLES = 1000


def find_self_neighbors(
    df: DataFrame, knn: Nearest, partitioner: CellPartitioner
) -> DataFrame:
    """Return the same result as ``knn.search(df, df)``, using pruning. ``df`` must be materialized."""
    return CellSearch(df, knn, partitioner, store_small=False).search(df)


class CellSearch:
    """An index of materialized ``candidates``, partitioned into cells once and reused across searches.

    ``store_small`` also buckets the single-block groups, which is unnecessary when the candidates are
    searched against themselves.
    """

    def __init__(
        self,
        candidates: DataFrame,
        knn: Nearest,
        partitioner: CellPartitioner,
        store_small: bool = True,
    ) -> None:
        self._nearest = knn
        self._cells = partitioner
        self._candidates = candidates
        self._small = candidates = _downcast_metric_column(candidates, knn)
        self._sizes = Tiling.of(
            candidates, candidates, knn.within, knn.metric.block_rows
        )
        if self._sizes.most_right_blocks == 1:
            return
        small_groups, large_groups = self._sizes.split(candidates, min_blocks=2)
        assigned_df, summaries = partitioner.divide(
            materialize(knn.without_surplus_copies(large_groups)), knn
        )

        cumulative_rows = F.sum("n_rows").over(
            Window.partitionBy(*knn.within).orderBy("cell")
        )
        bundle_id = F.xxhash64(
            *knn.within, F.floor(cumulative_rows / knn.metric.block_rows)
        )
        self._summaries = materialize(summaries.withColumn("bundle", bundle_id))
        cell_key = F.to_json(F.struct(*knn.within, "cell")).alias("_cell")
        lookup_df = self._summaries.select(cell_key, "bundle")
        bundled_df = join_lookup(
            assigned_df.select("*", cell_key), lookup_df, "_cell", MAX_BROADCAST_GROUPS
        ).drop("_cell")
        self._bundled = materialize_bucketed(bundled_df, ["bundle", *knn.within])
        self._small = (
            materialize_bucketed(small_groups, knn.within)
            if store_small
            else small_groups
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return the same result as ``knn.search(queries, candidates)``. ``queries`` must be materialized."""
        knn = self._nearest
        is_self_join = queries is self._candidates
        queries = _downcast_metric_column(queries, knn)
        if self._sizes.most_right_blocks == 1:
            if is_self_join:
                return knn.search(queries, queries, self._sizes)
            return knn.search(queries, self._small_groups_of(queries))
        small_group_queries, large_group_queries = self._sizes.split(
            queries, min_blocks=2
        )
        if is_self_join:
            matches = knn.search(
                small_group_queries, small_group_queries, Tiling(knn.within)
            )
        else:
            matches = knn.search_stored(
                small_group_queries, self._small_groups_of(small_group_queries)
            )
        return matches.unionByName(self._search_large(large_group_queries))

    def _small_groups_of(self, queries: DataFrame) -> DataFrame:
        return prefilter(
            self._small,
            queries,
            ", ".join(["0", *self._nearest.within]),
            queries.count(),
        )

    def _search_large(self, queries: DataFrame) -> DataFrame:
        """Search the large groups once per distinct query and join the results back.

        When self-matches are excluded, one extra neighbor is fetched so that duplicate queries can share a result.
        """
        knn = self._nearest
        excludes_self = knn.unlike == knn.match_id
        exclusion_col = None if excludes_self else knn.unlike
        distinct_knn = replace(
            knn, k=knn.k + excludes_self, query_id="_question", unlike=exclusion_col
        )
        key_cols = [*knn.within, *filter(None, [exclusion_col])]
        query_hash = fingerprint(
            f"to_json(struct({', '.join(['0', *key_cols])})), {knn.metric.column}"
        )
        queries = materialize(
            queries.withColumn("_question", F.unhex(F.translate(query_hash, "-", "")))
        )
        distinct_queries = queries.select("_question", *key_cols, knn.metric.column)
        distinct_queries = materialize(distinct_queries.dropDuplicates(["_question"]))
        neighbors = self._answer(distinct_queries, distinct_knn)
        matches = salted_join(
            queries.drop(knn.metric.column), neighbors, "_question"
        ).drop("_question")
        if excludes_self:
            return knn.best_of(matches.where(f"{knn.unlike} != match_{knn.unlike}"))
        return matches

    def _answer(self, queries: DataFrame, knn: Nearest) -> DataFrame:
        """Run the two-phase search for deduplicated queries, probing each cell at most once per query."""
        tiling = Tiling.of(queries, self._summaries, knn.within, _ROUTED_BLOCK_ROWS)
        initial_probes = _route_queries(
            queries, self._summaries, tiling, knn, self._cells
        )
        initial_matches = materialize(self._visit(initial_probes, knn))
        thresholds = initial_matches.where(f"rank = {knn.k}").selectExpr(
            "_question", f"score - {SCORE_TOLERANCE} AS floor"
        )
        probed_cells = initial_probes.groupBy("_question").agg(
            F.flatten(F.collect_list("cells")).alias("seen")
        )
        bounded_queries = (
            queries.join(probed_cells, "_question")
            .join(thresholds, "_question", "left")
            .fillna({"floor": -np.inf})
        )

        bounded_knn = replace(knn, floor="floor")
        probes = _route_queries(
            materialize(bounded_queries),
            self._summaries,
            tiling,
            bounded_knn,
            self._cells,
        )
        probes = (
            probes.withColumn("cells", F.array_except("cells", "seen"))
            .where("size(cells) > 0")
            .drop("seen")
        )
        return knn.best_of(
            initial_matches.unionByName(self._visit(probes, bounded_knn))
        )

    def _visit(self, probes: DataFrame, knn: Nearest) -> DataFrame:
        """Return each query's id with its top matches in the cells that :func:`_route_queries` assigned to it."""
        bundle_ids = [
            bundle_id
            for (bundle_id,) in probes.select("bundle")
            .distinct()
            .take(_MAX_LISTED_BUNDLES + 1)
        ]
        is_probed = (
            F.col("bundle").isin(bundle_ids)
            if len(bundle_ids) <= _MAX_LISTED_BUNDLES
            else F.lit(True)
        )
        candidates = self._bundled.where(is_probed)
        sizes = self._summaries.where(is_probed)
        bundle_knn = replace(knn, within=["bundle", *knn.within], among="cell")
        matches = bundle_knn.search_stored(
            probes.withColumnRenamed("cells", "cell"), candidates, sizes
        )
        return knn.best_of(matches.drop(*probes.drop(knn.query_id).columns))


def _downcast_metric_column(df: DataFrame, knn: Nearest) -> DataFrame:
    return df.withColumn(knn.metric.column, F.expr(knn.metric.narrowed()))


def _route_queries(
    queries: DataFrame,
    summaries: DataFrame,
    tiling: Tiling,
    knn: Nearest,
    partitioner: CellPartitioner,
) -> DataFrame:
    """Return one row per query and ``bundle``, listing the ``cells`` to probe in that bundle.

    If ``knn.floor`` is set, these are the cells whose upper bound reaches it; otherwise, the most promising cells.
    """
    query_cols = queries.columns
    cells_type = ArrayType(summaries.schema["cell"].dataType)
    schema = queries.schema.toNullable().add("bundle", "long").add("cells", cells_type)
    arrow_schema = to_arrow_schema(schema)

    def route_tile(query_block: pa.Table, cell_block: pa.Table) -> pa.Table:
        if not (query_block.num_rows and cell_block.num_rows):
            return arrow_schema.empty_table()
        cell_block = cell_block.sort_by("bundle")
        routes = []
        bundle_ids = cell_block["bundle"].to_numpy()
        cell_ids = cell_block["cell"].combine_chunks()
        score_fn = (partitioner.ceilings if knn.floor else partitioner.affinities)(
            cell_block
        )
        for chunk in query_block.select(query_cols).to_batches(_QUERIES_PER_CHUNK):
            cell_scores = score_fn(chunk[knn.metric.column])
            if knn.floor:
                query_idx, cell_idx = np.nonzero(
                    cell_scores >= chunk[knn.floor].to_numpy()[:, None]
                )
            else:
                top_cells = np.sort(top_k_indices(cell_scores, _INITIAL_PROBE_CELLS))
                query_idx = np.arange(len(top_cells)).repeat(top_cells.shape[1])
                cell_idx = top_cells.ravel()
            offsets = np.flatnonzero(
                np.diff(query_idx, prepend=-1)
                | np.diff(bundle_ids[cell_idx], prepend=0)
            )
            cell_lists = group_values(
                cell_ids.take(cell_idx), np.diff(offsets, append=len(query_idx))
            )
            columns = [
                *chunk.take(query_idx[offsets]).columns,
                bundle_ids[cell_idx[offsets]],
                cell_lists,
            ]
            routes.append(pa.table(columns, schema=arrow_schema))
        return pa.concat_tables(routes)

    return materialize(
        tiling.between(queries, knn.query_id, summaries, "bundle", route_tile, schema)
    )
