"""Tests for code paths specific to large or skewed data, triggered by lowering their size thresholds."""

from collections import Counter
from dataclasses import asdict, replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelflens.functions.arrays import top_k_indices, to_list_array, to_matrix
from shelflens.functions.metrics import DotProduct, PaletteDistance
from shelflens.operators import joins
from shelflens.operators.cells import ColorBoxPartitioner, VoronoiCells
from shelflens.operators.close_pairs import SimilarPairSearch
from shelflens.operators.clustering import Codebook, fit_kmeans
from shelflens.operators.graphs import (
    component_labels,
    connected_components,
    summarize_components,
    page_rank,
)
from shelflens.operators.logistic import fit_logistic
from shelflens.operators.neighbors import Nearest
from shelflens.operators.pruning import CellSearch, find_self_neighbors
from shelflens.operators.quantizer import ProductQuantizer
from shelflens.operators.tiles import Tiling
from shelflens.operators.totals import sum_batches
from shelflens.operators.vector_index import VectorIndex
from shelflens.runtime import materialize
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain import reference_data, l2_normalize


def make_vector_df(spark, vectors: np.ndarray, **columns):
    table = pa.table(
        {"id": np.arange(len(vectors)), "unit": to_list_array(vectors), **columns}
    )
    return materialize(spark.createDataFrame(table).repartition(4))


def make_clustered_vectors(
    cluster_sizes: list[int], spread: float, seed: int = 0, width: int = 24
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centers = np.repeat(
        l2_normalize(rng.normal(size=(len(cluster_sizes), width))),
        cluster_sizes,
        axis=0,
    )
    return l2_normalize(centers + spread * l2_normalize(rng.normal(size=centers.shape)))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_across_partitions(spark, settings, how):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN NULL ELSE id END AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    joined_df = joins.salted_join(df, lookup_df, "key", how, rows_per_salt=100)
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 0.2 * partition_sizes.total()


@pytest.mark.parametrize("limit, broadcasts", [(10, True), (9, False)])
def test_broadcasts_only_within_row_limit(
    spark, settings, monkeypatch, limit, broadcasts
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_PREFILTER_KEYS", limit)
    df = spark.range(100)
    lookup_df = spark.range(10).selectExpr("id", "-id AS value")
    joined_df = joins.join_lookup(df, lookup_df, "id", limit)
    assert (
        "SortMergeJoin" not in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == broadcasts
    assert dict(joined_df.collect()) == {
        key: -key if key < 10 else None for key in range(100)
    }
    assert joins.prefilter(df, lookup_df, "id", 10).count() == (
        10 if broadcasts else 100
    )
    assert (joins.collect_bounded(lookup_df, limit) is not None) == broadcasts


@pytest.mark.parametrize("max_broadcast_groups", [1, 100])
def test_tiles_are_bounded_and_cover_each_pair_once(spark, max_broadcast_groups):
    df = materialize(
        spark.range(400).selectExpr(
            "id", "CASE WHEN id < 5 THEN 'a' WHEN id < 100 THEN 'b' END AS key"
        )
    )
    tiling = Tiling.of(df, df, ["key"], 40, max_broadcast_groups)
    schema = df.selectExpr(
        "array(id) AS left", "array(id) AS right"
    ).schema.toNullable()

    def get_tile_ids(left, right):
        return pa.table(
            {"left": [left["id"].to_pylist()], "right": [right["id"].to_pylist()]}
        )

    cross_tiles = tiling.between(df, "id", df, "id", get_tile_ids, schema).collect()
    self_tiles = tiling.within(
        df, "id", lambda *blocks: [get_tile_ids(*blocks)], schema
    ).collect()
    expected = Counter(
        (a, b)
        for group in (range(5), range(5, 100), range(100, 400))
        for a in group
        for b in group
    )
    assert (
        Counter((a, b) for left, right in cross_tiles for a in left for b in right)
        == expected
    )
    symmetric_tiles = self_tiles + [
        (right, left) for left, right in self_tiles if left != right
    ]
    assert (
        Counter((a, b) for left, right in symmetric_tiles for a in left for b in right)
        == expected
    )
    assert max(len(block) for tile in cross_tiles + self_tiles for block in tile) < 60


@pytest.mark.parametrize("unlike", [None, "id", "kind"])
@pytest.mark.parametrize(
    "search",
    [
        Nearest.search,
        Nearest.search_few_queries,
        Nearest.search_few_candidates,
        lambda *args: Nearest.search_few_queries(*args, max_broadcast_rows=5),
        lambda *args: Nearest.search_few_candidates(*args, max_broadcast_rows=5),
    ],
    ids=[
        "tiles",
        "few queries",
        "few candidates",
        "too many queries",
        "too many candidates",
    ],
)
def test_all_search_strategies_return_exact_neighbors(spark, search, unlike):
    rng = np.random.default_rng(1)
    vectors = rng.permutation(
        np.vstack(
            [
                make_clustered_vectors([80], 0),
                make_clustered_vectors([4] * 40, 0.3, seed=1),
            ]
        )
    )
    groups = [
        "alone",
        "no candidates",
        "no queries",
        *rng.choice(["hot", "hot", "hot", None], len(vectors) - 3),
    ]
    values = {"id": np.arange(len(vectors)), "kind": rng.integers(0, 2, len(vectors))}
    df = make_vector_df(spark, vectors, group=groups, kind=values["kind"])
    nearest = Nearest(
        3, "id", "id", ["group"], unlike, DotProduct(block_rows=32, chunk_scores=100)
    )
    matches_df = search(nearest, df.filter("id != 2"), df.filter("id != 1"))

    scores = np.round(vectors @ vectors.T, 9)
    expected = []
    for query_id in set(range(len(vectors))) - {2}:
        candidate_ids = [
            i for i, group in enumerate(groups) if group == groups[query_id] and i != 1
        ]
        candidate_ids = [
            i
            for i in candidate_ids
            if unlike is None or values[unlike][i] != values[unlike][query_id]
        ]
        top_ids = sorted(candidate_ids, key=lambda i: -scores[query_id, i])[:3]
        expected += [
            (query_id, rank, match_id) for rank, match_id in enumerate(top_ids, start=1)
        ]
    assert sorted(matches_df.select("id", "rank", "match_id").collect()) == sorted(
        expected
    )


def make_similar_images_df(spark, num_rows: int, **columns):
    """Build rows with ``unit`` and ``palette`` columns. About 20% are duplicates, and many colors lie on box boundaries."""
    rng = np.random.default_rng(3)
    indices = np.where(rng.random(num_rows) < 0.2, 0, np.arange(num_rows))
    palettes = [
        rng.choice([0, 15, 16, 85, 86, 171, 255], (rng.integers(1, 4), 3)).tolist()
        for _ in indices
    ]
    palettes = pa.array(palettes, pa.list_(pa.list_(pa.int32()))).take(indices)
    return make_vector_df(
        spark,
        l2_normalize(rng.normal(size=(num_rows, 4)))[indices],
        palette=palettes,
        **columns,
    )


def with_pair_counter(metric, accumulator):
    """Wrap ``metric`` so that it adds the number of scored pairs to ``accumulator``."""

    class CountingMetric(type(metric)):
        def against(self, candidates):
            score_fn = metric.against(candidates)
            return lambda queries: accumulator.add(
                len(queries) * len(candidates)
            ) or score_fn(queries)

    return CountingMetric(**asdict(metric))


@pytest.mark.parametrize(
    "metric, cells, unlike",
    [
        (DotProduct(block_rows=200), VoronoiCells(cell_rows=40), "id"),
        (PaletteDistance(block_rows=200), ColorBoxPartitioner(min_cell_rows=2), "id"),
        (PaletteDistance(block_rows=200), ColorBoxPartitioner(min_cell_rows=2), "kind"),
    ],
    ids=["vectors", "palettes", "palettes of another kind"],
)
def test_cell_pruning_scores_fewer_pairs_without_losing_neighbors(
    spark, metric, cells, unlike
):
    groups = np.random.default_rng(0).choice(
        ["hot", None, "small"], 1500, p=[0.6, 0.35, 0.05]
    )
    df = make_similar_images_df(
        spark, 1500, group=groups, kind=np.arange(1500) % 3
    ).select("id", "group", "kind", metric.column)
    nearest = Nearest(4, "id", "id", ["group"], unlike, metric)
    pair_counter = spark.sparkContext.accumulator(0)
    matches_df = find_self_neighbors(
        df, replace(nearest, metric=with_pair_counter(metric, pair_counter)), cells
    )
    assert_same_rows(collect_rows(matches_df), collect_rows(nearest.search(df, df)))
    assert pair_counter.value < 0.5 * sum(size**2 for size in Counter(groups).values())


def test_default_cell_search_is_exact_and_prunes_most_pairs_in_multi_block_group(spark):
    vectors = np.abs(
        np.vstack(
            [
                make_clustered_vectors([1500] * 12, 0.4, width=128),
                make_clustered_vectors([7000], 0, seed=1, width=128),
            ]
        )
    )
    pair_counter = spark.sparkContext.accumulator(0)
    nearest = Nearest(
        3, "id", "id", ["group"], "id", with_pair_counter(DotProduct(), pair_counter)
    )
    search = CellSearch(
        df := make_vector_df(spark, vectors, group=["hot"] * len(vectors)),
        nearest,
        VoronoiCells(),
    )
    matches = (
        search.search(df)
        .toArrow()
        .sort_by([("id", "ascending"), ("rank", "ascending")])
    )
    assert pair_counter.value < 0.15 * len(vectors) ** 2

    # The duplicate vectors come last, and only the first four of them can be in any query's top 3.
    for ids in np.array_split(np.arange(len(vectors)), 100):
        scores = np.round(vectors[ids] @ vectors[:18_004].T, 9) - 9 * (
            ids[:, None] == np.arange(18_004)
        )
        assert np.array_equal(
            matches["match_id"].to_numpy().reshape(-1, 3)[ids], top_k_indices(scores, 3)
        )

    pair_counter.value = 0
    assert len(
        search.search(df.filter("id = 5")).collect()
    ) == 3 and pair_counter.value < 0.3 * len(vectors)


def test_lsh_finds_pairs_near_similarity_threshold(spark):
    vectors = np.vstack(
        [
            make_clustered_vectors([3] * 1000, 0.14),
            make_clustered_vectors([150], 0, seed=1),
        ]
    )
    search = SimilarPairSearch("id", 0.98, bucket_rows=32, block_rows=64)
    assert search.layout(len(vectors)) == (11, 13)
    pairs = [
        tuple(sorted(pair))
        for pair in search.pairs(make_vector_df(spark, vectors))
        .select("id_a", "id_b")
        .collect()
    ]
    cosines = np.triu(vectors @ vectors.T, 1)
    assert len(pairs) == len(set(pairs)) >= 0.98 * (cosines >= 0.98).sum()
    assert sum(a < 3000 for a, _ in pairs) >= 0.97 * (cosines[:3000] >= 0.98).sum()
    assert min(cosines[pair] for pair in pairs) >= 0.98 - 1e-6


def test_lsh_scores_under_ten_percent_of_pairs_on_real_features(large_data_dir):
    vectors = np.unique(l2_normalize(reference_data(large_data_dir).vectors[1]), axis=0)
    _, bucket_sizes = np.unique(
        SimilarPairSearch("id", 0.98).buckets(vectors, len(vectors)), return_counts=True
    )
    assert (bucket_sizes * (bucket_sizes - 1)).sum() < 0.1 * len(vectors) * (
        len(vectors) - 1
    )


def test_duplicates_are_paired_across_blocks_and_same_kind_pairs_can_be_excluded(spark):
    kinds = ["many"] * 2500 + ["few"] * 3 + [None]
    df = make_vector_df(spark, make_clustered_vectors([len(kinds)], 0), kind=kinds)
    for exclusion_col, expected in ((None, 2504 * 2503 // 2), ("kind", 2500 * 4 + 3)):
        pairs_df = SimilarPairSearch("id", 0.98).pairs(df, exclusion_col)
        counts_df = pairs_df.selectExpr(
            "count(*)", "count(DISTINCT least(id_a, id_b), greatest(id_a, id_b))"
        )
        assert counts_df.first() == (expected, expected)


@pytest.mark.parametrize(
    "crowds, steps", [((0, 0), 40), ((1500, 0), 40), ((1500, 1500), 4)]
)
def test_similarity_components_match_brute_force(spark, crowds, steps):
    angles, (start, other) = np.arange(steps) * 0.07, make_clustered_vectors(
        [1, 1], 0, seed=2
    )
    orthogonal = l2_normalize(other - (start @ other) * start)
    chain = np.outer(np.cos(angles), start) + np.outer(np.sin(angles), orthogonal)
    endpoints = chain[[0, -1]].repeat(crowds, axis=0)
    dense_clusters = (
        endpoints
        + 0.03 * make_clustered_vectors([1] * 3000, 0, seed=3)[: len(endpoints)]
    )
    vectors = l2_normalize(
        np.vstack([dense_clusters, chain, make_clustered_vectors([2] * 300, 0.03)])
    )
    components = SimilarPairSearch(
        "id", 0.98, bucket_rows=64, block_rows=128
    ).components(make_vector_df(spark, vectors))
    labels = dict(
        summarize_components(components, "id").select("id", "first_member").collect()
    )
    assert labels == dict(
        enumerate(
            component_labels(
                len(vectors), *np.nonzero(vectors @ vectors.T >= 0.98)
            ).tolist()
        )
    )


def test_fits_raise_on_non_convergence(spark, monkeypatch):
    vectors = make_clustered_vectors([1] * 500, 0)
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_kmeans(
            make_vector_df(spark, vectors),
            "unit",
            Codebook.seeded(vectors, 8),
            tolerance=0,
            max_iterations=1,
        )
    monkeypatch.setattr("shelflens.operators.logistic._MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        points_df = spark.createDataFrame(
            [(0.2, 4, 1), (0.8, 4, 3)], "score double, n int, wins int"
        )
        fit_logistic(points_df, "score", "n", "wins")


def test_quantizer_trains_on_all_rows(spark):
    df = materialize(
        spark.range(300_000).selectExpr("id", "array(if(id = 1234, 3e5D, 0D)) AS unit")
    )
    assert (
        ProductQuantizer.fit(
            df, "id", "unit", width=1, code_bytes=1, iterations=1
        ).pieces.centers.max()
        == 1
    )


@pytest.mark.parametrize("max_task_links", [20, 10_000])
def test_connected_components_handles_long_chains_and_hubs(spark, max_task_links):
    chain = np.random.default_rng(0).permutation(400).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(700, 1000)),
        (600, 601),
        (601, 600),
        (650, 650),
    ]
    components = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), max_task_links
    )
    groups = range(400), range(600, 602), range(700, 1001)
    expected = [(node, group[0], len(group)) for group in groups for node in group]
    assert sorted(summarize_components(components, "node").collect()) == expected


def test_join_based_page_rank_matches_single_task_page_rank(spark):
    rng = np.random.default_rng(0)
    graphs = {"small": range(4), "large": range(10, 70), None: range(100, 150)}
    edges = [
        (name, source, int(target))
        for name, nodes in graphs.items()
        for source in nodes
        for target in rng.choice(
            nodes[: len(nodes) // 2 + 1], 1 + source % 3, replace=False
        )
    ]
    edges_df = spark.createDataFrame(edges, "name string, source bigint, target bigint")
    single_task_ranks, join_ranks = (
        page_rank(edges_df, ["name"], 10, 0.85, limit).collect() for limit in (1000, 20)
    )
    assert len(join_ranks) == 114 and dict(join_ranks) == pytest.approx(
        dict(single_task_ranks), abs=1e-12
    )
    assert sum(dict(join_ranks).values()) == pytest.approx(3)


@pytest.mark.parametrize("max_collected", [1, 10_000])
def test_sum_batches_with_and_without_shuffle(spark, max_collected):
    vectors = make_clustered_vectors([3000], 1)
    df = make_vector_df(spark, vectors)
    total = sum_batches(
        df,
        lambda batch: to_matrix(batch["unit"]).sum(axis=0).reshape(4, 6),
        (4, 6),
        max_collected,
    )
    assert np.allclose(total.ravel(), vectors.sum(axis=0))


@pytest.mark.parametrize(
    "units",
    [
        make_clustered_vectors([1] * 2000, 0),
        make_clustered_vectors([700] + [2] * 600, 0),
        make_clustered_vectors([4], 0.1),
    ],
    ids=["no clusters", "copies", "few"],
)
def test_vector_index_maintains_recall_across_data_distributions(
    spark, units, tmp_path
):
    df = make_vector_df(spark, units)
    VectorIndex.build(df, "id", recall=0.96).save(str(tmp_path))
    index = VectorIndex.load(spark, str(tmp_path))
    k = min(10, len(units) - 1)
    matches = index.search(df, "id", skip_self=True).toArrow()
    query_ids = matches["id"].to_numpy()
    match_ids = matches["match_id"].to_numpy()
    assert len(set(zip(query_ids, match_ids))) == len(query_ids) == k * len(units)
    cosines = units @ units.T - 3 * np.eye(len(units))
    assert (
        cosines[query_ids, match_ids] >= np.sort(cosines)[query_ids, -k] - 1e-6
    ).mean() >= 0.93
    assert index.search(df.filter("id = 0"), "id", k=1).first().match_id == 0


@pytest.mark.parametrize(
    "points, chances",
    [
        ([(0.2, 4, 1), (0.8, 4, 3)], [0.25, 0.75]),
        ([(0.5, 10**6, 1), (0.5000001, 10**6, 10**6 - 1)], [1e-6, 1 - 1e-6]),
        ([(0.2, 3, 0), (0.8, 1, 1)], [0.25, 0.25]),
        ([(0.2, 1, 1), (0.5, 2, 1), (0.8, 1, 0)], [0.5, 0.5, 0.5]),
        ([(0.2, 4, 3)], [0.75]),
        ([(0.2, 1, 1), (0.8, 1, 1)], [1, 1]),
    ],
    ids=["overlap", "steep", "separated", "touching", "one score", "all right"],
)
def test_logistic_fit_and_fallback(spark, points, chances):
    df = spark.createDataFrame(points, "score double, n bigint, wins bigint")
    predictions = [
        probability
        for (probability,) in df.select(
            fit_logistic(df, "score", "n", "wins")
        ).collect()
    ]
    assert predictions == pytest.approx(chances, abs=1e-9)
    assert df.select(fit_logistic(df.limit(0), "score", "n", "wins")).first() == (None,)
