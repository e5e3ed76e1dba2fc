"""Tests that a prebuilt exact search index is cheap to build and cheap to query for each batch."""

import numpy as np
import pytest

from shelflens.functions.metrics import DotProduct
from shelflens.operators import joins
from shelflens.operators.cells import VoronoiCells
from shelflens.operators.neighbors import Nearest
from shelflens.operators.pruning import CellSearch
from shelflens.operators.ranking import get_latest_rows, get_latest_wide_rows
from shelflens.operators.tiles import Tiling
from tests.support.compare import assert_same_rows, collect_rows
from tests.test_large_groups import make_clustered_vectors, make_vector_df


def get_scan_shuffle_flags(node, shuffled: bool = False) -> list[bool]:
    """Return, for each Parquet scan in a plan, whether its rows are shuffled before the cogroup that compares them."""
    name, children = node.nodeName(), node.children()
    if name.startswith("Scan parquet"):
        return [shuffled]
    shuffled = name == "Exchange" or shuffled and name != "FlatMapCoGroupsInArrow"
    return [
        flag
        for i in range(children.size())
        for flag in get_scan_shuffle_flags(children.apply(i), shuffled)
    ]


def test_query_batch_does_not_shuffle_stored_candidates(spark, settings):
    df = make_vector_df(
        spark,
        make_clustered_vectors([30] * 20, 0.5),
        group=["small"] * 50 + ["hot"] * 250 + [None] * 300,
    )
    nearest = Nearest(2, "id", "id", ["group"], metric=DotProduct(block_rows=200))
    tables_before = spark.catalog.listTables()
    search = CellSearch(df, nearest, VoronoiCells(cell_rows=10))
    queries_df = df.filter("id % 20 = 0")
    settings({"spark.sql.adaptive.enabled": "false"})
    matches_df = search.search(queries_df)
    assert set(
        get_scan_shuffle_flags(matches_df._jdf.queryExecution().executedPlan())
    ) == {False}
    assert_same_rows(
        collect_rows(matches_df), collect_rows(nearest.search(queries_df, df))
    )
    assert spark.catalog.listTables() == tables_before


def test_query_batch_scans_stored_candidates_only_for_scoring(spark, plans_run):
    df = make_vector_df(
        spark,
        make_clustered_vectors([30] * 20, 0.5),
        group=["small"] * 50 + ["hot"] * 250 + [None] * 300,
    )
    nearest = Nearest(2, "id", "id", ["group"], metric=DotProduct(block_rows=200))
    search = CellSearch(df, nearest, VoronoiCells(cell_rows=10))
    plans_run.clear()
    assert len(collect_rows(search.search(df.filter("id % 20 = 0")))) == 60
    # One scan each for the small groups, the large groups' top-ranked cells, and their cells above the pruning threshold.
    scans = [
        line for plan in plans_run for line in plan.splitlines() if "FileScan" in line
    ]
    assert len(scans) == 3 and all("unit#" in scan for scan in scans)


def test_tiling_from_precomputed_sizes_matches_tiling_from_row_counts(spark):
    stored_df = spark.range(400).selectExpr(
        "id", "CASE WHEN id < 5 THEN 'a' WHEN id < 100 THEN 'b' END AS key"
    )
    sizes_df = (
        stored_df.selectExpr("key", "id % 7 AS cell")
        .groupBy("key", "cell")
        .count()
        .toDF("key", "cell", "n_rows")
    )
    queries_df = spark.range(200).selectExpr("if(id < 190, 'a', NULL) AS key")
    expected = sorted(
        Tiling.of(queries_df, stored_df, ["key"], 40).large_groups.collect()
    )
    for known_sizes_df in (sizes_df, sizes_df.filter("key IS DISTINCT FROM 'a'")):
        assert (
            sorted(
                Tiling.of_stored(
                    queries_df, known_sizes_df, ["key"], 40
                ).large_groups.collect()
            )
            == expected
        )


def test_search_is_exact_for_large_batches_unknown_groups_and_empty_batches(spark):
    df = make_vector_df(
        spark,
        make_clustered_vectors([10] * 12, 0.5),
        group=["small"] * 20 + [None] * 100,
    )
    nearest = Nearest(2, "id", "id", ["group"], metric=DotProduct(block_rows=30))
    search = CellSearch(df, nearest, VoronoiCells(cell_rows=10))
    queries_df = make_vector_df(
        spark,
        make_clustered_vectors([2] * 200, 0, seed=1),
        group=["small", None] * 150 + ["unknown"] * 100,
    )
    expected = collect_rows(nearest.search(queries_df, df))
    assert_same_rows(
        collect_rows(search.search(queries_df.union(queries_df))), 2 * expected
    )
    assert len(expected) == 600 and search.search(queries_df.filter("id < 0")).isEmpty()


def test_pivot_count_is_capped_regardless_of_group_size(spark):
    df = make_vector_df(
        spark,
        make_clustered_vectors([1] * 6010, 0),
        group=["small"] * 10 + ["large"] * 2000 + [None] * 4000,
    )
    assigned_df, summaries_df = VoronoiCells(cell_rows=1, refinements=0).divide(
        df, Nearest(1, "id", "id", ["group"])
    )
    assert dict(summaries_df.groupBy("group").count().collect()) == {
        "small": 10,
        "large": 1024,
        None: 1024,
    }
    assert sorted(key for (key,) in assigned_df.select("id").collect()) == list(
        range(6010)
    )


def test_search_is_exact_when_cells_exceed_tile_size(spark):
    df = make_vector_df(spark, make_clustered_vectors([50] * 6, 0.8))
    nearest = Nearest(3, "id", "id", unlike="id", metric=DotProduct(block_rows=40))
    matches_df = CellSearch(
        df, nearest, VoronoiCells(cell_rows=5, most_cells=3)
    ).search(df)
    assert_same_rows(
        collect_rows(matches_df), collect_rows(nearest.search_few_queries(df, df))
    )


@pytest.mark.parametrize(
    "words, passing",
    [(joins.SIEVE_WORDS, 1000), (1, 4000)],
    ids=["sparse sieve", "full sieve"],
)
def test_bitmap_prefilter_drops_stale_rows_and_keeps_latest(
    spark, monkeypatch, words, passing
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    assert (
        joins.bitmap_prefilter(spark.range(4000), spark.range(1000), "id").count()
        == passing
    )
    df = spark.range(4000).selectExpr(
        "nullif(id % 1000, 0) AS key",
        "if(id % 1000 = 1 OR id % 7 = 0, NULL, id) AS version",
        "string(id) AS text",
    )
    df = df.union(df)
    assert_same_rows(
        collect_rows(get_latest_wide_rows(df, ["key"], "version")),
        collect_rows(get_latest_rows(df, ["key"], ["version"])),
    )
