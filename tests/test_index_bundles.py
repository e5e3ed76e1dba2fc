"""Tests that searching a vector index by bundles of cells limits shuffled rows without changing the matches."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shelflens.functions.arrays import to_list_array, to_matrix
from shelflens.operators import vector_index
from shelflens.operators.tiles import Tiling
from shelflens.operators.vector_index import VectorIndex
from tests.test_large_groups import make_clustered_vectors, make_vector_df


@pytest.fixture(scope="module")
def index(spark) -> VectorIndex:
    return VectorIndex.build(
        make_vector_df(spark, make_clustered_vectors([300] + [1] * 1700, 0)),
        "id",
        recall=0.96,
    )


def test_query_is_shuffled_once_per_region_regardless_of_cells_probed(
    index, monkeypatch
):
    original_between, row_counts = Tiling.between, []

    def spy_between(tiling, queries_df, *args):
        matches_df = original_between(tiling, queries_df, *args)
        row_counts.append((queries_df.count(), matches_df.count()))
        return matches_df

    monkeypatch.setattr(Tiling, "between", spy_between)
    assert (
        index.search(index.entries.select("id", "unit"), "id", skip_self=True).count()
        == 10 * 2000
    )
    n_query_rows, n_match_rows = np.sum(row_counts, axis=0)
    assert index.cell_probes > 2 * index.region_probes
    assert (
        n_query_rows <= index.region_probes * 2000 and n_match_rows <= 10 * n_query_rows
    )


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {
            "_MOST_BUNDLE_ROWS": 250,
            "_CROWDED_CELL_ROWS": 200,
            "MAX_BROADCAST_ROWS": 1,
            "MAX_BROADCAST_GROUPS": 1,
        },
    ],
    ids=["whole regions", "beyond every limit"],
)
def test_search_returns_exact_top_k_within_probed_cells(index, monkeypatch, limits):
    queries_df = index.entries.select("id", "unit")
    entries = index.entries.toArrow().sort_by("id")
    probed_cells = defaultdict(list)
    for query_id, cell, _ in index._cells_to_visit(queries_df, "id", 11).collect():
        probed_cells[query_id].append(cell)
    vectors = to_matrix(entries["unit"]).astype(float)
    cells = entries["cell"].to_numpy()
    mask = np.array(
        [np.isin(cells, probed_cells[query_id]) for query_id in range(2000)]
    ) & ~np.eye(2000, dtype=bool)
    expected = np.argsort(
        np.where(mask, -np.rint(vectors @ vectors.T * 1e9), np.inf),
        axis=1,
        kind="stable",
    )[:, :10]

    for name, limit in limits.items():
        monkeypatch.setattr(vector_index, name, limit)
    matches = (
        index.search(queries_df, "id", skip_self=True).orderBy("id", "rank").toArrow()
    )
    assert matches.column_names == ["id", "match_id", "score", "rank"]
    assert np.array_equal(matches["match_id"].to_numpy().reshape(-1, 10), expected)


def test_large_region_is_split_into_bundles_of_neighboring_cells():
    ids = np.random.default_rng(0).permutation(8)
    cells = pa.table(
        {
            "cell": ids,
            "n_rows": [10] * 8,
            "unit": to_list_array(make_clustered_vectors([4, 4], 0.1)),
        }
    )
    bundles = vector_index._bundle_cells(cells, 40)["bundle"].to_numpy()[ids]
    assert bundles.tolist() == [ids[:4].min()] * 4 + [ids[4:].min()] * 4
    assert vector_index._bundle_cells(cells, 5)["bundle"].to_pylist() == list(range(8))
