"""Test vector searches against brute force, and learned or approximate results against their quality guarantees."""

from collections import Counter, defaultdict
from datetime import UTC, datetime
from functools import partial

import numpy as np
import pytest

from shelflens.functions.metrics import DotProduct
from shelflens.functions.stored_json import FEATURE_COUNT_CONFIG_KEY
from shelflens.operators import photo_search
from shelflens.operators.quantizer import ProductQuantizer
from shelflens.plans import categories, duplicates, feature_space, similarity
from shelflens.plans.sql import with_shared_views
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.plain import category, select_fields, reference_data, l2_normalize
from tests.support.tables import AdversarialTables


@pytest.fixture(scope="module", params=["sf0.001", "sf0.1", "tangled"])
def any_size_dir(request, data_root, tangled_dir) -> str:
    return tangled_dir if request.param == "tangled" else str(data_root / request.param)


def collect_in_image_order(df, images) -> list[dict]:
    """Collect rows sorted by URL and assert that they match ``images`` one-to-one, in order."""
    rows = sorted(collect_rows(df), key=lambda row: row["image_url"])
    assert [row["image_url"] for row in rows] == [
        image["image_url"] for image in images
    ]
    return rows


def index_by_location(images) -> dict[str, int]:
    return {image["image_url"]: i for i, image in enumerate(images)}


def compute_recall(
    matches_by_query: dict, true_cosines: dict, index_by_url: dict[str, int]
) -> float:
    hits = 0
    assert matches_by_query.keys() == true_cosines.keys()
    for query, matches in matches_by_query.items():
        ranks, urls, cosines = zip(*sorted(matches))
        assert ranks == tuple(range(1, 11)) and len(set(urls)) == 10
        assert (np.diff(cosines) <= 0).all()
        assert np.allclose(
            cosines, true_cosines[query][[index_by_url[url] for url in urls]], atol=1e-8
        )
        hits += sum(np.array(cosines) >= np.sort(true_cosines[query])[-10] - 1e-6)
    return hits / (10 * len(matches_by_query))


def test_search_by_photo(spark, data_dir):
    reference = reference_data(data_dir)
    expected = [
        {"photo_id": photo["photo_id"], "rank": rank, "cosine": cosine}
        | select_fields(image, "image_url", "product_id")
        for photo in reference.table("search_photos")
        for rank, (image, cosine) in enumerate(
            reference.photo_matches(photo)[:5], start=1
        )
    ]
    assert_same_rows(
        collect_rows(similarity.search_by_photo(spark, data_dir)), expected
    )


def test_search_by_photo_indexed(spark, any_size_dir):
    reference = reference_data(any_size_dir)
    images, vectors = reference.vectors
    photo_features = {
        photo["photo_id"]: reference.features(photo["content"])
        for photo in reference.table("search_photos")
    }
    true_cosines = {
        photo_id: l2_normalize(vectors) @ l2_normalize(features)
        for photo_id, features in photo_features.items()
        if any(features or [])
    }
    matches_by_query = defaultdict(list)
    for row in collect_rows(similarity.search_by_photo_indexed(spark, any_size_dir)):
        matches_by_query[row["photo_id"]].append(
            (row["rank"], row["image_url"], row["cosine"])
        )
    assert (
        compute_recall(matches_by_query, true_cosines, index_by_location(images)) >= 0.9
    )


def test_similar_images_approx(spark, any_size_dir):
    images, vectors = reference_data(any_size_dir).vectors
    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T
    np.fill_diagonal(cosines, -2)
    matches_by_query = defaultdict(list)
    for row in collect_rows(similarity.similar_images_approx(spark, any_size_dir)):
        matches_by_query[row["image_url"]].append(
            (row["rank"], row["neighbor_url"], row["cosine"])
        )
    assert (
        compute_recall(
            matches_by_query,
            dict(zip(index_by_location(images), cosines)),
            index_by_location(images),
        )
        >= 0.9
    )


def test_representative_images(spark, data_dir):
    groups = defaultdict(list)
    for image, vector in zip(*reference_data(data_dir).vectors):
        groups[image["catalog_name"], category(image)].append(
            (image["image_url"], l2_normalize(vector))
        )
    expected = []
    for (catalog_name, category_name), members in groups.items():
        urls, unit_vectors = zip(*members)
        n = len(members)
        cosines = np.round(np.array(unit_vectors) @ np.array(unit_vectors).T, 9)
        np.fill_diagonal(cosines, -2)
        adjacency = np.zeros((n, n))
        np.put_along_axis(
            adjacency,
            np.argsort(-cosines, axis=1, kind="stable")[:, : min(5, n - 1)],
            1,
            axis=1,
        )
        pagerank = np.full(n, 1 / n)
        for _ in range(10 if n > 1 else 0):
            pagerank = 0.15 / n + 0.85 * (pagerank / adjacency.sum(axis=1)) @ adjacency
        expected += [
            {
                "image_url": url,
                "catalog_name": catalog_name,
                "category": category_name,
                "centrality": score,
            }
            for url, score in zip(urls, pagerank.tolist())
        ]
    assert_same_rows(
        collect_rows(similarity.representative_images(spark, data_dir)), expected
    )


def expected_near_duplicate_pairs(data_dir: str) -> dict[tuple[str, str], float]:
    images, vectors = reference_data(data_dir).vectors
    cosines = np.triu(l2_normalize(vectors) @ l2_normalize(vectors).T, 1)
    return {
        (images[a]["image_url"], images[b]["image_url"]): cosines[a, b]
        for a, b in np.argwhere(cosines >= 0.98)
    }


def test_near_duplicate_images(spark, any_size_dir):
    expected = expected_near_duplicate_pairs(any_size_dir)
    rows = collect_rows(duplicates.near_duplicate_images(spark, any_size_dir))
    actual = {(row["image_url_a"], row["image_url_b"]): row["cosine"] for row in rows}
    assert len(rows) == len(actual) >= 0.95 * len(expected)
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})


def test_visual_duplicate_groups(spark, any_size_dir):
    images, _ = reference_data(any_size_dir).vectors
    rows = collect_in_image_order(
        duplicates.visual_duplicate_groups(spark, any_size_dir), images
    )
    group_by_url = {row["image_url"]: row["group_url"] for row in rows}
    expected_pairs = expected_near_duplicate_pairs(any_size_dir)
    same_group_pairs = [
        (a, b) for a, b in expected_pairs if group_by_url[a] == group_by_url[b]
    ]
    assert len(same_group_pairs) >= 0.95 * len(expected_pairs)
    component_by_url = {url: url for url in group_by_url}
    while any(component_by_url[a] != component_by_url[b] for a, b in same_group_pairs):
        for a, b in same_group_pairs:
            component_by_url[a] = component_by_url[b] = min(
                component_by_url[a], component_by_url[b]
            )
    assert component_by_url == group_by_url
    group_sizes = Counter(group_by_url.values())
    assert all(row["group_size"] == group_sizes[row["group_url"]] for row in rows)


def test_match_products_across_catalogs(spark, any_size_dir):
    sql = """
        SELECT image_url, product_id, catalog_name
        FROM own_locations JOIN product_means USING (product_id) SEMI JOIN stored_units USING (image_url)
    """
    products_by_url = defaultdict(list)
    for row in run_sql(with_shared_views(sql), any_size_dir).to_pylist():
        products_by_url[row["image_url"]].append(
            (row["product_id"], row["catalog_name"])
        )
    expected = {
        tuple(sorted([product_a, product_b]))
        for a, b in [
            *expected_near_duplicate_pairs(any_size_dir),
            *((url, url) for url in products_by_url),
        ]
        for product_a in products_by_url[a]
        for product_b in products_by_url[b]
        if product_a[1] != product_b[1]
    }
    rows = collect_rows(duplicates.match_products_across_catalogs(spark, any_size_dir))
    actual = {
        (
            (row["product_id_a"], row["catalog_a"]),
            (row["product_id_b"], row["catalog_b"]),
        )
        for row in rows
    }
    assert actual <= expected and len(rows) == len(actual) >= 0.95 * len(expected)


def test_cluster_images(spark, any_size_dir):
    images, vectors = reference_data(any_size_dir).vectors
    unit_vectors = l2_normalize(vectors)
    rows = collect_in_image_order(
        feature_space.cluster_images(spark, any_size_dir), images
    )

    def compute_centroid_distances(labels) -> tuple[np.ndarray, np.ndarray]:
        unique_labels, label_indices = np.unique(labels, return_inverse=True)
        centroids = [
            unit_vectors[label_indices == i].mean(axis=0)
            for i in range(len(unique_labels))
        ]
        distances = np.stack(
            [np.linalg.norm(unit_vectors - centroid, axis=1) for centroid in centroids],
            axis=1,
        )
        return distances[np.arange(len(unit_vectors)), label_indices], distances.min(
            axis=1
        )

    assigned_distances, nearest_distances = compute_centroid_distances(
        [row["cluster_id"] for row in rows]
    )
    assert {row["cluster_id"] for row in rows} <= set(range(32))
    assert np.allclose([row["distance"] for row in rows], assigned_distances, atol=1e-7)
    assert (assigned_distances <= nearest_distances).mean() >= 0.95
    category_distances, _ = compute_centroid_distances(
        [category(image) or "" for image in images]
    )
    assert (assigned_distances**2).sum() <= 0.9 * (category_distances**2).sum()


def test_reduce_features(spark, any_size_dir):
    images, vectors = reference_data(any_size_dir).vectors
    centered = vectors - vectors.mean(axis=0)
    principal_axes = np.linalg.svd(centered, full_matrices=False).Vh[:16]
    coordinates = (
        centered
        @ np.array([axis * np.sign(max(axis, key=abs)) for axis in principal_axes]).T
    )
    rows = collect_in_image_order(
        feature_space.reduce_features(spark, any_size_dir), images
    )
    assert np.allclose([row["coordinates"] for row in rows], coordinates, atol=1e-6)
    assert np.allclose(
        [row["residual"] ** 2 for row in rows],
        (centered**2).sum(axis=1) - (coordinates**2).sum(axis=1),
    )


def test_quantize_features(spark, any_size_dir, tmp_path):
    images, vectors = reference_data(any_size_dir).vectors
    rows = collect_in_image_order(
        feature_space.quantize_features(spark, any_size_dir, str(tmp_path)), images
    )
    decoded = np.array([row["decoded"] for row in rows])
    assert ((decoded - vectors) ** 2).sum() <= 0.15 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()

    quantizer = ProductQuantizer.from_table(
        spark.read.parquet(f"{tmp_path}/decoder").toArrow()
    )
    assert quantizer.dimensions.size + quantizer.pieces.centers.size <= 40_000
    assert {len(row["code"]) for row in rows} == {16}
    assert (
        collect_in_image_order(
            quantizer.decode(spark.read.parquet(f"{tmp_path}/codes")), images
        )
        == rows
    )
    vector_code_pairs = {
        (vector.tobytes(), row["code"]) for vector, row in zip(vectors, rows)
    }
    assert len(vector_code_pairs) == len(np.unique(vectors, axis=0))


@pytest.mark.parametrize(
    "job",
    [
        categories.predict_category,
        duplicates.visual_duplicate_groups,
        feature_space.cluster_images,
        feature_space.quantize_features,
        feature_space.reduce_features,
    ],
)
def test_jobs_use_configured_feature_count(spark, make_folder, settings, job):
    rows = AdversarialTables(seed=2).tables()["enriched_images"][:40]
    for i, (row, vector) in enumerate(
        zip(rows[:30], np.random.default_rng(0).random((30, 48)))
    ):
        row.update(image_url=f"short/{i}", features=str(vector.tolist()))
    settings({FEATURE_COUNT_CONFIG_KEY: "48"})
    assert len(job(spark, make_folder(enriched_images=rows)).collect()) == 30


def test_predict_category_beats_nearest_centroid_on_test_split(spark, large_data_dir):
    images, vectors = reference_data(large_data_dir).vectors
    rows = collect_in_image_order(
        categories.predict_category(spark, large_data_dir), images
    )
    labels = np.array([category(image) for image in images])
    before_cutoff = np.array(
        [image["saved_at"] < datetime(2025, 10, 1, tzinfo=UTC) for image in images]
    )
    splits = np.where(
        [label is None for label in labels],
        "unlabeled",
        np.where(before_cutoff, "train", "test"),
    )
    assert [(row["category"], row["split"]) for row in rows] == list(
        zip(labels, splits)
    )

    classes = sorted(set(labels[splits == "train"]))
    centroids = l2_normalize(
        [
            l2_normalize(vectors[before_cutoff & (labels == label)]).mean(axis=0)
            for label in classes
        ]
    )
    baseline_predicted = np.array(classes)[(vectors @ centroids.T).argmax(axis=1)]
    predicted, confidence = (
        np.array([row[column] for row in rows])
        for column in ("predicted", "confidence")
    )
    assert (
        set(predicted) <= set(classes)
        and 0 <= confidence.min()
        and confidence.max() <= 1
    )
    assert (predicted == labels)[splits == "test"].mean() >= (
        baseline_predicted == labels
    )[splits == "test"].mean() + 0.1
    assert (
        confidence[predicted == labels].mean() > confidence[predicted != labels].mean()
    )


def test_predict_category_is_independent_of_block_size(spark, data_root, monkeypatch):
    data_dir = str(data_root / "sf0.01")
    single_block_rows = collect_rows(categories.predict_category(spark, data_dir))
    assert len({row["predicted"] for row in single_block_rows}) > 8
    monkeypatch.setattr(categories, "_BLOCK_ROWS", 8)
    assert_same_rows(
        collect_rows(categories.predict_category(spark, data_dir)),
        single_block_rows,
        tolerance=1e-5,
    )


def test_search_by_photo_returns_same_results_with_voronoi_cells(
    spark, tangled_dir, monkeypatch
):
    rows_without_cells = collect_rows(similarity.search_by_photo(spark, tangled_dir))
    monkeypatch.setattr(
        photo_search,
        "Nearest",
        partial(photo_search.Nearest, metric=DotProduct(block_rows=8)),
    )
    monkeypatch.setattr(
        photo_search, "VoronoiCells", partial(photo_search.VoronoiCells, cell_rows=3)
    )
    assert_same_rows(
        collect_rows(similarity.search_by_photo(spark, tangled_dir)), rows_without_cells
    )
