"""Jobs that find visually similar images and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.catalog import category
from shelflens.functions.vectors import dot, unit
from shelflens.operators.cells import VoronoiCells
from shelflens.operators.graphs import page_rank
from shelflens.operators.joins import salted_join
from shelflens.operators.neighbors import Nearest
from shelflens.operators.photo_search import PhotoSearch, vectorize_photos
from shelflens.operators.pruning import find_self_neighbors
from shelflens.operators.saved import get_current_products, stored_units
from shelflens.operators.totals import compute_mean_vectors
from shelflens.operators.vector_index import VectorIndex
from shelflens.plans.inputs import load_model
from shelflens.runtime import ensure_parallelism, materialize, scratch_path
from shelflens.sources.tables import read_table


def product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the unit vectors of each product's own images, and pick the image closest to the mean as its cover."""
    enriched = read_table(spark, data_dir, "enriched_images")
    image_products, product_details = get_current_products(enriched)
    images = materialize(stored_units(enriched).join(image_products, "image_url"))
    images_with_mean = salted_join(
        images, compute_mean_vectors(images, ["product_id"], "unit"), "product_id"
    )
    products = (
        images_with_mean.withColumn("unlikeness", -F.rint(dot("unit", "mean") * 1e9))
        .groupBy("product_id")
        .agg(
            F.expr("any_value(n_images) AS n_images"),
            F.expr("any_value(mean) AS vector"),
            F.expr("min(struct(unlikeness, image_url)).image_url AS cover_url"),
        )
    )
    return product_details.join(products, "product_id")


def similar_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each product's exact ``k`` nearest neighbors by visual similarity within its catalog and category."""
    enriched = read_table(spark, data_dir, "enriched_images")
    image_products, product_details = get_current_products(enriched)
    means = compute_mean_vectors(
        stored_units(enriched).join(image_products, "image_url"), ["product_id"], "unit"
    )
    normalized_means = means.filter("exists(mean, x -> x != 0)").select(
        "product_id", unit("mean").alias("unit")
    )
    products = materialize(product_details.join(normalized_means, "product_id"))
    knn = Nearest(
        k, "product_id", "product_id", ["catalog_name", "category"], unlike="product_id"
    )
    matches = find_self_neighbors(products, knn, VoronoiCells())
    return matches.selectExpr(
        "product_id",
        "rank",
        "match_product_id AS similar_product_id",
        "score AS cosine",
    )


def search_by_photo(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the exact ``k`` nearest stored images for each query photo, within the catalog being searched."""
    images = stored_units(
        read_table(spark, data_dir, "enriched_images"), "catalog_name", "product_id"
    )
    queries = _load_query_vectors(spark, data_dir)
    matches = PhotoSearch(images, k, queries).closest_images(queries)
    return matches.selectExpr(
        "photo_id",
        "rank",
        "match_image_url AS image_url",
        "match_product_id AS product_id",
        "score AS cosine",
    )


def search_by_photo_indexed(
    spark: SparkSession, data_dir: str, index_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Build and save an index of all stored vectors, then search it for each query photo across all catalogs."""
    index_dir = index_dir or scratch_path(spark, "vector-index")
    images = stored_units(read_table(spark, data_dir, "enriched_images"))
    VectorIndex.build(images, "image_url", k, recall=0.99).save(index_dir)
    queries = (
        _load_query_vectors(spark, data_dir)
        .filter("unit IS NOT NULL")
        .select("photo_id", "unit")
    )
    matches = VectorIndex.load(spark, index_dir).search(queries, "photo_id", k)
    return matches.selectExpr(
        "photo_id", "rank", "match_image_url AS image_url", "score AS cosine"
    )


def similar_images_approx(
    spark: SparkSession, data_dir: str, k: int = 10, recall: float = 0.96
) -> DataFrame:
    """Return each image's ``k`` approximate nearest neighbors across all catalogs, with exact cosine similarities."""
    index = VectorIndex.build(
        stored_units(read_table(spark, data_dir, "enriched_images")),
        "image_url",
        k,
        recall,
    )
    matches = index.search(
        index.entries.select("image_url", "unit"), "image_url", k, skip_self=True
    )
    return matches.selectExpr(
        "image_url", "rank", "match_image_url AS neighbor_url", "score AS cosine"
    )


def representative_images(
    spark: SparkSession,
    data_dir: str,
    num_neighbors: int = 5,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each image's PageRank centrality in the nearest-neighbor graph of its catalog and category."""
    group_cols = ["catalog_name", "category"]
    images = materialize(
        stored_units(
            read_table(spark, data_dir, "enriched_images"), "catalog_name", category()
        )
    )
    knn = Nearest(
        num_neighbors, "image_url", "image_url", group_cols, unlike="image_url"
    )
    matches = find_self_neighbors(images, knn, VoronoiCells())
    edges = matches.selectExpr(
        *group_cols, "image_url AS source", "match_image_url AS target"
    )
    ranks = page_rank(edges, group_cols, iterations, damping).withColumnRenamed(
        "node", "image_url"
    )
    ranked = images.join(ranks, "image_url", "left")
    return ranked.selectExpr(
        "image_url", *group_cols, "coalesce(value, 1D) AS centrality"
    )


def _load_query_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    photos = read_table(spark, data_dir, "search_photos").select(
        "photo_id", "catalog_name", "content"
    )
    return vectorize_photos(
        ensure_parallelism(photos, "photo_id"), load_model(spark, data_dir)
    )
