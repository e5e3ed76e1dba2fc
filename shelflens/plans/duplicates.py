"""Jobs that detect duplicate images and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.vectors import fingerprint
from shelflens.operators.close_pairs import SimilarPairSearch
from shelflens.operators.graphs import connected_components, summarize_components
from shelflens.operators.joins import salted_join
from shelflens.operators.saved import (
    get_current_products,
    own_locations,
    get_product_locations,
    stored_units,
)
from shelflens.runtime import materialize
from shelflens.sources.tables import read_table

DUPLICATE_COSINE_THRESHOLD = 0.98


def near_duplicate_images(
    spark: SparkSession, data_dir: str, min_cosine: float = DUPLICATE_COSINE_THRESHOLD
) -> DataFrame:
    """Return pairs of image URLs whose images are exact or near duplicates.

    An image with ``n`` copies produces ``n * (n - 1) / 2`` pairs. If that is too many, use
    :func:`visual_duplicate_groups`, which represents the same duplicates in ``n`` rows.
    """
    images = stored_units(read_table(spark, data_dir, "enriched_images"))
    pairs = SimilarPairSearch("image_url", min_cosine).pairs(images)
    return pairs.select(
        F.expr("least(image_url_a, image_url_b)").alias("image_url_a"),
        F.expr("greatest(image_url_a, image_url_b)").alias("image_url_b"),
        "cosine",
    )


def match_products_across_catalogs(
    spark: SparkSession, data_dir: str, min_cosine: float = DUPLICATE_COSINE_THRESHOLD
) -> DataFrame:
    """Return pairs of products from different catalogs that have near-duplicate images and are likely the same item.

    The search runs on offers. An offer is one vector plus the few products in a catalog that use it.
    """
    enriched = read_table(spark, data_dir, "enriched_images")
    image_products, product_details = get_current_products(enriched)
    offers = (
        salted_join(materialize(image_products), product_details, "product_id")
        .groupBy("image_url", "catalog_name")
        .agg(F.expr("sort_array(collect_list(product_id)) AS product_ids"))
        .join(stored_units(enriched), "image_url")
        .select(
            fingerprint("product_ids, unit").alias("offer"),
            "product_ids",
            "catalog_name",
            "unit",
        )
        .dropDuplicates(["offer"])
    )
    pairs = SimilarPairSearch("offer", min_cosine).pairs(offers, unlike="catalog_name")
    pairs = pairs.selectExpr(
        "*", *(f"explode(product_ids_{side}) AS product_id_{side}" for side in "ab")
    )
    product_structs = ", ".join(
        f"struct(product_id_{side} AS id, catalog_name_{side} AS shop)" for side in "ab"
    )
    ordered_pairs = pairs.selectExpr(
        f"least({product_structs}) AS a", f"greatest({product_structs}) AS b"
    )
    return ordered_pairs.selectExpr(
        "a.id AS product_id_a",
        "b.id AS product_id_b",
        "a.shop AS catalog_a",
        "b.shop AS catalog_b",
    ).distinct()


def visual_duplicate_groups(
    spark: SparkSession, data_dir: str, min_cosine: float = DUPLICATE_COSINE_THRESHOLD
) -> DataFrame:
    """Group near-duplicate images into connected components, so that search results can be deduplicated.

    Identical vectors are searched only once, so millions of exact copies of an image add no search cost.
    """
    images = stored_units(read_table(spark, data_dir, "enriched_images"))
    groups = summarize_components(
        SimilarPairSearch("image_url", min_cosine).components(images), "image_url"
    )
    return groups.selectExpr(
        "image_url", "first_member AS group_url", "n_members AS group_size"
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products transitively linked by shared images, such as variants and sets. Placeholders are ignored."""
    listings = read_table(spark, data_dir, "product_images").filter(
        "product_id IS NOT NULL"
    )
    locations = own_locations(get_product_locations(listings.filter("image_url != ''")))
    components = connected_components(
        locations.selectExpr("array_min(product_ids) AS a", "explode(product_ids) AS b")
    )
    members = (
        listings.selectExpr("product_id AS node")
        .distinct()
        .join(components, "node", "left")
    )
    families = summarize_components(
        members.withColumn("component", F.coalesce("component", "node")), "node"
    )
    return families.selectExpr(
        "node AS product_id", "first_member AS family_id", "n_members AS family_size"
    )
