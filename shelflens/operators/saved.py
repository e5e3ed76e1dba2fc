"""Views of the append-only table that enrichment runs write to.

Reruns append multiple rows per listing and per image URL; the row with the highest ``save_id`` is current.
Rows are deduplicated before their JSON is parsed, and only the requested columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.catalog import category
from shelflens.functions.stored_json import (
    get_feature_count,
    parse_features,
    parse_label,
    parse_palette,
    explode_non_null,
)
from shelflens.functions.vectors import unit
from shelflens.operators.ranking import (
    get_latest_rows,
    get_latest_wide_rows,
    top_k_per_group,
)

PLACEHOLDER_PRODUCTS = 10


def get_current_rows(enriched: DataFrame, *columns: str | Column) -> DataFrame:
    """Return ``id``, ``save_id`` and ``columns`` from the latest row of each listing."""
    return get_latest_rows(
        enriched.select("id", "save_id", *columns), ["id"], ["save_id"]
    )


def stored_images(enriched: DataFrame, *columns: str | Column) -> DataFrame:
    """Return ``image_url`` and ``columns`` from the latest row of each image URL, without validating it."""
    return get_latest_rows(
        _select_rows_with_url(enriched, *columns), ["image_url"], ["save_id"]
    ).drop("save_id")


def get_stored_features(enriched: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the stored images with valid ``features``, parsed as doubles."""
    features = explode_non_null(
        parse_features(get_feature_count(enriched.sparkSession))
    )
    images = get_latest_wide_rows(
        _select_rows_with_url(enriched, *columns, "features"), ["image_url"], "save_id"
    )
    return images.drop("save_id").withColumn("features", features)


def _select_rows_with_url(enriched: DataFrame, *columns: str | Column) -> DataFrame:
    return enriched.filter("image_url IS NOT NULL").select(
        "image_url", "save_id", *columns
    )


def stored_units(enriched: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the stored images with valid features, L2-normalized into the ``unit`` column."""
    return (
        get_stored_features(enriched, *columns)
        .withColumn("unit", unit("features"))
        .drop("features")
    )


def get_stored_palettes(enriched: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the stored images with a valid, non-empty ``palette``."""
    images = stored_images(enriched, *columns, "palette")
    return images.withColumn("palette", explode_non_null(parse_palette())).filter(
        "size(palette) > 0"
    )


def get_stored_labels(enriched: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the stored images with a valid label, parsed into ``score`` and ``tag``."""
    return with_valid_label(stored_images(enriched, *columns, "image_labels"))


def with_valid_label(df: DataFrame) -> DataFrame:
    """Replace ``image_labels`` with ``score`` and ``tag``, dropping rows with an invalid label."""
    return (
        df.withColumn("image_labels", explode_non_null(parse_label()))
        .select("*", "image_labels.*")
        .drop("image_labels")
    )


def get_product_locations(listings: DataFrame) -> DataFrame:
    """Return the distinct ``(image_url, product_id)`` pairs where neither value is null."""
    return listings.select("image_url", "product_id").dropna().distinct()


def own_locations(
    product_locations: DataFrame, placeholder_threshold: int = PLACEHOLDER_PRODUCTS
) -> DataFrame:
    """Return ``(image_url, product_ids)`` for each non-placeholder URL from :func:`get_product_locations`.

    A placeholder is an image used by at least ``placeholder_threshold`` products. That many rows are enough
    to detect one, so each URL is capped at the threshold to keep hot keys from skewing the aggregation.
    """
    capped = top_k_per_group(
        product_locations, ["image_url"], "product_id", placeholder_threshold
    )
    products = capped.groupBy("image_url").agg(
        F.collect_list("product_id").alias("product_ids")
    )
    return products.filter(f"size(product_ids) < {placeholder_threshold}")


def join_images_to_products(enriched: DataFrame, images: DataFrame) -> DataFrame:
    """Join ``images`` to the products that currently use them. Excluding placeholders bounds the fan-out."""
    return images.join(
        _get_image_products(get_current_rows(enriched, "image_url", "product_id")),
        "image_url",
    )


def get_current_products(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return non-placeholder ``(image_url, product_id)`` pairs and ``(product_id, catalog_name, category)``.

    Catalog and category come from the product's most recently saved current row. When used in the same
    query, both DataFrames reuse the shuffle on listing id.
    """
    current_rows = get_current_rows(
        enriched, "image_url", "product_id", "catalog_name", category()
    )
    attributes = current_rows.filter("product_id IS NOT NULL").drop("id", "image_url")
    return _get_image_products(current_rows), get_latest_rows(
        attributes, ["product_id"], ["save_id"]
    ).drop("save_id")


def _get_image_products(current_rows: DataFrame) -> DataFrame:
    return own_locations(get_product_locations(current_rows)).selectExpr(
        "image_url", "explode(product_ids) AS product_id"
    )


def get_reviewed_labels(enriched: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return ``(n_reviews, n_correct, score, tag)`` for each saved row with a valid label and a completed review."""
    review_counts = (
        reviews.filter("is_correct IS NOT NULL")
        .select("review_id", "save_id", "is_correct")
        .distinct()
        .groupBy("save_id")
        .agg(
            F.expr("count(*) AS n_reviews"), F.expr("count_if(is_correct) AS n_correct")
        )
    )
    return with_valid_label(
        review_counts.join(enriched.select("save_id", "image_labels"), "save_id")
    ).drop("save_id")
