"""Jobs that build color facets, color search results and color trends from stored palettes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.catalog import category, utc_month
from shelflens.functions.metrics import ColorDistance, PaletteDistance
from shelflens.operators.cells import ColorBoxPartitioner
from shelflens.operators.neighbors import Nearest
from shelflens.operators.pruning import find_self_neighbors
from shelflens.operators.saved import join_images_to_products, get_stored_palettes
from shelflens.operators.swatches import Swatches
from shelflens.runtime import materialize
from shelflens.sources.tables import read_table


def color_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's color facets, with the image count and best palette position of each swatch."""
    enriched = read_table(spark, data_dir, "enriched_images")
    swatches = _load_swatches(spark, data_dir)
    colors = get_stored_palettes(enriched).selectExpr(
        "image_url", "posexplode(palette) AS (position, color)"
    )
    by_image_swatch = swatches.name(colors).groupBy(
        "image_url", "swatch_id", "swatch_name"
    )
    return (
        join_images_to_products(
            enriched, by_image_swatch.agg(F.expr("min(position) + 1 AS position"))
        )
        .groupBy("product_id", "swatch_id", "swatch_name")
        .agg(F.expr("count(*) AS n_images"), F.expr("min(position) AS best_position"))
    )


def search_by_color(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` images with the closest dominant color for each catalog and swatch."""
    images = get_stored_palettes(
        read_table(spark, data_dir, "enriched_images"), "catalog_name"
    )
    images = materialize(
        images.selectExpr("catalog_name", "image_url", "palette[0] AS color")
    )
    queries = (
        images.select("catalog_name")
        .distinct()
        .select("catalog_name", _load_swatches(spark, data_dir).each())
    )
    queries = queries.withColumn("page", F.expr("concat(swatch_id, ':', catalog_name)"))
    matches = Nearest(
        k, "page", "image_url", ["catalog_name"], metric=ColorDistance()
    ).search(queries, images)
    return matches.selectExpr(
        "catalog_name",
        "swatch_id",
        "rank",
        "match_image_url AS image_url",
        "int(-score) AS distance",
    )


def match_palettes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each image, return the ``k`` images with the closest palette from other categories of the same catalog."""
    images = get_stored_palettes(
        read_table(spark, data_dir, "enriched_images"), "catalog_name", category()
    )
    images = materialize(images.filter("category IS NOT NULL"))
    knn = Nearest(
        k,
        "image_url",
        "image_url",
        ["catalog_name"],
        unlike="category",
        metric=PaletteDistance(),
    )
    matches = find_self_neighbors(images, knn, ColorBoxPartitioner())
    return matches.selectExpr(
        "image_url", "rank", "match_image_url AS match_url", "abs(score) AS distance"
    )


def category_color_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each swatch's share of dominant colors per category and month, along with the previous month's share."""
    images = get_stored_palettes(
        read_table(spark, data_dir, "enriched_images"),
        category(),
        utc_month("updated_at"),
    )
    named_colors = _load_swatches(spark, data_dir).name(
        images.selectExpr("category", "month", "palette[0] AS color")
    )
    monthly_counts = (
        named_colors.groupBy("category", "month", "swatch_id")
        .agg(F.expr("count(*) AS n"))
        .groupBy("category", "month")
        .agg(
            F.expr("map_from_entries(collect_list((swatch_id, n))) AS counts"),
            F.expr("sum(n) AS total"),
        )
    )
    lag_expr = "lag(struct(month, counts, total)) OVER (PARTITION BY category ORDER BY month) AS earlier"
    previous_share_expr = (
        "coalesce(try_element_at(earlier.counts, swatch_id), 0) / earlier.total"
    )
    return (
        monthly_counts.selectExpr("*", lag_expr)
        .selectExpr("*", "explode(counts) AS (swatch_id, n_images)")
        .selectExpr(
            *("category", "month", "swatch_id", "n_images"),
            "n_images / total AS share",
            f"if(earlier.month = add_months(month, -1), {previous_share_expr}, NULL) AS previous_share",
        )
    )


def refine_color_swatches(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Iteratively fit the swatch colors to the distribution of palette colors in the catalog."""
    colors = get_stored_palettes(
        read_table(spark, data_dir, "enriched_images")
    ).selectExpr("explode(palette) AS color")
    return _load_swatches(spark, data_dir).refine(colors, iterations)


def _load_swatches(spark: SparkSession, data_dir: str) -> Swatches:
    return Swatches(read_table(spark, data_dir, "color_swatches"))
