"""Audit reports on the catalog's image URLs, files and hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.catalog import host, is_remote
from shelflens.functions.pictures import decode_image, detect_image_format
from shelflens.operators.changes import (
    VERSION_ORDER,
    changes_to_versions,
    listings_to_versions,
    build_location_periods,
)
from shelflens.operators.joins import salted_join
from shelflens.operators.ranking import get_latest_rows
from shelflens.operators.saved import (
    PLACEHOLDER_PRODUCTS,
    own_locations,
    get_product_locations,
)
from shelflens.plans.inputs import build_image_source
from shelflens.runtime import materialize
from shelflens.sources.picture_bytes import (
    DIGEST_EXPR,
    MAX_ATTEMPTS,
    SUCCESS_CONDITION,
    distinct_locations,
)
from shelflens.sources.tables import read_table

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def listing_image_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each listing's image URLs, so saved results can be traced to their image."""
    return build_location_periods(_load_all_versions(spark, data_dir))


def host_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report latency and failures per image host, and the number of listings affected by broken links.

    The 95th percentile is exact. It is computed from a histogram with 1 ms buckets, whose size
    depends on the timeout rather than the number of requests.
    """
    responses = read_table(spark, data_dir, "image_replies")
    requests = responses.select(
        "image_url", "attempt", "status", "elapsed_ms"
    ).distinct()
    url_stats = requests.groupBy("image_url").agg(
        F.expr("count(*) AS n_requests"),
        F.expr("count_if(status IS NULL) AS n_unanswered"),
        F.expr(
            f"min(attempt) FILTER (WHERE attempt BETWEEN 1 AND {MAX_ATTEMPTS} AND {SUCCESS_CONDITION}) AS succeeded_at"
        ),
    )
    listing_counts = (
        read_table(spark, data_dir, "product_images")
        .groupBy("image_url")
        .agg(F.expr("count(*) AS n_listings"))
    )
    host_stats = (
        url_stats.join(listing_counts, "image_url", "left")
        .groupBy(host())
        .agg(
            F.expr("count(*) AS n_urls"),
            F.expr("sum(n_requests) AS n_requests"),
            F.expr("sum(n_unanswered) AS n_unanswered"),
            F.expr("count_if(succeeded_at IS NULL) AS n_failed_urls"),
            F.expr("count_if(succeeded_at > 1) AS n_recovered_urls"),
            F.expr(
                "coalesce(sum(n_listings) FILTER (WHERE succeeded_at IS NULL), 0) AS n_broken_listings"
            ),
        )
    )
    histogram = (
        requests.filter("elapsed_ms IS NOT NULL")
        .groupBy(host(), "elapsed_ms")
        .agg(F.expr("count(*) AS n"))
    )
    reaches_p95 = "100 * sum(n) OVER (PARTITION BY host ORDER BY elapsed_ms) >= 95 * sum(n) OVER (PARTITION BY host)"
    latencies = (
        histogram.selectExpr(
            "host AS timed_host", f"if({reaches_p95}, elapsed_ms, NULL) AS slow_ms"
        )
        .groupBy("timed_host")
        .agg(F.expr("min(slow_ms) AS p95_ms"))
    )
    report = host_stats.join(latencies, F.expr("host <=> timed_host"), "left")
    return report.selectExpr(
        "* EXCEPT (timed_host, n_broken_listings)", "n_broken_listings"
    )


def image_format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report image formats and sizes per catalog, detected from file content rather than file names."""
    listings = read_table(spark, data_dir, "product_images").filter(
        "image_url IS NOT NULL"
    )
    files = build_image_source(spark, data_dir).read(distinct_locations(listings))
    image_metadata = files.withColumn("picture", decode_image(spark)).select(
        "image_url",
        F.coalesce(
            detect_image_format(), F.expr("if(content IS NULL, 'missing', 'other')")
        ).alias("format"),
        F.expr("coalesce(length(content), 0) AS n_bytes"),
        F.expr("bigint(picture.height) * picture.width AS n_pixels"),
    )
    catalog_locations = materialize(
        listings.select("catalog_name", "image_url").distinct()
    )
    return (
        salted_join(catalog_locations, image_metadata, "image_url")
        .groupBy("catalog_name", "format")
        .agg(
            F.expr("count(*) AS n_locations"),
            F.expr("count(n_pixels) AS n_pictures"),
            F.expr("sum(n_bytes) AS total_bytes"),
            F.expr("min(n_pixels) AS min_pixels"),
            F.expr("max(n_pixels) AS max_pixels"),
        )
    )


def identical_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs with byte-identical content, so that each image is stored and enriched only once."""
    locations = distinct_locations(read_table(spark, data_dir, "product_images"))
    digests = (
        build_image_source(spark, data_dir)
        .read(locations, keep=DIGEST_EXPR)
        .select("image_url", "content.*")
    )
    digests = materialize(digests.filter("n_bytes > 0"))
    groups = digests.groupBy("sha256").agg(
        F.expr("count(*) AS n_locations"), F.expr("min(image_url) AS canonical_url")
    )
    duplicates = salted_join(digests, groups.filter("n_locations > 1"), "sha256")
    return duplicates.select(
        "image_url", "sha256", "n_bytes", "n_locations", "canonical_url"
    )


def placeholder_images(
    spark: SparkSession, data_dir: str, min_products: int = PLACEHOLDER_PRODUCTS
) -> DataFrame:
    """Find placeholders shared by many products, such as "no image" icons, and count products with no real image."""
    listings = read_table(spark, data_dir, "product_images").filter(
        "image_url IS NOT NULL"
    )
    usage = listings.groupBy("image_url").agg(
        F.expr("count(*) AS n_listings"),
        F.expr("count(DISTINCT catalog_name) AS n_catalogs"),
    )
    product_locations = materialize(get_product_locations(listings))
    with_real_image = own_locations(product_locations, min_products).selectExpr(
        "explode(product_ids) AS product_id", "true AS has_own"
    )
    product_counts = (
        salted_join(product_locations, with_real_image.distinct(), "product_id", "left")
        .groupBy("image_url")
        .agg(
            F.expr("count(*) AS n_products"),
            F.expr("count_if(has_own IS NULL) AS n_products_without_own"),
        )
    )
    placeholders = product_counts.filter(f"n_products >= {min_products}").join(
        usage, "image_url"
    )
    return placeholders.select(
        "image_url", "n_listings", "n_products", "n_catalogs", "n_products_without_own"
    )


def orphan_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored files that no listing references after all changes are applied. Nothing is deleted."""
    versions = _load_all_versions(spark, data_dir).select(
        "id", "image_url", *VERSION_ORDER
    )
    references = get_latest_rows(versions, ["id"], VERSION_ORDER).selectExpr(
        "image_url", "true AS is_live"
    )
    for name in ("product_images", "catalog_changes"):
        references = references.union(
            read_table(spark, data_dir, name).selectExpr("image_url", "false")
        )
    usage = references.groupBy(F.expr("image_url AS file_path")).agg(
        F.expr("bool_or(is_live) AS is_live")
    )
    files = read_table(spark, data_dir, "image_files")
    files = files.selectExpr(
        "file_path", "modified_at", "bigint(length(content)) AS n_bytes"
    )
    orphans = files.join(usage, "file_path", "left").filter("is_live IS NOT TRUE")
    return orphans.selectExpr(*files.columns, "is_live IS NOT NULL AS was_listed")


def catalog_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct URLs, remote URLs and products per catalog in one scan. The totals row has a null catalog."""
    distinct_exprs = {
        "n_locations": "image_url",
        "n_remote_locations": "if(is_remote, image_url, NULL)",
        "n_products": "product_id",
    }
    sketches = (
        F.expr(
            f"hll_sketch_agg(if({expr} IS NULL, NULL, xxhash64({expr})), {_SKETCH_BITS}) AS {name}"
        )
        for name, expr in distinct_exprs.items()
    )
    listings = read_table(spark, data_dir, "product_images").withColumn(
        "is_remote", is_remote()
    )
    per_catalog = listings.groupBy("catalog_name").agg(
        F.expr("count(*) AS n_listings"), *sketches
    )
    overall = per_catalog.selectExpr(
        "string(NULL)",
        "coalesce(sum(n_listings), 0)",
        *(f"hll_union_agg({name})" for name in distinct_exprs),
    )
    estimates = (f"hll_sketch_estimate({name}) AS {name}" for name in distinct_exprs)
    return per_catalog.union(overall).selectExpr(
        "catalog_name", "n_listings", *estimates
    )


def _load_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    listings, changes = (
        read_table(spark, data_dir, name)
        for name in ("product_images", "catalog_changes")
    )
    return listings_to_versions(listings).unionByName(changes_to_versions(changes))
