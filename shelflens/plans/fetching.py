"""Jobs that download the catalog's remote images and check its local ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflens.functions.catalog import is_remote
from shelflens.operators.joins import salted_join
from shelflens.runtime import scratch_path
from shelflens.sources.downloads import DEFAULT_USER_AGENT, Downloader, FetchPolicy
from shelflens.sources.picture_bytes import DIGEST_EXPR, ImageFolder, distinct_locations
from shelflens.sources.tables import read_table

RATE_LIMITED_DOWNLOADER = Downloader(FetchPolicy(requests_per_second=10))


def stage_remote_images(
    catalog: DataFrame, downloader: Downloader, staging_dir: str
) -> DataFrame:
    """Download each distinct catalog URL not already in ``staging_dir`` and return the manifest."""
    return downloader.stage(
        distinct_locations(catalog.filter(is_remote())), staging_dir
    )


def check_local_images(catalog: DataFrame, root: str) -> DataFrame:
    """For each listing with a local path, report whether the file was ``found``, plus its size and digest."""
    local_listings = catalog.filter(~is_remote())
    files = ImageFolder(root).read(distinct_locations(local_listings), keep=DIGEST_EXPR)
    joined = salted_join(local_listings, files, "image_url")
    return joined.selectExpr(
        *catalog.columns,
        "content IS NOT NULL AS found",
        "content.n_bytes",
        "content.sha256",
    )


def fetch_remote_images(
    spark: SparkSession,
    data_dir: str,
    staging_dir: str | None = None,
    user_agent: str = DEFAULT_USER_AGENT,
) -> DataFrame:
    """Stage the catalog's remote images by replaying the responses recorded in ``data_dir``, without network access."""
    policy = FetchPolicy(user_agent, backoff_seconds=0, threads_per_task=1)
    downloader = Downloader.replaying(
        read_table(spark, data_dir, "image_replies"), policy
    )
    return _stage_catalog_images(spark, data_dir, downloader, staging_dir)


def fetch_live_images(
    spark: SparkSession,
    data_dir: str,
    staging_dir: str | None = None,
    downloader: Downloader = RATE_LIMITED_DOWNLOADER,
) -> DataFrame:
    """Stage the catalog's remote images over the network, with per-host rate limiting and backoff on errors."""
    return _stage_catalog_images(spark, data_dir, downloader, staging_dir)


def _stage_catalog_images(
    spark: SparkSession, data_dir: str, downloader: Downloader, staging_dir: str | None
) -> DataFrame:
    catalog = read_table(spark, data_dir, "product_images")
    manifest = stage_remote_images(
        catalog, downloader, staging_dir or scratch_path(spark, "downloads")
    )
    return manifest.drop("staged_path", "abandoned")
