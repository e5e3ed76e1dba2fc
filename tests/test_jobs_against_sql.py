"""Tests that every job expressible in plain SQL returns the same rows as its DuckDB reference query."""

import pytest

from shelflens.plans import (
    audits,
    categories,
    colors,
    duplicates,
    feature_space,
    fetching,
    pictures,
    similarity,
    tags,
)
from shelflens.plans.sql import duckdb_sql
from shelflens.sources.tables import read_table
from tests.support.compare import assert_matches_sql

JOBS_WITH_SQL = [
    audits.host_fetch_report,
    audits.identical_images,
    audits.listing_image_history,
    audits.orphan_image_files,
    audits.placeholder_images,
    categories.miscategorized_images,
    colors.category_color_trends,
    colors.color_facets,
    colors.match_palettes,
    colors.search_by_color,
    duplicates.product_families,
    feature_space.feature_drift,
    feature_space.feature_statistics,
    fetching.fetch_remote_images,
    pictures.route_image_location,
    similarity.product_vectors,
    similarity.similar_products,
    tags.category_top_tags,
    tags.dedupe_label_entries,
    tags.lookup_labels,
    tags.product_tags,
    tags.relabel_stored_vectors,
    tags.tag_precision,
]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), duckdb_sql(job.__name__), data_dir)
