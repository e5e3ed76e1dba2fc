"""Jobs that profile, cluster and compress the stored feature vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.arrays import to_list_array
from shelflens.functions.catalog import utc_month
from shelflens.functions.stored_json import (
    get_feature_count,
    parse_features,
    explode_non_null,
)
from shelflens.functions.vectors import dot, length, unit
from shelflens.operators.clustering import Codebook, fit_kmeans, sample_seed_candidates
from shelflens.operators.quantizer import ProductQuantizer
from shelflens.operators.ranking import get_latest_rows
from shelflens.operators.saved import get_stored_features, stored_units
from shelflens.operators.totals import (
    map_vectors,
    compute_mean_vectors,
    compute_moments,
)
from shelflens.runtime import ensure_parallelism, materialize, scratch_path
from shelflens.sources.tables import read_table, replace_parquet


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each dimension of the stored vectors to find dead features and derive scaling factors."""
    return (
        get_stored_features(read_table(spark, data_dir, "enriched_images"))
        .selectExpr("posexplode(features) AS (dimension, value)")
        .groupBy("dimension")
        .agg(
            F.expr("count(*) AS n_images"),
            F.expr("count_if(value = 0) AS n_zero"),
            F.expr("avg(value) AS mean_value"),
            F.expr("stddev_pop(value) AS stddev_value"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
        )
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each catalog's consecutive monthly mean vectors to detect a new photo style or a wrong model.

    ``cohesion`` is the L2 norm of the mean unit vector. It is 1 if all of a month's images look the same.
    """
    enriched = read_table(spark, data_dir, "enriched_images").filter(
        "image_url IS NOT NULL"
    )
    history = enriched.select(
        "catalog_name", utc_month("saved_at"), "image_url", "save_id", "features"
    )
    valid = ensure_parallelism(history, "save_id").withColumn(
        "features", explode_non_null(parse_features(get_feature_count(spark)))
    )
    images = get_latest_rows(
        valid, ["catalog_name", "month", "image_url"], ["save_id"]
    ).withColumn("unit", unit("features"))
    monthly_means = compute_mean_vectors(
        images, ["catalog_name", "month"], "unit"
    ).withColumn("cohesion", length("mean"))
    lag_expr = "lag(struct(month, mean, cohesion)) OVER (PARTITION BY catalog_name ORDER BY month) AS earlier"
    return monthly_means.selectExpr("*", lag_expr).select(
        *("catalog_name", "month", "n_images", "cohesion"),
        F.expr("earlier.month AS previous_month"),
        F.try_divide(
            dot("mean", "earlier.mean"), F.expr("cohesion * earlier.cohesion")
        ).alias("cosine_to_previous"),
    )


def cluster_images(
    spark: SparkSession, data_dir: str, clusters: int = 32, tolerance: float = 0.03
) -> DataFrame:
    """Cluster images by visual style with k-means, until at most a ``tolerance`` fraction would be reassigned."""
    images = materialize(stored_units(read_table(spark, data_dir, "enriched_images")))
    seed_candidates = sample_seed_candidates(
        images, "image_url", "unit", get_feature_count(spark), images.count()
    )
    assignment_codebook, centroids = fit_kmeans(
        images, "unit", Codebook.seeded(seed_candidates, clusters), tolerance
    )

    def assign_clusters(unit_vectors: np.ndarray) -> list[np.ndarray]:
        codes = assignment_codebook.encode(unit_vectors)
        return [
            codes[:, 0].astype(np.int32),
            np.linalg.norm(unit_vectors - centroids.decode(codes), axis=1),
        ]

    return map_vectors(
        images,
        "unit",
        assign_clusters,
        {"cluster_id": pa.int32(), "distance": pa.float64()},
    )


def reduce_features(
    spark: SparkSession, data_dir: str, components: int = 16
) -> DataFrame:
    """Reduce the stored vectors with PCA. ``residual`` is the L2 norm of the reconstruction error."""
    images = materialize(
        get_stored_features(read_table(spark, data_dir, "enriched_images"))
    )
    _, mean, covariance = compute_moments(images, "features", get_feature_count(spark))
    axes = np.linalg.eigh(covariance).eigenvectors.T[::-1][:components]
    axes = axes * np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1)[:, None], axis=1)
    )

    def project(features: np.ndarray) -> list[pa.Array | np.ndarray]:
        coordinates = (features - mean) @ axes.T
        return [
            to_list_array(coordinates),
            np.linalg.norm(features - mean - coordinates @ axes, axis=1),
        ]

    return map_vectors(
        images,
        "features",
        project,
        {"coordinates": pa.list_(pa.float64()), "residual": pa.float64()},
    )


def quantize_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    code_bytes: int = 16,
    iterations: int = 5,
) -> DataFrame:
    """Product-quantize each stored JSON vector into a compact ``code`` and return its reconstruction.

    The ``codes`` and ``decoder`` tables are written under ``output_dir``.
    """
    output_dir = output_dir or scratch_path(spark, "quantized")
    images = materialize(
        get_stored_features(read_table(spark, data_dir, "enriched_images"))
    )
    quantizer = ProductQuantizer.fit(
        images,
        "image_url",
        "features",
        get_feature_count(spark),
        code_bytes,
        iterations,
    )
    replace_parquet(
        spark.createDataFrame(quantizer.to_table()), f"{output_dir}/decoder"
    )
    return quantizer.decode(
        replace_parquet(quantizer.encode(images, "features"), f"{output_dir}/codes")
    )
