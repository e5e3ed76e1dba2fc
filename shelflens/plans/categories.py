"""Jobs that compare an image's visual features with its assigned category.

Categories are free text entered by shops, so their cardinality is unbounded. They are either compared
with the images in tiles or broadcast after a size check.
"""

from __future__ import annotations

from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.arrays import to_list_array, to_matrix
from shelflens.functions.catalog import category
from shelflens.functions.stored_json import get_feature_count
from shelflens.functions.vectors import dot, unit
from shelflens.operators.joins import join_lookup
from shelflens.operators.neighbors import MAX_BROADCAST_ROWS, Nearest
from shelflens.operators.saved import stored_units
from shelflens.operators.tiles import Tiling
from shelflens.operators.totals import (
    map_vectors,
    compute_mean_vectors,
    compute_moments,
    sum_batches,
)
from shelflens.runtime import materialize
from shelflens.sources.tables import read_table

_BLOCK_ROWS = 2048


def miscategorized_images(
    spark: SparkSession, data_dir: str, margin: float = 0.1
) -> DataFrame:
    """Flag images whose cosine similarity to another category's centroid exceeds that to their own by over ``margin``."""
    images = stored_units(read_table(spark, data_dir, "enriched_images"), category())
    images = materialize(images.filter("category IS NOT NULL"))
    centers = materialize(
        compute_mean_vectors(images, ["category"], "unit").select(
            "category", unit("mean").alias("unit")
        )
    )
    with_center = join_lookup(
        images,
        centers.withColumnRenamed("unit", "center"),
        "category",
        MAX_BROADCAST_ROWS,
    )
    scored = with_center.withColumn("own_cosine", dot("unit", "center")).drop("center")
    best_alternatives = Nearest(
        1, "image_url", "category", unlike="category"
    ).search_few_candidates(scored, centers)
    return best_alternatives.filter(F.expr("score - own_cosine") > margin).selectExpr(
        "image_url",
        "category",
        "own_cosine",
        "match_category AS better_category",
        "score AS better_cosine",
    )


def predict_category(
    spark: SparkSession,
    data_dir: str,
    test_from: datetime = datetime(2025, 10, 1, tzinfo=UTC),
    shrinkage: float = 0.05,
) -> DataFrame:
    """Predict a category for every image using linear discriminant analysis (LDA) on the unit vectors.

    The model is trained on labeled images saved before ``test_from``; later ones are held out to measure
    accuracy. ``confidence`` is the posterior probability of the predicted category among all categories.
    """
    images = stored_units(
        read_table(spark, data_dir, "enriched_images"), category(), "saved_at"
    )
    split = (
        F.when(F.isnull("category"), "unlabeled")
        .when(F.col("saved_at") < test_from, "train")
        .otherwise("test")
    )
    images = materialize(
        images.select("image_url", "category", split.alias("split"), "unit")
    )
    discriminants = _fit_discriminants(images.filter("split = 'train'"), shrinkage)
    if discriminants is None:
        return images.selectExpr(
            "* EXCEPT (unit)", "string(NULL) AS predicted", "0D AS confidence"
        )

    with_bias = images.selectExpr("* EXCEPT (unit)", "array_append(unit, 1D) AS terms")
    schema = images.drop("unit").schema.toNullable().add("predicted", "string")
    schema = schema.add("best", "double").add("odds", "double")
    tiling = Tiling.of(with_bias, discriminants, [], _BLOCK_ROWS)
    per_block = tiling.between(
        with_bias,
        "image_url",
        discriminants,
        "category",
        _predict_block_top_category,
        schema,
    )
    if tiling.most_right_blocks == 1:
        return per_block.selectExpr("* EXCEPT (best, odds)", "1 / odds AS confidence")
    argmax_expr = "min(struct(-best, predicted)).predicted AS predicted"
    return (
        per_block.withColumn("top", F.expr("max(best) OVER (PARTITION BY image_url)"))
        .groupBy("image_url", "category", "split")
        .agg(
            F.expr(argmax_expr), F.expr("1 / sum(odds * exp(best - top)) AS confidence")
        )
    )


def _predict_block_top_category(images: pa.Table, categories: pa.Table) -> pa.Table:
    """Return each image's top category in the block, its unnormalized log posterior, and the softmax denominator."""
    categories, images = categories.sort_by("category"), (
        images if categories.num_rows else images[:0]
    )
    scores = np.zeros((0, 1))
    if images.num_rows:
        scores = np.round(
            to_matrix(images["terms"]) @ to_matrix(categories["terms"]).T, 6
        )
    max_scores = scores.max(axis=1)
    sum_exp = np.exp(scores - max_scores[:, None]).sum(axis=1)
    passthrough_columns = {
        name: images[name] for name in ("image_url", "category", "split")
    }
    predicted = categories["category"].take(scores.argmax(axis=1))
    return pa.table(
        {
            **passthrough_columns,
            "predicted": predicted,
            "best": max_scores,
            "odds": sum_exp,
        }
    )


def _fit_discriminants(train: DataFrame, shrinkage: float) -> DataFrame | None:
    """Fit per-category ``terms`` whose dot product with ``[*unit, 1]`` is the log posterior, up to a constant."""
    dim = get_feature_count(train.sparkSession)
    n_train, overall_mean, overall_covariance = compute_moments(train, "unit", dim)
    if n_train == 0:
        return None
    class_stats = materialize(
        compute_mean_vectors(train, ["category"], "unit").selectExpr(
            "category", f"array_append(mean, n_images / {n_train}) AS mean_and_prior"
        )
    )

    def compute_between_covariance(batch: pa.RecordBatch) -> np.ndarray:
        means, priors = np.hsplit(to_matrix(batch["mean_and_prior"]), [dim])
        return (priors * (means - overall_mean)).T @ (means - overall_mean)

    within_covariance = overall_covariance - sum_batches(
        class_stats, compute_between_covariance, overall_covariance.shape
    )
    ridge = shrinkage * max(np.trace(within_covariance) / dim, 1e-6)
    # Avoid np.linalg.inv: its threaded LU factorization can deadlock in OpenBLAS after the fork that starts the JVM.
    precision = np.linalg.pinv(
        (1 - shrinkage) * within_covariance + ridge * np.eye(dim), hermitian=True
    )

    def compute_coefficients(means_and_priors: np.ndarray) -> list[pa.Array]:
        means, priors = np.hsplit(means_and_priors, [dim])
        weights = means @ precision
        return [
            to_list_array(
                np.hstack(
                    [
                        weights,
                        np.log(priors)
                        - 0.5 * (weights * means).sum(axis=1, keepdims=True),
                    ]
                )
            )
        ]

    return map_vectors(
        class_stats,
        "mean_and_prior",
        compute_coefficients,
        {"terms": pa.list_(pa.float64())},
    )
