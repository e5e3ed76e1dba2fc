"""Jobs that process label files and stored tags and scores."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.catalog import category
from shelflens.functions.stored_json import parse_label
from shelflens.operators.joins import salted_join
from shelflens.operators.labels import get_latest_classes, get_latest_synsets, with_tags
from shelflens.operators.logistic import fit_logistic
from shelflens.operators.measures import top_k_classes
from shelflens.operators.ranking import top_k_per_group
from shelflens.operators.saved import (
    join_images_to_products,
    get_reviewed_labels,
    get_stored_features,
    get_stored_labels,
)
from shelflens.operators.totals import map_vectors
from shelflens.plans.inputs import load_labels, load_model
from shelflens.runtime import materialize
from shelflens.sources.label_files import class_map_entries, synset_entries
from shelflens.sources.models import DenseModel, broadcast_model
from shelflens.sources.tables import read_table

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def dedupe_label_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's effective class map and synset lines, with the number of stored images that have its label.

    For a duplicate class or uid, the last line is kept. ``n_images`` shows how many images editing a line would affect.
    """
    classes = get_latest_classes(
        class_map_entries(read_table(spark, data_dir, "class_map_lines"))
    )
    synsets = get_latest_synsets(
        synset_entries(read_table(spark, data_dir, "synset_lines"))
    )
    label_counts = (
        get_stored_labels(read_table(spark, data_dir, "enriched_images"))
        .groupBy(F.expr("tag AS label"))
        .count()
    )
    return (
        classes.join(
            synsets.withColumnRenamed("line_no", "synset_line_no"), "uid", "left"
        )
        .join(label_counts, "label", "left")
        .withColumn("n_images", F.expr("coalesce(count, 0)"))
        .select(
            "file_name",
            "class_id",
            "line_no",
            "uid",
            "synset_line_no",
            "label",
            "n_images",
        )
    )


def lookup_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored images by top predicted class and look up each class's tag, which is empty if it has none."""
    images = get_stored_features(read_table(spark, data_dir, "enriched_images")).select(
        "features"
    )
    by_class = _with_top_class(images, load_model(spark, data_dir)).groupBy("class_id")
    tagged = with_tags(
        by_class.agg(F.expr("count(*) AS n_images")), load_labels(spark, data_dir)
    )
    return tagged.select("class_id", "tag", "n_images")


def relabel_stored_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel images by applying the current model to their stored vectors, without refetching the images."""
    images = get_stored_features(
        read_table(spark, data_dir, "enriched_images"), "image_labels"
    )
    images = images.select(
        "image_url", "features", parse_label()["tag"].alias("old_tag")
    )
    relabeled = with_tags(
        _with_top_class(images, load_model(spark, data_dir)),
        load_labels(spark, data_dir),
    )
    changed_expr = "old_tag IS DISTINCT FROM tag AS changed"
    return relabeled.selectExpr(
        "image_url", "class_id", "score", "tag", "old_tag", changed_expr
    )


def product_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the labels of each product's own images into ranked search keywords.

    Keywords are counted before ranking, so each window partition is bounded by the vocabulary size.
    """
    enriched = read_table(spark, data_dir, "enriched_images")
    keywords_expr = "array_remove(array_distinct(transform(split(tag, ','), piece -> lower(trim(piece)))), '')"
    keyword_counts = (
        join_images_to_products(enriched, get_stored_labels(enriched))
        .selectExpr("product_id", "score", f"explode({keywords_expr}) AS keyword")
        .groupBy("product_id", "keyword")
        .agg(F.expr("count(*) AS n_images"), F.expr("max(score) AS best_score"))
    )
    rank_expr = "row_number() OVER (PARTITION BY product_id ORDER BY n_images DESC, best_score DESC, keyword) AS rank"
    return keyword_counts.selectExpr("*", rank_expr)


def category_top_tags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent tags per category. ``lift`` is a tag's category share divided by its overall share."""
    images = get_stored_labels(
        read_table(spark, data_dir, "enriched_images"), category()
    )
    counts = materialize(
        images.filter("category IS NOT NULL AND tag != ''")
        .groupBy("category", "tag")
        .agg(F.expr("count(*) AS n_images"), F.expr("avg(score) AS mean_score"))
    )
    category_totals, tag_totals = (
        counts.groupBy(key).agg(F.expr(f"sum(n_images) AS of_{key}"))
        for key in ("category", "tag")
    )
    top_tags = top_k_per_group(
        salted_join(counts, tag_totals, "tag"), ["category"], "n_images DESC, tag", k
    )
    return (
        top_tags.join(category_totals, "category")
        .withColumn("of_all", counts.agg(F.sum("n_images")).scalar())
        .selectExpr(
            *("category", "rank", "tag", "n_images", "mean_score"),
            "n_images / of_category AS share",
            "n_images / of_category / (of_tag / of_all) AS lift",
        )
    )


def tag_precision(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = (0, 0.25, 0.5, 0.75),
) -> DataFrame:
    """Compute each tag's precision at or above each score threshold, based on human reviews."""
    reviewed = get_reviewed_labels(
        *(
            read_table(spark, data_dir, name)
            for name in ("enriched_images", "tag_reviews")
        )
    )
    return (
        reviewed.withColumn(
            "threshold",
            F.explode(F.lit([float(threshold) for threshold in thresholds])),
        )
        .filter("score >= threshold")
        .groupBy("tag", "threshold")
        .agg(
            F.expr("sum(n_reviews) AS n_reviews"), F.expr("sum(n_correct) AS n_correct")
        )
        .selectExpr("*", "n_correct / n_reviews AS correct_share")
    )


def label_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 10th, 50th and 90th percentiles of the stored label scores per category."""
    images = get_stored_labels(
        read_table(spark, data_dir, "enriched_images"), category()
    )
    quantiles = F.expr(
        f"percentile_approx(score, array(0.1, 0.5, 0.9), {_QUANTILE_ACCURACY}) AS q"
    )
    category_stats = images.groupBy("category").agg(
        F.expr("count(*) AS n_images"), quantiles
    )
    return category_stats.selectExpr(
        "category", "n_images", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90"
    )


def calibrate_label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression to human reviews and return the probability that each stored image's tag is correct."""
    enriched = read_table(spark, data_dir, "enriched_images")
    reviewed = get_reviewed_labels(enriched, read_table(spark, data_dir, "tag_reviews"))
    probability = fit_logistic(
        reviewed, "score", trials="n_reviews", successes="n_correct"
    )
    return get_stored_labels(enriched).select(
        "image_url", "tag", "score", probability.alias("probability")
    )


def _with_top_class(images: DataFrame, model: DenseModel) -> DataFrame:
    """Replace ``features`` with the top ``class_id`` and ``score`` from the model's output layer."""
    model_broadcast = broadcast_model(images.sparkSession, model)
    return map_vectors(
        images,
        "features",
        lambda features: top_k_classes(
            model_broadcast.value.scores(features), 1
        ).values.flatten(),
        {"class_id": pa.int32(), "score": pa.float64()},
    )
