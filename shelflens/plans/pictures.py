"""Jobs that fetch the catalog's images and each compute a single type of output.

By default, all inputs come from the data directory: the response log replaces the image hosts, and
the file table replaces the image directory. Pass a ``source`` to download and read files instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.catalog import category, is_remote
from shelflens.operators.enrich import (
    EnrichmentSpec,
    apply_models,
    describe_files,
    enrich_listings,
    predict_top_labels,
)
from shelflens.operators.joins import salted_join
from shelflens.operators.labels import with_tags
from shelflens.operators.measures import (
    Inference,
    Palette,
    PixelSummary,
    measure_images,
)
from shelflens.plans.inputs import (
    DEFAULT_MODEL_NAME,
    load_enrichment,
    load_labels,
    load_model,
    build_image_source,
)
from shelflens.runtime import ensure_parallelism
from shelflens.sources.models import Model, read_models, broadcast_model
from shelflens.sources.picture_bytes import ByteSource, ImageFolder, distinct_locations
from shelflens.sources.tables import read_table


def route_image_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each listing's image must be downloaded or read from a local path."""
    return _load_listings(spark, data_dir).withColumn("is_remote", is_remote())


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each image with non-null content and return its size and channel sums, or flag it as undecodable."""
    return measure_images(
        _load_catalog_bytes(spark, data_dir).filter("content IS NOT NULL"),
        PixelSummary(),
    )


def add_palette(
    spark: SparkSession,
    data_dir: str,
    color_count: int = 6,
    pixel_step: int = 1,
    source: ByteSource | None = None,
) -> DataFrame:
    """Add the image's dominant colors to each listing, or an empty array if the image is unavailable."""
    spec = EnrichmentSpec(["palette"], palette=Palette(color_count, pixel_step))
    return enrich_listings(
        _load_listings(spark, data_dir),
        source or build_image_source(spark, data_dir),
        spec,
    )


def add_palette_sampled(
    spark: SparkSession, data_dir: str, color_count: int = 3, pixel_step: int = 10
) -> DataFrame:
    """Add a cheaper palette for large catalogs, by default with fewer colors and sampling every tenth pixel."""
    return add_palette(spark, data_dir, color_count, pixel_step)


def add_features(
    spark: SparkSession,
    data_dir: str,
    model: Model | None = None,
    source: ByteSource | None = None,
) -> DataFrame:
    """Add the image's feature vector to each listing, or null if the image is unavailable."""
    spec = EnrichmentSpec(["features"], model or load_model(spark, data_dir))
    return enrich_listings(
        _load_listings(spark, data_dir),
        source or build_image_source(spark, data_dir),
        spec,
    )


def add_class_scores(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Return the scores of all classes for each distinct image URL, as an array indexed by class ID."""
    inference = Inference(
        broadcast_model(spark, model or load_model(spark, data_dir)), ["scores"]
    )
    return measure_images(_load_catalog_bytes(spark, data_dir), inference).select(
        "image_url", "scores"
    )


def add_top_label(
    spark: SparkSession, data_dir: str, source: ByteSource | None = None
) -> DataFrame:
    """Add the image's top class, score and tag to each listing.

    No score threshold is applied. The job fails fast if the labels are missing or incomplete.
    """
    source = source or build_image_source(spark, data_dir)
    spec = load_enrichment(spark, data_dir, ["label"])
    return enrich_listings(_load_listings(spark, data_dir), source, spec, ["class_id"])


def top_k_labels(
    spark: SparkSession, data_dir: str, k: int = 5, source: ByteSource | None = None
) -> DataFrame:
    """Return the top ``k`` classes, with ranks, scores and tags, for each listing that has an image."""
    model = load_model(spark, data_dir)
    labels = load_labels(spark, data_dir)
    ranked = predict_top_labels(
        _load_listings(spark, data_dir),
        source or build_image_source(spark, data_dir),
        model,
        labels,
        k,
    )
    return ranked.select("id", "rank", "class_id", "score", "tag")


def apply_model(
    spark: SparkSession, data_dir: str, models: dict[str, Model | str] | None = None
) -> DataFrame:
    """Score each image file with ``models``, given as objects or paths. Defaults to all models in ``data_dir``."""
    files = ensure_parallelism(
        read_table(spark, data_dir, "image_files").select("file_path", "content"),
        "file_path",
    )
    return apply_models(
        files, models or read_models(read_table(spark, data_dir, "model_units"))
    )


def compare_model_labels(
    spark: SparkSession,
    data_dir: str,
    baseline: str = DEFAULT_MODEL_NAME,
    candidate: str = "wide",
) -> DataFrame:
    """Count the listings per category whose class or tag differs between the baseline and candidate models."""
    measures = [
        Inference(
            broadcast_model(spark, load_model(spark, data_dir, name)),
            ["best"],
            prefix=prefix,
        )
        for name, prefix in ((baseline, "old_"), (candidate, "new_"))
    ]
    predictions = measure_images(
        _load_catalog_bytes(spark, data_dir), *measures
    ).filter("decoded")
    predictions = predictions.selectExpr(
        "image_url", "old_best[0] AS old", "new_best[0] AS new"
    )
    labels = load_labels(spark, data_dir)
    tagged = with_tags(
        with_tags(predictions, labels, "old.class_id", "old_tag"),
        labels,
        "new.class_id",
        "new_tag",
    )
    listings = read_table(spark, data_dir, "product_images").select(
        "id", "image_url", category()
    )
    return (
        salted_join(listings, tagged, "image_url")
        .groupBy("category")
        .agg(
            F.expr("count(*) AS n_listings"),
            F.expr("count_if(old.class_id != new.class_id) AS n_class_changed"),
            F.expr("count_if(old_tag != new_tag) AS n_tag_changed"),
            F.avg("old.score").alias(f"mean_{baseline}_score"),
            F.avg("new.score").alias(f"mean_{candidate}_score"),
        )
    )


def describe_folder(
    spark: SparkSession,
    root: str,
    model: Model,
    labels: DataFrame,
    inventory: DataFrame | None = None,
    k: int = 1,
) -> DataFrame:
    """Vectorize and label image files without a catalog, returning ``file_path``, ``features`` and top ``k`` ``labels``.

    Reads the files in ``inventory``, a table of distinct ``file_path`` values such as an object store
    inventory report. Defaults to all files under ``root``. Non-image files get null results.
    """
    folder = ImageFolder(root)
    paths = folder.list_files(spark) if inventory is None else inventory
    files = folder.read(paths.selectExpr("file_path AS image_url"))
    return describe_files(
        files.withColumnRenamed("image_url", "file_path"), model, labels, k
    )


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_images").select("id", "image_url")


def _load_catalog_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_image_source(spark, data_dir).read(
        distinct_locations(_load_listings(spark, data_dir))
    )
