"""Enrich image files and catalog listings with palettes, feature vectors and labels.

Each location is fetched, decoded and scored once, regardless of how many listings reference it or how
many columns are requested. Only the results are joined back to the listings.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.functions.catalog import is_remote
from shelflens.operators.joins import salted_join
from shelflens.operators.labels import with_tags
from shelflens.operators.measures import Inference, Measure, Palette, measure_images
from shelflens.runtime import materialize
from shelflens.sources.models import Model, model_file, broadcast_model
from shelflens.sources.picture_bytes import ByteSource

# Output columns added by each enrichment part.
ENRICHMENT_COLUMNS = {
    "palette": ("palette",),
    "features": ("features",),
    "label": ("score", "tag"),
}


@dataclass(frozen=True)
class EnrichmentSpec:
    """The outputs to compute per image. ``features`` requires a model; ``label`` also needs a label dimension table."""

    parts: Collection[str] = tuple(ENRICHMENT_COLUMNS)
    model: Model | None = None
    labels: DataFrame | None = None
    palette: Palette = Palette()

    def __post_init__(self) -> None:
        if unknown := set(self.parts) - set(ENRICHMENT_COLUMNS):
            raise ValueError(
                f"unknown parts {sorted(unknown)}; choose from {list(ENRICHMENT_COLUMNS)}"
            )
        if self.model is None and set(self.parts) - {"palette"}:
            raise ValueError("features and labels need a model")
        if self.labels is None and "label" in self.parts:
            raise ValueError("labels need a label dimension")

    @property
    def columns(self) -> list[str]:
        return [
            column
            for part, columns in ENRICHMENT_COLUMNS.items()
            if part in self.parts
            for column in columns
        ]


def enrich_files(files: DataFrame, enrichment: EnrichmentSpec) -> DataFrame:
    """Replace ``content`` with ``decoded``, the enrichment columns and, if a label is requested, ``class_id``.

    Rows without a valid image are kept, with an empty palette and nulls. No shuffle is required, and
    ``files`` may be a streaming DataFrame.
    """
    parts = enrichment.parts
    measures: list[Measure] = [enrichment.palette] if "palette" in parts else []
    if outputs := [
        output
        for part, output in (("features", "features"), ("label", "best"))
        if part in parts
    ]:
        measures.append(
            Inference(broadcast_model(files.sparkSession, enrichment.model), outputs)
        )
    enriched = _fill_null_palettes(measure_images(files, *measures), enrichment.columns)
    if "label" in parts:
        with_top_class = enriched.selectExpr(
            "* EXCEPT (best)", "best[0].class_id AS class_id", "best[0].score AS score"
        )
        return with_tags(with_top_class, enrichment.labels)
    return enriched


def enrich_locations(
    locations: DataFrame,
    source: ByteSource,
    enrichment: EnrichmentSpec,
    max_rows: int | None = None,
) -> DataFrame:
    """Fetch and enrich distinct locations. ``reason`` holds the failure reason, or null if the image was decoded."""
    failure_reason = (
        F.when(F.expr("content IS NOT NULL"), "undecodable")
        .when(is_remote(), "download_failed")
        .otherwise("file_missing")
    )
    enriched = enrich_files(
        source.read(locations, at_most=max_rows).withColumn("failure", failure_reason),
        enrichment,
    )
    return enriched.selectExpr(
        "* EXCEPT (decoded, failure)", "if(decoded, NULL, failure) AS reason"
    )


def join_results(
    listings: DataFrame, results: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Left join ``results`` to the listings on ``image_url``, replacing listing columns of the same name."""
    result_columns = [name for name in results.columns if name != "image_url"]
    base_listings = listings.drop(*result_columns)
    joined = salted_join(base_listings, results, "image_url", "left", counts=counts)
    if "reason" in result_columns:
        joined = joined.withColumn(
            "reason", F.expr("if(image_url IS NULL, 'no_location', reason)")
        )
    return _fill_null_palettes(joined, result_columns).selectExpr(
        *(f"`{name}`" for name in (*base_listings.columns, *result_columns))
    )


def enrich_listings(
    listings: DataFrame,
    source: ByteSource,
    enrichment: EnrichmentSpec,
    extra_columns: Collection[str] = (),
    max_rows: int | None = None,
) -> DataFrame:
    """Add the enrichment columns to a DataFrame with an ``image_url`` column. No rows are dropped or duplicated.

    ``extra_columns`` may include ``class_id`` and ``reason``. The latter is ``no_location``,
    ``download_failed``, ``file_missing``, ``undecodable``, or null for a row with a valid image.
    ``max_rows`` is an upper bound on the number of listings, if known; see :class:`ByteSource`.
    """
    locations, counts = _get_locations_and_counts(listings)
    results = enrich_locations(locations, source, enrichment, max_rows)
    return join_results(
        listings,
        results.select("image_url", *extra_columns, *enrichment.columns),
        counts,
    )


def predict_top_labels(
    listings: DataFrame, source: ByteSource, model: Model, labels: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` predictions for each listing with a valid image.

    Each prediction is one row with ``rank`` (1 to ``k``), ``class_id``, ``score`` and ``tag``.
    """
    inference = Inference(
        broadcast_model(listings.sparkSession, model), ["best"], top_k=k
    )
    locations, counts = _get_locations_and_counts(listings)
    ranked = (
        measure_images(source.read(locations), inference)
        .selectExpr("image_url", "posexplode(best)")
        .selectExpr("image_url", "pos + 1 AS rank", "col.class_id", "col.score")
    )
    return salted_join(listings, with_tags(ranked, labels), "image_url", counts=counts)


def describe_files(
    files: DataFrame, model: Model, labels: DataFrame, k: int
) -> DataFrame:
    """Return ``features`` and ``labels`` (score and tag of the top ``k`` classes) for each distinct ``file_path``."""
    inference = Inference(
        broadcast_model(files.sparkSession, model), ["features", "best"], top_k=k
    )
    ranked = measure_images(files, inference).selectExpr(
        "file_path", "features", "posexplode_outer(best)"
    )
    tagged = with_tags(ranked, labels, "col.class_id").withColumn(
        "label", F.expr("struct(col.score, tag)")
    )
    if k == 1:
        return tagged.selectExpr(
            "file_path", "features", "if(pos IS NULL, NULL, array(label)) AS labels"
        )
    sorted_labels_expr = "if(count(pos) = 0, NULL, sort_array(collect_list(struct(pos, label))).label) AS labels"
    return tagged.groupBy("file_path").agg(
        F.first("features").alias("features"), F.expr(sorted_labels_expr)
    )


def apply_models(files: DataFrame, models: Mapping[str, Model | str]) -> DataFrame:
    """Return one row per file and model with ``model_name``, ``features``, and the top ``class_id`` and its ``score``.

    Each model is either a model object or the path to a model file. Each image is decoded once for all models.
    """
    if not models:
        raise ValueError("at least one model is needed")
    spark = files.sparkSession
    measures, results = [], []
    for index, (name, model) in enumerate(models.items()):
        prefix = f"model_{index}_"
        model_broadcast = broadcast_model(
            spark, model_file(spark, model) if isinstance(model, str) else model
        )
        measures.append(Inference(model_broadcast, ["features", "best"], prefix=prefix))
        top_class_columns = (
            F.expr(f"{prefix}best[0].{field} AS {field}")
            for field in ("class_id", "score")
        )
        results.append(
            F.struct(
                F.lit(name).alias("model_name"),
                F.expr(f"{prefix}features AS features"),
                *top_class_columns,
            )
        )
    return measure_images(files, *measures).select(
        *files.drop("content").columns, F.inline(F.array(*results))
    )


def _get_locations_and_counts(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct locations to fetch and the listing counts used to salt the join, from a single scan."""
    counts = materialize(listings.groupBy("image_url").count())
    return counts.select("image_url").dropna(), counts


def _fill_null_palettes(df: DataFrame, added_columns: Collection[str]) -> DataFrame:
    return (
        df.withColumn("palette", F.expr("coalesce(palette, array())"))
        if "palette" in added_columns
        else df
    )
