"""Streaming jobs that enrich listings, uploaded files and shoppers' photos as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelflens.operators.changes import EnrichedCatalog, changes_to_versions
from shelflens.operators.enrich import EnrichmentSpec, enrich_files
from shelflens.operators.photo_search import PhotoSearch, vectorize_photos
from shelflens.operators.saved import stored_units
from shelflens.runtime import ensure_parallelism
from shelflens.sources.models import Model
from shelflens.sources.stored_table import StoredTable
from shelflens.streaming.sinks import append_to_folder, write_each_batch


def enrich_changes(
    changes: DataFrame, catalog: EnrichedCatalog, interval: str | None = None
) -> StreamingQuery:
    """Merge changes into an enriched table, keeping each listing's latest state despite late or duplicate events."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        catalog.merge(changes_to_versions(batch_df), batch_id)

    return write_each_batch(changes, catalog.table, merge_batch, interval)


def enrich_uploads(
    files: DataFrame,
    enrichment: EnrichmentSpec,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich uploaded files and append the results to a Parquet directory. Invalid images do not fail the query."""
    return append_to_folder(
        enrich_files(files, enrichment).drop("decoded", "class_id"),
        output_dir,
        interval,
    )


class PhotoSearchStream:
    """Writes one result per shopper photo: the most similar saved image, or the reason there is no match.

    ``outcome`` is ``found``, ``no_match`` or ``bad_photo``. The ``saved`` table is snapshotted at
    construction, so that it is not parsed again for every micro-batch.
    """

    def __init__(
        self, spark: SparkSession, path: str, saved: DataFrame, model: Model
    ) -> None:
        self.table = StoredTable(spark, path)
        self._search = PhotoSearch(stored_units(saved, "catalog_name"), k=1)
        self._model = model

    def read(self) -> DataFrame:
        return self.table.read()

    def follow(self, photos: DataFrame, interval: str | None = None) -> StreamingQuery:
        query_photos = photos.select("photo_id", "catalog_name", "content")
        return write_each_batch(query_photos, self.table, self._answer, interval)

    def _answer(self, photos: DataFrame, batch_id: int) -> None:
        vectorized = vectorize_photos(
            ensure_parallelism(photos, "photo_id"), self._model
        )
        results = vectorized.join(
            self._search.closest_images(vectorized), "photo_id", "left"
        ).selectExpr(
            "photo_id",
            "CASE WHEN NOT decoded THEN 'bad_photo' WHEN score IS NULL THEN 'no_match' ELSE 'found' END AS outcome",
            "match_image_url AS image_url",
            "score AS cosine",
        )
        self.table.append(results, batch_id)
