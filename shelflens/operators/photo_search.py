"""Match shoppers' photos with stored images."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.functions.vectors import unit
from shelflens.operators.cells import VoronoiCells
from shelflens.operators.enrich import EnrichmentSpec, enrich_files
from shelflens.operators.joins import prefilter
from shelflens.operators.neighbors import Nearest
from shelflens.operators.pruning import CellSearch
from shelflens.runtime import materialize
from shelflens.sources.models import Model


def vectorize_photos(photos: DataFrame, model: Model) -> DataFrame:
    """Replace ``content`` with ``decoded`` and ``unit``, the normalized feature vector.

    ``unit`` is null if no image was decoded or all features are zero.
    """
    features_df = enrich_files(photos, EnrichmentSpec(["features"], model))
    unit_vector = F.when(
        F.expr("exists(features, x -> x != 0)"), unit("CAST(features AS array<double>)")
    )
    return materialize(features_df.withColumn("unit", unit_vector).drop("features"))


class PhotoSearch:
    """Finds a photo's exact ``k`` nearest ``images`` in its catalog, or in all catalogs if it specifies none.

    The images are indexed by catalog and cell once, so a search reads only the cells that can beat a photo's
    score threshold. If the ``photos`` are known up front, only the catalogs they query are indexed.
    """

    def __init__(
        self, images: DataFrame, k: int, photos: DataFrame | None = None
    ) -> None:
        scoped_images = images.withColumn(
            "catalog_name", F.expr("explode(array(catalog_name, NULL))")
        )
        if photos is not None:
            scoped_images = prefilter(
                scoped_images, photos, "catalog_name", photos.count()
            )
        knn = Nearest(k, "photo_id", "image_url", ["catalog_name"])
        self._search = CellSearch(materialize(scoped_images), knn, VoronoiCells())

    def closest_images(self, photos: DataFrame) -> DataFrame:
        return self._search.search(
            photos.filter("unit IS NOT NULL").select("photo_id", "catalog_name", "unit")
        )
