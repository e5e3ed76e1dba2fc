"""Apply a catalog's change feed, which may contain late, duplicate or out-of-order rows.

The latest version of an id is the one with the greatest ``updated_at``. On ties, a change takes precedence
over the original catalog row, which has no ``change_id``, and changes are ordered by ``change_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.catalog import period_start
from shelflens.operators.enrich import EnrichmentSpec, join_results, enrich_locations
from shelflens.operators.joins import prefilter
from shelflens.operators.ranking import get_latest_rows
from shelflens.runtime import materialize
from shelflens.sources.picture_bytes import ByteSource, distinct_locations
from shelflens.sources.stored_table import KeyedTable
from shelflens.sources.tables import LISTING_COLUMNS

VERSION_ORDER = ("updated_at", "change_id")
SLICE_SECONDS = 600


def listings_to_versions(listings: DataFrame) -> DataFrame:
    """Convert catalog rows to the version schema: the listing columns, ``change_id`` and ``deleted``."""
    return listings.selectExpr(
        *LISTING_COLUMNS, "bigint(NULL) AS change_id", "false AS deleted"
    )


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert change records to the version schema. Deletes get a null ``image_url``."""
    versions = changes.selectExpr(
        *LISTING_COLUMNS, "change_id", "op = 'delete' AS deleted"
    )
    return versions.withColumn("image_url", F.expr("if(deleted, NULL, image_url)"))


def build_location_periods(
    versions: DataFrame, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Return ``(id, valid_from, valid_to, image_url)`` for each period in which an id's location was unchanged.

    Windows are partitioned by id and time slice, so that an id with many changes is spread across
    tasks instead of causing skew. Only the first and last run of each slice are merged across slices.
    """
    states = get_latest_rows(
        versions.select("id", "image_url", "deleted", *VERSION_ORDER),
        ["id", "updated_at"],
        VERSION_ORDER,
    )
    states = states.select(
        "id",
        period_start("updated_at", slice_seconds).alias("slice"),
        F.expr("updated_at AS valid_from"),
        F.expr("struct(deleted, image_url) AS state"),
    )

    slice_window = "OVER (PARTITION BY id, slice ORDER BY valid_from)"
    runs = (
        states.selectExpr("*", f"state <=> lag(state) {slice_window} AS continues")
        .filter("NOT continues")
        .selectExpr(
            "id",
            "state",
            "valid_from",
            f"lead(valid_from) {slice_window} AS valid_to",
            f"if(lag(id) {slice_window} IS NULL OR lead(id) {slice_window} IS NULL, NULL, slice) AS inner_slice",
        )
    )

    merge_window = "OVER (PARTITION BY id, inner_slice ORDER BY valid_from)"
    periods = (
        runs.selectExpr(
            "* EXCEPT (valid_to)",
            f"coalesce(valid_to, lead(valid_from) {merge_window}) AS run_end",
            f"state <=> lag(state) {merge_window} AND lag(valid_to) {merge_window} IS NULL AS continues",
        )
        .selectExpr("*", f"count_if(NOT continues) {merge_window} AS period")
        .groupBy("id", "inner_slice", "period", "state")
        .agg(
            F.expr("min(valid_from) AS period_start"),
            F.expr("max_by(run_end, valid_from) AS valid_to"),
        )
    )
    active_periods = periods.filter("NOT state.deleted")
    return active_periods.selectExpr(
        "id", "period_start AS valid_from", "valid_to", "state.image_url"
    )


class EnrichedCatalog:
    """A persisted table with the latest enriched version of every listing.

    Deleted ids are kept as tombstones, so that an older, late-arriving change cannot restore them.
    Results are also cached by location, so that known images can be looked up without reading the main table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        source: ByteSource,
        enrichment: EnrichmentSpec,
    ) -> None:
        self.table = KeyedTable(spark, path, ["id"])
        self.results = KeyedTable(spark, f"{path}/by-location", ["image_url"])
        self.source = source
        self.enrichment = enrichment

    def read(self) -> DataFrame:
        return self.table.read().filter("NOT deleted").drop("deleted")

    def merge(self, versions: DataFrame, step: int | None = None) -> None:
        """Upsert the versions that are newer than the stored ones, enriching only uncached locations.

        Only the buckets containing the batch's ids and locations are read, and only the batch's rows are written.
        """
        if self.table.reached(step):
            return
        updates, max_rows = (
            get_latest_rows(versions, ["id"], VERSION_ORDER),
            versions.count(),
        )
        if self.table.exists():
            updates = _filter_newer_versions(
                updates,
                prefilter(self.table.history(near=versions), versions, "id", max_rows),
            )
        updates = materialize(updates)

        def read_cached_results() -> DataFrame:
            return prefilter(
                self.results.history(near=updates), updates, "image_url", max_rows
            )

        uncached_locations = distinct_locations(updates)
        if self.results.exists():
            uncached_locations = uncached_locations.join(
                read_cached_results(), "image_url", "left_anti"
            )
        new_results = enrich_locations(
            uncached_locations, self.source, self.enrichment, max_rows
        )
        self.results.upsert(new_results.select("image_url", *self.enrichment.columns))
        self.table.upsert(join_results(updates, read_cached_results()), step)


def _filter_newer_versions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming versions that are newer than every stored version of the same id."""
    version_expr = f"struct({', '.join(VERSION_ORDER)})"
    latest_stored = stored.groupBy("id").agg(F.expr(f"max({version_expr}) AS to_beat"))
    return (
        incoming.join(latest_stored, "id", "left")
        .filter(f"to_beat IS NULL OR {version_expr} > to_beat")
        .drop("to_beat")
    )
