"""Streaming jobs that detect new URLs to download and uploads that are ready for enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelflens.functions.catalog import host, is_remote
from shelflens.operators.joins import salted_join, prefilter
from shelflens.runtime import materialize, scratch_path
from shelflens.sources.picture_bytes import distinct_locations
from shelflens.sources.stored_table import KeyedTable
from shelflens.streaming.sinks import write_each_batch


def queue_new_locations(
    changes: DataFrame,
    catalog: DataFrame,
    queue: KeyedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Append ``(image_url, host)`` to a download queue, once for each remote URL that is not in ``catalog``.

    The queue, keyed by ``image_url``, also serves as the deduplication state. The catalog's URLs are
    bucketed when the stream starts, so a micro-batch reads only its own URLs' buckets from both tables.
    """
    catalog_urls = KeyedTable(
        queue.spark, scratch_path(queue.spark, "listed-urls"), ["image_url"]
    )
    catalog_urls.replace(distinct_locations(catalog.filter(is_remote())))

    def enqueue(batch_df: DataFrame, batch_id: int) -> None:
        urls = materialize(distinct_locations(batch_df))
        known_urls = catalog_urls.history(near=urls)
        if queue.exists():
            known_urls = known_urls.union(queue.history(near=urls).select("image_url"))
        known_urls = prefilter(known_urls, urls, "image_url", urls.count())
        queue.append(
            urls.join(known_urls, "image_url", "left_anti").select("image_url", host()),
            batch_id,
        )

    remote_urls = (
        changes.filter("op != 'delete'").filter(is_remote()).select("image_url")
    )
    return write_each_batch(remote_urls, queue, enqueue, interval)


class UploadMatcher:
    """Joins each change to its file upload, in either arrival order, if they are at most ``max_gap_hours`` apart.

    ``ready_at`` is the later of the two timestamps. Either side may arrive arbitrarily late, so state
    holds one row per file indefinitely. A change stays in state only until its file arrives, and
    changes with remote URLs are ignored.
    """

    def __init__(self, spark: SparkSession, path: str, max_gap_hours: int = 24) -> None:
        self.matches = KeyedTable(spark, f"{path}/matches", ["change_id"])
        self.files = KeyedTable(spark, f"{path}/files", ["file_path"])
        self.waiting = KeyedTable(
            spark,
            f"{path}/waiting",
            ["change_id"],
            found_by=["file_path"],
            live="waits",
        )
        self._max_gap_micros = max_gap_hours * 3_600_000_000

    def read(self) -> DataFrame:
        return self.matches.read()

    def follow(
        self, changes: DataFrame, files: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        local_changes = changes.filter("op != 'delete'").filter(~is_remote())
        change_events = local_changes.selectExpr(
            "change_id", "id", "image_url AS file_path", "updated_at"
        )
        events = change_events.unionByName(
            files.select("file_path", "modified_at"), allowMissingColumns=True
        )
        return write_each_batch(events, self.waiting, self._apply, interval)

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Pending changes are written last, so a replay after a crash finds the same pairs."""
        events = materialize(events)
        changes = events.filter("change_id IS NOT NULL").drop("modified_at")
        files = uploads = events.filter("change_id IS NULL").select(
            "file_path", "modified_at"
        )
        if self.waiting.exists():
            max_keys = events.count()
            files = uploads.unionByName(
                prefilter(
                    self.files.history(near=changes), changes, "file_path", max_keys
                )
            )
            pending_changes = prefilter(
                self.waiting.read(near=uploads), uploads, "file_path", max_keys
            )
            changes = changes.unionByName(pending_changes.drop("waits"))
        changes = materialize(changes.distinct())
        files = files.dropDuplicates(["file_path"])
        joined = materialize(salted_join(changes, files, "file_path", "left"))

        matched = joined.filter(
            f"abs(unix_micros(modified_at) - unix_micros(updated_at)) <= {self._max_gap_micros}"
        )
        ready_at = "greatest(updated_at, modified_at) AS ready_at"
        self.matches.upsert(
            matched.selectExpr("change_id", "id", "file_path", ready_at), batch_id
        )
        self.files.upsert(uploads, batch_id)
        self.waiting.upsert(
            joined.withColumn("waits", F.isnull("modified_at")).drop("modified_at"),
            batch_id,
        )
